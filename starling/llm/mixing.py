"""Mix sources to target weights by Poisson replication.

A source with a share of the corpus other than its target weight is repeated
or thinned: each of its documents is written k times, where k follows a
Poisson distribution whose mean is the source's repetition rate. The
distribution is inverted at a number in [0, 1) that a hash of the document and
the seed gives, so a rerun, a retried task or another cluster draws the same
mixture, and no task needs to know what another one drew.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.session import stage

# Larger means are drawn as sums of independent parts: exp(-mean) must not underflow.
PART_MEAN = 32.0
# The chance that a part exceeds its largest count is below the spacing of the hashed numbers.
PART_LIMIT = 120


def hashed_uniform(seed: int, *columns: Column | str) -> Column:
    """A number in [0, 1) with 53 random bits that depends on the columns and the seed only."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def poisson_thresholds(mean: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2, ... for a Poisson distribution of at most :data:`PART_MEAN`."""
    first = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))

    def step(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + p)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(PART_LIMIT)), first, step, lambda state: state["sums"])


def repetition_rates(documents: DataFrame, weights: Mapping[str | None, float] | None, source_column: str, size: float | None) -> DataFrame:
    """Per source: its repetition rate and the thresholds of one part of its Poisson distribution."""
    counts = documents.groupBy(F.col(source_column).alias("_source")).agg(F.count(F.lit(1)).alias("_n"))
    if weights is None:
        weighted = counts.withColumn("_weight", F.lit(1.0))
    else:
        given = documents.sparkSession.createDataFrame(
            [(s, float(w)) for s, w in weights.items()] or [(None, 0.0)], "_name string, _weight double"
        )
        weighted = counts.join(given, F.col("_source").cast("string").eqNullSafe(F.col("_name")), "left").fillna(0.0, ["_weight"])
    # Written out, the table has a size that the planner knows, so it is broadcast only where it is small.
    weighted = stage(weighted, "source-weights")
    total = weighted.agg(F.sum("_weight"), F.sum("_n")).first()
    if not total[0]:
        weighted, total = weighted.where("_weight > 0"), (1.0, 0)
    target = float(total[1] if size is None else size)
    rated = weighted.withColumn("_rate", F.col("_weight") / F.lit(float(total[0])) * target / F.col("_n"))
    parts = F.greatest(F.ceil(F.col("_rate") / PART_MEAN), F.lit(1))
    return rated.select("_source", parts.cast("int").alias("_parts"), poisson_thresholds(F.col("_rate") / parts).alias("_thresholds"))


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    size: float | None = None,
    seed: int = 17,
    id_column: str = "doc_id",
    source_column: str = "source",
    copy_column: str | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Repeat or drop documents so that sources reach their target weights, in a global random order.

    ``weights`` gives each source's share of the result, in any unit; a source
    without an entry has weight 0, and ``None`` as a whole gives all sources
    equal weight. Null is a source like any other. ``size`` is the expected
    number of rows of the result, by default that of ``documents``. All columns
    are kept; ``copy_column`` names an optional column that numbers the copies
    of a row from 1. Each document draws by its id and, if there is a
    ``text_column``, its text: different texts with a null or shared id draw
    apart, and repeated rows are repeated alike. An empty table, or weights that are all 0, give an empty result.
    """
    rates = repetition_rates(documents, weights, source_column, size)
    # Hashed before the join, each text is read once and not for every number drawn.
    text = F.xxhash64(text_column) if text_column in documents.columns else F.lit(0).cast("bigint")
    # The row travels as one value, so that no name of its columns can clash.
    rows = documents.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.col(source_column).alias("source"), text.alias("text_hash"))
    rated = rows.join(rates, F.col("source").eqNullSafe(F.col("_source")))

    def part(number: Column) -> Column:
        drawn = hashed_uniform(seed, F.col("id"), F.col("text_hash"), number)
        return F.size(F.filter("_thresholds", lambda t: t <= drawn))

    count = F.aggregate(F.sequence(F.lit(1), F.col("_parts")), F.lit(0), lambda n, k: n + part(k))
    drawn = rated.withColumn("_count", count).where("_count > 0")
    copies = drawn.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_count"))))
    # Rows go to partitions, and to places in them, by a hash that no order of the input shows in.
    key = F.xxhash64(F.lit(seed + 1), F.col("id"), F.col("text_hash"), F.col("_copy"), F.col("source"))
    shuffled = copies.withColumn("_key", key).repartition("_key").sortWithinPartitions("_key")
    named = [F.col("_copy").alias(copy_column)] if copy_column else []
    return shuffled.select("row.*", *named)
