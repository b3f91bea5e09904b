"""Exact quantiles per group without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.session import stage

# Values are told apart by this many bits at a time, so a group never has more than 2**14 counts in one window.
STEP_BITS = 14


def exact_quantiles(rows: DataFrame, group: str, value: str, percents: Sequence[int], bits: int = 41) -> DataFrame:
    """``group, count`` and an array ``found`` with the smallest value that at least each percent of a group's values don't exceed.

    ``value`` is a whole number of at most ``bits`` bits and a sign; null values
    don't count, and a group without any has the count 0 and a null array. A
    null group is a group.

    Equal values are counted first. Then the values are found by their leading
    bits: a histogram of the first bits tells in which bin each quantile lies,
    and only that bin is counted by its next bits.
    """
    shifted = F.col(value).cast("bigint") + (1 << bits)
    counts = stage(rows.groupBy(F.col(group).alias("_group"), shifted.alias("_value")).agg(F.count(F.lit(1)).alias("_n")), "value-counts")
    sizes = counts.groupBy("_group").agg(F.coalesce(F.sum(F.when(F.col("_value").isNotNull(), F.col("_n"))), F.lit(0)).alias("_size"))
    wanted = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(p).alias("percent")) for i, p in enumerate(percents)]))
    # Which of the sorted values, from 1, is asked for; whole numbers only, so that nothing is rounded.
    rank = F.greatest(F.lit(1), F.ceil((F.col("_size") * F.col("q.percent")).cast("decimal(38,0)") / 100)).cast("bigint")
    asked = sizes.where("_size > 0").select("_group", wanted.alias("q"), "_size").select("_group", "q.i", rank.alias("rank"), F.lit(0).cast("bigint").alias("prefix"))

    shift = -(-(bits + 1) // STEP_BITS) * STEP_BITS
    while shift > 0:
        above, shift = shift, shift - STEP_BITS
        bins = counts.where("_value is not null").groupBy(
            F.col("_group").alias("_bin_group"), F.shiftright("_value", above).alias("_above"), F.shiftright("_value", shift).alias("_bin")
        )
        bins = bins.agg(F.sum("_n").alias("_n"))
        # Only bins below a prefix that is asked for are put in order.
        prefixes = asked.select(F.col("_group").alias("_asked_group"), F.col("prefix").alias("_asked")).distinct()
        bins = bins.join(prefixes, F.col("_bin_group").eqNullSafe(F.col("_asked_group")) & (F.col("_above") == F.col("_asked")), "left_semi")
        upto = F.sum("_n").over(Window.partitionBy("_bin_group", "_above").orderBy("_bin"))
        bins = bins.withColumn("_upto", upto)
        joined = asked.join(bins, F.col("_group").eqNullSafe(F.col("_bin_group")) & (F.col("prefix") == F.col("_above")))
        hit = joined.where((F.col("rank") <= F.col("_upto")) & (F.col("rank") > F.col("_upto") - F.col("_n")))
        asked = stage(hit.select("_group", "i", (F.col("rank") - F.col("_upto") + F.col("_n")).alias("rank"), F.col("_bin").alias("prefix")), "quantile-bins")
    found = asked.groupBy(F.col("_group").alias("_found_group")).agg(F.sort_array(F.collect_list(F.struct("i", (F.col("prefix") - (1 << bits)).alias("value")))).alias("_found"))
    joined = sizes.join(found, F.col("_group").eqNullSafe(F.col("_found_group")), "left")
    return joined.select(F.col("_group").alias(group), F.col("_size").alias("count"), F.transform("_found", lambda x: x["value"]).alias("found"))
