"""Distributed global numbering and dense ranking.

A plain ``row_number().over(Window.orderBy(...))`` has no partition key, so
Spark moves every row into one task. These operators give the same numbers
with the work spread over range partitions:

1. ``repartitionByRange`` on the order, then sort inside each partition;
2. record each row's partition id and its index inside the partition (the
   low 33 bits of ``monotonically_increasing_id``) and stage the rows once as
   Parquet in the session's checkpoint folder, so the sampled range bounds
   are used exactly once and every later read sees the same numbers;
3. count the rows of each partition from the staged table;
4. add the count of all rows in earlier partitions, a list with one number per
   partition. The result is then a plain read of the staged files, so Spark
   knows its size and broadcasts a small numbered table in joins.

Every input takes this path, whatever its size; adaptive execution merges the
range partitions of a small one.

The order must be total (no two rows equal on every order column) so that
range bounds split the data evenly; callers make ties impossible by
numbering distinct tuples and joining back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.session import stage

_ROW_BITS = 33


@dataclass(frozen=True)
class SortKey:
    """One column of an ordering, with its direction and null placement."""

    column: str
    descending: bool = False
    nulls_first: bool = False

    def expr(self, prefix: str = "") -> Column:
        c = F.col(prefix + self.column)
        if self.descending:
            return c.desc_nulls_first() if self.nulls_first else c.desc_nulls_last()
        return c.asc_nulls_first() if self.nulls_first else c.asc_nulls_last()


def asc(column: str, nulls_first: bool = False) -> SortKey:
    return SortKey(column, False, nulls_first)


def desc(column: str, nulls_first: bool = False) -> SortKey:
    return SortKey(column, True, nulls_first)


def ascending(columns: Sequence[str]) -> list[SortKey]:
    """Ascending, nulls-last order on each column in turn."""
    return [asc(c) for c in columns]


def number_rows(
    df: DataFrame, order: Sequence[SortKey], name: str, offset: Column | int = 0, range_keys: int | None = None
) -> DataFrame:
    """Add ``name`` = offset + the row's 1-based position in ``order``; the rows are written out once.

    ``order`` must be a total order over ``df``'s rows. ``offset`` may be a
    literal or a column expression (for appending after existing keys).
    ``range_keys`` is how many leading keys of the order part the rows among
    tasks; fewer keys keep long text out of the sampled range bounds.
    """
    sort_exprs = [k.expr() for k in order]
    base = offset if isinstance(offset, Column) else F.lit(offset)
    ranged = df.repartitionByRange(*sort_exprs[:range_keys]).sortWithinPartitions(*sort_exprs)
    located = ranged.select(
        *df.columns,
        F.spark_partition_id().alias("_nr_part"),
        F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1).alias("_nr_pos"),
    )
    staged = stage(located, "numbered")
    counts = dict(staged.groupBy("_nr_part").count().collect())
    before = accumulate((counts.get(part, 0) for part in range(max(counts, default=0))), initial=0)
    offsets = F.split(F.lit(",".join(map(str, before))), ",").cast("array<bigint>")
    number = base + F.get(offsets, F.col("_nr_part")) + F.col("_nr_pos") + F.lit(1)
    return staged.select(*df.columns, number.cast("bigint").alias(name))


def dense_ranks(df: DataFrame, orders: Mapping[str, Sequence[SortKey]], each: Sequence[str] = ()) -> DataFrame:
    """Add one dense rank per entry of ``orders`` (ties share a rank), counted anew for every value of ``each``.

    The rows are written out once. For each rank, the distinct order values are
    numbered (a total order, so range partitions stay balanced even when one
    value is held by a third of the rows) and joined back with null-safe
    equality; adaptive execution splits a hot value's join partition. The columns
    ``each`` lead the order, so a value's ranks are numbers less those before its first.
    """
    out = stage(df, "ranked")
    for name, order in orders.items():
        columns = [*each, *[k.column for k in order]]
        ranked = number_rows(out.select(*columns).distinct(), [*ascending(each), *order], name)
        if each:
            first = ranked.groupBy(*each).agg(F.min(name).alias("_first"))
            ranked = ranked.join(first, list(each)).withColumn(name, F.col(name) - F.col("_first") + 1)
        renamed = ranked.select(*[F.col(c).alias(f"_dr_{c}") for c in columns], name)
        cond = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_dr_{c}")) for c in columns])
        out = out.join(renamed, cond, "inner").drop(*[f"_dr_{c}" for c in columns])
    return out.select(*df.columns, *orders)


def count_below(df: DataFrame, key: str, orders: Mapping[str, SortKey]) -> DataFrame:
    """Add one column per entry of ``orders``: how many rows stand strictly before the row, ties not counted.

    ``key`` is unique. Rows are numbered by value and key; a value's first
    position gives the count for all rows that hold it.
    """
    out = stage(df, "counted")
    for name, order in orders.items():
        numbered = number_rows(out.select(order.column, key), [order, asc(key)], "_position")
        first = numbered.groupBy(F.col(order.column).alias("_value")).agg((F.min("_position") - 1).alias(name))
        out = out.join(first, F.col(order.column).eqNullSafe(F.col("_value")), "inner").drop("_value")
    return out.select(*df.columns, *orders)


def dense_rank_by(df: DataFrame, order: Sequence[SortKey], name: str, each: Sequence[str] = ()) -> DataFrame:
    """Add ``name`` = dense rank of each row in ``order``; see :func:`dense_ranks`."""
    return dense_ranks(df, {name: order}, each)


def top_rows(df: DataFrame, order: Sequence[SortKey], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, with their 1-based ``position``.

    Each partition keeps only its own best ``k`` rows before the merge, so no
    more than ``k`` rows per partition cross the network, and the final
    numbering runs over at most ``k`` rows.
    """
    sort_exprs = [key.expr() for key in order]
    head = df.orderBy(*sort_exprs).limit(k)
    return head.withColumn(position, F.row_number().over(Window.orderBy(*sort_exprs)).cast("bigint"))


def dense_rank_within(df: DataFrame, order: Sequence[SortKey], name: str) -> DataFrame:
    """Dense rank over a small, already bounded set of rows (such as a top-k result)."""
    return df.withColumn(name, F.dense_rank().over(Window.orderBy(*[k.expr() for k in order])).cast("bigint"))
