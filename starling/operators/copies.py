"""Collapse identical rows to a count and expand them again without skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Copies of one tuple handled by a single expanded row group.
CHUNK_ROWS = 100_000


def count_copies(df: DataFrame, columns: Sequence[str], name: str = "copies") -> DataFrame:
    """One row per distinct tuple of ``columns`` with its multiplicity.

    Partial aggregation collapses repeated rows before the shuffle, so a tuple
    repeated on a third of all rows costs one row per map task.
    """
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(name))


def expand_copies(df: DataFrame, copies: str = "copies", index: str = "copy") -> DataFrame:
    """One row per copy, with ``index`` running 1..copies inside each tuple.

    Copies are first cut into chunks of at most :data:`CHUNK_ROWS`, and the
    chunk rows are hash-spread before they are exploded, so one tuple with
    billions of copies is expanded by many tasks.
    """
    others = [c for c in df.columns if c != copies]
    chunks = df.select(
        *others,
        F.col(copies),
        F.explode(F.sequence(F.lit(0), F.floor((F.col(copies) - 1) / CHUNK_ROWS).cast("bigint"))).alias("_chunk"),
    )
    spread = chunks.repartition(*others, "_chunk")
    start = F.col("_chunk") * CHUNK_ROWS + 1
    stop = F.least(F.col(copies).cast("bigint"), (F.col("_chunk") + 1) * CHUNK_ROWS)
    return spread.select(*others, F.explode(F.sequence(start, stop)).alias(index))
