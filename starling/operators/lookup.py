"""Surrogate-key lookups by whole attribute tuples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_key(
    df: DataFrame,
    dimension: DataFrame,
    key: str,
    pairs: Sequence[tuple[str, str]],
    how: str = "left",
) -> DataFrame:
    """Add ``dimension``'s ``key`` to each row of ``df`` whose tuple matches a member.

    ``pairs`` maps ``df``'s source columns to the dimension's columns. Every
    column takes part in the match and null equals null, so an all-null
    tuple finds its member too. A left join leaves ``key`` null for a tuple
    with no member. The planner picks broadcast or sort-merge from the
    dimension's runtime size; a hot tuple's partition is split by AQE.
    """
    right = dimension.select(F.col(key).alias("_lk_key"), *[F.col(dst).alias(f"_lk_{i}") for i, (_, dst) in enumerate(pairs)])
    cond = F.lit(True)
    for i, (src, _) in enumerate(pairs):
        cond = cond & df[src].eqNullSafe(right[f"_lk_{i}"])
    joined = df.join(right, cond, how)
    return joined.select(*[df[c] for c in df.columns], F.col("_lk_key").alias(key))


def attach_group_totals(df: DataFrame, totals: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Left-join coarser totals on ``columns`` with plain equality.

    A null in any join column matches nothing, so its totals are null.
    """
    return df.join(totals, list(columns), "left")
