"""Column expressions shared by the warehouse, reports and exports.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim leading and trailing U+0020 spaces from every string column.

    Tabs, no-break spaces, inner spaces and case are kept; a blank value
    becomes ``''`` and stays distinct from null. Column order and all
    non-string columns are unchanged.
    """
    return df.select(
        *[
            F.trim(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def fill_defaults(df: DataFrame) -> DataFrame:
    """Replace nulls before publishing: numbers become 0, strings ``''``; dates keep nulls."""
    return df.fillna(0).fillna("")


def calendar_parts(date_col: str) -> list[Column]:
    """Year, month, day, quarter and English weekday name of a date column."""
    d = F.col(date_col)
    return [
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
        F.date_format(d, "EEEE").alias("day_of_week"),
    ]


def money_sum(col: str) -> Column:
    """Sum of a decimal amount, rounded half-up to two places (``REV``)."""
    return F.round(F.sum(col), 2)


def money_avg(col: str) -> Column:
    """Mean of a decimal, rounded half-up to six places by ``avg`` and then to two (``AVG``)."""
    return F.round(F.avg(col), 2)


def pearson(x: str, y: str) -> Column:
    """Pearson correlation of two columns as doubles, over rows where both are set.

    Null, never an error, when fewer than two pairs remain or either column
    does not vary; this is ``corr`` without its division-by-zero failure
    under ANSI mode.
    """
    xd = F.col(x).cast("double")
    yd = F.col(y).cast("double")
    denominator = F.sqrt(F.regr_sxx(yd, xd) * F.regr_syy(yd, xd))
    return F.when(denominator > 0, F.regr_sxy(yd, xd) / denominator)


def json_payload(df: DataFrame, columns: Sequence[str] | None = None, sort_keys: bool = True) -> Column:
    """JSON object of a row: one field per column, nulls written as null.

    Keys are in ascending order when ``sort_keys`` is set, decimals are JSON
    numbers, dates ISO ``yyyy-MM-dd`` strings and non-ASCII text is not
    escaped.
    """
    names = list(columns) if columns is not None else list(df.columns)
    if sort_keys:
        names = sorted(names)
    return F.to_json(F.struct(*[F.col(n) for n in names]), {"ignoreNullFields": "false"})


def tuple_id(columns: Iterable[str | Column]) -> Column:
    """128 bits that stand for a tuple of values, so that rows needn't carry its text through a join.

    Null differs from every value. The chance that any two of a billion
    different tuples share their bits is below 1 in 10^20.
    """
    values = [F.col(c) if isinstance(c, str) else c for c in columns]
    nulls = [v.isNull() for v in values]
    return F.struct(*[F.xxhash64(F.lit(part), *values, *nulls).alias(f"part{part}") for part in (0, 1)])


def any_null(columns: Iterable[str]) -> Column:
    """True when any of the columns is null."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond
