"""As-of lookup: the value last seen for the same key in another place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_seen_elsewhere(rows: DataFrame, key: str, place: str, day: str, value: str, names: tuple[str, str]) -> DataFrame:
    """Add the latest earlier ``day`` on which another ``place`` had a ``value`` for the same ``key``, and the lowest such value.

    ``names`` are the names of the two new columns; both are null if there is no
    such day, or if the row's key, place or day is null. Null values are not seen.

    Rows are first reduced to one per key and day with two values: the lowest
    one with its place, and the lowest one of any other place. These days are
    walked in order, so the longest walk has as many steps as the calendar has
    days, whatever share of the rows one key has. From the place asked for, the
    answer is on the last day, unless only that place had a value then: it is
    then on the day before this place began to be alone.
    """
    placed = rows.groupBy(key, day, place).agg(F.min(value).alias("_value")).where(f"`{key}` is not null and `{day}` is not null")
    best = F.when(F.col("_value").isNotNull() & F.col(place).isNotNull(), F.struct(F.col("_value").alias("value"), F.col(place).alias("place")))
    lowest = placed.withColumn("_lowest", F.min(best).over(Window.partitionBy(key, day)))
    other = F.when(F.col(place) != F.col("_lowest.place"), F.col("_value"))
    days = lowest.groupBy(key, day).agg(F.first("_lowest").alias("_lowest"), F.min(other).alias("_other"))

    order = Window.partitionBy(key).orderBy(day)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    seen = F.when(F.col("_lowest").isNotNull(), F.struct(F.col(day).alias("day"), F.col("_lowest.value").alias("value"), F.col("_lowest.place").alias("place"), F.col("_other").alias("other")))
    days = days.withColumn("_seen", seen).withColumn("_last", F.last("_seen", ignorenulls=True).over(before))
    # The last day of another kind than this one: more than one place, or another single place.
    alone = F.col("_other").isNull()
    turns = F.col("_last").isNotNull() & (~alone | F.col("_last.other").isNotNull() | (F.col("_last.place") != F.col("_lowest.place")))
    days = days.withColumn("_turn", F.when(F.col("_seen").isNotNull() & turns, F.col("_last")))
    days = days.withColumn("_before_last", F.last("_turn", ignorenulls=True).over(before))

    found = days.select(F.col(key).alias("_key"), F.col(day).alias("_day"), "_last", "_before_last")
    joined = rows.join(found, (F.col(key) == F.col("_key")) & (F.col(day) == F.col("_day")), "left")

    def elsewhere(info: str) -> Column:
        value = F.when(F.col(f"{info}.place") != F.col(place), F.col(f"{info}.value")).otherwise(F.col(f"{info}.other"))
        return F.when(F.col(place).isNotNull() & value.isNotNull(), F.struct(F.col(f"{info}.day").alias("day"), value.alias("value")))

    answer = F.coalesce(elsewhere("_last"), elsewhere("_before_last"))
    return joined.withColumn("_answer", answer).select(*rows.columns, F.col("_answer.day").alias(names[0]), F.col("_answer.value").alias(names[1]))
