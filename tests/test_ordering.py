"""Distributed numbering and dense ranks against the plain single-partition window."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from starling.operators.copies import count_copies, expand_copies
from starling.operators.ordering import asc, dense_rank_by, desc, number_rows, top_rows


def _data(spark, n, seed):
    rnd = random.Random(seed)
    rows = [
        (rnd.choice([None, 1, 2, 3, 4]), rnd.choice([None, "a", "b", "B", " a", ""]), rnd.randint(0, 10**6), i)
        for i in range(n)
    ]
    return spark.createDataFrame(rows, "x int, s string, v long, uid long").repartition(5)


def test_number_rows_matches_global_row_number(spark):
    df = _data(spark, 3000, 1)
    order = [asc("x"), desc("s"), asc("uid")]
    got = {r.uid: r.k for r in number_rows(df, order, "k").collect()}
    w = Window.orderBy(*[k.expr() for k in order])
    want = {r.uid: r.k for r in df.withColumn("k", F.row_number().over(w)).collect()}
    assert got == want
    assert sorted(got.values()) == list(range(1, 3001))


def test_number_rows_offset_and_empty(spark):
    df = _data(spark, 50, 2)
    got = sorted(r.k for r in number_rows(df, [asc("uid")], "k", 100).collect())
    assert got == list(range(101, 151))
    assert number_rows(df.where("false"), [asc("uid")], "k").count() == 0


def test_dense_rank_matches_global_dense_rank(spark):
    df = _data(spark, 2000, 3)
    for order in ([asc("x"), desc("s")], [desc("x", nulls_first=False), asc("s", nulls_first=True)], [desc("v")]):
        got = {r.uid: r.rk for r in dense_rank_by(df, order, "rk").collect()}
        w = Window.orderBy(*[k.expr() for k in order])
        want = {r.uid: r.rk for r in df.withColumn("rk", F.dense_rank().over(w)).collect()}
        assert got == want


def test_hot_value_is_ranked_exactly(spark):
    hot = spark.range(0, 5000).select(F.lit(7).alias("x"), F.col("id").alias("uid"))
    cold = spark.range(0, 50).select((F.col("id") % 9).cast("int").alias("x"), (F.col("id") + 10**6).alias("uid"))
    df = hot.unionByName(cold)
    got = dense_rank_by(df, [asc("x")], "rk")
    w = Window.orderBy(F.col("x").asc_nulls_last())
    want = df.withColumn("rk", F.dense_rank().over(w))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_copies_round_trip(spark):
    df = spark.createDataFrame([(1, "a")] * 7 + [(2, None)] * 3 + [(3, "c")], "k int, s string")
    expanded = expand_copies(count_copies(df, ["k", "s"]))
    got = sorted((r.k, r.s, r.copy) for r in expanded.collect())
    assert got == sorted([(1, "a", i) for i in range(1, 8)] + [(2, None, i) for i in range(1, 4)] + [(3, "c", 1)])


def test_top_rows_positions(spark):
    df = _data(spark, 500, 4)
    top = top_rows(df, [desc("v"), asc("uid")], 10).collect()
    want = sorted(df.collect(), key=lambda r: (-r.v, r.uid))[:10]
    assert [r.uid for r in top] == [r.uid for r in want]
    assert [r.position for r in top] == list(range(1, 11))


def test_distributed_path_on_many_partitions(spark):
    df = spark.range(0, 20000, numPartitions=16).select(F.col("id"))
    numbered = number_rows(df, [asc("id")], "k")
    assert numbered.count() == 20000
    assert numbered.where(F.col("k") != F.col("id") + 1).count() == 0


def test_numbered_rows_are_read_without_a_join(spark):
    numbered = number_rows(spark.range(0, 1000, numPartitions=8), [asc("id")], "k")
    plan = numbered._jdf.queryExecution().optimizedPlan()
    assert "Join" not in plan.toString()
    # Spark takes a join's size for the product of its sides, and then doesn't broadcast even a small dimension.
    assert int(str(plan.stats().sizeInBytes())) < 100_000
