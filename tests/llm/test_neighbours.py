"""Nearest neighbours against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starling.llm.neighbours import VantagePointTree, nearest_neighbours


def brute(rows, asks, k):
    good = [(i, v) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    out = []
    for i, v in {(i, tuple(v)) for i, v in good if asks(i)}:
        near = sorted((math.dist(v, w), j) for j, w in good if j != i and len(w) == len(v))[:k]
        out += [(i, rank, j, d) for rank, (d, j) in enumerate(near, 1)]
    return sorted(out)


def check(found, want):
    found = sorted(map(tuple, found.collect()))
    assert [r[:3] for r in found] == [r[:3] for r in want]
    assert np.allclose([r[3] for r in found], [r[3] for r in want], rtol=1e-12, atol=0)


def test_equals_brute_force_on_embeddings(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.001/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0, shard_rows=100, block_queries=7)
    check(found, brute(rows, lambda i: i % 20 == 0, 10))


def test_odd_vectors_and_ties(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [float(i % 3), 1.0]) for i in range(300)]
    rows += [(1000, None), (1001, [0.0, 0.0]), (1002, [nan, 1.0]), (1003, [inf, 1.0]), (1004, [None, 1.0]), (1005, [])]
    rows += [(None, [1.0, 1.0]), (1010, [1.0, 2.0, 3.0]), (1020, [1.0, 2.0, 4.0]), (5, [9.0, 9.0]), (7, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").withColumn("score", F.lit(1))
    found = nearest_neighbours(table, F.col("vec_id") % 10 == 0, k=4, shard_rows=64)
    check(found, brute(rows, lambda i: i % 10 == 0, 4))
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("relax,least", [(1.0, 1.0), (1.5, 0.9)])
def test_relaxed_search_keeps_most_neighbours(relax, least):
    rng = np.random.default_rng(1)
    data = np.repeat(rng.normal(size=(40, 16)) * 3, 100, axis=0) + rng.normal(size=(4000, 16))
    ids = rng.permutation(4000)
    found, _ = VantagePointTree(ids, data).nearest(np.full(50, -1), data[:50] + 0.1, 10, relax)
    tree = VantagePointTree(ids, data)
    true = np.argsort(((data[:50, None] + 0.1 - tree.vectors) ** 2).sum(axis=2), axis=1)[:, :10]
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(found, true)]) >= least
