"""Largest inner products against brute force."""

import math

import numpy as np
from pyspark.sql import functions as F

from starling.llm.inner_products import InnerProductIndex, largest_products


def brute(rows, asks, k):
    good = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v in {(i, tuple(v)) for i, v in good if asks(i)}:
        best = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in good if j != i and len(w) == len(v))[:k]
        out += [(i, rank, j, -s) for rank, (s, j) in enumerate(best, 1)]
    return sorted(out)


def test_equals_brute_force_on_embeddings(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.001/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    found = largest_products(table, F.col("vec_id") % 20 == 0, shard_rows=90, block_queries=3)
    assert sorted(map(tuple, found.collect())) == brute(rows, lambda i: i % 20 == 0, 20)


def test_odd_vectors_ties_and_lengths(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [float(i % 3) / 8, 1.0 / (1 + i % 50)]) for i in range(300)]
    rows += [(1000, None), (1010, [0.0, 0.0]), (1020, [nan, 1.0]), (1030, [inf, 1.0]), (1040, [None, 1.0]), (1050, []), (1060, [-5.0, 1e6])]
    rows += [(None, [1.0, 1.0]), (1070, [1.0, 2.0, 3.0]), (1080, [-1.0, 2.0, 4.0]), (5, [9.0, 9.0]), (10, [1.0, 1.0]), (10, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").selectExpr("*", "1 as score", "2 as id", "3 as length")
    found = largest_products(table, F.col("vec_id") % 10 == 0, k=4, shard_rows=64, block_queries=5)
    assert sorted(map(tuple, found.collect())) == brute(rows, lambda i: i % 10 == 0, 4)
    assert largest_products(table.limit(0), F.lit(True)).count() == 0


def test_bounds_leave_most_pairs_alone(monkeypatch):
    rng = np.random.default_rng(3)
    data = np.floor(64 * rng.normal(size=(6000, 32)) * np.geomspace(8, 0.1, 32) * rng.gamma(2, size=(6000, 1))).astype(np.int64)
    index, counted, products = InnerProductIndex(np.arange(6000), data), [], InnerProductIndex._products
    monkeypatch.setattr(InnerProductIndex, "_products", lambda self, q, asks, rows, length: counted.append(len(asks) * len(rows)) or products(self, q, asks, rows, length))
    query, vec_id, score = index.search(np.full(100, -1), data[:100], 20, np.full(100, -(2**63)))
    every = data[:100] @ data.T
    want = np.sort(every, axis=1)[:, :-21:-1]
    assert np.array_equal(score.reshape(100, 20), want) and np.array_equal(every[query, vec_id], score)
    assert sum(counted) < 0.2 * every.size
