"""Mixing: shares, the distribution of copies, and repeatable draws."""

import math
from collections import Counter

from pyspark.sql import functions as F

from starling.llm.mixing import hashed_uniform, mix_sources


def corpus(spark, n=20_000):
    source = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 100 == 1, "rare").when(F.col("id") % 50 == 2, None).otherwise("rest")
    return spark.range(n).select(F.col("id").alias("doc_id"), F.concat(F.lit("t"), "id").alias("text"), source.alias("source"), F.lit(0).alias("_n2"))


def test_sources_reach_their_weights(spark):
    docs = corpus(spark)
    mixed = mix_sources(docs, {"hot": 1, "rare": 2, None: 1})
    assert mixed.columns == docs.columns
    n = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(n) == {"hot", "rare", None}
    for source, want in (("hot", 5000), ("rare", 10000), (None, 5000)):
        # Rows are drawn apart: the spread of the sum is the root of its mean.
        assert abs(n[source] - want) < 5 * math.sqrt(want)


def test_copies_follow_a_poisson_distribution(spark):
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"))
    for rate in (0.3, 2.5, 70.0):
        counts = Counter(r["count"] for r in mix_sources(docs, size=rate * 40_000).groupBy("doc_id").count().collect())
        counts[0] = 40_000 - sum(counts.values())
        mean = sum(k * n for k, n in counts.items()) / 40_000
        variance = sum((k - mean) ** 2 * n for k, n in counts.items()) / 40_000
        assert abs(mean - rate) < 5 * math.sqrt(rate / 40_000)
        assert abs(variance / rate - 1) < 0.05
        k = round(rate)
        p = math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) if k else math.exp(-rate)
        assert abs(counts[k] / 40_000 - p) < 5 * math.sqrt(p / 40_000)


def test_draws_repeat_and_seeds_differ(spark):
    docs = corpus(spark, 2000)
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    first = rows(mix_sources(docs, copy_column="copy"))
    assert first == rows(mix_sources(docs.repartition(7), copy_column="copy"))
    assert first != rows(mix_sources(docs, seed=5, copy_column="copy"))


def test_documents_without_an_id_of_their_own_draw_apart(spark):
    for doc_id in (None, 5):
        docs = corpus(spark, 6000).withColumn("doc_id", F.lit(doc_id).cast("bigint")).withColumn("source", F.lit("s"))
        counts = Counter(r["count"] for r in mix_sources(docs).groupBy("text").count().collect())
        assert abs(sum(counts.values()) / 6000 - (1 - math.exp(-1))) < 0.04 and len(counts) > 3
        places = [int(r.text[1:]) for r in mix_sources(docs).collect()]
        assert abs(sum(a < b for a, b in zip(places, places[1:])) / len(places) - 0.5) < 0.06


def test_order_is_shuffled(spark):
    ids = [r.doc_id for r in mix_sources(corpus(spark, 3000)).select("doc_id").collect()]
    rising = sum(a < b for a, b in zip(ids, ids[1:]))
    assert abs(rising / len(ids) - 0.5) < 0.06


def test_edges(spark):
    docs = spark.createDataFrame(
        [(1, None, None), (1, None, None), (None, "", "a"), (2, "x", "a")], "doc_id bigint, text string, source string"
    )
    counts = Counter(map(tuple, mix_sources(docs, size=4000).collect()))
    assert set(counts) == set(map(tuple, docs.collect())) and counts[(1, None, None)] % 2 == 0
    assert mix_sources(docs.limit(0)).count() == 0
    assert mix_sources(docs, {}).count() == 0 and mix_sources(docs, {"b": 1}).count() == 0


def test_every_count_inverts_the_distribution(spark):
    docs = spark.createDataFrame([(i if i % 11 else None, f"text {i} " * (1 + 5000 * (i == 7)), "ab"[i % 3 == 0]) for i in range(600)], "doc_id bigint, text string, source string")
    drawn = docs.withColumn("u", hashed_uniform(17, F.col("doc_id"), F.xxhash64("text"), F.lit(1))).collect()
    sizes = Counter(r.source for r in drawn)
    want = Counter()
    for r in drawn:
        rate = {"a": 0.25, "b": 0.75}[r.source] * 600 / sizes[r.source]
        count, below = 0, math.exp(-rate)
        while r.u >= below:
            count += 1
            below += math.exp(-rate) * rate**count / math.factorial(count)
        want[r.text] = count
    found = Counter(r.text for r in mix_sources(docs, {"a": 1, "b": 3}).collect())
    assert found == +want
