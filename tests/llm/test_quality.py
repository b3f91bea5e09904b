"""Quality classifier: held-out accuracy, tree fitting, odd rows."""

import zlib

import numpy as np
import pyarrow as pa

from starling.llm import quality as Q
from starling.llm.jobs import quality_scores
from starling.llm.text import text_blocks


def test_held_out_accuracy(spark, data_dir):
    source = f"{data_dir}/sf0.1"
    scored = quality_scores(spark, source)
    labels = spark.read.parquet(f"{source}/labels.parquet").select("doc_id", "quality")
    rows = scored.join(labels, "doc_id").where("held_out").toPandas()
    assert (rows.doc_id.map(lambda i: zlib.crc32(str(i).encode()) % 3) == 1).all()
    assert ((rows.score >= 0.5) == (rows.predicted == 1)).all()
    good, bad = rows.score[rows.quality == 1].to_numpy(), rows.score[rows.quality == 0].to_numpy()
    ranked = (good[:, None] > bad[None]).mean() + 0.5 * (good[:, None] == bad[None]).mean()
    assert ranked > 0.97
    assert (rows.predicted == rows.quality).mean() > 0.95
    assert scored.count() == spark.read.parquet(f"{source}/documents.parquet").count()


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(6000, 4)).astype(np.float32)
    y = ((x[:, 0] > 0) ^ (x[:, 2] > 0.5)).astype(float)
    forest = Q.fit_forest(x[:4000], y[:4000])
    assert ((forest.scores(x[4000:]) > 0.5) == y[4000:]).mean() > 0.95


def test_trees_equal_a_plain_walk():
    rng = np.random.default_rng(4)
    x = rng.integers(0, 5, (500, 3)).astype(np.float32)
    forest = Q.fit_forest(x, (x.sum(axis=1) > 6).astype(float), trees=5, depth=3)

    def walk(row):
        total = forest.base
        for node in forest.roots:
            while forest.child[node] != node:
                node = forest.child[node] + (row[forest.feature[node]] > forest.cut[node])
            total += forest.value[node]
        return 1 / (1 + np.exp(-total))

    assert np.allclose(forest.scores(x), [walk(r) for r in x])


def test_statistics_of_a_text_do_not_depend_on_its_neighbours():
    texts = ["", None, "One two two.\nOne two two.\n", "é", "\n", "ONE!!! " * 500, "a b c d"]
    together = np.concatenate([Q.statistics(b) for b in text_blocks(pa.array(texts))])
    apart = np.concatenate([Q.statistics(b) for t in texts for b in text_blocks(pa.array([t], pa.string()))])
    assert np.isfinite(together).all() and np.array_equal(together, apart)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, 1), (None, "", 2), (3, "word", 3), (3, "word", 3)], "doc_id bigint, text string, quality int")
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    one = spark.createDataFrame([(1, 1), (3, None), (None, 0), (99, 0)], "doc_id bigint, quality int")
    for labels in (none, one):
        scored = Q.score_quality(docs, Q.fit_quality_model(docs, labels))
        assert scored.columns == ["doc_id", "text", "quality", "score"]
        assert [0 <= r.score <= 1 for r in scored.collect()] == [True] * 4
    assert Q.score_quality(docs.limit(0), Q.fit_quality_model(docs, none)).count() == 0
