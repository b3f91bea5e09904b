"""The pipeline as a whole and what each stage keeps."""

import corpus_pipeline as P


def test_stages_keep_and_drop_what_they_should(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{source}/labels.parquet").collect()}
    columns, ids = docs.columns, [{r.doc_id for r in docs.select("doc_id").collect()}]
    for name, apply in P.STAGES[:3]:
        docs = P.stage(apply(spark, docs, source), "test")
        assert docs.columns == columns, name
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert ids[-1] < ids[-2]
    kept = [q for i, q in labels.items() if i in ids[1]]
    good, bad = sum(labels.values()), len(labels) - sum(labels.values())
    assert sum(kept) > 0.97 * good and len(kept) - sum(kept) < 0.2 * bad
    texts = [r.text for r in docs.collect()]
    assert len(set(texts)) == len(texts)
    mixed = P.mix_to_equal_weights(spark, docs, source)
    assert mixed.columns == columns
    assert {r.doc_id for r in mixed.collect()} <= ids[-1]


def test_run_gives_token_digests(spark, data_dir):
    rows = P.run(spark, f"{data_dir}/sf0.001").orderBy("start").collect()
    assert rows and [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]


def test_stages_take_columns_of_any_name(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    names = ("_key", "_parts", "_row", "row", "document", "items", "hits", "n_words", "quality", "_quality", "score", "label", "group")
    clashing = docs.selectExpr("*", *[f"'{n}' as `{n}`" for n in names])
    for name, apply in P.STAGES[:-1]:
        found = apply(spark, clashing, source)
        assert found.columns == clashing.columns, name
        rows = found.collect()
        assert rows and all(r[n] == n for r in rows for n in names), name
