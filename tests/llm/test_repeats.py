"""Repeated strings against a plain search over all strings."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from starling.llm import repeats as R
from starling.llm.repeats import find_repeats, refine, repeat_report
from starling.llm.text import text_blocks


def expected(rows, length):
    order = lambda r: (r[0] is not None, r[0] or 0)
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=order):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = True
            seen.add(data[i : i + length])
        kept = np.frombuffer(data, np.uint8)[~gone[:-1]].tobytes()
        spans = int((gone[:-1] & ~np.concatenate([[False], gone[:-2]])[: len(data)]).sum()) if data else 0
        out.append((doc_id, len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=repr)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def invented(seed):
    """Texts that share passages of all lengths, with copies, periods and changed letters."""
    rng = random.Random(seed)
    passages = ["".join(rng.choice("abcdé \n") for _ in range(rng.choice((30, 90, 99, 100, 101, 150, 400)))) for _ in range(12)]
    docs = []
    for i in range(120):
        parts = [rng.choice(passages) if rng.random() < 0.6 else "".join(rng.choice("xyzß ") for _ in range(60)) for _ in range(6)]
        text = "".join(parts)
        docs.append(text[: rng.randrange(len(text))] if i % 3 else text)
    docs += [docs[5], docs[5], "ab" * 300, "ab" * 299 + "c", "a" * 99, "a" * 100, "a" * 101, "", None, docs[0] * 3]
    ids = rng.sample(range(-1000, 100_000), len(docs))
    return list(zip(ids, docs))


@pytest.mark.parametrize("length,crowded", [(100, 20_000), (40, 20_000), (100, 3), (40, 0)])
def test_equals_plain_search(spark, length, crowded):
    docs = invented(length)
    table = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 as doc", "2 as spans").repartition(5)
    assert rows(repeat_report(find_repeats(table, length=length, crowded=crowded))) == expected(docs, length)


def test_groups_of_stretches_may_span_batches(spark):
    docs = invented(7)
    table = spark.createDataFrame(docs, "doc_id bigint, text string")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "3")
    try:
        assert rows(repeat_report(find_repeats(table))) == expected(docs, 100)
    finally:
        spark.conf.set(setting, before)


def test_documents(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    assert rows(repeat_report(find_repeats(table))) == expected([(r.doc_id, r.text) for r in table.collect()], 100)


def test_repeated_and_null_ids_and_empty_tables(spark):
    text = "".join(chr(97 + i * i % 26) + str(i) for i in range(80))
    docs = [(None, text), (3, text), (3, text), (4, "own text"), (5, text[:150])]
    found = rows(repeat_report(find_repeats(spark.createDataFrame(docs, "doc_id bigint, text string"))))
    once = expected([docs[0], docs[1], docs[3], docs[4]], 100)
    assert found == sorted([*once, next(r for r in once if r[0] == 3)], key=repr)
    assert find_repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_refined_ranks_follow_the_order_of_strings():
    rng = np.random.default_rng(2)
    data = rng.integers(97, 99, 700, dtype=np.uint8)
    for length in (3, 8, 21, 100):
        strings = [data[i : i + length].tobytes() for i in range(len(data))]
        want = {s: i for i, s in reversed(list(enumerate(sorted(strings))))}
        assert refine(data, length).tolist() == [want[s] for s in strings]


def test_anchors_of_very_long_texts_do_not_depend_on_the_steps_taken(monkeypatch):
    rng = random.Random(5)
    texts = ["".join(rng.choice("ab \n") for _ in range(n)) for n in (7000, 99, 130, 0, 5000)]
    anchors = []
    for bits in (24, 11):
        monkeypatch.setattr(R, "_PLACE_BITS", bits)
        (block,) = text_blocks(pa.array(texts), 1 << 30)
        runs = R.anchor_runs(block)
        anchors.append({s + i: int(a) for s, n, a in zip(runs.start, runs.count, runs.anchor) for i in range(n)})
    assert anchors[0] == anchors[1] and len(anchors[0]) == 6901 + 31 + 4901
