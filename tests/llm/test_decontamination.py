"""Passage search against a plain search over word lists."""

import hashlib
import re

from starling.llm.decontamination import find_benchmark_passages, passage_report

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, window=10):
    out = []
    for doc_id, text in docs:
        have, hit, names = words(text), set(), set()
        for item, item_text in items:
            want = words(item_text)
            size = min(window, len(want))
            for k in range(len(want) - size + 1 if size and item is not None else 0):
                for at in range(len(have) - size + 1):
                    if have[at : at + size] == want[k : k + size]:
                        hit |= set(range(at, at + size))
                        names.add(str(item))
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        out.append((doc_id, len(have), len(hit), len(names), digest, bool(hit)))
    return sorted(out, key=repr)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


ITEMS = [
    (1, "The quick brown fox jumps over the lazy dog while seven cats watch from the old wall"),
    (2, "Élan vital, ça va?"),
    (10, "seven cats watch from the old wall and nobody says a single word about it"),
    (3, "x"),
    (4, ""),
    (5, None),
    (None, "nobody says a single word"),
    (1, "again the same item holds another text with at least ten words in it"),
]
LONG = " ".join(f"w{i % 97}" for i in range(5000))
DOCS = [
    (1, "So: THE QUICK, brown fox-jumps over the lazy dog while seven cats watch from the old wall and nobody says"),
    (2, "the quick brown fox jumps over the lazy"),
    (3, None),
    (4, ""),
    (5, "élan VITAL ça va"),
    (6, "Élan vital ça va x X x"),
    (7, LONG + " fox jumps over the lazy dog while seven cats watch from the old " + LONG),
    (7, "x"),
    (7, "x"),
    (None, "dog while seven cats watch from the old wall and nobody says a single word about it"),
    (8, "the quick brown fox jumps"),
    (9, "over the lazy dog while"),
]


def test_equals_plain_search_in_one_or_many_passes(spark):
    docs = spark.createDataFrame(DOCS, "doc_id bigint, text string").selectExpr("*", "1 as n_words", "2 as item_id")
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    for pass_bytes in (1 << 20, 100):
        assert rows(passage_report(find_benchmark_passages(docs, items, pass_bytes=pass_bytes))) == expected(DOCS, ITEMS)


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id bigint, text string")
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert rows(passage_report(find_benchmark_passages(docs, items))) == expected(DOCS, [])
    assert find_benchmark_passages(docs.limit(0), items).count() == 0


def test_repetitive_texts(spark):
    docs = [(i, " ".join("ab"[(i * j) % 3 % 2] for j in range(40))) for i in range(30)]
    items = [(i, " ".join("ab"[j % (i + 2) == 0] for j in range(12 + i))) for i in range(4)]
    found = find_benchmark_passages(
        spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")
    )
    assert rows(passage_report(found)) == expected(docs, items)
