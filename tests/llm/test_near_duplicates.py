"""Near duplicates against all pairs, and signatures against exact similarities."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starling.llm import near_duplicates as D
from starling.operators.components import connected_components
from starling.llm.text import text_blocks

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def shingles(text):
    words = WORD.findall((text or "").lower())
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def similarity(a, b):
    """Probability Jaccard straight from its definition."""
    return sum(1 / sum(max(a[y] / a[x], b[y] / b[x]) for y in a.keys() | b.keys()) for x in a.keys() & b.keys())


def classes(docs, limit=0.8):
    sets = [shingles(t) for _, t in docs]
    name = list(range(len(docs)))
    for i in range(len(docs)):
        for j in range(i):
            if (docs[i][1] or "") == (docs[j][1] or "") or docs[i][0] == docs[j][0] or similarity(sets[i], sets[j]) >= limit:
                name = [name[j] if n == name[i] else n for n in name]
    smallest = {n: min(docs[k][0] for k in range(len(docs)) if name[k] == n) for n in set(name)}
    return sorted((i, smallest[n]) for (i, _), n in zip(docs, name))


def invented(seed, groups=12, copies=9):
    """Groups of texts that differ from a common one in a growing number of words."""
    rng, docs = random.Random(seed), []
    for g in range(groups):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.choice((8, 60, 250)))]
        for c in range(copies):
            own = list(words)
            for _ in range(c * len(words) // 150):
                own[rng.randrange(len(own))] = f"x{rng.randrange(10**6)}"
            docs.append((rng.randrange(10**9), " ".join(own)))
    return docs


ODD = [(1, None), (2, ""), (3, "?!"), (4, "?!"), (5, "..."), (6, "one"), (7, "One!"), (8, "one one"), (8, "?!"), (9, "a b " * 50), (10, "a b " * 60)]


@pytest.mark.parametrize("block", [512, 4])
def test_classes_equal_all_pairs(spark, block):
    docs = invented(1) + ODD
    table = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 as id", "2 as class_id", "3 as component")
    found = D.near_duplicate_classes(table, block_documents=block)
    assert found.columns == ["doc_id", "class_id"]
    assert sorted(map(tuple, found.collect())) == classes(docs)


def test_null_ids_and_empty_tables(spark):
    table = spark.createDataFrame([(None, "same text"), (None, "same text"), (3, "same text")], "doc_id bigint, text string")
    assert sorted(map(tuple, D.near_duplicate_classes(table).collect()), key=repr) == [(3, 3), (None, None), (None, None)]
    assert D.near_duplicate_classes(table.limit(0)).count() == 0


def test_one_row_of_each_class_stays(spark):
    long = " ".join(f"w{i}" for i in range(200))
    load = [(1, "first text", "a"), (2, "second text", None), (5, long, "a"), (4, long + " more", "b")]
    docs = load * 2 + [(None, "no id", "a"), (None, "no id", "a"), (None, "no id", "b"), (None, "another", "a"), (None, "first text", "c")]
    docs += [(7, "same id", "a"), (7, "same id", "b"), (7, "with other text", "a")]
    table = spark.createDataFrame(docs, "doc_id bigint, text string, source string")
    left = D.drop_near_duplicates(table)
    assert left.columns == table.columns
    found = sorted(((r.doc_id, r.text) for r in left.collect()), key=repr)
    want = [(1, "first text"), (2, "second text"), (4, long + " more"), (None, "no id"), (None, "another"), (7, "same id"), (7, "with other text")]
    assert found == sorted(want, key=repr)
    assert sorted(map(tuple, left.collect()), key=repr) == sorted(map(tuple, D.drop_near_duplicates(table.repartition(5)).collect()), key=repr)
    assert D.drop_near_duplicates(table.limit(0)).count() == 0


def test_registers_agree_as_often_as_texts_are_similar():
    rng, texts = random.Random(5), []
    for _ in range(300):
        words = [f"w{rng.randrange(40)}" for _ in range(80)]
        texts += [" ".join(words * 2), " ".join(words + words[rng.randrange(80) :] + ["new"] * rng.randrange(20))]
    gaps = []
    for block in text_blocks(pa.array(texts)):
        items, counts, first = D.weighted_shingles(block)
        found = D.signatures(items, counts, first)
        for i in range(0, len(block), 2):
            a, b = ((items[x:y], counts[x:y]) for x, y in zip(first[i : i + 2], first[i + 1 : i + 3]))
            true = similarity(shingles(texts[block.first + i]), shingles(texts[block.first + i + 1]))
            assert abs(D.probability_jaccard(a, b) - true) < 1e-9
            gaps.append((found[i] == found[i + 1]).mean() - true)
    assert abs(np.mean(gaps)) < 0.01 and np.std(gaps) < 0.045


def test_components_of_long_chains(spark):
    chain = [(i, i + 1) for i in range(100)] + [(500, 200), (300, 500), (7, 7)]
    random.Random(2).shuffle(chain)
    found = dict(map(tuple, connected_components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()))
    assert found == {**{i: 0 for i in range(101)}, 200: 200, 300: 200, 500: 200}
