"""Merkle manifests against a plain tree builder."""

import zlib
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from starling.llm import manifest as M
from starling.llm.jobs import manifest_audit

DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    values = [row[0], row[3], row[2], row[4], row[1]]
    return hashed(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(level, proofs):
    """The top over ``level``, a list of (digest, leaves below); each leaf's proof grows on the way."""
    while len(level) > 1:
        above = []
        for start in range(0, len(level), 16):
            run = level[start : start + 16]
            for i, (_, below) in enumerate(run):
                for row in below:
                    proofs[row].append(("".join(d for d, _ in run[:i]), "".join(d for d, _ in run[i + 1 :])))
            above.append((hashed(*[d for d, _ in run]), [row for _, below in run for row in below]))
        level = above
    return level[0]


def expected(rows):
    """Per row number: id, leaf, subroot, root, proof digest, root folded from the tampered row, and whether that is the root."""
    order = sorted(range(len(rows)), key=lambda i: ((rows[i][3] or "").encode(), rows[i][3] is not None, rows[i][0] is not None, rows[i][0] or 0, leaf(rows[i])))
    order.sort(key=lambda i: (rows[i][3] is not None, (rows[i][3] or "").encode()))
    proofs, tops, subroot = {i: [] for i in order}, [], {}
    for _, group in groupby(order, key=lambda i: rows[i][3]):
        top = climb([(leaf(rows[i]), [i]) for i in group], proofs)
        tops.append(top)
        subroot |= {i: top[0] for i in top[1]}
    root = climb(tops, proofs)[0]
    out = []
    for i in order:
        doc_id, text, *others = rows[i]
        if doc_id is not None and text is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0:
            text = "".join(c.lower() if c.isascii() else c for c in text)
        folded = leaf((doc_id, text, *others))
        for before, after in proofs[i]:
            folded = hashed(before, folded, after)
        out.append((doc_id, leaf(rows[i]), subroot[i], root, hashed(*[a + b for a, b in proofs[i]]), folded, folded == root))
    return sorted(out, key=repr)


def audit(spark, folder, rows):
    spark.createDataFrame(rows, DDL).selectExpr("*", "'x' as received", "1 as node", "2 as `group`").repartition(3).write.parquet(f"{folder}/documents.parquet")
    return sorted(map(tuple, manifest_audit(spark, folder).collect()), key=repr)


def many(sizes):
    return [(100 * i + 7, f"Text {i} of É {s}", None if i % 9 == 0 else "en", s, i) for s, n in sizes.items() for i in range(n)]


ODD = [(None, "no id", None, None, 1), (None, "no id", None, None, 1), (3, None, "de", None, None), (3, "Twice", "de", "a", 5), (3, "Twice", "de", "a", 5), (3, "other", "de", "a", 5), (9, "", "", "", 0), (1, "Z" * 100000, "en", "é", 2), (2, "-", "-", "Z", -1)]


@pytest.mark.parametrize("rows", [ODD, many({"b": 17, "a": 1, None: 16, "": 2}), many({"hot": 300, "x": 256, "y": 33}), many({"only": 20}), many({f"s{i}": 1 for i in range(40)}), many({"one": 1})])
def test_audit_equals_a_plain_tree(spark, scratch_dir, rows):
    assert audit(spark, f"{scratch_dir}/t", rows) == expected(rows)


def test_empty_tables_give_no_rows(spark, scratch_dir):
    assert audit(spark, f"{scratch_dir}/t", []) == []


def test_one_changed_value_changes_the_root(spark):
    rows = spark.createDataFrame(many({"a": 40, "b": 3}), DDL)
    digest = M.row_digest("doc_id", "text")
    roots = [M.build_manifest(t, digest).select("root").distinct().collect()[0][0] for t in (rows, rows.repartition(5), rows.withColumn("text", F.expr("if(doc_id = 107 and source = 'b', 'x', text)")))]
    assert roots[0] == roots[1] != roots[2]
