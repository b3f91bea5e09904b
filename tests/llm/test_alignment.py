"""Token alignment against whole texts encoded and aligned token by token."""

import json
import os
from collections import Counter
from functools import cache
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starling.llm import alignment as A
from starling.llm.jobs import tokenizer_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = [
    (1, None),
    (2, ""),
    (3, " "),
    (4, "  two  spaces \n\n and\ttabs "),
    (5, "é☃𓀀 तरफ़, ŞİRKETİ. 漢字かな　交じり文 ﬁ ½"),
    (6, "a ▁ that is not a space"),
    (7, "<|endoftext|> <s> </s> <0x41> <unk>"),
    (8, "x" * 5000 + " word" * 3000),
    (9, "repeated words, repeated words"),
    (9, "repeated words, repeated words"),
    (None, "no id\x00\x1c \x85   here"),
    (10, "don't  we'll 1234567 +4 (0)\r\n"),
    (11, "👩‍👩‍👧 é ́ x"),
]


@cache
def tokenizers():
    first = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    return first, SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")


def pieces(text):
    """Ids and bytes of both tokenizers for a whole text."""
    first, second = tokenizers()
    letters = A.byte_letters()
    a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text)]
    return a, b


def aligned(text):
    """Groups of ids that cover the same bytes."""
    if not text:
        return []
    a, b = pieces(text)
    if {b"".join(x for _, x in a), b"".join(x for _, x in b)} != {(" " + text).encode()}:
        return []
    groups, i, j, at_a, at_b = [([], [])], 0, 0, 0, 0
    while i < len(a) or j < len(b):
        if at_a <= at_b and i < len(a):
            groups[-1][0].append(a[i][0])
            at_a, i = at_a + len(a[i][1]), i + 1
        else:
            groups[-1][1].append(b[j][0])
            at_b, j = at_b + len(b[j][1]), j + 1
        if at_a == at_b:
            groups.append(([], []))
    return groups[:-1]


def expected(rows):
    found = [(i, aligned(t)) for i, t in rows]
    count = Counter((a[-1], b[-1]) for _, groups in found for a, b in groups)
    highest = Counter()
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    out = []
    for i, groups in found:
        links = [(a[-1], b[-1]) for a, b in groups]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        sizes = [sum(len(g[k]) for g in groups) for k in (0, 1)]
        best = sum(count[p] == highest[p[1]] for p in links)
        out.append((i, *sizes, len(groups), len(links), best, sum(count[p] for p in links), sha256(text.encode()).hexdigest() if text else ""))
    return sorted(out, key=repr)


def report(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'x' as block", "1 as id").repartition(3).write.parquet(f"{folder}/documents.parquet")
    return sorted(map(tuple, tokenizer_alignment(spark, folder).collect()), key=repr)


@pytest.mark.parametrize("block_bytes", [8 << 20, 100])
def test_odd_texts(spark, scratch_dir, monkeypatch, block_bytes):
    monkeypatch.setattr(A, "BLOCK_BYTES", block_bytes)
    assert report(spark, f"{scratch_dir}/odd", ODD) == expected(ODD)


def test_empty_tables_and_texts_without_tokens(spark, scratch_dir):
    assert report(spark, f"{scratch_dir}/none", []) == []
    assert report(spark, f"{scratch_dir}/blank", ODD[:2]) == expected(ODD[:2])


def test_documents(spark, data_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    assert sorted(map(tuple, tokenizer_alignment(spark, f"{data_dir}/sf0.001").collect()), key=repr) == expected(rows)


def test_every_byte_has_one_letter():
    letters = A.byte_letters()
    assert sorted(letters.values()) == list(range(256))
    with open(f"{FOLDER}/byte_bpe_50k.json", encoding="utf-8") as f:
        assert letters.keys() <= json.load(f)["model"]["vocab"].keys()
