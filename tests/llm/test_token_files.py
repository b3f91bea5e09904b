"""Token files: exact round trips against the tokenizer applied to whole texts."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starling.llm import token_files as T
from starling.llm.jobs import write_and_read_tokens

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [
    (5, "Ein  Haus,\tdas\r\nsteht — it's 12345 <|endoftext|> é ́x"),
    (3, None),
    (None, "no id"),
    (4, ""),
    (9, "   \n\n "),
    (7, "same"),
    (7, "same"),
    (7, "other"),
    (1, "word " * 60000),
    (2, "x" * 5000 + " ümläut " + "!?" * 300),
    (-4, "a\x1cb c d \x00 İstanbul ΟΔΟΣ"),
]


def expected(rows):
    tokenizer, out, start = Tokenizer.from_file(MODEL), [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        out.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return sorted(out, key=repr)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_round_trip_of_odd_texts(spark):
    docs = spark.createDataFrame(ODD, "doc_id bigint, text string").selectExpr("*", "'x' as start", "1 as id")
    assert rows(write_and_read_tokens(docs, MODEL)) == expected(ODD)
    assert write_and_read_tokens(docs.limit(0), MODEL).count() == 0


def test_word_by_word_equals_whole_texts():
    texts = ["ŞİRKETİ.", "ŞİRKETİ, İ.", "तरफ़, तरफ़.", "<|ENDOFTEXT|>", "A<|EndOfText|>. B", "<|endoftext|> End.", "Plain, words.", "straße. ÉTÉ,", "क़लम İzmir ﬁne ǅ ª K Å words", "alpha " * 150 + "beta's O'Neil x1y"]
    with open(MODEL, encoding="utf-8") as f:
        encoder = T.Encoder(f.read(), 1, by_word=True)
    ids, counts = encoder.encode(texts)
    for text, found in zip(texts, np.split(ids, np.cumsum(counts)[:-1]), strict=True):
        assert found.tolist() == [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 1], text


def test_round_trip_of_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    assert rows(write_and_read_tokens(docs, MODEL)) == expected([(r.doc_id, r.text) for r in docs.collect()])


def test_any_range_of_ids_can_be_read(scratch_dir):
    ids = np.random.default_rng(1).integers(0, 1 << 32, 3 * T.BLOCK_IDS + 17, dtype=np.uint32)
    writer = T.TokenFileWriter(scratch_dir)
    for part in np.split(ids, [5, 5, T.BLOCK_IDS + 9, 3 * T.BLOCK_IDS]):
        writer.add(part)
    writer.close(pa.table({"id": [1], "n_tokens": [len(ids)]}))
    file = T.TokenFile(writer.address)
    for a, b in ((0, len(ids)), (7, 7), (T.BLOCK_IDS - 1, T.BLOCK_IDS + 1), (3 * T.BLOCK_IDS, len(ids))):
        assert np.array_equal(file.ids(a, b), ids[a:b])


def test_an_incomplete_file_is_refused(scratch_dir):
    path = f"{scratch_dir}/broken.tokens"
    with open(path, "wb") as f:
        f.write(T.MARK + bytes(40))
    with pytest.raises(ValueError):
        T.TokenFile(path)
