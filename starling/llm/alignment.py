"""How the tokens of two tokenizers line up, and which tokens stand for each other.

Every text is encoded by a byte-level tokenizer (A) and a sentencepiece model
(B). Both report where each token lies in the text. These spans are coarse cuts:
a character may be split over several tokens, and then the bytes that a token
stands for tell where it really ends. Where tokens of both end at the same byte,
the text is cut into groups, and the two tokens that end there are linked.

Neither tokenizer joins what stands on both sides of a single space, so each
distinct word of a block of texts is encoded and aligned once. Blocks are
written out with their words and links. How often a pair of ids is linked is
summed over the corpus, and every block then gets the sums of its own pairs.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.text import load_tokenizer, text_blocks
from starling.session import stage

# The space between two words begins the second one.
_CUT = re.compile(r"(?<=\S) (?=\S)")
_SPACE = "▁"
BLOCK_BYTES = 4 << 20
# Letters of distinct words encoded at once: the tokenizers return an object for every token.
STEP_LETTERS = 1 << 18
# Aligned words that a worker remembers from block to block, about 100 MB.
KNOWN_WORDS = 300_000


def byte_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: printable Latin-1 stands for itself, the rest follows from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """The bytes and the decimal digits of every token id."""

    def __init__(self, tokens: list[bytes]):
        self.size = np.array([len(t) for t in tokens], np.int64)
        self.at = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        digits = [str(i).encode() for i in range(len(tokens))]
        self.digits = np.array(digits).view(np.uint8).reshape(len(tokens), -1) if tokens else np.zeros((0, 1), np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        return self.data[_ranges(self.at[ids], self.size[ids])]


def _ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``start`` and hold ``count`` numbers, one after another."""
    ends = np.cumsum(count)
    return np.repeat(start - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)


def _byte_ends(start: np.ndarray, end: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Where tokens end, from their spans and the number of bytes they stand for.

    A token whose span has as many bytes as the token ends with its span. Any
    other one holds a part of a character: it is measured from the last token
    before it that is whole.
    """
    total = np.cumsum(size)
    whole = end - start == size
    last = np.maximum.accumulate(np.where(whole, np.arange(len(size)), -1))
    return np.where(last < 0, total, end[last] + total - total[last])


@dataclass
class Words:
    """Aligned words: numbers of tokens, groups and links, the groups as text, and the linked ids one word after another."""

    counts: np.ndarray
    groups: list[bytes]
    a: np.ndarray
    b: np.ndarray
    good: np.ndarray

    @staticmethod
    def joined(parts: list[Words]) -> Words:
        arrays = [np.concatenate([getattr(p, name) for p in parts]) for name in ("counts", "a", "b", "good")]
        return Words(arrays[0], list(chain.from_iterable(p.groups for p in parts)), *arrays[1:])

    def take(self, index: np.ndarray) -> Words:
        links = self.counts[:, 3]
        link = _ranges((np.cumsum(links) - links)[index], links[index])
        return Words(self.counts[index], [self.groups[i] for i in index.tolist()], self.a[link], self.b[link], self.good[index])


class Aligner:
    """Both tokenizers, given as the content of their files."""

    def __init__(self, byte_model: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.first = load_tokenizer(byte_model)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=piece_model)
        letters = byte_letters()
        names = [self.first.id_to_token(i) or "" for i in range(self.first.get_vocab_size())]
        self.a = Vocabulary([bytes(letters[c] for c in n) if all(c in letters for c in n) else n.encode() for n in names])
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.b = Vocabulary([bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace(_SPACE, " ").encode() for i, p in enumerate(pieces)])
        self.place: dict[str, int] = {}
        none = np.zeros(0, np.int64)
        self.known = Words(np.zeros((0, 4), np.int64), [], none, none, none.astype(bool))
        # A piece across a space would tie words together.
        self.by_word = not any(re.search(f"[^{_SPACE}]{_SPACE}", p) for p in pieces)

    def words(self, text: str) -> list[str]:
        return (_CUT.split(text) if self.by_word else [text]) if text else []

    def align(self, words: list[str]) -> Words:
        """Align words, each with a space before it; words that a tokenizer does not keep byte by byte have no tokens."""
        new = [w for w in words if w not in self.place]
        ends = np.cumsum(np.fromiter(map(len, new), np.int64, len(new)))
        cuts = np.flatnonzero(np.diff(ends // STEP_LETTERS, prepend=-1)).tolist()
        both = Words.joined([self.known, *[self._align(new[i:j]) for i, j in zip(cuts, [*cuts, len(new)][1:], strict=True)]]) if new else self.known
        place = self.place | dict(zip(new, range(len(self.place), len(self.place) + len(new)), strict=True)) if new else self.place
        found = both.take(np.fromiter(map(place.__getitem__, words), np.int64, len(words)))
        if len(place) <= KNOWN_WORDS and ends[-1:].sum() <= 16 * KNOWN_WORDS:
            self.place, self.known = place, both
        return found

    def _align(self, words: list[str]) -> Words:
        n = len(words)
        spaced = [" " + w for w in words]
        data = "".join(spaced).encode("utf-8")
        byte = np.frombuffer(data, np.uint8)
        letter = np.append(np.flatnonzero((byte & 0xC0) != 0x80), len(byte))
        letters = np.fromiter(map(len, spaced), np.int64, n)
        first_letter = np.cumsum(letters) - letters
        start = letter[first_letter]
        size = np.append(start[1:], len(byte)) - start

        found = self.first.encode_batch(spaced, add_special_tokens=False)
        n_a = np.fromiter(map(len, found), np.int64, n)
        a = np.fromiter(chain.from_iterable(x.ids for x in found), np.int64, n_a.sum())
        spans = np.fromiter(chain.from_iterable(chain.from_iterable(x.offsets for x in found)), np.int64, 2 * len(a)).reshape(-1, 2)
        a_start, a_end = letter[spans + np.repeat(first_letter, n_a)[:, None]].T
        found = self.second.encode(words, num_threads=1, return_type="offset_mapping", return_bytes=True)
        n_b = np.fromiter((len(x["ids"]) for x in found), np.int64, n)
        b = np.fromiter(chain.from_iterable(x["ids"] for x in found), np.int64, n_b.sum())
        spans = np.fromiter(chain.from_iterable(chain.from_iterable(x["offsets"] for x in found)), np.int64, 2 * len(b)).reshape(-1, 2)
        # These spans leave out the space that the model puts before a word.
        opens = np.zeros(len(b), bool)
        opens[(np.cumsum(n_b) - n_b)[n_b > 0]] = True
        b_start, b_end = (spans + np.repeat(start + 1, n_b)[:, None]).T
        b_start = b_start - opens

        good = self._kept(a, n_a, self.a, byte, start, size) & self._kept(b, n_b, self.b, byte, start, size)
        keep_a, keep_b = np.repeat(good, n_a), np.repeat(good, n_b)
        a, a_start, a_end, n_a = a[keep_a], a_start[keep_a], a_end[keep_a], n_a * good
        b, b_start, b_end, n_b = b[keep_b], b_start[keep_b], b_end[keep_b], n_b * good
        # Words without tokens leave a gap between the good ones, so ends are counted within the good words.
        moved = np.cumsum(size * good) - size * good - start
        a_end = _byte_ends(a_start + np.repeat(moved, n_a), a_end + np.repeat(moved, n_a), self.a.size[a])
        b_end = _byte_ends(b_start + np.repeat(moved, n_b), b_end + np.repeat(moved, n_b), self.b.size[b])

        place_b = np.minimum(np.searchsorted(b_end, a_end), max(0, len(b) - 1))
        closes_a = b_end[place_b] == a_end if len(b) else np.zeros(0, bool)
        at_a, at_b = np.flatnonzero(closes_a), place_b[closes_a]
        closes_b = np.zeros(len(b), bool)
        closes_b[at_b] = True
        links = np.bincount(np.repeat(np.arange(n), n_a)[at_a], minlength=n)
        return Words(np.stack([n_a, n_b, links, links], axis=1), self._written(a, b, closes_a, closes_b, n_a, n_b), a[at_a], b[at_b], good)

    @staticmethod
    def _kept(ids: np.ndarray, count: np.ndarray, vocabulary: Vocabulary, byte: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether the tokens of each word stand for exactly the word's bytes."""
        n = len(count)
        word = np.repeat(np.arange(n), count)
        good = np.bincount(word, vocabulary.size[ids], n).astype(np.int64) == size
        same = vocabulary.joined(ids[good[word]]) == byte[_ranges(start[good], size[good])]
        wrong = np.repeat(np.flatnonzero(good), size[good])[~same]
        good[wrong] = False
        return good

    def _written(self, a: np.ndarray, b: np.ndarray, closes_a: np.ndarray, closes_b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> list[bytes]:
        """Each word's groups as ``a1,a2|b1;``: ids of both tokenizers in decimal digits."""
        group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
        groups = int(closes_a.sum())
        in_a, in_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)
        before_a, before_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
        width = max(self.a.digits.shape[1], self.b.digits.shape[1]) + 1
        text = np.zeros((len(a) + len(b), width), np.uint8)
        at_a, at_b = np.arange(len(a)) + before_b[group_a], np.arange(len(b)) + (before_a + in_a)[group_b]
        text[at_a, : self.a.digits.shape[1]], text[at_b, : self.b.digits.shape[1]] = self.a.digits[a], self.b.digits[b]
        text[at_a, -1], text[at_b, -1] = np.where(closes_a, ord("|"), ord(",")), np.where(closes_b, ord(";"), ord(","))
        shown = text != 0
        ends = np.concatenate([[0], np.cumsum(shown.sum(axis=1))])[np.concatenate([[0], np.cumsum(n_a + n_b)])].tolist()
        data = text[shown].tobytes()
        return [data[i:j] for i, j in zip(ends[:-1], ends[1:], strict=True)]


@lru_cache(maxsize=1)
def worker_aligner(byte_model: str, piece_model: bytes) -> Aligner:
    """The aligner of this Python worker, which it keeps from task to task."""
    return Aligner(byte_model, piece_model)


_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_BLOCK = "block string, documents binary, words binary, pairs array<bigint>, times array<bigint>"


def _packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def _aligned_block(aligner: Aligner, ids: pa.Array, texts: list[str]) -> dict:
    """One row for a block of texts: its documents with their words by number, each word's links, and the sums of its pairs."""
    parts = [aligner.words(t) for t in texts]
    length = np.fromiter(map(len, parts), np.int64, len(parts))
    place: dict[str, int] = {}
    index = np.fromiter((place.setdefault(w, len(place)) for w in chain.from_iterable(parts)), np.int32, length.sum())
    words = aligner.align(list(place))
    owner = np.repeat(np.arange(len(texts)), length)
    # A document is left without tokens if one of its words is.
    bad = np.zeros(len(texts), bool)
    bad[owner[~words.good[index]]] = True
    index, length = index[~bad[owner]], length * ~bad
    owner = np.repeat(np.arange(len(texts)), length)
    ends = np.concatenate([[0], np.cumsum(length)]).tolist()
    digests = [sha256(b"".join(map(words.groups.__getitem__, index[i:j].tolist()))[:-1]).hexdigest() if j > i else "" for i, j in zip(ends[:-1], ends[1:], strict=True)]
    counts = {name: np.bincount(owner, words.counts[index, i], len(texts)).astype(np.int64) for i, name in enumerate(_COUNTS)}
    pair, links = (words.a << 32) | words.b, words.counts[:, 3]
    pairs, which = np.unique(pair, return_inverse=True)
    times = np.bincount(which, np.repeat(np.bincount(index, minlength=len(links)), links), len(pairs)).astype(np.int64)
    documents = pa.table({"id": ids, **counts, "groups_sha256": digests, "words": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(index))})
    held = pa.table({"pair": which.astype(np.int32), "word": np.repeat(np.arange(len(links), dtype=np.int32), links)})
    return {"block": uuid.uuid4().hex, "documents": _packed(documents), "words": _packed(held), "pairs": pairs, "times": times}


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Texts with their ids in blocks of about :data:`BLOCK_BYTES`; a longer text is a block of its own."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            if texts and size + len(block.data) > BLOCK_BYTES:
                yield pa.concat_arrays(ids), texts
                ids, texts, size = [], [], 0
            rows = slice(block.first, block.first + len(block))
            ids.append(batch.column("id")[rows])
            texts += [t or "" for t in batch.column("text")[rows].to_pylist()]
            size += len(block.data)
    if texts:
        yield pa.concat_arrays(ids), texts


@dataclass
class Alignment:
    """The aligned corpus in blocks, and how often each pair of ids is linked in it."""

    blocks: DataFrame
    pairs: DataFrame
    id_type: str


def align_tokenizers(documents: DataFrame, byte_model: str, piece_model: bytes, id_column: str = "doc_id", text_column: str = "text") -> Alignment:
    """Encode every text, with a space before it, by both tokenizers and link the tokens that end together.

    ``pairs`` has ``a, b, n`` and ``best``: ids of both tokenizers, the number
    of their links in the corpus, and whether no other ``a`` has more with this
    ``b``. Null and empty texts have no tokens, nor have texts that one of the
    tokenizers doesn't keep byte by byte. Repeated rows count each.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast((byte_model, piece_model))

    def encode(batches):
        for ids, texts in _gathered(batches):
            row = _aligned_block(worker_aligner(*shared.value), ids, texts)
            yield pa.RecordBatch.from_pydict({name: pa.array([value], pa.list_(pa.int64()) if name in ("pairs", "times") else None) for name, value in row.items()})

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    blocks = stage(rows.mapInArrow(encode, _BLOCK), "aligned-blocks")
    sums = blocks.select(F.explode(F.arrays_zip("pairs", "times")).alias("x")).groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.times").alias("n"))
    sums = stage(sums.select("pair", F.shiftright("pair", 32).alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b"), "n"), "aligned-pairs")
    highest = sums.groupBy("b").agg(F.max("n").alias("highest"))
    pairs = stage(sums.join(highest, "b").select("pair", "a", "b", "n", (F.col("n") == F.col("highest")).alias("best")), "aligned-best")
    return Alignment(blocks, pairs, dict(rows.dtypes)["id"])


def alignment_report(alignment: Alignment, id_column: str = "doc_id") -> DataFrame:
    """Per document: numbers of tokens, groups and links, how well the links are known in the corpus, and a digest of the groups.

    ``n_best`` counts links whose pair is the most frequent one of its ``b``,
    ties included; ``count_sum`` adds up the pairs' frequencies over the links.
    """
    blocks = alignment.blocks
    asked = blocks.select(F.col("block").alias("asks"), F.posexplode("pairs").alias("place", "pair"))
    known = asked.join(alignment.pairs.select("pair", "n", "best"), "pair").select("asks", "place", "n", "best")

    def finish(key: tuple, block: pa.Table, known: pa.Table) -> pa.Table:
        documents, links = _unpacked(block["documents"][0].as_py()), _unpacked(block["words"][0].as_py())
        known = known.sort_by("place")
        pair, word = links["pair"].to_numpy(), links["word"].to_numpy()
        lists = documents["words"].combine_chunks()
        index, owner = lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        size = max(word.max(initial=-1), index.max(initial=-1)) + 1
        out = documents.select(["id", *_COUNTS])
        for name, values in (("n_best", known["best"].to_numpy().astype(np.int64)), ("count_sum", known["n"].to_numpy())):
            # Whole sums, as floating point numbers lose units beyond 2**53.
            per_word, per_text = np.zeros(size, np.int64), np.zeros(len(lists), np.int64)
            np.add.at(per_word, word, values[pair])
            np.add.at(per_text, owner, per_word[index])
            out = out.append_column(name, pa.array(per_text))
        return out.append_column("groups_sha256", documents["groups_sha256"]).rename_columns([id_column, *out.column_names[1:], "groups_sha256"])

    numbers = ", ".join(f"{name} bigint" for name in (*_COUNTS, "n_best", "count_sum"))
    whole = blocks.select("block", "documents", "words").groupBy("block")
    return whole.cogroup(known.groupBy("asks")).applyInArrow(finish, f"`{id_column}` {alignment.id_type}, {numbers}, groups_sha256 string")
