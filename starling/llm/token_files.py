"""Token ids of a corpus in compact binary files.

A file holds the ids of consecutive documents as blocks of a fixed number of
ids. The four bytes of each id are split into four planes, all first bytes
together, then all second bytes, and so on, and each plane is compressed with
zstandard: the high planes are nearly constant and take next to no room.

Layout: the mark ``TOKPLANE``, the compressed planes, the block index, the
document table as an Arrow stream, and a trailer with the positions of both.
The block index has one row per block: the number of ids, where its planes
start, and the length of each plane. So any range of ids can be read alone.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.llm.storage import create, new_folder, open_file
from starling.llm.text import load_tokenizer, text_blocks
from starling.session import stage

MARK = b"TOKPLANE"
BLOCK_IDS = 1 << 17
INDEX = np.dtype([("ids", "<u8"), ("at", "<u8"), ("planes", "<u8", 4)])
# Words remembered with their ids in one worker. Later words are encoded anew in each block.
CACHED_WORDS = 500_000
CACHED_LENGTH = 64
# Words given to the tokenizer at once.
BATCH_WORDS = 10_000
# Words of letters only that are encoded as one text.
LINE_WORDS = 100


class Encoder:
    """Encodes texts, optionally word by word with remembered words.

    ``by_word`` gives the same ids far sooner, but only for tokenizers that
    drop white space, ignore the case of A-Z outside their added tokens, always
    part ASCII letters from the punctuation after them, and never join what stands on both sides of a
    space or line break.
    """

    def __init__(self, model: str, end_id: int, by_word: bool):
        self.tokenizer, self.end_id, self.by_word = load_tokenizer(model), end_id, by_word
        # A piece never holds a space, so a single space can stand for the end of a document.
        self.place = {" ": 0}
        # Added tokens such as an end mark count in their own case only.
        self.exact = [str(t.content).lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        ending = json.loads(model)["model"].get("end_of_word_suffix")
        names = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.closes = np.array([bool(ending) and n.endswith(ending) for n in names], bool)
        self.pool = np.full(1, end_id, np.uint32)
        self.at, self.count = np.zeros(1, np.int64), np.ones(1, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids of each text with its end id."""
        if not self.by_word:
            found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            parts = [np.array([*x.ids, self.end_id], np.uint32) for x in found]
            return np.concatenate(parts), np.array([len(p) for p in parts], np.int64)
        pieces: list[str] = []
        last = []
        for text in texts:
            if text.isascii():
                lower = text.lower()
                text = text if any(t in lower for t in self.exact) else lower
            pieces += text.replace("\n", " ").split(" ")
            pieces.append(" ")
            last.append(len(pieces))
        known = len(self.at), len(self.pool)
        new = self._learn(set(pieces).difference(self.place))
        index = np.fromiter(map(self.place.__getitem__, pieces), np.int64, len(pieces))
        count = self.count[index]
        ends = np.cumsum(count)
        ids = self.pool[np.repeat(self.at[index] - ends + count, count) + np.arange(ends[-1])]
        if len(self.at) > CACHED_WORDS or any(len(p) > CACHED_LENGTH for p in new):
            for piece in new:
                del self.place[piece]
            self.at, self.count, self.pool = self.at[: known[0]], self.count[: known[0]], self.pool[: known[1]]
        return ids, np.diff(ends[np.array(last) - 1], prepend=0)

    def _learn(self, pieces: set[str]) -> list[str]:
        """Remember the ids of new pieces; return all strings that were added."""
        # Other letters may end in a combining mark once they are normalised, which joins the mark that follows.
        marked = {p: p[:-1] for p in pieces if p[-1:] in (".", ",") and p.isascii() and p[:-1].isalpha()}
        plain = pieces.difference(marked).union(marked.values(), (".", ",")).difference(self.place)
        added = self._add(sorted(plain))
        if marked:
            # ASCII letters and the mark after them are encoded apart, so their ids only need joining.
            first = np.fromiter((self.place[p] for p in marked.values()), np.int64, len(marked))
            mark = np.fromiter((self.place[p[-1]] for p in marked), np.int64, len(marked))
            parts = np.stack([first, mark], axis=1).ravel()
            count = self.count[parts]
            ids = self.pool[np.repeat(self.at[parts] - np.cumsum(count) + count, count) + np.arange(count.sum())]
            added += self._keep(list(marked), ids, count.reshape(-1, 2).sum(axis=1))
        return added

    def _add(self, pieces: list[str]) -> list[str]:
        words = [p for p in pieces if p.isalpha()] if self.closes.any() else []
        for start in range(0, len(words), BATCH_WORDS):
            # Letters are one word to the tokenizer, and its last id says that the word ends, so words can share a text.
            lines = [words[i : i + LINE_WORDS] for i in range(start, min(start + BATCH_WORDS, len(words)), LINE_WORDS)]
            found = [x.ids for x in self.tokenizer.encode_batch_fast(list(map(" ".join, lines)), add_special_tokens=False)]
            # A few letters are taken apart when they are normalised. Their line has more ends than words, and is left out.
            whole = [(line, ids) for line, ids in zip(lines, found, strict=True) if np.count_nonzero(self.closes[ids]) == len(line)]
            ids = np.array(list(chain.from_iterable(ids for _, ids in whole)), np.uint32)
            self._keep(list(chain.from_iterable(line for line, _ in whole)), ids, np.diff(np.flatnonzero(self.closes[ids]), prepend=-1))
        rest = [p for p in pieces if p not in self.place] if words else pieces
        for start in range(0, len(rest), BATCH_WORDS):
            part = rest[start : start + BATCH_WORDS]
            found = [x.ids for x in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            self._keep(part, np.array(list(chain.from_iterable(found)), np.uint32), np.array(list(map(len, found)), np.int64))
        return pieces

    def _keep(self, pieces: list[str], ids: np.ndarray, count: np.ndarray) -> list[str]:
        self.place.update(zip(pieces, range(len(self.at), len(self.at) + len(pieces)), strict=True))
        self.at = np.concatenate([self.at, len(self.pool) + np.cumsum(count) - count])
        self.count = np.concatenate([self.count, count])
        self.pool = np.concatenate([self.pool, ids])
        return pieces


@lru_cache(maxsize=1)
def worker_encoder(model: str, end_id: int, by_word: bool) -> Encoder:
    """The encoder of this Python worker, which keeps its words from task to task."""
    return Encoder(model, end_id, by_word)


class TokenFileWriter:
    """Writes one file; ids may come in pieces of any length."""

    def __init__(self, folder: str):
        self.address, self.out = create(folder, ".tokens")
        self.out.write(MARK)
        self.at, self.ids, self.index = len(MARK), [], []
        self.waiting = self.total = 0
        self.press = zstandard.ZstdCompressor(level=1)

    def add(self, ids: np.ndarray) -> None:
        self.ids.append(ids)
        self.waiting += len(ids)
        self.total += len(ids)
        if self.waiting >= BLOCK_IDS:
            ready = np.concatenate(self.ids)
            whole = len(ready) // BLOCK_IDS * BLOCK_IDS
            for start in range(0, whole, BLOCK_IDS):
                self._write(ready[start : start + BLOCK_IDS])
            self.ids, self.waiting = [ready[whole:]], len(ready) - whole

    def _write(self, ids: np.ndarray) -> None:
        planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
        pressed = [self.press.compress(p.tobytes()) for p in planes]
        self.index.append((len(ids), self.at, [len(p) for p in pressed]))
        for p in pressed:
            self.out.write(p)
            self.at += len(p)

    def close(self, documents: pa.Table) -> None:
        """Write what is left, the block index and the document table with its ``id`` and ``n_tokens`` columns."""
        if self.waiting:
            self._write(np.concatenate(self.ids))
        index = np.array(self.index, INDEX).tobytes()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, documents.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_table(documents)
        self.out.write(index)
        self.out.write(sink.getvalue())
        self.out.write(np.array([self.at, self.at + len(index)], "<u8").tobytes() + MARK)
        self.out.close()


class TokenFile:
    """Reads one file, whole or by ranges of ids."""

    def __init__(self, address: str):
        self.file = open_file(address)
        size = self.file.size()
        tail = self.file.read_at(24, size - 24)
        if tail[16:] != MARK or self.file.read_at(len(MARK), 0) != MARK:
            raise ValueError(f"{address} is not a complete token file")
        index, table = (int(x) for x in np.frombuffer(tail[:16], "<u8"))
        self.index = np.frombuffer(self.file.read_at(table - index, index), INDEX)
        self.documents = pa.ipc.open_stream(self.file.read_at(size - 24 - table, table)).read_all()
        self.unpress = zstandard.ZstdDecompressor()

    def block(self, k: int) -> np.ndarray:
        row = self.index[k]
        data, planes, at = self.file.read_at(int(row["planes"].sum()), int(row["at"])), [], 0
        for length in row["planes"].tolist():
            planes.append(np.frombuffer(self.unpress.decompress(data[at : at + length], int(row["ids"])), np.uint8))
            at += length
        return np.ascontiguousarray(np.stack(planes, axis=1)).view("<u4").ravel()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop``, exclusive, decoding only the blocks that hold them."""
        first, last = start // BLOCK_IDS, -(-stop // BLOCK_IDS)
        if stop <= start:
            return np.zeros(0, "<u4")
        return np.concatenate([self.block(k) for k in range(first, last)])[start - first * BLOCK_IDS : stop - first * BLOCK_IDS]

    def pieces(self) -> Iterator[tuple[int, np.ndarray, bool]]:
        """Each document's ids as ``(row, ids, ends here)``, one block in memory at a time."""
        lengths = self.documents["n_tokens"].to_numpy()
        row, left = 0, int(lengths[0]) if len(lengths) else 0
        for k in range(len(self.index)):
            ids = self.block(k)
            while len(ids):
                part, ids = ids[:left], ids[left:]
                left -= len(part)
                yield row, part, left == 0
                if left == 0:
                    row += 1
                    left = int(lengths[row]) if row < len(lengths) else 0


def write_token_files(
    documents: DataFrame, model: str, end_id: int = 1, id_column: str = "doc_id", text_column: str = "text", by_word: bool = False
) -> DataFrame:
    """Encode every whole text and write the ids in ascending id order; one row per file.

    ``model`` is the content of a ``tokenizers`` JSON file. ``end_id`` follows
    each document. Null texts are empty; null ids come first; rows with one
    id are ordered by text, and repeated rows are all written. The result has
    ``address, position`` (rank of the file among the corpus), ``start`` (ids in
    all files before it), ``n_tokens`` and ``n_documents``; it is empty for an
    empty table. Other columns are not read.
    """
    spark = documents.sparkSession
    folder, shared = new_folder(spark, "tokens"), spark.sparkContext.broadcast(model)

    def write(batches):
        encoder = worker_encoder(shared.value, end_id, by_word)
        writer, tables = None, []
        for batch in batches:
            texts = batch.column("text")
            for block in text_blocks(texts):
                writer = writer or TokenFileWriter(folder)
                rows = slice(block.first, block.first + len(block))
                ids, counts = encoder.encode([t or "" for t in texts[rows].to_pylist()])
                writer.add(ids)
                tables.append(pa.table({"id": batch.column("id")[rows], "n_tokens": pa.array(counts)}))
        if writer:
            writer.close(pa.concat_tables(tables))
            values = [writer.address, TaskContext.get().partitionId(), writer.total, sum(map(len, tables))]
            names = ["address", "position", "n_tokens", "n_documents"]
            yield pa.RecordBatch.from_pydict({n: [v] for n, v in zip(names, values, strict=True)})

    ordered = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    ordered = ordered.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", "text")
    files = stage(ordered.mapInArrow(write, "address string, position bigint, n_tokens bigint, n_documents bigint"), "token-files")
    before = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_digests(files: DataFrame, id_type: str = "bigint", id_column: str = "doc_id") -> DataFrame:
    """Read the files back: per document its id, the ids before it, its number of ids and their CRC-32.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(row["address"])
                sums, crc = [], 0
                for _, ids, ends in file.pieces():
                    crc = zlib.crc32(ids.tobytes(), crc)
                    if ends:
                        sums.append(crc)
                        crc = 0
                counts = file.documents["n_tokens"].to_numpy()
                out = pa.table(
                    {
                        id_column: file.documents["id"],
                        "start": row["start"] + np.cumsum(counts) - counts,
                        "n_tokens": counts,
                        "ids_crc32": pa.array(sums, pa.int64()),
                    }
                )
                yield from out.to_batches(max_chunksize=10_000)

    spread = files.select("address", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(read, f"`{id_column}` {id_type}, start bigint, n_tokens bigint, ids_crc32 bigint")
