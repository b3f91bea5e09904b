"""Vectorised access to the words of Arrow text columns.

A word is a maximal run of characters that are ASCII letters or digits, or
lie outside ASCII; A-Z count as a-z. Every byte of a character outside ASCII
is 0x80 or more in UTF-8, so words can be found on bytes with one table.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Text held by one block; numpy working arrays take about 40 times this.
BLOCK_BYTES = 2 << 20

BATCH_ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def limit_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Let Arrow batches of this session hold ``rows`` rows, unless it already has a limit of its own.

    Spark's usual 10,000 rows are made for short values; as many documents fill
    a worker's memory several times over.
    """
    if spark.conf.get(BATCH_ROWS_CONF) == "10000":
        spark.conf.set(BATCH_ROWS_CONF, str(rows))


def free_name(wish: str, taken: Sequence[str]) -> str:
    """A column name like ``wish`` that is not among those taken, in whatever case."""
    names = {name.lower() for name in taken}
    while wish.lower() in names:
        wish += "_"
    return wish


def load_tokenizer(model: str):
    """The tokenizer that a ``tokenizers`` JSON text describes.

    It keeps to one thread: Spark runs a worker on every core, so threads of
    their own would only get into each other's way.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(model)


def _word_bytes() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for low, high in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
        table[low : high + 1] = np.arange(low, high + 1)
    table[0x41:0x5B] = np.arange(0x61, 0x7B)
    return table


# The lower-cased byte for bytes of words, 0 for all others.
WORD_BYTES = _word_bytes()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_POWERS: list[np.ndarray] = []


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash factor and of its inverse, modulo 2**64; a worker keeps the longest tables it has needed."""
    if not _POWERS or len(_POWERS[0]) <= n:
        inverse = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
        _POWERS.clear()
        for base in (_FACTOR, inverse):
            steps = np.full(n + n // 8 + 1, base, np.uint64)
            steps[0] = 1
            _POWERS.append(np.cumprod(steps, dtype=np.uint64))
    return _POWERS[0], _POWERS[1]


@dataclass
class TextBlock:
    """Consecutive texts as one byte array; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a block: byte ranges, 64-bit hashes, and the first word of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of about ``limit`` bytes; null is the empty text.

    A text longer than ``limit`` is a block of its own and stays whole.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if n == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1
        j = min(max(j, i + 1), n)
        yield TextBlock(i, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        i = j


def find_words(block: TextBlock) -> Words:
    """All words of a block with hashes that depend on their lower-cased bytes only."""
    low = WORD_BYTES[block.data]
    n = len(low)
    inside = low != 0
    edge = np.zeros(n + 1, bool)
    edge[block.offsets] = True
    after = np.zeros(n, bool)
    after[1:] = inside[:-1] & ~edge[1:n]
    starts = np.flatnonzero(inside & ~after)
    before = np.zeros(n, bool)
    before[: n - 1] = inside[1:] & ~edge[1:n] if n else False
    ends = np.flatnonzero(inside & ~before) + 1
    up, down = powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(low * up[:n], dtype=np.uint64, out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return Words(starts, ends, hashes, np.searchsorted(starts, block.offsets))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words, and the first shingle of each text.

    A text of fewer words, but not none, has one shingle of all its words.
    """
    count = np.diff(words.first)
    made = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    first = np.concatenate([[0], np.cumsum(made)])
    start = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], made)
    end = np.repeat(words.first[1:], made)
    total = np.zeros(len(start), np.uint64)
    up, _ = powers(size + 1)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    for k in range(size):
        total += np.where(start + k < end, padded[start + k] * up[k + 1], np.uint64(0))
    return mix(total), first
