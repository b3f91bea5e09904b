"""Find benchmark passages in documents by Wu-Manber multi-pattern search over words.

Each benchmark item gives the windows of ``window`` consecutive words; an item
with fewer words, but not none, is one window. Windows of equal length form
one matcher. A matcher looks at the last ``block`` words of the place where a
window could end. A shift table says how far the search may jump when those
words end no window; where it may not jump, the windows ending in that block
are compared with the text word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.text import WORD_BYTES, TextBlock, Words, find_words, mix, text_blocks
from starling.session import stage

WINDOW_WORDS = 10
# Benchmark text sent to every task at once. A larger benchmark is searched in several passes.
PASS_BYTES = 16 << 20
# Places searched side by side in one step start this many words apart.
LANE_WORDS = 256

RESULTS = ("n_words", "hits", "items")
HITS = "array<struct<start:bigint,end:bigint>>"


class Matcher:
    """Wu-Manber search for patterns of one length, given as rows of word hashes."""

    def __init__(self, patterns: np.ndarray, texts: list[bytes]):
        self.patterns, self.texts = patterns, texts
        self.length = patterns.shape[1]
        self.block = min(2, self.length)
        self.reach = self.length - self.block + 1
        keys, shifts = [], []
        for end in range(self.block, self.length + 1):
            keys.append(self._keys(patterns[:, end - self.block : end]))
            shifts.append(np.full(len(patterns), self.length - end))
        keys, shifts = np.concatenate(keys), np.concatenate(shifts)
        order = np.lexsort((shifts, keys))
        keys, shifts = keys[order], shifts[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        # A small direct table answers most lookups; its slots keep the smallest shift of all keys that meet there.
        self.bits = np.uint64(64 - max(16, int(len(first)).bit_length() + 4))
        self.shift = np.full(1 << (64 - int(self.bits)), self.reach, np.int64)
        np.minimum.at(self.shift, keys[first] >> self.bits, shifts[first])
        self.buckets = defaultdict(list)
        for i, key in enumerate(self._keys(patterns[:, -self.block :]).tolist()):
            self.buckets[key].append(i)
        self.bucket_keys = np.array(sorted(self.buckets), np.uint64)

    def _keys(self, words: np.ndarray) -> np.ndarray:
        total = words[:, 0].copy()
        for k in range(1, self.block):
            total = mix(total) + words[:, k]
        return mix(total)

    def find(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int]]:
        """``(start word, pattern)`` of every place inside one text whose word hashes equal a pattern's."""
        n = len(hashes)
        if n < self.length:
            return
        # Many lanes advance together; each looks at the window ends of its own stretch of words.
        at = np.arange(self.length - 1, n, LANE_WORDS)
        stop = np.minimum(at + LANE_WORDS, n)
        while len(at):
            keys = self._keys(np.stack([hashes[at - self.block + 1 + k] for k in range(self.block)], axis=1))
            jump = self.shift[keys >> self.bits]
            halt = np.flatnonzero(jump == 0)
            if len(halt):
                place = np.minimum(np.searchsorted(self.bucket_keys, keys[halt]), len(self.bucket_keys) - 1)
                for i in halt[self.bucket_keys[place] == keys[halt]]:
                    start = int(at[i]) - self.length + 1
                    text = np.searchsorted(first, start, "right") - 1
                    if at[i] < first[text + 1]:
                        window = hashes[start : start + self.length]
                        for p in self.buckets[int(keys[i])]:
                            if np.array_equal(self.patterns[p], window):
                                yield start, p
            at = at + np.maximum(jump, 1)
            keep = at < stop
            at, stop = at[keep], stop[keep]


def word_text(block: TextBlock, words: Words, start: int, length: int) -> bytes:
    """The lower-cased words of one window, joined by spaces."""
    pairs = zip(words.starts[start : start + length], words.ends[start : start + length], strict=True)
    return b" ".join(WORD_BYTES[block.data[a:b]].tobytes() for a, b in pairs)


class Benchmark:
    """Matchers for every window of a set of benchmark items."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        owners: dict[bytes, set[str]] = defaultdict(set)
        hashes: dict[bytes, np.ndarray] = {}
        for block in text_blocks(pa.array([text for _, text in items], pa.string())):
            words = find_words(block)
            for i in range(len(block)):
                a, b = int(words.first[i]), int(words.first[i + 1])
                length = min(window, b - a)
                for start in range(a, b - length + 1 if length else a):
                    text = word_text(block, words, start, length)
                    owners[text].add(items[block.first + i][0])
                    hashes[text] = words.hashes[start : start + length]
        self.owners = owners
        lengths = defaultdict(list)
        for text, row in hashes.items():
            lengths[len(row)].append(text)
        self.matchers = [Matcher(np.stack([hashes[t] for t in texts]), texts) for _, texts in sorted(lengths.items())]

    def search(self, block: TextBlock, words: Words) -> tuple[np.ndarray, dict[int, set[str]]]:
        """Which words of a block lie in a benchmark window, and the items found in each text."""
        cover = np.zeros(len(words.hashes) + 1, np.int64)
        found: dict[int, set[str]] = defaultdict(set)
        for matcher in self.matchers:
            for start, pattern in matcher.find(words.hashes, words.first):
                text = matcher.texts[pattern]
                if word_text(block, words, start, matcher.length) == text:
                    cover[start] += 1
                    cover[start + matcher.length] -= 1
                    found[int(np.searchsorted(words.first, start, "right")) - 1] |= self.owners[text]
        return np.cumsum(cover[:-1]) > 0, found


def _passes(benchmark: DataFrame, id_column: str, text_column: str, pass_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """The items in lists of at most about ``pass_bytes``, fetched one list at a time; at least one list, maybe empty."""
    items = benchmark.select(F.col(id_column).cast("string"), F.col(text_column)).where(
        F.col(id_column).isNotNull() & F.col(text_column).isNotNull()
    )
    batch, size = [], 0
    for item, text in items.toLocalIterator():
        batch.append((item, text))
        size += len(text) + 64
        if size >= pass_bytes:
            yield batch
            batch, size = [], 0
    yield batch


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = WINDOW_WORDS,
    pass_bytes: int = PASS_BYTES,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Per document row: ``id, n_words, hits, items`` and the columns named in ``keep``.

    ``hits`` lists the covered stretches as ``(start, end)`` word numbers, end
    exclusive, in order and apart; ``items`` lists the items found, sorted as
    strings. A null text has no words. Repeated rows are searched each on
    their own. Items without an id, text or words match nothing. An empty
    benchmark gives every document empty lists. Columns not named are left
    out, so clashing names do no harm.
    """
    carried = [id_column, *[c for c in keep if c != id_column]]
    found = documents.select(
        *carried,
        F.col(text_column).alias("_text"),
        F.lit(0).cast("bigint").alias("n_words"),
        F.lit(None).cast(HITS).alias("hits"),
        F.lit(None).cast("array<string>").alias("items"),
    )
    before = None
    for items in _passes(benchmark, item_column, item_text_column, pass_bytes):
        if before:
            # What earlier passes found is written out, so that only one part of the benchmark is held at a time.
            found = stage(found, "benchmark-pass")
            before.unpersist()
        before = documents.sparkSession.sparkContext.broadcast(Benchmark(items, window))
        found = _search(found, before)
    return found.drop("_text")


def _search(found: DataFrame, shared: Broadcast) -> DataFrame:
    """Add what one pass finds to the ``hits`` and ``items`` of earlier passes."""

    def run(batches):
        for batch in batches:
            counts, hits, items = [], [], []
            before_hits, before_items = batch.column("hits").to_pylist(), batch.column("items").to_pylist()
            for block in text_blocks(batch.column("_text")):
                words = find_words(block)
                counts += np.diff(words.first).tolist()
                covered, texts = shared.value.search(block, words)
                for i in range(len(block)):
                    row, start = block.first + i, int(words.first[i])
                    hits.append(before_hits[row] or [])
                    items.append(before_items[row] or [])
                    if i in texts:
                        own = covered[start : int(words.first[i + 1])]
                        for x in hits[-1]:
                            own[x["start"] : x["end"]] = True
                        turns = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]))).tolist()
                        hits[-1] = [{"start": a, "end": b} for a, b in zip(turns[::2], turns[1::2], strict=True)]
                        items[-1] = sorted(texts[i].union(items[-1]))
            spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            arrays = [c for name, c in zip(batch.schema.names, batch.columns, strict=True) if name not in RESULTS]
            arrays += [pa.array(counts, pa.int64()), pa.array(hits, spans), pa.array(items, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(arrays, names=batch.schema.names)

    return found.mapInArrow(run, found.schema)


def passage_report(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One digest row per document: words, covered words, items and whether any passage was found."""
    covered = F.expr("aggregate(hits, 0L, (n, x) -> n + x.end - x.start)")
    return found.select(
        id_column,
        "n_words",
        covered.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (covered > 0).alias("contaminated"),
    )

