"""Quality classifier: histogram gradient-boosted trees over document statistics.

The statistics describe the text alone: shares of character classes, word
lengths, and how much words, word pairs and lines repeat. Trees are grown on
binned statistics of a bounded sample of labelled documents and flattened into
arrays, so that a block of documents walks through all trees level by level
with a few array lookups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.text import TextBlock, find_words, mix, shingles, text_blocks

# Labelled documents that the trees are fitted on at most; they are chosen by a hash of their ids.
SAMPLE_ROWS = 40_000
BINS = 64

# Character classes whose shares are statistics; every other byte is in class 0.
CLASSES = [
    " ", "\t\r", "\n", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", ".", ",", "!", "?",
    ";:", "'\"", "-_", "()[]{}", "<>", "/\\|", "#$%&*+=@^~`",
]


def _classes() -> np.ndarray:
    table = np.zeros(256, np.int64)
    for i, chars in enumerate(CLASSES, 1):
        table[list(chars.encode())] = i
    table[0x80:0xC0] = len(CLASSES) + 1
    table[0xC0:] = len(CLASSES) + 2
    return table


BYTE_CLASS = _classes()
N_CLASSES = len(CLASSES) + 3


def _repeats(keys: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text: the share of distinct keys, and the share of the most frequent one."""
    count = np.diff(first)
    text = np.repeat(np.arange(len(count), dtype=np.uint64), count)
    joint = np.sort((text << np.uint64(40)) | (keys >> np.uint64(24)))
    starts = np.flatnonzero(np.concatenate([[True], joint[1:] != joint[:-1]])) if len(joint) else np.zeros(0, np.int64)
    owner = (joint[starts] >> np.uint64(40)).astype(np.int64)
    most = np.zeros(len(count), np.int64)
    np.maximum.at(most, owner, np.diff(np.append(starts, len(joint))))
    return np.bincount(owner, minlength=len(count)) / np.maximum(count, 1), most / np.maximum(count, 1)


def statistics(block: TextBlock) -> np.ndarray:
    """One row of statistics per text of a block; all of them are defined for an empty text."""
    n, size = len(block), np.diff(block.offsets)
    text = np.repeat(np.arange(n), size)
    shares = np.bincount(text * N_CLASSES + BYTE_CLASS[block.data], minlength=n * N_CLASSES).reshape(n, N_CLASSES)
    words = find_words(block)
    count = np.diff(words.first)
    length = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    squares = np.concatenate([[0], np.cumsum((words.ends - words.starts) ** 2)])
    mean = np.diff(length[words.first]) / np.maximum(count, 1)
    spread = np.sqrt(np.maximum(np.diff(squares[words.first]) / np.maximum(count, 1) - mean**2, 0))
    again = np.zeros(len(words.hashes) + 1, np.int64)
    again[2:] = np.cumsum(words.hashes[1:] == words.hashes[:-1]) if len(words.hashes) else 0
    adjacent = (again[words.first[1:]] - again[np.minimum(words.first[:-1] + 1, words.first[1:])]) / np.maximum(count, 1)
    pairs, pair_first = shingles(words, 2)
    # A line is known by the sum of the hashes of its words and their places in it.
    line_start = np.flatnonzero(np.concatenate([[True], block.data[:-1] == 10])) if len(block.data) else np.zeros(0, np.int64)
    line_start = np.union1d(line_start, block.offsets[:-1][size > 0])
    line = np.searchsorted(line_start, words.starts, "right") - 1
    sums = np.zeros(len(line_start), np.uint64)
    np.add.at(sums, line, mix(words.hashes + np.arange(len(line), dtype=np.uint64) - np.searchsorted(line, line).astype(np.uint64)))
    lines = np.searchsorted(line_start, block.offsets)
    columns = [
        shares / np.maximum(size, 1)[:, None],
        np.log1p(size),
        np.log1p(count),
        mean,
        spread,
        adjacent,
        *_repeats(words.hashes, words.first),
        *_repeats(pairs, pair_first),
        *_repeats(mix(sums), lines),
        count / np.maximum(np.diff(lines), 1),
    ]
    return np.column_stack(columns).astype(np.float32)


@dataclass
class Forest:
    """Boosted trees as arrays. Node ``i`` sends a row to ``child[i] + (x[feature[i]] > cut[i])``; leaves lead to themselves."""

    base: float
    roots: np.ndarray
    depth: int
    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    value: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total = np.full(len(x), self.base)
        if len(self.roots) and len(x):
            node = np.broadcast_to(self.roots, (len(x), len(self.roots))).copy()
            rows = np.arange(len(x))[:, None]
            for _ in range(self.depth):
                node = self.child[node] + (x[rows, self.feature[node]] > self.cut[node])
            total = total + self.value[node].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit_forest(
    x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 5, rate: float = 0.15, least_rows: int = 20, penalty: float = 1.0
) -> Forest:
    """Fit trees to labels 0 and 1 with logistic loss and second-order leaf values.

    Without rows, or with one label only, no tree is grown and every score is
    the smoothed share of label 1.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    roots, feature, cut, child, value = [], [], [], [], []
    if 0 < y.sum() < len(y):
        edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1], method="lower")) for c in x.T]
        bins = np.column_stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T, strict=True)])
        slots = bins + np.arange(x.shape[1]) * BINS
        total = np.full(len(y), base)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-total))
            slope, bend = y - p, p * (1 - p)
            roots.append(len(feature))
            waiting = [(len(feature), np.arange(len(y)), 0)]
            feature.append(0), cut.append(np.inf), child.append(len(child)), value.append(0.0)
            while waiting:
                node, rows, level = waiting.pop()
                g, h = slope[rows].sum(), bend[rows].sum()
                best = _best_split(slots[rows], slope[rows], bend[rows], penalty, least_rows) if level < depth else None
                if best is None:
                    value[node] = float(rate * g / (h + penalty))
                    total[rows] += value[node]
                    continue
                column, place = best
                right = bins[rows, column] > place
                feature[node], cut[node], child[node] = column, float(edges[column][place]), len(feature)
                for part in (rows[~right], rows[right]):
                    waiting.append((len(feature), part, level + 1))
                    feature.append(0), cut.append(np.inf), child.append(len(child)), value.append(0.0)
    arrays = [np.array(a, t) for a, t in ((feature, np.int64), (cut, np.float32), (child, np.int64), (value, np.float64))]
    return Forest(base, np.array(roots, np.int64), depth, *arrays)


def _best_split(slots: np.ndarray, slope: np.ndarray, bend: np.ndarray, penalty: float, least_rows: int) -> tuple[int, int] | None:
    """The column and bin after which parting the rows gains most, or None if nothing is gained."""
    if len(slots) < 2 * least_rows:
        return None
    width, flat = slots.shape[1], slots.ravel()
    shape = (width, BINS)
    g = np.bincount(flat, np.repeat(slope, width), width * BINS).reshape(shape).cumsum(axis=1)
    h = np.bincount(flat, np.repeat(bend, width), width * BINS).reshape(shape).cumsum(axis=1)
    n = np.bincount(flat, minlength=width * BINS).reshape(shape).cumsum(axis=1)
    gain = g**2 / (h + penalty) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + penalty) - g[:, -1:] ** 2 / (h[:, -1:] + penalty)
    gain[(n < least_rows) | (n[:, -1:] - n < least_rows)] = 0
    at = int(gain.argmax())
    return (at // BINS, at % BINS) if gain.flat[at] > 1e-6 else None


def held_out(id_column: str) -> Column:
    """Whether a document's label is kept for measuring: crc32 of its id as text, modulo 3, is 1."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
) -> Forest:
    """Fit the trees to at most ``sample_rows`` labelled documents that are not held out.

    Labels other than 0 and 1 and labels without a document are left out.
    """
    usable = labels.where(~held_out(id_column) & F.col(label_column).isin(0, 1))
    chosen = usable.select(F.col(id_column).alias("_id"), F.col(label_column).cast("double").alias("_label"))
    chosen = chosen.orderBy(F.xxhash64("_id"), "_id", "_label").limit(sample_rows)
    # The sample is bounded by sample_rows, so it can be sent to every task.
    texts = documents.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text")).join(F.broadcast(chosen), "_id")

    def measure(batches):
        for batch in batches:
            for block in text_blocks(batch.column("_text")):
                x = statistics(block)
                rows = slice(block.first, block.first + len(block))
                values = pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_id")[rows], batch.column("_label")[rows], values], names=["_id", "_label", "x"]
                )

    kind = texts.schema["_id"].dataType.simpleString()
    sample = texts.mapInArrow(measure, f"_id {kind}, _label double, x array<float>").toArrow().sort_by("_id")
    if not len(sample):
        return fit_forest(np.zeros((0, 1), np.float32), np.zeros(0))
    x = sample["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(sample), -1)
    return fit_forest(x, sample["_label"].to_numpy())


def score_quality(documents: DataFrame, model: Forest, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """All rows and columns of ``documents`` with the quality score of their whole text; a null text is empty."""
    if score_column in documents.columns:
        raise ValueError(f"documents already has a column {score_column}")
    shared = documents.sparkSession.sparkContext.broadcast(model)
    named = documents.columns.index(text_column)

    def score(batches):
        for batch in batches:
            found = [shared.value.scores(statistics(block)) for block in text_blocks(batch.column(named))]
            scores = pa.array(np.concatenate(found) if found else np.zeros(0))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, score_column])

    return documents.mapInArrow(score, documents.withColumn(score_column, F.lit(None).cast("double")).schema)
