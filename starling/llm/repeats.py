"""Remove byte strings that already occur earlier in the corpus, found with suffix arrays.

Every string of ``length`` bytes has an anchor: its part with the smallest
hash. Equal strings have equal anchors, so anchors decide which strings must
meet, wherever in the corpus they are. Neighbouring strings with one anchor
form a stretch, and stretches take the place of single strings:

1. Stretches are sorted by anchor and content. Of equal stretches, all but the
   earliest only repeat it. A stretch whose anchor has no other content is new.
2. Stretches that share an anchor but differ, as at the ends of a shared
   passage, go to shards by their anchor. Each shard sorts its strings with a
   suffix array, refined by doubling as Larsson and Sadakane do, until strings
   are ordered by their first ``length`` bytes. Of equal strings all but the
   earliest repeat it.
3. An anchor with very many differing stretches, such as the end of a passage
   that a large part of the corpus shares, would fill a shard. Its strings are
   compared one by one instead, by grouping their hashes, so no task holds them
   together.
4. The repeated strings of each document are joined into spans.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.text import TextBlock, mix, powers, text_blocks
from starling.operators.ordering import asc, number_rows
from starling.session import stage

LENGTH = 100
ANCHOR_BYTES = 16
# Text that one suffix array covers, but for stretches of a single anchor, which stay together.
SHARD_BYTES = 4 << 20
# Differing stretches of one anchor that are still compared in one shard.
CROWDED = 20_000
_PLACE_BITS = 24


@dataclass
class Runs:
    """Consecutive starts of strings that share one anchor: first start, how many, the anchor's place and its hash."""

    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    code: np.ndarray


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def anchor_runs(block: TextBlock, length: int = LENGTH, anchor_bytes: int = ANCHOR_BYTES) -> Runs:
    """The anchor of every string of ``length`` bytes inside a text, as runs of neighbouring strings.

    The anchor is the part of ``anchor_bytes`` bytes with the smallest hash,
    the last one of equals. Equal strings have equal anchors at equal places.
    """
    parts, step = [], (1 << _PLACE_BITS) - length
    ends = np.repeat(block.offsets[1:], np.diff(block.offsets))
    for low in range(0, max(len(block.data) - length + 1, 0), step):
        data = block.data[low : low + step + length - 1]
        up, down = powers(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
        n = len(data) - anchor_bytes + 1
        code = mix((sums[anchor_bytes:] - sums[:-anchor_bytes]) * down[:n])
        mask = np.uint64((1 << _PLACE_BITS) - 1)
        least = _sliding_least((code & ~mask) | (mask - np.arange(n, dtype=np.uint64)), length - anchor_bytes + 1)
        anchor = (mask - (least & mask)).astype(np.int64)
        start = np.arange(len(anchor))
        whole = start + low + length <= ends[low : low + len(anchor)]
        start, anchor = start[whole], anchor[whole]
        if len(start):
            new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)]))
            count = np.diff(np.append(new, len(start)))
            parts.append((start[new] + low, count, anchor[new] + low, code[anchor[new]]))
    if not parts:
        none = np.zeros(0, np.int64)
        return Runs(none, none, none, np.zeros(0, np.uint64))
    return Runs(*(np.concatenate(p) for p in zip(*parts, strict=True)))


def stretch_codes(block: TextBlock, runs: Runs, length: int) -> np.ndarray:
    """A hash of each stretch's bytes and of the anchor's place in it."""
    up, down = powers(len(block.data) + 1)
    sums = np.zeros(len(block.data) + 1, np.uint64)
    np.cumsum((block.data.astype(np.uint64) + np.uint64(1)) * up[: len(block.data)], out=sums[1:])
    end = runs.start + runs.count + length - 1
    shape = (runs.anchor - runs.start).astype(np.uint64) << np.uint64(32) | runs.count.astype(np.uint64)
    return mix((sums[end] - sums[runs.start]) * down[runs.start] + mix(shape))


def refine(data: np.ndarray, length: int) -> np.ndarray:
    """Ranks of all places of ``data`` by the ``length`` bytes that follow; equal bytes have equal ranks.

    A place's rank is the number of places that sort before its group. Each
    round doubles the bytes that are ordered and sorts only places that still
    share their group with others. Past the end, bytes count as smallest.
    """
    n = len(data)
    size = min(8, length)
    padded = np.concatenate([data, np.zeros(size, np.uint8)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(size):
        key = (key << np.uint64(8)) | padded[i : i + n]
    rank, place, ordered = np.zeros(n, np.int64), np.arange(n), size
    order = np.argsort(key, kind="stable")
    key = key[order]
    while True:
        # ``order`` holds the open places group by group, ``key`` what now parts them.
        new = np.concatenate([[True], key[1:] != key[:-1]]) if len(key) else np.zeros(0, bool)
        head = np.flatnonzero(new)
        count = np.diff(np.append(head, len(order)))
        rank[order] = np.repeat(place[head], count)
        still = np.repeat(count > 1, count)
        if ordered >= length or not still.any():
            return rank
        order, place = order[still], place[still]
        step = min(ordered, length - ordered)
        behind = order + step
        after = np.where(behind < n, rank[np.minimum(behind, n - 1)] + 1, 0)
        key = (rank[order].astype(np.uint64) << np.uint64(32)) | after.astype(np.uint64)
        sort = np.argsort(key, kind="stable")
        order, key = order[sort], key[sort]
        ordered += step


def repeated_starts(data: np.ndarray, first: np.ndarray, count: np.ndarray, length: int) -> np.ndarray:
    """Whether each string repeats an earlier one.

    Stretch ``i`` has ``count[i]`` strings, the first at ``data[first[i]]``;
    stretches stand in the order of the corpus.
    """
    start = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
    rank = refine(data, length)[start]
    order = np.argsort(rank, kind="stable")
    again = np.zeros(len(start), bool)
    again[order[1:]] = rank[order[1:]] == rank[order[:-1]]
    return again


_MARK = "start bigint, count int, code bigint"


def _stretches(texts: DataFrame, length: int) -> DataFrame:
    """Every stretch of every text: ``code, content, doc, start, count, known``.

    A stretch that repeats an earlier one of the same block of texts is
    ``known`` to do so at once. It gets a code of its own, so however often a
    stretch occurs, few of its rows meet in one task.
    """

    def find(batches):
        for batch in batches:
            doc = batch.column("doc").to_numpy()
            for block in text_blocks(batch.column("text")):
                runs = anchor_runs(block, length)
                text = np.searchsorted(block.offsets, runs.start, "right") - 1
                start, owner = runs.start - block.offsets[text], doc[block.first + text]
                content = stretch_codes(block, runs, length)
                order = np.lexsort((start, owner, content, runs.code))
                known = np.zeros(len(order), bool)
                known[order[1:]] = (runs.code[order[1:]] == runs.code[order[:-1]]) & (content[order[1:]] == content[order[:-1]])
                code = np.where(known, mix(owner.astype(np.uint64) + mix(start.astype(np.uint64))), runs.code)
                yield pa.RecordBatch.from_pydict(
                    {
                        "code": (code >> np.uint64(16)).astype(np.int64),
                        "content": np.where(known, np.uint64(0), content).view(np.int64),
                        "doc": owner,
                        "start": start,
                        "count": runs.count.astype(np.int32),
                        "known": known,
                    }
                )

    return texts.mapInArrow(find, "code bigint, content bigint, doc bigint, start bigint, count int, known boolean")


def _marks(stretches: DataFrame) -> DataFrame:
    """Stretches that matter: copies of an earlier one, and, with their ``code``, those to be compared string by string.

    Rows are read in order, and one row is all that is remembered, so an
    anchor may have any number of stretches.
    """

    def read(batches):
        held = None  # the first stretch of an anchor, until another content shows up
        last = (None, None)
        for batch in batches:
            known = batch.column("known")
            copies = batch.filter(known).select(["doc", "start", "count"])
            yield _with_code(copies, np.zeros(len(copies), np.int64), np.zeros(len(copies), bool))
            batch = batch.filter(pc.invert(known))
            if not batch.num_rows:
                continue
            code, content = batch.column("code").to_numpy(), batch.column("content").to_numpy()
            same_code = np.concatenate([[code[0] == last[0]], code[1:] == code[:-1]])
            same = same_code & np.concatenate([[content[0] == last[1]], content[1:] == content[:-1]])
            lead = np.flatnonzero(~same)  # the first stretch of each content
            follows = same_code[lead]
            # A leading stretch is compared if its anchor has another content before or after it.
            compared = follows.copy()
            compared[:-1] |= follows[1:]
            if held is not None and len(lead) and follows[0]:
                yield held
            table = batch.select(["doc", "start", "count"])
            marked = np.concatenate([np.flatnonzero(same), lead[compared]])
            keep = np.concatenate([np.zeros(same.sum(), bool), np.ones(compared.sum(), bool)])
            yield _with_code(table.take(pa.array(marked)), code[marked], keep)
            if len(lead):
                open_end = not compared[-1]
                held = _with_code(table.slice(int(lead[-1]), 1), code[lead[-1:]], np.ones(1, bool)) if open_end else None
            last = (code[-1], content[-1])

    def _with_code(rows, code, keep):
        return pa.RecordBatch.from_arrays([*rows.columns, pa.array(code, mask=~keep)], names=["doc", "start", "count", "code"])

    ordered = stretches.repartition("code").sortWithinPartitions("code", "content", "doc", "start")
    return stage(ordered.mapInArrow(read, f"doc bigint, {_MARK}"), "marks")


def _compared(marked: DataFrame, shards: int, length: int) -> DataFrame:
    """Runs of repeated strings among the stretches that have to be compared: ``doc, start, count``."""

    def cut(batches):
        for batch in batches:
            rows = []
            for doc, text, marks in zip(*(batch.column(c).to_pylist() for c in ("doc", "text", "marks")), strict=True):
                data = text.encode()
                rows += [
                    (m["code"] % shards, doc, m["start"], m["count"], data[m["start"] : m["start"] + m["count"] + length - 1])
                    for m in marks
                    if m["code"] is not None and not m["crowded"]
                ]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
            names = ["shard", "doc", "start", "count", "data"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    def sort(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc", "ascending"), ("start", "ascending")])
        pieces = table["data"].to_pylist()
        size = np.array([len(p) for p in pieces])
        count, doc, start = (table[c].to_numpy() for c in ("count", "doc", "start"))
        again = repeated_starts(np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(size) - size, count.astype(np.int64), length)
        owner = np.repeat(np.arange(len(count)), count)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        hit = np.flatnonzero(again)
        new = np.flatnonzero(np.concatenate([[True], (hit[1:] != hit[:-1] + 1) | (owner[hit[1:]] != owner[hit[:-1]])])) if len(hit) else hit
        at = hit[new]
        runs = np.diff(np.append(new, len(hit))).astype(np.int32)
        return pa.table({"doc": doc[owner[at]], "start": start[owner[at]] + place[at], "count": runs})

    pieces = marked.select("doc", "text", "marks").mapInArrow(cut, "shard bigint, doc bigint, start bigint, count int, data binary")
    return pieces.groupBy("shard").applyInArrow(sort, "doc bigint, start bigint, count int")


# One random number for each byte value, for a second hash that is independent of the first.
_BYTE_CODES = mix(np.arange(256, dtype=np.uint64) + np.uint64(0x5851F42D4C957F2D))


def _singly_compared(marked: DataFrame, length: int) -> DataFrame:
    """Repeated strings among the stretches of crowded anchors, found by hashes of 128 bits: ``doc, start, count``."""

    def cut(batches):
        for batch in batches:
            parts = [np.zeros((4, 0), np.int64)]
            for doc, text, marks in zip(*(batch.column(c).to_pylist() for c in ("doc", "text", "marks")), strict=True):
                runs = [np.arange(m["start"], m["start"] + m["count"]) for m in marks if m["crowded"]]
                if runs:
                    data, start = np.frombuffer(text.encode(), np.uint8), np.concatenate(runs)
                    up, down = powers(len(data) + 1)
                    codes = []
                    for values in (data.astype(np.uint64) + np.uint64(1), _BYTE_CODES[data]):
                        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[: len(data)], dtype=np.uint64)])
                        codes.append(mix((sums[start + length] - sums[start]) * down[start]).view(np.int64))
                    parts.append(np.stack([*codes, np.full(len(start), doc), start]))
            rows = np.concatenate(parts, axis=1)
            for i in range(0, rows.shape[1], 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(c[i : i + 100_000]) for c in rows], names=["h1", "h2", "doc", "start"])

    some = marked.where(F.exists("marks", lambda m: m["crowded"])).select("doc", "text", "marks")
    strings = some.mapInArrow(cut, "h1 bigint, h2 bigint, doc bigint, start bigint")
    place = F.struct("doc", "start")
    first = strings.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    again = strings.join(first, ["h1", "h2"]).where(place != F.col("first"))
    return again.select("doc", "start", F.lit(1).alias("count"))


def find_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH, crowded: int = CROWDED) -> DataFrame:
    """Per document row: its id, ``n_bytes``, ``spans`` and ``kept_sha256``.

    ``spans`` are the ``(start, end)`` byte ranges, end exclusive, apart and in
    order, that are covered by strings of ``length`` bytes of which an equal one
    starts earlier: in a document with a smaller id, or before it in the same
    one. ``kept_sha256`` is the digest of all other bytes. Texts are read as
    UTF-8; a null text is empty. A null id is the smallest. Rows that share an
    id are ordered by a hash of their texts, and equal rows are one document.
    An empty table gives no rows. Other columns are not read.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    if rows.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 or id is null").isEmpty():
        return _find(rows.select(F.col("id").cast("bigint").alias("doc"), "text"), length, crowded).withColumnRenamed("doc", id_column)
    rows = rows.withColumn("code", F.xxhash64("text"))
    known = number_rows(rows.select("id", "code").distinct(), [asc("id", nulls_first=True), asc("code")], "doc")
    known = known.select(F.col("id").alias("_id"), F.col("code").alias("_code"), "doc")
    numbered = stage(rows.join(known, rows["id"].eqNullSafe(known["_id"]) & (rows["code"] == known["_code"])).select("doc", "id", "text"), "numbered")
    found = _find(numbered.select("doc", "text").dropDuplicates(["doc"]), length, crowded)
    return numbered.select("doc", F.col("id").alias(id_column)).join(found, "doc").drop("doc")


def _find(texts: DataFrame, length: int, crowded: int) -> DataFrame:
    marks = _marks(_stretches(texts, length))
    compared = marks.where("code is not null")
    size = compared.agg(F.sum(F.col("count") + length)).first()[0] or 0
    full = compared.groupBy("code").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > crowded).select("code", F.lit(True).alias("crowded"))
    told = compared.join(stage(full, "crowded"), "code", "left").select(*marks.columns, F.coalesce("crowded", F.lit(False)).alias("crowded"))
    marks = marks.where("code is null").withColumn("crowded", F.lit(False)).unionByName(told)
    gathered = marks.groupBy("doc").agg(F.collect_list(F.struct("start", "count", "code", "crowded")).alias("marks"))
    data = F.col("text").cast("binary")
    joined = texts.join(gathered, "doc", "left").select(
        "doc",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        F.when(F.col("marks").isNull(), F.sha2(data, 256)).alias("kept_sha256"),
        F.when(F.col("marks").isNotNull(), F.col("text")).alias("text"),
        "marks",
    )
    # A text is written out only if something in it may go.
    joined = stage(joined, "marked")
    marked = joined.where("marks is not null")
    more = _compared(marked, max(1, -(-size // SHARD_BYTES)), length).unionByName(_singly_compared(marked, length))
    more = more.groupBy("doc").agg(F.collect_list(F.struct("start", "count")).alias("more"))
    spans = "array<struct<start:bigint,end:bigint>>"

    def join(batches):
        for batch in batches:
            rows = []
            for text, marks, more in zip(*(batch.column(c).to_pylist() for c in ("text", "marks", "more")), strict=True):
                data = text.encode()
                change = np.zeros(len(data) + 1, np.int64)
                for m in [m for m in marks if m["code"] is None] + (more or []):
                    change[m["start"]] += 1
                    change[m["start"] + m["count"] + length - 1] -= 1
                gone = np.cumsum(change[:-1]) > 0
                turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]))).tolist()
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                rows.append(([{"start": a, "end": b} for a, b in zip(turns[::2], turns[1::2], strict=True)], hashlib.sha256(kept).hexdigest()))
            found = pa.array([r[0] for r in rows], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            columns = [batch.column("doc"), batch.column("n_bytes"), found, pa.array([r[1] for r in rows], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc", "n_bytes", "spans", "kept_sha256"])

    cut = marked.join(more, "doc", "left").select("doc", "n_bytes", "text", "marks", "more")
    cut = cut.mapInArrow(join, f"doc bigint, n_bytes bigint, spans {spans}, kept_sha256 string")
    whole = joined.where("marks is null").select("doc", "n_bytes", F.array().cast(spans).alias("spans"), "kept_sha256")
    return cut.unionByName(whole)


def repeat_report(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One digest row per document: bytes, removed bytes, removed spans and the digest of the rest."""
    return found.select(
        id_column,
        "n_bytes",
        F.expr("aggregate(spans, 0L, (n, x) -> n + x.end - x.start)").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        "kept_sha256",
    )
