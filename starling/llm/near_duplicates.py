"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

A document is its shingles of five words, weighted by how often they occur.
Each shingle is a Poisson process whose rate is its weight: arrivals hit random
registers, a register keeps the shingle that arrived first, and a shingle is
done once its next arrival is later than every register's. Two documents agree
in a register with a chance that equals their probability Jaccard similarity.

Documents whose registers agree in a whole band are candidates. Candidates are
gathered into groups, and inside a group the similarity itself is computed.
Groups too large for one task are compared block by block, and each comparison
returns only the links it needs to connect what belongs together, never all
pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.operators.components import connected_components
from starling.llm.text import TextBlock, find_words, mix, shingles, text_blocks
from starling.session import stage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# A pair at the similarity limit shares no band with a chance of (1 - 0.8 ** 6) ** 32, or 6 in 100,000.
BANDS, BAND_REGISTERS = 32, 6
REGISTERS = BANDS * BAND_REGISTERS
# Documents compared with each other in one task.
BLOCK_DOCUMENTS = 512
# Ids sent to every task at most, about 50 MB.
BROADCAST_IDS = 2_000_000

_TEXT_BITS = np.uint64(44)
_SHINGLE = (np.uint64(1) << _TEXT_BITS) - np.uint64(1)


def weighted_shingles(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text in rising order, their counts, and the first shingle of each text."""
    hashes, first = shingles(find_words(block), SHINGLE_WORDS)
    text = np.repeat(np.arange(len(block), dtype=np.uint64), np.diff(first))
    joint, count = np.unique((text << _TEXT_BITS) | (hashes >> (np.uint64(64) - _TEXT_BITS)), return_counts=True)
    return joint & _SHINGLE, count, np.searchsorted(joint >> _TEXT_BITS, np.arange(len(block) + 1, dtype=np.uint64))


def signatures(items: np.ndarray, weights: np.ndarray, first: np.ndarray) -> np.ndarray:
    """ProbMinHash registers, one row per text: the shingle that arrived first in each; 0 for a text without shingles."""
    n = len(first) - 1
    owner = np.repeat(np.arange(n), np.diff(first))
    best = np.full(n * REGISTERS, np.inf)
    winner = np.zeros(n * REGISTERS, np.uint64)
    item, rate, time = items, weights.astype(np.float64), np.zeros(len(items))
    number, batch = 0, 1
    while len(item):
        # A few arrivals of every shingle still running; batches grow, as few shingles run long.
        steps = np.arange(number + 1, number + batch + 1, dtype=np.uint64)
        drawn = mix(item[:, None] * np.uint64(0xD6E8FEB86659FD93) + steps * np.uint64(0xA0761D6478BD642F))
        gaps = -np.log(((drawn >> np.uint64(11)) + np.uint64(1)).astype(np.float64) * 2.0**-53)
        times = time[:, None] + np.cumsum(gaps, axis=1) / rate[:, None]
        register = ((mix(drawn) >> np.uint64(32)) * np.uint64(REGISTERS) >> np.uint64(32)).astype(np.int64)
        slot, arrival = (owner[:, None] * REGISTERS + register).ravel(), times.ravel()
        early = np.flatnonzero(arrival < best[slot])
        slot, arrival = slot[early], arrival[early]
        np.minimum.at(best, slot, arrival)
        won = arrival == best[slot]
        winner[slot[won]] = item[early[won] // batch]
        running = times[:, -1] < best.reshape(n, REGISTERS).max(axis=1)[owner]
        item, rate, owner, time = item[running], rate[running], owner[running], times[running, -1]
        number, batch = number + batch, min(2 * batch, 32) if number else 1
    return winner.reshape(n, REGISTERS)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; equal keys mean equal registers in the same band."""
    parts = signature.reshape(len(signature), BANDS, BAND_REGISTERS)
    key = np.arange(BANDS, dtype=np.uint64)[None] + np.zeros((len(signature), 1), np.uint64)
    for i in range(BAND_REGISTERS):
        key = mix(key + parts[:, :, i])
    return key.view(np.int64)


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact similarity of two weighted sets, each given as rising items and their counts.

    It is the chance that both sets draw the same item when every item's time
    follows an exponential distribution with its weight as rate.
    """
    items, at_a, at_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    if not len(items):
        return 0.0
    wa, wb = a[1][at_a].astype(np.float64), b[1][at_b].astype(np.float64)
    only_a, only_b = a[1].sum() - wa.sum(), b[1].sum() - wb.sum()
    total = 0.0
    ratios, which = np.unique(wa / wb, return_inverse=True)
    for i, ratio in enumerate(ratios):
        total += wa[which == i].sum() / (only_a + ratio * only_b + np.maximum(wa, ratio * wb).sum())
    return float(total)


class _Groups:
    """Disjoint sets of numbers."""

    def __init__(self, n: int):
        self.above = list(range(n))

    def find(self, i: int) -> int:
        while self.above[i] != i:
            self.above[i] = self.above[self.above[i]]
            i = self.above[i]
        return i

    def join(self, i: int, j: int) -> bool:
        i, j = self.find(i), self.find(j)
        self.above[max(i, j)] = min(i, j)
        return i != j


def compare(texts: pa.Array, sides: np.ndarray, groups: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Links that connect all pairs of at least ``similarity`` inside each group.

    In a group whose texts have sides 0 and 1, only pairs across are compared.
    """
    sets, prints = [], []
    for block in text_blocks(texts):
        items, counts, first = weighted_shingles(block)
        sets += [(items[a:b], counts[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
        prints.append(signatures(items, counts, first))
    prints = np.concatenate(prints)
    # Registers agree in this share of cases at least, but for 1 pair in about 10 million.
    likely = similarity - 5.2 * np.sqrt(similarity * (1 - similarity) / REGISTERS)
    joined, links = _Groups(len(sets)), []
    order = np.argsort(groups, kind="stable")
    for members in np.split(order, np.flatnonzero(np.diff(groups[order])) + 1):
        apart = sides[members].any() and not sides[members].all()
        for k, i in enumerate(members):
            others = members[sides[members] == 1] if apart else members[k + 1 :]
            if (apart and sides[i] == 1) or not len(others):
                continue
            alike = (prints[others] == prints[i]).mean(axis=1)
            for j in others[np.flatnonzero(alike >= likely)[np.argsort(-alike[alike >= likely], kind="stable")]]:
                if joined.find(i) != joined.find(j) and probability_jaccard(sets[i], sets[j]) >= similarity:
                    joined.join(i, j)
                    links.append((int(i), int(j)))
    return links


def near_duplicate_classes(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = SIMILARITY, block_documents: int = BLOCK_DOCUMENTS
) -> DataFrame:
    """One row per document row: its id and ``class_id``, the smallest id of its class.

    Documents are in one class if a chain of pairs of at least ``similarity``,
    or of equal texts, connects them. A null text is empty; texts without words
    are alike only if they are equal. Rows that share an id are one document. A
    null id gets a null class. An empty table gives no rows. Other columns are
    not read.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(F.col(id_column).cast("bigint").alias("id"), text.alias("text"))
    coded = rows.where("id is not null").select("id", "text", F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2"))

    def sketch(batches):
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                items, counts, first = weighted_shingles(block)
                keys = band_keys(signatures(items, counts, first))
                part = slice(block.first, block.first + len(block))
                full = np.flatnonzero(np.diff(first) > 0)
                ends = np.zeros(len(block) + 1, np.int32)
                ends[full + 1] = BANDS
                bands = pa.ListArray.from_arrays(pa.array(np.cumsum(ends, dtype=np.int32)), pa.array(keys[full].ravel()))
                yield pa.RecordBatch.from_arrays([*[batch.column(c)[part] for c in ("id", "h1", "h2")], bands], names=["id", "h1", "h2", "bands"])

    sketched = stage(coded.mapInArrow(sketch, "id bigint, h1 bigint, h2 bigint, bands array<bigint>"), "sketches")
    # Equal texts are one from here on: the document with the smallest id stands for all.
    copies = sketched.groupBy("h1", "h2").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    known = sketched.select("id", "h1", "h2").join(copies, ["h1", "h2"], "left").select("id", F.coalesce("first", "id").alias("first"))
    known = stage(known, "texts")
    alone = sketched.join(copies, ["h1", "h2"], "left").where("first is null or first = id")

    keys = alone.select("id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("lead"), F.max("id").alias("last")).where("lead < last")
    # A document has one lead per band at most. It is linked to the smallest, and that one to the others: documents of
    # one group name the same leads, so these links are few.
    leads = keys.join(shared, "key").groupBy("id").agg(F.collect_set("lead").alias("leads"), F.array_min(F.collect_set("lead")).alias("b"))
    linked = leads.select(F.explode(F.concat("leads", F.array("id"))).alias("a"), "b").where("a <> b").distinct()
    candidates = connected_components(linked)
    links = _verified(rows, candidates, similarity, block_documents)
    # A row whose id also has another text connects the classes of both.
    repeated = known.where("first <> id").select(F.col("id").alias("a"), F.col("first").alias("b"))
    chained = repeated.join(known.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), F.col("a") == F.col("id"), "left_semi")
    classes = connected_components(links.unionByName(chained))
    named = known.join(classes, known["first"] == classes["node"], "left").select("id", F.coalesce("component", "first").alias("class_id"))
    nameless = rows.where("id is null").select("id", F.lit(None).cast("bigint").alias("class_id"))
    return named.unionByName(nameless).withColumnRenamed("id", id_column)


def drop_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """All columns of one row of each class of near duplicates: the one with the smallest id.

    Null ids come last, and a hash of all columns decides between equal ids.
    Only texts make rows alike: different texts that share an id all stay.
    """
    # A row travels as one value, so that no name of its columns can clash.
    keyed = documents.select(F.struct("*").alias("row"), _row_hash(documents).alias("_row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = stage(keyed.groupBy("_row").agg(F.first("id").alias("_id"), F.count(F.lit(1)).alias("_n")), "row-ids")
    classes = near_duplicate_classes(keyed, "_row", "text", similarity).distinct()
    others = classes.where(F.col("class_id") != F.col("_row"))
    members = stage(others.unionByName(others.select(F.col("class_id").alias("_row"), "class_id").distinct()), "class-members")
    order = F.struct(F.col("_id").isNull().alias("none"), F.col("_id").alias("id"), F.col("_row").alias("row"))
    kept = members.join(rows, "_row").groupBy("class_id").agg(F.min(order)["row"].alias("_kept"))
    gone = stage(members.join(kept, "class_id").where("_row <> _kept").select("_row"), "near-duplicates")
    left = keyed.select("row", "_row").join(gone, "_row", "left_anti")
    repeated = rows.where("_n > 1").select("_row")
    if not repeated.isEmpty():
        # Rows that are equal in all columns can't be told apart by a key, so one of each is taken.
        once = left.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
        left = left.join(repeated, "_row", "left_anti").unionByName(once)
    return left.select("row.*")


def _row_hash(documents: DataFrame) -> Column:
    """A hash of all columns; nulls count with their place, and maps, which have no hash, as JSON."""
    values = [F.to_json(F.struct(f.name)) if "map<" in f.dataType.simpleString() else F.col(f.name) for f in documents.schema]
    return F.xxhash64(*values, *[F.col(name).isNull() for name in documents.columns])


def _verified(rows: DataFrame, candidates: DataFrame, similarity: float, block_documents: int) -> DataFrame:
    """Links ``a, b`` between candidates of one group whose exact similarity reaches the limit."""
    sizes = candidates.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    placed = candidates.join(sizes, "component").withColumn("blocks", F.ceil(F.col("n") / block_documents))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    # Small groups share a task; block i of a large one meets every other block once.
    count = candidates.count()
    bins = max(1, -(-count // block_documents))
    meets = F.explode(F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1), lambda j: F.struct(F.least(block, j).alias("i"), F.greatest(block, j).alias("j"))))
    placed = placed.select("node", "component", "blocks", block.alias("block"), meets.alias("pair"))
    own = F.when(F.col("blocks") > 1, F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(bins)))
    placed = placed.select("node", "component", (F.col("blocks") > 1).alias("large"), own.alias("bin"), "pair.i", "pair.j", (F.col("pair.i") < F.col("block")).cast("int").alias("side"))

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        ids = table["node"].to_numpy()
        found = compare(table["text"].combine_chunks(), table["side"].to_numpy(), table["component"].to_numpy(), similarity)
        return pa.table({"a": pa.array([ids[i] for i, _ in found], pa.int64()), "b": pa.array([ids[j] for _, j in found], pa.int64())})

    if count <= BROADCAST_IDS:
        # Texts that are no candidates then stay where they are; beyond the limit, all texts are shuffled to the join.
        rows = rows.join(F.broadcast(candidates.select(F.col("node").alias("id"))), "id", "left_semi")
    texts = rows.join(placed, rows["id"] == placed["node"]).select("node", "component", "large", "bin", "i", "j", "side", "text")
    return stage(texts.groupBy("large", "bin", "i", "j").applyInArrow(link, "a bigint, b bigint"), "verified")
