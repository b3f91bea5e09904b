"""Exact search for the largest inner products.

Vectors are dealt to shards by descending length, so the longest ones meet the
queries first and soon give every query a score to beat. By the
Cauchy-Schwarz inequality, no vector of a shard can score more than the length
of the query times that of the shard's longest vector; a query only travels to
shards where this could still be enough.

Inside a shard, vectors are rotated onto the axes of a singular value
decomposition, which gather most of each product in the first few coordinates.
The product of these, plus the product of what is left of both lengths, bounds
the whole score. Queries and vectors without any pair that may count are then
left out, and the rest is computed in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.operators.ordering import asc, desc, number_rows
from starling.session import stage

SHARD_ROWS = 8192
BLOCK_QUERIES = 2048
# Vectors compared with all remaining queries at once.
STEP_ROWS = 512
# Bounds are raised by this share of the lengths' product, far more than rounding can take away.
_SLACK = 1e-9

_FOUND = "query_id bigint, code bigint, vec_id bigint, score bigint"


class InnerProductIndex:
    """Integer vectors with ids, searched for the largest products with ties to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        length = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        order = np.lexsort((ids, -length))
        self.ids, self.vectors, self.length = ids[order], vectors[order], length[order]
        unit = self.vectors / np.maximum(self.length, 1)[:, None]
        # The axes of the decomposition are those of the matrix of second moments.
        _, axes = np.linalg.eigh(unit.T @ unit)
        self.axes = axes[:, ::-1]
        self.head = max(1, vectors.shape[1] // 4)
        rotated = self.vectors @ self.axes
        self.front = rotated[:, : self.head]
        self.rest = np.sqrt((rotated[:, self.head :] ** 2).sum(axis=1))

    def search(self, own: np.ndarray, queries: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query rows, vector ids and scores of each query's ``k`` best, as far as they reach ``least``.

        Vectors with the query's own id are no candidates.
        """
        scores, found = np.full((len(own), k), np.iinfo(np.int64).min), np.full((len(own), k), -1)
        least = least.astype(np.float64)
        rotated = queries @ self.axes
        front, rest = rotated[:, : self.head], np.sqrt((rotated[:, self.head :] ** 2).sum(axis=1))
        length = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
        asks = np.arange(len(own))
        for start in range(0, len(self.ids), STEP_ROWS):
            # Later vectors are no longer than this one, so a query that it can't serve is done.
            asks = asks[length[asks] * self.length[start] * (1 + _SLACK) >= least[asks]]
            if not len(asks):
                break
            rows = np.arange(start, min(start + STEP_ROWS, len(self.ids)))
            bound = front[asks] @ self.front[rows].T
            bound += np.outer(rest[asks], self.rest[rows]) + _SLACK * np.outer(length[asks], self.length[rows])
            may = bound >= least[asks][:, None]
            some, rows = asks[may.any(axis=1)], rows[may.any(axis=0)]
            product = self._products(queries, some, rows, length)
            hit = (product >= least[some][:, None]) & (self.ids[rows] != own[some][:, None])
            if hit.sum() > 4 * k * len(some) and len(rows) > k:
                # Early on nearly everything would count; the best of these vectors alone set a higher limit.
                limit = np.partition(np.where(hit, product, -np.inf), len(rows) - k, axis=1)[:, len(rows) - k]
                hit &= product >= limit[:, None]
            ask, row = np.nonzero(hit)
            score, ask, row = product[ask, row].astype(np.int64), some[ask], rows[row]
            touched, place = np.unique(ask, return_inverse=True)
            who = np.concatenate([place, np.repeat(np.arange(len(touched)), k)])
            score, row = np.concatenate([score, scores[touched].ravel()]), np.concatenate([row, found[touched].ravel()])
            ids = np.where(row < 0, np.iinfo(np.int64).max, self.ids[row])
            # Reversed bits put the largest score first without an overflow.
            order = np.lexsort((ids, ~score, row < 0, who))
            best = order[np.searchsorted(who[order], np.arange(len(touched)))[:, None] + np.arange(k)]
            scores[touched], found[touched] = score[best], row[best]
            full = found[touched, -1] >= 0
            least[touched[full]] = np.maximum(least[touched[full]], scores[touched[full], -1])
        query, place = np.nonzero(found >= 0)
        return query, self.ids[found[query, place]], scores[query, place]

    def _products(self, queries: np.ndarray, asks: np.ndarray, rows: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whole scores; floating point numbers hold them exactly below 2**53, which no part of a product exceeds."""
        kind = np.float64 if length[asks].max(initial=0) * self.length[rows].max(initial=0) < 2**52 else np.int64
        return queries[asks].astype(kind) @ self.vectors[rows].astype(kind).T


def whole_numbers(vector: Column, scale: float) -> Column:
    """Each component times ``scale``, rounded down; null if the vector or a component is null or no finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint")))


def largest_products(
    vectors: DataFrame,
    queries: Column,
    k: int = 20,
    scale: float = 64,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that meets the condition ``queries``.

    Vectors count as :func:`whole_numbers`, so scores are exact as long as they
    fit into 64 bits. Returns
    ``query_id, rank, vec_id, score``: rank from 1, largest score first, ties to
    the smaller id. A query with fewer candidates gets them all. Rows with the
    query's id are no candidates; other repeated rows count each. Rows without
    an id or a usable vector take no part, and vectors of different lengths are
    never compared. An empty table gives no rows. Other columns are not read.
    """
    usable = vectors.select(
        F.col(id_column).cast("bigint").alias("id"),
        whole_numbers(F.col(vector_column), scale).alias("vector"),
        F.coalesce(queries, F.lit(False)).alias("asks"),
    ).where("id is not null and vector is not null and size(vector) > 0")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    rows = usable.select("*", length.alias("length"), F.size("vector").alias("size"), F.xxhash64("vector").alias("code"), F.monotonically_increasing_id().alias("row"))
    rows = stage(rows, "products-vectors")
    ranked = number_rows(rows, [asc("size"), desc("length"), asc("id"), asc("row")], "number", range_keys=3)
    # A shard holds vectors of one size only.
    shard = F.floor((F.col("number") - 1) / shard_rows) * (1 << 32) + F.col("size")
    ranked = stage(ranked.withColumn("shard", shard).drop("number", "row"), "products-ranked")
    shards = stage(ranked.groupBy("size", "shard").agg(F.max("length").alias("longest")), "products-shards")
    asking = ranked.where("asks").dropDuplicates(["id", "vector"]).select("id", "code", "vector", "size", "length")

    # The longest vectors go first.
    start = shards.groupBy("size").agg(F.min("shard").alias("shard"))
    first = _searched(ranked, asking.join(start, "size").withColumn("least", F.lit(-(2**63))), k, block_queries)
    first = stage(first, "products-first")
    reached = first.groupBy(F.col("query_id").alias("id"), "code").agg(F.min("score").alias("worst"), F.count(F.lit(1)).alias("n"))
    asking = asking.join(reached, ["id", "code"], "left")
    asking = asking.withColumn("least", F.when(F.col("n") >= k, F.col("worst")).otherwise(F.lit(-(2**63))))
    later = shards.join(start.withColumnRenamed("shard", "_start"), "size").where("shard > _start").drop("_start")
    meets = F.col("length") * F.col("longest") * (1 + _SLACK) >= F.col("least")
    second = _searched(ranked, asking.join(later, "size").where(meets), k, block_queries)

    order = Window.partitionBy("query_id", "code").orderBy(F.desc("score"), "vec_id")
    best = first.unionByName(second).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")


def _searched(vectors: DataFrame, asking: DataFrame, k: int, block_queries: int) -> DataFrame:
    """Search the shard named in each row of ``asking``; many queries of one shard are dealt to several tasks."""
    asking = stage(asking.select("id", "code", "vector", "shard", "least"), "products-queries")
    blocks = asking.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / block_queries).alias("blocks"))
    everyone = vectors.join(blocks, "shard").select(
        "id", "code", "vector", "shard", F.lit(None).cast("bigint").alias("least"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block")
    )
    asked = asking.join(blocks, "shard").withColumn("block", F.pmod(F.xxhash64("id", "code"), F.col("blocks"))).drop("blocks")

    def search(table: pa.Table) -> pa.Table:
        asks = table["least"].combine_chunks().is_valid().to_numpy(zero_copy_only=False)
        ids, code = table["id"].to_numpy(), table["code"].to_numpy()[asks]
        data = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        query = np.zeros(0, np.int64)
        vec_id = score = query
        if asks.any() and not asks.all():
            index = InnerProductIndex(ids[~asks], data[~asks])
            query, vec_id, score = index.search(ids[asks], data[asks], k, table["least"].filter(pa.array(asks)).to_numpy())
        return pa.table({"query_id": ids[asks][query], "code": code[query], "vec_id": vec_id, "score": score})

    return everyone.unionByName(asked).groupBy("shard", "block").applyInArrow(search, _FOUND)
