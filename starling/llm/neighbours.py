"""Nearest neighbours by vantage-point trees, one per shard of the vectors.

A node of a tree holds a vantage point and splits its vectors into a near and
a far half by their distance to it. By the triangle inequality, a half can't
hold a neighbour closer than the distance of the query's shell to that half.
``relax`` scales that bound: 1 gives exact search, larger values skip more of
the tree and may miss neighbours.

Queries travel in blocks to every shard, each shard returns its nearest few,
and these are merged per query.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
BLOCK_QUERIES = 4096
LEAF_ROWS = 128


@dataclass
class Node:
    """A leaf's rows, or a vantage point with its halves and their distances to it: near at most, far at least."""

    rows: np.ndarray | None = None
    vantage: np.ndarray | None = None
    near: Node | None = None
    far: Node | None = None
    near_most: float = 0.0
    far_least: float = 0.0


class VantagePointTree:
    """Vectors with integer ids, searched by Euclidean distance with ties to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order].astype(np.float64)
        self.squares = (self.vectors**2).sum(axis=1)
        self.root, waiting = Node(), []
        waiting.append((self.root, np.arange(len(ids))))
        while waiting:
            node, rows = waiting.pop()
            # The point farthest from an arbitrary one lies at the rim, where shells part the vectors best.
            distance = self._from(self.vectors[rows[0]], rows) if len(rows) > leaf_rows else np.zeros(1)
            vantage = self.vectors[rows[distance.argmax()]] if len(rows) else None
            distance = self._from(vantage, rows) if len(rows) > leaf_rows else distance
            middle = np.median(distance)
            far = distance > middle if distance.max() > middle else distance >= middle
            if far.all():  # a leaf, or all at one distance
                node.rows = rows
                continue
            node.vantage, node.near, node.far = vantage, Node(), Node()
            node.near_most, node.far_least = float(distance[~far].max()), float(distance[far].min())
            waiting += [(node.near, rows[~far]), (node.far, rows[far])]

    def _from(self, point: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.vectors[rows] - point) ** 2).sum(axis=1))

    def nearest(self, own: np.ndarray, queries: np.ndarray, k: int, relax: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the ``k`` nearest vectors with other ids than the query's own, and their distances; -1 and inf fill up."""
        queries = queries.astype(np.float64)
        state = _Search(self, own, queries, np.full((len(own), k), np.inf), np.full((len(own), k), -1), relax)
        if len(self.ids):
            state.visit(self.root, np.arange(len(own)))
        return state.row, state.distance


@dataclass
class _Search:
    tree: VantagePointTree
    own: np.ndarray
    queries: np.ndarray
    distance: np.ndarray
    row: np.ndarray
    relax: float

    def visit(self, node: Node, asks: np.ndarray) -> None:
        """Look below ``node`` for the queries numbered ``asks``, all at once."""
        if not len(asks):
            return
        if node.rows is not None:
            for start in range(0, len(node.rows), LEAF_ROWS):
                for part in range(0, len(asks), 1024):
                    self._compare(node.rows[start : start + LEAF_ROWS], asks[part : part + 1024])
            return
        d = np.sqrt(((self.queries[asks] - node.vantage) ** 2).sum(axis=1))
        closer = d - node.near_most < node.far_least - d
        self.visit(node.near, asks[closer])
        self.visit(node.far, asks[~closer])
        self.visit(node.far, asks[closer & self._reaches(node.far_least - d, asks)])
        self.visit(node.near, asks[~closer & self._reaches(d - node.near_most, asks)])

    def _reaches(self, gap: np.ndarray, asks: np.ndarray) -> np.ndarray:
        return gap * self.relax <= self.distance[asks, -1] * (1 + 1e-9)

    def _compare(self, rows: np.ndarray, asks: np.ndarray) -> None:
        # Products find the few pairs worth measuring; the distance itself comes from the difference of the vectors.
        tree, q = self.tree, self.queries[asks]
        size = (q**2).sum(axis=1)[:, None] + tree.squares[rows]
        rough = size - 2 * q @ tree.vectors[rows].T
        ask, at = np.nonzero(rough <= self.distance[asks, -1][:, None] ** 2 + 1e-9 * size)
        keep = tree.ids[rows[at]] != self.own[asks[ask]]
        ask, at = ask[keep], rows[at[keep]]
        if not len(ask):
            return
        exact = np.sqrt(((q[ask] - tree.vectors[at]) ** 2).sum(axis=1))
        touched, place = np.unique(ask, return_inverse=True)
        old, k = asks[touched], self.row.shape[1]
        who = np.concatenate([place, np.repeat(np.arange(len(old)), k)])
        far, row = np.concatenate([exact, self.distance[old].ravel()]), np.concatenate([at, self.row[old].ravel()])
        order = np.lexsort((row, far, who))  # rows follow ids
        first = np.searchsorted(who[order], np.arange(len(old)))
        best = order[first[:, None] + np.arange(k)]
        self.distance[old], self.row[old] = far[best], row[best]


def usable(vector: str) -> Column:
    """Whether a vector has a direction: not null, not all zero, every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame,
    queries: Column,
    k: int = 10,
    relax: float = 1.0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """The ``k`` nearest rows of each row for which the condition ``queries`` holds.

    Returns ``query_id, rank, vec_id, score``: rank from 1, nearest first, ties to
    the smaller id; the score is the Euclidean distance in double precision. A
    query with fewer candidates gets them all. Rows with the query's id are no
    candidates; other repeated rows count each. Rows without an id and vectors
    that are not :func:`usable` take no part, and vectors of different lengths
    are never compared. An empty table gives no rows. Other columns are not read.
    """
    chosen = vectors.where(usable(vector_column) & F.col(id_column).isNotNull())
    rows = chosen.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
        F.coalesce(queries, F.lit(False)).alias("asks"),
    ).withColumn("size", F.size("vector"))
    n, asked = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shards, blocks = max(1, -(-n // shard_rows)), max(1, -(-asked // block_queries))
    code = F.xxhash64("id", "vector")
    everyone = rows.select("id", "vector", "size", F.lit(False).alias("asks"), F.pmod(code, F.lit(shards)).alias("shard"), _each(blocks).alias("block"))
    asking = rows.where("asks").dropDuplicates(["id", "vector"])
    asking = asking.select("id", "vector", "size", "asks", _each(shards).alias("shard"), F.pmod(code, F.lit(blocks)).alias("block"))

    def search(table: pa.Table) -> pa.Table:
        ask = table["asks"].to_numpy()
        ids = table["id"].to_numpy()
        data = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        tree = VantagePointTree(ids[~ask], data[~ask])
        found, distance = tree.nearest(ids[ask], data[ask], k, relax)
        query, place = np.nonzero(found >= 0)
        code = table["code"].to_numpy()[ask]
        columns = [ids[ask][query], code[query], tree.ids[found[query, place]], distance[query, place]]
        return pa.table(dict(zip(["query_id", "code", "vec_id", "score"], columns, strict=True)))

    together = everyone.unionByName(asking).withColumn("code", F.xxhash64("vector"))
    found = together.groupBy("size", "shard", "block").applyInArrow(search, "query_id bigint, code bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id", "code").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _each(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
