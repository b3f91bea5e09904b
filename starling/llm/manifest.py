"""Merkle manifest of a dataset: one digest that changes when any row does, and a proof for every row.

Rows are leaves. The leaves of a group, in order, form a tree in which every
run of 16 nodes has one parent; the tops of all groups form one more such tree,
whose top is the root. So a group can be checked without the others.

A row's proof is the digests beside its path to the root. The tree is built
level by level from digests alone. Then the proofs grow by pointer jumping:
every node knows an ancestor and the siblings on the way there, and takes over
what that ancestor knows. Each round doubles the distance, so a tree of d
levels needs about log2(d) joins. Leaves take no part in them: the 16 leaves
of a run share everything from their parent upwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.operators.ordering import asc, number_rows
from starling.session import stage

FAN_OUT = 16
# A node's name: its level above these bits, the number of its first leaf or group below.
_LEVEL_BITS = 48

_STEP = "struct<before: binary, after: binary>"


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 in hex of a row's values.

    A value counts as the length of its text in UTF-8 bytes, a colon and the
    text; a null counts as ``-``. So no two different rows look alike.
    """
    values = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _text(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def fold_proof(digest: Column, proof: Column) -> Column:
    """The root that follows from a leaf's hex digest and its proof."""
    return F.aggregate(proof, digest, lambda below, step: F.sha2(F.concat(_text(step["before"]), below, _text(step["after"])), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 in hex over all digests of a proof in hex, from the leaf's level upwards and left to right."""
    beside = F.transform(proof, lambda step: F.concat(_text(step["before"]), _text(step["after"])))
    return F.sha2(F.array_join(beside, ""), 256)


def _joined(run: Column, digest: str = "digest") -> Column:
    """All digests of a run as one binary value."""
    return F.aggregate(run, F.lit(b""), lambda all, node: F.concat(all, node[digest]))


def _step(run: Column, place: Column, digest: str = "digest") -> Column:
    """The siblings before and after the node at ``place``, counted from 0."""
    before = _joined(F.slice(run, F.lit(1), place), digest)
    after = _joined(F.slice(run, place + 2, F.lit(FAN_OUT)), digest)
    return F.struct(before.alias("before"), after.alias("after"))


def _runs(nodes: DataFrame, level: int, *values: str) -> DataFrame:
    """Parents of each run of nodes ``tree, at, width, first``: a group never has more than 16 rows."""
    run = F.sort_array(F.collect_list(F.struct("at", *values)))
    found = nodes.groupBy("tree", F.floor(F.col("at") / FAN_OUT).alias("run_at")).agg(
        run.alias("run"), F.first("width").alias("width"), F.min("first").alias("first")
    )
    name = F.lit(level).cast("bigint") * (1 << _LEVEL_BITS) + F.col("first")
    return found.select("tree", F.col("run_at").alias("at"), "width", "first", name.alias("node"), "run")


def _hashed(run: Column) -> Column:
    return F.unhex(F.sha2(_text(_joined(run)), 256))


def _climb(nodes: DataFrame, level: int) -> tuple[DataFrame, list[DataFrame], int]:
    """Build trees to their tops; return the tops, each lower node's link to its parent, and the next free level."""
    links, tops = [], []
    while True:
        tops.append(nodes.where("width = 1"))
        below = nodes.where("width > 1")
        if below.isEmpty():
            break
        parents = _runs(below, level, "node", "digest").withColumn("digest", _hashed(F.col("run")))
        parents = stage(parents.withColumn("width", F.ceil(F.col("width") / FAN_OUT)), "manifest-level")
        child = parents.select(F.col("node").alias("up"), "run", F.posexplode("run").alias("place", "child"))
        links.append(child.select("child.node", "up", F.array(_step(F.col("run"), F.col("place"))).alias("path")))
        nodes, level = parents.drop("run"), level + 1
    all_tops = tops[0]
    for more in tops[1:]:
        all_tops = all_tops.unionByName(more)
    return all_tops, links, level


def build_manifest(
    rows: DataFrame,
    digest: Column,
    id_column: str = "doc_id",
    group_column: str = "source",
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per row of ``rows``: its id, leaf, subroot and root digests in hex, its proof, and the columns ``keep``.

    ``digest`` is a row's digest in hex, usually a :func:`row_digest`. Leaves of
    a group stand in rising id order, null ids first; rows with one id are
    ordered by digest, and repeated rows are all leaves. Groups are ordered by
    their UTF-8 bytes, null first. A group of one leaf has that leaf as subroot,
    and a lone group's subroot is the root. An empty table gives no rows. Columns
    in ``keep`` can have any type that has an order.

    ``proof`` lists the siblings before and after the path on every level, as
    binary digests in one value each; :func:`fold_proof` leads from a leaf to the root.
    """
    leaves = rows.select(
        F.col(id_column).alias("id"),
        F.col(group_column).alias("group"),
        F.unhex(digest).alias("digest"),
        F.struct(F.lit(None).cast("int").alias("none"), *[F.col(c).alias(f"value{i}") for i, c in enumerate(keep)]).alias("kept"),
        F.monotonically_increasing_id().alias("row"),
    )
    order = [asc("group", nulls_first=True), asc("id", nulls_first=True), asc("digest"), asc("row")]
    numbered = stage(number_rows(stage(leaves, "manifest-leaves"), order, "number"), "manifest-order")
    groups = numbered.groupBy("group").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("width"))
    groups = stage(number_rows(groups, [asc("first")], "tree"), "manifest-groups")
    placed = numbered.join(groups.withColumnRenamed("group", "_group"), F.col("group").eqNullSafe(F.col("_group")))
    placed = placed.withColumn("at", F.col("number") - F.col("first")).drop("first").withColumnRenamed("number", "first")

    runs = _runs(placed, 1, "id", "group", "digest", "kept")
    own = F.when(F.col("width") == 1, F.col("run")[0]["digest"]).otherwise(_hashed(F.col("run")))
    runs = runs.withColumn("digest", own).withColumn("leaves", F.col("width"))
    runs = stage(runs.withColumn("width", F.ceil(F.col("width") / FAN_OUT)), "manifest-runs")

    subroots, links, level = _climb(runs.select("tree", "at", "width", "first", "node", "digest"), 2)
    # The tops of all groups, in order, are the lowest nodes of the upper tree.
    width = groups.count()
    upper = subroots.select(
        F.lit(0).cast("bigint").alias("tree"), (F.col("tree") - 1).alias("at"), F.lit(width).cast("bigint").alias("width"), F.col("tree").alias("first"), "node", "digest"
    )
    top, more, _ = _climb(upper, level)
    root = top.select(F.lower(F.hex("digest")).alias("digest")).first()
    root = root["digest"] if root else None

    nothing = F.array().cast(f"array<{_STEP}>")
    paths = top.select("node", F.lit(None).cast("bigint").alias("up"), nothing.alias("path"))
    for link in (*links, *more):
        paths = paths.unionByName(link)
    subroot = subroots.select(F.col("node").alias("_top"), F.col("digest").alias("subroot"))
    paths = stage(paths.join(subroot, F.col("node") == F.col("_top"), "left").drop("_top"), "manifest-paths")
    paths = _jump(paths)

    above = paths.select(F.col("node").alias("_node"), F.col("path").alias("_above"), "subroot")
    joined = runs.join(above, runs["node"] == above["_node"])
    leaf = joined.select("run", "leaves", "_above", "subroot", F.posexplode("run").alias("place", "leaf"))
    first = F.when(F.col("leaves") > 1, F.array(_step(F.col("run"), F.col("place")))).otherwise(nothing)
    return leaf.select(
        F.col("leaf.id").alias(id_column),
        _text(F.col("leaf.digest")).alias("leaf"),
        _text(F.col("subroot")).alias("subroot"),
        F.lit(root).cast("string").alias("root"),
        F.concat(first, F.col("_above")).alias("proof"),
        *[F.col("leaf.kept")[f"value{i}"].alias(c) for i, c in enumerate(keep)],
    )


def _jump(paths: DataFrame) -> DataFrame:
    """Let every node take over its ancestor's path and pointer until all have reached the root.

    An ancestor at distance d stands at least d levels higher, so each round
    joins with a table that is 16**d times smaller.
    """
    distance = 1
    while not paths.where("up is not null").isEmpty():
        higher = paths.where(F.col("node") >= (1 + distance) << _LEVEL_BITS)
        ancestor = higher.select(F.col("node").alias("_node"), F.col("up").alias("_up"), F.col("path").alias("_path"), F.col("subroot").alias("_subroot"))
        joined = paths.join(ancestor, paths["up"] == ancestor["_node"], "left")
        longer = F.when(F.col("_node").isNull(), F.col("path")).otherwise(F.concat("path", "_path"))
        paths = stage(joined.select("node", F.col("_up").alias("up"), longer.alias("path"), F.coalesce("subroot", "_subroot").alias("subroot")), "manifest-paths")
        distance *= 2
    return paths
