"""Connected components of links between integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.session import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every id in the columns ``a`` and ``b`` of ``links``; a component is named by its smallest id.

    Every node names another one of its component, at first its smallest
    neighbour. In each round it looks at the names that its neighbours' names
    have, and takes the smallest; the node that it has named so far takes it
    too, so that all others below that one follow. Chains of names halve in
    each round, and so the rounds grow with the logarithm of a component's
    size, whatever the order of ids along a path. Every round is written out,
    and only the question whether a name has changed reaches the driver.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stage(both.where("a <> b").distinct(), "links")
    names = stage(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component")), "names")
    while True:
        named = names.select(F.col("node").alias("component"), F.col("component").alias("_far"))
        names = names.select("node", "component").join(named, "component")
        far = names.select(F.col("node").alias("b"), "_far")
        nearest = both.join(far, "b").groupBy(F.col("a").alias("node")).agg(F.min("_far").alias("_near"))
        offers = names.join(nearest, "node").select("node", F.col("component").alias("_old"), F.least("_far", "_near").alias("_new"))
        offers = stage(offers, "offers")
        told = offers.groupBy(F.col("_old").alias("node")).agg(F.min("_new").alias("_told"))
        names = offers.join(told, "node", "left").select("node", F.least("_new", "_told").alias("component"), "_old")
        names = stage(names, "names")
        if names.where("component <> _old").isEmpty():
            return names.select("node", "component")
