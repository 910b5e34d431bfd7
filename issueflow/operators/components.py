"""Groups of a graph too large for one machine, found by joins and aggregations alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issueflow.session import shared_root


def linked_groups(links: DataFrame) -> DataFrame:
    """The group of every node that is linked with another: ``node`` and ``group``, the smallest node it can reach.

    ``links`` has two columns of one type that can be ordered; their direction doesn't matter, nulls and links of a node
    with itself are ignored.  Each pass moves the larger neighbours of a node, then the smaller ones, to its smallest
    neighbour.  So there are never more links than at first, and long chains shrink by a factor in every pass.
    """
    shared_root(links.sparkSession)
    one, other = (F.col(name) for name in links.columns)
    tree = links.where(one != other).select(F.greatest(one, other).alias("node"), F.least(one, other).alias("group")).distinct().checkpoint()
    while True:
        # Every node below its smallest neighbour, itself included.
        both = tree.union(tree.select("group", "node")).toDF("node", "near")
        lowest = both.groupBy("node").agg(F.min(F.least("node", "near")).alias("lowest")).checkpoint()
        large = both.where("near > node").join(lowest, "node").select(F.col("near").alias("node"), F.col("lowest").alias("group")).distinct().checkpoint()
        parents = large.groupBy("node").agg(F.min("group").alias("parent")).checkpoint()
        small = large.join(parents, "node").where("group <> parent").select(F.col("group").alias("node"), F.col("parent").alias("group"))
        moved = small.union(parents).distinct().checkpoint()
        # Done once every node has one parent that has none itself.
        if moved.count() == parents.count() and moved.join(moved.select(F.col("node").alias("group")), "group", "left_semi").isEmpty():
            return moved
        tree = moved
