"""Connected components of a large graph, found by joins and aggregations alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issueflow.llm.tables import stored


def _settled(edges: DataFrame) -> bool:
    """Whether every child has one parent and no parent is itself a child."""
    parents = edges.groupBy(F.col("child").alias("node")).agg(F.count("*").alias("n"))
    tops = edges.select(F.col("parent").alias("node"), F.lit(1).alias("top")).distinct()
    return parents.join(tops, "node", "left").where("n > 1 OR top = 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id: (``id``, ``component``), without ids that are smallest.

    ``links`` has two columns ``a`` and ``b``.  Each pass hangs the larger
    neighbours of every node below its smallest neighbour, then does the same for
    its smaller neighbours.  Edges never multiply, and passes grow with the
    logarithm of the longest chain.  Ids with very many neighbours are one side of
    a plain join of two stored tables, which adaptive execution splits.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent"))
                   .distinct(), "links")
    while not _settled(edges):
        ends = edges.union(edges.select("parent", "child")).toDF("node", "other")
        least = stored(ends.groupBy("node").agg(F.min(F.least("node", "other")).alias("least")), "links")
        raised = stored(ends.where("other > node").join(least, "node")
                        .select(F.col("other").alias("child"), F.col("least").alias("parent")).distinct(), "links")
        tops = stored(raised.groupBy("child").agg(F.min("parent").alias("top")), "links")
        lowered = raised.join(tops, "child").where("parent <> top").select(F.col("parent").alias("child"), "top")
        edges = stored(lowered.union(tops).toDF("child", "parent").distinct(), "links")
    return edges.toDF("id", "component")
