"""Shards of nearly equal size, cut from running totals of the documents' bytes."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issueflow.llm.tables import running_totals, stored

# Groups of more than this share of a shard are placed one by one; there are at most shards / LARGE_GROUP of them.
LARGE_GROUP = 0.05


def placed_groups(large: list[tuple], shards: int, target: float) -> tuple[list[tuple], list[float]]:
    """A shard for each large group (``group``, ``bytes``), and the bytes placed in each shard.

    The largest group goes first, each to the emptiest shard.  Groups larger than
    a shard have none (null): they are cut like a line of single rows.
    """
    filled, homes = [0.0] * shards, []
    for group, size in sorted(large, key=lambda row: (-row[1], str(row[0]))):
        home = min(range(shards), key=lambda k: filled[k]) if size <= target else None
        homes.append((group, home))
        if home is not None:
            filled[home] += size
    return homes, filled


def _numbered(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``slot``, the place of each row in its ``shard``."""
    laid = running_totals(rows.withColumn("one", F.lit(1)), [F.col("shard"), *order], {"rank": "one"}, "slots")
    firsts = laid.groupBy("shard").agg(F.min("rank").alias("first"))  # one row per shard
    return laid.join(F.broadcast(firsts), "shard").withColumn("slot", F.col("rank") - F.col("first")).drop("first", "rank", "part", "place", "one")


def sharded(rows: DataFrame, shards: int, order: list[Column], group: str | None = None) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in the shard, without gaps) to ``rows``.

    ``rows`` needs a positive ``size``.  Rows are laid out by ``order``, and the line is cut where its running total
    passes each equal share.  With ``group``, rows of one group share a shard unless they exceed it: large groups are
    placed first, and the line of all other rows fills what they leave of each shard.  Null is a group like any other,
    repeated rows each have a slot, and no rows give none.
    """
    if not group:
        laid = running_totals(rows, order, {"before": "size"}, "sharding")
        total = laid.agg(F.max(F.col("before") + F.col("size"))).first()[0] or 1
        cut = laid.withColumn("shard", F.floor(F.col("before") * shards / F.lit(total)).cast("int"))
        return _numbered(cut.drop("before", "part", "place"), order)

    sizes = stored(rows.groupBy(F.col(group).alias("large_group")).agg(F.sum("size").alias("bytes")), "group-sizes")
    total = sizes.agg(F.sum("bytes")).first()[0] or 1
    target = total / shards
    large = [tuple(row) for row in sizes.where(F.col("bytes") > LARGE_GROUP * target).collect()]
    homes, filled = placed_groups(large, shards, target)
    free = [max(0.0, target - size) for size in filled]
    kind = rows.schema[group].dataType
    table = F.array(*[F.struct(F.lit(name).cast(kind).alias("large_group"), F.lit(home).cast("int").alias("home")) for name, home in homes or [(None, None)]])
    known = rows.sparkSession.range(1 if homes else 0).select(F.inline(table))
    rows = stored(rows.join(F.broadcast(known.withColumn("large", F.lit(True))), F.col(group).eqNullSafe(F.col("large_group")), "left").drop("large_group"), "placed")

    # Small groups have one sort key, so none lies across two partitions.
    laid = running_totals(rows.where("home IS NULL"), [F.col(group), *[F.when(F.col("large"), c) for c in order]], {"before": "size"}, "sharding")
    ends = list(accumulate(size * (total - sum(filled)) / (sum(free) or 1) for size in free))[:-1]
    small = laid.where("large IS NULL").withColumn("at", F.min("before").over(Window.partitionBy(group)))
    line = small.unionByName(laid.where("large").withColumn("at", F.col("before"))).drop("before", "part", "place")
    shard = F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end <= F.col("at"))) if ends else F.lit(0)
    cut = line.withColumn("shard", shard).drop("at").unionByName(rows.where("home IS NOT NULL").withColumn("shard", F.col("home")))
    return _numbered(cut.drop("home", "large"), order)
