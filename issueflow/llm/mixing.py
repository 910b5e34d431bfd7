"""Mix sources to target weights along a curriculum that changes during training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issueflow.llm.tables import running_totals

WORDS = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 2


def targets(sources: DataFrame, share: float) -> DataFrame:
    """Add ``target`` to sources with a ``weight`` and a ``source_size``.

    Targets share out ``share`` times all sizes by weight.  None exceeds
    ``MAX_REPEATS`` times its source's size; what a capped source leaves goes to
    the others by weight.  Sources in order of size per weight are capped up to
    the first one that its share of the rest doesn't fill.
    """
    # One row per source, never one per document.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "source")
    earlier, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    cap = F.col("source_size") * MAX_REPEATS
    rest = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum(cap).over(earlier), F.lit(0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    level = (sources.withColumn("level", rest / weights)
             .withColumn("free", F.when(cap > F.col("level") * F.col("weight"), F.struct(F.col("source_size") / F.col("weight"), "source", "level"))))
    level = level.withColumn("level", F.min("free").over(everything)["level"])
    return level.withColumn("target", F.least(cap.cast("double"), F.coalesce(F.col("level") * F.col("weight"), cap.cast("double")))
                            ).drop("level", "free")


def progress(demand: Column, slope: Column) -> Column:
    """The share of training after which a source has given out the share ``demand`` of its words.

    A source's weight changes linearly from 1 - ``slope`` to 1 + ``slope`` times
    its mean.  Its integral up to time t is (1 - slope) t + slope t^2; this is the
    inverse, in the form that also holds for a slope of 0.
    """
    start = 1 - slope
    return 2 * demand / (start + F.sqrt(start * start + 4 * slope * demand))


def mixed(docs: DataFrame, weights: DataFrame, share: float = 1.5, seed: int = 0) -> DataFrame:
    """Choose how often each document is trained on, and when.

    ``docs`` needs ``doc_id``, ``source`` and ``size``; ``weights`` needs
    ``source``, ``weight`` (positive) and ``slope`` (-1 to 1, the change of the
    weight during training).  Adds ``source_size``, ``target``, ``taken`` (size
    times uses) and ``positions``: one time between 0 and 1 per use.  A source
    goes through its documents in a fixed random order, again from the start once
    all are used, until its target is met.  Documents without words have no use.
    """
    rank = F.xxhash64("doc_id", F.lit(seed))
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    same = sizes["source"].eqNullSafe(weights["source"])
    plan = targets(sizes.join(weights, same).select(sizes["*"], "weight", "slope"), share)
    # Sources lie one after the other, so a source's own total starts where the smaller ones end.
    before = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    plan = plan.withColumn("base", F.coalesce(F.sum("source_size").over(before), F.lit(0))).withColumnRenamed("source", "name")
    rows = running_totals(docs, [F.col("source").asc_nulls_last(), rank, F.col("doc_id")], {"before": "size"}, "mixing")
    rows = rows.join(plan, F.col("source").eqNullSafe(F.col("name")))
    # A document is used in pass k if its middle lies within the target.
    middle = F.col("before") - F.col("base") + F.col("size") / 2
    uses = F.filter(F.transform(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1)), lambda k: k * F.col("source_size") + middle),
                    lambda at: (at < F.col("target")) & (F.col("size") > 0))
    rows = rows.withColumn("uses", uses)
    return (rows.withColumn("taken", F.col("size") * F.size("uses"))
            .withColumn("positions", F.transform("uses", lambda at: progress(at / F.col("target"), F.col("slope"))))
            .drop("name", "base", "before", "part", "place", "uses", "weight", "slope"))


def cycled_weights(docs: DataFrame, cycle: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """A weight for each source, in order of its name with null last, repeating ``cycle``.

    Heavy sources fade during training and light ones rise.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    choice = F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int"))
    slope = F.when(choice == max(cycle), -0.5).when(choice == min(cycle), 0.5).otherwise(0.0)
    return docs.select("source").distinct().withColumn("weight", choice).withColumn("slope", slope)


def word_count(text: Column) -> Column:
    """The number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")
