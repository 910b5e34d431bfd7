"""Intermediate tables in the shared folder, and running totals over a sorted table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from issueflow.session import new_workspace


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared root and read it from there.

    This ends the lineage, so a lost executor costs no recomputation, and gives
    the optimiser the table's true size.
    """
    path = f"{new_workspace(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions_for(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def running_totals(df: DataFrame, order: list[Column], sums: dict[str, str], name: str) -> DataFrame:
    """Sort ``df`` over the cluster and add, per row, the totals of all rows before it.

    ``sums`` maps each new column to the column it adds up.  The sorted rows are
    stored with the number of their partition; one total per partition gives each
    partition its base, so no task sees more than one partition's rows.  Rows get
    the columns ``part`` and ``place`` (position within the partition) too.
    ``order`` must tell all rows apart that may not swap places between runs.
    """
    spread = (df.repartitionByRange(partitions_for(df.sparkSession), *order)
              .sortWithinPartitions(*order)
              .withColumn("part", F.spark_partition_id())
              .withColumn("place", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)))
    spread = stored(spread, name)
    totals = spread.groupBy("part").agg(*[F.sum(v).alias(k) for k, v in sums.items()])
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    bases = totals.select("part", *[F.coalesce(F.sum(k).over(before), F.lit(0)).alias(f"{k}_base") for k in sums])
    within = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    rows = spread.select("*", *[F.coalesce(F.sum(v).over(within), F.lit(0)).alias(k) for k, v in sums.items()])
    return (rows.join(F.broadcast(bases), "part")
            .withColumns({k: F.col(k) + F.col(f"{k}_base") for k in sums})
            .drop(*[f"{k}_base" for k in sums]))
