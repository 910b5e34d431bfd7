"""Current-record selection: keep the first row of each key under a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under ``order``; null keys form one group.

    Planned as ``row_number() = 1``, which Spark turns into a partial
    ``WindowGroupLimit`` before the shuffle, so a key holding a large share of the
    rows is cut down to one row per input partition before it is exchanged.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def record_key(id_col: str, raw_col: str = "raw_json") -> Column:
    """Grouping key for records without an id: each distinct line is its own record."""
    return F.when(F.col(id_col).isNull(), F.col(raw_col))
