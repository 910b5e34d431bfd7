"""Frequent items in one pass, by a sketch of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, share: float, slack: float = 0.001) -> DataFrame:
    """Values holding at least ``share`` of the non-null rows, with estimated counts.

    The sketch never counts too little, and too much by at most 3.5 rows in every
    ``tracked``.  With that below ``slack``, every value with ``share * N`` rows is
    returned, none with fewer than ``(share - slack) * N`` is, and estimates are
    within ``slack * N`` of the truth.
    """
    tracked = math.ceil(4 / slack)
    most = math.ceil(1 / (share - slack))  # no more values than this can hold so many rows
    found = df.where(F.col(column).isNotNull()).agg(
        F.expr(f"approx_top_k({column}, {most}, {tracked})").alias("top"), F.count("*").alias("total"))
    return (found.select("total", F.inline("top")).where(F.col("count") >= F.col("total") * F.lit(share))
            .select(F.col("item").alias(column), F.col("count").alias("estimate")))
