"""Exact medians that do not gather a whole group into one task.

``F.median`` keeps every distinct value of a group in one task's memory, which
fails when one group holds a large share of the rows.  Here a mergeable sketch
(``percentile_approx``, computed with partial aggregation) brackets each
group's middle ranks; rows below the bracket are only counted, and just the
values inside the bracket, a small slice of the group, are ranked exactly.

The sketch misses a rank by at most n / accuracy, and is exact while n is at most
``accuracy``.  The bracket reaches three times that error to either side of the
middle, so it always holds the middle ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 2000


def _join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on group keys where a null key matches a null key (null groups are real groups)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        eq = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = eq if cond is None else cond & eq
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def _pick(ranked: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """From (group, v, cnt, below, k1, k2) pick the values at 0-based ranks k1 and k2."""
    w = Window.partitionBy(*group_cols).orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    cum = ranked.withColumn("_upto", F.sum("cnt").over(w) + F.col("below"))
    cum = cum.withColumn("_from", F.col("_upto") - F.col("cnt"))
    hit1 = (F.col("_from") <= F.col("k1")) & (F.col("k1") < F.col("_upto"))
    hit2 = (F.col("_from") <= F.col("k2")) & (F.col("k2") < F.col("_upto"))
    return cum.groupBy(*group_cols).agg(
        F.max(F.when(hit1, F.col("v"))).alias("low"), F.max(F.when(hit2, F.col("v"))).alias("high")
    )


def middle_values(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column | str,
    accuracy: int = DEFAULT_ACCURACY,
    materialized: bool = False,
) -> DataFrame:
    """Per group: ``n`` (non-null values) and the two middle values ``low`` and ``high``.

    For odd ``n`` both are the middle value; for even ``n`` they are the two
    values whose mean is the median.  Nulls are ignored.  Pass ``materialized``
    when ``df`` is already stored (checkpointed or read from a table).
    """
    group_cols = list(group_cols)
    value = F.col(value) if isinstance(value, str) else value
    if not group_cols:
        whole = middle_values(df.withColumn("_all", F.lit(0)), ["_all"], value, accuracy, materialized)
        return whole.drop("_all")
    # The selection makes several passes over (group, value); a reliable checkpoint in
    # the shared checkpoint folder stores that narrow projection once instead of
    # re-deriving it from upstream for every pass.
    vals = df.select(*group_cols, value.alias("v")).where(F.col("v").isNotNull())
    if not materialized:
        vals = vals.checkpoint()
    margin = 3.0 / accuracy
    # Stored as well: a join of two stored tables lets adaptive execution split a group with very many values.
    stats = vals.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy).alias("_b"),
    ).select(
        *group_cols,
        "n",
        F.col("_b")[0].alias("lo_b"),
        F.col("_b")[1].alias("hi_b"),
        F.floor((F.col("n") - 1) / 2).alias("k1"),
        F.floor(F.col("n") / 2).alias("k2"),
    ).checkpoint()
    tagged = _join(vals, stats, group_cols)
    below = tagged.groupBy(*group_cols).agg(F.sum(F.when(F.col("v") < F.col("lo_b"), 1).otherwise(0)).alias("below"))
    inside = (
        tagged.where((F.col("v") >= F.col("lo_b")) & (F.col("v") <= F.col("hi_b")))
        .groupBy(*group_cols, "v")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    ranked = _join(_join(inside, below, group_cols), stats.select(*group_cols, "k1", "k2"), group_cols)
    return _join(stats.select(*group_cols, "n"), _pick(ranked, group_cols), group_cols)
