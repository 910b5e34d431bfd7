"""Operators checked against brute force: exact medians, heavy hitters, approximate reports, calendar."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from pyspark.sql import functions as F

from issueflow import jobs
from issueflow.jobs import Warehouse
from issueflow.operators.calendar import dim_dates
from issueflow.operators.dedupe import latest_per_key
from issueflow.operators.heavy_hitters import heavy_hitters
from issueflow.operators.quantiles import middle_values


def test_middle_values_match_sorting_with_a_hot_and_a_null_group(spark):
    rng = random.Random(7)
    rows = [("hot", rng.randint(-500, 5000)) for _ in range(30000)]
    rows += [(f"g{i % 40}", rng.choice([1, 1, 2, 3, 10**9, -7])) for i in range(4000)]
    rows += [(None, 5), (None, 9), ("one", 42), ("nulls", None), ("dupes", 3), ("dupes", 3), ("dupes", 3)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r.g: (r.n, r.low, r.high) for r in middle_values(df, ["g"], "v", accuracy=500).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    for g, vs in groups.items():
        vs.sort()
        n = len(vs)
        assert got[g] == (n, vs[(n - 1) // 2], vs[n // 2]), g
        assert (got[g][1] + got[g][2]) / 2 == statistics.median(vs)
    assert "nulls" not in got


def test_middle_values_without_groups(spark):
    df = spark.createDataFrame([(v,) for v in [5, 1, 4, 2]], "v long")
    assert [(r.n, r.low, r.high) for r in middle_values(df, [], "v").collect()] == [(4, 2, 4)]


def test_heavy_hitters_bounds(spark):
    rng = random.Random(3)
    items = ["bot"] * 12000 + ["mid"] * 1000 + ["edge"] * 950 + ["low"] * 880
    items += [f"u{rng.randint(0, 5000)}" for _ in range(85170)]
    df = spark.createDataFrame([(i,) for i in items], "user_id string").repartition(6)
    n = len(items)
    exact = {}
    for i in items:
        exact[i] = exact.get(i, 0) + 1
    got = {r.user_id: r.estimate for r in heavy_hitters(df, "user_id", 0.01, 0.001).collect()}
    for user, c in exact.items():
        if c >= 0.01 * n:
            assert user in got
        if c < 0.009 * n:
            assert user not in got
    for user, est in got.items():
        assert abs(est - exact[user]) <= 0.001 * n


def test_approximate_reports_stay_within_their_bounds(spark, sf001):
    wh = Warehouse(spark, sf001)
    exact = {r.date_key: r.n for r in wh.silver_comments().where("created_at is not null").groupBy(
        (F.year("created_at") * 10000 + F.month("created_at") * 100 + F.dayofmonth("created_at")).alias("date_key")
    ).agg(F.count_distinct("user_id").alias("n")).collect()}
    for r in jobs.approx_distinct_commenters_daily(spark, sf001).collect():
        assert abs(r.commenters_estimate - exact[r.date_key]) <= 0.05 * exact[r.date_key]
    values = {}
    for r in wh.fact_issues().where("closed_at is not null").select(
        F.regexp_extract("issue_url", "/repos/([^/]+/[^/]+)", 1).alias("repo"),
        F.round((F.unix_seconds("closed_at") - F.unix_seconds("created_at")).cast("decimal(30,0)") / 86400, 6)
        .cast("double").alias("d"),
    ).collect():
        values.setdefault(r.repo, []).append(r.d)
    for r in jobs.approx_resolution_quantiles(spark, sf001).collect():
        vs = sorted(values[r.repo])
        n = len(vs)
        assert r.closed_issues == n
        for q, got in ((0.5, r.p50_days), (0.9, r.p90_days), (0.99, r.p99_days)):
            ranks = [i for i, v in enumerate(vs, start=1) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_latest_per_key_keeps_null_ids_per_line(spark):
    df = spark.createDataFrame(
        [("1", 1, "a"), ("1", 2, "b"), (None, 1, "x"), (None, 2, "x"), (None, 1, "y")], "k string, t int, line string"
    )
    from issueflow.operators.dedupe import record_key

    got = latest_per_key(df, [F.col("k"), record_key("k", "line")], [F.col("t").desc()]).collect()
    assert sorted((r.k, r.t, r.line) for r in got if r.k) == [("1", 2, "b")]
    assert sorted((r.t, r.line) for r in got if r.k is None) == [(1, "y"), (2, "x")]


def test_calendar_edges(spark):
    days = {r.full_date: r for r in dim_dates(spark).collect()}
    assert len(days) == 9496
    first = days[dt.date(2010, 1, 3)]
    assert (first.day_of_week, first.week_of_year, first.day_name, first.is_weekend) == (7, 53, "Sun", True)
    leap = days[dt.date(2024, 2, 29)]
    assert (leap.date_key, leap.month_name, leap.quarter_end_date, leap.month_end_date) == (
        20240229, "Feb", dt.date(2024, 3, 31), dt.date(2024, 2, 29))
    assert max(days) == dt.date(2035, 12, 31)


def test_shares_are_rounded_once(spark):
    from issueflow.functions import half_away_ratio

    rows = spark.createDataFrame([(51, 101), (1, 8), (2, 3), (0, 5), (1, 0)], "a long, b long")
    found = [r[0] for r in rows.select(half_away_ratio(rows.a, rows.b)).collect()]
    assert found == [0.50495, 0.125, 0.666667, 0.0, None]


def test_a_hot_url_is_split_when_comments_find_their_issue(spark):
    from pyspark.sql import functions as F

    from issueflow.plans import gold

    issues = spark.range(2000).select(F.concat(F.lit("u"), "id").alias("issue_url"), F.col("id").cast("string").alias("issue_id"))
    url = F.when(F.col("id") % 2 == 0, "u1").otherwise(F.concat(F.lit("u"), F.col("id") % 2000))
    comments = spark.range(0, 200_000, 1, 8).select(url.alias("issue_url"), F.sha2(F.col("id").cast("string"), 256).alias("body"))
    low = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
           "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
           "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in low}
    try:
        for k, v in low.items():
            spark.conf.set(k, v)
        joined = comments.join(gold.issue_id_by_url(issues), "issue_url", "left")
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
