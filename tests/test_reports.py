"""Reports over a tracker small enough to work out every row by hand; values are compared as exact text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from issueflow import jobs
from issueflow.plans import reports
from issueflow.session import new_workspace
from tests.fixtures import both_loads, raw_frame

# Made up for the test: issue 103, closed in the first load, is open again in the third.
REOPENED = ('{"id":103,"number":3,"url":"u/3","user":{"id":1,"login":"ada"},"state":"open","title":"Typo","labels":[],'
            '"created_at":"2024-01-03T00:00:00Z","updated_at":"2024-01-10T00:00:00Z","closed_at":null}')
URL = "https://tracker.example/repos/o/r/issues/"
ADA, BO, CY = ("1", "ada", None, None), ("2", "bo2", None, None), ("3", "cy", None, None)

EXPECTED = {
    "user_activity_summary": [
        (*ADA, "2", "0", "0", "2024-01-01 10:00:00", "2024-01-03 00:00:00"),
        (*BO, "1", "3", "2", "2024-01-01 11:30:00", "2024-01-02 11:30:00"),
        (*CY, "1", "2", "2", "2024-01-02 23:30:00", "2024-01-06 12:00:00"),
    ],
    "top_commenters_by_repo": [("o/r", "1", "2", "3"), ("o/r", "2", "3", "2")],
    "comment_activity_daily": [("20240101", "1", "1", "1", "0"), ("20240102", "3", "2", "2", "0"), ("20240106", "1", "1", "1", "0")],
    "stale_open_issues": [("103", f"{URL}3", "Typo", "2024-01-10 00:00:00", "112"), ("104", f"{URL}4", "New", "2024-01-06 09:00:00", "115")],
    "reopened_issues": [("103", "2024-02-01 00:00:00", "2024-05-01 00:00:00", "open")],
    "unanswered_issues": [("103", f"{URL}3", "Typo", "2024-01-03 00:00:00", "0"), ("104", f"{URL}4", "New", "2024-01-06 09:00:00", "1")],
    "bot_comment_share": [("o/r", "5", "0", "0.0")],
    "association_mix": [("o/r", None, "5", "2")],
    "user_renames": [("2", "bo", "bo2", "2024-02-02 00:00:00")],
    "orphan_comments": [],
    "missing_comments_report": [("101", f"{URL}1", "9", "3", "6")],
    "contributor_retention": [("2024-01-01", "0", "3", "3", "1.0")],
    "label_summary": [("11", "bug", "1", "0", "2.5"), ("12", "Docs", "2", "0", "3.75")],
    "label_co_occurrence": [("11", "12", "1")],
    "milestone_progress": [("21", "1.0", "open", "2024-03-01 00:00:00", "1", "0", "1", "100.0", "false")],
    "first_response_by_repo_month": [("o/r", "2024-01-01", "4", "1", "1.5")],
    "approx_first_response_quantiles": [("o/r", "1", "1.5", "1.5")],
    "repo_summary": [("o/r", "4", "0", "2", "5", "2", "2", "1")],
    "heavy_commenters_approx": [("2", "3"), ("3", "2")],
}


@pytest.fixture(scope="module")
def tables(spark) -> str:
    folder = new_workspace(spark, "test_reports")
    loads = both_loads(spark)
    loads["issues"] = loads["issues"].unionByName(raw_frame(spark, [REOPENED], dt.datetime(2024, 5, 1), "issues"))
    for entity, rows in loads.items():
        rows.withColumn("raw_json", F.replace("raw_json", F.lit('"u/'), F.lit(f'"{URL}'))).write.parquet(f"{folder}/raw_{entity}.parquet")
    return folder


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, tables, name):
    found = getattr(jobs, name)(spark, tables)
    assert sorted(map(tuple, found.select([F.col(c).cast("string") for c in found.columns]).collect()), key=str) == EXPECTED[name]


def test_retention_by_month_of_first_activity(spark):
    days = [(1, "2024-01-31"), (1, "2024-01-01"), (1, "2024-03-01"), (2, "2024-01-05"), (3, "2024-01-09"), (3, "2025-01-31"), (4, "2024-03-31"), (None, "2024-01-01"), (5, None)]
    rows = spark.createDataFrame(days, "user_id int, day string").select("user_id", F.col("day").cast("timestamp").alias("created_at"))
    found = reports.contributor_retention(rows.where("user_id % 2 = 1"), rows.where("user_id % 2 = 0 OR user_id IS NULL OR user_id = 1"))
    assert sorted((str(r.cohort_month), *r[1:]) for r in found.collect()) == [
        ("2024-01-01", 0, 3, 3, 1.0), ("2024-01-01", 2, 3, 1, 0.333333), ("2024-01-01", 12, 3, 1, 0.333333), ("2024-03-01", 0, 1, 1, 1.0)]
