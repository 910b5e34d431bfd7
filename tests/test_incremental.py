"""Incremental facts: merge laws, schema growth, day-by-day replay and as-of-load counts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from issueflow import jobs
from issueflow.jobs import Warehouse
from issueflow.operators.versions import VersionedTable
from issueflow.plans import incremental as I
from issueflow.plans.bronze import classify_lines
from issueflow.session import new_workspace
from tests.conftest import assert_same_rows, data_root
from tests.fixtures import both_loads, raw_frame


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incremental_issue_facts_equal_a_full_load(spark, folder):
    tables = os.path.join(data_root(), folder)
    merged = jobs.fact_issues_incremental(spark, tables)
    assert_same_rows(merged.collect(), jobs.fact_issues_full_load(spark, tables).collect())


def test_new_column_is_null_on_untouched_rows(spark, sf001):
    merged = jobs.fact_merge_new_columns(spark, sf001)
    assert merged.columns[-1] == "reactions_total"
    assert merged.count() == merged.select("issue_id").distinct().count()
    cutoff = dt.datetime(2025, 12, 1)
    untouched = merged.where(F.col("ingestion_timestamp") < F.lit(cutoff).cast("timestamp_ntz"))
    assert untouched.where(F.col("reactions_total").isNotNull()).count() == 0


def test_incremental_comments_match_full_load_except_stale_links(spark, sf001):
    merged = {r.comment_id: r for r in jobs.fact_comments_incremental(spark, sf001).collect()}
    full = {r.comment_id: r for r in jobs.fact_comments_full_load(spark, sf001).collect()}
    assert merged.keys() == full.keys()
    cutoff = dt.datetime(2025, 12, 1)
    for cid, row in full.items():
        if row.ingestion_timestamp >= cutoff:
            assert merged[cid] == row
        else:
            assert merged[cid].asDict() | {"issue_id": row.issue_id} == row.asDict()


def _three_day_feed(spark):
    """Made-up feed: a comment lands before its issue, an orphan, a re-extracted comment."""
    d1, d2, d3 = (dt.datetime(2024, 3, d, 2, 0) for d in (1, 2, 3))
    issue = ('{"id":%d,"url":"u/%d","user":{"id":1,"login":"a"},"state":"%s","title":"t%d",'
             '"created_at":"2024-02-01T00:00:00Z","updated_at":"%s"}')
    comment = ('{"id":%d,"issue_url":"u/%d","user":{"id":%d,"login":"c"},"created_at":"2024-02-02T00:00:00Z",'
               '"updated_at":"%s","body":"%s"}')
    issues = (raw_frame(spark, [issue % (1, 1, "open", 1, "2024-02-01T00:00:00Z")], d1, "issues")
              .unionByName(raw_frame(spark, [issue % (2, 2, "open", 2, "2024-02-03T00:00:00Z"), "NULL"], d2, "issues"))
              .unionByName(raw_frame(spark, [issue % (1, 1, "closed", 1, "2024-02-04T00:00:00Z"), "{bad"], d3, "issues")))
    comments = (raw_frame(spark, [comment % (10, 1, 5, "2024-02-02T00:00:00Z", "x"),
                                  comment % (11, 2, 6, "2024-02-02T00:00:00Z", "early")], d1, "comments")
                .unionByName(raw_frame(spark, [comment % (12, 9, 7, "2024-02-02T00:00:00Z", "orphan")], d2, "comments"))
                .unionByName(raw_frame(spark, [comment % (10, 1, 5, "2024-02-05T00:00:00Z", "edited")], d3, "comments")))
    return issues, comments


def test_replay_matches_its_closed_form_and_resumes(spark):
    issues, comments = _three_day_feed(spark)
    closed_form = I.replay_comment_facts(
        classify_lines(comments, "comments"), I.issue_fact_history(classify_lines(issues, "issues"))
    )
    root = new_workspace(spark, "test_replay")
    issue_facts = VersionedTable(spark, f"{root}/fact_issues")
    comment_facts = VersionedTable(spark, f"{root}/fact_comments")
    first_two = F.col("ingestion_timestamp") < F.lit(dt.datetime(2024, 3, 3)).cast("timestamp_ntz")
    I.replay_loads(issues.where(first_two), comments.where(first_two), issue_facts, comment_facts)
    assert comment_facts.versions() == [1, 2]
    replayed = I.replay_loads(issues, comments, issue_facts, comment_facts)
    assert comment_facts.versions() == [1, 2, 3] and issue_facts.versions() == [1, 2, 3]
    assert_same_rows(replayed.collect(), closed_form.collect())
    links = {r.comment_id: r.issue_id for r in replayed.collect()}
    assert links == {"10": "1", "11": None, "12": None}


def test_backlog_as_of_each_load_matches_rebuilding_per_day(spark, odd):
    wh = Warehouse(spark, odd)
    got = {r.load_date: r for r in jobs.backlog_as_of_each_load(spark, odd).collect()}
    days = sorted(got)
    for day in days[:3] + days[-2:]:
        end = F.lit(day + dt.timedelta(days=1)).cast("timestamp").cast("timestamp_ntz")
        raw = wh.raw("issues").where(F.col("ingestion_timestamp") < end)
        facts = Warehouse(spark, odd, raws={"issues": raw}).silver_issues_with_flags()
        row = got[day]
        assert row.issues == facts.count()
        assert row.open_issues == facts.where("closed_at is null").count()
        assert row.closed_issues == facts.where("closed_at is not null").count()
        assert row.pull_requests == facts.where("is_pull_request").count()


def test_orphan_repair_lists_comments_a_rebuild_would_link(spark, sf001):
    repaired = jobs.orphan_comment_repair(spark, sf001).collect()
    full = {r.comment_id: r.issue_id for r in jobs.fact_comments_full_load(spark, sf001).collect()}
    assert repaired, "the landed data has comments that arrive before their issue"
    for r in repaired:
        assert full[r.comment_id] == r.issue_id is not None
        assert r.issue_first_loaded_at.date() > r.comment_loaded_at.date()
