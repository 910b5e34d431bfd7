"""The daily batch: published row counts, a rerun with no new input, resume, and the quality gate."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from issueflow import jobs
from issueflow.jobs import Warehouse
from issueflow.operators.versions import VersionedTable
from issueflow.plans.batch import FACTS, DailyBatch, run_daily_batch
from issueflow.plans.quality_checks import QualityGateError
from issueflow.session import new_workspace
from issueflow.sources.raw import RAW_LINE_SCHEMA
from tests.conftest import assert_same_rows
from tests.fixtures import COMMENTS_1, FIRST_LOAD, ISSUES_1, LABELS_1, MILESTONES_1, both_loads, first_load, raw_frame


def test_daily_batch_counts_match_the_queries_and_a_rerun_changes_nothing(spark, sf0001):
    root = new_workspace(spark, "test_batch")
    first = {r.table_name: r.row_count for r in jobs.run_daily_batch(spark, sf0001, root=root).collect()}
    for name in ["silver_issues", "silver_users", "dim_milestones", "fact_issues_full_load",
                 "fact_comments_full_load", "mart_backlog_daily", "mart_issue_lifecycle", "load_bronze_tables",
                 "quarantine_malformed_lines", "enrich_issue_severity"]:
        assert first[name] == getattr(jobs, name)(spark, sf0001).count(), name
    assert first["quality_report"] == 35
    assert first["mart_issues_enriched"] == jobs.mart_issues_enriched(spark, sf0001).count() + first[
        "enrich_issue_severity"]
    resumed = {r.table_name: r.row_count for r in jobs.run_daily_batch(spark, sf0001, root=root).collect()}
    assert resumed == first
    written = {name: VersionedTable(spark, f"{root}/tables/{name}").versions() for name in ("silver_issues", "mart_backlog_daily")}
    assert "dim_dates" not in first
    later = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)
    rerun = {r.table_name: r.row_count for r in
             jobs.run_daily_batch(spark, sf0001, root=root, run_time=later).collect()}
    assert rerun["enrich_issue_severity"] == 0
    only_grades = {"enrich_issue_severity": 0}
    assert rerun == first | only_grades
    assert written == {name: VersionedTable(spark, f"{root}/tables/{name}").versions() for name in written}


def test_the_load_step_keeps_no_parsed_lines(spark, monkeypatch):
    root, kept = new_workspace(spark, "test_batch_memory"), []
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda rows, *level: kept.append(rows) or rows)
    raw_frame(spark, [*ISSUES_1, '{"id": 1, "cut'], FIRST_LOAD, "issues").write.parquet(f"{root}/landed")
    batch = DailyBatch(spark, root, dt.datetime(2026, 1, 1))
    counts = batch.load({"issues": spark.readStream.schema(RAW_LINE_SCHEMA).parquet(f"{root}/landed")})
    assert counts == {"load_bronze_tables": 3, "quarantine_malformed_lines": 1} and not kept


def test_quality_gate_stops_grading(spark, sf0001):
    root = new_workspace(spark, "test_gate")
    with pytest.raises(QualityGateError):
        jobs.run_daily_batch(spark, sf0001, root=root, gate=True)


def test_new_lines_are_merged_into_the_facts(spark):
    root = new_workspace(spark, "test_batch_growth")
    first, both = first_load(spark), both_loads(spark)
    second = both["issues"].where(F.col("ingestion_timestamp") > F.lit(FIRST_LOAD).cast("timestamp_ntz"))
    # Made up for the test: lines that arrive last but carry the oldest load time, one of them without an id.
    old = dt.datetime(2024, 1, 15)
    late = {"issues": raw_frame(spark, ['{"id":105,"url":"u/5","created_at":"2024-01-02T00:00:00Z"}', '{"title":"no id"}', ISSUES_1[1]], old, "issues"),
            "comments": raw_frame(spark, ['{"id":206,"issue_url":"u/5"}', '{"issue_url":"u/1"}', COMMENTS_1[0]], old, "comments")}
    published = []
    for day, loads in enumerate((first, {"issues": second}, late), start=1):
        for entity, rows in loads.items():
            rows.coalesce(1).write.mode("append").parquet(f"{root}/landed/{entity}")
        streams = {e: spark.readStream.schema(RAW_LINE_SCHEMA).parquet(f"{root}/landed/{e}") for e in first}
        run_time = dt.datetime(2024, 2, day, 12, tzinfo=dt.timezone.utc)
        published.append({r.table_name: r.row_count for r in run_daily_batch(
            spark, streams, f"{root}/warehouse", run_time, None, None, gate=False, grading=False).collect()})
        raws = {e: spark.read.schema(RAW_LINE_SCHEMA).parquet(f"{root}/landed/{e}") for e in first}
        batch = DailyBatch(spark, f"{root}/warehouse", run_time)
        for name in FACTS:
            assert_same_rows(batch.current(name).collect(), getattr(Warehouse(spark, "unused", raws=raws), name)().collect())
    assert [p["fact_issues_full_load"] for p in published] == [3, 4, 6]
    assert [p["fact_comments_full_load"] for p in published] == [5, 5, 7]


def test_from_pages_to_marts(spark, tmp_path):
    for entity, lines in {"issues": ISSUES_1, "comments": COMMENTS_1, "labels": LABELS_1, "milestones": MILESTONES_1}.items():
        folder = tmp_path / "recorded" / "o__r" / entity
        folder.mkdir(parents=True)
        (folder / "1.json").write_text(f"[{','.join(lines)}]")
    landed, root = str(tmp_path / "landed"), new_workspace(spark, "test_landed_batch")
    jobs.extract_live(spark, landed, repos="o/r", pause_seconds="0", transport="issueflow.sources.paged_api:recorded_transport",
                      transport_arg=str(tmp_path / "recorded"))
    run_time = dt.datetime(2024, 2, 1, 12, tzinfo=dt.timezone.utc)
    jobs.run_landed_batch(spark, landed, root, run_time, gate=False)
    mart = DailyBatch(spark, root, run_time).current("mart_issue_lifecycle").collect()
    assert {r.issue_id: (r.comment_count, r.labels, r.resolution_days) for r in mart} == {
        "101": (3, "Docs, bug", 2.5), "102": (1, "bug", None), "103": (0, None, 0.000313)}
