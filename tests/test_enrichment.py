"""Severity grading: reply parsing, failure handling, the append-once log and a grader client."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from issueflow import jobs
from issueflow.jobs import Warehouse
from issueflow.plans import enrich as E
from issueflow.session import new_workspace

REPLY_SCHEMA = "reply_id bigint, issue_id string, model_name string, requested_at timestamp, reply string, error string"


def _replies(spark, rows):
    t = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, iid, "m", t, reply, err) for i, (iid, reply, err) in enumerate(rows)], REPLY_SCHEMA)


def test_reply_failures_and_values(spark):
    # Made-up grader replies covering every failure kind and value shape.
    rows = [
        ("1", None, "timeout"),
        ("2", "The issue looks critical.", None),
        ("3", '```json\n{"severity":"low"}\n```', None),
        ("4", '{"severity":"low","confidence":0.5,"reasoning":"r"}', None),
        ("5", '{"severity":"High","confidence":1.5,"reasoning":"r","evidence":"e","extra":1}', None),
        ("6", '{"severity":null,"confidence":"0.25","reasoning":"","evidence":"e"}', None),
        ("7", '{"severity":"low","confidence":true,"reasoning":"r","evidence":"e"}', None),
        ("8", '{"severity":"low","confidence":"high","reasoning":"r","evidence":"e"}', None),
        ("9", '[1, 2]', None),
    ]
    got = {r.issue_id: r for r in E.parse_replies(_replies(spark, rows)).collect()}
    assert [got[k].failure for k in "123456789"] == [
        "call_failed", "not_json", "not_json", "missing_key", None, None, None, None, "not_json"
    ]
    assert (got["5"].severity, got["5"].confidence, got["5"].evidence) == ("High", 1.5, "e")
    assert (got["6"].severity, got["6"].confidence, got["6"].reasoning) == (None, 0.25, "")
    assert got["7"].confidence is None and got["8"].confidence is None
    failures = {r.issue_id: r.detail for r in E.grader_failures(_replies(spark, rows)).collect()}
    assert failures["1"] == "timeout" and failures["2"] == "The issue looks critical."


def test_enrichment_appends_once_and_leaves_failures_pending(spark, sf001):
    wh = Warehouse(spark, sf001)
    log = E.SeverityLog(spark, new_workspace(spark, "test_log"), seed=wh.table("severity_log"))
    run = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    pending = E.pending_issues(wh.fact_issues(), log.read())
    answers = E.latest_answers(wh.table("model_replies"))
    grades = E.graded_rows(pending, answers, run)
    n = log.append(grades, "r1").count()
    root = new_workspace(spark, "test_log")
    assert n == jobs.enrich_issue_severity(spark, sf001, root=root).count()
    assert jobs.enrich_issue_severity(spark, sf001, root=root).isEmpty()
    assert log.append(grades, "r1").isEmpty()
    assert log.read().count() == wh.table("severity_log").count() + n
    again = E.graded_rows(E.pending_issues(wh.fact_issues(), log.read()), answers, run)
    assert again.count() == 0
    failed = answers.where(F.col("failure").isNotNull()).select("issue_id")
    still = E.pending_issues(wh.fact_issues(), log.read()).join(failed, "issue_id")
    assert still.count() == failed.join(wh.fact_issues().select("issue_id"), "issue_id").join(
        wh.table("severity_log").select("issue_id"), "issue_id", "left_anti").distinct().count()


class _FlakyGrader:
    """A made-up grader: fails on ids ending in 7, otherwise grades by the title's first digit."""

    def __call__(self, prompt: str) -> str:
        title = prompt.split("\n\nTitle: ", 1)[1].split("\n\nBody:", 1)[0]
        if title.endswith("7"):
            raise RuntimeError("model unavailable")
        level = {"1": "critical", "2": "high", "3": "medium"}.get(title[:1], "low")
        return json.dumps({"severity": level, "confidence": 0.9, "reasoning": "r", "evidence": title})


def _flaky():
    return _FlakyGrader()


def test_grader_client_runs_per_partition_and_failures_stay_pending(spark):
    pending = spark.createDataFrame(
        [(str(i), f"{i % 4} issue {i}", None if i % 5 == 0 else "body") for i in range(1, 41)],
        "issue_id string, title string, body string",
    )
    replies = E.call_grader(E.build_prompts(pending), _flaky, "flaky", partitions=4)
    stored_path = f"{new_workspace(spark, 'test_grader')}/replies"
    replies.write.parquet(stored_path)
    stored = spark.read.parquet(stored_path).withColumn("reply_id", F.monotonically_increasing_id())
    assert stored.count() == 40
    assert {r.issue_id for r in stored.where("error is not null").collect()} == {"7", "17", "27", "37"}
    grades = E.graded_rows(pending, E.latest_answers(stored), dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc))
    got = {r.issue_id: r.severity for r in grades.collect()}
    assert len(got) == 36 and got["1"] == "critical" and got["2"] == "high" and got["4"] == "low"


def test_batch_is_the_smallest_ids(spark, sf001):
    batch = [r.issue_id for r in jobs.take_enrichment_batch(spark, sf001).collect()]
    pending = sorted(r.issue_id for r in jobs.pending_issues(spark, sf001).collect())
    assert sorted(batch) == pending[:10]


def test_prompts_carry_rubric_title_and_body(spark):
    pending = spark.createDataFrame([("1", "Crash", None)], "issue_id string, title string, body string")
    prompt = E.build_prompts(pending).collect()[0].prompt
    assert prompt.startswith(E.SEVERITY_RUBRIC) and "Title: Crash" in prompt and prompt.endswith("Body:\n")


def test_two_appends_of_one_run_are_both_kept(spark):
    log = E.SeverityLog(spark, new_workspace(spark, "test_log"))
    grades = spark.createDataFrame([(i, "t", "b", "low", 0.5, "r", "e", "m", dt.datetime(2026, 1, 1)) for i in "12"], log.empty_schema())
    log.append(grades.where("issue_id = '1'"), "r1")
    log.append(grades, "r1")
    assert sorted(r.issue_id for r in log.read().collect()) == ["1", "2"]
    assert log.count("r1") == 2


def test_live_grading_spreads_a_batch_and_logs_usable_grades(spark, sf001):
    reply = '{"severity": "low", "confidence": 0.5, "reasoning": "", "evidence": ""}'
    graded = jobs.grade_issue_severity_live(spark, sf001, lambda: lambda prompt: reply, "fixed", batch_size=5)
    assert [r.severity for r in graded.collect()] == ["low"] * 5
