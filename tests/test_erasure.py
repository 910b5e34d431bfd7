"""Erasing people from stored tables; all people and texts are made up for the test."""

from __future__ import annotations

import json
import re

from issueflow import jobs
from issueflow.plans import erasure
from issueflow.session import new_workspace
from tests.fixtures import FIRST_LOAD, raw_frame

ADA = '{"id":7,"login":"Ada-L","type":"User"}'
ISSUES = [
    f'{{"id":1,"title":"Ask @ada-l, @ADA.old or @ada-l2","user":{ADA},"n":12345678901234567890123,"x":1.50,"url":"u/1"}}',
    '{"id":2,  "title":"mail@ada-l x@Ada-L @ada-l- @ada-l_ ada-l","user":{"id":8,"login":"bo"},"url":"u/2"}',
    '{"id":3,"deep":[[{"by":{"login":"ada.OLD","id":7.0}}],["(@Ada-L)"]],"user":{"id":7,"name":"no login"},"url":"u/3"}',
    '{"id":4,"title":"\\u0040ada-l \\ud83d","by":{"id":"7","login":"text id"},"url":"u/4"}', '{"id":7,"title":"x"}', '{"id":5,"title":"torn by Ada-L', '{"id":5,"title":"torn']
EXPECTED = [
    '{"id":1,"title":"Ask @ghost, @ghost or @ada-l2","user":null,"n":12345678901234567890123,"x":1.5,"url":"u/1"}', ISSUES[1],
    '{"id":3,"deep":[[{"by":null}],["(@ghost)"]],"user":{"id":7,"name":"no login"},"url":"u/3"}',
    '{"id":4,"title":"@ghost \\ud83d","by":{"id":"7","login":"text id"},"url":"u/4"}', ISSUES[4]]


def test_lines_without_the_person_stay_as_they_are():
    mention = re.compile(r"(?<![\w-])@(?:ada\-l|ada\.old)(?![\w-])", re.I)
    assert [erasure.erased_line(line, {7}, mention) for line in ISSUES[:5]] == EXPECTED
    assert [erasure.erased_line(line, {7}, mention) for line in EXPECTED] == EXPECTED


def _tables(spark) -> str:
    folder = new_workspace(spark, "tables")
    lines = {"issues": ISSUES, "comments": [f'{{"id":9,"issue_url":"u/1","body":"@ada.old!","user":{ADA}}}'], "labels": [], "milestones": [f'{{"id":5,"creator":{ADA}}}']}
    for entity, rows in lines.items():
        raw_frame(spark, rows, FIRST_LOAD, entity).write.parquet(f"{folder}/raw_{entity}.parquet")
    log = [("1", "By @ADA-L", None, "ok", "@ada-l-2"), ("2", "ada-l", "", None, "")]
    spark.createDataFrame(log, "issue_id string, title string, body string, reasoning string, evidence string").write.parquet(f"{folder}/severity_log.parquet")
    return folder


def test_people_go_from_all_stored_tables(spark):
    folder, root = _tables(spark), new_workspace(spark, "erasure")
    for _ in range(2):
        found = {(row["entity"], row["record_id"]): row for row in jobs.erase_users(spark, folder, (7, 99), root).collect()}
        assert [found["issues", str(json.loads(line)["id"])]["raw_json"] for line in EXPECTED] == EXPECTED
        assert len(found) == 7
        assert found["comments", "9"]["raw_json"] == '{"id":9,"issue_url":"u/1","body":"@ghost!","user":null}'
        assert (found["comments", "9"]["user_id"], found["comments", "9"]["body"], found["issues", "2"]["user_id"]) == (None, "@ghost!", "8")
        assert found["milestones", "5"]["raw_json"] == '{"id":5,"creator":null}'
        log = jobs.VersionedTable(spark, f"{root}/severity_log").current().collect()
        assert sorted(tuple(row)[1:] for row in log) == [("By @ghost", None, "ok", "@ada-l-2"), ("ada-l", "", None, "")]
        rejects = jobs.VersionedTable(spark, f"{root}/rejects").current().collect()
        assert [row["raw_json"] for row in rejects] == [ISSUES[6]]
        users = spark.read.parquet(f"{root}/published/dim_users").collect()
        assert "bo" in str(users) and "ada" not in str(users).lower()
