"""Groups of linked issues, answers to open questions and landed fields, on records made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from issueflow.operators.components import linked_groups
from issueflow.plans import bronze, reports
from issueflow.plans.landed_fields import landed_field_types
from tests.fixtures import FIRST_LOAD, SECOND_LOAD, raw_frame

ISSUES = "issue_id string, issue_url string, issue_number long, title string, body string"
URL = "https://t/repos/{}/issues/{}"


def _groups(links: list[tuple]) -> dict:
    """The smallest member of each linked node's group, by merging sets."""
    of = {}
    for a, b in links:
        if a != b:
            merged = of.get(a, {a}) | of.get(b, {b})
            of |= dict.fromkeys(merged, merged)
    return {node: min(group) for node, group in of.items()}


def test_groups_of_chains_stars_and_random_links(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(60)]
    rng.shuffle(chain)
    star = [(500, 501 + i) for i in range(80)]
    loose = [(1000 + rng.randrange(150), 1000 + rng.randrange(150)) for _ in range(90)]
    for links in (chain, star, loose, chain + star + loose + [(7, 7), (60, 500), (2000, 2000)], []):
        expected = {node: group for node, group in _groups(links).items() if node != group}
        found = linked_groups(spark.createDataFrame(links, "a long, b long")).collect()
        assert {row["node"]: row["group"] for row in found} == expected
        assert len(found) == len(expected)


def test_answered_issues_are_closed_and_have_other_commenters(spark):
    now = dt.datetime(2024, 1, 1)
    issues = spark.createDataFrame([("1", "7", now), ("2", "7", None), ("3", None, now), ("4", "7", now), (None, "7", now), ("5", "7", now)],
                                   "issue_id string, user_id string, closed_at timestamp")
    comments = spark.createDataFrame([("1", "8"), ("1", "8"), ("2", "8"), ("3", "7"), ("4", "7"), ("4", None), (None, "8")], "issue_id string, user_id string")
    assert sorted(row["issue_id"] for row in reports.answered_issues(issues, comments).collect()) == ["1", "3"]


def test_landed_fields_at_any_depth(spark):
    first = ['{"id":1,"a":{"b":[1,2.5,{"c":null}],"e":{}},"n":2.0}', '{"id":1,"a":{"b":[1,2.5,{"c":null}],"e":{}},"n":2.0}', "no json", "NULL"]
    second = ['{"n":1e3,"id":12345678901234567890123,"a":[[]],"x.y":true,"t":"1"}', '{"n":0.1}', "{}"]
    raw = raw_frame(spark, first, FIRST_LOAD, "issues").union(raw_frame(spark, second, SECOND_LOAD, "issues"))
    found = landed_field_types(bronze.bronze_rows(bronze.classify_lines(raw, "issues"))).collect()
    once, later = (FIRST_LOAD, FIRST_LOAD), (SECOND_LOAD, SECOND_LOAD)
    assert {tuple(row)[1:] for row in found} == {
        ("id", "integer", 3, FIRST_LOAD, SECOND_LOAD), ("a", "object", 2, *once), ("a.b", "array", 2, *once), ("a.b[]", "integer", 2, *once),
        ("a.b[]", "decimal", 2, *once), ("a.b[]", "object", 2, *once), ("a.b[].c", "null", 2, *once), ("a.e", "object", 2, *once),
        ("n", "integer", 3, FIRST_LOAD, SECOND_LOAD), ("n", "decimal", 1, *later), ("a", "array", 1, *later), ("a[]", "array", 1, *later),
        ("x.y", "boolean", 1, *later), ("t", "string", 1, *later)}
    assert landed_field_types(bronze.bronze_rows(bronze.classify_lines(raw.limit(0), "issues"))).isEmpty()


def test_open_issues_count_in_the_closing_curve(spark):
    start = dt.datetime(2024, 1, 1, 12)
    closed = [start + dt.timedelta(days=1, seconds=-1), start + dt.timedelta(days=2), start - dt.timedelta(days=3), None, None]
    rows = [(URL.format("o/a", i), start, end, False) for i, end in enumerate(closed)]
    rows += [(URL.format("o/a", 9), start, closed[0], True), (None, start, closed[0], False), (URL.format("o/a", 8), None, closed[0], False)]
    issues = spark.createDataFrame(rows, "issue_url string, created_at timestamp, closed_at timestamp, is_pull_request boolean")
    found = reports.time_to_close_curve(issues, raw_frame(spark, [""], dt.datetime(2024, 1, 2), "issues").select("ingestion_timestamp").scalar())
    # Both open issues have been watched for half a day only.
    assert [tuple(row) for row in found.orderBy("days").collect()] == [("o/a", 0, 5, 2, 0.6), ("o/a", 2, 1, 1, 0.0)]
