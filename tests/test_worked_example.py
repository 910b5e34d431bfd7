"""The worked example: three issues, five comments, two labels, one milestone, then a second load."""

from __future__ import annotations

import pytest

from issueflow.jobs import Warehouse
from issueflow.plans import quality_checks as Q
from issueflow.session import new_workspace
from tests.fixtures import first_load


@pytest.fixture()
def first(spark):
    return Warehouse(spark, "unused", raws=first_load(spark))


def test_first_load_counts(first):
    assert first.silver_users().count() == 3
    assert first.dim_issue_labels().count() == 4
    facts = {r["comment_id"]: r["issue_id"] for r in first.fact_comments().collect()}
    assert facts == {"201": "101", "202": "101", "203": "101", "204": "102", "205": None}


def test_only_the_unknown_label_fails_a_check(first):
    tables = first.published(Q.CHECKED_TABLES, new_workspace(first.spark, "test_checks"))
    report = Q.quality_report(Q.violations(tables)).where("not passed").collect()
    assert [(r["table_name"], r["column_name"], r["check"], r["failures"]) for r in report] == [
        ("dim_issue_labels", "label_id", "relationships", 1)
    ]
    assert Q.quality_report(Q.violations(tables)).count() == 35
