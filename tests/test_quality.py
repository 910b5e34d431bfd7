"""Data-quality checks: clean data passes, and each planted defect is counted by its check."""

from __future__ import annotations

from pyspark.sql import functions as F

from issueflow.jobs import Warehouse
from issueflow.plans import quality_checks as Q
from issueflow.session import new_workspace
from tests.fixtures import both_loads


def test_planted_defects_fail_their_checks(spark):
    wh = Warehouse(spark, "unused", raws=both_loads(spark))
    tables = wh.published(Q.CHECKED_TABLES, new_workspace(spark, "test_planted"))
    assert Q.quality_report(Q.violations(tables)).where("not passed").count() == 0
    planted = dict(tables)
    users = tables["dim_users"]
    planted["dim_users"] = users.unionByName(users.where("user_id = '1'"))
    facts = tables["fact_issues_full_load"]
    planted["fact_issues_full_load"] = facts.unionByName(
        facts.limit(1).withColumn("issue_id", F.lit(None).cast("string")).withColumn("user_id", F.lit("77"))
    )
    planted["dim_milestones"] = tables["dim_milestones"].withColumn("due_date_key", F.lit(20991231))
    report = {(r.table_name, r.column_name, r.check): r.failures
              for r in Q.quality_report(Q.violations(planted)).where("not passed").collect()}
    assert report == {
        ("dim_users", "user_id", "unique"): 1,
        ("fact_issues_full_load", "issue_id", "not_null"): 1,
        ("fact_issues_full_load", "user_id", "relationships"): 1,
        ("dim_milestones", "due_date_key", "relationships"): 1,
    }
    violations = {(r.table_name, r.column_name, r.value) for r in Q.relationship_violations(planted).collect()}
    assert ("dim_milestones", "due_date_key", "20991231") in violations
    assert [(r.table_name, '"user_id":"77"' in r.row) for r in Q.null_key_rows(planted).collect()] == [("fact_issues_full_load", True)]
