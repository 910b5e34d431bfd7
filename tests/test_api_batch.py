"""From API pages to the lifecycle mart, on listings made up for the test."""

from __future__ import annotations

import datetime as dt
import glob
import json

from issueflow import jobs
from issueflow.session import new_workspace

PAGES = "fetch_id long, run_id long, repo string, entity string, page int, status int, fetched_at timestamp, body string"
URL = "https://t/repos/o/r/issues/"


def _issue(number: int, title: str, updated: int = 1) -> dict:
    return {"id": number, "url": f"{URL}{number}", "title": title, "state": "open", "labels": [{"id": 7}],
            "created_at": "2024-01-01T00:00:00Z", "updated_at": f"2024-01-{updated:02}T00:00:00Z"}


def _comment(number: int, issue: int) -> dict:
    return {"id": number, "issue_url": f"{URL}{issue}", "user": {"id": number}, "created_at": "2024-01-01T06:00:00Z", "updated_at": None}


def _run(run: int, day: int, listings: dict[str, list]) -> list[tuple]:
    """Pages of one run; a page is a list of records or a status."""
    rows = []
    for entity, pages in listings.items():
        for page, found in enumerate(pages, 1):
            status = found if isinstance(found, int) else 200
            body = json.dumps({"message": "no"} if status != 200 else found, indent=1 if page == 1 else None)
            rows.append((len(rows) + run * 100, run, "o/r", entity, page, status, dt.datetime(2024, 2, day, tzinfo=dt.timezone.utc), body))
    return rows


# The listing of issues goes beyond any page cap and holds issue 1 twice, since listings move while they are read.
FIRST = _run(1, 1, {
    "labels": [[{"id": 7, "name": "bug"}]],
    "issues": [*[[_issue(1000 + 1000 * page + i, "filler") for i in range(100)] for page in range(101)], [_issue(1, "z seen first"), _issue(2, "two"), _issue(1, "a seen last")]],
    "comments": [[_comment(51, 1), _comment(52, 3)]],
})
# Issue 3 arrives after its comment; the comments of this run fail on their second page.
SECOND = _run(2, 2, {"issues": [[_issue(3, "three"), _issue(2, "two again")]], "comments": [[_comment(53 + i, 2) for i in range(100)], 502]})


def _mart(spark, root: str, rows: list[tuple]) -> dict:
    tables = new_workspace(spark, "test_api_tables")
    spark.createDataFrame(rows, PAGES).repartition(3).write.parquet(f"{tables}/api_pages.parquet")
    found = jobs.run_batch_from_api(spark, tables, root=root).collect()
    assert len(found) == len({row.issue_id for row in found})
    return {row.issue_id: (row.title, row.comment_count, row.labels) for row in found}


def test_runs_in_any_order_give_the_same_mart(spark):
    whole, late = new_workspace(spark, "test_api_whole"), new_workspace(spark, "test_api_late")
    found = _mart(spark, whole, [*SECOND, *FIRST])
    assert len(found) == 10_103
    assert {number: found[number] for number in "123"} == {"1": ("a seen last", 1, "bug"), "2": ("two again", 0, "bug"), "3": ("three", 1, "bug")}
    status = {(row.run_id, row.entity): row.failed_status for row in spark.read.parquet(f"{whole}/listings/v=*").collect()}
    assert status == {(1, "labels"): None, (1, "issues"): None, (1, "comments"): None, (2, "issues"): None, (2, "comments"): 502}
    assert len(glob.glob(f"{whole}/landed/entity=*/repository=*/run_id=*/part-*")) == 4

    # The later run first, then both: its listings have landed, and the earlier one arrives late.
    assert set(_mart(spark, late, SECOND)) == {"2", "3"}
    assert _mart(spark, late, [*FIRST, *SECOND]) == found
    assert _mart(spark, late, [*FIRST, *SECOND]) == found
    assert len(glob.glob(f"{late}/landed/entity=*/repository=*/run_id=*/part-*")) == 4
