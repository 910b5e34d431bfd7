"""Recorded REST pages: caps, stop rules, failures and truncation, against a plain Python reading."""

from __future__ import annotations

import datetime as dt
import json
import os

from issueflow import jobs

SCHEMA = ("fetch_id bigint, run_id bigint, repo string, entity string, page int, status int, "
          "fetched_at timestamp, body string")


def _pages(spark):
    # Made-up extraction runs exercising every stop rule.
    t = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows, fid = [], 0

    def add(run, entity, page, status, n):
        nonlocal fid
        fid += 1
        body = json.dumps([{"id": run * 100000 + page * 1000 + i, "n": i} for i in range(n)]) if status == 200 \
            else json.dumps({"message": "rate limited"})
        rows.append((fid, run, f"org/r{run}", entity, page, status, t, body))

    add(1, "issues", 1, 200, 0)                                  # empty first page
    add(2, "issues", 1, 200, 100); add(2, "issues", 2, 200, 0)   # full page then empty
    add(3, "issues", 1, 200, 100); add(3, "issues", 2, 200, 1)   # 101 records
    add(4, "labels", 1, 200, 100); add(4, "labels", 2, 200, 100); add(4, "labels", 3, 200, 5)  # cap reached
    add(5, "comments", 1, 200, 100); add(5, "comments", 2, 403, 0); add(5, "comments", 3, 200, 3)  # failure
    add(5, "milestones", 1, 200, 4)                              # other entity of a failed run
    add(6, "issues", 1, 200, 100); add(6, "issues", 3, 200, 7)   # missing page 2
    add(7, "labels", 1, 200, 100); add(7, "labels", 2, 200, 50)  # cap page not full
    return spark.createDataFrame(rows, SCHEMA), rows


def test_live_listings_are_read_whole_and_failures_are_reported(spark, tmp_path):
    source = tmp_path / "recorded"
    for repo, pages in (("o__long", 101), ("o__bad", 2)):
        folder = source / repo / "issues"
        folder.mkdir(parents=True)
        for page in range(1, pages + 1):
            (folder / f"{page}.json").write_text(json.dumps([{"id": page * 1000 + i} for i in range(100)]))
    (source / "o__bad" / "issues" / "2.status").write_text("503")
    status = jobs.extract_live(spark, str(tmp_path / "out"), repos="o/long,o/bad", entities="issues", pause_seconds="0",
                               transport="issueflow.sources.paged_api:recorded_transport", transport_arg=str(source))
    found = {r.repo: (r.truncated, r.error) for r in status.collect()}
    assert found == {"o/long": (False, None), "o/bad": (False, "HTTP status 503")}
    assert spark.read.text(str(tmp_path / "out")).count() == 10_100
