"""Small landed datasets built by the tests.

All records are made up for the tests: a three-issue tracker with comments,
labels and one milestone, and a second load that closes, relabels and adds issues.
"""

from __future__ import annotations

import datetime as dt

FIRST_LOAD = dt.datetime(2024, 2, 1, 0, 0, 0)
SECOND_LOAD = dt.datetime(2024, 2, 2, 0, 0, 0)

ISSUES_1 = [
    '{"id":101,"number":1,"url":"u/1","user":{"id":1,"login":"ada"},"milestone":{"id":21},"state":"closed",'
    '"title":"Crash on start","body":"Data loss","comments":9,"locked":false,"labels":[{"id":11},{"id":12}],'
    '"created_at":"2024-01-01T10:00:00Z","updated_at":"2024-01-03T22:00:00Z","closed_at":"2024-01-03T22:00:00Z"}',
    '{"id":102,"number":2,"url":"u/2","user":{"id":2,"login":"bo"},"milestone":null,"state":"open",'
    '"title":"Slow route","body":null,"comments":1,"locked":false,"labels":[{"id":11},{"id":99}],'
    '"created_at":"2024-01-01T23:59:59Z","updated_at":"2024-01-05T08:00:00Z","closed_at":null}',
    '{"id":103,"number":3,"url":"u/3","user":{"id":1,"login":"ada"},"state":"closed","title":"Typo","body":"",'
    '"comments":0,"locked":true,"labels":[],"created_at":"2024-01-03T00:00:00Z",'
    '"updated_at":"2024-01-03T00:00:27Z","closed_at":"2024-01-03T00:00:27Z"}',
]
COMMENTS_1 = [
    '{"id":201,"issue_url":"u/1","user":{"id":2,"login":"bo"},"created_at":"2024-01-01T11:30:00Z",'
    '"updated_at":"2024-01-01T11:30:00Z"}',
    '{"id":202,"issue_url":"u/1","user":{"id":2,"login":"bo"},"created_at":"2024-01-02T11:30:00Z",'
    '"updated_at":"2024-01-02T11:30:00Z"}',
    '{"id":203,"issue_url":"u/1","user":{"id":3,"login":"cy"},"created_at":"2024-01-02T23:30:00Z",'
    '"updated_at":"2024-01-02T23:30:00Z"}',
    '{"id":204,"issue_url":"u/2","user":{"id":2,"login":"bo"},"created_at":"2024-01-02T00:16:39Z",'
    '"updated_at":"2024-01-02T00:16:39Z"}',
    '{"id":205,"issue_url":"u/4","user":{"id":3,"login":"cy"},"created_at":"2024-01-06T12:00:00Z",'
    '"updated_at":"2024-01-06T12:00:00Z"}',
]
LABELS_1 = [
    '{"id":11,"name":"bug","color":"ff0000","default":true}',
    '{"id":12,"name":"Docs","color":"0000ff","default":false}',
]
MILESTONES_1 = [
    '{"id":21,"number":1,"title":"1.0","state":"open","due_on":"2024-03-01T00:00:00Z",'
    '"created_at":"2023-12-01T00:00:00Z","updated_at":"2024-01-03T22:00:00Z","closed_at":null}',
]
ISSUES_2 = [
    '{"id":102,"number":2,"url":"u/2","user":{"id":2,"login":"bo2"},"state":"closed","title":"Slow route",'
    '"labels":[{"id":12}],"created_at":"2024-01-01T23:59:59Z","updated_at":"2024-01-06T23:59:59Z",'
    '"closed_at":"2024-01-06T23:59:59Z"}',
    '{"id":104,"number":4,"url":"u/4","user":{"id":3,"login":"cy"},"state":"open","title":"New","labels":[],'
    '"created_at":"2024-01-06T09:00:00Z","updated_at":"2024-01-06T09:00:00Z"}',
]


def raw_frame(spark, lines, loaded_at, entity):
    """Landed lines as a raw table: one row per line, with load time and file name."""
    rows = [(line, loaded_at, f"landing/{entity}/org__repo/{loaded_at:%Y-%m-%d}/{entity}.ndjson") for line in lines]
    return spark.createDataFrame(rows, "raw_json string, ingestion_timestamp timestamp_ntz, source_file string")


def first_load(spark):
    """Raw tables after the first load (comments land one second before issues)."""
    before = FIRST_LOAD - dt.timedelta(seconds=1)
    return {
        "issues": raw_frame(spark, ISSUES_1, FIRST_LOAD, "issues"),
        "comments": raw_frame(spark, COMMENTS_1, before, "comments"),
        "labels": raw_frame(spark, LABELS_1, FIRST_LOAD, "labels"),
        "milestones": raw_frame(spark, MILESTONES_1, FIRST_LOAD, "milestones"),
    }


def both_loads(spark):
    """Raw tables after the second load, which re-extracts issues only."""
    raws = first_load(spark)
    raws["issues"] = raws["issues"].unionByName(raw_frame(spark, ISSUES_2, SECOND_LOAD, "issues"))
    return raws
