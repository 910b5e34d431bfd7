"""Shared fixtures: a local Spark session, the test-table folders and a DuckDB runner."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
import sys
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

TABLES = [
    "raw_issues", "raw_comments", "raw_labels", "raw_milestones", "severity_log", "model_replies", "api_pages",
]


def data_root() -> str:
    """The folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="issueflow-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("issueflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(tables_dir: str, sql: str) -> list[tuple]:
    """Run DuckDB SQL with every table of a folder registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, (int, float)):
        f = float(value)
        return ("num", None if math.isnan(f) else round(f, 9))
    if value is None:
        return ("null", None)
    text = str(value)
    if text.startswith("{") and text.endswith("}"):
        try:
            return ("json", json.dumps(json.loads(text), sort_keys=True))
        except ValueError:
            pass
    return ("str", text)


def normalised(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in (r.asDict().values() if hasattr(r, "asDict") else r)) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_rows, duck_rows) -> None:
    """Equal as multisets of rows, numbers compared to 9 decimals."""
    a, b = normalised(spark_rows), normalised(duck_rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y), f"column counts differ: {x} vs {y}"
        assert x == y
