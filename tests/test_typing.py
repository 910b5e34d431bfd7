"""Typing rules for landed records: exact ids, offsets, nulls, and strict types."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from issueflow.plans import silver as S
from issueflow.plans.bronze import classify_lines
from tests.fixtures import raw_frame

LOADED = dt.datetime(2025, 1, 1, 2, 0)


def _silver(spark, lines):
    return S.silver_issues(classify_lines(raw_frame(spark, lines, LOADED, "issues"), "issues"))


def test_ids_offsets_and_nulls(spark):
    # Made-up issue records with a very large id, an offset time, a null user and a missing milestone.
    rows = {r.issue_id: r for r in _silver(spark, [
        '{"id":12345678901234567890,"user":null,"created_at":"2024-01-01T10:00:00+05:30","comments":3}',
        '{"id":9007199254740993,"user":{"id":9007199254740995},"milestone":{"id":7},"locked":true}',
    ]).collect()}
    big = rows["12345678901234567890"]
    assert big.user_id is None and big.milestone_id is None and big.comments == 3
    assert big.created_at == dt.datetime(2024, 1, 1, 4, 30)
    other = rows["9007199254740993"]
    assert (other.user_id, other.milestone_id, other.locked) == ("9007199254740995", "7", True)


@pytest.mark.parametrize("line", ['{"id":1}] , [{"id":2}', '{"id":1}],{}', '{"id":1},{"id":2}', '{"id":1}{"id":2}', '{"id":1},0', '{"id":1'])
def test_lines_that_are_not_one_object_are_malformed(spark, line):
    # Made-up lines that hold more or less than one record.
    lines = classify_lines(raw_frame(spark, [line, '{"id":3,"labels":[{"id":4}]}'], LOADED, "issues"), "issues")
    assert [row.line_class for row in lines.collect()] == ["malformed", "valid"]


@pytest.mark.parametrize("ids", ['"id":"abc"', '"id":2.5', '"id":true', '"id":{"a":1}', '"id":1,"user":{"id":"7"}', '"id":1,"milestone":{"id":[]}'])
def test_ids_are_whole_numbers(spark, ids):
    # Made-up records with an id of another JSON type.
    with pytest.raises((PySparkException, Py4JJavaError)):
        _silver(spark, [f"{{{ids}}}"]).collect()


@pytest.mark.parametrize("field", ['"comments":"many"', '"comments":2.5', '"title":42', '"locked":1', '"created_at":1700000000'])
def test_a_value_of_the_wrong_type_fails_the_job(spark, field):
    # Made-up records with one value of another JSON type.
    df = _silver(spark, [f'{{"id":1,{field}}}'])
    with pytest.raises((PySparkException, Py4JJavaError)):
        df.collect()


def test_null_tokens_and_repeats(spark):
    df = _silver(spark, ['{"id":1,"title":"a"}', '{"id":1,"title":"a"}', "NULL", "\\N", "  ",
                         '{"id":null,"title":"x"}', '{"id":null,"title":"x"}', '{"title":"y"}'])
    titles = sorted(((r.issue_id or ""), r.title) for r in df.collect())
    assert titles == [("", "x"), ("", "y"), ("1", "a")]
