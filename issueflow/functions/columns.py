"""Scalar column expressions used across models.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Dates are cut in the session time zone, which the jobs pin to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(ts: Column | str) -> Column:
    """The calendar date of an instant as the integer yyyymmdd; null stays null."""
    d = F.to_date(ts)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def repo_of_url(url: Column | str) -> Column:
    """``org/name`` taken from the two path segments after ``/repos/`` in an API url.

    Null when the url is null or has no such segments.
    """
    found = F.regexp_extract(url, r"/repos/([^/]+/[^/]+)", 1)
    return F.when(found != "", found)


def word_list(text: Column | str) -> Column:
    """The words of a text in order, in lower case: runs of Unicode letters, marks and numbers; null has none."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.transform(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{M}\p{N}]+)"), F.lit(1)), F.lower)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (may be negative)."""
    return F.unix_seconds(F.col(end) if isinstance(end, str) else end) - F.unix_seconds(
        F.col(start) if isinstance(start, str) else start
    )


def half_away_round(numerator: Column, denominator: int, places: int = 6) -> Column:
    """``numerator / denominator`` rounded to ``places`` decimals, half away from zero, as double.

    The quotient is computed in decimal arithmetic so the rounding is exact.
    """
    num = numerator.cast("decimal(30,0)")
    den = F.lit(denominator).cast("decimal(12,0)")
    return F.round(num / den, places).cast("double")


def duration(start: Column | str, end: Column | str, unit_seconds: int, places: int = 6) -> Column:
    """Whole seconds between two instants expressed in a unit (3600 for hours, 86400 for days)."""
    return half_away_round(whole_seconds_between(start, end), unit_seconds, places)


def mean_of_two_rounded(low: Column, high: Column, unit_seconds: int, places: int = 6) -> Column:
    """Mean of two whole-second values in a unit, rounded half away from zero.

    Used for exact medians: ``(low + high) / (2 * unit)`` with one final rounding.
    """
    return half_away_round(low + high, 2 * unit_seconds, places)


def half_away_ratio(numerator: Column, denominator: Column, places: int = 6) -> Column:
    """``numerator / denominator`` of two counts, rounded half up once, as double; null for a denominator of 0.

    The rounding is done on whole numbers: a quotient that already lost digits would be rounded twice.
    """
    scale, twice = 10**places, 2 * denominator
    above = 2 * scale * numerator + denominator
    return F.round(F.try_divide(above - F.try_mod(above, twice), twice)) / scale


def decimal_order(id_text_col: Column | str) -> Column:
    """Sort key for ids held as decimal text: by numeric value, not by text."""
    col = F.col(id_text_col) if isinstance(id_text_col, str) else id_text_col
    return col.cast("decimal(38,0)")


def ntz_literal(value) -> Column:
    """A wall-clock time (or date) as a ``timestamp_ntz`` literal, independent of any time zone."""
    text = value.strftime("%Y-%m-%d %H:%M:%S.%f") if hasattr(value, "hour") else value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(text).cast("timestamp_ntz")
