"""The calendar dimension: one row per day with its date key and calendar attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issueflow.functions import date_key

# Calendar bounds of the date dimension: 2010-01-01 up to, not including, 2036-01-01.
CALENDAR_START = dt.date(2010, 1, 1)
CALENDAR_END = dt.date(2036, 1, 1)


def date_spine(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` up to ``end`` (end excluded), generated in parallel."""
    days = (end - start).days
    return spark.range(0, days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))


def dim_dates(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Calendar attributes for each day: keys, parts, English names, ISO week and weekday."""
    d = F.col("full_date")
    quarter_start = F.trunc(d, "quarter")
    return date_spine(spark, start, end).select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.monthname(d).alias("month_name"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofmonth(d).alias("day"),
        (F.weekday(d) + 1).alias("day_of_week"),
        F.dayname(d).alias("day_name"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        F.trunc(d, "month").alias("month_start_date"),
        F.last_day(d).alias("month_end_date"),
        quarter_start.alias("quarter_start_date"),
        F.last_day(F.add_months(quarter_start, 2)).alias("quarter_end_date"),
    )


def calendar_key_bounds(start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> tuple[int, int]:
    """First and last date key of the calendar, both included."""
    last = end - dt.timedelta(days=1)
    return (int(start.strftime("%Y%m%d")), int(last.strftime("%Y%m%d")))
