"""Streaming jobs: several file batches, a stop half-way, a resume and a rerun with no new input."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from issueflow import jobs
from issueflow.sources.raw import RAW_LINE_SCHEMA, stream_raw


def _split_by_load(spark, source_dir, entity, target_dir, first_half: bool | None):
    """Write an entity's landed lines as one Parquet file per load day (optionally half of them)."""
    raw = spark.read.parquet(os.path.join(source_dir, f"raw_{entity}.parquet"))
    days = sorted({r.d for r in raw.select(F.to_date("ingestion_timestamp").alias("d")).distinct().collect()})
    half = len(days) // 2
    chosen = days[:half] if first_half else days[half:] if first_half is False else days
    out = os.path.join(target_dir, f"raw_{entity}.parquet")
    for day in chosen:
        part = raw.where(F.to_date("ingestion_timestamp") == F.lit(day))
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(out, f"day={day:%Y%m%d}"))


def _stream(spark, target, entity):
    return (spark.readStream.schema(RAW_LINE_SCHEMA).option("maxFilesPerTrigger", 5)
            .option("recursiveFileLookup", "true").parquet(os.path.join(target, f"raw_{entity}.parquet")))


def _two_halves(spark, sf0001, entities, run):
    target = tempfile.mkdtemp(prefix="issueflow-landing-")
    root = tempfile.mkdtemp(prefix="issueflow-state-")
    for e in entities:
        _split_by_load(spark, sf0001, e, target, first_half=True)
    run(target, root)
    for e in entities:
        _split_by_load(spark, sf0001, e, target, first_half=False)
    return run(target, root)


def _landed(spark, folder: str, name: str, lines: list[tuple[str, str]]) -> None:
    """One landed file of (load time, JSON line) rows."""
    rows = [(line, dt.datetime.fromisoformat(loaded), name) for loaded, line in lines]
    spark.createDataFrame(rows, RAW_LINE_SCHEMA).coalesce(1).write.parquet(f"{folder}/raw_issues.parquet/{name}")


def test_stream_jobs_read_a_single_file_table(spark, sf0001):
    assert jobs.stream_issue_facts(spark, sf0001).count() == jobs.fact_issues_full_load(spark, sf0001).count()
    assert stream_raw(spark, sf0001, "issues").isStreaming
