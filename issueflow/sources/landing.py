"""Landed newline-delimited JSON files: batch and streaming scans into landed-line rows.

Files live under ``<root>/<entity>/...`` in any folder layout; compressed files
(gzip and other Hadoop codecs) are decompressed by extension.  Every line
becomes one row with its text (invalid UTF-8 replaced), the file it came from
(relative to the landing root's parent, never an absolute path) and a load time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issueflow.functions import ntz_literal


def _relative(file_path: Column, root: str) -> Column:
    root = root.rstrip("/")
    bare = root.split(":", 1)[1] if ":" in root.split("/", 1)[0] else root
    name = bare.rstrip("/").rsplit("/", 1)[-1]
    return F.concat(F.lit(f"{name}/"), F.substring_index(file_path, f"{bare}/", -1))


def read_landed_files(spark: SparkSession, root: str, entity: str, loaded_at: dt.datetime) -> DataFrame:
    """Every line of an entity's landed files as ``raw_json``, ``ingestion_timestamp``, ``source_file``."""
    path = f"{root.rstrip('/')}/{entity}"
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    return lines.select(
        F.make_valid_utf8(F.col("value")).alias("raw_json"),
        ntz_literal(loaded_at).alias("ingestion_timestamp"),
        _relative(F.col("_metadata.file_path"), root).alias("source_file"),
    )


def stream_landed_files(spark: SparkSession, root: str, entity: str, files_per_trigger: int | None = None):
    """New landed files of an entity as a stream of landed-line rows.

    The load time of a line is its file's modification time, so a micro-batch
    replayed after a failure reproduces exactly the rows it wrote before.
    """
    path = f"{root.rstrip('/')}/{entity}"
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    lines = reader.load(path)
    return lines.select(
        F.make_valid_utf8(F.col("value")).alias("raw_json"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("ingestion_timestamp"),
        _relative(F.col("_metadata.file_path"), root).alias("source_file"),
    )
