"""Raw landed-line tables.

Each entity's landing table holds one row per line of a landed NDJSON file:
``raw_json`` (the line), ``ingestion_timestamp`` (run time of the load that
appended it) and ``source_file`` (its landed path).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ENTITIES = ("issues", "comments", "labels", "milestones")

# Where a record stood when it was extracted; only records read from an API have one.
PLACE = "place"

RAW_LINE_SCHEMA = "raw_json string, ingestion_timestamp timestamp_ntz, source_file string"


def raw_table_name(entity: str) -> str:
    """Name of the landed-line table of an entity, e.g. ``raw_issues``."""
    return f"raw_{entity}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a Parquet table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_raw(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    """Scan the landed lines of one entity."""
    return spark.read.schema(RAW_LINE_SCHEMA).parquet(table_path(tables_dir, raw_table_name(entity)))


def stream_glob(path: str) -> str:
    """A glob matching exactly ``path``.

    A file stream source needs a directory or a glob; a glob also matches a table
    stored as a single file, so both layouts stream the same way.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def stream_raw(spark: SparkSession, tables_dir: str, entity: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read the landed lines of one entity as a stream of new files."""
    reader = spark.readStream.schema(RAW_LINE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_glob(table_path(tables_dir, raw_table_name(entity))))
