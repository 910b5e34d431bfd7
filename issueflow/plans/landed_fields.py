"""Which fields landed records carry, in which types and since when, so that a changed API is noticed early."""

from __future__ import annotations

import json
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issueflow.session import ship_package

JSON_TYPES = {type(None): "null", bool: "boolean", int: "integer", float: "decimal", str: "string", list: "array", dict: "object"}
# A task hands its counts on when it holds this many, as records can use ids as keys.
HELD_COUNTS = 100_000


def _number(text: str) -> int | float:
    """Any whole number for a text such as 2.0 or 1e3, else any other."""
    value = Decimal(text)
    return 0 if value == value.to_integral_value() else 0.5


def fields_of(line: str) -> set[tuple[str, str]]:
    """The path and JSON type of every value below the top of a record, each once."""
    found: set[tuple[str, str]] = set()
    left = [("", json.loads(line, parse_float=_number, parse_int=lambda _: 0, strict=False))]
    while left:
        path, value = left.pop()
        inner = [(f"{path}.{key}" if path else key, v) for key, v in value.items()] if isinstance(value, dict) else [
            (f"{path}[]", v) for v in value] if isinstance(value, list) else []
        found.update((name, JSON_TYPES[type(v)]) for name, v in inner)
        left += inner
    return found


def landed_field_types(bronze: DataFrame) -> DataFrame:
    """One row per ``entity``, ``path`` and ``json_type``: in how many lines it occurs, and when these were loaded.

    A path joins keys with dots; ``[]`` stands for the elements of an array.  Each task counts its own lines, so only
    counts are shuffled.  ``bronze`` holds valid lines; repeated lines count each time.
    """
    ship_package(bronze.sparkSession)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple, list[int]] = {}

        def rows() -> pa.RecordBatch:
            table = [(entity, path.encode(errors="replace").decode(), kind, *n) for (entity, path, kind), n in counts.items()]
            kinds = [pa.string()] * 3 + [pa.int64()] * 3
            columns = [pa.array([row[i] for row in table], kind) for i, kind in enumerate(kinds)]
            return pa.RecordBatch.from_arrays(columns, names=["entity", "path", "json_type", "records", "first", "last"])

        for batch in batches:
            for entity, line, loaded in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                for field in fields_of(line):
                    n = counts.setdefault((entity, *field), [0, loaded, loaded])
                    n[:] = n[0] + 1, min(n[1], loaded), max(n[2], loaded)
                if len(counts) >= HELD_COUNTS:
                    yield rows()
                    counts.clear()
        yield rows()

    lines = bronze.select("entity", "raw_json", F.unix_micros(F.col("ingestion_timestamp").cast("timestamp")).alias("loaded"))
    parts = lines.mapInArrow(counted, "entity string, path string, json_type string, records long, first long, last long")
    first, last = (F.timestamp_micros(column).cast("timestamp_ntz") for column in (F.min("first"), F.max("last")))
    return parts.groupBy("entity", "path", "json_type").agg(
        F.sum("records").alias("records"), first.alias("first_loaded_at"), last.alias("last_loaded_at"))
