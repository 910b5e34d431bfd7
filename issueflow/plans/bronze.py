"""Bronze: landed lines classified, parsed and kept with their lineage.

Each landed line becomes a bronze row when it is one JSON object; blank lines and
null tokens are skipped, and anything else is set aside as a reject so the load
continues past it.  The parsed document is kept as a VARIANT next to the text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issueflow.functions import (
    LINE_MALFORMED,
    LINE_SKIPPED,
    LINE_VALID,
    half_away_round,
    id_text,
    json_field,
    line_class,
    parse_document,
)
from issueflow.operators.dedupe import latest_per_key
from issueflow.sources.raw import ENTITIES, PLACE

BRONZE_COLUMNS = ["entity", "raw_json", "ingestion_timestamp", "source_file", "record_id"]
REJECT_COLUMNS = ["entity", "raw_json", "ingestion_timestamp", "source_file"]



def _place(df: DataFrame) -> list[str]:
    return [PLACE] if PLACE in df.columns else []


def record_name(id_col: str = "record_id", raw_col: str = "raw_json") -> Column:
    """A key that every record has: its id, or a digest of its line if it has none."""
    return F.coalesce(F.concat(F.lit("id "), F.col(id_col)), F.sha2(F.col(raw_col), 256))


def classify_lines(raw: DataFrame, entity: str) -> DataFrame:
    """Tag each landed line with its entity, parsed document, class and top-level id."""
    parsed = raw.select(
        F.lit(entity).alias("entity"),
        "raw_json",
        "ingestion_timestamp",
        "source_file",
        *_place(raw),
        parse_document("raw_json").alias("doc"),
    )
    classified = parsed.withColumn("line_class", line_class("raw_json", F.col("doc")))
    return classified.withColumn(
        "record_id", F.when(F.col("line_class") == LINE_VALID, id_text(F.col("doc")))
    )


def classify_all(raws: Mapping[str, DataFrame]) -> DataFrame:
    """Classified lines of every entity in one DataFrame."""
    frames = [classify_lines(raws[e], e) for e in ENTITIES if e in raws]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def valid_records(classified: DataFrame) -> DataFrame:
    """Valid lines only, with their parsed document.

    Rows are kept by exploding a zero- or one-element array rather than by a
    filter: a filter on the class would be pushed below the projection that
    parses the line and parse every line a second time, while a generator keeps
    the single parse.
    """
    keep = F.when(F.col("line_class") == LINE_VALID, F.array(F.lit(True))).otherwise(
        F.array().cast("array<boolean>")
    )
    return classified.withColumn("_keep", F.explode(keep)).drop("_keep")


def bronze_rows(classified: DataFrame, with_document: bool = False) -> DataFrame:
    """Rows appended to the bronze tables: every valid line, repeats kept."""
    cols = BRONZE_COLUMNS + (["doc", *_place(classified)] if with_document else [])
    return valid_records(classified).select(*cols)


def compacted_rows(bronze: DataFrame) -> DataFrame:
    """Bronze rows with one row per distinct line of each entity, whatever number of loads repeated it.

    ``copies`` tells how many lines a row stands for, ``first_loaded_at`` and ``last_loaded_at`` when they were loaded;
    ``source_file`` is that of the last load.  Rows that were compacted before bring their own ``copies`` and
    ``first_loaded_at``, so compacting again changes nothing.  Models built on the result, with ``last_loaded_at`` as
    the load time, pick the same current records.
    """
    compacted = "copies" in bronze.columns
    loaded = F.col("ingestion_timestamp")
    newest_first = F.struct((-F.unix_micros(loaded.cast("timestamp"))).alias("age"), "source_file")
    place = [F.max(F.struct(loaded, PLACE))[PLACE].alias(PLACE) for _ in _place(bronze)]
    return bronze.groupBy("entity", "raw_json").agg(
        F.min("record_id").alias("record_id"),  # a line has one id
        F.min("first_loaded_at" if compacted else loaded).alias("first_loaded_at"),
        F.max(loaded).alias("last_loaded_at"),
        F.min(newest_first)["source_file"].alias("source_file"),
        F.sum("copies" if compacted else F.lit(1)).cast("long").alias("copies"),
        *place)


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Malformed lines, kept whole for inspection."""
    keep = F.when(F.col("line_class") == LINE_MALFORMED, F.array(F.lit(True))).otherwise(
        F.array().cast("array<boolean>")
    )
    return classified.withColumn("_keep", F.explode(keep)).select(*REJECT_COLUMNS)


def load_audit(classified: DataFrame) -> DataFrame:
    """Per landed file and load: line classes, distinct ids and repeated lines.

    Repeats are counted on a SHA-256 digest of the line, which keeps the shuffle
    small when lines are long stack traces.
    """
    def is_(cls: str):
        return F.when(F.col("line_class") == cls, 1).otherwise(0)

    return classified.groupBy("entity", "source_file", "ingestion_timestamp").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(is_(LINE_SKIPPED)).cast("bigint").alias("skipped"),
        F.sum(is_(LINE_MALFORMED)).cast("bigint").alias("malformed"),
        F.sum(is_(LINE_VALID)).cast("bigint").alias("valid"),
        F.count_distinct("record_id").alias("distinct_ids"),
        (F.count(F.lit(1)) - F.count_distinct(F.sha2(F.col("raw_json").cast("binary"), 256))).alias("repeated_lines"),
    )


def duplicate_report(classified: DataFrame) -> DataFrame:
    """Per entity and load: exact repeats and ids already loaded by an earlier load.

    A line's text fixes its id, so distinct (line, file) pairs add up over the
    ids of a load: one aggregation by (entity, load, id) yields every count, and
    a window per (entity, id) finds the loads that saw the id before.
    """
    line_digest = F.sha2(F.concat_ws("\u0000", F.col("raw_json"), F.col("source_file")).cast("binary"), 256)
    per_id = (
        valid_records(classified)
        .groupBy("entity", "ingestion_timestamp", "record_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct(line_digest).alias("pairs"))
    )
    w = Window.partitionBy("entity", "record_id")
    seen_before = F.col("record_id").isNotNull() & (
        F.min("ingestion_timestamp").over(w) < F.col("ingestion_timestamp")
    )
    flagged = per_id.withColumn("_seen", seen_before)
    out = flagged.groupBy("entity", "ingestion_timestamp").agg(
        F.sum("n").cast("bigint").alias("valid"),
        F.count("record_id").alias("distinct_ids"),
        (F.sum("n") - F.sum("pairs")).cast("bigint").alias("exact_repeats"),
        F.count(F.when(F.col("_seen"), 1)).alias("ids_seen_before"),
    )
    return out.select(
        "entity", "ingestion_timestamp", "valid", "distinct_ids", "exact_repeats", "ids_seen_before",
        (F.col("distinct_ids") - F.col("ids_seen_before")).alias("new_ids"),
    )


def late_arrivals(classified: DataFrame, late_days: int = 7) -> DataFrame:
    """Per entity and first load: records first seen, how many were late, and the worst lateness."""
    valid = valid_records(classified).select(
        "entity",
        "record_id",
        "ingestion_timestamp",
        "raw_json",
        json_field(F.col("doc"), "$.created_at", "timestamp").alias("created_at"),
        json_field(F.col("doc"), "$.updated_at", "timestamp").alias("updated_at"),
    )
    valid = valid.where(F.col("record_id").isNotNull() & F.col("created_at").isNotNull())
    first = latest_per_key(
        valid,
        ["entity", "record_id"],
        [F.col("ingestion_timestamp").asc(), F.col("updated_at").desc_nulls_last(), F.col("raw_json").desc()],
    )
    loaded_at = F.col("ingestion_timestamp").cast("timestamp")
    lateness = F.unix_seconds(loaded_at) - F.unix_seconds(F.col("created_at"))
    return (
        first.withColumn("lateness", lateness)
        .groupBy("entity", "ingestion_timestamp")
        .agg(
            F.count(F.lit(1)).alias("first_seen"),
            F.sum(F.when(F.col("lateness") > late_days * 86400, 1).otherwise(0)).cast("bigint").alias("late"),
            F.max("lateness").alias("max_lateness"),
        )
        .select(
            "entity",
            "ingestion_timestamp",
            "first_seen",
            "late",
            half_away_round(F.col("max_lateness"), 86400).alias("max_lateness_days"),
        )
    )


# Equivalent DuckDB SQL ---------------------------------------------------------------------------

_DUCK_SKIPPED = r"regexp_matches(raw_json, '^\s*(NULL|\\N)?\s*$')"
_DUCK_VALID = r"(json_valid(raw_json) AND regexp_matches(raw_json, '^\s*[{].*[}]\s*$', 's'))"


def _duck_classified(entity: str) -> str:
    return (
        f"SELECT '{entity}' AS entity, raw_json, ingestion_timestamp, source_file, "
        f"CASE WHEN {_DUCK_SKIPPED} THEN 'skipped' WHEN {_DUCK_VALID} THEN 'valid' ELSE 'malformed' END AS cls, "
        f"CASE WHEN NOT {_DUCK_SKIPPED} AND {_DUCK_VALID} THEN json_extract_string(raw_json, '$.id') END AS record_id "
        f"FROM raw_{entity}"
    )


_DUCK_ALL_LINES = " UNION ALL ".join(_duck_classified(e) for e in ENTITIES)

LOAD_BRONZE_TABLES_SQL = (
    f"SELECT entity, raw_json, ingestion_timestamp, source_file, record_id FROM ({_DUCK_ALL_LINES}) WHERE cls = 'valid'"
)
QUARANTINE_MALFORMED_LINES_SQL = (
    f"SELECT entity, raw_json, ingestion_timestamp, source_file FROM ({_DUCK_ALL_LINES}) WHERE cls = 'malformed'"
)
BRONZE_LOAD_AUDIT_SQL = f"""
SELECT entity, source_file, ingestion_timestamp, count(*) AS lines,
       count(*) FILTER (WHERE cls = 'skipped') AS skipped, count(*) FILTER (WHERE cls = 'malformed') AS malformed,
       count(*) FILTER (WHERE cls = 'valid') AS valid, count(DISTINCT record_id) AS distinct_ids,
       count(*) - count(DISTINCT raw_json) AS repeated_lines
FROM ({_DUCK_ALL_LINES}) GROUP BY 1, 2, 3
"""
DUPLICATE_RECORDS_REPORT_SQL = f"""
WITH v AS (SELECT * FROM ({_DUCK_ALL_LINES}) WHERE cls = 'valid'),
firsts AS (SELECT entity, record_id, min(ingestion_timestamp) AS t0 FROM v WHERE record_id IS NOT NULL GROUP BY 1, 2),
ids AS (SELECT DISTINCT v.entity, v.ingestion_timestamp, v.record_id, firsts.t0 FROM v
        JOIN firsts ON firsts.entity = v.entity AND firsts.record_id = v.record_id),
idc AS (SELECT entity, ingestion_timestamp, count(*) AS distinct_ids,
               count(*) FILTER (WHERE t0 < ingestion_timestamp) AS ids_seen_before FROM ids GROUP BY 1, 2),
base AS (SELECT entity, ingestion_timestamp, count(*) AS valid,
                count(*) - count(DISTINCT (raw_json, source_file)) AS exact_repeats FROM v GROUP BY 1, 2)
SELECT base.entity, base.ingestion_timestamp, valid, coalesce(distinct_ids, 0) AS distinct_ids, exact_repeats,
       coalesce(ids_seen_before, 0) AS ids_seen_before, coalesce(distinct_ids, 0) - coalesce(ids_seen_before, 0) AS new_ids
FROM base LEFT JOIN idc ON idc.entity = base.entity AND idc.ingestion_timestamp = base.ingestion_timestamp
"""
LATE_ARRIVALS_REPORT_SQL = f"""
WITH v AS (SELECT entity, record_id, ingestion_timestamp, raw_json,
                  timezone('UTC', CAST(json_extract_string(raw_json, '$.created_at') AS TIMESTAMPTZ)) AS created_at,
                  timezone('UTC', CAST(json_extract_string(raw_json, '$.updated_at') AS TIMESTAMPTZ)) AS updated_at
           FROM ({_duck_classified('issues')} UNION ALL {_duck_classified('comments')})
           WHERE cls = 'valid' AND record_id IS NOT NULL),
f AS (SELECT * FROM v WHERE created_at IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY entity, record_id
                                 ORDER BY ingestion_timestamp, updated_at DESC NULLS LAST, raw_json DESC) = 1),
x AS (SELECT entity, ingestion_timestamp,
             CAST(floor(epoch(ingestion_timestamp)) AS BIGINT) - CAST(floor(epoch(created_at)) AS BIGINT) AS late_s FROM f)
SELECT entity, ingestion_timestamp, count(*) AS first_seen, count(*) FILTER (WHERE late_s > 7 * 86400) AS late,
       sign(max(late_s)) * ((abs(max(late_s)) * 2000000 + 86400) // 172800) / 1e6 AS max_lateness_days
FROM x GROUP BY 1, 2
"""
