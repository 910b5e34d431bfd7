"""The pipeline's declared checks: ten unique keys, ten not-null keys and fifteen references."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issueflow.operators.quality import check_not_null, check_relationship, check_unique
from issueflow.plans import gold as _gold
from issueflow.plans import silver as _silver

# Tables and columns that declare a unique, not-null key.
KEY_COLUMNS = [
    ("silver_issues", "issue_id"),
    ("silver_comments", "comment_id"),
    ("silver_labels", "label_id"),
    ("silver_milestones", "milestone_id"),
    ("silver_users", "user_id"),
    ("fact_issues_full_load", "issue_id"),
    ("fact_comments_full_load", "comment_id"),
    ("dim_labels", "label_id"),
    ("dim_milestones", "milestone_id"),
    ("dim_users", "user_id"),
]

# Declared references: (child table, child column, parent table, parent column).
RELATIONSHIPS = [
    ("fact_comments_full_load", "issue_id", "fact_issues_full_load", "issue_id"),
    ("fact_comments_full_load", "user_id", "dim_users", "user_id"),
    ("fact_comments_full_load", "created_date_key", "dim_dates", "date_key"),
    ("fact_comments_full_load", "updated_date_key", "dim_dates", "date_key"),
    ("fact_issues_full_load", "user_id", "dim_users", "user_id"),
    ("fact_issues_full_load", "milestone_id", "dim_milestones", "milestone_id"),
    ("fact_issues_full_load", "created_date_key", "dim_dates", "date_key"),
    ("fact_issues_full_load", "updated_date_key", "dim_dates", "date_key"),
    ("fact_issues_full_load", "closed_date_key", "dim_dates", "date_key"),
    ("dim_issue_labels", "label_id", "dim_labels", "label_id"),
    ("dim_issue_labels", "issue_id", "fact_issues_full_load", "issue_id"),
    ("dim_milestones", "created_date_key", "dim_dates", "date_key"),
    ("dim_milestones", "updated_date_key", "dim_dates", "date_key"),
    ("dim_milestones", "closed_date_key", "dim_dates", "date_key"),
    ("dim_milestones", "due_date_key", "dim_dates", "date_key"),
]

KEY_TABLES = sorted({t for t, _ in KEY_COLUMNS})
REFERENCE_TABLES = sorted({r[0] for r in RELATIONSHIPS} | {r[2] for r in RELATIONSHIPS})
CHECKED_TABLES = sorted(set(KEY_TABLES) | set(REFERENCE_TABLES))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def unique_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Duplicated non-null key values across all declared unique keys."""
    return _union(
        [
            check_unique(tables[t], c).select(
                F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                F.col("value").cast("string").alias("value"), "occurrences",
            )
            for t, c in KEY_COLUMNS
        ]
    )


def not_null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null key rows per declared key column; every column is listed, with 0 when clean."""
    return _union(
        [
            tables[t].agg(F.count(F.when(F.col(c).isNull(), 1)).alias("null_rows")).select(
                F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "null_rows"
            )
            for t, c in KEY_COLUMNS
        ]
    )


def relationship_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Child values with no parent, for every declared reference."""
    return _union(
        [
            check_relationship(tables[ct], cc, tables[pt], pc, small_parent=(pt == "dim_dates")).select(
                F.lit(ct).alias("table_name"), F.lit(cc).alias("column_name"),
                F.col("value").cast("string").alias("value"), "rows",
            )
            for ct, cc, pt, pc in RELATIONSHIPS
        ]
    )


def null_key_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The rows without a key, as JSON, for every declared key column."""
    return _union(
        [
            check_not_null(tables[t], c).select(
                F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.to_json(F.struct("*")).alias("row")
            )
            for t, c in KEY_COLUMNS
        ]
    )


def violations(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """What breaks each kind of check, for inspection: repeated values, rows without a key, values without a parent."""
    return {
        "unique": unique_key_violations(tables),
        "not_null": null_key_rows(tables),
        "relationships": relationship_violations(tables),
    }


def quality_report(found: Mapping[str, DataFrame]) -> DataFrame:
    """One row per declared check (35) with its failure count and whether it passed, from stored ``violations``."""
    failures = _union([
        rows.groupBy("table_name", "column_name", F.lit(kind).alias("check")).agg(
            (F.sum("rows") if kind == "relationships" else F.count("*")).alias("failures"))
        for kind, rows in found.items()
    ])
    spark = failures.sparkSession
    declared = spark.createDataFrame(
        [(t, c, "unique", None) for t, c in KEY_COLUMNS]
        + [(t, c, "not_null", None) for t, c in KEY_COLUMNS]
        + [(ct, cc, "relationships", f"{pt}.{pc}") for ct, cc, pt, pc in RELATIONSHIPS],
        "table_name string, column_name string, check string, parent string",
    )
    report = declared.join(failures, ["table_name", "column_name", "check"], "left")
    return report.select(
        "table_name",
        "column_name",
        "check",
        "parent",
        F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"),
        (F.coalesce(F.col("failures"), F.lit(0)) == 0).alias("passed"),
    )


class QualityGateError(RuntimeError):
    """A declared check failed and the gate stops the dependent steps."""


# Equivalent DuckDB SQL ---------------------------------------------------------------------------


_DUCK_TABLES = {
    "silver_issues": _silver.SILVER_ISSUES_SQL,
    "silver_comments": _silver.SILVER_COMMENTS_SQL,
    "silver_labels": _silver.SILVER_LABELS_SQL,
    "silver_milestones": _silver.SILVER_MILESTONES_SQL,
    "silver_users": _silver.SILVER_USERS_SQL,
    "fact_issues_full_load": _gold.FACT_ISSUES_FULL_LOAD_SQL,
    "fact_comments_full_load": _gold.FACT_COMMENTS_FULL_LOAD_SQL,
    "dim_labels": _gold.DIM_LABELS_SQL,
    "dim_milestones": _gold.DIM_MILESTONES_SQL,
    "dim_users": _gold.DIM_USERS_SQL,
    "dim_issue_labels": _gold.DIM_ISSUE_LABELS_SQL,
    "dim_dates": "SELECT CAST(strftime(CAST(d AS DATE), '%Y%m%d') AS INTEGER) AS date_key "
                 "FROM range(DATE '2010-01-01', DATE '2036-01-01', INTERVAL 1 DAY) t(d)",
}
_DUCK_WITH = "WITH " + ", ".join(f"{name} AS ({sql})" for name, sql in _DUCK_TABLES.items())

CHECK_UNIQUE_KEYS_SQL = _DUCK_WITH + " " + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS occurrences "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in KEY_COLUMNS
)
CHECK_NOT_NULL_KEYS_SQL = _DUCK_WITH + " " + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {t}"
    for t, c in KEY_COLUMNS
)
CHECK_RELATIONSHIPS_SQL = _DUCK_WITH + " " + " UNION ALL ".join(
    f"SELECT '{ct}' AS table_name, '{cc}' AS column_name, CAST({cc} AS VARCHAR) AS value, count(*) AS rows "
    f"FROM {ct} WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL) GROUP BY {cc}"
    for ct, cc, pt, pc in RELATIONSHIPS
)
QUALITY_REPORT_SQL = _DUCK_WITH + ", f AS (" + " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'unique' AS \"check\", NULL AS parent, "
     f"(SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)) AS failures"
     for t, c in KEY_COLUMNS]
    + [f"SELECT '{t}', '{c}', 'not_null', NULL, (SELECT count(*) FROM {t} WHERE {c} IS NULL)" for t, c in KEY_COLUMNS]
    + [f"SELECT '{ct}', '{cc}', 'relationships', '{pt}.{pc}', (SELECT count(*) FROM {ct} WHERE {cc} IS NOT NULL "
       f"AND {cc} NOT IN (SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL))" for ct, cc, pt, pc in RELATIONSHIPS]
) + ") SELECT table_name, column_name, \"check\", parent, failures, failures = 0 AS passed FROM f"
