"""Silver: typed, current records per entity.

Every entity is reduced to its current record per top-level id: the valid line
with the latest load, then the latest ``updated_at``, then the greatest line text
bytewise.  Records without an id are each kept once per distinct line.  Selection
happens on the line text and its ordering fields only; the winners are then
parsed and typed, so the shuffle carries each record once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issueflow.functions import json_field
from issueflow.operators.dedupe import latest_per_key, record_key
from issueflow.plans.bronze import valid_records
from issueflow.sources.raw import PLACE

LINEAGE = ["source_file", "ingestion_timestamp"]

# Typed columns of each entity: (column, JSON path, Spark type).  Ids are read as text.
ISSUE_FIELDS = [
    ("issue_id", "$.id", "id"),
    ("issue_number", "$.number", "bigint"),
    ("issue_url", "$.url", "string"),
    ("user_id", "$.user.id", "id"),
    ("milestone_id", "$.milestone.id", "id"),
    ("state", "$.state", "string"),
    ("title", "$.title", "string"),
    ("body", "$.body", "string"),
    ("comments", "$.comments", "bigint"),
    ("locked", "$.locked", "boolean"),
    ("created_at", "$.created_at", "timestamp"),
    ("updated_at", "$.updated_at", "timestamp"),
    ("closed_at", "$.closed_at", "timestamp"),
]
COMMENT_FIELDS = [
    ("comment_id", "$.id", "id"),
    ("issue_url", "$.issue_url", "string"),
    ("user_id", "$.user.id", "id"),
    ("author_association", "$.author_association", "string"),
    ("body", "$.body", "string"),
    ("created_at", "$.created_at", "timestamp"),
    ("updated_at", "$.updated_at", "timestamp"),
]
LABEL_FIELDS = [
    ("label_id", "$.id", "id"),
    ("name", "$.name", "string"),
    ("color", "$.color", "string"),
    ("description", "$.description", "string"),
    ("created_at", "$.created_at", "timestamp"),
    ("is_default", "$.default", "boolean"),
]
MILESTONE_FIELDS = [
    ("milestone_id", "$.id", "id"),
    ("number", "$.number", "bigint"),
    ("title", "$.title", "string"),
    ("description", "$.description", "string"),
    ("state", "$.state", "string"),
    ("due_on", "$.due_on", "timestamp"),
    ("created_at", "$.created_at", "timestamp"),
    ("updated_at", "$.updated_at", "timestamp"),
    ("closed_at", "$.closed_at", "timestamp"),
]
USER_FIELDS = [
    ("user_id", "$.user.id", "id"),
    ("username", "$.user.login", "string"),
    ("type", "$.user.type", "string"),
    ("site_admin", "$.user.site_admin", "boolean"),
]


def typed_columns(doc: Column, fields) -> list[Column]:
    """Strictly typed columns read from a parsed document."""
    return [json_field(doc, path, kind).alias(name) for name, path, kind in fields]


def current_order(has_updated_at: bool = True, has_place: bool = False) -> list[Column]:
    """Current-record order: latest load, then latest update, then greatest line text.

    Records read from an API come in order of run, page and position before their text.

    Identical lines landed in two files by the same load are told apart by the
    file name, ascending, so the choice is deterministic.
    """
    order = [F.col("ingestion_timestamp").desc()]
    if has_updated_at:
        order.append(F.col("_updated_at").desc_nulls_last())
    if has_place:
        order.append(F.col(PLACE).desc())
    order.append(F.col("raw_json").desc())
    order.append(F.col("source_file").asc())
    return order


def current_records(bronze: DataFrame, has_updated_at: bool = True) -> DataFrame:
    """One valid line per record (top-level id, or the line itself when the id is null).

    Returns ``record_id``, ``raw_json`` and lineage; the document is re-parsed by
    the caller after the shuffle.
    """
    placed = PLACE in bronze.columns
    cols = [F.col("record_id"), F.col("raw_json"), *[F.col(c) for c in LINEAGE], *([F.col(PLACE)] if placed else [])]
    if has_updated_at:
        cols.append(json_field(F.col("doc"), "$.updated_at", "timestamp").alias("_updated_at"))
    lines = valid_records(bronze).select(*cols)
    picked = latest_per_key(lines, [F.col("record_id"), record_key("record_id")], current_order(has_updated_at, placed))
    return picked.drop("_updated_at", PLACE)


def _typed(current: DataFrame, fields, extra: list[Column] | None = None) -> DataFrame:
    doc = F.parse_json(F.col("raw_json"))
    return current.select(*typed_columns(doc, fields), *(extra or []), *LINEAGE)


def silver_issues(bronze_issues: DataFrame) -> DataFrame:
    """Current issue records, typed; pull requests stay."""
    return silver_issues_from_current(current_records(bronze_issues))


def silver_issues_from_current(current: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    """``silver_issues`` from already selected current records (``current_records`` output), with ``extra`` columns."""
    return _typed(current, ISSUE_FIELDS, extra)


def silver_issues_with_flags(bronze_issues: DataFrame) -> DataFrame:
    """``silver_issues`` plus ``is_pull_request`` and ``reactions_total`` from the same records."""
    doc = F.parse_json(F.col("raw_json"))
    extra = [
        F.variant_get(doc, "$.pull_request", "variant").isNotNull().alias("_pr_present"),
        F.is_variant_null(F.variant_get(doc, "$.pull_request", "variant")).alias("_pr_null"),
        json_field(doc, "$.reactions.total_count", "bigint").alias("reactions_total"),
    ]
    out = _typed(current_records(bronze_issues), ISSUE_FIELDS, extra)
    return out.withColumn(
        "is_pull_request", F.col("_pr_present") & ~F.coalesce(F.col("_pr_null"), F.lit(False))
    ).drop("_pr_present", "_pr_null")


def silver_issue_versions(bronze_issues: DataFrame) -> DataFrame:
    """Every valid issue line typed, with no current-record selection (repeats kept)."""
    valid = valid_records(bronze_issues)
    return valid.select(*typed_columns(F.col("doc"), ISSUE_FIELDS), *LINEAGE)


def silver_comments(bronze_comments: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    """Current comment records, typed; the parent issue is known only by its url.  ``extra`` columns are appended."""
    return _typed(current_records(bronze_comments), COMMENT_FIELDS, extra)


def silver_labels(bronze_labels: DataFrame) -> DataFrame:
    """Current label records, typed; labels carry no ``updated_at``."""
    return _typed(current_records(bronze_labels, has_updated_at=False), LABEL_FIELDS)


def silver_milestones(bronze_milestones: DataFrame) -> DataFrame:
    """Current milestone records, typed."""
    return _typed(current_records(bronze_milestones), MILESTONE_FIELDS)


def silver_issue_labels(bronze_issues: DataFrame) -> DataFrame:
    """Issue-label links: one row per element of each current issue's ``labels`` array.

    Repeats stay; an empty, null or missing array gives no row.
    """
    return silver_issue_labels_from_current(current_records(bronze_issues))


def silver_issue_labels_from_current(current: DataFrame) -> DataFrame:
    """``silver_issue_labels`` from already selected current issue records."""
    doc = F.parse_json(F.col("raw_json"))
    current = current.select(
        json_field(doc, "$.id", "id").alias("issue_id"), F.variant_get(doc, "$.labels", "array<variant>").alias("_labels")
    )
    return current.select("issue_id", F.explode("_labels").alias("_label")).select(
        "issue_id", json_field(F.col("_label"), "$.id", "id").alias("label_id")
    )


def user_candidates(bronze: DataFrame) -> DataFrame:
    """The author embedded in every valid record (all versions), with its ordering fields."""
    doc = F.col("doc")
    return valid_records(bronze).select(
        *typed_columns(doc, USER_FIELDS),
        *LINEAGE,
        json_field(doc, "$.updated_at", "timestamp").alias("_updated_at"),
    )


def silver_users(bronze_issues: DataFrame, bronze_comments: DataFrame) -> DataFrame:
    """One row per author id (null ids form one row), taking the most recently loaded details.

    Ties on load time fall to the record's latest ``updated_at``, then ascending
    source file, login, type and admin flag, nulls last.
    """
    candidates = user_candidates(bronze_comments).unionByName(user_candidates(bronze_issues))
    order = [
        F.col("ingestion_timestamp").desc(),
        F.col("_updated_at").desc_nulls_last(),
        F.col("source_file").asc_nulls_last(),
        F.col("username").asc_nulls_last(),
        F.col("type").asc_nulls_last(),
        F.col("site_admin").asc_nulls_last(),
    ]
    return latest_per_key(candidates, ["user_id"], order).drop("_updated_at")


# Equivalent DuckDB SQL ---------------------------------------------------------------------------
# The same models stated in DuckDB SQL over the landed-line tables, used to test the Spark code.


def duck_valid_lines(table: str) -> str:
    """DuckDB: valid lines (one JSON object) of a landed-line table, with the top-level id."""
    return (
        "SELECT raw_json, ingestion_timestamp, source_file, json_extract_string(raw_json, '$.id') AS record_id "
        f"FROM {table} WHERE json_valid(raw_json) AND regexp_matches(raw_json, '^\\s*[{{].*[}}]\\s*$', 's')"
    )


def duck_timestamp(path: str) -> str:
    return f"timezone('UTC', CAST(json_extract_string(raw_json, '{path}') AS TIMESTAMPTZ))"


def duck_typed(fields) -> str:
    cols = []
    for name, path, kind in fields:
        if kind in ("id", "string"):
            cols.append(f"json_extract_string(raw_json, '{path}') AS {name}")
        elif kind == "timestamp":
            cols.append(f"{duck_timestamp(path)} AS {name}")
        else:
            cols.append(f"CAST(json_extract(raw_json, '{path}') AS {kind.upper()}) AS {name}")
    return ", ".join(cols)


def duck_current(table: str, fields, has_updated_at: bool = True) -> str:
    """DuckDB: current record per id (or per distinct line when the id is null), typed."""
    order = "ingestion_timestamp DESC, " + (f"{duck_timestamp('$.updated_at')} DESC NULLS LAST, " if has_updated_at else "")
    return (
        f"SELECT {duck_typed(fields)}, source_file, ingestion_timestamp, raw_json FROM ({duck_valid_lines(table)}) "
        "QUALIFY row_number() OVER (PARTITION BY record_id, CASE WHEN record_id IS NULL THEN raw_json END "
        f"ORDER BY {order}raw_json DESC, source_file ASC) = 1"
    )


def duck_columns(sql_select: str, fields) -> str:
    names = ", ".join(f[0] for f in fields)
    return f"SELECT {names}, source_file, ingestion_timestamp FROM ({sql_select})"


SILVER_ISSUES_SQL = duck_columns(duck_current("raw_issues", ISSUE_FIELDS), ISSUE_FIELDS)
SILVER_COMMENTS_SQL = duck_columns(duck_current("raw_comments", COMMENT_FIELDS), COMMENT_FIELDS)
SILVER_LABELS_SQL = duck_columns(duck_current("raw_labels", LABEL_FIELDS, has_updated_at=False), LABEL_FIELDS)
SILVER_MILESTONES_SQL = duck_columns(duck_current("raw_milestones", MILESTONE_FIELDS), MILESTONE_FIELDS)
SILVER_ISSUE_VERSIONS_SQL = (
    f"SELECT {duck_typed(ISSUE_FIELDS)}, source_file, ingestion_timestamp FROM ({duck_valid_lines('raw_issues')})"
)
SILVER_ISSUE_LABELS_SQL = (
    "SELECT json_extract_string(raw_json, '$.id') AS issue_id, json_extract_string(l.value, '$.id') AS label_id "
    f"FROM ({duck_current('raw_issues', ISSUE_FIELDS)}) c, "
    "json_each(CASE WHEN json_type(json_extract(c.raw_json, '$.labels')) = 'ARRAY' "
    "THEN json_extract(c.raw_json, '$.labels') END) l"
)
SILVER_USERS_SQL = (
    "SELECT user_id, username, type, site_admin, source_file, ingestion_timestamp FROM ("
    f"SELECT {duck_typed(USER_FIELDS)}, source_file, ingestion_timestamp, {duck_timestamp('$.updated_at')} AS u "
    f"FROM ({duck_valid_lines('raw_issues')} UNION ALL {duck_valid_lines('raw_comments')})) "
    "QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ingestion_timestamp DESC, u DESC NULLS LAST, "
    "source_file ASC NULLS LAST, username ASC NULLS LAST, type ASC NULLS LAST, site_admin ASC NULLS LAST) = 1"
)
