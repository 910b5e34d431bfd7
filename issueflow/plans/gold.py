"""Gold: the star schema.

Dimensions (users, labels, milestones, the issue-label bridge and the calendar)
are rebuilt in full; the issue and comment facts carry integer date keys and are
upserted by their natural keys (see ``issueflow.plans.incremental``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issueflow.functions import date_key
from issueflow.plans import silver as _silver
from issueflow.session import shared_root

ISSUE_PAYLOAD = [
    "issue_id", "issue_number", "issue_url", "user_id", "milestone_id", "state", "title", "body",
    "comments", "locked", "created_at", "updated_at", "closed_at",
]
FACT_ISSUE_COLUMNS = ISSUE_PAYLOAD + [
    "created_date_key", "updated_date_key", "closed_date_key", "source_file", "ingestion_timestamp",
]
FACT_COMMENT_COLUMNS = [
    "comment_id", "issue_id", "user_id", "author_association", "body", "created_at", "updated_at",
    "created_date_key", "updated_date_key", "ingestion_timestamp",
]


def fact_issues(silver_issues: DataFrame) -> DataFrame:
    """Issues with date keys for creation, update and closing (null instant, null key)."""
    keyed = silver_issues.select(
        "*",
        date_key("created_at").alias("created_date_key"),
        date_key("updated_at").alias("updated_date_key"),
        date_key("closed_at").alias("closed_date_key"),
    )
    extra = [c for c in silver_issues.columns if c not in FACT_ISSUE_COLUMNS]
    return keyed.select(*FACT_ISSUE_COLUMNS, *extra)


def issue_id_by_url(silver_issues: DataFrame) -> DataFrame:
    """One issue id per issue url, for resolving comments to their issue; issues without an id are left out.

    The two columns are stored, so that a join with comments has a plain table on
    this side and adaptive execution can split a url with very many comments.
    """
    shared_root(silver_issues.sparkSession)
    return (
        silver_issues.where(F.col("issue_url").isNotNull() & F.col("issue_id").isNotNull())
        .groupBy("issue_url")
        .agg(F.min("issue_id").alias("issue_id"))
        .checkpoint()
    )


def fact_comments(silver_comments: DataFrame, silver_issues: DataFrame) -> DataFrame:
    """Comments with their issue id (null for orphans) and date keys for creation and update.

    The url join is a left join with one issue row per url; a url holding a large
    share of all comments is split by adaptive skew-join handling.
    """
    resolved = silver_comments.join(issue_id_by_url(silver_issues), "issue_url", "left")
    return resolved.select(
        "comment_id",
        "issue_id",
        "user_id",
        "author_association",
        "body",
        "created_at",
        "updated_at",
        date_key("created_at").alias("created_date_key"),
        date_key("updated_at").alias("updated_date_key"),
        "ingestion_timestamp",
        *[c for c in silver_comments.columns if c not in (*FACT_COMMENT_COLUMNS, "issue_url", "source_file")],
    )


def dim_users(silver_users: DataFrame) -> DataFrame:
    """The user dimension: deduplicated authors."""
    return silver_users.select("user_id", "username", "type", "site_admin", "source_file", "ingestion_timestamp")


def dim_labels(silver_labels: DataFrame) -> DataFrame:
    """The label dimension."""
    return silver_labels.select(
        "label_id", "name", "color", "description", "created_at", "is_default", "source_file", "ingestion_timestamp"
    )


def dim_issue_labels(silver_issue_labels: DataFrame) -> DataFrame:
    """The issue-label bridge, repeats kept."""
    return silver_issue_labels.select("issue_id", "label_id")


def dim_milestones(silver_milestones: DataFrame) -> DataFrame:
    """Milestones with date keys for creation, update, closing and due date; ``closed_at`` dropped."""
    return silver_milestones.select(
        "milestone_id",
        "number",
        "title",
        "description",
        "state",
        "due_on",
        "created_at",
        "updated_at",
        date_key("created_at").alias("created_date_key"),
        date_key("updated_at").alias("updated_date_key"),
        date_key("closed_at").alias("closed_date_key"),
        date_key("due_on").alias("due_date_key"),
        "source_file",
        "ingestion_timestamp",
    )


# Equivalent DuckDB SQL ---------------------------------------------------------------------------



def _duck_key(col: str) -> str:
    return f"CAST(strftime({col}, '%Y%m%d') AS INTEGER)"


def fact_issues_sql(source: str = "raw_issues", extra: str = "") -> str:
    """DuckDB: issue facts built from a landed-issue table or subquery (``extra`` adds columns)."""
    current = _silver.duck_current(source, _silver.ISSUE_FIELDS)
    return (
        "SELECT issue_id, issue_number, issue_url, user_id, milestone_id, state, title, body, comments, locked, "
        f"created_at, updated_at, closed_at, {_duck_key('created_at')} AS created_date_key, "
        f"{_duck_key('updated_at')} AS updated_date_key, {_duck_key('closed_at')} AS closed_date_key, "
        f"source_file, ingestion_timestamp{extra} FROM ({current})"
    )


def fact_comments_sql(comments_source: str = "raw_comments", issues_source: str = "raw_issues") -> str:
    """DuckDB: comment facts from landed comments, issue ids resolved against landed issues."""
    comments = _silver.duck_columns(_silver.duck_current(comments_source, _silver.COMMENT_FIELDS), _silver.COMMENT_FIELDS)
    issues = _silver.duck_columns(_silver.duck_current(issues_source, _silver.ISSUE_FIELDS), _silver.ISSUE_FIELDS)
    return (
        "SELECT c.comment_id, i.issue_id, c.user_id, c.author_association, c.body, c.created_at, c.updated_at, "
        f"{_duck_key('c.created_at')} AS created_date_key, {_duck_key('c.updated_at')} AS updated_date_key, "
        f"c.ingestion_timestamp FROM ({comments}) c LEFT JOIN ("
        f"SELECT issue_url, min(issue_id) AS issue_id FROM ({issues}) "
        "WHERE issue_url IS NOT NULL GROUP BY issue_url) i ON c.issue_url = i.issue_url"
    )


FACT_ISSUES_FULL_LOAD_SQL = fact_issues_sql()
FACT_COMMENTS_FULL_LOAD_SQL = fact_comments_sql()
DIM_USERS_SQL = _silver.SILVER_USERS_SQL
DIM_LABELS_SQL = _silver.SILVER_LABELS_SQL
DIM_ISSUE_LABELS_SQL = _silver.SILVER_ISSUE_LABELS_SQL
DIM_MILESTONES_SQL = (
    "SELECT milestone_id, number, title, description, state, due_on, created_at, updated_at, "
    f"{_duck_key('created_at')} AS created_date_key, {_duck_key('updated_at')} AS updated_date_key, "
    f"{_duck_key('closed_at')} AS closed_date_key, {_duck_key('due_on')} AS due_date_key, "
    f"source_file, ingestion_timestamp FROM ({_silver.SILVER_MILESTONES_SQL})"
)
