"""Incremental facts: high-water-mark deltas merged by key, and load-by-load views.

The daily load appends re-extracted records; facts are upserted with only the
rows loaded after the target's latest load time.  A comment keeps the issue id
resolved when its current version was merged, so comments that arrived before
their issue stay orphaned until a full rebuild (``orphan_repair`` finds them).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issueflow.functions import date_key, json_field, ntz_literal
from issueflow.operators.dedupe import latest_per_key, record_key
from issueflow.operators.merge import MergedTable, high_water_mark, merge_upsert, rows_after_mark
from issueflow.plans import gold as G
from issueflow.plans import silver as S
from issueflow.plans.bronze import classify_lines, valid_records


def issue_delta(raw_issues: DataFrame, mark: Column, with_reactions: bool = False) -> DataFrame:
    """Issue fact rows built from the landed lines loaded strictly after ``mark``."""
    lines = classify_lines(rows_after_mark(raw_issues, mark), "issues")
    silver = S.silver_issues_with_flags(lines).drop("is_pull_request") if with_reactions else S.silver_issues(lines)
    return G.fact_issues(silver)


def merge_issue_facts(table: MergedTable, raw_issues: DataFrame, with_reactions: bool = False) -> DataFrame:
    """Upsert issues loaded after the table's high-water mark.

    With ``with_reactions`` the delta carries ``reactions_total``, which is
    appended to the table's columns.
    """
    return table.merge(issue_delta(raw_issues, high_water_mark(table.current()), with_reactions))


def merge_comment_facts(table: MergedTable, raw_comments: DataFrame, silver_issues: DataFrame) -> DataFrame:
    """Upsert comments loaded after the table's mark, resolving issue ids against ``silver_issues``."""
    lines = classify_lines(rows_after_mark(raw_comments, high_water_mark(table.current())), "comments")
    return table.merge(G.fact_comments(S.silver_comments(lines), silver_issues))


def issue_day_versions(issue_lines: DataFrame) -> DataFrame:
    """Each issue's current record as of the end of every load day on which it was loaded.

    Returns the line text and lineage of that record plus ``load_date``; records
    without an id are keyed by their line.
    """
    valid = valid_records(issue_lines).select(
        "record_id",
        "raw_json",
        "ingestion_timestamp",
        "source_file",
        F.to_date(F.col("ingestion_timestamp")).alias("load_date"),
        json_field(F.col("doc"), "$.updated_at", "timestamp").alias("_updated_at"),
    )
    picked = latest_per_key(
        valid, [F.col("record_id"), record_key("record_id"), F.col("load_date")], S.current_order()
    )
    return picked.drop("_updated_at")


def issue_changes(issue_lines: DataFrame) -> DataFrame:
    """The issue facts that each load day brought or changed.

    Daily re-extraction of unchanged issues adds no rows.  Changes of separate
    spans of days can be stored apart and put together by ``issue_history``.
    """
    days = issue_day_versions(issue_lines).withColumn("_line_key", record_key("record_id"))
    w = Window.partitionBy("record_id", "_line_key").orderBy("load_date")
    changed = days.withColumn("_prev", F.lag("raw_json").over(w)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("raw_json"))
    )
    doc = F.parse_json(F.col("raw_json"))
    pull_request = F.variant_get(doc, "$.pull_request", "variant")
    return G.fact_issues(changed.select(
        "record_id", "_line_key", F.xxhash64("raw_json").alias("_line_hash"), *S.typed_columns(doc, S.ISSUE_FIELDS), *S.LINEAGE,
        F.col("load_date").alias("valid_from"),
        (pull_request.isNotNull() & ~F.coalesce(F.is_variant_null(pull_request), F.lit(False))).alias("is_pull_request"),
    ))


def issue_history(changes: DataFrame) -> DataFrame:
    """Validity intervals of the versions in ``issue_changes`` (see ``issue_fact_history``)."""
    w = Window.partitionBy("record_id", "_line_key").orderBy("valid_from", "ingestion_timestamp")
    kept = changes.withColumn("_prev", F.lag("_line_hash").over(w)).where("_prev IS NULL OR _prev <> _line_hash")
    return (kept.withColumn("valid_until", F.lead("valid_from").over(w))
            .where("valid_until IS NULL OR valid_until > valid_from")
            .select(*G.FACT_ISSUE_COLUMNS, "valid_from", "valid_until", "is_pull_request"))


def issue_fact_history(issue_lines: DataFrame) -> DataFrame:
    """The issue fact table after every load day, as validity intervals of distinct versions.

    A row holds one version of an issue, kept only on the load day its record
    changed: ``valid_from`` is that day and ``valid_until`` the day a different
    record replaced it (null while current); lineage columns are those of the load
    that first brought the version.  The facts after day ``d`` are the rows with
    ``valid_from <= d < valid_until``.
    """
    return issue_history(issue_changes(issue_lines))


def url_intervals(history: DataFrame) -> DataFrame:
    """For each issue, the load-day intervals over which it was known under a url.

    Consecutive versions with the same url collapse into one interval, so a
    comment matches one interval per url change rather than one per load.
    """
    known = history.where(F.col("issue_id").isNotNull()).select("issue_id", "issue_url", "valid_from")
    w = Window.partitionBy("issue_id").orderBy("valid_from")
    changes = known.select(
        "issue_id", "issue_url", "valid_from", F.lag("issue_url").over(w).alias("_prev"),
        F.row_number().over(w).alias("_n"),
    ).where((F.col("_n") == 1) | ~F.col("issue_url").eqNullSafe(F.col("_prev")))
    return changes.select(
        "issue_id",
        "issue_url",
        F.col("valid_from").alias("known_from"),
        F.lead("valid_from").over(w).alias("known_until"),
    ).where(F.col("issue_url").isNotNull())


def replay_comment_facts(comment_lines: DataFrame, issue_history: DataFrame) -> DataFrame:
    """Comment facts as left by merging load by load, in closed form.

    Each comment's row is its current version, with its issue id resolved against
    the issues loaded on or before the day that version was loaded
    (``issue_history`` is ``issue_fact_history``).
    """
    comments = S.silver_comments(comment_lines).withColumn(
        "_load_date", F.to_date(F.col("ingestion_timestamp"))
    )
    intervals = url_intervals(issue_history)
    matched = (
        comments.select("comment_id", "issue_url", "_load_date")
        .where(F.col("issue_url").isNotNull())
        .join(intervals, "issue_url")
        .where(
            (F.col("known_from") <= F.col("_load_date"))
            & (F.col("known_until").isNull() | (F.col("_load_date") < F.col("known_until")))
        )
        .groupBy("comment_id")
        .agg(F.min("issue_id").alias("issue_id"))
    )
    resolved = comments.join(matched, "comment_id", "left")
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
    )


def orphan_repair(
    replayed: DataFrame, full_load: DataFrame, silver_comments: DataFrame, issue_lines: DataFrame
) -> DataFrame:
    """Comments orphaned by incremental loading that a full rebuild would link.

    Reports when each comment was loaded and when its issue first arrived, so a
    rebuild can be scheduled.
    """
    first_loaded = (
        valid_records(issue_lines)
        .where(F.col("record_id").isNotNull())
        .groupBy(F.col("record_id").alias("issue_id"))
        .agg(F.min("ingestion_timestamp").alias("issue_first_loaded_at"))
    )
    orphans = replayed.where(F.col("issue_id").isNull()).select(
        "comment_id", F.col("ingestion_timestamp").alias("comment_loaded_at")
    )
    linked = full_load.where(F.col("issue_id").isNotNull()).select("comment_id", "issue_id")
    urls = silver_comments.select("comment_id", "issue_url")
    return (
        orphans.join(linked, "comment_id")
        .join(urls, "comment_id", "left")
        .join(first_loaded, "issue_id", "left")
        .select("comment_id", "issue_url", "issue_id", "comment_loaded_at", "issue_first_loaded_at")
    )


def backlog_as_of_loads(issue_history: DataFrame, issue_lines: DataFrame) -> DataFrame:
    """Issue, open, closed and pull-request counts of the fact table as of each load day.

    Each version in the issue history adds +1 to its counts on the day it took
    effect and -1 on the day it was superseded; a running sum over the (few) load
    days gives the counts without rebuilding the table once per day.
    """
    flags = issue_history.select(
        "valid_from",
        "valid_until",
        F.col("closed_at").isNull().cast("int").alias("o"),
        F.col("closed_at").isNotNull().cast("int").alias("c"),
        F.col("is_pull_request").cast("int").alias("p"),
    )
    events = flags.select(
        F.explode(
            F.array(
                F.struct(F.col("valid_from").alias("d"), F.lit(1).alias("s")),
                F.struct(F.col("valid_until").alias("d"), F.lit(-1).alias("s")),
            )
        ).alias("e"),
        "o",
        "c",
        "p",
    ).where(F.col("e.d").isNotNull())
    deltas = events.groupBy(F.col("e.d").alias("load_date")).agg(
        F.sum(F.col("e.s")).alias("di"),
        F.sum(F.col("e.s") * F.col("o")).alias("do"),
        F.sum(F.col("e.s") * F.col("c")).alias("dc"),
        F.sum(F.col("e.s") * F.col("p")).alias("dp"),
    )
    load_days = issue_lines.select(F.to_date(F.col("ingestion_timestamp")).alias("load_date")).distinct()
    run = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    filled = load_days.join(F.broadcast(deltas), "load_date", "left").na.fill(0, ["di", "do", "dc", "dp"])
    return filled.select(
        "load_date",
        F.sum("di").over(run).cast("bigint").alias("issues"),
        F.sum("do").over(run).cast("bigint").alias("open_issues"),
        F.sum("dc").over(run).cast("bigint").alias("closed_issues"),
        F.sum("dp").over(run).cast("bigint").alias("pull_requests"),
    )


def load_days(raw_issues: DataFrame, raw_comments: DataFrame) -> list:
    """The UTC dates on which either feed was loaded, in order (one small aggregate)."""
    days = (
        raw_issues.select(F.to_date("ingestion_timestamp").alias("d"))
        .unionByName(raw_comments.select(F.to_date("ingestion_timestamp").alias("d")))
        .distinct()
        .orderBy("d")
        .collect()
    )
    return [r["d"] for r in days]


def _loaded_on(raw: DataFrame, day) -> DataFrame:
    start = ntz_literal(day)
    end = ntz_literal(day + dt.timedelta(days=1))
    return raw.where((F.col("ingestion_timestamp") >= start) & (F.col("ingestion_timestamp") < end))


def replay_loads(raw_issues: DataFrame, raw_comments: DataFrame, issue_facts, comment_facts) -> DataFrame:
    """Merge the landed loads day by day into the issue and comment facts.

    ``issue_facts`` and ``comment_facts`` are versioned tables; version ``i`` holds
    the facts after the ``i``-th load day, so the issue facts are kept for every
    day and a stopped replay resumes after the last day whose comment facts were
    written.  Comments are resolved against the issue facts of their own day.
    Each day's deltas come from current-record selection, so they hold every id
    at most once and need no separate uniqueness check.
    """
    days = load_days(raw_issues, raw_comments)
    done = set(comment_facts.versions())
    for i, day in enumerate(days, start=1):
        if i in done:
            continue
        previous = issue_facts.latest_before(i)
        delta = G.fact_issues(S.silver_issues(classify_lines(_loaded_on(raw_issues, day), "issues")))
        issues_now = issue_facts.write_version(delta if previous is None else merge_upsert(previous, delta, "issue_id"), i)
        comments = S.silver_comments(classify_lines(_loaded_on(raw_comments, day), "comments"))
        cdelta = G.fact_comments(comments, issues_now)
        before = comment_facts.latest_before(i)
        comment_facts.write_version(cdelta if before is None else merge_upsert(before, cdelta, "comment_id"), i)
    return comment_facts.current()


# Equivalent DuckDB SQL ---------------------------------------------------------------------------

_CUTOFF = "TIMESTAMP '2025-12-01 00:00:00'"
_EARLY_ISSUES = f"(SELECT * FROM raw_issues WHERE ingestion_timestamp < {_CUTOFF})"
_EARLY_COMMENTS = f"(SELECT * FROM raw_comments WHERE ingestion_timestamp < {_CUTOFF})"
_AFTER_MARK = "(SELECT * FROM {raw} WHERE ingestion_timestamp > (SELECT m FROM mark))"
_MARK = "mark AS (SELECT coalesce(max(ingestion_timestamp), TIMESTAMP '1900-01-01') AS m FROM t)"


def _merge_sql(target: str, delta: str, key: str) -> str:
    return (
        f"WITH t AS ({target}), {_MARK}, d AS ({delta}) "
        f"SELECT * FROM t WHERE {key} IS NULL OR {key} NOT IN (SELECT {key} FROM d WHERE {key} IS NOT NULL) "
        "UNION ALL SELECT * FROM d"
    )


FACT_ISSUES_INCREMENTAL_SQL = _merge_sql(
    G.fact_issues_sql(_EARLY_ISSUES), G.fact_issues_sql(_AFTER_MARK.format(raw="raw_issues")), "issue_id"
)
FACT_MERGE_NEW_COLUMNS_SQL = _merge_sql(
    G.fact_issues_sql(_EARLY_ISSUES, ", CAST(NULL AS BIGINT) AS reactions_total"),
    G.fact_issues_sql(
        _AFTER_MARK.format(raw="raw_issues"),
        ", CAST(json_extract(raw_json, '$.reactions.total_count') AS BIGINT) AS reactions_total",
    ),
    "issue_id",
)
FACT_COMMENTS_INCREMENTAL_SQL = _merge_sql(
    G.fact_comments_sql(_EARLY_COMMENTS, _EARLY_ISSUES),
    G.fact_comments_sql(_AFTER_MARK.format(raw="raw_comments"), "raw_issues"),
    "comment_id",
)

# Issue versions per load day: the current record of each issue as of the end of each day it was loaded.
_ISSUE_DAY_VERSIONS = f"""
SELECT record_id AS issue_id, CAST(ingestion_timestamp AS DATE) AS load_date, raw_json, source_file,
       ingestion_timestamp, json_extract_string(raw_json, '$.url') AS issue_url
FROM ({S.duck_valid_lines('raw_issues')})
QUALIFY row_number() OVER (
  PARTITION BY record_id, CASE WHEN record_id IS NULL THEN raw_json END, CAST(ingestion_timestamp AS DATE)
  ORDER BY ingestion_timestamp DESC,
           timezone('UTC', CAST(json_extract_string(raw_json, '$.updated_at') AS TIMESTAMPTZ)) DESC NULLS LAST,
           raw_json DESC, source_file ASC) = 1
"""

REPLAY_DAILY_LOADS_SQL = f"""
WITH c AS ({G.fact_comments_sql()}),
sc AS ({S.SILVER_COMMENTS_SQL}),
v AS ({_ISSUE_DAY_VERSIONS}),
known_then AS (
  SELECT sc.comment_id, sc.issue_url AS wanted, v.issue_id, v.issue_url
  FROM sc JOIN v ON v.issue_id IS NOT NULL AND v.load_date <= CAST(sc.ingestion_timestamp AS DATE)
  QUALIFY row_number() OVER (PARTITION BY sc.comment_id, v.issue_id ORDER BY v.load_date DESC) = 1),
linked AS (SELECT comment_id, min(issue_id) AS issue_id FROM known_then WHERE issue_url = wanted GROUP BY 1)
SELECT c.comment_id, linked.issue_id, c.user_id, c.author_association, c.body, c.created_at, c.updated_at,
       c.created_date_key, c.updated_date_key, c.ingestion_timestamp
FROM c LEFT JOIN linked ON linked.comment_id = c.comment_id
"""

ORPHAN_COMMENT_REPAIR_SQL = f"""
WITH r AS ({REPLAY_DAILY_LOADS_SQL}), f AS ({G.fact_comments_sql()}), sc AS ({S.SILVER_COMMENTS_SQL}),
firsts AS (SELECT record_id AS issue_id, min(ingestion_timestamp) AS t FROM ({S.duck_valid_lines('raw_issues')})
          WHERE record_id IS NOT NULL GROUP BY 1)
SELECT r.comment_id, sc.issue_url, f.issue_id, r.ingestion_timestamp AS comment_loaded_at,
       firsts.t AS issue_first_loaded_at
FROM r JOIN f ON f.comment_id = r.comment_id JOIN sc ON sc.comment_id = r.comment_id
LEFT JOIN firsts ON firsts.issue_id = f.issue_id
WHERE r.issue_id IS NULL AND f.issue_id IS NOT NULL
"""

BACKLOG_AS_OF_EACH_LOAD_SQL = f"""
WITH days AS (SELECT DISTINCT CAST(ingestion_timestamp AS DATE) AS load_date FROM raw_issues),
v AS ({_ISSUE_DAY_VERSIONS}),
known_then AS (
  SELECT days.load_date, v.raw_json FROM days JOIN v ON v.load_date <= days.load_date
  QUALIFY row_number() OVER (PARTITION BY days.load_date, v.issue_id,
                                          CASE WHEN v.issue_id IS NULL THEN v.raw_json END
                             ORDER BY v.load_date DESC) = 1)
SELECT load_date, count(*) AS issues,
       count(*) FILTER (WHERE json_extract_string(raw_json, '$.closed_at') IS NULL) AS open_issues,
       count(*) FILTER (WHERE json_extract_string(raw_json, '$.closed_at') IS NOT NULL) AS closed_issues,
       count(*) FILTER (WHERE coalesce(json_type(json_extract(raw_json, '$.pull_request')) <> 'NULL', false))
         AS pull_requests
FROM known_then GROUP BY 1
"""

ISSUE_FACT_HISTORY_SQL = f"""
WITH v AS ({_ISSUE_DAY_VERSIONS}),
c AS (SELECT *, lag(raw_json) OVER (PARTITION BY issue_id, CASE WHEN issue_id IS NULL THEN raw_json END
                                    ORDER BY load_date) AS prev FROM v),
t AS (SELECT {S.duck_typed(S.ISSUE_FIELDS)}, source_file, ingestion_timestamp, load_date, raw_json FROM c
      WHERE prev IS NULL OR prev <> raw_json)
SELECT issue_id, issue_number, issue_url, user_id, milestone_id, state, title, body, comments, locked,
       created_at, updated_at, closed_at,
       CAST(strftime(created_at, '%Y%m%d') AS INTEGER) AS created_date_key,
       CAST(strftime(updated_at, '%Y%m%d') AS INTEGER) AS updated_date_key,
       CAST(strftime(closed_at, '%Y%m%d') AS INTEGER) AS closed_date_key,
       source_file, ingestion_timestamp, load_date AS valid_from,
       lead(load_date) OVER (PARTITION BY issue_id, CASE WHEN issue_id IS NULL THEN raw_json END
                             ORDER BY load_date) AS valid_until,
       coalesce(json_type(json_extract(raw_json, '$.pull_request')) <> 'NULL', false) AS is_pull_request
FROM t
"""
