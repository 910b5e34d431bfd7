"""Entry points: each job takes a session and a tables folder and returns its result.

A tables folder holds the landed-line tables ``raw_issues``, ``raw_comments``,
``raw_labels`` and ``raw_milestones`` and the enrichment inputs
``severity_log``, ``model_replies`` and ``api_pages`` as Parquet.  Jobs that
keep state (versioned facts, stream checkpoints, the enrichment log) write it
under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issueflow.functions import ntz_literal, repo_of_url
from issueflow.operators.calendar import dim_dates as calendar_dim
from issueflow.operators.heavy_hitters import heavy_hitters
from issueflow.operators.merge import MergedTable, rows_after_mark
from issueflow.operators.versions import VersionedTable
from issueflow.plans import bronze as B
from issueflow.plans import enrich as E
from issueflow.plans import gold as G
from issueflow.plans import incremental as I
from issueflow.plans import marts as M
from issueflow.plans import quality_checks as Q
from issueflow.plans import reports as R
from issueflow.plans import erasure, search, severity_model
from issueflow.plans import silver as S
from issueflow.plans.landed_fields import landed_field_types as fields_report
from issueflow.plans.topics import issue_topics as find_topics
from issueflow.session import new_workspace, shared_root, use_pipeline_settings
from issueflow.sources import api_pages as P
from issueflow.sources import paged_api
from issueflow.sources.raw import ENTITIES, read_raw, read_table

# Cut-over used by the incremental jobs: the existing fact table holds rows loaded before it.
INCREMENTAL_CUTOFF = dt.datetime(2025, 12, 1)

# Run time stamped on grades appended by the enrichment job.
ENRICHMENT_RUN_TIME = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def write_tables(spark: SparkSession, plans: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write independent tables concurrently (one Spark job per table) and read them back.

    Jobs submitted from several threads share the cluster, so small tables do
    not leave task slots idle while they run one after another.
    """
    from concurrent.futures import ThreadPoolExecutor

    def write(item):
        name, df = item
        df.write.mode("overwrite").parquet(f"{root}/{name}")
        return name

    with ThreadPoolExecutor(max_workers=max(1, len(plans))) as pool:
        done = list(pool.map(write, plans.items()))
    return {name: spark.read.parquet(f"{root}/{name}") for name in done}


def _build_order(name: str) -> int:
    """Current records, then silver, dimensions and facts, so later tables read the stored earlier ones."""
    for rank, prefix in enumerate(("current_", "silver_", "dim_", "fact_")):
        if name.startswith(prefix):
            return rank
    return 4


class Warehouse:
    """Lazily built layers over one tables folder, shared by the jobs of one run."""

    def __init__(self, spark: SparkSession, tables_dir: str, raws: dict[str, DataFrame] | None = None):
        self.spark = use_pipeline_settings(spark)
        self.tables_dir = tables_dir
        self._raws = raws or {}
        self._stored: dict[str, DataFrame] = {}
        shared_root(self.spark)

    def _table(self, name: str, build) -> DataFrame:
        """A stored copy when the table was already published in this run, else its plan."""
        return self._stored[name] if name in self._stored else build()

    def raw(self, entity: str) -> DataFrame:
        if entity not in self._raws:
            self._raws[entity] = read_raw(self.spark, self.tables_dir, entity)
        return self._raws[entity]

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def lines(self, entity: str) -> DataFrame:
        return B.classify_lines(self.raw(entity), entity)

    def all_lines(self) -> DataFrame:
        return B.classify_all({e: self.raw(e) for e in ENTITIES})

    def current_issue_records(self) -> DataFrame:
        return self._table("current_issue_records", lambda: S.current_records(self.lines("issues")))

    def silver_issues(self) -> DataFrame:
        return self._table("silver_issues", lambda: S.silver_issues_from_current(self.current_issue_records()))

    def silver_issues_with_flags(self) -> DataFrame:
        return S.silver_issues_with_flags(self.lines("issues"))

    def silver_comments(self) -> DataFrame:
        return self._table("silver_comments", lambda: S.silver_comments(self.lines("comments")))

    def silver_labels(self) -> DataFrame:
        return self._table("silver_labels", lambda: S.silver_labels(self.lines("labels")))

    def silver_milestones(self) -> DataFrame:
        return self._table("silver_milestones", lambda: S.silver_milestones(self.lines("milestones")))

    def silver_issue_labels(self) -> DataFrame:
        return self._table(
            "silver_issue_labels", lambda: S.silver_issue_labels_from_current(self.current_issue_records())
        )

    def silver_users(self) -> DataFrame:
        return self._table("silver_users", lambda: S.silver_users(self.lines("issues"), self.lines("comments")))

    def fact_issues(self) -> DataFrame:
        return self._table("fact_issues_full_load", lambda: G.fact_issues(self.silver_issues()))

    def fact_issues_with_flags(self) -> DataFrame:
        return G.fact_issues(self.silver_issues_with_flags())

    def fact_comments(self) -> DataFrame:
        return self._table(
            "fact_comments_full_load", lambda: G.fact_comments(self.silver_comments(), self.silver_issues())
        )

    # Names used by the quality checks.
    def fact_issues_full_load(self) -> DataFrame:
        return self.fact_issues()

    def fact_comments_full_load(self) -> DataFrame:
        return self.fact_comments()

    def dim_users(self) -> DataFrame:
        return self._table("dim_users", lambda: G.dim_users(self.silver_users()))

    def dim_labels(self) -> DataFrame:
        return self._table("dim_labels", lambda: G.dim_labels(self.silver_labels()))

    def dim_issue_labels(self) -> DataFrame:
        return self._table("dim_issue_labels", lambda: G.dim_issue_labels(self.silver_issue_labels()))

    def dim_milestones(self) -> DataFrame:
        return self._table("dim_milestones", lambda: G.dim_milestones(self.silver_milestones()))

    def dim_dates(self) -> DataFrame:
        return self._table("dim_dates", lambda: calendar_dim(self.spark))

    def latest_issue_load(self) -> F.Column:
        """The latest load time of the issue feed, as a scalar subquery."""
        return self.raw("issues").agg(F.max("ingestion_timestamp")).scalar()

    def published(self, names: list[str], root: str) -> dict[str, DataFrame]:
        """Build the named tables once, write them under ``root`` and return them read back.

        Checks and reports that read several tables then scan stored Parquet
        instead of re-deriving each table from the landed lines.
        """
        out = {}
        levels: dict[int, list[str]] = {}
        for name in names:
            levels.setdefault(_build_order(name), []).append(name)
        for level in sorted(levels):
            plans = {name: getattr(self, name)() for name in levels[level]}
            stored = write_tables(self.spark, plans, root)
            self._stored.update(stored)
            out.update(stored)
        return out


# Silver ---------------------------------------------------------------------------------------


def silver_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed current issue records, one per issue id."""
    return Warehouse(spark, tables_dir).silver_issues()


def silver_issue_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid landed issue record typed, re-extracted versions and repeats kept."""
    return S.silver_issue_versions(Warehouse(spark, tables_dir).lines("issues"))


def silver_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed current comment records, one per comment id."""
    return Warehouse(spark, tables_dir).silver_comments()


def silver_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed current label records, one per label id."""
    return Warehouse(spark, tables_dir).silver_labels()


def silver_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed current milestone records, one per milestone id."""
    return Warehouse(spark, tables_dir).silver_milestones()


def silver_issue_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issue-label links flattened from current issue records."""
    return Warehouse(spark, tables_dir).silver_issue_labels()


def silver_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors of issues and comments, one row per user id."""
    return Warehouse(spark, tables_dir).silver_users()


# Gold -----------------------------------------------------------------------------------------


def dim_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user dimension."""
    return Warehouse(spark, tables_dir).dim_users()


def dim_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The label dimension."""
    return Warehouse(spark, tables_dir).dim_labels()


def dim_issue_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The issue-label bridge."""
    return Warehouse(spark, tables_dir).dim_issue_labels()


def dim_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The milestone dimension with date keys."""
    return Warehouse(spark, tables_dir).dim_milestones()


def dim_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar dimension (independent of the landed data)."""
    return Warehouse(spark, tables_dir).dim_dates()


def fact_issues_full_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The issue fact table built from all landed issues."""
    return Warehouse(spark, tables_dir).fact_issues()


def fact_comments_full_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comment fact table built from all landed comments, issue ids resolved by url."""
    return Warehouse(spark, tables_dir).fact_comments()


# Marts ----------------------------------------------------------------------------------------


def mart_backlog_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily created, closed and open backlog over the activity period."""
    wh = Warehouse(spark, tables_dir)
    return M.mart_backlog_daily(wh.spark, wh.fact_issues())


def mart_issue_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-issue discussion, label and duration metrics."""
    wh = Warehouse(spark, tables_dir)
    return M.mart_issue_lifecycle(wh.fact_issues(), wh.fact_comments(), wh.dim_issue_labels(), wh.dim_labels())


def mart_issues_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The severity enrichment log as the enriched-issues mart."""
    return M.mart_issues_enriched(Warehouse(spark, tables_dir).table("severity_log"))


# Bronze and loading -------------------------------------------------------------------------------


def load_bronze_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid landed lines of all four entities with lineage and their top-level id."""
    return B.bronze_rows(Warehouse(spark, tables_dir).all_lines())


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines that are not one JSON object, set aside for inspection."""
    return B.rejected_rows(Warehouse(spark, tables_dir).all_lines())


def bronze_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line classes, distinct ids and repeated lines per landed file and load."""
    return B.load_audit(Warehouse(spark, tables_dir).all_lines())


def duplicate_records_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeats and re-extracted ids per entity and load."""
    return B.duplicate_report(Warehouse(spark, tables_dir).all_lines())


def late_arrivals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records first seen long after they were created, per entity and load."""
    wh = Warehouse(spark, tables_dir)
    return B.late_arrivals(B.classify_all({e: wh.raw(e) for e in ("issues", "comments")}))


def landed_field_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of the landed records, with their JSON types and when they were loaded."""
    return fields_report(B.bronze_rows(Warehouse(spark, tables_dir).all_lines()))


# Incremental facts --------------------------------------------------------------------------------


def _before(raw: DataFrame, cutoff: dt.datetime) -> DataFrame:
    return raw.where(F.col("ingestion_timestamp") < ntz_literal(cutoff))


def _early_issues(wh: Warehouse, cutoff: dt.datetime) -> DataFrame:
    return S.silver_issues(B.classify_lines(_before(wh.raw("issues"), cutoff), "issues"))


def fact_issues_incremental(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = INCREMENTAL_CUTOFF):
    """Issue facts after upserting rows loaded past the mark of a table built before ``cutoff``."""
    wh = Warehouse(spark, tables_dir)
    table = MergedTable(wh.spark, new_workspace(wh.spark, "fact_issues"), "issue_id")
    table.merge(G.fact_issues(_early_issues(wh, cutoff)))
    return I.merge_issue_facts(table, wh.raw("issues"))


def fact_merge_new_columns(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = INCREMENTAL_CUTOFF):
    """Issue upsert whose delta carries ``reactions_total``, a column the target lacks."""
    wh = Warehouse(spark, tables_dir)
    table = MergedTable(wh.spark, new_workspace(wh.spark, "fact_issues_growing"), "issue_id")
    table.merge(G.fact_issues(_early_issues(wh, cutoff)))
    return I.merge_issue_facts(table, wh.raw("issues"), with_reactions=True)


def fact_comments_incremental(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = INCREMENTAL_CUTOFF):
    """Comment facts after upserting comments loaded past the mark of a table built before ``cutoff``."""
    wh = Warehouse(spark, tables_dir)
    table = MergedTable(wh.spark, new_workspace(wh.spark, "fact_comments"), "comment_id")
    early_comments = S.silver_comments(B.classify_lines(_before(wh.raw("comments"), cutoff), "comments"))
    table.merge(G.fact_comments(early_comments, _early_issues(wh, cutoff)))
    return I.merge_comment_facts(table, wh.raw("comments"), wh.silver_issues())


def replay_daily_loads(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Comment facts as left by merging the landed loads day by day.

    Two steps under ``root``: the issue facts after every load day, stored as
    changes, then the comment facts, each comment resolved against the issues known
    on the day its version was loaded.  Both steps store up to which load they
    got.  Given the same ``root`` again, they take up only what was loaded since.
    """
    wh = Warehouse(spark, tables_dir)
    root = root or new_workspace(wh.spark, "replay")
    changes = VersionedTable(wh.spark, f"{root}/issue_changes")
    facts = MergedTable(wh.spark, f"{root}/fact_comments", "comment_id")
    # Versions are numbered by the time of their newest load, in microseconds.
    start, unit = dt.datetime(1970, 1, 1), dt.timedelta(microseconds=1)
    loads = wh.raw("issues").select("ingestion_timestamp").union(wh.raw("comments").select("ingestion_timestamp"))
    newest = ((loads.agg(F.max("ingestion_timestamp")).first()[0] or start) - start) // unit

    def new_lines(entity: str, done: list[int]) -> DataFrame:
        raw = wh.raw(entity)
        return B.classify_lines(rows_after_mark(raw, ntz_literal(start + done[-1] * unit)) if done else raw, entity)

    if newest not in changes.versions():
        changes.write_version(I.issue_changes(new_lines("issues", changes.versions())), newest)
    if newest not in facts.versions():
        history = I.issue_history(changes.read(*changes.versions()))
        facts.merge(I.replay_comment_facts(new_lines("comments", facts.versions()), history), newest)
    return facts.current()


def issue_fact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every issue fact with the load days it was current (``valid_from``, ``valid_until``)."""
    return I.issue_fact_history(Warehouse(spark, tables_dir).lines("issues"))


def replay_daily_loads_stepwise(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The same replay merging one load day at a time; resumes after the last completed day."""
    wh = Warehouse(spark, tables_dir)
    root = root or new_workspace(wh.spark, "replay_days")
    return I.replay_loads(
        wh.raw("issues"), wh.raw("comments"),
        VersionedTable(wh.spark, f"{root}/fact_issues"), VersionedTable(wh.spark, f"{root}/fact_comments"),
    )


def orphan_comment_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments orphaned by day-by-day loading that a full rebuild would link."""
    wh = Warehouse(spark, tables_dir)
    replayed = I.replay_comment_facts(wh.lines("comments"), I.issue_fact_history(wh.lines("issues")))
    return I.orphan_repair(replayed, wh.fact_comments(), wh.silver_comments(), wh.lines("issues"))


def backlog_as_of_each_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issue, open, closed and pull-request counts as of each load day."""
    wh = Warehouse(spark, tables_dir)
    return I.backlog_as_of_loads(I.issue_fact_history(wh.lines("issues")), wh.raw("issues"))


# Quality ------------------------------------------------------------------------------------------


def _checked_tables(wh: Warehouse, names: list[str] = Q.CHECKED_TABLES) -> dict[str, DataFrame]:
    # The current issue records feed two checked tables; store them once.
    stored = wh.published(["current_issue_records", *names], new_workspace(wh.spark, "checked_tables"))
    return {name: stored[name] for name in names}


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values occurring more than once in tables that declare a unique key."""
    return Q.unique_key_violations(_checked_tables(Warehouse(spark, tables_dir), Q.KEY_TABLES))


def check_not_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null key rows per table and key column."""
    return Q.not_null_counts(_checked_tables(Warehouse(spark, tables_dir), Q.KEY_TABLES))


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References to parents that do not exist."""
    return Q.relationship_violations(_checked_tables(Warehouse(spark, tables_dir), Q.REFERENCE_TABLES))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure counts of all 35 declared checks; what breaks them is stored in the shared folder."""
    found = Q.violations(_checked_tables(Warehouse(spark, tables_dir)))
    return Q.quality_report(write_tables(spark, found, new_workspace(spark, "violations")))


# Reports ------------------------------------------------------------------------------------------


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: issues opened, comments, issues commented on, first and last activity."""
    wh = Warehouse(spark, tables_dir)
    return R.user_activity_summary(wh.fact_issues(), wh.fact_comments(), wh.dim_users())


def top_commenters_by_repo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most active commenters of each repository."""
    return R.top_commenters_by_repo(Warehouse(spark, tables_dir).silver_comments())


def top_discussed_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten issues with the most comments in each repository."""
    wh = Warehouse(spark, tables_dir)
    facts = wh.fact_issues()
    lifecycle = M.mart_issue_lifecycle(facts, wh.fact_comments(), wh.dim_issue_labels(), wh.dim_labels())
    return R.top_discussed_issues(lifecycle, facts)


def comment_activity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments, commenters, issues discussed and orphans per day."""
    return R.comment_activity_daily(Warehouse(spark, tables_dir).fact_comments())


def first_response_by_repo_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issues answered by others and the exact median wait, per repository and month."""
    wh = Warehouse(spark, tables_dir)
    return R.first_response_by_repo_month(wh.fact_issues_with_flags(), wh.fact_comments())


def stale_open_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open issues not updated for 90 days as of the latest load."""
    wh = Warehouse(spark, tables_dir)
    return R.stale_open_issues(wh.fact_issues(), wh.latest_issue_load())


def reopened_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issues seen closed in one load and open in a later one."""
    wh = Warehouse(spark, tables_dir)
    return R.reopened_issues(S.silver_issue_versions(wh.lines("issues")), wh.silver_issues())


def unanswered_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open issues nobody but their author has commented on."""
    wh = Warehouse(spark, tables_dir)
    return R.unanswered_issues(wh.fact_issues_with_flags(), wh.fact_comments())


def bot_comment_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each repository's comments written by bots."""
    wh = Warehouse(spark, tables_dir)
    return R.bot_comment_share(wh.silver_comments(), wh.dim_users())


def association_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments and commenters per repository and author association."""
    return R.association_mix(Warehouse(spark, tables_dir).silver_comments())


def pull_request_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pull requests versus issues in each repository's issue feed."""
    return R.pull_request_share(Warehouse(spark, tables_dir).silver_issues_with_flags())


def user_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login changes per user between loads."""
    wh = Warehouse(spark, tables_dir)
    lines = S.user_candidates(wh.lines("issues")).unionByName(S.user_candidates(wh.lines("comments")))
    return R.user_renames(lines)


def repo_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline counts per repository."""
    wh = Warehouse(spark, tables_dir)
    return R.repo_summary(wh.fact_issues_with_flags(), wh.silver_comments(), wh.dim_issue_labels())


def orphan_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments whose issue url matches no landed issue."""
    wh = Warehouse(spark, tables_dir)
    return R.orphan_comments(wh.silver_comments(), G.issue_id_by_url(wh.silver_issues()))


def backlog_daily_by_repo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily backlog series of every repository."""
    wh = Warehouse(spark, tables_dir)
    facts = wh.fact_issues().withColumn("repo", repo_of_url("issue_url")).where(F.col("repo").isNotNull())
    return M.backlog_daily_by_group(wh.spark, facts, ["repo"])


def backlog_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly created, closed and month-end backlog."""
    wh = Warehouse(spark, tables_dir)
    return M.backlog_monthly(M.mart_backlog_daily(wh.spark, wh.fact_issues()))


def milestone_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open and closed issues per milestone and whether it is overdue."""
    wh = Warehouse(spark, tables_dir)
    return R.milestone_progress(wh.dim_milestones(), wh.fact_issues(), wh.latest_issue_load())


def milestone_burndown_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open issues per milestone and day."""
    return R.milestone_burndown_daily(Warehouse(spark, tables_dir).fact_issues())


def label_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issues, open issues and median resolution per label."""
    wh = Warehouse(spark, tables_dir)
    return R.label_summary(wh.dim_labels(), wh.dim_issue_labels(), wh.fact_issues())


def label_co_occurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issues shared by each pair of labels."""
    return R.label_co_occurrence(Warehouse(spark, tables_dir).dim_issue_labels())


def label_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label names of a repository that differ only in case or surrounding white space."""
    from issueflow.functions import id_text, json_field

    current = S.current_records(Warehouse(spark, tables_dir).lines("labels"), has_updated_at=False)
    doc = F.parse_json(F.col("raw_json"))
    labels = current.select(
        id_text(doc).alias("label_id"), json_field(doc, "$.name", "string").alias("name"),
        json_field(doc, "$.url", "string").alias("url"),
    )
    return R.label_name_variants(labels)


def comment_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments whose body changed between loads, with edit counts and when edits were seen."""
    from issueflow.functions import json_field

    lines = B.valid_records(Warehouse(spark, tables_dir).lines("comments"))
    doc = F.col("doc")
    versions = lines.select(
        F.col("record_id").alias("comment_id"), json_field(doc, "$.body", "string").alias("body"),
        json_field(doc, "$.updated_at", "timestamp").alias("updated_at"), "ingestion_timestamp",
    )
    return R.comment_edits(versions)


def contributor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newcomers of each month still active in the months that follow."""
    wh = Warehouse(spark, tables_dir)
    return R.contributor_retention(wh.fact_issues(), wh.fact_comments())


def missing_comments_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issues with fewer landed comments than the tracker counts."""
    wh = Warehouse(spark, tables_dir)
    return R.missing_comments_report(wh.fact_issues(), wh.fact_comments())


def suggest_duplicate_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each issue, the earlier issue of its repository that it most likely repeats."""
    return search.duplicate_suggestions(Warehouse(spark, tables_dir).fact_issues_with_flags())


def issue_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked full-text index over issues and their discussions."""
    wh = Warehouse(spark, tables_dir)
    return search.search_index(wh.fact_issues(), wh.fact_comments())


def suggest_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each unanswered issue, the resolved discussions that most likely answer it."""
    wh = Warehouse(spark, tables_dir)
    facts = write_tables(wh.spark, {"issues": wh.fact_issues_with_flags(), "comments": wh.fact_comments()}, new_workspace(wh.spark, "suggest_answers"))
    issues, comments = facts["issues"], facts["comments"]
    return search.suggested_answers(R.unanswered_issues(issues, comments), R.answered_issues(issues, comments), search.search_index(issues, comments))


def linked_issue_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issues that refer to one another, in groups."""
    wh = Warehouse(spark, tables_dir)
    return search.reference_groups(wh.fact_issues(), wh.fact_comments())


def time_to_close_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each repository's issues still open after so many days."""
    wh = Warehouse(spark, tables_dir)
    return R.time_to_close_curve(wh.fact_issues_with_flags(), wh.latest_issue_load())


def issue_topics(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The main theme of every issue; the model and each theme's typical words are saved under ``root``."""
    return find_topics(Warehouse(spark, tables_dir).fact_issues(), root or new_workspace(spark, "issue_topics"))


def severity_by_repo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graded issues per repository and severity."""
    wh = Warehouse(spark, tables_dir)
    return R.severity_by_repo(wh.table("severity_log"), wh.fact_issues())


def severity_vs_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graded severity against actual resolution time."""
    wh = Warehouse(spark, tables_dir)
    return R.severity_vs_resolution(wh.table("severity_log"), wh.fact_issues())


def invalid_severity_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged grades outside the four levels or the 0..1 confidence range."""
    return R.invalid_severity_grades(Warehouse(spark, tables_dir).table("severity_log"))


def approx_distinct_commenters_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct commenters per day."""
    return R.approx_distinct_commenters_daily(Warehouse(spark, tables_dir).silver_comments())


def approx_resolution_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate resolution-time percentiles per repository."""
    return R.approx_resolution_quantiles(Warehouse(spark, tables_dir).fact_issues())


def approx_first_response_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate first-response-time percentiles per repository."""
    wh = Warehouse(spark, tables_dir)
    return R.approx_first_response_quantiles(wh.fact_issues_with_flags(), wh.fact_comments())


def heavy_commenters_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts writing at least one percent of all comments, with estimated counts."""
    comments = Warehouse(spark, tables_dir).silver_comments().where(F.col("user_id").isNotNull())
    return heavy_hitters(comments, "user_id", share=0.01, slack=0.001).select(
        "user_id", F.col("estimate").alias("comments_estimate")
    )


# Enrichment ---------------------------------------------------------------------------------------


def pending_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issues not yet graded for severity."""
    wh = Warehouse(spark, tables_dir)
    return E.pending_issues(wh.fact_issues(), wh.table("severity_log"))


def take_enrichment_batch(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The next grading batch: the ``n`` pending issues with the smallest ids."""
    return E.take_batch(pending_issues(spark, tables_dir), n)


def build_severity_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grader requests for every pending issue."""
    return E.build_prompts(pending_issues(spark, tables_dir))


def parse_grader_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded grader replies classified and parsed."""
    return E.parse_replies(Warehouse(spark, tables_dir).table("model_replies"))


def grader_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grader requests that produced no usable grade."""
    return E.grader_failures(Warehouse(spark, tables_dir).table("model_replies"))


def enrich_issue_severity(spark: SparkSession, tables_dir: str, run_time: dt.datetime = ENRICHMENT_RUN_TIME,
                          root: str | None = None) -> DataFrame:
    """Grade every pending issue with its recorded reply and append the grades to the log.

    Returns the rows this call appended.  The log is kept under ``root``; given the
    same one, a rerun finds nothing pending.  Without it the log starts anew.
    """
    wh = Warehouse(spark, tables_dir)
    log = E.SeverityLog(wh.spark, root or new_workspace(wh.spark, "severity_log"), seed=wh.table("severity_log"))
    pending = E.pending_issues(wh.fact_issues(), log.read())
    grades = E.graded_rows(pending, E.latest_answers(wh.table("model_replies")), run_time)
    return log.append(grades, run_time.strftime("%Y%m%dT%H%M%S"))


def predict_pending_severity(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The severity of every pending issue, predicted by a model of the grades logged so far.

    The model and its accuracy on held-out grades are saved under ``root``.
    """
    return severity_model.predict_pending(pending_issues(spark, tables_dir), Warehouse(spark, tables_dir).table("severity_log"),
                                          root or new_workspace(spark, "severity_model"))


def grade_issue_severity_live(spark: SparkSession, tables_dir: str, client_factory, model_name: str,
                              partitions: int | None = None, batch_size: int | None = None,
                              root: str | None = None) -> DataFrame:
    """Grade pending issues with a grader client on the executors and append the usable grades.

    ``client_factory`` makes one client per task (see ``plans.enrich.call_grader``).
    Raw replies are stored once before parsing, so no request is repeated when the
    result is read again.  The log is kept under ``root``, as in ``enrich_issue_severity``.
    """
    wh = Warehouse(spark, tables_dir)
    log = E.SeverityLog(wh.spark, root or new_workspace(wh.spark, "severity_log"), seed=wh.table("severity_log"))
    pending = E.pending_issues(wh.fact_issues(), log.read())
    if batch_size:
        pending = E.take_batch(pending, batch_size)
    replies = f"{new_workspace(wh.spark, 'grading')}/replies"
    E.call_grader(E.build_prompts(pending), client_factory, model_name, partitions).write.parquet(replies)
    stored = wh.spark.read.parquet(replies).withColumn("reply_id", F.monotonically_increasing_id())
    run_time = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    return log.append(E.graded_rows(pending, E.latest_answers(stored), run_time), run_time.strftime("%Y%m%dT%H%M%S"))


# Extraction ---------------------------------------------------------------------------------------


def extract_api_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of recorded REST pages under the page caps and stop rules, landed as NDJSON."""
    wh = Warehouse(spark, tables_dir)
    records = P.extracted_records(wh.table("api_pages"))
    root = new_workspace(wh.spark, "landing")
    stored = f"{root}/records"
    records.write.mode("overwrite").parquet(stored)
    out = wh.spark.read.parquet(stored)
    P.land_records(out, f"{root}/ndjson")
    return out


def extract_live(spark: SparkSession, root: str, **options: str) -> DataFrame:
    """Read listings from the tracker's API and land each complete one as NDJSON under ``root``.

    ``options`` are those of the ``tracker_pages`` source.  Returns one row per
    listing with anything to tell: its records, whether it was cut, and its error.
    Failed listings land nothing.
    """
    paged_api.register(spark)
    stored = f"{new_workspace(spark, 'pages')}/table"
    spark.read.format("tracker_pages").options(**options).load().write.parquet(stored)
    pages = spark.read.parquet(stored)
    P.land_records(paged_api.complete_listings(pages), root)
    return pages.groupBy("run_id", "repo", "entity").agg(
        F.count("record_json").alias("records"), F.bool_or("truncated").alias("truncated"), F.max("error").alias("error"))


def extraction_run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extraction run and entity: pages, records, failure and truncation."""
    pages = Warehouse(spark, tables_dir).table("api_pages")
    return P.run_status(P.pages_read(pages), pages)


# Streaming ----------------------------------------------------------------------------------------


def load_new_files_incremental(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream newly landed lines of all entities into bronze (and rejects), exactly once.

    Running it again with the same ``root`` resumes from the checkpoints and adds
    only lines of files not loaded before.
    """
    from issueflow.sources.raw import stream_raw
    from issueflow.streaming.loads import BRONZE_OUTPUT, load_new_files, read_loaded

    wh = Warehouse(spark, tables_dir)
    root = root or new_workspace(wh.spark, "bronze_stream")
    streams = {e: stream_raw(wh.spark, tables_dir, e) for e in ENTITIES}
    load_new_files(streams, f"{root}/bronze", f"{root}/rejects", f"{root}/checkpoints")
    return read_loaded(wh.spark, f"{root}/bronze", BRONZE_OUTPUT)


def compact_bronze_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Bronze history with one row per distinct line, after loading what is new under ``root``.

    Later loads and batches under the same ``root`` read the compacted rows instead of the lines they stand for.
    """
    from issueflow.streaming.loads import compact_bronze

    root = root or new_workspace(use_pipeline_settings(spark), "bronze_history")
    load_new_files_incremental(spark, tables_dir, root)
    return compact_bronze(spark, f"{root}/bronze").select(
        "entity", "raw_json", "record_id", "first_loaded_at", "last_loaded_at", "source_file", "copies")


# People who asked to be erased, by user id.
ERASED_USERS = (1000, 60000001)
PUBLISHED = ["silver_issues", "silver_comments", "silver_users", "dim_users", "dim_labels", "dim_issue_labels", "dim_milestones",
             "fact_issues_full_load", "fact_comments_full_load"]


def erase_users(spark: SparkSession, tables_dir: str, user_ids: tuple[int, ...] = ERASED_USERS, root: str | None = None) -> DataFrame:
    """Bronze rows after people were erased from them, from rejected lines and from the severity log.

    The tables are kept under ``root``, taken from ``tables_dir`` at first; the published tables in ``<root>/published`` are
    rebuilt from what is left.
    """
    wh = Warehouse(spark, tables_dir)
    root = root or new_workspace(wh.spark, "erasure")
    first = {"bronze": lambda: B.bronze_rows(wh.all_lines()), "rejects": lambda: B.rejected_rows(wh.all_lines()), "severity_log": lambda: wh.table("severity_log")}
    stored = {name: VersionedTable(wh.spark, f"{root}/{name}") for name in first}
    for name, table in stored.items():
        if not table.versions():
            table.write(first[name]())
    bronze = erasure.erase_people(*stored.values(), user_ids)
    left = {entity: bronze.where(F.col("entity") == entity).select("raw_json", "ingestion_timestamp", "source_file") for entity in ENTITIES}
    Warehouse(spark, tables_dir, left).published(PUBLISHED, f"{root}/published")
    return erasure.erased_records(bronze)


def stream_issue_facts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The issue fact table kept current from the landed issue stream."""
    from issueflow.sources.raw import stream_raw
    from issueflow.streaming.facts import stream_issue_facts as run

    wh = Warehouse(spark, tables_dir)
    return run(stream_raw(wh.spark, tables_dir, "issues"), root or new_workspace(wh.spark, "issue_facts_stream"))


def stream_comment_facts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The comment fact table kept current from the comment and issue streams."""
    from issueflow.sources.raw import stream_raw
    from issueflow.streaming.facts import stream_comment_facts as run

    wh = Warehouse(spark, tables_dir)
    return run(
        stream_raw(wh.spark, tables_dir, "issues"),
        stream_raw(wh.spark, tables_dir, "comments"),
        root or new_workspace(wh.spark, "comment_facts_stream"),
    )


def stream_first_seen_issues(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Each issue once, as first seen in the landed stream."""
    from issueflow.sources.raw import stream_raw
    from issueflow.streaming.facts import stream_first_seen_issues as run

    wh = Warehouse(spark, tables_dir)
    return run(stream_raw(wh.spark, tables_dir, "issues"), root or new_workspace(wh.spark, "first_seen_stream"))


def stream_comment_counts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Running distinct-comment counts and latest comment time per issue url."""
    from issueflow.sources.raw import stream_raw
    from issueflow.streaming.facts import stream_comment_counts as run

    wh = Warehouse(spark, tables_dir)
    return run(stream_raw(wh.spark, tables_dir, "comments"), root or new_workspace(wh.spark, "comment_counts_stream"))


def stream_daily_created_closed(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Daily created and closed counts maintained from the issue stream."""
    from issueflow.sources.raw import stream_raw
    from issueflow.streaming.facts import stream_daily_created_closed as run

    wh = Warehouse(spark, tables_dir)
    return run(stream_raw(wh.spark, tables_dir, "issues"), root or new_workspace(wh.spark, "daily_counts_stream"))


# The daily batch ----------------------------------------------------------------------------------

DAILY_RUN_TIME = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def run_daily_batch(spark: SparkSession, tables_dir: str, root: str | None = None,
                    run_time: dt.datetime = DAILY_RUN_TIME, gate: bool = False, grading: bool = True) -> DataFrame:
    """The daily entry point over a tables folder; returns row counts of the published tables.

    The gate is off by default here because landed data routinely references
    labels and milestones that were never extracted; switch it on to stop after
    a failing check.
    """
    from issueflow.plans.batch import run_daily_batch as run
    from issueflow.sources.raw import stream_raw

    wh = Warehouse(spark, tables_dir)
    root = root or new_workspace(wh.spark, "warehouse")
    streams = {e: stream_raw(wh.spark, tables_dir, e) for e in ENTITIES}
    return run(wh.spark, streams, root, run_time, wh.table("severity_log"), wh.table("model_replies"),
               gate=gate, grading=grading)


def run_landed_batch(spark: SparkSession, landed: str, root: str, run_time: dt.datetime, severity_log: DataFrame | None = None,
                     model_replies: DataFrame | None = None, gate: bool = True) -> DataFrame:
    """The daily entry point over files that ``extract_live`` landed; grades issues if given ``model_replies``.

    An entity of which nothing has landed yet counts as empty.  ``root`` keeps the published tables.
    """
    from issueflow.plans.batch import run_daily_batch as run
    from issueflow.sources.landing import stream_landed_files
    from issueflow.sources.raw import stream_glob

    use_pipeline_settings(spark)
    shared_root(spark)
    streams = {e: stream_landed_files(spark, landed, stream_glob(f"entity={e}")) for e in ENTITIES}
    return run(spark, streams, root, run_time, severity_log, model_replies, gate=gate, grading=model_replies is not None)


def run_batch_from_api(spark: SparkSession, tables_dir: str, root: str | None = None, run_time: dt.datetime | None = None) -> DataFrame:
    """From recorded API pages to published marts in one run; returns the issue lifecycle mart.

    Every listing is read to its end and landed under ``<root>/landed``, one file per run, repository and entity; those
    that failed land nothing and are reported in ``<root>/listings``.  The landed files are then loaded and every table
    of the daily batch is built.  Given the same ``root`` again, listings that have landed before are left out.
    """
    from issueflow.plans.batch import DailyBatch
    from issueflow.plans.batch import run_daily_batch as run

    wh = Warehouse(spark, tables_dir)
    root, pages = root or new_workspace(wh.spark, "api_batch"), wh.table("api_pages")
    listings = VersionedTable(wh.spark, f"{root}/listings")
    status = P.run_status(P.pages_read(pages, capped=False), pages)
    records = P.extracted_records(pages, capped=False)
    if listings.versions():
        landed = listings.read(*listings.versions()).where("NOT failed").select("run_id", "entity").distinct()
        records = records.join(landed, ["run_id", "entity"], "left_anti")
        status = status.join(landed, ["run_id", "entity"], "left_anti")
    P.land_records(P.placed_records(records, pages), f"{root}/landed")
    listings.write(status)
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    streams = {e: P.stream_placed_records(wh.spark, f"{root}/landed", e) for e in ENTITIES}
    run(wh.spark, streams, f"{root}/warehouse", run_time, None, None, gate=False, grading=False)
    return DailyBatch(wh.spark, f"{root}/warehouse", run_time).current("mart_issue_lifecycle")


def stream_overdue_replies(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Issues that nobody but their author answered within seven days, from the issue and comment streams."""
    from issueflow.sources.raw import stream_raw
    from issueflow.streaming.replies import stream_overdue_replies as run

    wh = Warehouse(spark, tables_dir)
    streams = [stream_raw(wh.spark, tables_dir, entity) for entity in ("issues", "comments")]
    return run(*streams, root or new_workspace(wh.spark, "overdue_replies_stream"))
