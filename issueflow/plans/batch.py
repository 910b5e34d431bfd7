"""The daily batch: load, rebuild, upsert, check, grade and publish, as one resumable run.

Every step writes its tables as new versions under a warehouse root and records
its completion for the run, so a stopped run resumes from the first unfinished
step, and a run that finds no new lines leaves the tables of the last one as they
are.  A failing check stops the steps after the quality report unless the gate is
switched off.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issueflow.operators.calendar import dim_dates
from issueflow.operators.merge import MergedTable
from issueflow.operators.versions import VersionedTable
from issueflow.plans import enrich as E
from issueflow.plans import gold as G
from issueflow.plans import marts as M
from issueflow.plans import quality_checks as Q
from issueflow.plans import silver as S
from issueflow.plans.bronze import LINE_VALID, record_name
from issueflow.sources.raw import ENTITIES
from issueflow.streaming.loads import REJECT_OUTPUT, compact_bronze, load_new_files, loaded_batches, read_bronze, read_loaded

# Tables that grow by merges; all others are rebuilt.
FACTS = ("fact_issues_full_load", "fact_comments_full_load")
# Facts are merged by a key that records without an id have too.
RECORD = "record_name"
# Comment facts hold batches of issues and of comments; both numbers make up the number of a merge.
MANY_BATCHES = 1_000_000
# Bronze history is compacted once an entity has so many new batches.
COMPACT_AFTER = 30


class DailyBatch:
    """One warehouse root holding bronze, versioned tables, the grade log and run markers."""

    def __init__(self, spark: SparkSession, root: str, run_time: dt.datetime):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_time = run_time
        self.run_id = run_time.strftime("%Y%m%dT%H%M%S")
        self.counts: dict[str, int] = {}

    # bookkeeping -------------------------------------------------------------------------------

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/tables/{name}")

    def fact_table(self, name: str) -> MergedTable:
        return MergedTable(self.spark, f"{self.root}/tables/{name}", RECORD)

    def _marker(self, step: str, run_id: str | None = None) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/runs/{step}/{run_id or self.run_id}")

    def _mark(self, step: str, counts: Mapping[str, int]) -> None:
        rows = [(k, int(v)) for k, v in counts.items()]
        marker = self.spark.createDataFrame(rows, "table_name string, row_count bigint")
        self._marker(step).write_version(marker.coalesce(1), 1)

    def _recorded(self, step: str, run_id: str | None = None) -> dict[str, int] | None:
        """The row counts of a completed step, or None."""
        marker = self._marker(step, run_id).current()
        return None if marker is None else {r["table_name"]: r["row_count"] for r in marker.collect()}

    def _without_new_lines(self, step: str) -> dict[str, int] | None:
        """The counts of the last run's step, if no line has been loaded since; loaded lines are only ever added."""
        earlier = [run for run in VersionedTable(self.spark, f"{self.root}/runs/load").folders() if run != self.run_id]
        if not earlier or self._recorded("load", max(earlier)) != self._recorded("load"):
            return None
        return self._recorded(step, max(earlier))

    def step(self, name: str, work: Callable[[], Mapping[str, int]], from_lines: bool = False) -> None:
        """Run a step unless this run already completed it, and keep its row counts.

        A step that works ``from_lines`` alone is not run again before new ones arrive.
        """
        counts = self._recorded(name)
        if counts is None:
            counts = from_lines and self._without_new_lines(name) or work()
            self._mark(name, counts)
        self.counts.update(counts)

    def publish(self, name: str, df: DataFrame) -> int:
        stored = self.table(name).write(df)
        return stored.count()

    def publish_all(self, plans: Mapping[str, DataFrame]) -> dict[str, int]:
        """Publish independent tables concurrently, one Spark job each."""
        from concurrent.futures import ThreadPoolExecutor

        with ThreadPoolExecutor(max_workers=max(1, len(plans))) as pool:
            counts = pool.map(lambda item: (item[0], self.publish(*item)), plans.items())
            return dict(counts)

    def current(self, name: str) -> DataFrame | None:
        rows = self.fact_table(name).current() if name in FACTS else self.table(name).current()
        return None if rows is None else rows.drop(RECORD)

    # steps ------------------------------------------------------------------------------------

    def load(self, streams: Mapping[str, DataFrame]) -> dict[str, int]:
        load_new_files(streams, f"{self.root}/bronze", f"{self.root}/rejects", f"{self.root}/checkpoints")
        loaded = sum(self.lines(entity).agg(F.sum("copies")).first()[0] or 0 for entity in ENTITIES)
        rejects = read_loaded(self.spark, f"{self.root}/rejects", REJECT_OUTPUT)
        return {"load_bronze_tables": loaded, "quarantine_malformed_lines": rejects.count()}

    def lines(self, entity: str, held: int = 0) -> DataFrame:
        """Bronze rows of an entity, or those of batches after the first ``held``, in the shape of classified landed lines."""
        return read_bronze(self.spark, f"{self.root}/bronze", entity, held).withColumn("line_class", F.lit(LINE_VALID))

    def compact(self) -> dict[str, int]:
        """Compact bronze history if it has grown by many batches."""
        compact_bronze(self.spark, f"{self.root}/bronze", COMPACT_AFTER)
        return {}

    def rebuild_dimensions(self) -> dict[str, int]:
        issues, comments = self.lines("issues"), self.lines("comments")
        # Current issue records feed two silver tables; select them once.
        current = self.table("current_issue_records").write(S.current_records(issues))
        built = {
            "silver_issues": S.silver_issues_from_current(current, [record_name().alias(RECORD)]),
            "silver_comments": S.silver_comments(comments, [record_name().alias(RECORD)]),
            "silver_labels": S.silver_labels(self.lines("labels")),
            "silver_milestones": S.silver_milestones(self.lines("milestones")),
            "silver_issue_labels": S.silver_issue_labels_from_current(current),
            "silver_users": S.silver_users(issues, comments),
        }
        counts = self.publish_all(built)
        dims = {
            "dim_users": G.dim_users(self.current("silver_users")),
            "dim_labels": G.dim_labels(self.current("silver_labels")),
            "dim_issue_labels": G.dim_issue_labels(self.current("silver_issue_labels")),
            "dim_milestones": G.dim_milestones(self.current("silver_milestones")),
            "dim_dates": dim_dates(self.spark),
        }
        counts.update(self.publish_all(dims))
        counts.pop("dim_dates")  # the calendar doesn't depend on the data
        return counts

    def upsert_facts(self) -> dict[str, int]:
        """Merge the records that new bronze batches touch, as they are now, and comments on issues that are new.

        Each fact table's newest merge is numbered by the bronze batches it holds.  A line counts as new by its batch,
        not by its load time, so one that arrives late still reaches the facts.
        """
        issues, comments = (self.fact_table(name) for name in FACTS)
        silver_issues, silver_comments = (self.table(name).current() for name in ("silver_issues", "silver_comments"))
        loaded = {e: loaded_batches(self.spark, f"{self.root}/bronze", e) for e in ("issues", "comments")}
        held_issues = (issues.versions() or [0])[-1]
        linked_issues, held_comments = divmod((comments.versions() or [0])[-1], MANY_BATCHES)

        def touched(silver: DataFrame, entity: str, held: int) -> DataFrame:
            """The current records of which the batches after ``held`` bring a version."""
            return silver.join(self.lines(entity, held).select(record_name().alias(RECORD)).distinct(), RECORD, "left_semi") if held else silver

        if (linked_issues, held_comments) != (loaded["issues"], loaded["comments"]):
            changed = touched(silver_comments, "comments", held_comments)
            if linked_issues:
                urls = touched(silver_issues, "issues", linked_issues).select("issue_url").distinct()
                changed = changed.union(silver_comments.join(urls, "issue_url", "left_semi").select(changed.columns)).dropDuplicates([RECORD])
            comments.merge(G.fact_comments(changed, silver_issues), loaded["issues"] * MANY_BATCHES + loaded["comments"])
        if held_issues != loaded["issues"]:
            issues.merge(G.fact_issues(touched(silver_issues, "issues", held_issues)), loaded["issues"])
        return {name: self.current(name).count() for name in FACTS}

    def rebuild_marts(self) -> dict[str, int]:
        facts = self.current("fact_issues_full_load")
        backlog = M.mart_backlog_daily(self.spark, facts)
        lifecycle = M.mart_issue_lifecycle(
            facts, self.current("fact_comments_full_load"), self.current("dim_issue_labels"),
            self.current("dim_labels"),
        )
        return self.publish_all({"mart_backlog_daily": backlog, "mart_issue_lifecycle": lifecycle})

    def check(self) -> dict[str, int]:
        tables = {name: self.current(name) for name in Q.CHECKED_TABLES}
        found = {f"violations_{kind}": rows for kind, rows in Q.violations(tables).items()}
        self.publish_all(found)
        kept = {name.removeprefix("violations_"): self.current(name) for name in found}
        return {"quality_report": self.publish("quality_report", Q.quality_report(kept))}

    def failed_checks(self) -> list[str]:
        report = self.current("quality_report").where(~F.col("passed"))
        return [f"{r['table_name']}.{r['column_name']} {r['check']}" for r in report.collect()]

    def grade(self, seed_log: DataFrame, replies: DataFrame) -> dict[str, int]:
        log = E.SeverityLog(self.spark, f"{self.root}/severity_log", seed=seed_log)
        pending = E.pending_issues(self.current("fact_issues_full_load"), log.read())
        grades = E.graded_rows(pending, E.latest_answers(replies), self.run_time)
        log.append(grades, self.run_id)
        return {"enrich_issue_severity": log.count(self.run_id)}

    def publish_enriched(self, seed_log: DataFrame) -> dict[str, int]:
        log = E.SeverityLog(self.spark, f"{self.root}/severity_log", seed=seed_log)
        return {"mart_issues_enriched": self.publish("mart_issues_enriched", M.mart_issues_enriched(log.read()))}


def run_daily_batch(
    spark: SparkSession,
    streams: Mapping[str, DataFrame],
    root: str,
    run_time: dt.datetime,
    severity_log: DataFrame,
    model_replies: DataFrame,
    gate: bool = True,
    grading: bool = True,
) -> DataFrame:
    """Run the daily steps in order and return one row per published table with its row count."""
    batch = DailyBatch(spark, root, run_time)
    batch.step("load", lambda: batch.load(streams))
    batch.step("dimensions", batch.rebuild_dimensions, from_lines=True)
    batch.step("facts", batch.upsert_facts, from_lines=True)
    batch.step("marts", batch.rebuild_marts, from_lines=True)
    batch.step("compaction", batch.compact)
    batch.step("quality", batch.check, from_lines=True)
    failed = batch.failed_checks()
    if failed and gate:
        raise Q.QualityGateError(f"{len(failed)} checks failed: {failed[:5]}")
    if grading:
        batch.step("grading", lambda: batch.grade(severity_log, model_replies))
        batch.step("enriched", lambda: batch.publish_enriched(severity_log))
    rows = sorted(batch.counts.items())
    return spark.createDataFrame(rows, "table_name string, row_count bigint")



