"""Severity enrichment: pick ungraded issues, ask a grader, parse its replies and append grades.

The grader is any client object created once per partition and called once per
issue; calls run inside ``mapInPandas`` on the executors, so requests spread
over the cluster with one client per task.  Raw replies are written once and
parsed from storage, so re-evaluating a plan never repeats a request.  Failed
or unusable replies are reported and their issues stay pending for a later run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issueflow.functions.json import is_object_text, parse_document
from issueflow.operators.dedupe import latest_per_key
from issueflow.operators.versions import VersionedTable
from issueflow.plans import gold as _gold
from issueflow.plans.marts import ENRICHED_COLUMNS
from issueflow.session import ship_package

# Grading instructions sent with every issue: a few questions whose points add up to a severity.
SEVERITY_RUBRIC = """A maintainer has an hour today. Score the report below to show whether it should be spent on this issue.

Start at 0 and add:
+4 something can't be undone: stored work is gone or wrong, or a stranger could get in
+2 people can't finish what they use the software for
+1 the report shows no other way to get there
+1 it happens on every try, or to more than one person

Severity: critical from 4 points, high for 3, medium for 1 or 2, low for 0. Points need words in the report behind them.
Confidence is how likely a second reader would reach the same severity.

Answer with a single JSON object that has exactly these keys:
severity (string), confidence (number between 0 and 1), reasoning (string: the points you gave), evidence (string: the words that earned them)"""

SEVERITY_KEYS = ["severity", "confidence", "reasoning", "evidence"]
REPLY_SCHEMA = "issue_id string, model_name string, requested_at timestamp, reply string, error string"
NUMBER_TEXT_PATTERN = r"^\s*[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?\s*$"


def pending_issues(fact_issues: DataFrame, severity_log: DataFrame) -> DataFrame:
    """Issues whose id appears nowhere in the severity log (edited issues are not regraded)."""
    graded = severity_log.select("issue_id").where(F.col("issue_id").isNotNull())
    return fact_issues.select("issue_id", "title", "body").join(graded, "issue_id", "left_anti")


def take_batch(pending: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` pending issues with the smallest ids in text order (a bounded top-n)."""
    return pending.orderBy(F.col("issue_id").asc_nulls_last()).limit(n)


def build_prompts(pending: DataFrame) -> DataFrame:
    """Grader requests: the rubric followed by the issue's title and body (null body sent empty)."""
    prompt = F.concat(
        F.lit(SEVERITY_RUBRIC),
        F.lit("\n\nTitle: "),
        F.coalesce(F.col("title"), F.lit("")),
        F.lit("\n\nBody:\n"),
        F.coalesce(F.col("body"), F.lit("")),
    )
    return pending.select("issue_id", "title", "body", prompt.alias("prompt"))


def _confidence(doc: Column) -> Column:
    value = F.variant_get(doc, "$.confidence", "variant")
    kind = F.schema_of_variant(value)
    numeric = kind.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)")
    text = F.try_variant_get(doc, "$.confidence", "string")
    return (
        F.when(numeric, F.try_variant_get(doc, "$.confidence", "double"))
        .when((kind == "STRING") & text.rlike(NUMBER_TEXT_PATTERN), F.trim(text).cast("double"))
    )


def parse_replies(replies: DataFrame) -> DataFrame:
    """Classify raw replies and read the four grade values.

    ``failure`` is ``call_failed`` (no reply), ``not_json`` (not exactly one JSON
    object), ``missing_key`` (a grade key absent) or null.  Values are not
    validated; extra keys are ignored.
    """
    parsed = replies.withColumn("_doc", parse_document(F.col("reply")))
    d = F.col("_doc")
    is_object = d.isNotNull() & is_object_text(F.col("reply"))
    missing = None
    for key in SEVERITY_KEYS:
        absent = F.variant_get(d, f"$.{key}", "variant").isNull()
        missing = absent if missing is None else (missing | absent)
    failure = (
        F.when(F.col("reply").isNull(), F.lit("call_failed"))
        .when(~is_object, F.lit("not_json"))
        .when(missing, F.lit("missing_key"))
    )
    parsed = parsed.withColumn("failure", failure)
    ok = F.col("failure").isNull()
    return parsed.select(
        *[c for c in replies.columns if c not in ("reply", "error")],
        "failure",
        F.when(ok, F.try_variant_get(d, "$.severity", "string")).alias("severity"),
        F.when(ok, _confidence(d)).alias("confidence"),
        F.when(ok, F.try_variant_get(d, "$.reasoning", "string")).alias("reasoning"),
        F.when(ok, F.try_variant_get(d, "$.evidence", "string")).alias("evidence"),
    )


def grader_failures(replies: DataFrame) -> DataFrame:
    """Requests with no usable grade, with the error message or the start of the reply."""
    parsed = parse_replies(replies.withColumn("_reply", F.col("reply")).withColumn("_error", F.col("error")))
    detail = F.when(F.col("failure") == "call_failed", F.col("_error")).otherwise(F.substring("_reply", 1, 200))
    return parsed.where(F.col("failure").isNotNull()).select(
        "reply_id", "issue_id", "model_name", "requested_at", "failure", detail.alias("detail")
    )


def latest_answers(replies: DataFrame) -> DataFrame:
    """Each issue's most recent reply (ties to the greatest reply id), parsed."""
    latest = latest_per_key(replies, ["issue_id"], [F.col("requested_at").desc(), F.col("reply_id").desc()])
    return parse_replies(latest)


def graded_rows(pending: DataFrame, answers: DataFrame, enriched_at: dt.datetime) -> DataFrame:
    """Log rows for pending issues whose answer is usable, stamped with the run time."""
    usable = answers.where(F.col("failure").isNull()).select(
        "issue_id", "severity", "confidence", "reasoning", "evidence", "model_name"
    )
    return pending.join(usable, "issue_id").select(
        "issue_id", "title", "body", "severity", "confidence", "reasoning", "evidence", "model_name",
        F.lit(enriched_at).cast("timestamp").alias("enriched_at"),
    )


# Calling a grader -----------------------------------------------------------------------------------


def call_grader(prompts: DataFrame, client_factory: Callable[[], Callable[[str], str]], model_name: str,
                partitions: int | None = None) -> DataFrame:
    """Send each prompt to a grader client; one client per task, one request per issue.

    ``client_factory`` is pickled to the executors and called once per partition;
    the client maps a prompt to the raw reply text and may raise.  ``partitions``
    bounds the number of concurrent clients.
    """
    ship_package(prompts.sparkSession)
    source = prompts.select("issue_id", "prompt")
    # A batch cut by a limit lies in one partition; its requests would run one after the other.
    source = source.repartition(partitions or source.sparkSession.sparkContext.defaultParallelism)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for batch in batches:
            out = []
            for issue_id, prompt in zip(batch["issue_id"], batch["prompt"]):
                requested_at = pd.Timestamp.now(tz="UTC")
                try:
                    out.append((issue_id, model_name, requested_at, str(client(prompt)), None))
                except Exception as exc:
                    out.append((issue_id, model_name, requested_at, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["issue_id", "model_name", "requested_at", "reply", "error"])

    return source.mapInPandas(run, REPLY_SCHEMA)


class SeverityLog:
    """The append-only enrichment log: seed rows plus one folder per append.

    No folder is ever overwritten.  Issues that the log already holds are not
    appended again, so a run can be repeated, or append several times.
    """

    def __init__(self, spark: SparkSession, root: str, seed: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed

    def append(self, grades: DataFrame, run_id: str) -> DataFrame:
        """Write the grades of issues that have none yet and return the rows written; without any, nothing is written."""
        new = grades.select(*ENRICHED_COLUMNS).join(self.read().select("issue_id"), "issue_id", "left_anti").select(*ENRICHED_COLUMNS)
        if new.isEmpty():
            return self.spark.createDataFrame([], self.empty_schema())
        path = f"{self.root}/run={run_id}-{uuid.uuid4().hex}"
        new.write.parquet(path)
        return self.spark.read.schema(self.empty_schema()).parquet(path)

    def count(self, run_id: str) -> int:
        """How many grades a run has appended so far."""
        return self._rows([name for name in self._appended() if name.startswith(f"run={run_id}-")]).count()

    def _appended(self) -> list[str]:
        """The folders of all committed appends."""
        folder = VersionedTable(self.spark, self.root)
        path, fs = folder._fs()
        return [name for name in folder.folders() if name.startswith("run=") and fs.exists(path.suffix(f"/{name}/_SUCCESS"))]

    def _rows(self, folders: list[str]) -> DataFrame:
        """The rows of several appends, in one scan."""
        if not folders:
            return self.spark.createDataFrame([], self.empty_schema())
        return self.spark.read.schema(self.empty_schema()).parquet(*[f"{self.root}/{name}" for name in folders]).select(*ENRICHED_COLUMNS)

    def read(self) -> DataFrame:
        """Seed rows and every committed append."""
        appended = self._rows(self._appended())
        return appended if self.seed is None else self.seed.select(*ENRICHED_COLUMNS).unionByName(appended)

    @staticmethod
    def empty_schema() -> str:
        return ("issue_id string, title string, body string, severity string, confidence double, "
                "reasoning string, evidence string, model_name string, enriched_at timestamp")


# Equivalent DuckDB SQL ---------------------------------------------------------------------------


PENDING_ISSUES_SQL = (
    f"SELECT f.issue_id, f.title, f.body FROM ({_gold.FACT_ISSUES_FULL_LOAD_SQL}) f "
    "WHERE NOT EXISTS (SELECT 1 FROM severity_log g WHERE g.issue_id = f.issue_id)"
)
TAKE_ENRICHMENT_BATCH_SQL = f"SELECT * FROM ({PENDING_ISSUES_SQL}) ORDER BY issue_id NULLS LAST LIMIT 10"

_DUCK_REPLY_FAILURE = r"""CASE WHEN reply IS NULL THEN 'call_failed'
     WHEN NOT (json_valid(reply) AND regexp_matches(reply, '^\s*[{].*[}]\s*$', 's')) THEN 'not_json'
     WHEN json_extract(reply, '$.severity') IS NULL OR json_extract(reply, '$.confidence') IS NULL
       OR json_extract(reply, '$.reasoning') IS NULL OR json_extract(reply, '$.evidence') IS NULL THEN 'missing_key'
END"""
_DUCK_CONFIDENCE = r"""CASE
  WHEN json_type(json_extract(reply, '$.confidence')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    THEN CAST(json_extract(reply, '$.confidence') AS DOUBLE)
  WHEN json_type(json_extract(reply, '$.confidence')) = 'VARCHAR'
   AND regexp_matches(json_extract_string(reply, '$.confidence'), '^\s*[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?\s*$')
    THEN CAST(trim(json_extract_string(reply, '$.confidence')) AS DOUBLE)
END"""
PARSE_GRADER_REPLIES_SQL = f"""
SELECT reply_id, issue_id, model_name, timezone('UTC', requested_at) AS requested_at, failure,
       CASE WHEN failure IS NULL THEN json_extract_string(reply, '$.severity') END AS severity,
       CASE WHEN failure IS NULL THEN {_DUCK_CONFIDENCE} END AS confidence,
       CASE WHEN failure IS NULL THEN json_extract_string(reply, '$.reasoning') END AS reasoning,
       CASE WHEN failure IS NULL THEN json_extract_string(reply, '$.evidence') END AS evidence
FROM (SELECT *, {_DUCK_REPLY_FAILURE} AS failure FROM model_replies)
"""
GRADER_FAILURES_SQL = f"""
SELECT reply_id, issue_id, model_name, timezone('UTC', requested_at) AS requested_at, failure,
       CASE WHEN failure = 'call_failed' THEN error ELSE substr(reply, 1, 200) END AS detail
FROM (SELECT *, {_DUCK_REPLY_FAILURE} AS failure FROM model_replies) WHERE failure IS NOT NULL
"""
ENRICH_ISSUE_SEVERITY_SQL = f"""
WITH p AS ({PENDING_ISSUES_SQL}),
a AS (SELECT * FROM ({PARSE_GRADER_REPLIES_SQL})
      QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY requested_at DESC, reply_id DESC) = 1)
SELECT p.issue_id, p.title, p.body, a.severity, a.confidence, a.reasoning, a.evidence, a.model_name,
       TIMESTAMP '2026-01-01 00:00:00' AS enriched_at
FROM p JOIN a ON a.issue_id = p.issue_id WHERE a.failure IS NULL
"""
