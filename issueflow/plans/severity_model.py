"""Severity learnt from the grades logged so far, to grade the whole backlog without a request per issue."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, IndexToString, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issueflow.functions import word_list
from issueflow.operators.dedupe import latest_per_key
from issueflow.session import shared_root

LEVELS = ["critical", "high", "medium", "low"]
# How many words the model looks at: those whose presence tells most about the level.
VOCABULARY = 10_000
LEAST_ISSUES = 3
# One issue in so many is held out from learning.
HELD_OUT = 10


def issue_words(issues: DataFrame) -> DataFrame:
    """``issues`` with ``words``, the distinct words of title and body."""
    return issues.withColumn("words", F.array_distinct(F.concat(word_list("title"), word_list("body"))))


def graded_issues(severity_log: DataFrame) -> DataFrame:
    """One row per issue with a proper grade: its latest, with the text that was graded and whether it is held out."""
    proper = severity_log.where(F.col("severity").isin(LEVELS) & F.col("issue_id").isNotNull())
    latest = latest_per_key(proper, ["issue_id"], [F.col("enriched_at").desc(), "severity", "title", "body"])
    return issue_words(latest.select("issue_id", "title", "body", "severity")).withColumn(
        "held_out", F.pmod(F.xxhash64("issue_id"), F.lit(HELD_OUT)) == 0)


def telling_words(graded: DataFrame, totals: dict[str, int]) -> list[str]:
    """The words whose presence says most about the level, at most ``VOCABULARY`` of them.

    ``totals`` holds the number of issues per level.  A word's worth is how far the levels of its issues differ from
    those of all issues (a likelihood ratio).
    """
    held = (graded.select("severity", F.explode("words").alias("word")).groupBy("word")
            .agg(F.count("*").alias("held"), *[F.count_if(F.col("severity") == level).alias(level) for level in totals])
            .where(F.col("held") >= LEAST_ISSUES))
    everything, gain = sum(totals.values()), F.lit(0.0)
    for level, total in totals.items():
        for own, all_issues in ((F.col(level), F.col("held")), (total - F.col(level), everything - F.col("held"))):
            gain = gain + F.when(own > 0, own * F.log(own * everything / (all_issues * total))).otherwise(0.0)
    return [row["word"] for row in held.orderBy(gain.desc(), "word").limit(VOCABULARY).collect()]


def trained(graded: DataFrame) -> PipelineModel | None:
    """A model of ``severity`` given ``words``; None without graded issues.

    Weights are pulled to 0 unless the data speak against it, the more so the fewer issues there are, so that
    words which go with a level by chance count for nothing.
    """
    graded = graded.checkpoint()
    counts = {row["severity"]: row["count"] for row in graded.groupBy("severity").count().collect()}
    if not counts:
        return None
    # Without any word in common, one that no text holds keeps the model whole.
    words = telling_words(graded, counts) or [" "]
    features = CountVectorizerModel.from_vocabulary(words, "words", "features")
    features = features.setBinary(True)
    levels = StringIndexerModel.from_labels([level for level in LEVELS if level in counts], "severity", "level")
    pull = 0.4 * math.sqrt(math.log(len(words) + 1) / sum(counts.values()))
    learner = LogisticRegression(featuresCol="features", labelCol="level", family="multinomial", regParam=pull, elasticNetParam=1.0)
    model = learner.fit(levels.transform(features.transform(graded)))
    return PipelineModel([features, model, IndexToString(inputCol="prediction", outputCol="predicted", labels=levels.labels)])


def predicted(issues: DataFrame, model: PipelineModel) -> DataFrame:
    """The most likely level of each issue and its ``probability``; issues without known words get the commonest level."""
    found = model.transform(issue_words(issues))
    return found.select("issue_id", F.col("predicted").alias("severity"), F.array_max(vector_to_array("probability")).alias("probability"))


def held_out_report(graded: DataFrame, model: PipelineModel) -> DataFrame:
    """One row: held-out issues, the share predicted right, and the share of their commonest level."""
    found = model.transform(graded.where("held_out"))
    commonest = graded.where("held_out").groupBy("severity").count().agg(F.max("count")).scalar()
    return found.agg(F.count("*").alias("held_out"), F.avg(F.when(F.col("predicted") == F.col("severity"), 1.0).otherwise(0.0)).alias("accuracy"),
                     (commonest / F.count("*")).alias("commonest_share"))


def predict_pending(pending: DataFrame, severity_log: DataFrame, root: str) -> DataFrame:
    """Learn from the log, save the model and its report under ``root``, and predict the level of every pending issue.

    ``<root>/model`` can be loaded as a ``PipelineModel`` for ``predicted``; ``<root>/report`` tells how often held-out
    grades were predicted right.  Without proper grades nothing is saved and no issue gets a level.
    """
    shared_root(pending.sparkSession)
    graded = graded_issues(severity_log).checkpoint()
    model = trained(graded.where("NOT held_out"))
    if model is None:
        model = trained(graded)
    if model is None:
        return pending.sparkSession.createDataFrame([], "issue_id string, severity string, probability double")
    model.save(f"{root}/model")
    held_out_report(graded, model).write.parquet(f"{root}/report")
    return predicted(pending, model)
