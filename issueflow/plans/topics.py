"""Recurring themes of the issue feed, learnt from the words of all issues."""

from __future__ import annotations

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issueflow.functions import word_list
from issueflow.session import shared_root

TOPICS = 20
# The model knows the most widespread words, but none that are in so many issues that they tell no theme.
VOCABULARY = 20_000
LEAST_ISSUES = 3
MOST_ISSUES = 0.3
# Issues looked at per step of learning, and how often the whole feed is gone through when it is small.
STEP = 2_000
STEPS = 100
TYPICAL_WORDS = 10


def theme_words(counts: DataFrame, issues: int) -> list[str]:
    """The known words, most widespread first, from one row per issue and ``word``; the commonest of all if none qualify."""
    held = counts.groupBy("word").agg(F.count("*").alias("held"))
    order = [F.col("held").desc(), F.col("word")]
    fitting = held.where((F.col("held") >= LEAST_ISSUES) & (F.col("held") <= MOST_ISSUES * issues))
    return [row["word"] for row in fitting.orderBy(*order).limit(VOCABULARY).collect()] or [
        row["word"] for row in held.orderBy(*order).limit(VOCABULARY).collect()]


def issue_topics(fact_issues: DataFrame, root: str, topics: int = TOPICS) -> DataFrame:
    """The main topic of every issue: ``issue_id``, ``topic`` and ``share``, the topic's part in the issue.

    A topic model (LDA) is learnt from the titles and bodies of all issues with an id and saved in ``<root>/model``.
    ``<root>/topics`` tells each topic's number of ``issues`` and its most ``typical`` words.  Issues without words have
    no topic; those with none that the model knows are an even mix, so they get topic 0 with an even share.
    """
    shared_root(fact_issues.sparkSession)
    words = F.concat(word_list("title"), word_list("body"))
    texts = fact_issues.where("issue_id IS NOT NULL").select("issue_id", words.alias("words")).checkpoint()
    worded = texts.where(F.size("words") > 0)
    known = theme_words(worded.select(F.explode(F.array_distinct("words")).alias("word")), worded.count())
    nothing = texts.select("issue_id", F.lit(None).cast("int").alias("topic"), F.lit(None).cast("double").alias("share"))
    if not known:
        return nothing
    vectors = CountVectorizerModel.from_vocabulary(known, "words", "features").transform(worded).select("issue_id", "features").checkpoint()
    step = min(1.0, STEP / vectors.count())
    learner = LDA(k=topics, maxIter=STEPS, optimizer="online", subsamplingRate=step, seed=1, learningOffset=10.0,
                  docConcentration=[1 / topics], topicConcentration=1 / topics)
    model = learner.fit(vectors)
    model.save(f"{root}/model")
    parts = model.transform(vectors).select("issue_id", vector_to_array("topicDistribution").alias("parts"))
    largest = F.array_max("parts")
    share = F.when(largest > 0, F.least(largest, F.lit(1.0))).otherwise(1 / topics)
    found = parts.select("issue_id", (F.array_position("parts", largest) - 1).cast("int").alias("topic"), share.alias("share")).checkpoint()
    topic_report(model, known, found).write.parquet(f"{root}/topics")
    return found.union(nothing.join(worded.select("issue_id"), "issue_id", "left_anti"))


def topic_report(model: LDAModel, known: list[str], found: DataFrame) -> DataFrame:
    """One row per topic: its number of ``issues`` and its most ``typical`` words, the most typical first."""
    rows = [(row["topic"], [known[i] for i in row["termIndices"]]) for row in model.describeTopics(TYPICAL_WORDS).collect()]
    typical = found.sparkSession.createDataFrame(rows, "topic int, typical array<string>")
    sizes = found.groupBy("topic").agg(F.count("*").alias("issues"))
    return typical.join(sizes, "topic", "left").select("topic", F.coalesce("issues", F.lit(0)).alias("issues"), "typical")
