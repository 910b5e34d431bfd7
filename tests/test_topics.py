"""Topics of issues made up from separate vocabularies."""

from __future__ import annotations

import random
from collections import Counter

from issueflow.plans.topics import issue_topics
from issueflow.session import new_workspace

ISSUES = "issue_id string, title string, body string"


def test_issues_of_one_vocabulary_share_topics(spark):
    for seed, others in ((1, 0), (2, 1500)):
        rng = random.Random(seed)
        rows = [(f"{group}-{i}", f"g{group}w{rng.randrange(50)}", " ".join(f"g{group}w{rng.randrange(50)}" for _ in range(rng.randrange(20, 40))))
                for group in range(5) for i in range(200)]
        rows += [(f"x-{i}", "the", " ".join(f"c{int(rng.paretovariate(0.8))}" for _ in range(12))) for i in range(others)]
        root = new_workspace(spark, "topics")
        found = [tuple(row) for row in issue_topics(spark.createDataFrame([*rows, ("empty", None, "?!"), (None, "g1w1", "")], ISSUES), root).collect()]
        assert len(found) == len(rows) + 1 and ("empty", None, None) in found
        groups = {issue_id: (issue_id.split("-")[0], topic) for issue_id, topic, _ in found if topic is not None}
        assert all(0 <= topic < 20 and 0 < share <= 1 for _, topic, share in found if topic is not None)
        both, topics = Counter(groups.values()), Counter(topic for _, topic in groups.values())
        right = sum(n for (group, topic), n in both.items() if group != "x" and 2 * n > topics[topic])
        assert right >= 900
        report = spark.read.parquet(f"{root}/topics").collect()
        assert sum(row["issues"] for row in report) == len(rows)
        assert all(len(row["typical"]) == 10 for row in report)


def test_no_issues_or_no_words(spark):
    assert issue_topics(spark.createDataFrame([], ISSUES), new_workspace(spark, "topics")).isEmpty()
    found = issue_topics(spark.createDataFrame([("1", "", None)], ISSUES), new_workspace(spark, "topics")).collect()
    assert [tuple(row) for row in found] == [("1", None, None)]
