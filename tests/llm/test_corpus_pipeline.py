"""Stages of the corpus pipeline on rows whose ids are null or repeat."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from issueflow.llm.tables import stored
from issueflow.session import new_workspace

SCHEMA = "doc_id long, text string, source string"
ONE, TWO, THREE = (" ".join(f"{word}{i}" for i in range(20)) for word in ("ash", "birch", "cedar"))


def test_one_row_of_each_group_of_copies_stays(spark):
    rows = [(5, ONE, "s"), (5, ONE, "s"), (4, ONE, "s"), (None, ONE, "s"), (5, TWO, "s"), (None, THREE, "s"), (None, THREE, "s")]
    kept = corpus_pipeline.drop_near_duplicates(spark, stored(spark.createDataFrame(rows, SCHEMA), "docs"), "")
    assert Counter(map(tuple, kept.collect())) == Counter([(4, ONE, "s"), (5, TWO, "s"), (None, THREE, "s")])


def test_only_the_row_that_holds_a_question_goes(spark, tmp_path):
    spark.createDataFrame([(1, ONE)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(5, ONE, "s"), (5, TWO, "s"), (None, ONE, "s"), (None, THREE, "s")]
    kept = corpus_pipeline.decontaminate(spark, stored(spark.createDataFrame(rows, SCHEMA), "docs"), str(tmp_path))
    assert Counter(map(tuple, kept.collect())) == Counter([(5, TWO, "s"), (None, THREE, "s")])


def test_mixing_uses_every_row_once_or_twice(spark):
    rows = [(5, ONE, "s"), (5, ONE, "s"), (None, TWO, "s"), (None, THREE, "s")]
    used = Counter(r.text for r in corpus_pipeline.mix_sources(spark, stored(spark.createDataFrame(rows, SCHEMA), "docs"), "").collect())
    assert sum(used.values()) == 6  # one and a half times all words
    assert 2 <= used[ONE] <= 4 and 1 <= used[TWO] <= 2 and 1 <= used[THREE] <= 2


def test_columns_of_any_name_pass_through_all_stages(spark):
    names = ["file", "row", "number", "row_key", "kept", "n_words", "position", "document", "others", "shard", "a.b"]
    words = [f"{'abcdefghij'[i // 10]}{'klmnopqrst'[i % 10]}" for i in range(100)]
    texts = [" ".join(words[(i * k) % 100] for i in range(1, 90)) + "." for k in (1, 3, 7, 9, 11)] + [None, "too short"]
    rows = [(i, text, f"s{i % 2}", *[f"{name} {i}" for name in names]) for i, text in enumerate(texts)]
    folder = new_workspace(spark, "test_pipeline_names")
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", "source string", *[f"`{name}` string" for name in names]]))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, "What is the capital of France?")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    found = corpus_pipeline.run(spark, folder).collect()
    assert {row.doc_id for row in found} <= {0, 1, 2, 3, 4} and found
    assert all(row[name] == f"{name} {row.doc_id}" for row in found for name in names if name != "shard")
    assert all(0 <= row.shard < corpus_pipeline.SHARDS and row.slot >= 0 for row in found)


def test_no_documents(spark):
    folder = new_workspace(spark, "test_pipeline_empty")
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
