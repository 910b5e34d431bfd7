"""The corpus jobs over a folder of tables, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issueflow.llm import (decontamination, divergence, filter_audit, main_text, mixing, near_duplicates, packing, quality, sharding,
                           token_counts, toxicity, url_filter)
from issueflow.session import new_workspace

SHARDS = 40
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
TOXIC_FROM = 0.7
URL_RULES = {("com", "/"): "allow", ("example.com", "/en/"): "block", ("www.example.com", "/en/"): "allow",
             ("net", "/es/"): "block", ("net", "/fr/"): "block"}


def _tokenizer() -> str:
    """The tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, and when, in order of first use."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    mix = mixing.mixed(docs, mixing.cycled_weights(docs))
    return (mix.select("doc_id", "size", "source_size", "target", "taken", "positions")
            .orderBy(F.try_element_at("positions", F.lit(1)).asc_nulls_last(), "doc_id"))


def packed_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and pack all documents, read the packed files back, and return each document's place and checksum."""
    path = f"{new_workspace(spark, 'packed')}/table"
    packing.write_packed(_table(spark, folder, "documents"), _tokenizer(), END_OF_DOCUMENT, path)
    return packing.packed_documents(spark, path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of 40 shards of nearly equal bytes, equal texts together."""
    text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(16)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"))
    placed = sharding.sharded(rows, SHARDS, [F.col("doc_id")], group="text_hash")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark questions, also with other numbers, names or units."""
    return decontamination.leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and the verdict of line-first cleaning for every document."""
    return quality.judged(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document, by shared runs of four words."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), width=4)


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page, without what surrounds it."""
    return main_text.main_texts(_table(spark, folder, "pages"))


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each line of every document takes."""
    return token_counts.section_tokens(_table(spark, folder, "documents"), _tokenizer())


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed, by rules or by its host's standing among linked hosts."""
    return url_filter.judged_urls(_table(spark, folder, "pages"), URL_RULES)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the terms each one overuses."""
    return divergence.divergences(_table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove at every step of every order, per language."""
    return filter_audit.audited(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from labelled ones whose id is not held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = _table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    model = toxicity.fitted(toxicity.labelled_texts(docs, _table(spark, folder, "labels").where(~held_out)))
    return toxicity.scored(docs, model).select("doc_id", "held_out", "score", F.when(F.col("score") >= TOXIC_FROM, 1).otherwise(0).alias("predicted"))
