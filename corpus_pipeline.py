"""Turn raw documents into shards of training text, stage by stage.

Each stage takes all documents that the one before it kept, is written as
Parquet, and is read again by the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from issueflow.llm import decontamination, mixing, near_duplicates, quality, sharding
from issueflow.llm.tables import stored

SHARDS = 40


def _keyed(docs: DataFrame, **more: Column) -> DataFrame:
    """A stored table's rows, each whole in ``document``, with a ``row_key`` that only this row has: ids may be null or repeat.

    Inside ``document`` the input's own columns can't clash with those that stages add.  ``more`` columns come beside it.
    """
    file, row = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    number = F.row_number().over(Window.orderBy("file")).cast("long")  # one row per file
    files = stored(docs.select(file.alias("file")).distinct().withColumn("number", number), "files")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), file.alias("file"), row.alias("row"),
                       *[column.alias(name) for name, column in more.items()])
    return (rows.join(F.broadcast(files), "file")  # one row per file
            .withColumn("row_key", F.shiftleft("number", 40) + F.col("row")).drop("file", "row", "number"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Clean texts line by line and drop the documents that fail."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "n_chars")]
    rows = docs.select("text", F.struct(*others).alias("others"))
    cleaned = quality.judged(rows).where("kept").select("text", "others.*")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select([F.col(f"`{c}`") for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, that with the smallest id."""
    keyed = _keyed(docs)
    found = near_duplicates.near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "document.text"))
    groups = stored(found.select(F.col("doc_id").alias("row_key"), "component_id"), "groups")
    least = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row_key")).alias("least")
    first = keyed.select("row_key", "document.doc_id").join(groups, "row_key").groupBy("component_id").agg(least).select("least.row_key")
    dropped = stored(groups.select("row_key").join(first, "row_key", "left_anti"), "dropped")
    return keyed.join(dropped, "row_key", "left_anti").select("document.*")


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark question."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    keyed = _keyed(docs)
    found = decontamination.leaks(keyed.select(F.col("row_key").alias("doc_id"), "document.text"), benchmark)
    leaking = stored(found.select(F.col("doc_id").alias("row_key")).distinct(), "leaking")
    return keyed.join(leaking, "row_key", "left_anti").select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights, in the order of training."""
    # Ids decide the random order; rows without one are spread by their text.
    keyed = _keyed(docs, doc_id=F.coalesce("doc_id", F.xxhash64("text")))
    sizes = keyed.select("doc_id", "row_key", "document.source", mixing.word_count(F.col("document.text")).alias("size"))
    uses = mixing.mixed(sizes, mixing.cycled_weights(docs)).select("row_key", F.explode("positions").alias("position"))
    return keyed.join(stored(uses, "uses"), "row_key").orderBy("position", "doc_id", "row_key").select("document.*")


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the training order into shards of nearly equal bytes: adds ``shard`` and ``slot``, in place of columns so named."""
    # Files and rows of the mixed documents lie in training order.
    place = [F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row")]
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    shards = sharding.sharded(docs.select(*place, size.alias("size")), SHARDS, [F.col("file"), F.col("row")])
    kept = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")]).alias("document")
    return docs.select(kept, *place).join(shards.drop("size"), ["file", "row"]).select("document.*", "shard", "slot")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("source mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
