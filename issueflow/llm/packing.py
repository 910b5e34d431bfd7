"""Token ids in fixed-width bit packing: each id takes the fewest bits that hold the vocabulary.

A packed table has one row per block: ``shard``, ``block``, the documents' ids,
where each document ends in the block, the ``bits`` per id, and the packed ids.
Documents are never split, and blocks follow in order of document id.  Document
``i`` of a block starts at bit ``ends[i - 1] * bits``, so it can be unpacked alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from issueflow.llm.encoding import encoded, tokenizer_at
from issueflow.llm.tables import partitions_for
from issueflow.llm.words import texts_of
from issueflow.session import ship_package

PACKED = "shard int, block long, doc_ids array<long>, ends array<long>, bits int, packed binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids below 2 to the power ``bits`` as a bit string, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    spread = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
    return np.packbits(spread, bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from place ``start`` to before ``stop``; only their own bytes are read."""
    stop = len(packed) * 8 // bits if stop is None else stop
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f"<u{bits // 8}", stop - start, start * bits // 8).astype(np.uint32)
    low, skip = divmod(start * bits, 8)
    own = np.frombuffer(packed, np.uint8, -(-stop * bits // 8) - low, low)
    flat = np.unpackbits(own, bitorder="little")[skip:skip + (stop - start) * bits].reshape(-1, bits)
    whole = np.zeros((len(flat), 32), np.uint8)
    whole[:, :bits] = flat
    return np.packbits(whole, axis=1, bitorder="little").view("<u4").ravel()


def write_packed(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Encode every whole text of ``docs``, end it with ``end_id``, and write the packed table to ``path``.

    A null text is an empty one.  Rows without an id come first; rows that repeat
    an id follow each other.  One shard holds one range of ids.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shard, block = tokenizer_at(tokenizer), TaskContext.get().partitionId(), 0
        bits = max(words.get_vocab_size() - 1, end_id).bit_length()
        for batch in batches:
            for row, texts in texts_of(batch.column(1)):
                ids, first = encoded(words, texts)
                ended = np.insert(ids, first[1:], end_id)
                ends = first[1:] + np.arange(1, len(first))
                yield pa.RecordBatch.from_pylist([{
                    "shard": shard, "block": block, "doc_ids": batch.column(0).slice(row, len(ends)).to_pylist(),
                    "ends": ends.tolist(), "bits": bits, "packed": pack(ended, bits)}], schema=schema)
                block += 1

    schema = pa.schema([("shard", pa.int32()), ("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("ends", pa.list_(pa.int64())), ("bits", pa.int32()), ("packed", pa.binary())])
    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(partitions_for(docs.sparkSession), "doc_id")
     .sortWithinPartitions("doc_id").mapInArrow(run, PACKED).write.parquet(path))


def packed_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read a packed table: per document its id, ``start``, ``n_tokens`` and the checksum ``ids_crc32`` of its ids.

    ``start`` counts the ids of all documents before it.  Ids enter the checksum
    as little-endian 32-bit integers.
    """
    blocks = spark.read.schema(PACKED).parquet(path)
    sizes = blocks.select("shard", "block", F.element_at("ends", -1).alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n")).select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sizes.withColumn("inside", F.coalesce(F.sum("n").over(within), F.lit(0))).join(shards, "shard")
              .select("shard", "block", (F.col("base") + F.col("inside")).alias("base")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["packed"], row["bits"], 0, row["ends"][-1]).astype("<u4")
                begin = [0, *row["ends"][:-1]]
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(begin, row["ends"], strict=True)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["shard"]] * len(sums), pa.int32()), pa.array([row["block"]] * len(sums), pa.int64()),
                    pa.array(row["doc_ids"], pa.int64()), pa.array(begin, pa.int64()),
                    pa.array(np.array(row["ends"]) - np.array(begin)), pa.array(sums, pa.int64()),
                ], names=["shard", "block", "doc_id", "begin", "n_tokens", "ids_crc32"])

    documents = blocks.mapInArrow(run, "shard int, block long, doc_id long, begin long, n_tokens long, ids_crc32 long")
    return documents.join(starts, ["shard", "block"]).select(
        "doc_id", (F.col("base") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")
