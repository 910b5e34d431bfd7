"""Near-duplicate documents: MinHash sketches, banding, and exact confirmation of every link.

A document is its set of distinct word shingles.  Each set gets a sketch in which
every coordinate is filled, however small the set: rounds of hashed placements go
on until no coordinate is empty, and earlier rounds win.  Documents that agree on
a whole band of their sketches are compared on their full sets.

Equal sets are one candidate, so copies cost nothing beyond one aggregation.
Within a band's bucket, members are first compared with one member only; whoever
is linked that way needs no comparison with the rest of its own component.  Then
every two members of a bucket that still lie in different components are compared:
as pairs in small buckets, and inside tasks, block against block, in large ones,
which return only links.  So a large group of near copies never becomes a table of
all its pairs, and no link between two components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issueflow.llm.components import components
from issueflow.llm.tables import stored
from issueflow.llm.words import Texts, mix, texts_of, windows
from issueflow.session import ship_package

# 32 bands of 5 coordinates miss a pair of similarity 0.8 three times in a million.
BANDS = 32
BAND_WIDTH = 5
# A bucket of at most this many members gives each member few enough partners to list them as pairs.
PAIRED_BUCKET = 50
BLOCK_MEMBERS = 512


def shingle_sets(texts: Texts, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text, as 64-bit hashes.

    A text of fewer than ``width`` words has one shingle, its whole word sequence; one without words has none.
    """
    texts = texts.lower()
    starts, ends, first = texts.words()
    words = texts.hashes(starts, ends)
    runs, at = windows(words, first, width)
    for i in range(len(first) - 1):
        own = words[first[i]:first[i + 1]]
        if 0 < len(own) < width:
            yield windows(own, np.array([0, len(own)]), len(own))[0] ^ np.uint64(len(own))
        else:
            yield np.unique(runs[at[i]:at[i + 1]])


def sketch(shingles: np.ndarray, size: int) -> np.ndarray:
    """The similarity sketch of a non-empty set, with all ``size`` coordinates filled.

    Round ``i`` places every element in a random coordinate; rounds from ``size``
    on place all elements in one coordinate each.  A coordinate keeps the least
    value of the earliest round that reached it.
    """
    out = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    step, i = max(1, 1024 // len(shingles)), 0
    while i < 2 * size and out.max() == np.iinfo(np.uint64).max:
        rounds = np.arange(i, min(i + step, 2 * size), dtype=np.uint64)[:, None]
        values = mix(shingles[None, :] + mix(rounds + np.uint64(1)))
        spots = (((values & np.uint64(0xFFF)) * np.uint64(size)) >> np.uint64(12)).astype(np.int64)
        spots = np.where(rounds < size, spots, rounds.astype(np.int64) - size)
        np.minimum.at(out, spots.ravel(), ((values >> np.uint64(12)) | (rounds << np.uint64(52))).ravel())
        i += step
    return out


def _bands(values: np.ndarray) -> np.ndarray:
    rows = values.reshape(BANDS, BAND_WIDTH)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in rows.T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def sketched(docs: DataFrame, width: int) -> DataFrame:
    """Per document: its id, the size and fingerprint of its shingle set, and one key per band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in texts_of(batch.column(1)):
                sizes, low, high, bands = [], [], [], []
                for shingles in shingle_sets(texts, width):
                    sizes.append(len(shingles))
                    low.append(int(np.bitwise_xor.reduce(mix(shingles))) if len(shingles) else 0)
                    high.append(int(np.add.reduce(shingles)) if len(shingles) else 0)
                    bands.append(_bands(sketch(shingles, BANDS * BAND_WIDTH)) if len(shingles) else np.empty(0, np.int64))
                ends = np.concatenate([[0], np.cumsum([len(b) for b in bands])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(sizes)), pa.array(sizes, pa.int64()),
                    pa.array(np.array(low, np.uint64).view(np.int64)), pa.array(np.array(high, np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(bands))),
                ], names=["doc_id", "n_shingles", "low", "high", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, low long, high long, bands array<long>")


def _full_sets(docs: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in texts_of(batch.column(1)):
                sets = list(shingle_sets(texts, width))
                ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(sets)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64))),
                ], names=["id", "shingles"])

    return docs.mapInArrow(run, "id long, shingles array<long>")


def _similar(both: Column, a: Column, b: Column, percent: int) -> Column:
    return 100 * both >= percent * (a + b - both)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough."""
    one, other = sets.toDF("a", "a_set"), sets.toDF("b", "b_set")
    joined = pairs.select("a", "b").join(one, "a").join(other, "b")
    both = F.size(F.array_intersect("a_set", "b_set"))
    return joined.where(_similar(both, F.size("a_set"), F.size("b_set"), percent)).select("a", "b").distinct()


def _candidates(pairs: DataFrame, percent: int) -> DataFrame:
    """Drop pairs whose set sizes alone rule the similarity out."""
    sizes = (F.least("a_size", "b_size"), F.greatest("a_size", "b_size"))
    return pairs.where(100 * sizes[0] >= percent * sizes[1]).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by shingle sets of at least ``percent`` per cent Jaccard similarity.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id reachable over links, itself included) and ``kept``.  Texts without words
    are linked with nothing.  Rows that repeat an id count as one document.  Rows
    without an id are never linked: they are kept, with a null component.
    """
    ship_package(docs.sparkSession)
    rows = stored(sketched(docs, width), "sketches")
    sets = ["n_shingles", "low", "high"]
    classes = stored(rows.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*sets)
                     .agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")), "classes")
    found = rows.where("n_shingles > 0 AND doc_id IS NOT NULL").select("doc_id", *sets).join(
        classes.select("id", *sets), sets).select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    copies = found.where("a <> b")

    members = classes.select(F.explode("bands").alias("band"), "id", F.col("n_shingles").alias("size"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    buckets = stored(members.join(shared, "band"), "buckets")
    wanted = buckets.select("id").distinct()
    full = stored(_full_sets(docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(wanted, "id"), width), "sets")

    links = _linked(buckets, full, percent)
    grouped = components(links.union(copies)).withColumnRenamed("id", "doc_id")
    return (rows.select("doc_id", "n_shingles").join(grouped, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _linked(buckets: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect all documents whose full sets are similar and which share a bucket."""
    centre = F.min(F.struct("id", "size")).alias("c")
    centres = stored(buckets.groupBy("band").agg(centre).select("band", F.col("c.id").alias("a"), F.col("c.size").alias("a_size")),
                     "centres")
    pairs = buckets.join(centres, "band").where("id <> a").select("a", "a_size", F.col("id").alias("b"), F.col("size").alias("b_size"))
    tried = stored(_candidates(pairs, percent), "pairs")
    links = stored(_confirmed(tried, sets, percent), "links")

    placed = stored(buckets.join(components(links), "id", "left")
                    .select("band", "id", "size", F.coalesce("component", "id").alias("component")), "placed")
    mixed = (placed.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("n"))
             .where("least < most").select("band", "n"))
    left = stored(placed.join(mixed, "band"), "unsettled")
    one = left.where(F.col("n") <= PAIRED_BUCKET).select("band", *[F.col(c).alias(f"a_{c}") for c in ("id", "size", "component")])
    other = one.toDF("band", "b_id", "b_size", "b_component")
    pairs = one.join(other, "band").where("a_id < b_id AND a_component <> b_component")
    pairs = _candidates(pairs.withColumnsRenamed({"a_id": "a", "b_id": "b"}), percent).join(tried, ["a", "b"], "left_anti")
    return (links.union(_confirmed(stored(pairs, "pairs"), sets, percent))
            .union(_linked_in_blocks(left.where(F.col("n") > PAIRED_BUCKET), sets, percent)))


def _linked_in_blocks(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect the similar members of each bucket, found block against block inside tasks."""

    def run(group: pa.Table) -> pa.Table:
        ids = group.column("id").to_numpy()
        shingles = group.column("shingles").combine_chunks()
        sizes = np.diff(shingles.offsets.to_numpy())
        found = connected(shingles.values.to_numpy()[shingles.offsets[0].as_py():], sizes, percent)
        linked = found != np.arange(len(ids))
        return pa.table({"a": ids[found[linked]], "b": ids[linked]})

    blocks = F.ceil(F.col("n") / BLOCK_MEMBERS)
    block = F.pmod(F.xxhash64("id"), blocks)
    spread = members.withColumn("block", block).select(
        "band", "id", "block", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("versus"))
    cells = spread.select("band", F.least("block", "versus").alias("low"), F.greatest("block", "versus").alias("high"), "id")
    return (cells.join(sets, "id").groupBy("band", "low", "high").applyInArrow(run, "a long, b long").distinct())


def connected(values: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each of several sets, laid end to end, the first set it is connected to over similar pairs."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, place, count = np.unique(values, return_inverse=True, return_counts=True)
    owner, place = owner[count[place] > 1], place[count[place] > 1]
    _, place = np.unique(place, return_inverse=True)
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    common = np.zeros((len(sizes), len(sizes)), np.float32)
    for low in range(0, int(place[-1]) + 1 if len(place) else 0, 4096):
        part = slice(*np.searchsorted(place, [low, low + 4096]))
        has = np.zeros((len(sizes), 4096), np.float32)
        has[owner[part], place[part] - low] = 1
        common += has @ has.T
    similar = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(similar, True)
    labels = np.arange(len(sizes))
    while True:
        lower = np.where(similar, labels, len(sizes)).min(axis=1)
        if (lower == labels).all():
            return labels
        labels = lower
