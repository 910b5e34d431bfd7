"""A toxicity score from runs of characters, learnt from labelled texts.

A text is described by which runs of three to five characters it holds.  Each run
is weighed by its log-count ratio, how much more common it is in toxic texts than
in others, and a linear classifier is trained on the runs so scaled.  Runs are
numbered by a hash, so the model is one array of fixed size however much text it
is trained on or scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from issueflow.llm.tables import stored
from issueflow.session import ship_package

WIDTHS = (3, 4, 5)
BITS = 20
# How many labelled texts are trained on at most: a random choice, so cost doesn't grow with the corpus.
TRAINING_TEXTS = 30_000
# How many runs the classifier weighs: those that tell toxic texts and others apart best.
FEATURES = 4_000
# A run must occur in so many texts to be weighed.
LEAST_TEXTS = 3
SMOOTHING = 1.0
# Pull of all weights towards 0, shared out over the texts: it matters less the more of them there are.
PULL = 3.0
BLOCK_CHARS = 1 << 18


@dataclass
class ToxicityModel:
    """The weight of every hashed run, and the score's log-odds for a text without any."""

    weights: np.ndarray
    intercept: float


def _blocks(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """The texts in blocks of a few hundred thousand characters, with the first row of each; a long text is a block alone."""
    texts, first, size = [], 0, 0
    for row, text in enumerate(column.to_pylist()):
        texts.append((text or "").lower())
        size += len(texts[-1])
        if size >= BLOCK_CHARS:
            yield first, texts
            texts, first, size = [], row + 1, 0
    if texts:
        yield first, texts


def runs(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """For each width, the hashed run that begins at every character of the texts laid end to end; and where texts begin.

    White space stands before and after every text, so that its first and last
    words look like those within.  Runs that reach into the next text are 0.
    """
    padded = [f" {text} " for text in texts]
    offsets = np.concatenate([[0], np.cumsum(np.fromiter(map(len, padded), np.int64, len(padded)))])
    chars = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    chars = np.where(chars - np.uint32(9) < 5, np.uint32(32), chars) + np.uint32(1)
    found, total = [], np.zeros(len(chars), np.uint32)
    for width in range(1, max(WIDTHS) + 1):
        last = width - 1
        total = total[:len(chars) - last] * np.uint32(0x01000193) + chars[last:]
        if width in WIDTHS:
            hashed = ((total ^ (total >> np.uint32(15))) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
            hashed = np.maximum(hashed, 1)
            for back in range(1, width):
                ends = offsets[1:] - back
                hashed[ends[(ends >= 0) & (ends < len(hashed))]] = 0
            found.append(hashed)
    return found, offsets


def wanted_runs(texts: list[str], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's ``wanted`` runs once: text places in ascending order, and runs."""
    found, offsets = runs(texts)
    both = []
    for hashed in found:
        at = np.flatnonzero(wanted[hashed])
        both.append(((np.searchsorted(offsets, at, "right") - 1) << BITS) | hashed[at])
    both = np.unique(np.concatenate(both))
    return both >> BITS, both & ((1 << BITS) - 1)


def _text_counts(labelled: DataFrame) -> np.ndarray:
    """In how many toxic and other texts each run occurs: an array of two rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, latest = np.zeros((2, 1 << BITS), np.int64), np.zeros(1 << BITS, np.int32)
        for batch in batches:
            toxic = batch.column(1).to_pylist()
            for first, texts in _blocks(batch.column(0)):
                found, offsets = runs(texts)
                for k in range(len(texts)):
                    own = np.concatenate([hashed[offsets[k]:offsets[k + 1]] for hashed in found])
                    place = np.arange(len(own), dtype=np.int32)
                    latest[own] = place
                    total[toxic[first + k]][own[latest[own] == place]] += 1  # each run once
        total[:, 0] = 0
        run = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(run), pa.array(total[0][run]), pa.array(total[1][run])], names=["run", "other", "toxic"])

    counted = labelled.select("text", "toxic").mapInArrow(count, "run long, other long, toxic long")
    # One row per hashed run at most, however many texts there are.
    rows = counted.groupBy("run").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")).toPandas()
    totals = np.zeros((2, 1 << BITS), np.int64)
    totals[0][rows["run"]], totals[1][rows["run"]] = rows["other"], rows["toxic"]
    return totals


def count_ratios(counts: np.ndarray) -> np.ndarray:
    """The log-count ratio of every run: above 0 if it is more common in toxic texts."""
    share = (counts + SMOOTHING) / (counts + SMOOTHING).sum(axis=1, keepdims=True)
    return np.log(share[1] / share[0])


def telling_runs(counts: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The ``FEATURES`` runs whose presence says most about the label, by the likelihood ratio of their counts."""
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = 0.0
        for seen, base in ((counts, counts.sum(axis=0)), (texts[:, None] - counts, texts.sum() - counts.sum(axis=0))):
            gain = gain + np.nansum(seen * np.log(seen / (base * (texts / texts.sum())[:, None])), axis=0)
    gain[counts.sum(axis=0) < LEAST_TEXTS] = 0
    best = np.argsort(-gain, kind="stable")[:FEATURES]
    return np.sort(best[gain[best] > 0])


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> DataFrame:
    """The ``text`` and ``toxic`` label of up to ``most`` labelled documents, chosen by a hash of their ids.

    A document labelled more than once counts as toxic if any label says so.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").drop("doc_id")  # at most ``most`` ids


def fitted(labelled: DataFrame) -> ToxicityModel:
    """Train on ``text`` and ``toxic`` (0 or 1; rows with another value are left out).

    Without texts of both kinds the score is the share
    of toxic ones, smoothed, for every text.
    """
    ship_package(labelled.sparkSession)
    labelled = stored(labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where("toxic IN (0, 1)"), "labelled")
    numbers = {row["toxic"]: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    texts = np.array([numbers.get(0, 0), numbers.get(1, 0)])
    flat = ToxicityModel(np.zeros(1 << BITS), float(np.log((texts[1] + 1) / (texts[0] + 1))))
    if not texts.all():
        return flat
    counts = _text_counts(labelled)
    chosen = telling_runs(counts, texts)
    if not len(chosen):
        return flat
    ratios = count_ratios(counts)[chosen]
    place = np.zeros(1 << BITS, np.int64)
    place[chosen] = np.arange(len(chosen))
    wanted = np.zeros(1 << BITS, bool)
    wanted[chosen] = True

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in _blocks(batch.column(0)):
                owner, hashed = wanted_runs(block, wanted)
                offsets = np.searchsorted(owner, np.arange(len(block) + 1))
                found = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(place[hashed], pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, len(block)), found], names=["toxic", "found"])

    vector = F.udf(lambda found: Vectors.sparse(len(ratios), found, ratios[found]), VectorUDT())
    rows = stored(labelled.mapInArrow(describe, "toxic int, found array<int>")
                  .select(F.col("toxic").cast("double").alias("label"), vector("found").alias("features")), "described")
    # Ratios already put all runs on one scale.
    model = LogisticRegression(regParam=PULL / int(texts.sum()), standardization=False, maxIter=60).fit(rows)
    weights = np.zeros(1 << BITS)
    weights[chosen] = model.coefficients.toArray() * ratios
    return ToxicityModel(weights, float(model.intercept))


def scored(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, 0 to 1 and higher for texts that are more likely toxic; a column of that name is replaced.

    Whole texts count, each run once.  A null text is scored as an empty one.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("score")
    place = docs.columns.index("text")
    sent = docs.sparkSession.sparkContext.broadcast(model)  # one array of fixed size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = sent.value.weights
        wanted = weights != 0
        for batch in batches:
            odds = np.full(batch.num_rows, sent.value.intercept)
            for first, texts in _blocks(batch.column(place)):
                owner, hashed = wanted_runs(texts, wanted)
                odds[first:first + len(texts)] += np.bincount(owner, weights[hashed], len(texts))
            columns = [*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))))]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "score"])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))
