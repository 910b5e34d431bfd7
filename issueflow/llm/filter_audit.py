"""How filters interact: what each one removes in every order in which they can be applied.

A document fails some subset of the filters, its mask.  Documents are counted per
part and mask once; everything else follows from those few counts.  A walk in
Gray-code order switches one filter on or off at a time and so visits every subset
of filters, keeping the number of documents that no active filter removes.  Each
step of each order is then the difference of two visited subsets.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issueflow.session import ship_package

WHITE_SPACE = " \t\n\x0b\f\r"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
AUDIT = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in COUNTS)
# The filter that no single text can decide: a copy of a text that an earlier document holds.
COPY = "E"


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text: A few words, B repeated words, C capitals, D symbols."""
    inner = F.btrim(text, F.lit(WHITE_SPACE))
    words = F.when(inner != "", F.split(inner, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def survivors(cells: np.ndarray) -> np.ndarray:
    """For each subset of filters, the sum of the cells whose mask shares no filter with it.

    ``cells`` has one row per mask.  Each step of the walk toggles the filter at the
    lowest set bit of the step's number and touches only the masks that hold it.
    """
    masks = np.arange(len(cells))
    failing = np.zeros(len(cells), np.int64)  # active filters that each mask fails
    alive = cells.sum(axis=0)
    states = np.empty_like(cells)
    states[0] = alive
    for step in range(1, len(cells)):
        subset, toggled = step ^ (step >> 1), step & -step
        hit = (masks & toggled) > 0
        if subset & toggled:
            alive = alive - cells[hit & (failing == 0)].sum(axis=0)
            failing[hit] += 1
        else:
            failing[hit] -= 1
            alive = alive + cells[hit & (failing == 0)].sum(axis=0)
        states[subset] = alive
    return states


def order_steps(states: np.ndarray, filters: str) -> Iterable[tuple]:
    """One row per order and step of ``filters``, from the documents left by every subset."""
    everything = len(states) - 1
    lost = {}  # by filter and those applied before it
    for at, letter in enumerate(filters):
        for subset in range(len(states)):
            if not subset >> at & 1:
                lost[letter, subset] = states[subset] - states[subset | 1 << at]
    shares = dict.fromkeys(filters, 0)
    for (letter, subset), gone in lost.items():
        before = subset.bit_count()
        shares[letter] += int(gone[0]) * factorial(before) * factorial(len(filters) - 1 - before)
    for order in permutations(filters):
        subset = 0
        for step, letter in enumerate(order, 1):
            bit = 1 << filters.index(letter)
            removed, good, toxic = (int(n) for n in lost[letter, subset])
            subset |= bit
            yield ("".join(order), step, int(states[subset][0]), removed, int(lost[letter, 0][0]) - removed,
                   int(lost[letter, everything ^ bit][0]), good, toxic, shares[letter])


def masked(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part`` and ``mask`` of failed filters: ``n``, and how many are ``good`` and ``toxic``.

    Copies are counted together before anything is shuffled, so a text that many
    documents hold costs no more than a few rows per task.
    """
    text = F.coalesce("text", F.lit(""))
    failures = text_failures(text)
    mask = sum((F.when(failed, 1 << at).otherwise(0) for at, failed in enumerate(failures.values())), F.lit(0))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), mask.alias("mask"),
                       F.unhex(F.sha2(text, 256)).alias("copy_key"))
    marks = labels.groupBy("doc_id").agg(F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
                                         F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    alike = (rows.join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"])
             .groupBy("copy_key", "part", "mask", "good", "toxic").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id")))
    order = Window.partitionBy("copy_key").orderBy(F.col("doc_id").asc_nulls_last(), "part", "good", "toxic")
    first = F.when(F.row_number().over(order) == 1, 1).otherwise(0)
    split = F.array(F.struct(F.col("mask"), F.col("first").alias("n")),
                    F.struct((F.col("mask") + (1 << len(failures))).alias("mask"), (F.col("n") - F.col("first")).alias("n")))
    return (alike.withColumn("first", first).select("part", "good", "toxic", F.inline(split)).groupBy("part", "mask")
            .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")))


def audited(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of five filters does at each step of all 120 orders, per language.

    ``docs`` needs ``doc_id``, ``lang`` and ``text``; ``labels`` needs ``doc_id``, ``quality`` and ``toxic``.
    Filters A to D look at a text alone (``text_failures``); E removes copies of a text that a document with a
    smaller id holds, in any language.  Returns per ``part`` (the language), ``filter_order`` and ``step``:
    documents ``kept`` after the step and ``removed`` by it, ``redundant`` (they fail its filter but were removed
    earlier), ``unique_fails`` (they fail only this filter), ``good_lost`` and ``toxic_lost`` (removed here and so
    labelled) and ``shapley`` (removed by the filter, summed over all orders).

    A null text is empty and a null language is ''.  Of rows that repeat an id and its text one counts as the first
    and the others as copies; a row without an id comes after those with one.  Repeated labels of a document count
    once.  No documents, no rows.
    """
    ship_package(docs.sparkSession)
    filters = "ABCD" + COPY

    def part_audit(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        table = np.zeros((1 << len(filters), 3), np.int64)
        table[cells["mask"]] = cells[["n", "good", "toxic"]]
        rows = pd.DataFrame(order_steps(survivors(table), filters), columns=["filter_order", "step", *COUNTS])
        rows.insert(0, "part", key[0])
        return rows

    return masked(docs, labels).groupBy("part").applyInPandas(part_audit, AUDIT)
