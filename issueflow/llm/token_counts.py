"""Token counts per section of a document, from one encoding of the whole text."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Encoding

from issueflow.llm.encoding import encodings, tokenizer_at
from issueflow.llm.words import Texts, texts_of
from issueflow.session import ship_package


def attributed(spans: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The section of each token: the one that holds most of its characters, the earlier one if two hold as many.

    ``bounds`` are the sections' starts and the end of the last; sections follow each other without gaps.
    """
    low = np.searchsorted(bounds, spans[:, 0], "right") - 1
    high = np.maximum(low, np.searchsorted(bounds, spans[:, 1], "left") - 1)
    section, most = low.copy(), np.minimum(spans[:, 1], bounds[low + 1]) - spans[:, 0]
    for step in range(1, int((high - low).max(initial=0)) + 1):
        at = np.minimum(low + step, high)
        held = np.minimum(spans[:, 1], bounds[at + 1]) - bounds[at]
        better = (low + step <= high) & (held > most)
        section[better], most[better] = at[better], held[better]
    return section


def tokens_per_section(found: Encoding, bounds: np.ndarray) -> np.ndarray:
    """How many tokens of an encoded text each section has, by ``attributed``.

    Tokens stand in text order, so the first one of a section is found by halving.
    This looks up few tokens; listing the characters of all would take a good part
    of the time that encoding takes.
    """
    first, crossing = [0], set()
    for bound in bounds[1:-1].tolist():
        first.append(bisect_left(range(len(found)), bound, first[-1], key=lambda token: found.token_to_chars(token)[0]))
        before = first[-1] - 1
        while before >= 0 and found.token_to_chars(before)[1] > bound:
            crossing.add(before)
            before -= 1
    counts = np.diff([*first, len(found)])
    if crossing:
        spans = np.array([found.token_to_chars(token) for token in crossing])
        np.subtract.at(counts, np.searchsorted(bounds, spans[:, 0], "right") - 1, 1)
        np.add.at(counts, attributed(spans, bounds), 1)
    return counts


def _line_bounds(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Where each line starts, in characters, with the end of the last; a line holds its line break."""
    characters = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    starts, _, first = texts.lines()
    return np.append(characters[starts], characters[-1]), first


def section_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """How many tokens each line of each document takes: ``doc_id``, ``section`` (from 0), ``n_chars``, ``n_tokens``.

    Whole texts are encoded once; tokens go to lines by the characters they stand
    for (see ``attributed``), so the counts of a document add up to its total.  A
    null or empty text has one empty section.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = tokenizer_at(tokenizer)
        for batch in batches:
            for row, texts in texts_of(batch.column(1)):
                bounds, first = _line_bounds(texts)
                tokens = [tokens_per_section(found, bounds[a:b + 1] - bounds[a])
                          for found, a, b in zip(encodings(words, texts, with_places=True), first, first[1:], strict=False)]
                owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(owner + row)), pa.array(np.arange(len(owner)) - first[owner]),
                    pa.array(np.diff(bounds)), pa.array(np.concatenate(tokens)),
                ], names=["doc_id", "section", "n_chars", "n_tokens"])

    return docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text").mapInArrow(
        run, "doc_id long, section long, n_chars long, n_tokens long")
