"""Line-first cleaning: drop the lines that fail a rule, then reject documents that lose too much."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from issueflow.llm.words import Texts, counts, mix, texts_of, windows
from issueflow.session import ship_package

MIN_WORDS = 50
# A document is rejected when its failing lines hold more than this share of its words.
MAX_LOST = 0.5
# Phrases that mark a short line as a site's own text; compared in lower case.
BOILERPLATE = ("all rights reserved", "accept cookies", "cookie policy", "enable javascript", "privacy policy",
               "subscribe to our newsletter", "terms of service", "terms of use")
BOILERPLATE_WORDS = 15

# Marks that end or divide sentences in other scripts.
CLOSING_ELSEWHERE = re.compile("[।॥。．！？、，…؟،۔։።၊။។»”’]")

_BYTES = np.arange(256)
_SYMBOL = np.isin(_BYTES, list(b"#*$%&|<>"))
_SEPARATOR = np.isin(_BYTES, list(b"|>"))
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
_CLOSING = np.isin(_BYTES, list(b".!?:;,\"')]}"))

MEASURES = T.StructType([T.StructField(name, kind) for name, kind in (
    ("n_words", T.LongType()), ("word_chars", T.LongType()), ("n_symbols", T.LongType()), ("n_dup_lines", T.LongType()),
    ("n_repeat_words", T.LongType()), ("lost_words", T.LongType()), ("base_failed", T.BooleanType()), ("kept", T.BooleanType()))])


def _bad_lines(texts: Texts, lines: tuple, words: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Which lines fail a rule, and how many words each line has.

    Navigation: separators stand between most words.  Markup: symbols outnumber half the words.  Shouting: most
    letters are capitals.  Repetition: one word follows itself through most of the line.  Punctuation: many words
    without a single closing mark.  Boilerplate: a short line holds one of the known phrases.
    """
    starts, ends, _ = lines
    first = np.searchsorted(words[0], starts)
    last = np.searchsorted(words[0], ends)
    n = last - first
    data = texts.data
    alone = _SEPARATOR[data[words[0]]] & (words[1] - words[0] == 1)
    hashes = texts.lower().hashes(words[0], words[1])
    again = np.concatenate([[False], hashes[1:] == hashes[:-1]])[:len(hashes)]
    upper, lower = counts(_UPPER[data], starts, ends), counts(_LOWER[data], starts, ends)
    bad = (n >= 3) & (4 * counts(alone, first, last) >= n)
    bad |= (n >= 3) & (2 * counts(_SYMBOL[data], starts, ends) > n)
    bad |= (n >= 5) & (upper > lower)
    bad |= (n >= 5) & (2 * counts(again, first, last) > n)
    for i in np.flatnonzero((n >= 30) & (counts(_CLOSING[data], starts, ends) == 0) & ~bad):
        bad[i] = not CLOSING_ELSEWHERE.search(data[starts[i]:ends[i]].tobytes().decode("utf-8", "replace"))
    for i in np.flatnonzero((n >= 2) & (n <= BOILERPLATE_WORDS) & ~bad):
        line = data[starts[i]:ends[i]].tobytes().lower().decode("utf-8", "replace")
        bad[i] = any(phrase in line for phrase in BOILERPLATE)
    return bad & (n > 0), n


def _per_text(marked: np.ndarray, first: np.ndarray) -> np.ndarray:
    return counts(marked, first[:-1], first[1:])


def _distinct_per_text(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every hash, whether its text holds it again, and whether it is the first of its kind there."""
    _, at, place, n = np.unique(mix(hashes ^ mix(owner.astype(np.uint64) + np.uint64(1))),
                                return_index=True, return_inverse=True, return_counts=True)
    first = np.zeros(len(hashes), bool)
    first[at] = True
    return n[place] > 1, first


def measure(texts: Texts) -> tuple[dict[str, np.ndarray], list[bytes]]:
    """The measures and the cleaned text of each text."""
    words, lines = texts.words(), texts.lines()
    n = np.diff(words[2])
    ink = np.zeros(len(texts.data) + 1, np.int8)
    ink[words[0]] += 1
    ink[words[1]] -= 1
    inside = np.cumsum(ink[:-1], dtype=np.int8).astype(bool)

    bad, line_words = _bad_lines(texts, lines, words)
    owner = np.repeat(np.arange(len(n)), np.diff(lines[2]))
    full = line_words > 0
    repeated = np.zeros(len(bad), bool)
    repeated[full] = ~_distinct_per_text(texts.hashes(lines[0], lines[1])[full], owner[full])[1]

    runs, at = windows(texts.hashes(words[0], words[1]), words[2], 3)
    run_owner = np.repeat(np.arange(len(n)), np.diff(at))
    begin = np.arange(len(runs)) - at[run_owner] + words[2][run_owner]
    twice = begin[_distinct_per_text(runs, run_owner)[0]]
    covered = np.zeros(len(words[0]), bool)
    for k in range(3):
        covered[twice + k] = True

    lost = np.concatenate([[0], np.cumsum(np.where(bad, line_words, 0))])
    found = {
        "n_words": n,
        "word_chars": counts(inside & ((texts.data & 0xC0) != 0x80), texts.offsets[:-1], texts.offsets[1:]),
        "n_symbols": counts(_SYMBOL[texts.data], texts.offsets[:-1], texts.offsets[1:]),
        "n_dup_lines": _per_text(repeated, lines[2]),
        "n_repeat_words": _per_text(covered, words[2]),
        "lost_words": lost[lines[2][1:]] - lost[lines[2][:-1]],
    }
    found["base_failed"] = (n < MIN_WORDS) | (100 * found["n_repeat_words"] > 50 * n)
    found["kept"] = ~found["base_failed"] & (found["lost_words"] <= MAX_LOST * n)
    raw, cleaned = texts.data.tobytes(), []
    for i in range(len(n)):
        own = slice(lines[2][i], lines[2][i + 1])
        if bad[own].any():
            spans = zip(lines[0][own][~bad[own]], lines[1][own][~bad[own]], strict=True)
            cleaned.append(b"\n".join(raw[a:b] for a, b in spans))
        else:
            cleaned.append(raw[texts.offsets[i]:texts.offsets[i + 1]])
    return found, cleaned


def judged(docs: DataFrame) -> DataFrame:
    """``docs`` with its texts cleaned line by line, and each document's measures and verdict.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (all of the text as
    given), ``lost_words``, ``base_failed`` and ``kept``; columns of ``docs`` with these names are replaced.  A
    null text counts as empty and stays null; it fails for want of words.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop(*MEASURES.names)
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in texts_of(batch.column(place)):
                found, cleaned = measure(texts)
                part = batch.slice(row, len(cleaned))
                columns = part.columns
                columns[place] = pa.array(cleaned, pa.binary(), mask=np.array(part.column(place).is_null())).cast(pa.string())
                columns += [pa.array(found[name]) for name in MEASURES.names]
                yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, *MEASURES.names])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *MEASURES.fields]))
