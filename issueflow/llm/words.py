"""Words, lines and word windows of many texts at once, as numpy arrays over their UTF-8 bytes.

Words are runs of anything but ASCII white space (space and code points 9 to 13),
so they can be found, compared and hashed on bytes without decoding.  Hashes have
64 bits and are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def _table(n: int, base: int) -> np.ndarray:
    """At least ``n`` powers; tables longer than a block are only made for words that long, and not kept."""
    return _powers(base, BLOCK_BYTES + 1) if n <= BLOCK_BYTES + 1 else _powers.__wrapped__(base, n)


@dataclass
class Texts:
    """Texts laid end to end: their bytes and where each one begins (one more offset than texts)."""

    data: np.ndarray
    offsets: np.ndarray

    def lower(self) -> Texts:
        """The same texts with the letters A to Z in lower case."""
        return Texts(_LOWER[self.data], self.offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the bytes of each span; spans are in order and don't overlap."""
        out, i = np.empty(len(starts), np.uint64), 0
        while i < len(starts):
            j = max(i + 1, int(np.searchsorted(ends, starts[i] + BLOCK_BYTES, "right")))
            at, n = int(starts[i]), int(ends[j - 1] - starts[i])
            total = np.zeros(n + 1, np.uint64)
            np.cumsum((self.data[at:at + n].astype(np.uint64) + np.uint64(1)) * _table(n + 1, _BASE)[:n], out=total[1:])
            a, b = starts[i:j] - at, ends[i:j] - at
            unshift = _table(n + 1, pow(_BASE, -1, 1 << 64))[a]
            out[i:j] = mix((total[b] - total[a]) * unshift + (b - a).astype(np.uint64))
            i = j
        return out

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and the index of each text's first word (one more than texts)."""
        return self.runs(~_SPACE[self.data])

    def runs(self, ink: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As ``words``, for runs of the marked bytes; a run ends where its text ends."""
        starts, ends = ink.copy(), ink.copy()
        starts[1:] &= ~ink[:-1]
        ends[:-1] &= ~ink[1:]
        full = self.offsets[1:] > self.offsets[:-1]
        heads, tails = self.offsets[:-1][full], self.offsets[1:][full] - 1
        starts[heads], ends[tails] = ink[heads], ink[tails]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        r"""Starts and ends of all \n-separated lines, and the index of each text's first line."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.sort(np.concatenate([self.offsets[:-1], breaks + 1]), kind="stable")
        ends = np.sort(np.concatenate([self.offsets[1:], breaks]), kind="stable")
        counts = np.diff(np.searchsorted(breaks, self.offsets)) + 1
        return starts, ends, np.concatenate([[0], np.cumsum(counts)])


def laid_out(column: pa.Array) -> Texts:
    """The texts of an Arrow string column; null counts as empty."""
    column = column.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return Texts(data[offsets[0]:offsets[-1]], offsets - offsets[0])


def texts_of(column: pa.Array) -> Iterator[tuple[int, Texts]]:
    """The texts of an Arrow string column in blocks of a few MB, with the first row of each."""
    texts, i = laid_out(column), 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(texts.offsets, texts.offsets[i] + BLOCK_BYTES, "right")) - 1)
        yield i, Texts(texts.data[texts.offsets[i]:texts.offsets[j]], texts.offsets[i:j + 1] - texts.offsets[i])
        i = j


def counts(marked: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many marked places lie in each span."""
    total = np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])
    return total[ends] - total[starts]


def windows(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words within a text, and the index of each text's first run.

    ``words`` holds one hash per word.  A text with fewer words has no run.
    """
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    n = max(0, len(words) - width + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(width):
        runs += words[k:k + n] * factors[k]
    counts = np.diff(first)
    whole = np.arange(n) + width <= np.repeat(first[1:], counts)[:n]
    return mix(runs[whole]), np.concatenate([[0], np.cumsum(np.maximum(counts - width + 1, 0))])
