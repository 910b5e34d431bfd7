"""Find benchmark questions in documents, also when their numbers, names or units were changed.

Texts become tokens.  Numbers, names and units turn into typed placeholders, and
every window of tokens is hashed twice: as template, with placeholders, and as it
stands, in lower case.  Documents and questions are joined on those hashes.
Windows that match as they stand always count.  A run of template windows counts
if its slots are filled consistently: wherever the question repeats a value, the
document repeats its own.  Questions shorter than a window are one window of their
own length, which counts only as it stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issueflow.llm.tables import stored
from issueflow.llm.words import Texts, counts, laid_out, mix, texts_of, windows
from issueflow.session import ship_package

WINDOW = 8
# A document holds a question if it matches this share of the question's windows as they stand, or windows with this
# share of its words that are no slots: windows of hardly anything but numbers say little.
MIN_SHARE = 0.2
MIN_TEMPLATE_SHARE = 0.4
# Windows of documents are looked up in a bit map of this many hash prefixes before they are joined.
PREFIX_BITS = 20

NUMBER_WORDS = ("two", "three", "four", "five", "six", "seven", "eight", "nine", "ten", "eleven", "twelve", "twenty",
                "thirty", "forty", "fifty", "hundred", "thousand", "million")
UNITS = ("mm", "cm", "m", "km", "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles", "g", "kg", "gram", "grams",
         "kilogram", "kilograms", "pound", "pounds", "ounce", "ounces", "ton", "tons", "ml", "l", "liter", "liters", "litre", "litres",
         "gallon", "gallons", "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks", "month", "months",
         "year", "years", "cent", "cents", "dollar", "dollars", "euro", "euros", "percent", "degree", "degrees", "mph", "watt", "watts",
         "volt", "volts")
# Words that often open a sentence; another capitalised word there counts as a name.
OPENERS = ("a", "after", "all", "an", "and", "as", "at", "before", "both", "but", "by", "calculate", "can", "compute", "consider", "determine",
           "does", "during", "each", "every", "evaluate", "find", "for", "from", "given", "he", "her", "his", "how", "i", "if", "in", "is", "it",
           "its", "let", "my", "no", "of", "on", "one", "our", "she", "show", "so", "solve", "some", "suppose", "that", "the", "their", "then",
           "there", "these", "they", "this", "to", "we", "what", "when", "where", "which", "while", "who", "why", "with", "write", "you", "your")

_BYTES = np.arange(256)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_TOKEN = _DIGIT | _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_STOP = np.isin(_BYTES, list(b".!?:\n"))
_NUMBER, _UNIT, _NAME = mix(np.array([1, 2, 3], np.uint64))


def _word_hashes(words: tuple[str, ...]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    text = Texts(data, np.array([0, len(data)]))
    return text.hashes(*text.words()[:2])


def _spans(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of letters and digits; points and commas within a number belong to it."""
    digit = np.concatenate([[False], _DIGIT[texts.data], [False]])
    inner = np.isin(texts.data, list(b".,")) & digit[:-2] & digit[2:]
    return texts.runs(_TOKEN[texts.data] | inner)


def _tokens(texts: Texts, lower: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The hash of every token in lower case, the same with placeholders, the index of each text's first token, and where a stop mark follows."""
    data = texts.data
    starts, ends, first = _spans(texts)
    plain = lower.hashes(*_spans(lower)[:2])
    number = _DIGIT[data[starts]] | np.isin(plain, _word_hashes(NUMBER_WORDS))
    # Abbreviations mean a unit only after a number.
    unit = np.isin(plain, _word_hashes(UNITS)) & ((ends - starts > 2) | np.concatenate([[False], number[:-1]])[:len(number)])
    opening = np.zeros(len(starts), bool)
    opening[first[:-1][np.diff(first) > 0]] = True
    gaps = np.concatenate([[0], ends[:-1]])[:len(ends)]
    opening[1:] |= counts(_STOP[data], gaps, starts)[1:] > 0
    name = _UPPER[data[starts]] & ~(opening & np.isin(plain, _word_hashes(OPENERS)))
    after = np.minimum(np.append(starts[1:], len(data))[:len(starts)], np.repeat(texts.offsets[1:], np.diff(first)))
    return plain, np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], plain), first, counts(_STOP[data], ends, after) > 0


def _short_runs(plain: np.ndarray, first: np.ndarray, stopped: np.ndarray, shapes: list[int] | None) -> Iterator[tuple[np.ndarray, ...]]:
    """Owner, place, hash and shape of runs shorter than a window: whole texts, or all runs that have one of the ``shapes``.

    A shape is twice the number of tokens, and one more for a question that ends
    with a stop mark; such a question must end a sentence or the text.
    """
    lengths = np.diff(first)
    for shape in range(2, 2 * WINDOW) if shapes is None else shapes:
        width, stop = divmod(shape, 2)
        runs, at = windows(plain, first, width)
        owner = np.repeat(np.arange(len(lengths)), np.diff(at))
        place = np.arange(len(runs)) - at[owner]
        last = place + first[owner] + width - 1
        if shapes is None:
            use = (lengths[owner] == width) & (stopped[last] == bool(stop))
        else:
            use = stopped[last] | (last + 1 == first[owner + 1]) | (not stop)
        yield owner[use], place[use], mix(runs[use] + np.uint64(shape)), np.full(np.count_nonzero(use), shape)


def _windows(texts: Texts, lower: Texts, shapes: list[int] | None) -> dict[str, np.ndarray | list]:
    """All windows of all texts: owner, place in the text, hash, shape (0 at full width), and where the slots begin (-1 as it stands)."""
    plain, template, first, stopped = _tokens(texts, lower)
    as_is, at = windows(plain, first, WINDOW)
    typed, _ = windows(template, first, WINDOW)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(at))
    place = np.arange(len(as_is)) - at[owner]
    begin = place + first[owner]
    slots = counts(plain != template, begin, begin + WINDOW)
    # Slots alone say nothing, so documents are not searched for them.
    use = (slots > 0) & ((slots < WINDOW) | (shapes is None))
    full = np.zeros(len(as_is) + np.count_nonzero(use), np.int64)
    short = list(_short_runs(plain, first, stopped, shapes))
    found = {"owner": [owner, owner[use], *(s[0] for s in short)], "place": [place, place[use], *(s[1] for s in short)],
             "hash": [as_is, typed[use], *(s[2] for s in short)], "shape": [full, *(s[3] for s in short)],
             "begin": [np.full(len(as_is), -1), begin[use], *(np.full(len(s[0]), -1) for s in short)]}
    return {k: np.concatenate(v) for k, v in found.items()} | {"plain": plain, "template": template}


def _hashed(docs: DataFrame, known: np.ndarray | None = None, shapes: list[int] | None = None) -> DataFrame:
    """Windows of (``id``, ``text``): those of questions, or those of documents whose prefix is ``known``, with short ones of the ``shapes``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in texts_of(batch.column(1)):
                lower = pc.utf8_lower(batch.column(1).slice(row, len(texts.offsets) - 1))
                found = _windows(texts, laid_out(lower), shapes)
                keep = np.arange(len(found["hash"]))
                if known is not None:
                    prefix = (found["hash"] >> np.uint64(64 - PREFIX_BITS)).astype(np.int64)
                    keep = np.flatnonzero((known[prefix >> 3] >> (prefix & 7).astype(np.uint8)) & 1)
                plain, template = found["plain"].view(np.int64), found["template"].view(np.int64)
                slots = []
                for b in found["begin"][keep]:
                    own = slice(b, b + WINDOW)
                    slots.append(plain[own][plain[own] != template[own]] if b >= 0 else [])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(found["owner"][keep] + row)), pa.array(found["place"][keep], pa.int64()),
                    pa.array(found["hash"][keep].view(np.int64)), pa.array(slots, pa.list_(pa.int64())), pa.array(found["shape"][keep], pa.int64()),
                ], names=["id", "place", "hash", "slots", "shape"])

    return docs.mapInArrow(run, "id long, place long, hash long, slots array<long>, shape long")


def _bit_map(questions: DataFrame) -> np.ndarray:
    """The prefixes of all question windows: at most 2 to the power ``PREFIX_BITS`` numbers, whatever the input."""
    prefixes = questions.select(F.shiftrightunsigned("hash", 64 - PREFIX_BITS).cast("int").alias("prefix")).distinct()
    known = np.zeros(1 << PREFIX_BITS, np.uint8)
    known[prefixes.toPandas()["prefix"].to_numpy()] = 1
    return np.packbits(known, bitorder="little")


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which documents hold which benchmark questions: ``doc_id``, ``item_id``, ``matched`` windows and their ``share``.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; null texts and null ids
    hold nothing.  Questions of fewer than ``WINDOW`` tokens are found as exact copies, whatever their case.  Rows that
    repeat an id count as one text.
    """
    ship_package(docs.sparkSession)
    items = benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("long").alias("id"), "text")
    questions = stored(_hashed(items), "questions")
    # What a window says: its words that are no slots.  Every place has a window as it stands, and perhaps a template.
    places = stored(questions.groupBy(F.col("id").alias("item_id"), "place").agg((WINDOW - F.max(F.size("slots"))).alias("said")), "places")
    lengths = places.groupBy("item_id").agg(F.count("*").alias("n"), F.sum("said").alias("says"))
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("id"), "text")
    # At most two for each length below a window.
    shapes = [r["shape"] for r in questions.where("shape > 0").select("shape").distinct().collect()]
    found = _hashed(texts, _bit_map(questions), shapes).drop("shape").toDF("doc_id", "at", "hash", "filled")
    hits = found.join(questions.drop("shape").withColumnRenamed("id", "item_id"), "hash")
    # One alignment of a question within a document: all windows at the same distance.
    pairs = F.flatten(F.collect_set(F.arrays_zip("slots", "filled")))
    typed = F.size("slots") > 0
    runs = (hits.groupBy("doc_id", "item_id", F.expr("at - place").alias("shift"))
            .agg(F.collect_set(F.when(~typed, F.col("place"))).alias("exact"), F.collect_set(F.when(typed, F.col("place"))).alias("typed"),
                 F.array_distinct(pairs).alias("pairs")))
    consistent = F.size("pairs") == F.size(F.array_distinct(F.col("pairs.slots")))
    matched = F.when(consistent, F.array_union("exact", "typed")).otherwise(F.col("exact"))
    hits = (runs.select("doc_id", "item_id", "exact", F.explode(matched).alias("place"))
            .groupBy("doc_id", "item_id", "place").agg(F.max(F.array_contains("exact", F.col("place")).cast("int")).alias("exact"))
            .join(places, ["item_id", "place"]).groupBy("doc_id", "item_id")
            .agg(F.count("*").alias("matched"), F.sum("exact").alias("exact"), F.sum("said").alias("said")))
    exact, template = F.col("exact") / F.col("n"), F.coalesce(F.try_divide("said", "says"), F.lit(0.0))
    return (hits.join(lengths, "item_id").where((exact >= MIN_SHARE) | (template >= MIN_TEMPLATE_SHARE))
            .select("doc_id", "item_id", "matched", F.greatest(exact, template).alias("share")))
