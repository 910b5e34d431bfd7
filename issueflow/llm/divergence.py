"""How far the sources of each language differ in their words.

Terms are counted once per language and source.  The divergence of two sources is
a sum over all kept terms of a price that depends only on how often each source
uses the term, its count level.  So terms are described by indicator columns, one
per (source, level), and multiplying blocks of them by their own transpose gives,
for every pair of sources at once, how many terms have each pair of levels.  Only
these joint tables are priced.  All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issueflow.llm.tables import stored
from issueflow.llm.words import texts_of
from issueflow.session import ship_package

# A term is kept in a language if so many of its documents hold it.
LEAST_DOCUMENTS = 10
TOP_TERMS = 10
UNIT = 1_000_000_000
# Terms multiplied at once: their levels make few enough columns for a dense product.
BLOCK_TERMS = 64

_BYTES = np.arange(256)
_LETTER = (_BYTES >= 128) | ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122))


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of every ``term`` per ``lang`` and ``source``, partly added up.

    Terms are runs of letters A to Z, in lower case, and of characters beyond ASCII.  Every group also has rows
    without a term, so that groups of empty texts are known.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.StructArray.from_arrays(batch.columns[:2], ["lang", "source"])
            names, group = np.unique([f"{len(g['lang'])} {g['lang']}{g['source']}" for g in groups.to_pylist()], return_inverse=True)
            example = np.zeros(len(names), np.int64)
            example[group] = np.arange(len(group))
            for first, texts in texts_of(batch.column(2)):
                lower = texts.lower()
                starts, ends, at = lower.runs(_LETTER[lower.data])
                owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
                hashes = lower.hashes(starts, ends)
                # By group, term and document, so that each is one stretch.
                order = np.lexsort((owner, hashes, group[first + owner]))
                starts, ends, owner, hashes, kind = starts[order], ends[order], owner[order], hashes[order], group[first + owner][order]
                new_term = np.ones(len(order), bool)
                new_term[1:] = (hashes[1:] != hashes[:-1]) | (kind[1:] != kind[:-1])
                new_document = new_term.copy()
                new_document[1:] |= owner[1:] != owner[:-1]
                heads = np.flatnonzero(new_term)
                raw = lower.data.tobytes()
                terms = [raw[a:b] for a, b in zip(starts[heads], ends[heads], strict=True)]
                present = np.unique(group[first:first + len(at) - 1])
                rows = example[np.concatenate([kind[heads], present])]
                tails = np.append(heads, len(order))
                documents = np.concatenate([[0], np.cumsum(new_document)])
                none = np.zeros(len(present), np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)),
                    pa.array(terms + [None] * len(present), pa.binary()).cast(pa.string()),
                    pa.array(np.concatenate([np.diff(tails), none])),
                    pa.array(np.concatenate([documents[tails[1:]] - documents[tails[:-1]], none])),
                ], names=["lang", "source", "term", "n", "documents"])

    rows = docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")])
    return rows.mapInArrow(count, "lang string, source string, term string, n long, documents long")


def share(count: Column | str, total: str, terms: str) -> Column:
    """A smoothed share in whole billionths, from 1 upwards; null if no term is kept."""
    count = F.col(count) if isinstance(count, str) else count
    whole = F.lit(UNIT).cast("decimal(19,0)") * (count + 2)
    return F.when(F.col(terms) > 0, 1 + F.call_function("div", whole, (F.col(total) + 2 * F.col(terms)).cast("decimal(19,0)")))


def price(p, q):
    """What two shares add to the divergence; below 2**63 for shares up to a billion and one."""
    return (p - q) * (p - q) // (p + q)


def joint_prices(levels: np.ndarray) -> np.ndarray:
    """For every two columns of ``levels``, the sum of prices over its rows.

    ``levels`` holds one row per term and one column per source.  Each block of
    rows becomes an indicator matrix with one column per (source, level); its
    product with its transpose counts the rows for every two of them.
    """
    n, sources = levels.shape
    total = np.zeros((sources, sources), object)
    for top in range(0, n, BLOCK_TERMS):
        block = levels[top:top + BLOCK_TERMS]
        found = [np.unique(block[:, k], return_inverse=True) for k in range(sources)]
        first = np.concatenate([[0], np.cumsum([len(values) for values, _ in found])])
        ones = np.zeros((len(block), first[-1]), np.float32)
        for k, (_, place) in enumerate(found):
            ones[np.arange(len(block)), first[k] + place] = 1
        joint = ones.T @ ones  # exact: no count exceeds the rows of a block
        a, b = np.nonzero(joint)
        owner = np.repeat(np.arange(sources), np.diff(first))
        a, b = a[owner[a] < owner[b]], b[owner[a] < owner[b]]
        values = np.concatenate([values for values, _ in found])
        worth = joint[a, b].astype(np.int64) * price(values[a], values[b])
        # Below 2**63: at most BLOCK_TERMS rows, each worth at most a billion.
        sums = np.zeros((sources, sources), np.int64)
        np.add.at(sums, (owner[a], owner[b]), worth)
        total += sums
    return total


def _pair_sums(terms: DataFrame) -> DataFrame:
    """Prices of every two sources, by place in their language, added up per batch of terms.

    ``terms`` has one row per kept term: ``lang``, ``empty`` (the share that each
    source gives a term it never uses) and ``used`` (place and share of the others).
    """
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for lang in set(langs):
                rows = batch.filter(pa.array(langs == lang))
                empty, used = rows.column(1), rows.column(2)
                levels = np.array(empty.flatten()).reshape(len(rows), -1)
                owner = np.repeat(np.arange(len(rows)), np.diff(np.array(used.offsets)))
                place, value = used.flatten().flatten()
                levels = levels.copy()
                levels[owner, np.array(place)] = np.array(value)
                sums = joint_prices(levels)
                a, b = np.triu_indices(len(sums), 1)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(a), pa.string()), pa.array(a, pa.int32()), pa.array(b, pa.int32()),
                                                  pa.array(list(sums[a, b]), pa.int64())], names=["lang", "a", "b", "value"])

    return terms.mapInArrow(multiply, "lang string, a int, b int, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def divergences(docs: DataFrame) -> DataFrame:
    """How each source of a language differs from the others, and the terms it overuses.

    ``docs`` needs ``text``, ``lang`` and ``source``; nulls count as ''.  A language keeps the terms that at least
    ``LEAST_DOCUMENTS`` of its documents hold.  Rows with ``part`` 'pair' give, for every other source of the
    language (``item``), the sum of prices over all kept terms; rows with ``part`` 'term' give the ``TOP_TERMS``
    terms whose share in the source exceeds that in the language by the highest price.  ``rank`` counts from 1 per
    group and part, by ``value`` descending, then ``item``.

    Repeated rows count as often as they occur.  If a language keeps no term, its sources are 0 apart.  No
    documents, no rows.
    """
    counts = stored(term_counts(docs).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")), "terms")
    whole = stored(counts.where("term IS NOT NULL").groupBy("lang", "term")
                   .agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
                   .where(F.col("documents") >= LEAST_DOCUMENTS).drop("documents"), "kept-terms")
    kept = stored(counts.drop("documents").join(whole, ["lang", "term"]), "kept-counts")

    # One row per source, and one per language.
    in_lang = Window.partitionBy("lang")
    groups = (counts.where("term IS NULL").select("lang", "source")
              .join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").na.fill(0, ["total"])
              .join(whole.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left").na.fill(0, ["terms"])
              .withColumn("lang_total", F.sum("total").over(in_lang))
              .withColumn("place", F.row_number().over(in_lang.orderBy("source")) - 1))
    groups = stored(groups.withColumn("empty", share(F.lit(0), "total", "terms")), "groups")

    shares = stored(kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "place", share("n", "total", "terms").alias("p"), share("lang_n", "lang_total", "terms").alias("q")), "shares")
    empties = groups.groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "empty"))), lambda g: g["empty"]).alias("empty"))
    rows = (shares.groupBy("lang", "term").agg(F.collect_list(F.struct("place", "p")).alias("used"))
            .join(empties, "lang").select("lang", "empty", "used"))
    sums = stored(_pair_sums(rows), "pairs")
    both = sums.union(sums.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    names = groups.select("lang", "source", "place")
    pairs = (names.withColumnRenamed("place", "a").join(names.select("lang", F.col("source").alias("item"), F.col("place").alias("b")), "lang")
             .where("a <> b").join(both, ["lang", "a", "b"], "left").select("lang", "source", F.lit("pair").alias("part"), "item",
                                                                          F.coalesce("value", F.lit(0)).alias("value")))
    worth = F.expr("(p - q) * (p - q) div (p + q)")
    terms = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), worth.alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    top = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS)
    return pairs.withColumn("rank", F.row_number().over(order)).union(top)
