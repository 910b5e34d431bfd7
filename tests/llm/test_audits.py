"""Audits of sources and filters against brute force, and the toxicity score on unseen texts; all texts are made up."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import pytest

from issueflow.llm import divergence, filter_audit, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n long, good string, place int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _rows() -> list[tuple]:
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdEFéß字", k=rng.randint(1, 4))) for _ in range(60)]
    texts = [None, "", " \n", "ONE", "a" * 50_000, "word " * 20_000]
    for size in (5, 80, 120, 120, 150, 300):
        texts += [rng.choice(["", "# ", "ÄB | "]) + " ".join(rng.choices(vocabulary[:rng.choice([20, 60])], k=size)) for _ in range(8)]
        texts += [" ".join(f"w{k}" for k in range(size)), texts[-1]]
    langs, sources = ["en", "de", None, ""], ["s1", "s2", None, "s3", "s4"]
    rows = [(i, text, rng.choice(langs), rng.choice(sources), i, "clash", None) for i, text in enumerate(texts)]
    return [*rows, (1000, texts[-1], "en", "s1", None, None, None), (1001, None, "xx", "alone", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3)


def test_filter_orders_equal_filtering_in_that_order(spark, docs):
    labels = {i: (i % 2, i % 3 // 2) for i in range(0, 60, 2)}
    table = spark.createDataFrame([(i, *both) for i, both in labels.items()], "doc_id long, quality int, toxic int")
    rows = [(i, text or "", lang or "") for i, text, lang, *_ in _rows()]
    fails = {}
    for i, text, _ in rows:
        words = WORD.findall(text)
        fails[i] = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                    "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                    "E": any(text == other and j < i for j, other, _ in rows)}
    expected, removed = {}, Counter()
    for part in {lang for *_, lang in rows}:
        ids = [i for i, _, lang in rows if lang == part]
        for order in itertools.permutations("ABCDE"):
            left = ids
            for step, letter in enumerate(order, 1):
                gone, left = [i for i in left if fails[i][letter]], [i for i in left if not fails[i][letter]]
                removed[part, letter] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), sum(fails[i][letter] for i in ids) - len(gone),
                    sum(fails[i][letter] and sum(fails[i].values()) == 1 for i in ids),
                    sum(labels.get(i, (0, 0))[0] for i in gone), sum(labels.get(i, (0, 0))[1] for i in gone)]
    found = {tuple(row[:3]): list(row[3:]) for row in filter_audit.audited(docs, table).collect()}
    assert found == {key: [*row, removed[key[0], key[1][key[2] - 1]]] for key, row in expected.items()}


def test_divergences_equal_prices_term_by_term(docs, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 7)
    capitals = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts, documents = {}, {}
    for _, text, lang, source, *_ in _rows():
        terms = [term.translate(capitals) for term in TERM.findall(text or "")]
        counts.setdefault((lang or "", source or ""), Counter()).update(terms)
        documents.setdefault(lang or "", Counter()).update(set(terms))
    expected = []
    for lang, held in documents.items():
        kept = [term for term, n in held.items() if n >= divergence.LEAST_DOCUMENTS]
        groups = {source: count for (own, source), count in counts.items() if own == lang}

        def shares(count, kept=kept):
            total = sum(count[term] for term in kept)
            return [1 + 10**9 * (count[term] + 2) // (total + 2 * len(kept)) for term in kept]

        whole = shares(sum(groups.values(), Counter()))
        for source, count in groups.items():
            own = shares(count)
            pairs = [(-sum((p - q)**2 // (p + q) for p, q in zip(own, shares(other))), item) for item, other in groups.items() if item != source]
            terms = [(-((p - q)**2 // (p + q)), term) for term, p, q in zip(kept, own, whole) if count[term] and p > q]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                expected += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)]
    assert any(row[2] == "term" for row in expected)
    assert sorted(map(tuple, divergence.divergences(docs).collect())) == sorted(expected)


def _speech(rng: random.Random, toxic: bool) -> str:
    # Insults are built from two made-up halves, so that unseen texts hold unseen words.
    words = ["".join(rng.choices(["la", "mo", "ri", "ten", "su"], k=3)) for _ in range(rng.randint(20, 300))]
    for _ in range(len(words) // 20 if toxic else 0):
        words[rng.randrange(len(words))] = rng.choice(["grok", "zwub", "krax"]) + rng.choice(["ish", "ard", "oid", "ulk"])
    return " ".join(words)


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(5)
    rows = [(_speech(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    model = toxicity.fitted(spark.createDataFrame([*rows[:400], (None, 0), ("", 0), ("unknown", None)], "text string, toxic int"))
    unseen = [(text, toxic, "clash") for text, toxic in rows[400:]] + [(None, 0, None), ("", 0, None), ("la mo " * 50_000, 0, None)]
    scored = toxicity.scored(spark.createDataFrame(unseen, "text string, toxic int, score string"), model).collect()
    assert len(scored) == len(unseen) and all(0 <= row.score <= 1 for row in scored)
    assert sum((row.score >= 0.7) == bool(row.toxic) for row in scored) >= 0.97 * len(unseen)
    assert scored[-2].score == scored[-3].score


def test_toxicity_without_both_kinds_of_text_is_the_share_of_toxic_ones(spark):
    one_kind = spark.createDataFrame([("a text", 1), ("another", 1)], "text string, toxic int")
    texts = spark.createDataFrame([("any",), (None,)], "text string")
    assert [row.score for row in toxicity.scored(texts, toxicity.fitted(one_kind)).collect()] == pytest.approx([0.75, 0.75])
    assert [row.score for row in toxicity.scored(texts, toxicity.fitted(one_kind.limit(0))).collect()] == pytest.approx([0.5, 0.5])


def test_training_texts_are_a_fixed_choice_of_labelled_documents(spark):
    texts = spark.createDataFrame([(i, f"text {i}") for i in range(50)] + [(None, "no id")], "doc_id long, text string")
    marks = [(i, i % 2) for i in range(40)] + [(0, 1), (1, None), (None, 1), (99, 1)]
    labels = spark.createDataFrame(marks, "doc_id long, toxic int")
    everything = {row.text: row.toxic for row in toxicity.labelled_texts(texts, labels).collect()}
    assert everything == {f"text {i}": int(i % 2 or i == 0) for i in range(40)}
    few = toxicity.labelled_texts(texts, labels, most=10).collect()
    assert 9 <= len(few) <= 10 and sorted(few) == sorted(toxicity.labelled_texts(texts, labels, most=10).collect())


def test_empty_tables_give_no_rows(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audited(docs.limit(0), labels).isEmpty()
    assert divergence.divergences(docs.limit(0)).isEmpty()
    assert toxicity.scored(docs.limit(0), toxicity.ToxicityModel(toxicity.np.zeros(1 << toxicity.BITS), 0.0)).isEmpty()
