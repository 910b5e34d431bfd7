"""Jobs over documents, on small made-up rows with nulls, empty texts, copies and repeated ids."""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from issueflow.llm import decontamination, licences, mixing, near_duplicates, packing, quality, sharding, token_counts
from issueflow.session import new_workspace

SCHEMA = "doc_id long, text string, source string, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def _texts() -> list[str | None]:
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(400)]
    base = [rng.choice(vocabulary) for _ in range(120)]
    texts: list[str | None] = [None, "", " \n\t ", "One", "one", "two words", "Ends here. " * 40]
    for edits in (0, 0, 1, 2, 3, 5, 8, 20):
        copy = list(base)
        for place in rng.sample(range(len(copy)), edits):
            copy[place] = rng.choice(vocabulary)
        texts.append(" ".join(copy))
    texts += [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(60, 200))) + ".\n" for _ in range(25)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, f"s{i % 3}" if i % 5 else None, "clash") for i, text in enumerate(_texts())]
    return spark.createDataFrame([*rows, (None, "no id at all", "s0", None), rows[9]], SCHEMA)


def _shingles(text: str | None, width: int) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def test_near_duplicates_equal_all_pairs_compared(docs):
    sets = {i: _shingles(text, 4) for i, text in enumerate(_texts())}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicates(docs, width=4).collect()
    assert len(found) == docs.count()
    for row in found:
        if row.doc_id is None:
            assert (row.component_id, row.kept) == (None, True)
        else:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), group[row.doc_id])
            assert row.kept == (row.doc_id == row.component_id)


def test_large_buckets_give_the_same_links(docs, monkeypatch):
    expected = sorted(map(str, near_duplicates.near_duplicates(docs, width=4).collect()))
    monkeypatch.setattr(near_duplicates, "PAIRED_BUCKET", 0)
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 2)
    assert sorted(map(str, near_duplicates.near_duplicates(docs, width=4).collect())) == expected


def test_quality_measures_equal_a_plain_count(docs):
    for row in quality.judged(docs.select("doc_id", "text", F.col("text").alias("given"), "kept")).collect():
        text = row.given or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert row.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_failing_lines_go_and_documents_that_lose_most_are_rejected(spark):
    prose = " ".join(f"word{i}" for i in range(60)) + "."
    menu = " | ".join(f"item{i}" for i in range(70))
    rows = {1: f"{prose}\nHome | News | Contact\nAll rights reserved.", 2: f"{menu}\n{prose}", 3: prose}
    found = {r.doc_id: r for r in quality.judged(spark.createDataFrame(list(rows.items()), "doc_id long, text string")).collect()}
    assert (found[1].kept, found[1].text) == (True, prose)
    assert (found[2].kept, found[3].kept, found[3].text) == (False, True, prose)


def test_leaks_are_found_when_numbers_and_names_change(spark):
    item = "On Monday the farmer Alice sells 12 apples and 30 pears to Bob, then Alice packs 12 more apples into the old van."
    changed = item.replace("Alice", "Maria").replace("12", "45").replace("30", "8").replace("Bob", "Tim")
    broken = changed.replace("45 more", "99 more").replace("Maria packs", "Nora packs")
    noise = "Nothing of this kind was ever asked in any test that we know about, so it stays where it is."
    texts = {1: f"{noise} {item.upper()} {noise}", 2: f"{noise} {changed}", 3: noise, 4: None, 5: broken}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (None, item), (9, "Too short.")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.share for r in decontamination.leaks(docs, benchmark).collect()}
    assert set(found) == {(1, 7), (2, 7)}
    assert found[1, 7] == 1.0


def test_exact_windows_count_beside_a_changed_value(spark):
    item = "Today Alice walks from the old mill to the new bridge and back every single morning, then Alice rests."
    docs = spark.createDataFrame([(1, item.replace("then Alice", "then Maria"))], "doc_id long, text string")
    found = decontamination.leaks(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.matched) for r in found] == [(1, 7, 10)]


def test_short_questions_are_found_as_exact_copies(spark):
    texts = {1: "Quiz, part 3) what is the capital of France? Paris.", 2: "He asked what is the capital of France today.",
             3: "The largest planet is Jupiter.", 4: "What is the capital of Spain?", 5: "And what is the capital of France"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "What is the capital of France?"), (8, "The largest planet is"), (9, "")], "item_id long, text string")
    found = decontamination.leaks(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.share) for r in found) == [(1, 7, 1.0), (3, 8, 1.0), (5, 7, 1.0)]


@pytest.mark.parametrize("group", [None, "text"])
def test_shards_are_contiguous_balanced_and_without_gaps(docs, group):
    rows = docs.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16)
    placed = sharding.sharded(rows, 4, [F.col("doc_id")], group).collect()
    sizes = Counter()
    for shard in range(4):
        own = [r for r in placed if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        sizes[shard] = sum(r["size"] for r in own)
    assert len(placed) == docs.count()
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in placed)


def test_mix_meets_targets_and_orders_uses(docs):
    rows = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    found = mixing.mixed(rows, mixing.cycled_weights(rows)).collect()
    sources = {r.source: r for r in found}
    weight = dict(zip(sorted(sources, key=lambda s: (s is None, s)), itertools.cycle((5, 2, 1))))
    total, capped = sum(r.source_size for r in sources.values()), set()
    while True:
        rest = 1.5 * total - sum(2 * sources[s].source_size for s in capped)
        level = rest / sum(w for s, w in weight.items() if s not in capped)
        over = {s for s, w in weight.items() if s not in capped and w * level > 2 * sources[s].source_size}
        if not over:
            break
        capped |= over
    for name, row in sources.items():
        target = 2 * row.source_size if name in capped else weight[name] * level
        assert row.target == pytest.approx(target)
        taken = sum(r.taken for r in found if r.source == name)
        assert abs(taken - target) <= max(r["size"] for r in found)
    assert all(r.taken == r["size"] * len(r.positions) and all(0 < p <= 1 for p in r.positions) for r in found)


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs TOKENIZER_DIR")
def test_packed_ids_come_back_and_lines_share_all_tokens(spark, docs):
    path = f"{new_workspace(spark, 'test-packed')}/table"
    packing.write_packed(docs, TOKENIZER, 2, path)
    whole, start = Tokenizer.from_file(TOKENIZER), 0
    texts = {r.doc_id: r.text for r in docs.collect()}
    lines = Counter()
    for row in token_counts.section_tokens(docs.distinct(), TOKENIZER).collect():
        lines[row.doc_id] += row.n_tokens
    for row in packing.packed_documents(spark, path).orderBy("start").collect():
        ids = [*whole.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2]
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(packed))
        assert lines[row.doc_id] == len(ids) - 1
        start += len(ids)


class _Watched:
    """An encoded text that counts how many tokens are looked up and can't list them all."""

    def __init__(self, found):
        self.found, self.lookups = found, 0

    def __len__(self):
        return len(self.found)

    def token_to_chars(self, token):
        self.lookups += 1
        return self.found.token_to_chars(token)


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs TOKENIZER_DIR")
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])  # the second has tokens that reach over line breaks
def test_lines_get_the_tokens_that_stand_for_most_of_them(name):
    tokenizer, rng = Tokenizer.from_file(os.path.join(os.path.dirname(TOKENIZER), name)), random.Random(3)
    parts = ["\n", "\n\n", "\n\n\n\n", "\n    ", " ", "  ", "the", " house", " été", "e\u0301", "漢字", "🙂", "'s", "12", "...", "=" * 20]
    texts = ["", "\n", "\n\n\n", "a", *("".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(300)), "the house\n" + "the house " * 5000]
    for text in texts:
        ends = list(itertools.accumulate(len(line) + 1 for line in text.split("\n")))
        bounds = [0, *ends[:-1], len(text)]
        found = tokenizer.encode(text, add_special_tokens=False)
        expected = [0] * len(ends)
        for start, end in found.offsets:
            held = [min(end, b) - max(start, a) for a, b in itertools.pairwise(bounds)]
            expected[held.index(max(held))] += 1
        watched = _Watched(found)
        assert token_counts.tokens_per_section(watched, np.array(bounds)).tolist() == expected
    assert watched.lookups < 50 < len(found)


def test_files_inherit_the_licence_of_the_nearest_folder(spark):
    rows = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c/x.txt", "Plain text."), (3, "z.txt", None), (4, None, "Text."),
            (5, "a/b/LICENSE", "Licensed under the Apache License, Version 2.0."), (6, "a/y.txt", "Licensed under CC BY-NC 4.0.\nText."),
            (7, "a/q/w.txt", "My driving licence is in the car.")]
    found = {r.doc_id: (r.licence, r.inherited_from) for r in licences.licensed(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert found == {1: ("MIT", None), 2: ("Apache-2.0", "a/b"), 3: (None, None), 4: (None, None), 5: ("Apache-2.0", None),
                     6: ("CC-BY-NC-4.0", None), 7: ("MIT", "a")}


def test_a_licence_at_the_top_holds_for_all_folders(spark):
    rows = [(1, "LICENSE", "Released under the MIT License."), (2, "src/a/x.py", "Text."), (3, "y.py", "Text."), (4, None, "Text."),
            (5, "lib/LICENSE", "Licensed under the Apache License, Version 2.0."), (6, "lib/b/z.py", "Text.")]
    found = {r.doc_id: (r.licence, r.inherited_from) for r in licences.licensed(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert found == {1: ("MIT", None), 2: ("MIT", ""), 3: ("MIT", ""), 4: (None, None), 5: ("Apache-2.0", None), 6: ("Apache-2.0", "lib")}


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    sized = none.withColumn("size", F.lit(1).cast("long"))
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicates(none).isEmpty()
    assert quality.judged(none).isEmpty()
    assert decontamination.leaks(none, benchmark).isEmpty()
    assert sharding.sharded(sized, 4, [F.col("doc_id")]).isEmpty()
    assert mixing.mixed(sized, mixing.cycled_weights(none)).isEmpty()
    assert licences.licensed(none.withColumn("path", F.lit("a/b"))).isEmpty()


def test_questions_of_mostly_numbers_and_names_are_found_with_others(spark):
    questions = ["Compute 3 + 5 * 7 - 9 / 2 + 11 * 13 - 17 and give 4 digits.",
                 "Alice has 5 apples. Alice gives 2 to Bob each hour. Bob sells them for 3 dollars. How many dollars does Bob have after 2 hours?"]
    changed = ["Compute 4 + 6 * 8 - 1 / 3 + 12 * 14 - 19 and give 5 digits.",
               "Mona has 9 apples. Mona gives 4 to Karl each day. Karl sells them for 8 euros. How many euros does Karl have after 4 days?"]
    table = " ".join(str(n * 7 % 101) for n in range(200))
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    texts = spark.createDataFrame(list(enumerate([*changed, table, f"Results: {table} and give up.", "Mona has a dog. Karl has a cat."])), "doc_id long, text string")
    found = {(row.doc_id, row.item_id): row.share for row in decontamination.leaks(texts, items).collect()}
    assert set(found) == {(0, 0), (1, 1)} and min(found.values()) > 0.9


def test_equal_texts_share_a_shard_and_shards_are_balanced(spark):
    rng = random.Random(4)
    # One group exceeds a shard, some are large, most are small; one group is null.
    sizes = {0: 900, 1: 90, 2: 80, 3: 60, None: 40, **{g: rng.randint(1, 9) for g in range(4, 200)}}
    rows = [(i, group, rng.randint(17, 400)) for i, group in enumerate(g for g, n in sizes.items() for _ in range(n))]
    placed = sharding.sharded(spark.createDataFrame(rows, "doc_id long, text_hash long, size long"), 12, [F.col("doc_id")], group="text_hash").collect()
    assert sorted((r.doc_id, r.text_hash, r.size) for r in placed) == sorted(rows)
    target = sum(size for *_, size in rows) / 12
    group_bytes, homes, loads = Counter(), {}, Counter()
    for row in placed:
        group_bytes[row.text_hash] += row.size
        homes.setdefault(row.text_hash, set()).add(row.shard)
        loads[row.shard] += row.size
    assert all(len(shards) == 1 for group, shards in homes.items() if group_bytes[group] <= target)
    assert len(loads) == 12 and max(abs(load - target) for load in loads.values()) <= 0.06 * target
    slots = sorted((row.shard, row.slot) for row in placed)
    assert slots == [(shard, slot) for shard in range(12) for slot in range(sum(s == shard for s, _ in slots))]


def test_long_paragraphs_in_other_scripts_are_kept(spark):
    hindi = " ".join(f"शब्द{i}" for i in range(60)) + "।"
    rows = spark.createDataFrame([(1, hindi), (2, hindi[:-1])], "doc_id long, text string")
    assert {row.doc_id: row.kept for row in quality.judged(rows).collect()} == {1: True, 2: False}
