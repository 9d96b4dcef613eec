"""Benchmark passages against a brute-force search over words made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from trendlens.llm import decontamination
from trendlens.llm.word_hashes import shingle_hashes, word_hashes

WORDS = [f"wörd{i}" if i % 3 else f"w{i}" for i in range(400)]


def shingles(text, size=5):
    words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", text.lower())
    return [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]


def brute_similarity(text, item):
    size = min(5, len(shingles(item, 1)))
    if size < 2:
        return 0
    runs, own = shingles(text, size), Counter(shingles(item, size))
    width = min(len(runs), own.total())
    best = 0
    for start in range(len(runs) - width + 1) if width else ():
        window = Counter(runs[start:start + width])
        best = max(best, (window & own).total() / (window | own).total())
    return best


def made_up_cases():
    rng = random.Random(2)
    items = [" ".join(rng.choices(WORDS, k=k)) for k in (14, 18, 30, 45, 60, 60, 5, 3)]
    items += ["again and " * 12, items[2]]
    docs = []
    for item in items * 4:
        words = item.split()
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        if rng.random() < 0.3:
            del words[rng.randrange(len(words))]
        around = [rng.choices(WORDS, k=rng.choice([0, 3, 200])) for _ in range(2)]
        docs.append(" ".join([*around[0], *words, *around[1]]))
    docs += [items[4].upper(), items[0].replace(" ", ", "), " ".join(items), "again and " * 900, "", "one two"]
    return items, docs


def test_matches_brute_force(spark):
    items, docs = made_up_cases()
    benchmark = spark.createDataFrame([*enumerate(items), (50, None), (51, "")], "item_id long, text string")
    frame = spark.createDataFrame([*((i, t, 1) for i, t in enumerate(docs)), (900, None, 1), (None, items[3], 1)],
                                  "doc_id long, text string, item long")
    want = {(d, i): s for d, doc in enumerate(docs) for i, item in enumerate(items)
            if (s := brute_similarity(doc, item)) >= 0.8}
    rows = decontamination.benchmark_passages(frame, benchmark).collect()
    got = {(r["doc_id"], r["item_id"]): r["similarity"] for r in rows if r["doc_id"] is not None}
    assert got.keys() == want.keys() and len(want) > 30
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
    assert {r["item_id"] for r in rows if r["doc_id"] is None} == {3}
    clean = decontamination.without_benchmark_passages(frame, benchmark)
    assert clean.columns == frame.columns
    assert {r["doc_id"] for r in clean.collect()} == {*range(len(docs)), 900} - {d for d, _ in want}


def test_short_items_and_scripts_without_spaces(spark):
    items = ["What is 7*8?", "Name the largest planet.", "地球の衛星は何ですか", "水的沸点是多少", "Paris", "one two"]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    docs = [f"Before this. {item} After that." for item in items] + ["前の文。" + items[2] + "？次の文", "name the planet, largest", "两个字"]
    frame = spark.createDataFrame([*enumerate(docs)], "doc_id long, text string")
    found = decontamination.benchmark_passages(frame, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 0), (1, 1), (2, 2), (3, 3), (5, 5), (6, 2)}
    clean = decontamination.without_benchmark_passages(frame, benchmark).collect()
    assert {r["doc_id"] for r in clean} == {4, 7, 8}


def test_blocks_of_the_benchmark_and_empty_tables(spark, monkeypatch):
    items, docs = made_up_cases()
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    frame = spark.createDataFrame([*enumerate(docs)], "doc_id long, text string")
    whole = {tuple(r) for r in decontamination.benchmark_passages(frame, benchmark).collect()}
    monkeypatch.setattr(decontamination, "ITEMS_PER_BLOCK", 4)
    assert {tuple(r) for r in decontamination.benchmark_passages(frame, benchmark).collect()} == whole
    assert decontamination.benchmark_passages(frame, benchmark.limit(0)).count() == 0
    assert decontamination.benchmark_passages(frame.limit(0), benchmark).count() == 0


def test_index_returns_every_item_within_the_radius():
    rng = random.Random(9)
    items = [(i, " ".join(rng.choices(WORDS, k=20))) for i in range(300)]
    index = decontamination.BenchmarkIndex(items, 0.8)
    queries = np.random.default_rng(1).integers(0, 1 << 63, 200).astype(np.uint64)
    apart = np.bitwise_count(queries[:, None] ^ index.codes[None])
    found = set(zip(*(x.tolist() for x in index.candidates(0, queries))))
    assert found == set(zip(*(x.tolist() for x in np.nonzero(apart <= decontamination.RADIUS))))


def test_similar_texts_lie_well_within_the_radius():
    rng = np.random.default_rng(4)
    for width in (10, 19, 37, 90):
        common = int(np.ceil(1.6 * width / 1.8))
        a = rng.integers(0, 1 << 63, (20_000, width)).astype(np.uint64) * np.uint64(2654435761 * 2 + 1)
        b = a.copy()
        b[:, common:] = rng.integers(0, 1 << 63, (20_000, width - common)).astype(np.uint64) * np.uint64(77777777777)
        apart = np.bitwise_count(decontamination.fingerprints(a) ^ decontamination.fingerprints(b))
        assert apart.max() <= decontamination.RADIUS


def test_word_hashes_do_not_depend_on_pieces_or_separators(monkeypatch):
    text = "Über  den, Wörtern\n9 lagen; über den WöRTERN ".encode() * 50
    whole = word_hashes(text)
    assert len(whole) == 400 and len(np.unique(whole)) == 6
    monkeypatch.setattr("trendlens.llm.word_hashes.PIECE", 16)
    assert np.array_equal(word_hashes(text), whole)
    assert len(shingle_hashes(whole, 5)) == 396 and len(shingle_hashes(whole[:4], 5)) == 0
