"""SimHash groups against brute force over small texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from trendlens.llm import near_duplicates
from trendlens.llm.gray_index import GrayIndex, gray_rank, spanning_links

SCHEMA = "doc_id long, text string, fingerprint int, code string"


def brute_fingerprint(text, size=3):
    import re
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    runs = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_groups(codes, radius=2):
    label = {i: i for i in codes}
    changed = True
    while changed:
        changed = False
        for a in codes:
            for b in codes:
                if (codes[a] ^ codes[b]).bit_count() <= radius and label[a] < label[b]:
                    label[b], changed = label[a], True
    return label


def made_up_texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    base = [rng.choices(words, k=rng.choice([5, 60, 400])) for _ in range(25)]
    texts = [" ".join(t) for t in base]
    for t in base[:15]:
        copy = list(t)
        copy[rng.randrange(len(copy))] = "other"
        texts += [" ".join(t).upper(), "\t\n ".join(copy)]
    return texts + [None, "", " \n ", "Ein", "ein", "zwei Wörter", "  ", "Ünï\x1fcode ÉA b c", texts[0], texts[0]]


def test_groups_match_brute_force(spark):
    texts = made_up_texts()
    frame = spark.createDataFrame([(10 * i, t, 0, "x") for i, t in enumerate(texts)], SCHEMA)
    rows = near_duplicates.near_duplicate_groups(frame).collect()
    codes = {10 * i: brute_fingerprint(t) for i, t in enumerate(texts)}
    assert len(rows) == len(texts)
    assert {r["doc_id"]: r["fingerprint"] for r in rows} == {i: f"{c:016x}" for i, c in codes.items()}
    assert {r["doc_id"]: r["component_id"] for r in rows} == brute_groups(codes)
    kept = near_duplicates.first_of_each_group(frame)
    assert kept.columns == frame.columns
    assert {r["doc_id"] for r in kept.collect()} == set(brute_groups(codes).values())


def test_links_run_through_documents_without_an_id(spark, monkeypatch):
    # Fingerprints of one letter each: the second lies two bits from both others, which lie four apart.
    codes = {"a": 0b0011, "b": 0b0000, "c": 0b1100}
    monkeypatch.setattr(near_duplicates, "with_fingerprints", lambda docs, *_: docs.selectExpr("doc_id id", "fingerprint code"))
    frame = spark.createDataFrame([(1, codes["a"]), (None, codes["b"]), (2, codes["c"])], "doc_id long, fingerprint long")
    rows = near_duplicates.near_duplicate_groups(frame).collect()
    assert {(r["doc_id"], r["component_id"]) for r in rows} == {(1, 1), (None, 1), (2, 1)}


def test_null_ids_and_empty_table(spark):
    frame = spark.createDataFrame([(None, "a b c d", 0, ""), (5, "a b c d", 0, ""), (None, "lone text", 0, "")], SCHEMA)
    rows = {(r["doc_id"], r["component_id"]) for r in near_duplicates.near_duplicate_groups(frame).collect()}
    assert rows == {(None, 5), (5, 5), (None, None)}
    kept = near_duplicates.first_of_each_group(frame).select("doc_id", "text").collect()
    assert {tuple(r) for r in kept} == {(5, "a b c d"), (None, "lone text")} and len(kept) == 2
    assert near_duplicates.near_duplicate_groups(frame.limit(0)).count() == 0


@pytest.mark.parametrize("chunk", [7, 1 << 15])
def test_links_connect_every_close_pair(spark, monkeypatch, chunk):
    monkeypatch.setattr(near_duplicates, "CHUNK", chunk)
    rng = random.Random(5)
    codes = {rng.getrandbits(64) for _ in range(150)}
    for c in list(codes)[:60]:
        for _ in range(4):
            codes.add(c ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    codes = dict(enumerate(codes))
    frame = spark.createDataFrame([(i, int(np.uint64(c).astype(np.int64))) for i, c in codes.items()],
                                  "id long, code long")
    label = brute_groups(codes)
    links = near_duplicates.fingerprint_links(frame).collect()
    assert all(label[r["a"]] == label[r["b"]] for r in links)
    from trendlens.operators.components import component_labels
    found = {r["node"]: r["label"] for r in component_labels(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {i: found.get(i, i) for i in codes} == label


def test_index_finds_exactly_the_codes_within_the_radius():
    rng = np.random.default_rng(1)
    codes = rng.integers(0, 1 << 12, 500).astype(np.uint64) << np.uint64(52)
    codes = codes[np.argsort(gray_rank(codes))]
    for radius in (0, 2, 5):
        apart = np.bitwise_count(codes[:, None] ^ codes[None])
        query, leaf = GrayIndex(codes, fanout=4).within(codes, radius)
        assert set(zip(query.tolist(), leaf.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(apart <= radius))))


def test_spanning_links_keep_groups_with_one_link_a_node():
    a, b = spanning_links(np.array([5, 4, 3, 9, 9]), np.array([4, 3, 2, 8, 9]))
    assert dict(zip(a.tolist(), b.tolist())) == {3: 2, 4: 2, 5: 2, 9: 8}
