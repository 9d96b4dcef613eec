"""The tree of shared beginnings against a plain version, over chats made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from trendlens.llm import prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string, path string, shard string"


def brute(chats):
    members = defaultdict(list)
    for conv, turns in chats.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out = {}
    for node in sorted(members, key=len, reverse=True):
        below = [out[c] for c in children[node]]
        ends = sorted(c for c in members[node] if len(chats[c]) == len(node))
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        out[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
                     sum(b[5] for b in below) or 1, saved + sum(b[6] for b in below),
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
    return sorted(out.values(), key=str)


def test_double_array_follows_exactly_the_sequences_it_holds():
    rng = random.Random(2)
    kept = sorted({tuple(rng.choices(range(12), k=rng.randrange(6))) for _ in range(400)})
    sizes = np.array([*map(len, kept)])
    tree = prefix_tree.DoubleArray(np.array([t for path in kept for t in path]), sizes)
    known = {path[:d] for path in kept for d in range(len(path) + 1)}
    seen = {}
    for path in known | {(*p, t) for p in known for t in range(12)}:
        state = 0
        for turn in path:
            state = int(tree.follow(np.array([state]), np.array([turn]))[0]) if state >= 0 else -1
        assert (state >= 0) == (path in known)
        if state >= 0:
            assert seen.setdefault(state, path) == path


@pytest.mark.parametrize("shards", [1, 7, 64])
def test_matches_a_plain_version(spark, monkeypatch, shards):
    monkeypatch.setattr(prefix_tree, "LEAST_SHARDS", shards)
    monkeypatch.setattr(prefix_tree, "ID_BITS", 2)
    rng = random.Random(shards)
    rows, ids = [], []
    for conv in range(-5, 300):
        if rng.random() < 0.3:
            turns = [("user", "Hello"), ("assistant", "Grüß dich \U0001F600")]  # many have the same chat
        else:
            turns = [(rng.choice(["user", "assistant", None]), rng.choice(["a", "bb", "", None, "Hello"])) for _ in range(rng.randrange(7))]
        ids.append((conv,))
        places = sorted(rng.sample(range(50), len(turns)))
        rows += [(conv, place if k or rng.random() < 0.8 else None, role, text, "x", "y") for k, (place, (role, text)) in enumerate(zip(places, turns))]
    chats = {conv: [] for conv, in ids}
    for conv, _, role, text, *_ in rows:
        chats[conv].append((role or "", text or ""))
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x", "y")], SCHEMA)
    found = prefix_tree.shared_beginnings(turns, spark.createDataFrame(ids, "conv_id long")).collect()
    assert sorted(map(tuple, found), key=str) == brute(chats)


def test_repeated_rows_long_chats_and_empty_tables(spark):
    rows = [(1, 0, "user", "hi"), (1, 0, "user", "hi"), (2, 0, "user", "hi")] + [(3, k, "user", "word " * 20_000 if k == 7 else "hi") for k in range(2000)]
    chats = defaultdict(list)
    for conv, _, role, text in rows:
        chats[conv].append((role, text))
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert sorted(map(tuple, prefix_tree.shared_beginnings(turns).collect()), key=str) == brute(chats)
    assert prefix_tree.shared_beginnings(turns.limit(0)).collect() == []
