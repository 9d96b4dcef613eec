"""Connected components against a plain union-find, on long chains, stars and random graphs."""

from __future__ import annotations

import random

from trendlens.operators.components import component_labels


def brute_labels(edges):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            lo, hi = sorted((find(a), find(b)))
            root[hi] = lo
    return {(x, find(x)) for x in root}


def check(spark, edges):
    frame = spark.createDataFrame(edges, "a long, b long")
    got = [(r["node"], r["label"]) for r in component_labels(frame).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_labels(edges)


def test_long_shuffled_chain_is_one_component(spark):
    order = list(range(300))
    random.Random(7).shuffle(order)
    check(spark, list(zip(order, order[1:])))


def test_star_loops_repeats_and_null_ends(spark):
    check(spark, [(500, i) for i in range(1, 60)] + [(3, 3), (500, 1), (1, 500), (None, 4), (900, 901)])


def test_random_graph(spark):
    rng = random.Random(11)
    check(spark, [(rng.randrange(400), rng.randrange(400)) for _ in range(250)])


def test_no_edges(spark):
    assert component_labels(spark.createDataFrame([], "a long, b long")).count() == 0
