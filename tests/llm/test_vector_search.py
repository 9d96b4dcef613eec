"""Search results against all scores, on small made-up vectors with many ties."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendlens.llm import vector_search


def brute_best(vectors, queries, k):
    size = max(map(len, vectors.values()))
    full = {i: np.array([*v, *[0] * (size - len(v))], dtype=object) for i, v in vectors.items()}
    rows = set()
    for q in queries:
        order = sorted((-int(full[q] @ v), i) for i, v in full.items() if i != q)[:k]
        rows |= {(q, rank, i, -score) for rank, (score, i) in enumerate(order, 1)}
    return rows


@pytest.mark.parametrize("spread, block", [(3, 4096), (1000, 40), (2**24, 50), (0, 30)])
def test_matches_all_scores(spark, monkeypatch, spread, block):
    monkeypatch.setattr(vector_search, "BLOCK", block)
    monkeypatch.setattr(vector_search, "READ", 8)
    rng = np.random.default_rng(spread)
    vectors = {i * 3: rng.integers(-spread, spread + 1, 6).tolist() for i in range(150)}
    vectors |= {1000 + i: vectors[0] for i in range(40)} | {2000: [spread, spread], 2001: []}
    rows = [*((i, v, "x") for i, v in vectors.items()), (0, vectors[0], "x"), (5, None, "x"), (None, [1], "x"), (7, [None, 1], "x")]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>, score string")
    found = vector_search.nearest(frame, F.col("vec_id") % 5 == 0, k=7).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == brute_best(vectors, [i for i in vectors if i % 5 == 0], 7)


def test_fewer_rows_than_asked_for_and_none(spark):
    frame = spark.createDataFrame([(0, [1]), (1, [2])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in vector_search.nearest(frame, F.lit(True)).orderBy("query_id").collect()] == [(0, 1, 1, 2), (1, 1, 0, 2)]
    assert vector_search.nearest(frame.limit(1), F.lit(True)).count() == 0
    assert vector_search.nearest(frame.limit(0), F.lit(True)).count() == 0


def test_components_are_scaled_and_rounded_down(spark):
    rows = [(0, [0.5, -0.001]), (1, [float("nan")]), (2, [float("inf")]), (3, [None]), (4, None)]
    frame = spark.createDataFrame(rows, "i long, v array<float>").select("i", vector_search.whole_numbers(F.col("v")))
    assert dict(map(tuple, frame.collect())) == {0: [32, -1], 1: None, 2: None, 3: None, 4: None}
