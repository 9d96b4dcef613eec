"""The line model against enumeration of all labellings, and held-out accuracy of document scores."""

from __future__ import annotations

import os
from itertools import product

import numpy as np
import pytest

from trendlens.llm import quality


def scale_folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_marginals_match_all_labellings():
    rng = np.random.default_rng(0)
    texts = [b"one line", b"", b"A\nbb bb\n\nCC!! ## 12\nend.", b"x\ny"]
    lines = quality.read_lines(texts)
    model = quality.LineField(rng.normal(size=lines.features.shape[1]), rng.normal(size=(2, 2)))
    found, moves = model.marginals(lines, np.array([1.0, 2, 3, 4]))
    want, want_moves, start = np.zeros_like(found), np.zeros((2, 2)), 0
    for count, weight in zip(lines.count, (1, 2, 3, 4)):
        scores = lines.features[start:start + count] @ model.weights
        total, some, steps = 0, np.zeros((count, 2)), np.zeros((2, 2))
        for labels in product((0, 1), repeat=int(count)):
            chance = np.exp(scores @ labels + sum(model.moves[a, b] for a, b in zip(labels, labels[1:])))
            total += chance
            some[range(count), labels] += chance
            for a, b in zip(labels, labels[1:]):
                steps[a, b] += chance
        want[start:start + count], start = some / total, start + count
        want_moves += weight * steps / total
    assert np.allclose(found, want) and np.allclose(moves, want_moves)


def test_features_are_those_of_the_lines_and_neighbours():
    alone = quality.read_lines([b"Aa 1\nb b b"])
    among = quality.read_lines([b"before", b"Aa 1\nb b b", b"", b"after"])
    assert np.array_equal(among.features[1:3], alone.features) and among.count.tolist() == [1, 2, 1, 1]


@pytest.fixture(scope="module")
def scored(spark):
    folder = scale_folder("sf0.01")
    labels = spark.read.parquet(folder + "/labels.parquet")
    return quality.document_quality(spark, folder).join(labels, "doc_id", "left").collect()


def test_held_out_accuracy(spark, scored):
    assert len(scored) == spark.read.parquet(scale_folder("sf0.01") + "/documents.parquet").count()
    tested = [r for r in scored if r["held_out"] and r["quality"] is not None]
    assert len(tested) > 50
    assert np.mean([r["predicted"] == r["quality"] for r in tested]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in scored)


def test_nulls_clashing_columns_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, "Fine words here.", 3.5), (2, None, 1.0), (None, "", 2.0)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1), (2, None), (7, 0)], "doc_id long, quality int")
    assert quality.good_documents(docs, labels.limit(0)).count() == 3
    assert quality.good_documents(docs, labels).columns == docs.columns
    assert quality.good_documents(docs.limit(0), labels).count() == 0
