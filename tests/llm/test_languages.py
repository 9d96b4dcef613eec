"""The network's gradient against differences, and its accuracy on held-out documents."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendlens.llm import languages


def test_gradient_matches_differences():
    rng = np.random.default_rng(2)
    network = languages.ByteNetwork(["a", "b", "c"])
    network.layers = [x.astype(np.float64) for x in network.layers]
    windows, labels = rng.integers(60, 70, (6, languages.WINDOW)).astype(np.uint8), rng.integers(0, 3, 6)
    slopes, step = network.slopes(windows, labels), 1e-5
    for layer, slope in zip(network.layers, slopes):
        for place in map(tuple, np.argwhere(slope)[::max(1, np.count_nonzero(slope) // 12)]):
            kept, chance = layer[place], []
            for moved in (step, -step):
                layer[place] = kept + moved
                chance.append(network.log_chances(windows)[np.arange(6), labels].mean())
            layer[place] = kept
            assert (chance[0] - chance[1]) / (2 * step) == pytest.approx(slope[place], rel=1e-3, abs=1e-7)


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(folder + "/documents.parquet")
    rows = languages.document_languages(spark, folder).join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    tested = [r for r in rows if r["held_out"] and r["lang"]]
    assert len(tested) > 100 and np.mean([r["lang"] == r["lang_pred"] for r in tested]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_texts_without_letters_and_unknown_languages(spark):
    texts = ["ein Satz", None, "", "12 !?", "é", "x" * 3000]
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], "doc_id long, text string, lang string, score string")
    network = languages.learn(["der die das und".encode() * 9, b"the of and is " * 9], ["de", "en"])
    found = docs.select("doc_id", languages.language(F.col("text"), network).alias("found")).collect()
    assert {r["doc_id"]: r["found"]["lang"] == "und" for r in found} == {0: False, 1: True, 2: True, 3: True, 4: False, 5: False}
    nothing = languages.learn_languages(docs)
    assert {r[0] for r in docs.select(languages.language(F.col("text"), nothing)["lang"]).collect()} == {"und"}
    assert docs.limit(0).select(languages.language(F.col("text"), network)).count() == 0
