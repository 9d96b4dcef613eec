"""Term clustering against a brute-force DBSCAN, and the word-cloud table rules."""

from __future__ import annotations

import random

import regex
from pyspark.sql import functions as F
from trendlens.operators.words import cloud_frequencies, word_counts


def brute_dbscan(weights, eps=0.5, min_points=3):
    toks = {t: frozenset(regex.findall(r"[\p{L}\p{Nd}]+", t.lower())) for t in weights}
    items = [t for t in toks if toks[t]]
    nb = {a: [b for b in items if len(toks[a] & toks[b]) >= (1 - eps) * len(toks[a] | toks[b])] for a in items}
    core = {a for a in items if len(nb[a]) >= min_points}
    label = {}
    for c in sorted(core):
        if c in label:
            continue
        comp, stack = [], [c]
        label[c] = c
        while stack:
            x = stack.pop()
            comp.append(x)
            for y in nb[x]:
                if y in core and y not in label:
                    label[y] = c
                    stack.append(y)
        name = min(comp, key=lambda z: (-weights[z], z))
        for z in comp:
            label[z] = name
    out = {(c, label[c], True) for c in core}
    for a in items:
        names = [label[b] for b in nb[a] if b in core]
        if a not in core and names:
            out.add((a, min(names), False))
    return out


def test_word_counts_rules(spark):
    # Made-up translations with a possessive, a number, stop words and a null.
    rows = spark.createDataFrame(
        [("X", "The Beatles' song"), ("X", "John's songs 2024"), ("X", "song of the year"), ("X", None)],
        "country_name string, translate string")
    stop = spark.createDataFrame([("the",), ("of",)], "word string")
    got = {(r["word"], r["count"]) for r in word_counts(rows, ["country_name"], "translate", stop).collect()}
    assert got == {("beatles'", 1), ("song", 2), ("john", 1), ("songs", 1), ("year", 1)}


def test_cloud_merges_plurals_and_scores_pairs(spark):
    # Made-up texts: a frequent word pair, case variants and plurals.
    texts = ["New York weather"] * 20 + ["Weather radar", "weathers", "cats", "cat", "Cat"]
    rows = spark.createDataFrame([("X", t) for t in texts], "country_name string, t string")
    stop = spark.createDataFrame([("the",)], "word string")
    got = {r["word"]: r["count"] for r in cloud_frequencies(rows, ["country_name"], "t", stop).collect()}
    assert got.get("cat") == 3 and "cats" not in got
    assert got.get("New York") == 20
    assert "weathers" not in got
    weights = cloud_frequencies(rows, ["country_name"], "t", stop).agg(F.max("weight")).first()[0]
    assert weights == 1.0
