"""What keeps tasks short and tables unmoved when the data grows."""

from __future__ import annotations

import difflib
import glob
import os
import shutil
from itertools import permutations

import pandas as pd
from pyspark.sql import functions as F
from trendlens.functions.dates import strict_date
from trendlens.functions.similarity import best_matches, ratio
from trendlens.operators import star
from trendlens.operators.positions import with_positions
from trendlens.sources import csv_files


def test_names_with_the_same_letters_are_rarely_compared(monkeypatch):
    compared = []

    class Counted(difflib.SequenceMatcher):
        def ratio(self):
            compared.append(self.b)
            return super().ratio()

    name, long_name = "abcdef", "fedcba" * 15
    choices = ["".join(p) for p in permutations(name)][1:]
    expected = [min((-ratio(n, c), c) for c in choices) for n in (name, long_name, "", "xyz")]
    monkeypatch.setattr(difflib, "SequenceMatcher", Counted)
    found = pd.concat(best_matches(iter([pd.DataFrame({
        "country_name": ["Belgium"], "names": [[name]], "choices": [choices]})])))
    assert len(compared) < 100
    others = pd.concat(best_matches(iter([pd.DataFrame({
        "country_name": ["Belgium"], "names": [[long_name, "", "xyz"]], "choices": [choices]})])))
    got = pd.concat([found, others])
    assert [(-s, c) for s, c in zip(got["score"], got["choice"])] == expected


def test_only_rows_without_a_parent_are_shuffled(spark):
    rows = spark.createDataFrame(
        [("a", 1.0), ("a", 1.0), ("a", 2.0), ("b", 1.0), (None, 1.0), ("c", 3.0)], "term string, score double").distinct()
    found = star.foreign_key_violations(rows, "trends", ["term"], spark.createDataFrame([("b",)], "term string"), ["term"])
    assert {(*r.key, r.rows) for r in found.collect()} == {("a", 2), ("c", 1)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftSemi") > plan.rindex("Aggregate [")


def test_positions_are_joined_without_moving_the_rows(spark):
    placed = with_positions(spark.range(1000).repartition(7), [], [F.desc("id")])
    assert "SortMergeJoin" not in placed._jdf.queryExecution().executedPlan().toString()
    assert placed.where(F.col("position") != 1000 - F.col("id")).isEmpty()


def test_csv_files_are_compressed(spark, tmp_folder):
    csv_files.write_csv(spark.range(50_000).selectExpr("id", "'weather tomorrow' term"), f"{tmp_folder}/rows")
    assert sum(map(os.path.getsize, glob.glob(f"{tmp_folder}/rows/part-*"))) < 50_000 * 10
    assert spark.read.csv(f"{tmp_folder}/rows", header=True).distinct().count() == 50_000


def test_dates_are_read_without_a_pattern(spark):
    texts = [f"{year}-{month}-{day}{end}" for year in ("0000", "0001", "1582", "1900", "2024", "9999") for month in ("0", "2", "02", "10", "13")
             for day in ("0", "1", "05", "29", "31", "32") for end in ("", "\n", " ", "T")]
    dates = spark.createDataFrame([(t,) for t in texts], "text string").select("text", strict_date("text").alias("date"))
    by_pattern = F.when(~F.col("text").startswith("0000"), F.try_to_date("text", "yyyy-M-d"))
    assert dates.where(~F.col("date").eqNullSafe(by_pattern)).isEmpty()
    assert dates.where("date IS NOT NULL").count() == 42
    assert "yyyy" not in dates._jdf.queryExecution().optimizedPlan().toString()
