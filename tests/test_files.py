"""CSV and GeoJSON round trips on rows built here, including awkward text."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import as_multiset, scale_folder
from trendlens.operators.cleaning import clean_trends, region_mapping
from trendlens.schemas import TREND_ROWS
from trendlens.sources import csv_files, geojson
from trendlens.plans import common


def test_csv_round_trip_keeps_text_and_maps_tokens(spark, tmp_folder):
    # Made-up rows with commas, quotes, line breaks, edge spaces and null tokens.
    rows = [("Belgium", "BE", "Flanders, North", "BE-VLG", 'say "hi"', "line\nbreak", "2025-03-16", "2025-03-30", 1, 1.5),
            ("Namibia", "NA", "  Khomas ", None, "x", "None", "", "2025-03-30", 2, None),
            ("Chile", "CL", "Región", "CL-RM", "é", "n/a", "2025-3-6", "3/30/25", None, 0.1)]
    df = spark.createDataFrame(rows, TREND_ROWS)
    path = os.path.join(tmp_folder, "csv")
    csv_files.write_csv(df, path)
    back = csv_files.read_trends_csv(spark, path)
    expected = [("Belgium", "BE", "Flanders, North", "BE-VLG", 'say "hi"', "line\nbreak", "2025-03-16", "2025-03-30", 1, 1.5),
                ("Namibia", None, "  Khomas ", None, "x", None, None, "2025-03-30", 2, None),
                ("Chile", "CL", "Región", "CL-RM", "é", None, "2025-3-6", "3/30/25", None, 0.1)]
    assert as_multiset(back.collect()) == as_multiset(expected)


def test_cleaned_csv_turns_na_region_into_null(spark, tmp_folder):
    aliases = spark.createDataFrame([("England", "NA")], "alias string, target string")
    rows = spark.createDataFrame(
        [("United Kingdom", "GB", "England", "GB-ENG", "t", "tea", "2025-03-16", "2025-03-30", 1, 3.0)], TREND_ROWS)
    cleaned = clean_trends(rows, aliases)
    path = os.path.join(tmp_folder, "cleaned")
    csv_files.write_csv(cleaned, path)
    back = csv_files.read_cleaned_csv(spark, path)
    assert back.first().region_name_final is None
    assert region_mapping(cleaned, na_as_null=True).first().region_name_final is None


def test_geojson_round_trip_equals_table(spark, tmp_folder):
    feats = common.boundaries(spark, scale_folder())
    path = os.path.join(tmp_folder, "geo")
    geojson.write_feature_collections(feats, path)
    back = geojson.read_feature_collections(spark, path).select(
        "file_name", "position", "properties", F.col("geometry.coordinates").alias("c"))
    from pyspark.sql import Window
    w = Window.partitionBy("file_name").orderBy("feature_pos")
    expected = feats.select("file_name", F.row_number().over(w).alias("position"), "properties",
                            F.col("geometry.coordinates").alias("c"))
    assert as_multiset(back.collect()) == as_multiset(expected.collect())
    first_file = sorted(d for d in os.listdir(path) if d.startswith("file_name="))[0]
    inner = [f for f in os.listdir(os.path.join(path, first_file)) if not f.startswith((".", "_"))]
    assert len(inner) == 1
    assert len(open(os.path.join(path, first_file, inner[0]), encoding="utf-8").read().splitlines()) > 5


def test_large_csv_tables_are_written_as_several_files(spark, tmp_folder, monkeypatch):
    # Made-up rows; one task writes them, and a file whose fields may hold line breaks is read by one task.
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 10)
    csv_files.write_csv(spark.range(35).coalesce(1), f"{tmp_folder}/rows")
    files = spark.read.options(header=True, multiLine=True).csv(f"{tmp_folder}/rows")
    assert files.count() == 35 and len(files.inputFiles()) == 4
