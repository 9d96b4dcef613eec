"""Star load (validate before write, stable ids) and the distributed position operator."""

from __future__ import annotations

import os

from pyspark.sql import Window, functions as F
from trendlens.operators import star
from trendlens.operators.positions import with_positions
from trendlens.sources.sinks import read_published


def test_valid_star_is_published_and_rerun_is_identical(spark, tmp_folder):
    # Made-up wide rows whose keys all hold.
    wide = spark.createDataFrame(
        [("BE", "Belgium", "Flanders", "Flanders", "Flanders", "weer", "weather", "weather", "2025-03-16", 90.0, "2025-03-30", 1),
         ("BE", "Belgium", "Flanders", "Flanders", "Flanders", "weer", "weather", "weather", "2025-03-16", 90.0, "2025-03-30", 1),
         ("BE", "Belgium", "Wallonia", "Wallonia", "Wallonie", "foot", "football", "football", "2025-03-23", None, "2025-03-30", 2)],
        "country_code string, country_name string, region_name string, region_name_cleaned string, "
        "region_name_final string, term string, translate string, final_term string, week string, "
        "score double, refresh_date string, rank int")
    tables = star.build_star(wide)
    assert star.key_violations(tables).count() == 0
    from trendlens.sources.sinks import publish_tables
    target = os.path.join(tmp_folder, "star")
    publish_tables(spark, tables, target, {"trends": ["week"]})
    first = sorted(map(tuple, read_published(spark, target, "trends").select("trend_id").collect()))
    publish_tables(spark, star.build_star(wide), target, {"trends": ["week"]})
    second = sorted(map(tuple, read_published(spark, target, "trends").select("trend_id").collect()))
    assert first == second and len(first) == 2
    counts = {r.table_name: (r.rows, r.distinct_ids) for r in star.dimension_counts(tables).collect()}
    assert counts == {"countries": (1, 1), "regions": (2, 2), "terms": (2, 2), "trends": (2, 2)}


def test_positions_match_a_window(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 7).cast("string").alias("g"),
        (F.col("id") * 7919 % 1000).alias("v"), F.col("id"))
    df = df.repartition(13)
    order = [F.desc("v"), F.asc("id")]
    got = with_positions(df, ["g"], order).select("g", "id", "position")
    w = Window.partitionBy("g").orderBy(*order)
    expected = df.select("g", "id", F.row_number().over(w).alias("position"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
