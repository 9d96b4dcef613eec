"""Jobs that write and re-read tables: cleaning output, CSV and GeoJSON round trips, refresh state."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, functions as F

from trendlens.operators import cleaning, matching, quality, refresh
from trendlens.plans import common
from trendlens.runtime import run_folder, short_reads
from trendlens.sources import csv_files, geojson
from trendlens.sources.sinks import replace_table
from trendlens.schemas import TREND_COLUMNS


def clean_trends(spark: SparkSession, folder: str, target: str | None = None,
                 squash_before_lookup: bool = False) -> DataFrame:
    """Batch cleaning: write the cleaned rows (replacing earlier output) and their reports.

    Region names are cleaned once per distinct name and joined to the rows.
    Reports written beside the rows: nulls per column, date validity,
    country-code mismatches and poor boundary matches per country. They
    read the written rows, so cleaning runs once.
    """
    target = target or run_folder(spark, "clean")
    trends, aliases = common.trends(spark, folder), common.aliases(spark, folder)
    lookup = cleaning.region_name_lookup(trends, aliases, posixpath.join(target, "region_names"), squash_before_lookup)
    cleaned_rows = cleaning.clean_trends(trends, aliases, squash_before_lookup, name_lookup=lookup)
    with short_reads(spark):
        rows = replace_table(cleaned_rows, posixpath.join(target, "cleaned"))
    countries = common.countries(spark, folder)
    replace_table(quality.null_profile(rows), posixpath.join(target, "null_counts"))
    replace_table(quality.date_validity(rows), posixpath.join(target, "date_validity"))
    replace_table(quality.country_code_mismatches(rows, countries),
                  posixpath.join(target, "country_code_mismatches"))
    names = matching.boundary_names(common.boundaries(spark, folder))
    best = matching.best_boundary_match(rows.select("country_name", "region_name_final"), names, countries)
    replace_table(matching.poor_match_counts(matching.poor_region_matches(best)),
                  posixpath.join(target, "poor_match_counts"))
    return rows


def csv_round_trip(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write all trend rows as headed CSV and read them back with the null tokens."""
    path = posixpath.join(target or run_folder(spark, "csv"), "trend_rows_csv")
    csv_files.write_csv(common.trends(spark, folder), path)
    return csv_files.read_trends_csv(spark, path).select(*TREND_COLUMNS)


def geojson_boundary_scan(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write each country's features as a GeoJSON file and read every file back with a declared schema."""
    path = posixpath.join(target or run_folder(spark, "geojson"), "boundaries")
    geojson.write_feature_collections(common.boundaries(spark, folder), path)
    feats = geojson.read_feature_collections(spark, path)
    return feats.select(
        matching.iso3_of_file().alias("iso3"), "position",
        F.col("properties.GID_1").alias("gid_1"), F.col("properties.NAME_1").alias("name_1"),
        F.col("geometry.type").alias("geometry_type"), geojson.vertex_count().alias("n_vertices"))


def late_refresh_rows(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Route rows delivered more than six weeks after their week into a late table; return it."""
    target = target or run_folder(spark, "late")
    rows = refresh.with_parsed_dates(common.trends(spark, folder))
    late_path, on_time_path = posixpath.join(target, "late"), posixpath.join(target, "on_time")
    refresh.route_late_rows(rows, late_path, on_time_path, mode="overwrite")
    return spark.read.parquet(late_path).select(*refresh.LATE_COLUMNS)


def latest_refresh_upsert(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge all refreshes into a current-state table keeping each region-week's newest refresh."""
    target = target or run_folder(spark, "latest")
    rows = refresh.with_parsed_dates(common.trends(spark, folder))
    return refresh.merge_latest(spark, posixpath.join(target, "state"), rows, target)


# DuckDB SQL stating each job's result over the raw tables; tests compare.
CLEAN_TRENDS_SQL = "WITH " + common.CLEANED_ROWS_CTE + "\nSELECT * FROM cleaned"

_PARSED = "WITH " + common.CLEANED_ROWS_CTE + "\n"

LATE_REFRESH_ROWS_SQL = _PARSED + """
SELECT country_code, region_name, week, refresh_date, rank, term,
       CAST(date_diff('day', week, refresh_date) AS INTEGER) AS days_after_week
FROM cleaned_base
WHERE week IS NOT NULL AND refresh_date IS NOT NULL AND date_diff('day', week, refresh_date) > 42
"""

LATEST_REFRESH_UPSERT_SQL = _PARSED + """
, f AS (
    SELECT country_code, region_name, week, refresh_date, rank, term, translate, score,
           max(refresh_date) OVER (PARTITION BY country_code, region_name, week) AS newest
    FROM cleaned_base
    WHERE country_code IS NOT NULL AND region_name IS NOT NULL AND week IS NOT NULL
      AND refresh_date IS NOT NULL
)
SELECT DISTINCT country_code, region_name, week, refresh_date, rank, term, translate, score
FROM f WHERE refresh_date = newest
"""

_TOKENS = ", ".join("'" + t + "'" for t in csv_files.NULL_TOKENS)

CSV_ROUND_TRIP_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {c} = '' OR {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}"
    for c in TREND_COLUMNS[:8]) + ", rank, score FROM trend_rows"

GEOJSON_BOUNDARY_SCAN_SQL = """
WITH f AS (SELECT DISTINCT ON (feature_pos) * FROM boundary_features)
SELECT regexp_extract(file_name, '^gadm41_(.*)_1\\.json$', 1) AS iso3,
       CAST(row_number() OVER (PARTITION BY file_name ORDER BY feature_pos) AS INTEGER) AS position,
       properties.GID_1 AS gid_1, properties.NAME_1 AS name_1, geometry.type AS geometry_type,
       CAST(coalesce(len(flatten(flatten(geometry.coordinates))), 0) AS BIGINT) AS n_vertices
FROM f
"""
