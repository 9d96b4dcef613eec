"""Streaming jobs over a folder's trend_rows table, each with its own sink and checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlens.plans import common
from trendlens.runtime import run_folder
from trendlens.sources.tables import table_path
from trendlens.streaming import jobs

PART_FILES = "*.parquet"


def _source(folder: str) -> str:
    """The table as a pattern that only it matches: with one, a stream reads a single file as well as a folder of parts."""
    return table_path(folder, "trend_rows").removesuffix("t") + "[t]"


def _paths(spark: SparkSession, name: str, target: str | None) -> dict[str, str]:
    return jobs.stream_paths(target or run_folder(spark, name))


def stream_clean_trends(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    p = _paths(spark, "stream-clean", target)
    return jobs.clean_stream(spark, _source(folder), PART_FILES, common.aliases(spark, folder),
                             p["sink"], p["checkpoint"])


def stream_dedup_trend_rows(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    p = _paths(spark, "stream-dedup", target)
    return jobs.dedup_stream(spark, _source(folder), PART_FILES, p["sink"], p["checkpoint"])


def stream_latest_refresh(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    p = _paths(spark, "stream-latest", target)
    return jobs.latest_refresh_stream(spark, _source(folder), PART_FILES, p["sink"], p["checkpoint"], p["staging"])


def stream_quality_counts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    p = _paths(spark, "stream-quality", target)
    return jobs.quality_counts_stream(spark, _source(folder), PART_FILES, p["sink"], p["checkpoint"])


def stream_rank1_term_counts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    p = _paths(spark, "stream-rank1", target)
    return jobs.rank1_counts_stream(spark, _source(folder), PART_FILES, common.aliases(spark, folder),
                                    common.term_groups(spark, folder), p["sink"], p["checkpoint"])


def stream_top_rank1_terms(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    p = _paths(spark, "stream-top", target)
    return jobs.top_rank1_terms_stream(spark, _source(folder), PART_FILES, common.aliases(spark, folder),
                                       common.term_groups(spark, folder), p["sink"], p["checkpoint"])


# DuckDB SQL stating the final result of each streaming job over the raw tables.
STREAM_DEDUP_TREND_ROWS_SQL = "SELECT DISTINCT * FROM trend_rows"

STREAM_TOP_RANK1_TERMS_SQL = """
WITH counts AS (
    SELECT t.country_name, t.translate, count(*) AS count
    FROM trend_rows t LEFT JOIN term_groups g ON t.translate = g.translate
    WHERE t.rank = 1 AND t.country_name IS NOT NULL AND t.translate IS NOT NULL
    GROUP BY t.country_name, t.translate
), top AS (SELECT country_name, max(count) AS count FROM counts GROUP BY country_name)
SELECT c.country_name, string_agg(c.translate, ', ' ORDER BY c.translate) AS top_terms,
       CAST(max(c.count) AS BIGINT) AS count
FROM counts c JOIN top t ON c.country_name = t.country_name AND c.count = t.count
GROUP BY c.country_name
"""

_VALID_WEEK = ("coalesce(regexp_full_match(week, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') "
               "AND substr(week, 1, 4) <> '0000' AND try_strptime(week, '%Y-%m-%d') IS NOT NULL, false)")

STREAM_QUALITY_COUNTS_SQL = """
SELECT """ + common._DUCK_DATE.format(c="refresh_date") + """ AS refresh_date,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(region_code IS NULL) AS BIGINT) AS null_region_code,
       CAST(count_if(translate IS NULL) AS BIGINT) AS null_translate,
       CAST(count_if(score IS NULL) AS BIGINT) AS null_score,
       CAST(count_if(NOT """ + _VALID_WEEK + """) AS BIGINT) AS invalid_week
FROM trend_rows GROUP BY 1
"""
