"""Jobs behind the global page: rank-1 counts, the flagship top terms, and term spread."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from trendlens.operators import rankings
from trendlens.plans import common



def rank1_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rank-1 rows per country and translated term (all rows, repeats included)."""
    return rankings.rank1_term_counts(common.wide(spark, folder)).select(
        "country_name", "translate", "count")


def top_rank1_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: per country, the translated terms most often ranked first, ties together."""
    return rankings.top_rank1_terms(common.wide(spark, folder), "translate")


def top_rank1_terms_by_final_term(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship counted on the grouped final term instead of the translation."""
    counts = rankings.rank1_term_counts(common.wide(spark, folder), "final_term")
    return rankings.tied_top_terms(counts, ["country_name"], "final_term").select(
        "country_name", "top_terms", "count")


def term_spread_all_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per final term and country, at any rank."""
    return rankings.term_spread(common.wide(spark, folder)).select(
        "final_term", "country_name", "count")


def term_popularity(spark: SparkSession, folder: str, final_term: str | None = None) -> DataFrame:
    """Rows per country for one grouped term; by default the term with the most rows."""
    wide = common.wide(spark, folder)
    term = final_term if final_term is not None else rankings.most_common_value(wide, "final_term")
    return rankings.term_popularity(wide, term).select("country_name", "count", "position")


# DuckDB SQL over the raw tables (registered as views under their names) that
# states what the flagship returns; tests compare the Spark job with it.
TOP_RANK1_TERMS_SQL = """
WITH wide AS (
    SELECT t.country_name, t.translate, t.rank
    FROM trend_rows t LEFT JOIN term_groups g ON t.translate = g.translate
), counts AS (
    SELECT country_name, translate, count(*) AS count
    FROM wide
    WHERE rank = 1 AND country_name IS NOT NULL AND translate IS NOT NULL
    GROUP BY country_name, translate
), top AS (
    SELECT country_name, max(count) AS count FROM counts GROUP BY country_name
)
SELECT c.country_name,
       string_agg(c.translate, ', ' ORDER BY c.translate) AS top_terms,
       CAST(max(c.count) AS BIGINT) AS count
FROM counts c JOIN top t ON c.country_name = t.country_name AND c.count = t.count
GROUP BY c.country_name
"""

RANK1_TERM_COUNTS_SQL = """
SELECT t.country_name, t.translate, CAST(count(*) AS BIGINT) AS count
FROM trend_rows t LEFT JOIN term_groups g ON t.translate = g.translate
WHERE t.rank = 1 AND t.country_name IS NOT NULL AND t.translate IS NOT NULL
GROUP BY t.country_name, t.translate
"""

TOP_RANK1_TERMS_BY_FINAL_TERM_SQL = "WITH " + common.WIDE_ROWS_CTE + """
, counts AS (
    SELECT country_name, final_term, count(*) AS count FROM wide
    WHERE rank = 1 AND country_name IS NOT NULL AND final_term IS NOT NULL
    GROUP BY country_name, final_term
), top AS (SELECT country_name, max(count) AS count FROM counts GROUP BY country_name)
SELECT c.country_name, string_agg(c.final_term, ', ' ORDER BY c.final_term) AS top_terms,
       CAST(max(c.count) AS BIGINT) AS count
FROM counts c JOIN top t ON c.country_name = t.country_name AND c.count = t.count
GROUP BY c.country_name
"""

TERM_SPREAD_ALL_TERMS_SQL = "WITH " + common.WIDE_ROWS_CTE + """
SELECT final_term, country_name, CAST(count(*) AS BIGINT) AS count FROM wide
WHERE final_term IS NOT NULL AND country_name IS NOT NULL GROUP BY final_term, country_name
"""

TERM_POPULARITY_SQL = "WITH " + common.WIDE_ROWS_CTE + """
, pick AS (
    SELECT final_term FROM wide WHERE final_term IS NOT NULL
    GROUP BY final_term ORDER BY count(*) DESC, final_term LIMIT 1
), c AS (
    SELECT country_name, count(*) AS count FROM wide
    WHERE final_term = (SELECT final_term FROM pick) AND country_name IS NOT NULL
    GROUP BY country_name
)
SELECT country_name, CAST(count AS BIGINT) AS count,
       CAST(row_number() OVER (ORDER BY count, country_name) AS INTEGER) AS position FROM c
"""


def global_stats_page(spark: SparkSession, folder: str, target: str | None = None,
                      page_size: int = 6) -> DataFrame:
    """Precompute the global page: countries' most frequent rank-1 terms in pages, and term spread.

    The term spread (rows per final term and country, any rank) is written
    under ``target``; the paged country table is returned.
    """
    import posixpath

    from trendlens.runtime import run_folder
    from trendlens.sources.sinks import replace_table

    target = target or run_folder(spark, "global")
    wide = replace_table(common.wide(spark, folder), posixpath.join(target, "wide"))
    replace_table(rankings.term_spread(wide), posixpath.join(target, "term_spread"))
    top = rankings.top_rank1_terms(wide, "translate")
    return rankings.paginate(top, page_size).select(
        "country_name", "top_terms", "count", F.col("position").cast("int"), "page")

GLOBAL_STATS_PAGE_SQL = """
WITH wide AS (
    SELECT t.country_name, t.translate, t.rank
    FROM trend_rows t LEFT JOIN term_groups g ON t.translate = g.translate
), counts AS (
    SELECT country_name, translate, count(*) AS count FROM wide
    WHERE rank = 1 AND country_name IS NOT NULL AND translate IS NOT NULL
    GROUP BY country_name, translate
), top AS (SELECT country_name, max(count) AS count FROM counts GROUP BY country_name),
tops AS (
    SELECT c.country_name, string_agg(c.translate, ', ' ORDER BY c.translate) AS top_terms,
           max(c.count) AS count
    FROM counts c JOIN top t ON c.country_name = t.country_name AND c.count = t.count
    GROUP BY c.country_name
)
SELECT country_name, top_terms, CAST(count AS BIGINT) AS count,
       CAST(row_number() OVER (ORDER BY count DESC, country_name) AS INTEGER) AS position,
       CAST(ceil(row_number() OVER (ORDER BY count DESC, country_name) / 6) AS INTEGER) AS page
FROM tops
"""
