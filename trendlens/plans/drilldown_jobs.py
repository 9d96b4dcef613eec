"""Drill-down jobs: the country and region panels computed for every country or region at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from trendlens.operators import drilldown
from trendlens.plans import common

REGION = ["country_name", "region_name_final"]


def key_metrics_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return drilldown.key_metrics(common.remapped(spark, folder), ["country_name"])


def key_metrics_by_region(spark: SparkSession, folder: str) -> DataFrame:
    rows = common.non_null(common.remapped(spark, folder), "region_name_final")
    return drilldown.key_metrics(rows, REGION, with_regions=False)


def key_metrics_by_period(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Key metrics of every country in each month, quarter and year, from bitmaps kept per week under ``target``.

    A week belongs to the period of its first day. The bitmaps answer any other selection of weeks as well.
    """
    from trendlens.operators import week_bitmaps
    from trendlens.runtime import run_folder
    bitmaps = week_bitmaps.write_week_bitmaps(common.remapped(spark, folder), target or run_folder(spark, "week-bitmaps"))
    year = F.date_format("week", "yyyy")
    periods = F.array(year, F.concat(year, F.lit("-Q"), F.quarter("week")), F.date_format("week", "yyyy-MM"))
    selections = bitmaps.select("week").distinct().select("week", F.explode(periods).alias("selection"))
    return week_bitmaps.metrics_of_selections(bitmaps, selections).withColumnRenamed("selection", "period")


def key_metrics_original_terms(spark: SparkSession, folder: str) -> DataFrame:
    return drilldown.key_metrics(common.remapped(spark, folder), ["country_name"], term_col="term")


def term_frequencies_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return drilldown.term_frequencies(common.remapped(spark, folder), ["country_name"])


def most_frequent_term_by_country(spark: SparkSession, folder: str) -> DataFrame:
    freqs = drilldown.term_frequencies(common.remapped(spark, folder), ["country_name"])
    return drilldown.most_frequent_term(freqs, ["country_name"])


def most_frequent_term_by_region(spark: SparkSession, folder: str) -> DataFrame:
    rows = common.non_null(common.remapped(spark, folder), "region_name_final")
    return drilldown.most_frequent_term(drilldown.term_frequencies(rows, REGION), REGION)


def best_term_ranks_by_country(spark: SparkSession, folder: str) -> DataFrame:
    out = drilldown.best_term_ranks(common.remapped(spark, folder), ["country_name"])
    return out.select("country_name", "translate", "best_rank", "latest_week", "popularity", "position")


def best_term_ranks_by_region(spark: SparkSession, folder: str) -> DataFrame:
    rows = common.non_null(common.remapped(spark, folder), "region_name_final")
    out = drilldown.best_term_ranks(rows, REGION)
    return out.select(*REGION, "translate", "best_rank", "latest_week", "popularity", "position")


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted choices of the dashboard's filters: final terms, countries and weeks."""
    from trendlens.operators.positions import with_positions
    terms = common.wide(spark, folder).where(F.col("final_term").isNotNull()) \
        .select(F.lit("term").alias("kind"), F.col("final_term").alias("value")).distinct()
    view = common.star_view(spark, folder)
    countries = view.select(F.lit("country").alias("kind"), F.col("country_name").alias("value")).distinct()
    weeks = view.where(F.col("week").isNotNull()).select(
        F.lit("week").alias("kind"), F.date_format("week", "yyyy-MM-dd").alias("value")).distinct()
    options = terms.unionByName(countries).unionByName(weeks)
    return with_positions(options, ["kind"], [F.asc("value")]).select("kind", "value", "position")


# DuckDB SQL stating each panel's result over the raw tables; tests compare.
_R = "WITH " + common.REMAPPED_ROWS_CTE + "\n"

KEY_METRICS_BY_COUNTRY_SQL = _R + """
SELECT country_name,
       CAST(count(DISTINCT CASE WHEN rank = 1 THEN translate END) AS BIGINT) AS unique_rank1_terms,
       CAST(count(DISTINCT translate) AS BIGINT) AS total_terms,
       CAST(count(DISTINCT region_name_final) AS BIGINT) AS regions_selected
FROM remapped GROUP BY country_name
"""

KEY_METRICS_BY_PERIOD_SQL = _R + """
, p AS (SELECT *, unnest([strftime(week, '%Y'), strftime(week, '%Y') || '-Q' || quarter(week), strftime(week, '%Y-%m')]) AS period
        FROM remapped WHERE country_name IS NOT NULL AND week IS NOT NULL)
SELECT country_name, period,
       CAST(count(DISTINCT CASE WHEN rank = 1 THEN translate END) AS BIGINT) AS unique_rank1_terms,
       CAST(count(DISTINCT translate) AS BIGINT) AS total_terms,
       CAST(count(DISTINCT region_name_final) AS BIGINT) AS regions_selected
FROM p GROUP BY country_name, period
HAVING count(translate) + count(region_name_final) > 0
"""

KEY_METRICS_BY_REGION_SQL = _R + """
SELECT country_name, region_name_final,
       CAST(count(DISTINCT CASE WHEN rank = 1 THEN translate END) AS BIGINT) AS unique_rank1_terms,
       CAST(count(DISTINCT translate) AS BIGINT) AS total_terms
FROM remapped WHERE region_name_final IS NOT NULL GROUP BY country_name, region_name_final
"""

KEY_METRICS_ORIGINAL_TERMS_SQL = _R + """
SELECT country_name,
       CAST(count(DISTINCT CASE WHEN rank = 1 THEN term END) AS BIGINT) AS unique_rank1_terms,
       CAST(count(DISTINCT term) AS BIGINT) AS total_terms,
       CAST(count(DISTINCT region_name_final) AS BIGINT) AS regions_selected
FROM remapped GROUP BY country_name
"""

TERM_FREQUENCIES_BY_COUNTRY_SQL = _R + """
SELECT country_name, translate, CAST(count(*) AS BIGINT) AS count
FROM remapped WHERE translate IS NOT NULL GROUP BY country_name, translate
"""

MOST_FREQUENT_TERM_BY_COUNTRY_SQL = _R + """
, f AS (SELECT country_name, translate, count(*) AS n FROM remapped WHERE translate IS NOT NULL
        GROUP BY country_name, translate)
SELECT country_name, translate, CAST(n AS BIGINT) AS count FROM (
    SELECT *, row_number() OVER (PARTITION BY country_name ORDER BY n DESC, translate) AS rn FROM f)
WHERE rn = 1
"""

MOST_FREQUENT_TERM_BY_REGION_SQL = _R + """
, f AS (SELECT country_name, region_name_final, translate, count(*) AS n FROM remapped
        WHERE translate IS NOT NULL AND region_name_final IS NOT NULL
        GROUP BY country_name, region_name_final, translate)
SELECT country_name, region_name_final, translate, CAST(n AS BIGINT) AS count FROM (
    SELECT *, row_number() OVER (PARTITION BY country_name, region_name_final
                                 ORDER BY n DESC, translate) AS rn FROM f)
WHERE rn = 1
"""

_BEST = """
, b AS (SELECT *, min(rank) OVER (PARTITION BY {g}, translate) AS best_rank FROM remapped {w})
, g AS (SELECT {g}, translate, best_rank, max(week) FILTER (WHERE rank = best_rank) AS latest_week
        FROM b GROUP BY {g}, translate, best_rank)
SELECT {g}, translate, best_rank, latest_week,
       CAST(trunc((6 - best_rank) / 5 * 100) AS INTEGER) AS popularity,
       CAST(row_number() OVER (PARTITION BY {g} ORDER BY best_rank, latest_week DESC NULLS LAST,
                               translate ASC NULLS LAST) AS INTEGER) AS position
FROM g
"""

BEST_TERM_RANKS_BY_COUNTRY_SQL = _R + _BEST.format(g="country_name", w="")

BEST_TERM_RANKS_BY_REGION_SQL = _R + _BEST.format(
    g="country_name, region_name_final", w="WHERE region_name_final IS NOT NULL")

FILTER_OPTIONS_SQL = _R + """
, o AS (
    SELECT DISTINCT 'term' AS kind, final_term AS value FROM wide WHERE final_term IS NOT NULL
    UNION ALL SELECT DISTINCT 'country', country_name FROM star_view
    UNION ALL SELECT DISTINCT 'week', strftime(week, '%Y-%m-%d') FROM star_view WHERE week IS NOT NULL
)
SELECT kind, value, CAST(row_number() OVER (PARTITION BY kind ORDER BY value) AS INTEGER) AS position FROM o
"""


def word_counts_by_country(spark: SparkSession, folder: str) -> DataFrame:
    from trendlens.operators import words
    out = words.word_counts(common.remapped(spark, folder), ["country_name"], "translate",
                            common.stop_words(spark, folder))
    return out.select("country_name", "word", "count", "weight")


def word_counts_by_region(spark: SparkSession, folder: str) -> DataFrame:
    from trendlens.operators import words
    rows = common.non_null(common.remapped(spark, folder), "region_name_final")
    out = words.word_counts(rows, REGION, "translate", common.stop_words(spark, folder))
    return out.select(*REGION, "word", "count", "weight")


def cloud_rows(spark: SparkSession, folder: str, translated: bool = True) -> DataFrame:
    """Drill-down rows with ``cloud_text``: the display column for Latin-script countries, else the translation."""
    latin = common.countries(spark, folder).select("country_name", "latin_script")
    rows = common.remapped(spark, folder).join(F.broadcast(latin), "country_name", "left")
    return rows.withColumn("cloud_text", drilldown.cloud_term(
        F.coalesce(F.col("latin_script"), F.lit(False)), translated))


def word_frequencies_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Per country, the word cloud's weighted table: fused cases and plurals, scored word pairs."""
    from trendlens.operators import words
    out = words.cloud_frequencies(cloud_rows(spark, folder), ["country_name"], "cloud_text",
                                  common.stop_words(spark, folder))
    return out.select("country_name", "word", "kind", "count", "weight")


def approx_distinct_terms_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct translations per country (HyperLogLog++, 1% standard error)."""
    rows = common.non_null(common.trends(spark, folder), "translate")
    return rows.groupBy("country_name").agg(
        F.approx_count_distinct("translate", rsd=0.01).cast("double").alias("approx_terms"))


def approx_distinct_terms_by_region(spark: SparkSession, folder: str) -> DataFrame:
    rows = common.non_null(common.cleaned(spark, folder), "translate", "region_name_final")
    return rows.groupBy(*REGION).agg(
        F.approx_count_distinct("translate", rsd=0.01).cast("double").alias("approx_terms"))


def approx_rank1_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per country, approximate median, 90th and 99th percentile of rank-1 counts per term."""
    from trendlens.operators import rankings
    counts = rankings.rank1_term_counts(common.wide(spark, folder))
    q = F.percentile_approx("count", [0.5, 0.9, 0.99], 10000)
    out = counts.groupBy("country_name").agg(F.count(F.lit(1)).alias("terms"), q.alias("q"))
    return out.select("country_name", "terms", F.col("q")[0].alias("q50"),
                      F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99"))


def drilldown_all_countries(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Precompute the country panel for every country, all weeks, all regions, translated terms.

    Besides the returned metrics it writes the panel's other parts under
    ``target``: best term ranks per country, word-cloud tables per country,
    and the map shading of every boundary feature (all regions shown).
    """
    import posixpath

    from trendlens.operators import matching, words
    from trendlens.runtime import run_folder
    from trendlens.sources.sinks import replace_table

    target = target or run_folder(spark, "drilldown")
    rows = replace_table(common.remapped(spark, folder), posixpath.join(target, "rows"))
    by = ["country_name"]
    metrics = drilldown.panel(rows, by)
    replace_table(drilldown.best_term_ranks(rows, by), posixpath.join(target, "best_term_ranks"))
    latin = common.countries(spark, folder).select("country_name", "latin_script")
    cloud = rows.join(F.broadcast(latin), "country_name", "left").withColumn(
        "cloud_text", drilldown.cloud_term(F.coalesce(F.col("latin_script"), F.lit(False))))
    replace_table(words.cloud_frequencies(cloud, by, "cloud_text", common.stop_words(spark, folder)),
                  posixpath.join(target, "word_frequencies"))
    names = matching.boundary_names(common.boundaries(spark, folder))
    replace_table(names.select("iso3", "position", "name_1", F.lit(1.0).alias("value")),
                  posixpath.join(target, "region_highlight"))
    return replace_table(metrics.select("country_name", "unique_rank1_terms", "total_terms",
                                        "regions_selected", "top_term", "top_term_count"),
                         posixpath.join(target, "metrics"))


# Unicode word characters as the tokenizer sees them, for DuckDB's RE2 (quote doubled for SQL).
_DUCK_TOKEN = r"[\p{L}\p{Mn}\p{Mc}\p{Me}\p{Nd}\p{Pc}][\p{L}\p{Mn}\p{Mc}\p{Me}\p{Nd}\p{Pc}'']*"

_WORDS = _R + """
, toks AS (
    SELECT GROUP_COLS, unnest(regexp_extract_all(lower(translate), 'TOKEN_CLASS')) AS tok
    FROM remapped WHERE translate IS NOT NULL EXTRA_FILTER
), words AS (
    SELECT GROUP_COLS, CASE WHEN ends_with(tok, '''s') THEN tok[1:length(tok) - 2] ELSE tok END AS word
    FROM toks
), counted AS (
    SELECT GROUP_COLS, word, count(*) AS count FROM words
    WHERE NOT regexp_full_match(word, '[0-9]+') AND word NOT IN (SELECT word FROM stop_words)
    GROUP BY GROUP_COLS, word
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY GROUP_COLS ORDER BY count DESC, word) AS rn FROM counted
)
SELECT GROUP_COLS, word, CAST(count AS BIGINT) AS count,
       count / max(count) OVER (PARTITION BY GROUP_COLS) AS weight
FROM ranked WHERE rn <= 200
"""

WORD_COUNTS_BY_COUNTRY_SQL = (_WORDS.replace("GROUP_COLS", "country_name")
                              .replace("EXTRA_FILTER", "").replace("TOKEN_CLASS", _DUCK_TOKEN))

WORD_COUNTS_BY_REGION_SQL = (_WORDS.replace("GROUP_COLS", "country_name, region_name_final")
                             .replace("EXTRA_FILTER", "AND region_name_final IS NOT NULL")
                             .replace("TOKEN_CLASS", _DUCK_TOKEN))

DRILLDOWN_ALL_COUNTRIES_SQL = _R + """
, f AS (SELECT country_name, translate, count(*) AS n FROM remapped WHERE translate IS NOT NULL
        GROUP BY country_name, translate)
, top AS (SELECT country_name, translate AS top_term, n AS top_term_count FROM (
          SELECT *, row_number() OVER (PARTITION BY country_name ORDER BY n DESC, translate) AS rn FROM f)
          WHERE rn = 1)
, m AS (SELECT country_name,
               count(DISTINCT CASE WHEN rank = 1 THEN translate END) AS unique_rank1_terms,
               count(DISTINCT translate) AS total_terms,
               count(DISTINCT region_name_final) AS regions_selected
        FROM remapped GROUP BY country_name)
SELECT m.country_name, CAST(unique_rank1_terms AS BIGINT) AS unique_rank1_terms,
       CAST(total_terms AS BIGINT) AS total_terms, CAST(regions_selected AS BIGINT) AS regions_selected,
       top_term, CAST(top_term_count AS BIGINT) AS top_term_count
FROM m LEFT JOIN top ON m.country_name = top.country_name
"""
