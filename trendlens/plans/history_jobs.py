"""Trend history jobs: how terms move across weeks, regions and countries, and how refreshes revise a week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from trendlens.operators import drilldown, rankings, refresh
from trendlens.plans import common


def term_rank_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per country, final region, translated term and week: the best rank that week and its popularity.

    Built from the drill-down rows (ranks 1-5); rows without a translation,
    region or week are left out. This is the series behind a term's trend line.
    """
    rows = common.non_null(common.remapped(spark, folder), "translate", "region_name_final", "week")
    out = rows.groupBy("country_name", "region_name_final", "translate", "week").agg(
        F.min("rank").alias("best_rank"))
    return out.withColumn("popularity", drilldown.popularity_pct("best_rank"))


def refresh_rank_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Terms whose rank differs between the first and the newest refresh of a region and week.

    Only region-weeks delivered by two or more refreshes are considered; a
    term missing from one of the two refreshes has a null rank there. Ranks
    are the best rank of the term within that refresh.
    """
    rows = refresh.snapshot_rows(refresh.with_parsed_dates(common.trends(spark, folder)))
    key = refresh.SNAPSHOT_KEY
    bounds = (rows.groupBy(*key)
              .agg(F.min("refresh_date").alias("first_refresh"), F.max("refresh_date").alias("newest_refresh"))
              .where(F.col("first_refresh") < F.col("newest_refresh")))
    scoped = rows.join(bounds, key)
    first = (scoped.where(F.col("refresh_date") == F.col("first_refresh"))
             .groupBy(*key, "term").agg(F.min("rank").alias("first_rank")))
    newest = (scoped.where(F.col("refresh_date") == F.col("newest_refresh"))
              .groupBy(*key, "term").agg(F.min("rank").alias("newest_rank")))
    both = first.join(newest, [*key, "term"], "full").join(bounds, key)
    changed = both.where(~F.col("first_rank").eqNullSafe(F.col("newest_rank")))
    return changed.select(*key, "term", "first_refresh", "newest_refresh", "first_rank", "newest_rank")


def ranking_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each region's weekly ranking, so that a report can be repeated as of any date."""
    return refresh.ranking_versions(refresh.with_parsed_dates(common.trends(spark, folder))).select(
        *refresh.SNAPSHOT_KEY, "rank", "term", "valid_from", "valid_to")


def new_terms_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Per country and week, how many translated terms reach the top ranks for the first time.

    A term's first week is its earliest non-null week in the country's
    drill-down rows; the count per week shows when new searches emerge.
    """
    rows = common.non_null(common.remapped(spark, folder), "translate", "week")
    first = rows.groupBy("country_name", "translate").agg(F.min("week").alias("week"))
    return first.groupBy("country_name", "week").agg(F.count(F.lit(1)).alias("new_terms"))


def rank1_concentration_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Per final region, the share of its rank-1 rows taken by its most frequent rank-1 term.

    Rows are the drill-down rows at rank 1 with a translation and a region;
    ties for the top term go to the smallest by code point.
    """
    from trendlens.operators import rankings

    rows = common.non_null(rankings.at_rank(common.remapped(spark, folder), 1), "translate", "region_name_final")
    by = ["country_name", "region_name_final"]
    freqs = drilldown.term_frequencies(rows, by)
    top = drilldown.most_frequent_term(freqs, by, out_term="top_term", out_count="top_count")
    totals = freqs.groupBy(*by).agg(F.sum("count").alias("rank1_rows"))
    return top.join(totals, by).withColumn("share", F.col("top_count") / F.col("rank1_rows")).select(
        *by, "top_term", "top_count", "rank1_rows", "share")


def number_one_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken runs of weeks in which a translated term led its country, tied leaders included.

    Weeks count as unbroken if each lies exactly seven days after the one
    before. Within a country, term and day of the week, weeks less seven days
    for each earlier one are the same throughout a run.
    """
    rows = common.non_null(refresh.with_parsed_dates(common.trends(spark, folder)).where(F.col("rank") == 1), "translate", "week")
    by = ["country_name", "week"]
    counts = rows.groupBy(*by, "translate").agg(F.count(F.lit(1)).alias("n"))
    leaders = rankings.keep_group_max(counts, by, "n")
    day = F.pmod(F.datediff("week", F.lit("1970-01-01").cast("date")), F.lit(7))
    earlier = F.row_number().over(Window.partitionBy("country_name", "translate", "day").orderBy("week"))
    return (leaders.withColumn("day", day).withColumn("run", F.date_sub("week", 7 * earlier))
            .groupBy("country_name", "translate", "day", "run")
            .agg(F.min("week").alias("first_week"), F.max("week").alias("last_week"), F.count(F.lit(1)).cast("int").alias("weeks"))
            .drop("day", "run"))


def term_arrival_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """The first week of each grouped term in each country, and the days since its first week anywhere."""
    rows = common.non_null(common.wide(spark, folder), "final_term", "week")
    first = rows.groupBy("final_term", "country_name").agg(F.min("week").alias("first_week"))
    anywhere = F.min("first_week").over(Window.partitionBy("final_term"))  # a row per country
    return first.withColumn("days_after_first", F.datediff("first_week", anywhere))


def region_term_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """For each two regions of a country that share rank-1 terms: how many."""
    rows = common.non_null(common.remapped(spark, folder).where(F.col("rank") == 1), "region_name_final", "translate")
    terms = rows.select("country_name", "translate", F.col("region_name_final").alias("region_a")).distinct()
    others = terms.withColumnRenamed("region_a", "region_b")
    return (terms.join(others, ["country_name", "translate"]).where(F.col("region_a") < F.col("region_b"))
            .groupBy("country_name", "region_a", "region_b").agg(F.count(F.lit(1)).alias("shared_terms")))


# DuckDB SQL stating each job's result over the raw tables; tests compare.
TERM_RANK_HISTORY_SQL = "WITH " + common.REMAPPED_ROWS_CTE + """
SELECT country_name, region_name_final, translate, week, min(rank) AS best_rank,
       CAST(trunc((6 - min(rank)) / 5 * 100) AS INTEGER) AS popularity
FROM remapped
WHERE translate IS NOT NULL AND region_name_final IS NOT NULL AND week IS NOT NULL
GROUP BY country_name, region_name_final, translate, week
"""

REFRESH_RANK_CHANGES_SQL = "WITH " + common.CLEANED_ROWS_CTE + """
, r AS (
    SELECT country_code, region_name, week, refresh_date, term, rank FROM cleaned_base
    WHERE country_code IS NOT NULL AND region_name IS NOT NULL AND week IS NOT NULL AND refresh_date IS NOT NULL
), b AS (
    SELECT country_code, region_name, week, min(refresh_date) AS first_refresh, max(refresh_date) AS newest_refresh
    FROM r GROUP BY country_code, region_name, week HAVING min(refresh_date) < max(refresh_date)
), f AS (
    SELECT r.country_code, r.region_name, r.week, r.term, min(r.rank) AS first_rank
    FROM r JOIN b USING (country_code, region_name, week) WHERE r.refresh_date = b.first_refresh
    GROUP BY ALL
), n AS (
    SELECT r.country_code, r.region_name, r.week, r.term, min(r.rank) AS newest_rank
    FROM r JOIN b USING (country_code, region_name, week) WHERE r.refresh_date = b.newest_refresh
    GROUP BY ALL
)
SELECT b.country_code, b.region_name, b.week, coalesce(f.term, n.term) AS term,
       b.first_refresh, b.newest_refresh, f.first_rank, n.newest_rank
FROM f FULL JOIN n ON f.country_code = n.country_code AND f.region_name = n.region_name
                  AND f.week = n.week AND f.term = n.term
JOIN b ON b.country_code = coalesce(f.country_code, n.country_code)
      AND b.region_name = coalesce(f.region_name, n.region_name) AND b.week = coalesce(f.week, n.week)
WHERE f.first_rank IS DISTINCT FROM n.newest_rank
"""

NEW_TERMS_BY_WEEK_SQL = "WITH " + common.REMAPPED_ROWS_CTE + """
, f AS (SELECT country_name, translate, min(week) AS week FROM remapped
        WHERE translate IS NOT NULL AND week IS NOT NULL GROUP BY country_name, translate)
SELECT country_name, week, CAST(count(*) AS BIGINT) AS new_terms FROM f GROUP BY country_name, week
"""

RANK1_CONCENTRATION_BY_REGION_SQL = "WITH " + common.REMAPPED_ROWS_CTE + """
, f AS (SELECT country_name, region_name_final, translate, count(*) AS n FROM remapped
        WHERE rank = 1 AND translate IS NOT NULL AND region_name_final IS NOT NULL
        GROUP BY country_name, region_name_final, translate)
, t AS (SELECT country_name, region_name_final, sum(n) AS total FROM f GROUP BY country_name, region_name_final)
, top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY country_name, region_name_final
                                                     ORDER BY n DESC, translate) AS rn FROM f) WHERE rn = 1)
SELECT top.country_name, top.region_name_final, top.translate AS top_term, CAST(top.n AS BIGINT) AS top_count,
       CAST(t.total AS BIGINT) AS rank1_rows, top.n / t.total AS share
FROM top JOIN t ON top.country_name = t.country_name AND top.region_name_final = t.region_name_final
"""

NUMBER_ONE_RUNS_SQL = "WITH " + common.CLEANED_ROWS_CTE + """
, n AS (SELECT country_name, week, translate, count(*) AS n FROM cleaned_base
        WHERE rank = 1 AND translate IS NOT NULL AND week IS NOT NULL GROUP BY ALL)
, lead AS (SELECT * FROM n QUALIFY n = max(n) OVER (PARTITION BY country_name, week))
, starts AS (SELECT l.* FROM lead l WHERE NOT EXISTS (
    SELECT 1 FROM lead p WHERE p.country_name = l.country_name AND p.translate = l.translate AND p.week = l.week - 7))
, ends AS (SELECT l.* FROM lead l WHERE NOT EXISTS (
    SELECT 1 FROM lead p WHERE p.country_name = l.country_name AND p.translate = l.translate AND p.week = l.week + 7))
SELECT s.country_name, s.translate, s.week AS first_week, min(e.week) AS last_week,
       CAST((min(e.week) - s.week) / 7 + 1 AS INTEGER) AS weeks
FROM starts s JOIN ends e ON e.country_name = s.country_name AND e.translate = s.translate AND e.week >= s.week
                         AND (e.week - s.week) % 7 = 0
GROUP BY s.country_name, s.translate, s.week
"""

TERM_ARRIVAL_BY_COUNTRY_SQL = "WITH " + common.WIDE_ROWS_CTE + """
, f AS (SELECT final_term, country_name, min(week) AS first_week FROM wide
        WHERE final_term IS NOT NULL AND week IS NOT NULL GROUP BY ALL)
SELECT *, CAST(first_week - min(first_week) OVER (PARTITION BY final_term) AS INTEGER) AS days_after_first FROM f
"""

REGION_TERM_OVERLAP_SQL = "WITH " + common.REMAPPED_ROWS_CTE + """
SELECT a.country_name, a.region_name_final AS region_a, b.region_name_final AS region_b,
       CAST(count(DISTINCT a.translate) AS BIGINT) AS shared_terms
FROM (SELECT DISTINCT country_name, region_name_final, translate FROM remapped WHERE rank = 1) a
JOIN (SELECT DISTINCT country_name, region_name_final, translate FROM remapped WHERE rank = 1) b
  ON a.country_name = b.country_name AND a.translate = b.translate AND a.region_name_final < b.region_name_final
GROUP BY ALL
"""

RANKING_HISTORY_SQL = "WITH " + common.CLEANED_ROWS_CTE + """
, entries AS (
    SELECT DISTINCT country_code, region_name, week, refresh_date, rank, term FROM cleaned_base
    WHERE country_code IS NOT NULL AND region_name IS NOT NULL AND week IS NOT NULL AND refresh_date IS NOT NULL
), refreshes AS (
    SELECT country_code, region_name, week, refresh_date, row_number() OVER w AS n, lead(refresh_date) OVER w AS next
    FROM (SELECT DISTINCT country_code, region_name, week, refresh_date FROM entries)
    WINDOW w AS (PARTITION BY country_code, region_name, week ORDER BY refresh_date)
), series AS (
    SELECT *, n - row_number() OVER (PARTITION BY country_code, region_name, week, rank, term ORDER BY n) AS series
    FROM entries JOIN refreshes USING (country_code, region_name, week, refresh_date)
)
SELECT country_code, region_name, week, rank, term, min(refresh_date) AS valid_from, arg_max_null(next, n) AS valid_to
FROM series GROUP BY country_code, region_name, week, rank, term, series
"""
