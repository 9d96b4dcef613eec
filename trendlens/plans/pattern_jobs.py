"""Pattern jobs: which searches go together, stand out in a region, or return every year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from trendlens.functions.dates import strict_date
from trendlens.plans import common


def terms_searched_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of translated terms that reach the top five of the same region in the same week, per country.

    ``together`` counts the region-weeks that hold both. ``lift`` compares that with what their separate numbers of
    region-weeks would give by chance. A region-week has few top terms, so its pairs stay few.
    """
    rows = common.non_null(common.cleaned(spark, folder).where(F.col("rank").between(1, 5)), "region_name_final", "translate", "week")
    lists = (rows.groupBy("country_name", "region_name_final", "week")
             .agg(F.sort_array(F.collect_set("translate")).alias("terms")))
    held = lists.select("country_name", F.explode("terms").alias("term")).groupBy("country_name", "term").agg(F.count("*").alias("n"))
    total = lists.groupBy("country_name").agg(F.count("*").alias("lists"))
    later = F.slice("terms", F.col("place") + 2, F.size("terms"))
    pairs = (lists.select("country_name", "terms", F.posexplode("terms").alias("place", "term_a"))
             .select("country_name", "term_a", F.explode(later).alias("term_b"))
             .groupBy("country_name", "term_a", "term_b").agg(F.count("*").alias("together")))
    for side in ("a", "b"):
        pairs = pairs.join(held.select("country_name", F.col("term").alias(f"term_{side}"), F.col("n").alias(f"n_{side}")),
                           ["country_name", f"term_{side}"])
    lift = F.col("together").cast("double") * F.col("lists") / (F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.join(total, "country_name").select("country_name", "term_a", "term_b", "together", lift.alias("lift"))


def standout_terms_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Terms with more drill-down rows in a region than their share of the whole country's rows suggests."""
    rows = common.non_null(common.remapped(spark, folder), "region_name_final", "translate")
    counts = rows.groupBy("country_name", "region_name_final", "translate").agg(F.count("*").alias("count"))

    def total(name: str, *by: str) -> DataFrame:
        return counts.groupBy("country_name", *by).agg(F.sum("count").alias(name))

    both = (counts.join(total("of_term", "translate"), ["country_name", "translate"])
            .join(total("of_region", "region_name_final"), ["country_name", "region_name_final"])
            .join(total("of_country"), "country_name"))
    whole = {c: F.col(c).cast("decimal(19,0)") for c in ("count", "of_term", "of_region", "of_country")}  # products stay exact
    above = whole["count"] * whole["of_country"] > whole["of_term"] * whole["of_region"]
    expected = F.col("of_term").cast("double") * F.col("of_region") / F.col("of_country")
    return both.where(above).select("country_name", "region_name_final", "translate", "count", expected.alias("expected"))


def yearly_returning_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Terms in a country's top five in the same month of every year, for months seen in at least two years.

    ``months`` says in how many months a term returns: few for a seasonal search, twelve for one popular all year.
    """
    week = strict_date("week")
    seen = (common.trends(spark, folder).where(F.col("rank").between(1, 5) & F.col("translate").isNotNull() & week.isNotNull())
            .select("country_name", "translate", F.month(week).alias("month"), F.year(week).alias("year")).distinct())
    month = ["country_name", "month"]
    every = seen.select(*month, "year").distinct().groupBy(*month).agg(F.count("*").cast("int").alias("years")).where("years >= 2")
    back = (seen.groupBy(*month, "translate").agg(F.count("*").cast("int").alias("years")).join(every, [*month, "years"]))
    months = back.groupBy("country_name", "translate").agg(F.count("*").cast("int").alias("months"))
    return back.join(months, ["country_name", "translate"]).select("country_name", "translate", "month", "years", "months")


# DuckDB SQL stating each job's result over the raw tables; tests compare.
TERMS_SEARCHED_TOGETHER_SQL = "WITH " + common.CLEANED_ROWS_CTE + """
, tops AS (
    SELECT DISTINCT country_name, region_name_final, week, translate FROM cleaned
    WHERE rank BETWEEN 1 AND 5 AND region_name_final IS NOT NULL AND translate IS NOT NULL AND week IS NOT NULL
), held AS (SELECT country_name, translate, count(*) AS n FROM tops GROUP BY ALL
), total AS (SELECT country_name, count(DISTINCT (region_name_final, week)) AS lists FROM tops GROUP BY ALL
), pairs AS (
    SELECT a.country_name, a.translate AS term_a, b.translate AS term_b, count(*) AS together
    FROM tops a JOIN tops b USING (country_name, region_name_final, week) WHERE a.translate < b.translate GROUP BY ALL
)
SELECT p.country_name, term_a, term_b, together, CAST(together AS DOUBLE) * lists / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs p JOIN total USING (country_name)
JOIN held a ON a.country_name = p.country_name AND a.translate = term_a
JOIN held b ON b.country_name = p.country_name AND b.translate = term_b
"""

STANDOUT_TERMS_BY_REGION_SQL = "WITH " + common.REMAPPED_ROWS_CTE + """
, counts AS (
    SELECT country_name, region_name_final, translate, count(*) AS n FROM remapped
    WHERE region_name_final IS NOT NULL AND translate IS NOT NULL GROUP BY ALL
), sums AS (
    SELECT *, sum(n) OVER (PARTITION BY country_name, translate) AS t, sum(n) OVER (PARTITION BY country_name, region_name_final) AS r,
           sum(n) OVER (PARTITION BY country_name) AS c FROM counts
)
SELECT country_name, region_name_final, translate, n AS count, CAST(t AS DOUBLE) * r / c AS expected FROM sums WHERE n * c > t * r
"""

YEARLY_RETURNING_TERMS_SQL = "WITH " + common.CLEANED_ROWS_CTE + """
, seen AS (
    SELECT DISTINCT country_name, translate, month(week) AS month, year(week) AS year FROM cleaned_base
    WHERE rank BETWEEN 1 AND 5 AND translate IS NOT NULL AND week IS NOT NULL
), every AS (SELECT country_name, month, count(DISTINCT year) AS years FROM seen GROUP BY ALL
), back AS (
    SELECT country_name, translate, month, count(*) AS years FROM seen GROUP BY ALL
)
SELECT country_name, translate, CAST(month AS INTEGER) AS month, CAST(years AS INTEGER) AS years,
       CAST(count(*) OVER (PARTITION BY country_name, translate) AS INTEGER) AS months
FROM back JOIN every USING (country_name, month, years) WHERE years >= 2
"""
