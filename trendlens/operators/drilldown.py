"""Drill-down panels: key metrics, term frequencies, most frequent term, best term ranks.

Each operator takes the drill-down rows and a ``by`` list, so one job
computes the panel for every country (or region) at once. All counts are
exact and case-sensitive, and nulls are never counted as values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from trendlens.operators.positions import with_positions
from trendlens.operators.rankings import count_rows


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("date")


def display_term(translated: bool = True) -> str:
    """The term column a panel shows: the translation by default, else the original term."""
    return "translate" if translated else "term"


def cloud_term(countries_latin: Column, translated: bool = True) -> Column:
    """Word-cloud text: the display column for Latin-script countries, else the translation."""
    return F.when(countries_latin, F.col(display_term(translated))).otherwise(F.col("translate"))


def popularity_pct(rank: str = "rank") -> Column:
    """Integer part of (6 - rank) / 5 * 100: ranks 1..5 give 100, 80, 60, 40, 20."""
    return ((F.lit(6) - F.col(rank)) / F.lit(5) * F.lit(100)).cast("int")


def key_metrics(rows: DataFrame, by: list[str], term_col: str = "translate",
                with_regions: bool = True) -> DataFrame:
    """Distinct rank-1 terms, distinct terms and (optionally) distinct final regions per group."""
    aggs = [
        F.count_distinct(F.when(F.col("rank") == 1, F.col(term_col))).alias("unique_rank1_terms"),
        F.count_distinct(term_col).alias("total_terms"),
    ]
    if with_regions:
        aggs.append(F.count_distinct("region_name_final").alias("regions_selected"))
    return rows.groupBy(*by).agg(*aggs)


def term_frequencies(rows: DataFrame, by: list[str], term_col: str = "translate") -> DataFrame:
    """Rows per non-null term in each group."""
    return count_rows(rows, [*by, term_col])


def most_frequent_term(freqs: DataFrame, by: list[str], term_col: str = "translate",
                       out_term: str | None = None, out_count: str = "count") -> DataFrame:
    """Per group, the term with the most rows, ties to the smallest by code point.

    A plain aggregation (``min_by`` over (-count, term)), so it combines
    map-side and never sorts a group.
    """
    return freqs.groupBy(*by).agg(
        F.min_by(F.col(term_col), F.struct(-F.col("count"), F.col(term_col))).alias(out_term or term_col),
        F.max("count").alias(out_count))


def panel(rows: DataFrame, by: list[str], term_col: str = "translate", with_regions: bool = True) -> DataFrame:
    """Key metrics of each group with its most frequent term and that term's rows."""
    top = most_frequent_term(term_frequencies(rows, by, term_col), by, term_col, "top_term", "top_term_count")
    return key_metrics(rows, by, term_col, with_regions).join(top, by, "left")


def best_term_ranks(rows: DataFrame, by: list[str], term_col: str = "translate") -> DataFrame:
    """Per group and term: best rank, the newest non-null week at that rank, popularity, position.

    The best (rank, week) pair is one aggregation over a struct; positions
    order terms by best rank, newest week first (nulls last), then term
    (null last).
    """
    days = F.datediff(F.col("week"), _epoch())
    best = F.min(F.struct(F.col("rank").alias("r"),
                          F.col("week").isNull().cast("int").alias("nw"),
                          (-days).alias("d")))
    agg = rows.groupBy(*by, term_col).agg(best.alias("_b"))
    agg = agg.select(*by, term_col,
                     F.col("_b.r").alias("best_rank"),
                     F.when(F.col("_b.nw") == 0, F.date_add(_epoch(), -F.col("_b.d"))).alias("latest_week"))
    agg = agg.withColumn("popularity", popularity_pct("best_rank"))
    order = [F.asc("best_rank"), F.desc_nulls_last("latest_week"), F.asc_nulls_last(term_col)]
    return with_positions(agg, by, order)
