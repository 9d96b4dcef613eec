"""Global rankings: rank-1 counts, most frequent terms with ties, and term spread.

Counting is a partial (map-side) aggregation, so hot terms and large
countries are combined before any shuffle. The per-group maximum is a second
small aggregation joined back, instead of a window over all terms of one
country in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def at_rank(df: DataFrame, rank: int = 1) -> DataFrame:
    return df.where(F.col("rank") == rank)


def top_ranks(df: DataFrame, lo: int = 1, hi: int = 5) -> DataFrame:
    return df.where(F.col("rank").between(lo, hi))


def count_rows(df: DataFrame, keys: list[str], count_col: str = "count") -> DataFrame:
    """Rows per key, dropping rows with a null key part."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def rank1_term_counts(wide: DataFrame, term_col: str = "translate",
                      by: tuple[str, ...] = ("country_name",)) -> DataFrame:
    """Rank-1 rows per group and term, with null keys dropped."""
    return count_rows(at_rank(wide, 1), [*by, term_col])


def keep_group_max(counts: DataFrame, by: list[str], value: str = "count",
                   bounded_groups: bool = False) -> DataFrame:
    """Rows whose ``value`` equals their group's maximum (all ties kept).

    ``bounded_groups`` declares that the groups form a bounded set (such as
    countries); the one-row-per-group maxima are then broadcast, so the
    counts are filtered in place instead of being shuffled again.
    """
    maxima = counts.groupBy(*by).agg(F.max(value).alias("_max"))
    if bounded_groups:
        maxima = F.broadcast(maxima)
    return (counts.join(maxima, by)
            .where(F.col(value) == F.col("_max")).drop("_max"))


def tied_top_terms(counts: DataFrame, by: list[str], term_col: str,
                   value: str = "count", out_col: str = "top_terms",
                   bounded_groups: bool | None = None) -> DataFrame:
    """Per group, every term tied at the highest count, sorted by code point and joined by ', '.

    Groups of one country column are a bounded set, so their maxima are broadcast.
    """
    if bounded_groups is None:
        bounded_groups = list(by) == ["country_name"]
    top = keep_group_max(counts, by, value, bounded_groups)
    return top.groupBy(*by).agg(
        F.array_join(F.array_sort(F.collect_list(term_col)), ", ").alias(out_col),
        F.max(value).alias(value),
    )


def top_rank1_terms(wide: DataFrame, term_col: str = "translate") -> DataFrame:
    """Per country, the terms most often ranked first, ties listed together."""
    counts = rank1_term_counts(wide, term_col)
    return tied_top_terms(counts, ["country_name"], term_col).select(
        "country_name", "top_terms", "count")


def paginate(ranked: DataFrame, page_size: int = 6) -> DataFrame:
    """Order countries by count descending then name, numbering positions and pages.

    There is one row per country, a bounded set, so one ordered window is fine.
    """
    w = Window.orderBy(F.desc("count"), F.asc("country_name"))
    return (ranked.withColumn("position", F.row_number().over(w))
            .withColumn("page", F.ceil(F.col("position") / F.lit(page_size)).cast("int")))


def term_spread(wide: DataFrame, term_col: str = "final_term") -> DataFrame:
    """Rows per (term, country) at any rank: where each grouped term was searched."""
    return count_rows(wide, [term_col, "country_name"])


def most_common_value(df: DataFrame, col: str) -> DataFrame:
    """One row: the non-null value with the most rows, ties to the smallest by code point."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.min_by(F.col(col), F.struct(-F.col("n"), F.col(col))).alias(col))


def term_popularity(wide: DataFrame, term: DataFrame | str, term_col: str = "final_term") -> DataFrame:
    """Rows per country for one term, at any rank, ordered by count ascending then name.

    ``term`` is a literal or a one-row DataFrame holding the term in ``term_col``.
    """
    if isinstance(term, str):
        rows = wide.where(F.col(term_col) == F.lit(term))
    else:
        rows = wide.join(term.select(term_col), term_col, "left_semi")
    counts = count_rows(rows, ["country_name"])
    w = Window.orderBy(F.asc("count"), F.asc("country_name"))
    return counts.withColumn("position", F.row_number().over(w))
