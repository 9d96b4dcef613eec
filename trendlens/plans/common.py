"""Shared building blocks of the ready-made jobs: inputs and the frames derived from them.

Each job takes a folder holding the Parquet tables and builds one lazy plan;
these helpers keep the derivations (cleaned rows, wide rows, star, drill-down
rows) identical across jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from trendlens.operators import cleaning, star
from trendlens.sources.tables import read_table


def trends(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trend_rows")


def aliases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "region_aliases")


def term_groups(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "term_groups")


def countries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "country_reference")


def stop_words(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stop_words")


def boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Boundary features, one row per feature; exact copies of a feature collapse to one."""
    return read_table(spark, folder, "boundary_features").dropDuplicates(["feature_pos"])


def cleaned(spark: SparkSession, folder: str, squash_before_lookup: bool = False) -> DataFrame:
    return cleaning.clean_trends(trends(spark, folder), aliases(spark, folder), squash_before_lookup)


def wide(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows with term groups attached: every row, repeats included, any rank."""
    return cleaning.with_term_groups(cleaned(spark, folder), term_groups(spark, folder))


def star_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four star projections of the wide rows; the region dimension is cleaned after deduplication."""
    tables = star.build_star(wide(spark, folder))
    tables["regions"] = cleaning.region_dimension(trends(spark, folder), aliases(spark, folder))
    return tables


def star_view(spark: SparkSession, folder: str) -> DataFrame:
    return star.star_view(star_tables(spark, folder))


def remapped(spark: SparkSession, folder: str) -> DataFrame:
    """The drill-down's rows: star_view with final region names from the cleaned rows."""
    mapping = cleaning.region_mapping_from_rows(trends(spark, folder), aliases(spark, folder), na_as_null=True)
    return star.remap_regions(star_view(spark, folder), mapping)


def region_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct (country_name, region_name_final) of :func:`remapped`, without building its rows."""
    rows = trends(spark, folder)
    ranked = (rows.where(F.col("rank").between(1, 5) & F.col("term").isNotNull()).select("region_name", "country_code").distinct()
              .where(F.col("region_name").isNotNull()))
    named = ranked.join(rows.select("country_code", "country_name").distinct(), "country_code")
    mapping = cleaning.region_mapping_from_rows(rows, aliases(spark, folder), na_as_null=True)
    return (named.join(mapping, ["country_name", "region_name"], "left")
            .where(F.col("country_name").isNotNull()).select("country_name", "region_name_final").distinct())


def non_null(df: DataFrame, *cols: str) -> DataFrame:
    for c in cols:
        df = df.where(F.col(c).isNotNull())
    return df


# DuckDB SQL building blocks that state the derived frames over the raw tables
# (registered as views under their names). Tests compose them into statements
# of each job's result and compare.

_DUCK_DATE = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
              "AND substr({c}, 1, 4) <> '0000' THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END")

_DUCK_WHITESPACE = (r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
                    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")

_DUCK_ADMIN = (r"(?i)\b(?:County|Province|State of|State|Governorate|Region|Special Region|"
               r"District|City|Prefecture|Oblast)\b")

CLEANED_ROWS_CTE = f"""
cleaned_base AS (
    SELECT country_name, country_code, region_name, region_code, term, translate,
           {_DUCK_DATE.format(c='week')} AS week,
           {_DUCK_DATE.format(c='refresh_date')} AS refresh_date,
           rank, score,
           regexp_replace(regexp_replace(region_name, '{_DUCK_ADMIN}', '', 'g'), '\\\\s+', '', 'g')
               AS region_name_cleaned
    FROM trend_rows
), alias_lookup AS (
    SELECT alias, min(target) AS target FROM region_aliases GROUP BY alias
), cleaned AS (
    SELECT c.*,
           regexp_replace(coalesce(a.target, c.region_name_cleaned), '{_DUCK_WHITESPACE}', '', 'g')
               AS region_name_final
    FROM cleaned_base c LEFT JOIN alias_lookup a ON c.region_name_cleaned = a.alias
)"""

WIDE_ROWS_CTE = CLEANED_ROWS_CTE + """, wide AS (
    SELECT c.*, g.normalized_term, coalesce(g.normalized_term, c.translate) AS final_term
    FROM cleaned c LEFT JOIN term_groups g ON c.translate = g.translate
)"""

STAR_VIEW_CTE = WIDE_ROWS_CTE + """, s_countries AS (
    SELECT DISTINCT country_code, country_name FROM wide
), s_regions AS (
    SELECT DISTINCT region_name, country_code, region_name_cleaned, region_name_final FROM wide
), s_terms AS (
    SELECT DISTINCT term, translate, final_term FROM wide
), s_trends AS (
    SELECT DISTINCT term, region_name, country_code, week, score, refresh_date, rank FROM wide
), star_view AS (
    SELECT c.country_name, c.country_code, r.region_name, r.region_name_final,
           m.term, m.translate, t.week, t.rank
    FROM s_trends t
    JOIN s_countries c ON t.country_code = c.country_code
    JOIN s_regions r ON t.region_name = r.region_name AND t.country_code = r.country_code
    JOIN s_terms m ON t.term = m.term
    WHERE t.rank BETWEEN 1 AND 5
)"""

REMAPPED_ROWS_CTE = STAR_VIEW_CTE + """, region_map AS (
    SELECT DISTINCT country_name, region_name, NULLIF(region_name_final, 'NA') AS region_name_final
    FROM cleaned
), remapped AS (
    SELECT v.country_name, v.country_code, v.region_name, m.region_name_final,
           v.term, v.translate, v.week, v.rank
    FROM star_view v LEFT JOIN region_map m
      ON v.country_name = m.country_name AND v.region_name = m.region_name
)"""
