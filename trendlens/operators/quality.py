"""Data-quality reports over trend rows, each returned as a small table.

Every report is one scan with conditional counts (``count_if``) and, where a
reference is needed, a join to the fixed country reference table, which is
a bounded lookup and is broadcast explicitly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from trendlens.functions.dates import is_valid_date_text, strict_date
from trendlens.functions.regions import WHITESPACE_PATTERN

DATE_COLUMNS = ["week", "refresh_date"]


def null_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Nulls per column, exact repeats counted each time: (column_name, nulls)."""
    columns = columns or df.columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], columns, "column_name", "nulls")


def date_texts(df: DataFrame, columns=DATE_COLUMNS) -> DataFrame:
    """The raw date texts as (column_name, raw_value) rows."""
    return df.select(*columns).unpivot([], list(columns), "column_name", "raw_value")


def invalid_dates(df: DataFrame, columns=DATE_COLUMNS) -> DataFrame:
    """Raw date texts that are not strict year-month-day, with occurrences; null is one value."""
    texts = date_texts(df, columns)
    return (texts.where(~is_valid_date_text("raw_value"))
            .groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows")))


def coerce_trend_dates(df: DataFrame, columns=DATE_COLUMNS) -> DataFrame:
    """Each distinct non-null raw date text with the date it parses to (null when invalid)."""
    texts = date_texts(df, columns).where(F.col("raw_value").isNotNull()).distinct()
    return texts.withColumn("parsed", strict_date("raw_value"))


def date_validity(cleaned: DataFrame, columns=DATE_COLUMNS) -> DataFrame:
    """After coercion: per date column, whether every row parsed and how many did not."""
    nulls = null_profile(cleaned, list(columns))
    return nulls.select("column_name", (F.col("nulls") == 0).alias("all_valid"),
                        F.col("nulls").alias("invalid_entries"))


def with_reference_code(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``country_code_ref``: the reference code of the row's exact country name, null if unknown."""
    ref = F.broadcast(countries.select(
        F.col("country_name").alias("_ref_name"), F.col("country_code").alias("country_code_ref")))
    return df.join(ref, df["country_name"] == ref["_ref_name"], "left").drop("_ref_name")


def country_code_matches(code: str = "country_code", ref: str = "country_code_ref") -> Column:
    """True only when both codes are present and equal exactly."""
    return F.coalesce(F.col(code) == F.col(ref), F.lit(False))


def region_code_matches() -> Column:
    """True only when region_code and country_code are present and the first two characters match."""
    return F.coalesce(F.substring("region_code", 1, 2) == F.col("country_code"), F.lit(False))


def country_code_mismatches(trends: DataFrame, countries: DataFrame) -> DataFrame:
    """Distinct (country_name, country_code, country_code_ref) among mismatching rows, with counts."""
    rows = with_reference_code(trends.select("country_name", "country_code"), countries)
    return (rows.where(~country_code_matches())
            .groupBy("country_name", "country_code", "country_code_ref")
            .agg(F.count(F.lit(1)).alias("rows")))


def region_code_mismatches(trends: DataFrame) -> DataFrame:
    """Distinct (country_code, region_code) of rows whose region code does not start with the country code."""
    return (trends.where(~region_code_matches())
            .groupBy("country_code", "region_code").agg(F.count(F.lit(1)).alias("rows")))


def quality_audit(trends: DataFrame, countries: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One report from one scan: nulls per column, invalid dates, code mismatches.

    Rows are (check, column_name, failing_rows).
    """
    columns = columns or trends.columns
    rows = with_reference_code(trends, countries)
    checks: list[tuple[str, str, Column]] = [("null", c, F.col(c).isNull()) for c in columns]
    checks += [("invalid_date", c, ~is_valid_date_text(c)) for c in DATE_COLUMNS]
    checks.append(("country_code_mismatch", "country_code", ~country_code_matches()))
    checks.append(("region_code_mismatch", "region_code", ~region_code_matches()))
    aliases = [f"c{i}" for i in range(len(checks))]
    counts = rows.agg(*[F.count_if(cond).alias(a) for (_, _, cond), a in zip(checks, aliases)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(chk).alias("check"), F.lit(col).alias("column_name"),
                 F.col(a).alias("failing_rows"))
        for (chk, col, _), a in zip(checks, aliases)]))
    return counts.select(stacked.alias("r")).select("r.*")


def distinct_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct values of each column with the rows holding them: (column_name, value, rows)."""
    parts = [df.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(c).alias("column_name"), F.col("value").cast("string"), "rows")
             for c in columns]
    return reduce(DataFrame.unionByName, parts)


def alias_table_audit(aliases: DataFrame) -> DataFrame:
    """Problems of an alias table, one row per (alias, problem).

    duplicate_key: the alias is on more than one row; key_has_whitespace: it
    holds whitespace (a lookup of squashed names can never hit it);
    target_is_key: one of its targets is itself an alias (lookups are not
    chained); target_na: a target is the text NA, which CSV readers turn
    into null.
    """
    keys = aliases.select(F.col("alias").alias("_key")).distinct()
    flagged = aliases.join(keys, aliases["target"] == keys["_key"], "left")
    per_alias = flagged.groupBy("alias").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("_key").isNotNull()).alias("target_is_key"),
        F.max(F.coalesce(F.col("target") == F.lit("NA"), F.lit(False))).alias("target_na"),
    )
    whitespace = F.col("alias").rlike(WHITESPACE_PATTERN)
    problems = F.array(
        F.when(F.col("n") > 1, F.lit("duplicate_key")),
        F.when(whitespace, F.lit("key_has_whitespace")),
        F.when(F.col("target_is_key"), F.lit("target_is_key")),
        F.when(F.col("target_na"), F.lit("target_na")),
    )
    return (per_alias.select("alias", F.explode(problems).alias("problem"))
            .where(F.col("problem").isNotNull()))


def term_group_conflicts(term_groups: DataFrame) -> DataFrame:
    """Translations listed more than once, which would multiply trend rows in the join."""
    return (term_groups.groupBy("translate")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("normalized_term").alias("targets"))
            .where(F.col("rows") > 1))


def with_iso3(df: DataFrame, countries: DataFrame, code_col: str = "country_code") -> DataFrame:
    """Add ``iso3`` for the upper-cased two-letter code; null when the code is unknown."""
    ref = countries.groupBy(F.col("country_code").alias("_ref_code")).agg(F.min("iso3").alias("iso3"))
    return df.join(F.broadcast(ref), F.upper(F.col(code_col)) == ref["_ref_code"], "left") \
             .drop("_ref_code")
