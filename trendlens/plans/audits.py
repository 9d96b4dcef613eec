"""Audit and cleaning-inspection jobs over the raw trend rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from trendlens.operators import cleaning, quality
from trendlens.plans import common

STUDY_WEEKS = ["2025-03-16", "2025-03-25"]


def extract_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Read every raw trend row with the declared schema and count them."""
    return common.trends(spark, folder).agg(F.count(F.lit(1)).alias("row_count"))


def quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_audit(common.trends(spark, folder), common.countries(spark, folder))


def null_profile_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_profile(common.cleaned(spark, folder))


def invalid_dates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.invalid_dates(common.trends(spark, folder))


def coerce_trend_dates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.coerce_trend_dates(common.trends(spark, folder))


def date_validity(spark: SparkSession, folder: str) -> DataFrame:
    return quality.date_validity(common.cleaned(spark, folder))


def country_code_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return quality.country_code_mismatches(common.trends(spark, folder), common.countries(spark, folder))


def region_code_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return quality.region_code_mismatches(common.trends(spark, folder))


def distinct_country_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.distinct_values(common.trends(spark, folder), ["country_name", "country_code"])


def country_iso3(spark: SparkSession, folder: str) -> DataFrame:
    codes = common.trends(spark, folder).select("country_code").where(
        F.col("country_code").isNotNull()).distinct()
    return quality.with_iso3(codes, common.countries(spark, folder)).select("country_code", "iso3")


def alias_table_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.alias_table_audit(common.aliases(spark, folder))


def term_group_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.term_group_conflicts(common.term_groups(spark, folder))


def _region_names(spark: SparkSession, folder: str, squash_before_lookup: bool) -> DataFrame:
    names = common.trends(spark, folder).select("region_name").where(
        F.col("region_name").isNotNull()).distinct()
    return cleaning.clean_region_names(names, common.aliases(spark, folder), squash_before_lookup)


def clean_region_names(spark: SparkSession, folder: str) -> DataFrame:
    """Default cleaning of each distinct region name: alias lookup before whitespace removal."""
    return _region_names(spark, folder, False)


def clean_region_names_squashed(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaning with whitespace removed before the alias lookup."""
    return _region_names(spark, folder, True)


def region_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (country_name, region_name, region_name_final) of the cleaned rows."""
    return cleaning.region_mapping_from_rows(common.trends(spark, folder), common.aliases(spark, folder))


def study_subset(spark: SparkSession, folder: str, weeks=STUDY_WEEKS, max_rank: int = 5) -> DataFrame:
    """Cleaned rows cut to the studied top ranks and weeks (weeks as written by the study)."""
    rows = common.cleaned(spark, folder)
    return rows.where(F.col("rank").between(1, max_rank)
                      & F.col("week").isin([F.to_date(F.lit(w)) for w in weeks]))


def translation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Terms whose translation is missing in some rows or differs between them, to check before a load."""
    terms = common.trends(spark, folder).groupBy("term").agg(
        F.array_sort(F.collect_set("translate")).alias("translations"),
        F.count_if(F.col("translate").isNull()).alias("missing_rows"), F.count(F.lit(1)).alias("total_rows"))
    return terms.where((F.col("missing_rows") > 0) | (F.size("translations") > 1))


# DuckDB SQL stating each audit's result over the raw tables; tests compare.
_VALID = ("coalesce(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
          "AND substr({c}, 1, 4) <> '0000' AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL, false)")

EXTRACT_TRENDS_SQL = "SELECT CAST(count(*) AS BIGINT) AS row_count FROM trend_rows"

_RAW_COLUMNS = ["country_name", "country_code", "region_name", "region_code", "term",
                "translate", "week", "refresh_date", "rank", "score"]

_AUDIT_PARTS = (
    [f"SELECT 'null' AS \"check\", '{c}' AS column_name, "
     f"CAST(count_if({c} IS NULL) AS BIGINT) AS failing_rows FROM r" for c in _RAW_COLUMNS]
    + [f"SELECT 'invalid_date', '{c}', CAST(count_if(NOT {_VALID.format(c=c)}) AS BIGINT) FROM r"
       for c in ["week", "refresh_date"]]
    + ["SELECT 'country_code_mismatch', 'country_code', "
       "CAST(count_if(NOT coalesce(country_code = country_code_ref, false)) AS BIGINT) FROM r",
       "SELECT 'region_code_mismatch', 'region_code', "
       "CAST(count_if(NOT coalesce(substr(region_code, 1, 2) = country_code, false)) AS BIGINT) FROM r"]
)

QUALITY_AUDIT_SQL = (
    "WITH r AS (SELECT t.*, c.country_code AS country_code_ref FROM trend_rows t "
    "LEFT JOIN country_reference c ON t.country_name = c.country_name)\n"
    + "\nUNION ALL\n".join(_AUDIT_PARTS))

NULL_PROFILE_CLEANED_SQL = "WITH " + common.CLEANED_ROWS_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count_if({c} IS NULL) AS BIGINT) AS nulls FROM cleaned"
    for c in ["country_name", "country_code", "region_name", "region_code", "term", "translate",
              "week", "refresh_date", "rank", "score", "region_name_cleaned", "region_name_final"])

INVALID_DATES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS raw_value, CAST(count(*) AS BIGINT) AS rows "
    f"FROM trend_rows WHERE NOT {_VALID.format(c=c)} GROUP BY {c}" for c in ["week", "refresh_date"])

COERCE_TREND_DATES_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{c}' AS column_name, {c} AS raw_value, "
    f"CASE WHEN {_VALID.format(c=c)} THEN CAST(strptime({c}, '%Y-%m-%d') AS DATE) END AS parsed "
    f"FROM trend_rows WHERE {c} IS NOT NULL" for c in ["week", "refresh_date"])

DATE_VALIDITY_SQL = "WITH " + common.CLEANED_ROWS_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL) = 0 AS all_valid, "
    f"CAST(count_if({c} IS NULL) AS BIGINT) AS invalid_entries FROM cleaned" for c in ["week", "refresh_date"])

COUNTRY_CODE_MISMATCHES_SQL = """
SELECT t.country_name, t.country_code, c.country_code AS country_code_ref, CAST(count(*) AS BIGINT) AS rows
FROM trend_rows t LEFT JOIN country_reference c ON t.country_name = c.country_name
WHERE NOT coalesce(t.country_code = c.country_code, false)
GROUP BY t.country_name, t.country_code, c.country_code
"""

REGION_CODE_MISMATCHES_SQL = """
SELECT country_code, region_code, CAST(count(*) AS BIGINT) AS rows FROM trend_rows
WHERE NOT coalesce(substr(region_code, 1, 2) = country_code, false)
GROUP BY country_code, region_code
"""

DISTINCT_COUNTRY_VALUES_SQL = """
SELECT 'country_name' AS column_name, country_name AS value, CAST(count(*) AS BIGINT) AS rows
FROM trend_rows GROUP BY country_name
UNION ALL
SELECT 'country_code', country_code, CAST(count(*) AS BIGINT) FROM trend_rows GROUP BY country_code
"""

COUNTRY_ISO3_SQL = """
SELECT d.country_code, r.iso3
FROM (SELECT DISTINCT country_code FROM trend_rows WHERE country_code IS NOT NULL) d
LEFT JOIN (SELECT country_code, min(iso3) AS iso3 FROM country_reference GROUP BY country_code) r
  ON upper(d.country_code) = r.country_code
"""

TERM_GROUP_CONFLICTS_SQL = """
SELECT translate, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT normalized_term) AS BIGINT) AS targets
FROM term_groups GROUP BY translate HAVING count(*) > 1
"""

ALIAS_TABLE_AUDIT_SQL = r"""
WITH a AS (
    SELECT alias, count(*) AS n,
           bool_or(target IN (SELECT alias FROM region_aliases)) AS target_is_key,
           bool_or(coalesce(target = 'NA', false)) AS target_na
    FROM region_aliases GROUP BY alias
)
SELECT alias, 'duplicate_key' AS problem FROM a WHERE n > 1
UNION ALL SELECT alias, 'key_has_whitespace' FROM a
  WHERE regexp_matches(alias, '[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]')
UNION ALL SELECT alias, 'target_is_key' FROM a WHERE target_is_key
UNION ALL SELECT alias, 'target_na' FROM a WHERE target_na
"""

REGION_MAPPING_SQL = "WITH " + common.CLEANED_ROWS_CTE + \
    "\nSELECT DISTINCT country_name, region_name, region_name_final FROM cleaned"

CLEAN_REGION_NAMES_SQL = "WITH " + common.CLEANED_ROWS_CTE + \
    "\nSELECT DISTINCT region_name, region_name_cleaned, region_name_final FROM cleaned " \
    "WHERE region_name IS NOT NULL"

STUDY_SUBSET_SQL = "WITH " + common.CLEANED_ROWS_CTE + \
    "\nSELECT * FROM cleaned WHERE rank BETWEEN 1 AND 5 " \
    "AND week IN (DATE '2025-03-16', DATE '2025-03-25')"

CLEAN_REGION_NAMES_SQUASHED_SQL = ("WITH " + common.CLEANED_ROWS_CTE.split(", alias_lookup AS")[0] + """
, alias_lookup AS (SELECT alias, min(target) AS target FROM region_aliases GROUP BY alias)
SELECT DISTINCT c.region_name, c.region_name_cleaned,
       coalesce(a.target, regexp_replace(c.region_name_cleaned, '""" + common._DUCK_WHITESPACE + """', '', 'g'))
           AS region_name_final
FROM cleaned_base c LEFT JOIN alias_lookup a
  ON regexp_replace(c.region_name_cleaned, '""" + common._DUCK_WHITESPACE + """', '', 'g') = a.alias
WHERE c.region_name IS NOT NULL
""")

TRANSLATION_AUDIT_SQL = """
SELECT term, coalesce(list_sort(list(DISTINCT translate) FILTER (translate IS NOT NULL)), []) AS translations,
       CAST(count_if(translate IS NULL) AS BIGINT) AS missing_rows, CAST(count(*) AS BIGINT) AS total_rows
FROM trend_rows GROUP BY term HAVING count_if(translate IS NULL) > 0 OR count(DISTINCT translate) > 1
"""
