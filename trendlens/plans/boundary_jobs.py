"""Boundary jobs: region keys, best matches and their audit, resolution, and region panels."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, functions as F

from trendlens.functions.keys import with_match_key
from trendlens.functions.regions import strip_admin_words
from trendlens.operators import cleaning, drilldown, matching, words
from trendlens.plans import common
from trendlens.runtime import run_folder
from trendlens.sources.sinks import replace_table

SLICE_COUNTRY = "India"


def _names(spark: SparkSession, folder: str) -> DataFrame:
    return matching.boundary_names(common.boundaries(spark, folder))


def boundary_region_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's boundary features in file order with name, squashed name and match key."""
    return _names(spark, folder).select("iso3", "position", "name_1", "name_nospace", "match_key")


def region_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """The boundary feature of every delivered region, so that new countries need no hand-written aliases."""
    regions = (common.trends(spark, folder).select("country_name", "region_code", "region_name").distinct()
               .withColumn("region_name_cleaned", strip_admin_words("region_name")))
    return matching.region_crosswalk(regions, common.boundaries(spark, folder), common.countries(spark, folder))


def boundary_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return matching.boundary_key_collisions(_names(spark, folder)).select(
        "iso3", "match_key", "features", "kept_name")


def region_match_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Match keys of the distinct cleaned data names and of the distinct boundary names."""
    mapping = cleaning.region_mapping_from_rows(common.trends(spark, folder), common.aliases(spark, folder))
    data = (mapping.where(F.col("region_name_final").isNotNull())
            .select(F.lit("data").alias("source"), F.col("region_name_final").alias("name")).distinct())
    bound = (common.boundaries(spark, folder)
             .select(F.lit("boundary").alias("source"), F.col("properties.NAME_1").alias("name")).distinct())
    return with_match_key(data.unionByName(bound), "name").select("source", "name", "match_key")


def _best(spark: SparkSession, folder: str, squash_before_lookup: bool = False) -> DataFrame:
    data = cleaning.region_mapping_from_rows(common.trends(spark, folder), common.aliases(spark, folder),
                                             squash_before_lookup=squash_before_lookup)
    return matching.best_boundary_match(data, _names(spark, folder), common.countries(spark, folder))


def best_boundary_match(spark: SparkSession, folder: str) -> DataFrame:
    return _best(spark, folder)


def poor_region_matches(spark: SparkSession, folder: str) -> DataFrame:
    return matching.poor_region_matches(_best(spark, folder))


def poor_region_matches_squashed(spark: SparkSession, folder: str) -> DataFrame:
    """Poor matches when whitespace is removed before the alias lookup."""
    return matching.poor_region_matches(_best(spark, folder, squash_before_lookup=True))


def poor_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    return matching.poor_match_counts(matching.poor_region_matches(_best(spark, folder)))


def _resolved(spark: SparkSession, folder: str, rows: DataFrame | None = None,
              keys: DataFrame | None = None) -> DataFrame:
    rows = rows if rows is not None else common.region_pairs(spark, folder)
    return matching.resolve_regions(_names(spark, folder), rows, common.countries(spark, folder), keys=keys)


def resolve_boundary_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Every boundary region resolved to data: exact key, else fuzzy at 0.8, else all regions."""
    return _resolved(spark, folder).select("iso3", "position", "name_1", "match_kind", "data_key", "score")


def boundary_region_metrics(rows: DataFrame, resolved: DataFrame, keys: DataFrame | None = None,
                            term_col: str = "translate") -> DataFrame:
    """The drill-down panel of every resolved feature, from per-key and per-country aggregates.

    A feature's slice is its country's rows with the resolved key (or all of
    them), so metrics are computed once per (country, key) and once per
    country and joined to the features, instead of copying rows per feature.
    """
    keyed = matching.with_data_key(rows, keys)
    kb = ["country_name", "data_key"]
    by_key = drilldown.panel(keyed, kb, term_col, with_regions=False)
    cb = ["country_name"]
    by_country = drilldown.panel(rows, cb, term_col)
    cols = ["country_name", "iso3", "position", "match_kind", "unique_rank1_terms", "total_terms",
            "regions_selected", "top_term", "top_term_count"]
    keyed_part = (resolved.where(F.col("match_kind") != F.lit("all"))
                  .join(by_key, kb, "left").withColumn("regions_selected", F.lit(1).cast("bigint")))
    all_part = resolved.where(F.col("match_kind") == F.lit("all")).drop("data_key").join(by_country, cb, "left")
    return keyed_part.select(*cols).unionByName(all_part.select(*cols))


def key_metrics_by_boundary_region(spark: SparkSession, folder: str) -> DataFrame:
    rows = common.remapped(spark, folder)
    keys = matching.data_keys(common.region_pairs(spark, folder))
    return boundary_region_metrics(rows, _resolved(spark, folder, rows, keys), keys).drop("country_name")


def drilldown_selected_weeks(spark: SparkSession, folder: str, first: str = "2025-01-01", last: str = "2025-12-31",
                             translated: bool = False, target: str | None = None) -> DataFrame:
    """The drill-down page for the weeks from ``first`` to ``last``: a panel per country and boundary region.

    A country's own panel has position 0. Best term ranks and word counts for
    the same weeks are written beside the panels. By default terms are shown in
    their original language, except words of countries with another script.
    """
    target, by = target or run_folder(spark, "selected-weeks"), ["country_name"]
    weeks = common.remapped(spark, folder).where(F.col("week").between(F.to_date(F.lit(first)), F.to_date(F.lit(last))))
    rows = replace_table(weeks, posixpath.join(target, "rows"))
    term = drilldown.display_term(translated)
    replace_table(drilldown.best_term_ranks(rows, by, term), posixpath.join(target, "best_term_ranks"))
    latin = common.countries(spark, folder).select("country_name", "latin_script")
    cloud = rows.join(F.broadcast(latin), "country_name", "left").withColumn(
        "cloud_text", drilldown.cloud_term(F.coalesce("latin_script", F.lit(False)), translated))
    replace_table(words.word_counts(cloud, by, "cloud_text", common.stop_words(spark, folder)),
                  posixpath.join(target, "word_counts"))
    keys = matching.data_keys(rows)
    regions = boundary_region_metrics(rows, _resolved(spark, folder, rows, keys), keys, term).drop("iso3")
    countries = drilldown.panel(rows, by, term).select(
        "*", F.lit(0).alias("position"), F.lit("all").alias("match_kind")).select(*regions.columns)
    return replace_table(countries.unionByName(regions), posixpath.join(target, "panels"))


def region_slice(spark: SparkSession, folder: str, country: str = SLICE_COUNTRY,
                 weeks: list[str] | None = None, position: int = 1) -> DataFrame:
    """Drill-down rows of one country, some weeks (all by default) and one picked boundary region."""
    rows = common.remapped(spark, folder).where(F.col("country_name") == F.lit(country))
    if weeks is not None:
        rows = rows.where(F.col("week").isin([F.to_date(F.lit(w)) for w in weeks]) if weeks else F.lit(False))
    picked = _resolved(spark, folder, rows).where(
        (F.col("country_name") == F.lit(country)) & (F.col("position") == F.lit(position)))
    out = matching.slice_for_resolution(rows, picked)
    return out.select("country_name", "country_code", "region_name", "region_name_final",
                      "term", "translate", "week", "rank", "match_kind")


def region_highlight(spark: SparkSession, folder: str, iso3: str = "IND",
                     selected: str | None = None, selected_position: int | None = 1) -> DataFrame:
    """Map shading of one country's features; by default the file's first feature is selected."""
    return matching.region_highlight(_names(spark, folder), iso3, selected, selected_position)
