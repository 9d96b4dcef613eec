"""Tables that jobs write beside the rows they return."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import as_multiset, scale_folder
from trendlens.plans import audits, boundary_jobs, common, drilldown_jobs, global_page, io_jobs


def test_reports_of_the_cleaning_job(spark, tmp_folder):
    folder = scale_folder()
    io_jobs.clean_trends(spark, folder, tmp_folder)
    for name, job in {"null_counts": audits.null_profile_cleaned, "date_validity": audits.date_validity,
                      "country_code_mismatches": audits.country_code_mismatches,
                      "poor_match_counts": boundary_jobs.poor_match_counts}.items():
        written, want = spark.read.parquet(f"{tmp_folder}/{name}"), job(spark, folder)
        assert as_multiset(written.select(*want.columns).collect()) == as_multiset(want.collect())


def test_term_spread_of_the_global_page(spark, tmp_folder):
    global_page.global_stats_page(spark, scale_folder(), tmp_folder)
    want = global_page.term_spread_all_terms(spark, scale_folder())
    written = spark.read.parquet(tmp_folder + "/term_spread").select(*want.columns)
    assert as_multiset(written.collect()) == as_multiset(want.collect())


def test_parts_of_the_country_panels(spark, tmp_folder):
    drilldown_jobs.drilldown_all_countries(spark, scale_folder(), tmp_folder)
    for name, job in {"best_term_ranks": drilldown_jobs.best_term_ranks_by_country,
                      "word_frequencies": drilldown_jobs.word_frequencies_by_country}.items():
        want = job(spark, scale_folder())
        assert as_multiset(spark.read.parquet(f"{tmp_folder}/{name}").select(*want.columns).collect()) == as_multiset(want.collect())
    shading = spark.read.parquet(tmp_folder + "/region_highlight")
    assert shading.count() == common.boundaries(spark, scale_folder()).count() == shading.where("value = 1").count()


def test_approximate_terms_by_region_are_within_five_percent(spark):
    rows = common.non_null(common.cleaned(spark, scale_folder()), "translate", "region_name_final")
    exact = rows.groupBy("country_name", "region_name_final").agg(F.count_distinct("translate").alias("terms"))
    both = exact.join(drilldown_jobs.approx_distinct_terms_by_region(spark, scale_folder()), ["country_name", "region_name_final"])
    assert both.count() == exact.count()
    for row in both.collect():
        assert row["approx_terms"] == pytest.approx(row["terms"], rel=0.05)
