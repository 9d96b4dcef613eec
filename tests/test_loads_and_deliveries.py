"""Loads that set bad rows aside, jobs started from delivered files, and panels of selected weeks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import as_multiset, scale_folder
from trendlens.operators import cleaning
from trendlens.plans import boundary_jobs, common, delivery_jobs, stream_jobs
from trendlens.sources import csv_files, geojson
from trendlens.sources.tables import read_table


def write_plain_boundaries(spark, folder):
    """Boundary files as delivered, each under its own name."""
    geojson.write_feature_collections(common.boundaries(spark, scale_folder()), folder + "/written")
    os.mkdir(folder + "/plain")
    for place in os.listdir(folder + "/written"):
        if place.startswith("file_name="):
            part = next(p for p in os.listdir(f"{folder}/written/{place}") if p.startswith("part-"))
            os.link(f"{folder}/written/{place}/{part}", f"{folder}/plain/{place.removeprefix('file_name=')}")


def test_panels_from_delivered_files(spark, tmp_folder):
    trends = common.trends(spark, scale_folder())
    csv_files.write_csv(trends.select(*reversed(trends.columns)), tmp_folder + "/trends")
    csv_files.write_csv(common.term_groups(spark, scale_folder()).select("normalized_term", "translate"), tmp_folder + "/groups")
    write_plain_boundaries(spark, tmp_folder)
    aliases, countries = common.aliases(spark, scale_folder()), common.countries(spark, scale_folder())
    files = [tmp_folder + "/trends", tmp_folder + "/groups", tmp_folder + "/plain"]
    got = delivery_jobs.panels_from_files(spark, *files, aliases, countries, tmp_folder + "/tables")
    read = read_table(spark, tmp_folder + "/tables", "boundary_features")
    assert {r[0] for r in read.select("file_name").distinct().collect()} == set(os.listdir(tmp_folder + "/plain"))
    groups = read_table(spark, tmp_folder + "/tables", "term_groups")
    assert groups.join(common.term_groups(spark, scale_folder()), ["translate", "normalized_term"]).count() > 0
    # Panels of countries without null tokens equal those made from the tables.
    want = as_multiset(boundary_jobs.key_metrics_by_boundary_region(spark, scale_folder()).where("iso3 = 'IND'").collect())
    assert as_multiset(got.where("iso3 = 'IND'").collect()) == want and want
    assert csv_files.read_cleaned_csv(spark, tmp_folder + "/tables/cleaned_csv").count() == trends.count()
    csv_files.write_csv(trends.drop("rank"), tmp_folder + "/short")
    with pytest.raises(ValueError, match="rank"):
        csv_files.read_trends_csv(spark, tmp_folder + "/short")


def test_a_table_without_a_declared_column_is_refused(spark, tmp_folder):
    common.aliases(spark, scale_folder()).drop("target").write.parquet(tmp_folder + "/region_aliases.parquet")
    with pytest.raises(ValueError, match="target"):
        common.aliases(spark, tmp_folder)


def test_panels_of_selected_weeks(spark, tmp_folder):
    rows = common.remapped(spark, scale_folder()).where(F.year("week") == 2025).collect()
    got = boundary_jobs.drilldown_selected_weeks(spark, scale_folder(), target=tmp_folder).collect()
    for country in {r["country_name"] for r in rows}:
        own = [r for r in rows if r["country_name"] == country]
        count = {}
        for r in own:
            count[r["term"]] = count.get(r["term"], 0) + 1
        top = min(count, key=lambda t: (-count[t], t))
        panel = next(r for r in got if r["country_name"] == country and r["position"] == 0)
        assert tuple(panel)[2:] == ("all", len({r["term"] for r in own if r["rank"] == 1}), len(count),
                                    len({r["region_name_final"] for r in own} - {None}), top, count[top])
    assert {r["position"] for r in got} > {0, 1}
    assert spark.read.parquet(tmp_folder + "/best_term_ranks").count() > 0 and spark.read.parquet(tmp_folder + "/word_counts").count() > 0
    none = boundary_jobs.drilldown_selected_weeks(spark, scale_folder(), "1999-01-01", "1999-12-31", target=tmp_folder + "/none")
    assert none.count() == 0


def test_region_pairs_equal_those_of_the_drill_down_rows(spark):
    pairs = common.remapped(spark, scale_folder()).select("country_name", "region_name_final").distinct()
    assert as_multiset(common.region_pairs(spark, scale_folder()).collect()) == as_multiset(pairs.collect())


def test_streams_read_tables_in_parts_and_leave_no_staging(spark, tmp_folder):
    for name in ("region_aliases", "term_groups", "trend_rows"):
        read_table(spark, scale_folder(), name).repartition(3).write.parquet(f"{tmp_folder}/{name}.parquet")
    for job in (stream_jobs.stream_dedup_trend_rows, stream_jobs.stream_latest_refresh, stream_jobs.stream_top_rank1_terms):
        target = f"{tmp_folder}/{job.__name__}"
        assert as_multiset(job(spark, tmp_folder, target).collect()) == as_multiset(job(spark, scale_folder()).collect())
        left = [name for place, names, _ in os.walk(target) for name in names if name.startswith("staged-")]
        assert not left


def test_only_terms_with_unclear_translations_are_looked_up(spark):
    # Made-up terms: clear, never translated, sometimes translated, and translated in two ways.
    rows = spark.createDataFrame([("a", "x"), ("a", "x"), ("b", None), ("c", "y"), ("c", None), ("d", "p"), ("d", "q"), ("d", None)],
                                 "term string, translate string")
    unclear = cleaning.unclear_translations(rows)
    assert {tuple(r) for r in unclear.collect()} == {("c", "y", False), ("d", None, True)}
    filled = cleaning.fill_translations(rows, unclear).where("translate IS NULL")
    assert sorted(r["term"] for r in filled.collect()) == ["b", "d"]
