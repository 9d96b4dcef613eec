"""Unit tests of cleaning, date, match-key and similarity rules on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trendlens.functions.dates import strict_date
from trendlens.functions.keys import match_key
from trendlens.functions.similarity import best_choice_for_name, ratio, round_score
from trendlens.operators.matching import resolve_regions
from trendlens.operators.cleaning import clean_region_names, clean_trends, with_term_groups
from trendlens.schemas import TREND_ROWS

ALIASES = [("Bavaria", "Bayern"), ("LowerSaxony", "Niedersachsen"), ("North", "HaZafon"),
           ("England", "NA"), ("Flanders", "Vlaanderen"), ("Brussels", "Bruxelles")]

# region_name -> (cleaned, final by default, final with whitespace removed before lookup)
REGIONS = {
    "Bavaria": ("Bavaria", "Bayern", "Bayern"),
    "bavaria": ("bavaria", "bavaria", "bavaria"),
    "Lower Saxony": ("Lower Saxony", "LowerSaxony", "Niedersachsen"),
    "North District": ("North ", "North", "HaZafon"),
    "State of São Paulo": (" São Paulo", "SãoPaulo", "SãoPaulo"),
    "Special Region of Yogyakarta": (" of Yogyakarta", "ofYogyakarta", "ofYogyakarta"),
    "Mexico CITY": ("Mexico ", "Mexico", "Mexico"),
    "Statesboro": ("Statesboro", "Statesboro", "Statesboro"),
    "England": ("England", "NA", "NA"),
    "Nord Region\tx": ("Nord \tx", "Nordx", "Nordx"),
    "Back\\sslash": ("Backlash", "Backlash", "Backlash"),
}


@pytest.fixture(scope="module")
def aliases(spark):
    return spark.createDataFrame(ALIASES, "alias string, target string")


@pytest.mark.parametrize("squash", [False, True])
def test_region_cleaning_both_modes(spark, aliases, squash):
    names = spark.createDataFrame([(n,) for n in REGIONS] + [(None,)], "region_name string")
    got = {r.region_name: (r.region_name_cleaned, r.region_name_final)
           for r in clean_region_names(names, aliases, squash).collect()}
    for name, (cleaned, default_final, squashed_final) in REGIONS.items():
        assert got[name] == (cleaned, squashed_final if squash else default_final), name
    assert got[None] == (None, None)


def test_default_and_squashed_agree_without_inner_whitespace(spark, aliases):
    names = spark.createDataFrame([(n,) for n in REGIONS], "region_name string")
    default = {r.region_name: r for r in clean_region_names(names, aliases, False).collect()}
    squashed = {r.region_name: r for r in clean_region_names(names, aliases, True).collect()}
    for name, row in default.items():
        if not any(ch.isspace() for ch in row.region_name_cleaned):
            assert row.region_name_final == squashed[name].region_name_final


def test_strict_dates(spark):
    cases = {"2025-03-16": dt.date(2025, 3, 16), "2025-3-6": dt.date(2025, 3, 6),
             "2024-02-29": dt.date(2024, 2, 29), "2025-02-30": None, "03/16/25": None,
             "2025-03-16 10:00:00": None, "2025": None, "": None, " 2025-03-16": None,
             "2025/03/16": None, "0000-01-01": None, "2025-003-16": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.d for r in df.select("v", strict_date("v").alias("d")).collect()}
    assert got == cases


def test_cleaning_keeps_rows_and_is_idempotent(spark, aliases):
    # Made-up trend rows, including an exact repeat and bad dates.
    rows = [("Belgium", "BE", "Flanders", "BE-VLG", "weer", "weather", "2025-03-16", "2025-03-30", 1, 100.0),
            ("Belgium", "BE", "Flanders", "BE-VLG", "weer", "weather", "2025-03-16", "2025-03-30", 1, 100.0),
            ("Germany", "DE", "Lower Saxony", "AT-9", "wetter", "weather", "2025-02-30", "3/30/25", 2, None),
            ("Atlantis", "XX", None, None, "xyz", None, None, "2025-03-30", 1, 5.0)]
    df = spark.createDataFrame(rows, TREND_ROWS)
    once = clean_trends(df, aliases)
    assert once.count() == 4
    again = once.select(*[F.col(c).cast("string").alias(c) if c in ("week", "refresh_date") else F.col(c)
                          for c in TREND_ROWS.fieldNames()])
    twice = clean_trends(again, aliases)
    cleaned_cols = ["week", "refresh_date", "region_name_cleaned", "region_name_final"]
    assert sorted(map(repr, twice.select(cleaned_cols).collect())) == \
        sorted(map(repr, once.select(cleaned_cols).collect()))


def test_term_groups_multiply_and_fall_back(spark):
    df = spark.createDataFrame([("a", "soccer"), ("b", "weather"), ("c", None)], "term string, translate string")
    groups = spark.createDataFrame([("soccer", "football"), ("soccer", "futbol")],
                                   "translate string, normalized_term string")
    got = sorted((r.term, r.final_term) for r in with_term_groups(df, groups).collect())
    assert got == [("a", "football"), ("a", "futbol"), ("b", "weather"), ("c", None)]


def test_match_keys(spark):
    cases = {"São Paulo": "saopaulo", "Valle d'Aosta": "valledaosta", "Łódzkie": "odzkie",
             "Đà Nẵng": "anang", "Sjælland": "sjlland", "ﬁ_x-1": "fi_x1", "東京": "", None: ""}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.k for r in df.select("v", match_key("v").alias("k")).collect()}
    assert got == cases


def test_ratio_values_and_asymmetry():
    assert ratio("Wallonia", "Wallonie") == pytest.approx(0.875)
    assert ratio("Flanders", "Vlaanderen") == pytest.approx(2 / 3)
    assert ratio("abcde", "abcdx") == pytest.approx(0.8)
    assert ratio("tide", "diet") == pytest.approx(0.25)
    assert ratio("diet", "tide") == pytest.approx(0.5)
    assert ratio("", "") == 1.0


def test_best_match_ties(spark):
    df = spark.createDataFrame([("abcde", ["abcdy", "abcdx"])], "n string, c array<string>")
    by_name = df.select(best_choice_for_name("n", "c").alias("m")).first().m
    assert (by_name.choice, by_name.score) == ("abcdx", pytest.approx(0.8))
    names = spark.createDataFrame([("EST", 1, "Abcde", "abcde")], "iso3 string, position int, name_1 string, match_key string")
    countries = spark.createDataFrame([("Estonia", "EST")], "country_name string, iso3 string")
    keys = spark.createDataFrame([("Estonia", "abcdx"), ("Estonia", "abcdy")], "country_name string, data_key string")
    by_key = resolve_regions(names, None, countries, keys=keys).first()
    assert (by_key.match_kind, by_key.data_key, by_key.score) == ("fuzzy", "abcdy", pytest.approx(0.8))


def test_round_score_uses_exact_value(spark):
    df = spark.createDataFrame([(0.0125,), (0.0625,), (0.3125,), (None,)], "s double")
    got = [r.r for r in df.select(round_score("s").alias("r")).collect()]
    assert got == [round(0.0125, 3), round(0.0625, 3), round(0.3125, 3), None]


def test_country_scoped_aliases_win_over_global_ones(spark):
    # Made-up aliases: "Central" means different regions in two countries.
    aliases = spark.createDataFrame(
        [("Central", "CentralRegion", None), ("Central", "Keskus", "Estonia"), ("North", "Nord", None)],
        "alias string, target string, country_name string")
    names = spark.createDataFrame([("Estonia", "Central"), ("Ghana", "Central"), ("Estonia", "North")],
                                  "country_name string, region_name string")
    got = {(r.country_name, r.region_name): r.region_name_final
           for r in clean_region_names(names, aliases).collect()}
    assert got == {("Estonia", "Central"): "Keskus", ("Ghana", "Central"): "CentralRegion",
                   ("Estonia", "North"): "Nord"}
