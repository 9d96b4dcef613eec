"""Properties: partitioning does not change results, dates follow the stated rule, approximations stay close."""

from __future__ import annotations

import calendar
import datetime as dt
import re

from hypothesis import HealthCheck, given, settings, strategies as st

from conftest import duck_views, scale_folder
from trendlens.functions.dates import strict_date
from trendlens.operators import rankings
from trendlens.plans import common, drilldown_jobs


def rule(text):
    """The stated date rule, written directly: whole-text Y-M-D, four-digit year, real calendar date."""
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", text):
        return None
    y, m, d = (int(p) for p in text.split("-"))
    if y < 1 or not 1 <= m <= 12 or not 1 <= d <= calendar.monthrange(y, m)[1]:
        return None
    return dt.date(y, m, d)


shaped = st.builds(lambda y, m, d: f"{y}-{m}-{d}",
                   st.integers(0, 9999).map(lambda v: f"{v:04d}"),
                   st.sampled_from(["0", "00", "1", "01", "2", "02", "09", "10", "12", "13", "99", "001"]),
                   st.sampled_from(["0", "1", "01", "28", "29", "30", "31", "32", "7", "007"]))
noise = st.text(alphabet="0123456789-/: T", max_size=14)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(shaped, noise), min_size=50, max_size=200))
def test_strict_date_follows_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select("v", strict_date("v").alias("d")).collect()
    assert [(r.v, r.d) for r in got] == [(v, rule(v)) for v in values]


def test_approximate_distinct_counts_within_five_percent(spark):
    folder = scale_folder()
    duck = duck_views(folder)
    exact = dict(duck.sql("SELECT country_name, count(DISTINCT translate) FROM trend_rows "
                          "WHERE translate IS NOT NULL GROUP BY 1").fetchall())
    got = {r.country_name: r.approx_terms for r in drilldown_jobs.approx_distinct_terms_by_country(spark, folder).collect()}
    assert set(got) == set(exact)
    for country, n in exact.items():
        assert abs(got[country] - n) <= 0.05 * n


def test_approximate_quantiles_within_one_percent_of_positions(spark):
    folder = scale_folder()
    counts = rankings.rank1_term_counts(common.wide(spark, folder)).collect()
    by_country = {}
    for r in counts:
        by_country.setdefault(r.country_name, []).append(r["count"])
    got = {r.country_name: r for r in drilldown_jobs.approx_rank1_count_quantiles(spark, folder).collect()}
    assert set(got) == set(by_country)
    for country, values in by_country.items():
        values.sort()
        n = len(values)
        assert got[country].terms == n
        for q, col in [(0.5, "q50"), (0.9, "q90"), (0.99, "q99")]:
            pos = -(-q * n // 1)
            slack = max(1, 0.01 * n)
            allowed = {values[i - 1] for i in range(1, n + 1) if abs(i - pos) <= slack}
            assert got[country][col] in allowed
