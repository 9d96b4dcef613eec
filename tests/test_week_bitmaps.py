"""Distinct counts from weekly bitmaps equal those counted over the rows, for any selection of weeks."""

from __future__ import annotations

import datetime
import random

from trendlens.operators import week_bitmaps

SCHEMA = "country_name string, week date, rank int, translate string, region_name_final string"


def test_overlapping_selections_with_more_values_than_a_bitmap_holds(spark, tmp_folder):
    rng = random.Random(5)
    weeks = [datetime.date(2025, 1, 5) + datetime.timedelta(7 * k) for k in range(6)]
    # Made-up rows: over 32,768 terms in country A, which one bitmap can't hold, and a few odd rows.
    rows = [("A", rng.choice(weeks), rng.randint(1, 5), f"term {rng.randrange(60_000)}", f"r{rng.randrange(9)}") for _ in range(90_000)]
    rows += [("B", weeks[0], 1, None, None), ("B", weeks[1], 1, "one", None), (None, weeks[1], 1, "x", "y"), ("B", None, 1, "x", "y")]
    frame = spark.createDataFrame(rows, SCHEMA)
    picked = {"first": weeks[:1], "odd": weeks[::2], "all": weeks, "none": [datetime.date(1999, 1, 3)]}
    selections = spark.createDataFrame([(name, week) for name, some in picked.items() for week in some], "selection string, week date")
    bitmaps = week_bitmaps.write_week_bitmaps(frame, tmp_folder)
    got = {tuple(r) for r in week_bitmaps.metrics_of_selections(bitmaps, selections).collect()}
    want = set()
    for country in "AB":
        for name, some in picked.items():
            held = [r for r in rows if r[0] == country and r[1] in some]
            counts = (len({r[3] for r in held if r[2] == 1} - {None}), len({r[3] for r in held} - {None}), len({r[4] for r in held} - {None}))
            if any(counts):
                want.add((country, name, *counts))
    assert got == want and max(r[3] for r in got) > 1 << 15
    assert bitmaps.where("country_name = 'A' and kind = 'term'").select("bucket").distinct().count() > 1


def test_empty_rows(spark, tmp_folder):
    bitmaps = week_bitmaps.write_week_bitmaps(spark.createDataFrame([], SCHEMA), tmp_folder)
    assert week_bitmaps.metrics_of_selections(bitmaps, spark.createDataFrame([], "selection string, week date")).count() == 0
