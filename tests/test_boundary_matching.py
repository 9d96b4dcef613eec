"""Boundary matching jobs checked against a brute-force Python version over the same tables."""

from __future__ import annotations

import re
import unicodedata
from difflib import SequenceMatcher

import pytest

from pyspark.sql import functions as F

from conftest import duck_views, odd_folder, scale_folder
from trendlens.functions.similarity import letter_counts, most_ratio, ratio
from trendlens.operators import matching
from trendlens.plans import boundary_jobs, common

FOLDERS = ["sf0.001"] + (["odd"] if odd_folder() else [])


def key(text):
    if text is None:
        return ""
    text = unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode("ascii")
    return re.sub(r"[^A-Za-z0-9_]", "", text).lower()


def ratio(a, b):
    return SequenceMatcher(None, a, b, autojunk=False).ratio()


@pytest.fixture(scope="module", params=FOLDERS)
def world(request):
    folder = scale_folder(request.param) if request.param != "odd" else odd_folder()
    duck = duck_views(folder)
    feats = duck.sql("""SELECT DISTINCT ON (feature_pos) file_name, feature_pos, properties.NAME_1
                        FROM boundary_features""").fetchall()
    files = {}
    for file_name, pos, name in sorted(feats, key=lambda r: (r[0], r[1])):
        iso3 = re.match(r"^gadm41_(.*)_1\.json$", file_name).group(1)
        files.setdefault(iso3, []).append((pos, name))
    countries = dict(duck.sql("SELECT country_name, iso3 FROM country_reference").fetchall())
    cleaned = duck.sql("WITH " + common.CLEANED_ROWS_CTE +
                       " SELECT country_name, region_name_final FROM cleaned").fetchall()
    remapped = duck.sql("WITH " + common.REMAPPED_ROWS_CTE +
                        " SELECT country_name, region_name_final, translate, rank FROM remapped").fetchall()
    return folder, files, countries, cleaned, remapped


def test_best_boundary_match(spark, world):
    folder, files, countries, cleaned, _ = world
    expected = set()
    for country, iso3 in countries.items():
        if iso3 not in files:
            continue
        choices = [n.replace(" ", "") for _, n in files[iso3]]
        names = {f for c, f in cleaned if c == country and f is not None}
        for name in names:
            best = min(choices, key=lambda ch: (-ratio(name, ch), ch))
            expected.add((country, name, best, round(ratio(name, best), 9)))
    got = {(r.country, r.region_in_dataset, r.geojson_best_match, round(r.similarity_score, 9))
           for r in boundary_jobs.best_boundary_match(spark, folder).collect()}
    assert got == expected
    poor = {(c, n, b, round(round(s, 3), 9)) for c, n, b, s in expected if s < 0.8}
    got_poor = {(r.country, r.region_in_dataset, r.geojson_best_match, round(r.similarity_score, 9))
                for r in boundary_jobs.poor_region_matches(spark, folder).collect()}
    assert got_poor == poor


def resolve(files, countries, remapped):
    out = {}
    for country, iso3 in countries.items():
        rows = [r for r in remapped if r[0] == country]
        if iso3 not in files or not rows:
            continue
        cands = sorted({key(r[1]) for r in rows})
        for position, (_, name) in enumerate(files[iso3], start=1):
            k = key(name)
            if k in cands:
                out[(iso3, position)] = (country, name, "exact", k, 1.0)
                continue
            best = max(cands, key=lambda c: (ratio(c, k), c))
            if ratio(best, k) >= 0.8:
                out[(iso3, position)] = (country, name, "fuzzy", best, ratio(best, k))
            else:
                out[(iso3, position)] = (country, name, "all", None, None)
    return out


def test_resolve_and_panels(spark, world):
    folder, files, countries, _, remapped = world
    expected = resolve(files, countries, remapped)
    got = {(r.iso3, r.position): (r.name_1, r.match_kind, r.data_key, r.score)
           for r in boundary_jobs.resolve_boundary_regions(spark, folder).collect()}
    assert set(got) == set(expected)
    for k, (country, name, kind, dkey, score) in expected.items():
        g = got[k]
        assert (g[0], g[1], g[2]) == (name, kind, dkey), k
        assert (g[3] is None and score is None) or g[3] == pytest.approx(score)

    panels = {(r.iso3, r.position): r for r in boundary_jobs.key_metrics_by_boundary_region(spark, folder).collect()}
    assert set(panels) == set(expected)
    for k, (country, _, kind, dkey, _) in expected.items():
        rows = [r for r in remapped if r[0] == country and (kind == "all" or key(r[1]) == dkey)]
        terms = [r[2] for r in rows if r[2] is not None]
        counts = {}
        for t in terms:
            counts[t] = counts.get(t, 0) + 1
        top = min(counts, key=lambda t: (-counts[t], t)) if counts else None
        p = panels[k]
        assert p.unique_rank1_terms == len({r[2] for r in rows if r[3] == 1 and r[2] is not None})
        assert p.total_terms == len(set(terms))
        regions = len({r[1] for r in remapped if r[0] == country and r[1] is not None})
        assert p.regions_selected == (regions if kind == "all" else 1)
        assert (p.top_term, p.top_term_count) == (top, counts.get(top) if top else None)


def test_boundary_names_keys_and_collisions(spark, world):
    folder, files, _, _, _ = world
    names = {(r.iso3, r.position): r for r in boundary_jobs.boundary_region_names(spark, folder).collect()}
    collisions = {}
    for iso3, feats in files.items():
        for position, (pos, name) in enumerate(feats, start=1):
            r = names[(iso3, position)]
            assert (r.name_1, r.name_nospace, r.match_key) == (name, name.replace(" ", "") if name else name, key(name))
            collisions.setdefault((iso3, key(name)), []).append(name)
    expected = {(i, k, len(v), v[-1]) for (i, k), v in collisions.items() if len(v) >= 2}
    got = {tuple(r) for r in boundary_jobs.boundary_key_collisions(spark, folder).collect()}
    assert got == expected


def test_region_highlight_first_feature(spark, world):
    folder, files, _, _, _ = world
    if "IND" not in files:
        pytest.skip("no boundary file for IND")
    feats = files["IND"]
    sel = key(feats[0][1])
    chosen = max(p for p, (_, n) in enumerate(feats, start=1) if key(n) == sel)
    got = {r.position: r.value for r in boundary_jobs.region_highlight(spark, folder).collect()}
    assert got == {p: (1.0 if p == chosen else 0.1) for p in range(1, len(feats) + 1)}


def test_poor_matches_squashed_and_counts(spark, world):
    folder, files, countries, _, _ = world
    from trendlens.plans import audits
    duck = duck_views(folder)
    squashed = {r[0]: r[2] for r in duck.sql(audits.CLEAN_REGION_NAMES_SQUASHED_SQL).fetchall()}
    trend_regions = duck.sql("SELECT DISTINCT country_name, region_name FROM trend_rows "
                             "WHERE region_name IS NOT NULL").fetchall()
    expected = set()
    for country, iso3 in countries.items():
        if iso3 not in files:
            continue
        choices = [n.replace(" ", "") for _, n in files[iso3]]
        names = {squashed[r] for c, r in trend_regions if c == country and squashed.get(r) is not None}
        for name in names:
            best = min(choices, key=lambda ch: (-ratio(name, ch), ch))
            score = ratio(name, best)
            if score < 0.8:
                expected.add((country, name, best, round(round(score, 3), 9)))
    got = {(r.country, r.region_in_dataset, r.geojson_best_match, round(r.similarity_score, 9))
           for r in boundary_jobs.poor_region_matches_squashed(spark, folder).collect()}
    assert got == expected

    poor = {(r.country, r.region_in_dataset) for r in boundary_jobs.poor_region_matches(spark, folder).collect()}
    counts = {}
    for country, _ in poor:
        counts[country] = counts.get(country, 0) + 1
    got_counts = {r.country: r.low_similarity_count for r in boundary_jobs.poor_match_counts(spark, folder).collect()}
    assert got_counts == counts


def test_region_slice_for_first_india_feature(spark, world):
    folder, files, countries, _, remapped = world
    iso3 = countries.get("India")
    if iso3 not in files:
        pytest.skip("no boundary file for India")
    resolution = resolve(files, {"India": iso3}, remapped)
    if (iso3, 1) not in resolution:
        pytest.skip("India has no drill-down rows")
    _, _, kind, dkey, _ = resolution[(iso3, 1)]
    duck = duck_views(folder)
    rows = duck.sql("WITH " + common.REMAPPED_ROWS_CTE +
                    " SELECT * FROM remapped WHERE country_name = 'India'").fetchall()
    expected = sorted(repr(tuple(str(v) for v in r) + (kind,)) for r in rows
                      if kind == "all" or key(r[3]) == dkey)
    got = sorted(repr(tuple(str(v) for v in tuple(r)[:-1]) + (r.match_kind,))
                 for r in boundary_jobs.region_slice(spark, folder).collect())
    assert got == expected


def test_region_match_keys(spark, world):
    folder, files, _, cleaned, _ = world
    expected = {("data", f, key(f)) for _, f in cleaned if f is not None}
    expected |= {("boundary", n, key(n)) for feats in files.values() for _, n in feats}
    got = {tuple(r) for r in boundary_jobs.region_match_keys(spark, folder).collect()}
    assert got == expected


def test_region_crosswalk(spark, world):
    folder, _, countries, _, _ = world
    duck = duck_views(folder)
    files = {}
    for file_name, _, name, variants, iso in duck.sql("""
            SELECT DISTINCT ON (feature_pos) file_name, feature_pos, properties.NAME_1, properties.VARNAME_1, properties.ISO_1
            FROM boundary_features ORDER BY feature_pos""").fetchall():
        known = [None if text in (None, "NA") else text for text in (name, variants, iso)]
        keys = [key(v) for v in known[1].split("|")] if known[1] else []
        files.setdefault(file_name[7:10], []).append((name, key(known[0]), keys, known[2]))
    cleaned = dict(duck.sql("WITH " + common.CLEANED_ROWS_CTE + " SELECT region_name, region_name_cleaned FROM cleaned").fetchall())
    expected = set()
    for country, code, region in duck.sql("SELECT DISTINCT country_name, region_code, region_name FROM trend_rows").fetchall():
        features = [(position, *f) for position, f in enumerate(files.get(countries.get(country), []), 1)]
        if not features:
            continue
        own = key(cleaned[region])
        found = [("code", f) for f in features if code and f[4] == code]
        found = found or [("name", f) for f in features if own and f[2] == own]
        found = found or [("variant", f) for f in features if own and own in f[3]]
        found = found or [("fuzzy", f) for f in sorted(features, key=lambda f: (-ratio(own, f[2]), f[0]))
                          if own and f[2] and ratio(own, f[2]) >= 0.8]
        kind, feature = found[0] if found else ("none", (None, None))
        expected.add((country, code, region, kind, feature[0], feature[1]))
    rows = [tuple(r) for r in boundary_jobs.region_crosswalk(spark, folder).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected
    assert {"code", "none"} < {r[3] for r in rows}


def test_letter_counts_spare_most_comparisons_and_lose_none(spark, world):
    folder, files, countries, cleaned, _ = world
    regions = {(country, key(name)) for country, name in cleaned if key(name)}
    features = {(country, key(name)) for country, iso3 in countries.items() for _, name in files.get(iso3, []) if key(name)}
    left, right = (spark.createDataFrame(sorted(rows), "country_name string, key string") for rows in (regions, features))
    pairs = [(c, a, b) for c, a in regions for d, b in features if c == d]
    found = {(r["country_name"], r["left"], r["right"]): r["score"] for r in matching.similar_keys(left, right).collect()}
    assert found == {(c, a, b): ratio(a, b) for c, a, b in pairs if ratio(a, b) >= 0.8}

    bound = most_ratio(F.col("a"), F.col("b"), letter_counts(F.col("a")), letter_counts(F.col("b")))
    most = spark.createDataFrame(pairs, "c string, a string, b string").select("a", "b", bound.alias("most")).collect()
    assert all(r["most"] >= ratio(r["a"], r["b"]) for r in most)
    unlike = [r for r in most if ratio(r["a"], r["b"]) < 0.8]
    assert sum(r["most"] >= 0.8 for r in unlike) < len(unlike) / 5


def test_names_of_one_country_are_matched_by_several_tasks(spark):
    # Made-up names of one country, more than one block holds.
    data = spark.createDataFrame([("Estonia", f"{i:03}abc{i % 7}") for i in range(900)], "country_name string, region_name_final string")
    names = spark.createDataFrame([("EST", f"{i:03}abd") for i in range(0, 900, 90)] + [("EST", "")], "iso3 string, name_nospace string")
    countries = spark.createDataFrame([("Estonia", "EST")], "country_name string, iso3 string")
    best = matching.best_boundary_match(data, names, countries)
    choices = [r["name_nospace"] for r in names.collect()]
    for row in best.collect():
        scores = {c: ratio(row["region_in_dataset"], c) for c in choices}
        assert (row["geojson_best_match"], row["similarity_score"]) == min(scores.items(), key=lambda p: (-p[1], p[0]))
    blocks = matching._blocks(data, "region_name_final", matching.NAMES_PER_BLOCK, "names")
    assert best.count() == 900 and blocks.count() > 1
