"""Reconciling data region names with boundary (gazetteer) features.

Two directions, as the cleaning audit and the drill-down use them:

* best match per data name: for every distinct final region name of a
  country, the most similar boundary name (spaces removed) and its score;
  names scoring below 0.8 are reported as poor matches;
* resolution per boundary feature: an exact match-key hit in the country's
  data, else the best fuzzy data key scoring at least 0.8, else all regions.

Work happens on distinct names only. For best matches, however poor, a country's data
names and boundary names are dealt into blocks; each task finds the best choices of a
block of names in a block of boundary names, and the best of all blocks wins. Where only
likeness from a cutoff on counts, a count of letters drops most pairs before any
comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from trendlens.functions.keys import match_key, with_match_key
from trendlens.functions.similarity import MATCHES, best_matches, letter_counts, most_ratio, pair_ratio, round_score

CHOICES_PER_BLOCK = 5000
NAMES_PER_BLOCK = 200
FILE_ISO3_PATTERN = r"^gadm41_(.*)_1\.json$"


def iso3_of_file(col: str = "file_name"):
    """The text between 'gadm41_' and '_1.json' of a boundary file name."""
    return F.regexp_extract(F.col(col), FILE_ISO3_PATTERN, 1)


def boundary_names(boundaries: DataFrame) -> DataFrame:
    """One row per feature: iso3, position in file order, NAME_1, squashed name and match key.

    A file holds one country's first-level regions, so ordering within a
    file is a bounded window.
    """
    w = Window.partitionBy("file_name").orderBy("feature_pos")
    names = boundaries.select(
        "file_name", "feature_pos", iso3_of_file().alias("iso3"),
        F.row_number().over(w).cast("int").alias("position"),
        F.col("properties.NAME_1").alias("name_1"),
        F.col("properties.GID_1").alias("gid_1"),
    ).withColumn("name_nospace", F.replace(F.col("name_1"), F.lit(" "), F.lit("")))
    return with_match_key(names, "name_1")


def countries_with_boundaries(names: DataFrame, countries: DataFrame) -> DataFrame:
    """Reference countries whose iso3 names a boundary file: (country_name, iso3)."""
    files = names.select("iso3").distinct()
    return F.broadcast(countries.select("country_name", "iso3")).join(files, "iso3")


def _blocks(names: DataFrame, name: str, size: int, out: str) -> DataFrame:
    """(country_name, ``out``): the distinct non-null names of each country in arrays of about ``size``."""
    distinct = names.where(F.col(name).isNotNull()).select("country_name", F.col(name).alias("_name")).distinct()
    blocks = distinct.groupBy("country_name").agg(F.ceil(F.count(F.lit(1)) / size).alias("_blocks"))
    return (distinct.join(blocks, "country_name")
            .groupBy("country_name", F.pmod(F.xxhash64("_name"), F.col("_blocks")).alias("_block"))
            .agg(F.collect_list("_name").alias(out)).drop("_block"))


def best_boundary_match(data_names: DataFrame, names: DataFrame, countries: DataFrame) -> DataFrame:
    """Per country with a boundary file and distinct data name, the most similar boundary name.

    ``data_names`` holds (country_name, region_name_final). The score is
    ratio(a = data name, b = boundary name), unrounded; ties go to the
    smallest boundary name.
    """
    choices = _blocks(names.join(countries_with_boundaries(names, countries), "iso3"), "name_nospace", CHOICES_PER_BLOCK, "choices")
    # Small blocks make much work, so they are dealt to all tasks, however little they hold.
    tasks = int(data_names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = _blocks(data_names, "region_name_final", NAMES_PER_BLOCK, "names").join(choices, "country_name").repartition(tasks)
    best = (pairs.mapInPandas(best_matches, MATCHES).groupBy("country_name", "name")
            .agg(F.min_by(F.struct("choice", "score"), F.struct(-F.col("score"), F.col("choice"))).alias("m")))
    return best.select(
        F.col("country_name").alias("country"),
        F.col("name").alias("region_in_dataset"),
        F.col("m.choice").alias("geojson_best_match"),
        F.col("m.score").alias("similarity_score"))


def poor_region_matches(best: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Best matches scoring strictly below ``threshold``, score rounded to three decimals."""
    return (best.where(F.col("similarity_score") < F.lit(threshold))
            .withColumn("similarity_score", round_score(F.col("similarity_score"))))


def poor_match_counts(poor: DataFrame) -> DataFrame:
    return poor.groupBy("country").agg(F.count(F.lit(1)).alias("low_similarity_count"))


def data_keys(rows: DataFrame) -> DataFrame:
    """Distinct (country_name, region_name_final, data_key) of drill-down rows; null names key to ''."""
    regions = rows.select("country_name", "region_name_final").distinct()
    return with_match_key(regions, "region_name_final", "data_key")


def similar_keys(left: DataFrame, right: DataFrame, cutoff: float = 0.8) -> DataFrame:
    """(country_name, left, right, score): pairs of match keys of one country with ratio(left, right) of at least ``cutoff``.

    Both tables hold (country_name, key). A comparison costs far more than counting letters, so only pairs whose letters
    could reach the cutoff are compared, and no result is lost. The others leave the join at once.
    """
    def counted(keys: DataFrame, name: str) -> DataFrame:
        distinct = keys.select("country_name", F.col("key").alias(name)).where(F.col(name) != "").distinct()
        return distinct.withColumn(f"{name}_letters", letter_counts(F.col(name)))

    likely = most_ratio(F.col("left"), F.col("right"), F.col("left_letters"), F.col("right_letters")) >= cutoff
    pairs = counted(left, "left").join(counted(right, "right"), "country_name").where(likely)
    return (pairs.select("country_name", "left", "right", pair_ratio("left", "right").alias("score"))
            .where(F.col("score") >= cutoff))


def region_crosswalk(regions: DataFrame, features: DataFrame, countries: DataFrame, cutoff: float = 0.8) -> DataFrame:
    """Match delivered regions to boundary features by code, name, variant name or likeness, in this order.

    ``regions`` holds distinct (country_name, region_code, region_name, region_name_cleaned); ``features`` are boundary
    features. Only countries with a boundary file are returned. Among equal matches the first feature of the file counts;
    by likeness, the most similar one. Missing values (null or the text NA) and empty keys match nothing.
    """
    names = boundary_names(features)
    details = features.select("file_name", "feature_pos", *[
        F.when(F.col(f"properties.{c}") != "NA", F.col(f"properties.{c}")).alias(c.lower()) for c in ("ISO_1", "VARNAME_1")])
    known = (names.join(details, ["file_name", "feature_pos"]).join(countries_with_boundaries(names, countries), "iso3")
             .select("country_name", "position", "name_1", "iso_1", "varname_1",
                     F.when(F.col("name_1") != "NA", F.col("match_key")).alias("name_key")))
    found = F.struct("position", "name_1")
    variants = with_match_key(known.select("country_name", "position", "name_1", F.explode(F.split("varname_1", r"\|")).alias("variant")),
                              "variant", "key")

    def first(rows: DataFrame, key: str, kind: str) -> DataFrame:
        return (rows.where(F.col(key) != "").groupBy(F.col("country_name").alias("_country"), F.col(key).alias("_key"))
                .agg(F.min(found).alias(kind)))

    keyed = (with_match_key(regions, "region_name_cleaned", "key")
             .join(countries_with_boundaries(names, countries).select("country_name").distinct(), "country_name"))
    by_name = first(known, "name_key", "name")
    alike = (similar_keys(keyed, known.select("country_name", F.col("name_key").alias("key")), cutoff)
             .join(by_name, (F.col("country_name") == F.col("_country")) & (F.col("right") == F.col("_key"))).drop("_country", "_key")
             .groupBy(F.col("country_name").alias("_country"), F.col("left").alias("_key"))
             .agg(F.min_by("name", F.struct(-F.col("score"), F.col("name.position"))).alias("fuzzy")))
    kinds = {"code": ("region_code", first(known, "iso_1", "code")), "name": ("key", by_name),
             "variant": ("key", first(variants, "key", "variant")), "fuzzy": ("key", alike)}
    for column, matches in kinds.values():
        keyed = keyed.join(matches, (F.col("country_name") == F.col("_country")) & (F.col(column) == F.col("_key")), "left").drop("_country", "_key")
    kind = F.coalesce(*[F.when(F.col(k).isNotNull(), F.lit(k)) for k in kinds], F.lit("none"))
    match = F.coalesce(*map(F.col, kinds))
    return keyed.select("country_name", "region_code", "region_name", kind.alias("match_kind"), match["position"].alias("position"),
                        match["name_1"].alias("name_1"))


def resolve_regions(names: DataFrame, rows: DataFrame, countries: DataFrame,
                    cutoff: float = 0.8, keys: DataFrame | None = None) -> DataFrame:
    """Resolve every boundary feature of countries present in ``rows`` to data region keys.

    match_kind is 'exact' when the feature's key is one of the country's
    data keys (score 1.0), else 'fuzzy' for the data key c with the highest
    ratio(a = c, b = key) of at least ``cutoff`` (ties to the largest c),
    else 'all' (data_key and score null). ``keys`` may pass in
    :func:`data_keys` of ``rows`` when it is already computed.
    """
    keys = (keys if keys is not None else data_keys(rows)).select("country_name", "data_key").distinct()
    feats = (names.join(countries_with_boundaries(names, countries), "iso3")
             .join(keys.select("country_name").distinct(), "country_name")
             .select("iso3", "position", "name_1", "country_name", "match_key"))
    exact = keys.withColumnRenamed("data_key", "match_key")
    exact_rows = feats.join(exact, ["country_name", "match_key"], "left_semi").select(
        "iso3", "position", "name_1", "country_name", F.lit("exact").alias("match_kind"),
        F.col("match_key").alias("data_key"), F.lit(1.0).alias("score"))
    others = feats.join(exact, ["country_name", "match_key"], "left_anti")
    alike = similar_keys(keys.withColumnRenamed("data_key", "key"), others.withColumnRenamed("match_key", "key"), cutoff)
    best = (alike.groupBy("country_name", F.col("right").alias("match_key"))
            .agg(F.max(F.struct("score", F.col("left").alias("choice"))).alias("m")))
    other_rows = others.join(best, ["country_name", "match_key"], "left").select(
        "iso3", "position", "name_1", "country_name",
        F.when(F.col("m").isNotNull(), F.lit("fuzzy")).otherwise(F.lit("all")).alias("match_kind"),
        F.col("m.choice").alias("data_key"), F.col("m.score").alias("score"))
    return exact_rows.unionByName(other_rows)


def with_data_key(rows: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Attach each row's region key (computed once per distinct region and joined back)."""
    keys = (keys if keys is not None else data_keys(rows)).select(F.col("country_name").alias("_kc"),
                                  F.col("region_name_final").alias("_kr"), "data_key")
    cond = (rows["country_name"] == keys["_kc"]) & rows["region_name_final"].eqNullSafe(keys["_kr"])
    return rows.join(keys, cond).drop("_kc", "_kr")


def slice_for_resolution(rows: DataFrame, resolution: DataFrame) -> DataFrame:
    """The rows each resolved feature selects: matching key for exact/fuzzy, all of the country for 'all'.

    ``resolution`` holds (country_name, match_kind, data_key) for the picked
    features; every selected row carries its feature's match_kind.
    """
    keyed = with_data_key(rows)
    res = resolution.select(F.col("country_name").alias("_c"), "match_kind",
                            F.col("data_key").alias("_k"))
    cond = (keyed["country_name"] == res["_c"]) & (
        (res["match_kind"] == F.lit("all")) | (keyed["data_key"] == res["_k"]))
    return keyed.join(res, cond).drop("_c", "_k", "data_key")


def region_highlight(names: DataFrame, iso3: str, selected: str | None = None,
                     selected_position: int | None = None) -> DataFrame:
    """Map shading for one file: 1.0 for the selected feature (or every feature with no selection), else 0.1.

    The selection is a region name, or the feature at ``selected_position``
    in file order. The highlighted feature is the last in file order whose
    key equals the selected name's key; one file's features are a bounded
    window.
    """
    feats = names.where(F.col("iso3") == F.lit(iso3))
    if selected is None and selected_position is None:
        return feats.select("name_1", "position", F.lit(1.0).alias("value"))
    whole_file = Window.partitionBy("iso3")
    if selected is not None:
        sel_key = match_key(F.lit(selected))
    else:
        sel_key = F.max(F.when(F.col("position") == F.lit(selected_position), F.col("match_key"))).over(whole_file)
    keyed = feats.withColumn("_sel_key", sel_key)
    chosen = F.max(F.when(F.col("match_key") == F.col("_sel_key"), F.col("position"))).over(whole_file)
    return keyed.select(
        "name_1", "position",
        F.when(F.col("position") == chosen, F.lit(1.0)).otherwise(F.lit(0.1)).alias("value"))


def boundary_key_collisions(names: DataFrame) -> DataFrame:
    """Keys shared by two or more features of one file, and the name a key lookup keeps (the last)."""
    return (names.groupBy("iso3", "match_key")
            .agg(F.count(F.lit(1)).alias("features"),
                 F.max_by("name_1", "feature_pos").alias("kept_name"))
            .where(F.col("features") >= 2))
