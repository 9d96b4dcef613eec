"""Star schema: four distinct projections of the wide rows, key checks, and the drill-down view.

``countries``, ``regions`` and ``terms`` are dimensions; ``trends`` is the
fact with a surrogate ``trend_id``. Projections are distinct (nulls equal),
so each is a shuffle on its columns with map-side deduplication.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from trendlens.runtime import run_folder
from trendlens.sources.sinks import replace_table

STAR_COLUMNS = {
    "countries": ["country_code", "country_name"],
    "regions": ["region_name", "country_code", "region_name_cleaned", "region_name_final"],
    "terms": ["term", "translate", "final_term"],
    "trends": ["term", "region_name", "country_code", "week", "score", "refresh_date", "rank"],
}

PRIMARY_KEYS = {
    "countries": ["country_code"],
    "regions": ["region_name", "country_code"],
    "terms": ["term"],
}

# (child table, child key, parent table, parent key)
FOREIGN_KEYS = [
    ("regions", ["country_code"], "countries", ["country_code"]),
    ("trends", ["region_name", "country_code"], "regions", ["region_name", "country_code"]),
    ("trends", ["term"], "terms", ["term"]),
]

VIOLATION_SCHEMA = "table_name string, key array<string>, violation string, rows bigint"


def with_trend_id(trends: DataFrame) -> DataFrame:
    """Surrogate key from the row's content: stable across reruns and unique per distinct row.

    A SHA-256 of the row's JSON (nulls written out) needs no coordination
    between tasks and gives the same id when the load is run again.
    """
    body = F.to_json(F.struct(*STAR_COLUMNS["trends"]), {"ignoreNullFields": "false"})
    return trends.select(F.sha2(body, 256).alias("trend_id"), *STAR_COLUMNS["trends"])


def build_star(wide: DataFrame, with_ids: bool = True) -> dict[str, DataFrame]:
    """The four distinct projections of the wide rows; ``trends`` carries ``trend_id``, unless it is added when written."""
    tables = {name: wide.select(*cols).distinct() for name, cols in STAR_COLUMNS.items()}
    if with_ids:
        tables["trends"] = with_trend_id(tables["trends"])
    return tables


def with_key_problems(wide: DataFrame, countries: DataFrame, unclear: DataFrame) -> DataFrame:
    """Add ``reasons``: why a wide row would break the star's keys; empty for rows that can be loaded.

    ``unclear`` holds the terms with several translations, as :func:`cleaning.unclear_translations` finds them.
    """
    codes = (countries.groupBy("country_code").agg(F.count(F.lit(1)).alias("_sharing"))
             .join(countries.select("country_name", "country_code"), "country_code")
             .select(F.col("country_name").alias("_country"), F.col("country_code").alias("_code"), "_sharing"))
    several = unclear.where("several").select(F.col("term").alias("_term"), F.col("several").alias("_several"))
    known = wide.join(F.broadcast(codes), F.col("country_name") == F.col("_country"), "left").join(
        several, F.col("term") == F.col("_term"), "left")
    reasons = F.array_compact(F.array(
        F.when(F.col("region_name").isNull(), "no region name"),
        F.when(~F.col("country_code").eqNullSafe(F.col("_code")) | F.col("_code").isNull(), "country code is not the country's"),
        F.when(F.col("_sharing") > 1, "country code of several countries"),
        F.when(F.col("_several"), "several translations")))
    return known.select(*wide.columns, reasons.alias("reasons"))


def _key_array(key: list[str]):
    return F.array(*[F.col(k).cast("string") for k in key])


def primary_key_violations(table: DataFrame, name: str, key: list[str]) -> DataFrame:
    """Key values held by more than one row ('duplicate') or with a null part ('null')."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    counts = table.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    dup = counts.where(F.col("rows") > 1).select(
        F.lit(name).alias("table_name"), _key_array(key).alias("key"),
        F.lit("duplicate").alias("violation"), "rows")
    nul = counts.where(any_null).select(
        F.lit(name).alias("table_name"), _key_array(key).alias("key"),
        F.lit("null").alias("violation"), "rows")
    return dup.unionByName(nul)


def foreign_key_violations(child: DataFrame, child_name: str, child_key: list[str],
                           parent: DataFrame, parent_key: list[str]) -> DataFrame:
    """Child key values with no parent; keys with a null part are exempt.

    Only distinct keys are compared, and only rows whose key has no parent are counted. Those keys are written first, so
    that Spark knows how few they are and passes over all other rows before it would shuffle them.
    """
    keys = child.select(*child_key).dropna().distinct()
    parents = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_key, child_key)]) \
                    .dropna().distinct()
    orphans = replace_table(keys.join(parents, child_key, "left_anti"), run_folder(child.sparkSession, "missing-parents"))
    counts = child.join(orphans, child_key, "left_semi").groupBy(*child_key).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        F.lit(child_name).alias("table_name"), _key_array(child_key).alias("key"), "rows")


def all_primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [primary_key_violations(tables[n], n, k) for n, k in PRIMARY_KEYS.items()]
    return reduce(DataFrame.unionByName, parts)


def all_foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [foreign_key_violations(tables[c], c, ck, tables[p], pk)
             for c, ck, p, pk in FOREIGN_KEYS]
    return reduce(DataFrame.unionByName, parts)


def key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every primary- and foreign-key violation of the star, as one report."""
    fk = all_foreign_key_violations(tables).select(
        "table_name", "key", F.lit("missing_parent").alias("violation"), "rows")
    return all_primary_key_violations(tables).unionByName(fk)


def dimension_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of each star table and the number of distinct surrogate ids of the fact."""
    parts = []
    for name in ["countries", "regions", "terms", "trends"]:
        t = tables[name]
        if name == "trends":
            agg = t.agg(F.count(F.lit(1)).alias("rows"),
                        F.count_distinct("trend_id").alias("distinct_ids"))
        else:
            agg = t.agg(F.count(F.lit(1)).alias("rows")).withColumn("distinct_ids", F.col("rows"))
        parts.append(agg.select(F.lit(name).alias("table_name"), "rows", "distinct_ids"))
    return reduce(DataFrame.unionByName, parts)


def star_view(tables: dict[str, DataFrame], lo: int = 1, hi: int = 5) -> DataFrame:
    """The fact at ranks lo..hi inner-joined to its three dimensions.

    Every matching combination gives a row and null keys match nothing.
    ``refresh_date`` and ``score`` are not returned and nothing is
    deduplicated, so each refresh of a week counts again.
    """
    t = tables["trends"].where(F.col("rank").between(lo, hi)) \
        .select("term", "region_name", "country_code", "week", "rank")
    c = tables["countries"].select("country_code", "country_name")
    r = tables["regions"].select("region_name", "country_code", "region_name_final")
    m = tables["terms"].select("term", "translate")
    joined = t.join(c, "country_code").join(r, ["region_name", "country_code"]).join(m, "term")
    return joined.select("country_name", "country_code", "region_name", "region_name_final",
                         "term", "translate", "week", "rank")


def remap_regions(view: DataFrame, mapping: DataFrame) -> DataFrame:
    """Overwrite ``region_name_final`` with the mapped name of (country_name, region_name).

    A left join: null on a miss, one row per matching mapping row.
    """
    m = mapping.select("country_name", "region_name",
                       F.col("region_name_final").alias("_mapped_final"))
    joined = view.join(m, ["country_name", "region_name"], "left")
    return joined.select("country_name", "country_code", "region_name",
                         F.col("_mapped_final").alias("region_name_final"),
                         "term", "translate", "week", "rank")
