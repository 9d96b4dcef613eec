"""Cleaning of raw trend rows and attachment of term groups.

``clean_trends`` keeps every input row (repeats and bad rows included): dates
become real dates or null, region names lose administrative words, go through
the alias table, and lose their whitespace. It is a narrow, shuffle-free plan
when the alias table is small enough to broadcast; Spark decides that from
the table's size, so a large alias table falls back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from trendlens.functions.dates import strict_date
from trendlens.functions.regions import squash_whitespace, strip_admin_words
from trendlens.schemas import CLEAN_COLUMNS
from trendlens.sources.sinks import replace_table


def unique_aliases(aliases: DataFrame, keys: tuple[str, ...] = ("alias",)) -> DataFrame:
    """One target per lookup key, so the lookup can never multiply rows.

    Aliases are expected to be unique; should a key repeat, the smallest
    target wins, deterministically.
    """
    return (aliases.where(F.col("alias").isNotNull())
            .groupBy(*keys).agg(F.min("target").alias("alias_target")))


def coerce_dates(df: DataFrame, columns=("week", "refresh_date")) -> DataFrame:
    """Parse text date columns strictly; failures become null and the row stays."""
    return df.withColumns({c: strict_date(c) for c in columns})


def clean_region_names(df: DataFrame, aliases: DataFrame, squash_before_lookup: bool = False,
                       name_col: str = "region_name") -> DataFrame:
    """Add ``region_name_cleaned`` and ``region_name_final``.

    By default the alias lookup sees the cleaned name with its spaces, and
    whitespace is removed afterwards, so multi-word names miss aliases whose
    keys have no spaces. ``squash_before_lookup`` removes whitespace first,
    which lets them match; targets are then taken as stored.

    An alias table may carry a ``country_name`` column: rows with a country
    apply only to that country's names and win over rows without one, which
    apply everywhere. Without the column every alias applies everywhere.
    """
    cleaned = df.withColumn("region_name_cleaned", strip_admin_words(name_col))
    lookup = (squash_whitespace("region_name_cleaned") if squash_before_lookup
              else F.col("region_name_cleaned"))
    cleaned = cleaned.withColumn("_lookup", lookup)
    scoped = "country_name" in aliases.columns and "country_name" in df.columns
    global_aliases = aliases.where(F.col("country_name").isNull()) if scoped else aliases
    table = unique_aliases(global_aliases)
    joined = cleaned.join(table, cleaned["_lookup"] == table["alias"], "left").drop("alias")
    if scoped:
        local = unique_aliases(aliases.where(F.col("country_name").isNotNull()), ("country_name", "alias")) \
            .select(F.col("country_name").alias("_alias_country"), F.col("alias").alias("_alias_key"),
                    F.col("alias_target").alias("_local_target"))
        joined = (joined.join(local, (joined["country_name"] == local["_alias_country"])
                              & (joined["_lookup"] == local["_alias_key"]), "left")
                  .withColumn("alias_target", F.coalesce("_local_target", "alias_target"))
                  .drop("_alias_country", "_alias_key", "_local_target"))
    if squash_before_lookup:
        final = F.coalesce(F.col("alias_target"), F.col("_lookup"))
    else:
        final = squash_whitespace(F.coalesce(F.col("alias_target"), F.col("_lookup")))
    return joined.withColumn("region_name_final", final).drop("_lookup", "alias_target")


def clean_trends(trends: DataFrame, aliases: DataFrame, squash_before_lookup: bool = False,
                 name_lookup: DataFrame | None = None) -> DataFrame:
    """The batch cleaning job's rows: one output row per input row, in the cleaned schema.

    With ``name_lookup`` (from :func:`region_name_lookup`) the cleaned names
    are joined in per distinct region name instead of being computed on
    every row.
    """
    df = coerce_dates(trends)
    if name_lookup is None:
        df = clean_region_names(df, aliases, squash_before_lookup)
    else:
        lookup = name_lookup.select(F.col("region_name").alias("_name"), "region_name_cleaned",
                                    "region_name_final")
        df = df.join(lookup, df["region_name"].eqNullSafe(lookup["_name"]), "left").drop("_name")
    return df.select(*CLEAN_COLUMNS)


def region_name_lookup(trends: DataFrame, aliases: DataFrame, path: str, squash_before_lookup: bool = False) -> DataFrame:
    """Cleaned names of every distinct region name, ready to join to the rows.

    The table is written to ``path`` and read back, so Spark knows its real
    size when it chooses how to join it.
    """
    names = clean_region_names(trends.select("region_name").distinct(), aliases, squash_before_lookup)
    return replace_table(names.select("region_name", "region_name_cleaned", "region_name_final"), path)


def unclear_translations(rows: DataFrame) -> DataFrame:
    """(term, only, several): terms with several translations, and those of which just some rows lack the ``only`` one."""
    return (rows.groupBy("term").agg(F.min("translate").alias("only"), (F.min("translate") != F.max("translate")).alias("several"),
                                     F.count_if(F.col("translate").isNull()).alias("missing"))
            .where(F.col("several") | (F.col("only").isNotNull() & (F.col("missing") > 0)))
            .select("term", F.when(~F.col("several"), F.col("only")).alias("only"), "several"))


def fill_translations(rows: DataFrame, unclear: DataFrame) -> DataFrame:
    """Give rows without a translation their term's, if other rows of the term agree on one."""
    known = unclear.where(F.col("only").isNotNull()).select(F.col("term").alias("_term"), "only")
    return (rows.join(known, F.col("term") == F.col("_term"), "left")
            .withColumn("translate", F.coalesce("translate", "only")).select(*rows.columns))


def with_term_groups(df: DataFrame, term_groups: DataFrame) -> DataFrame:
    """Left-join term groups on exact ``translate`` and derive ``final_term``.

    Each matching group row yields a row, as a relational join does; a row
    with no group (or a null translation) keeps one row with a null
    ``normalized_term``, and ``final_term`` falls back to ``translate``.
    """
    groups = term_groups.select(F.col("translate").alias("_tg_translate"), "normalized_term")
    joined = df.join(groups, df["translate"] == groups["_tg_translate"], "left").drop("_tg_translate")
    return joined.withColumn("final_term", F.coalesce("normalized_term", "translate"))


def region_mapping(cleaned: DataFrame, na_as_null: bool = False) -> DataFrame:
    """Distinct (country_name, region_name, region_name_final) of cleaned rows.

    With ``na_as_null`` the text NA becomes null, as happens when the
    cleaned rows make a round trip through a CSV file.
    """
    final = F.col("region_name_final")
    if na_as_null:
        final = F.when(final != F.lit("NA"), final)
    return cleaned.select("country_name", "region_name", final.alias("region_name_final")).distinct()


def region_mapping_from_rows(trends: DataFrame, aliases: DataFrame, na_as_null: bool = False,
                             squash_before_lookup: bool = False) -> DataFrame:
    """The same triples as :func:`region_mapping` of the cleaned rows, cleaning each distinct name once.

    The cleaned names depend on ``region_name`` alone, so deduplicating
    first gives identical rows while the regexes and the alias lookup run
    over distinct (country, region) pairs instead of every row.
    """
    pairs = trends.select("country_name", "region_name").distinct()
    return region_mapping(clean_region_names(pairs, aliases, squash_before_lookup), na_as_null)


def region_dimension(trends: DataFrame, aliases: DataFrame, squash_before_lookup: bool = False) -> DataFrame:
    """Distinct (region_name, country_code, region_name_cleaned, region_name_final), cleaned after deduplication."""
    pairs = trends.select("region_name", "country_code").distinct()
    return clean_region_names(pairs, aliases, squash_before_lookup).select(
        "region_name", "country_code", "region_name_cleaned", "region_name_final")
