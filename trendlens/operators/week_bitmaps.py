"""Distinct counts for any selection of weeks, from one bitmap per country, week and kind of value.

Counts of distinct terms can't be added up over weeks, but bitmaps of them can be merged. Each value gets a number
once; a week's bitmaps have the bits of its values set. A selection of weeks merges theirs and counts the bits, which
is exact and reads no trend rows. Numbers follow country and kind, so that a country's bits lie close together.

Nulls are never values, and rows without a country or week belong to no selection.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, functions as F

from trendlens.sources.sinks import replace_table

KINDS = {"unique_rank1_terms": "rank1_term", "total_terms": "term", "regions_selected": "region"}
_VALUE = ["country_name", "kind", "value"]


def week_values(rows: DataFrame, term_col: str = "translate") -> DataFrame:
    """The distinct values of each country and week: its terms, its rank-1 terms and its final regions."""
    kinds = F.array(F.struct(F.lit("term").alias("kind"), F.col(term_col).alias("value")),
                    F.struct(F.lit("rank1_term").alias("kind"), F.when(F.col("rank") == 1, F.col(term_col)).alias("value")),
                    F.struct(F.lit("region").alias("kind"), F.col("region_name_final").alias("value")))
    held = rows.where(F.col("country_name").isNotNull() & F.col("week").isNotNull())
    return (held.select("country_name", "week", F.inline(kinds)).where(F.col("value").isNotNull()).distinct())


def write_week_bitmaps(rows: DataFrame, folder: str, term_col: str = "translate") -> DataFrame:
    """Write the bitmaps of drill-down rows to ``folder``/bitmaps, and the numbers of the values beside them."""
    values = replace_table(week_values(rows, term_col), posixpath.join(folder, "values"))
    numbers = (values.select(*_VALUE).distinct().repartitionByRange(*_VALUE).sortWithinPartitions(*_VALUE)
               .withColumn("number", F.monotonically_increasing_id()))
    # Written before use, as a task that runs again might number its values otherwise.
    numbers = replace_table(numbers, posixpath.join(folder, "numbers"))
    bitmaps = (values.join(numbers, _VALUE)
               .groupBy("country_name", "week", "kind", F.bitmap_bucket_number("number").alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits")))
    return replace_table(bitmaps, posixpath.join(folder, "bitmaps"))


def metrics_of_selections(bitmaps: DataFrame, selections: DataFrame) -> DataFrame:
    """Key metrics of each country in each selection; ``selections`` has distinct rows of ``selection`` and ``week``."""
    merged = (bitmaps.join(selections, "week").groupBy("country_name", "selection", "kind", "bucket")
              .agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("n")))
    return merged.groupBy("country_name", "selection").agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).alias(name) for name, kind in KINDS.items()])
