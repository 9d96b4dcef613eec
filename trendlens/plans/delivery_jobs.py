"""Start from files as delivered: headed CSV and plain boundary files instead of Parquet tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, functions as F

from trendlens.plans import boundary_jobs, common
from trendlens.runtime import run_folder
from trendlens.schemas import BOUNDARY_FEATURES
from trendlens.sources import csv_files, geojson
from trendlens.sources.sinks import replace_table
from trendlens.sources.tables import table_path


def import_files(spark: SparkSession, trend_csv: str, term_groups_csv: str, boundaries: str, aliases: DataFrame,
                 countries: DataFrame, target: str | None = None) -> str:
    """Turn delivered files and two lookup tables into a folder of tables on which every job can run.

    Columns bind by header name; a missing one stops the import.
    """
    folder = target or run_folder(spark, "import")
    features = geojson.read_feature_collections(spark, boundaries).withColumn(
        "feature_pos", F.shiftleft(F.pmod(F.xxhash64("file_name"), F.lit(1 << 30)), 32) + F.col("position"))
    tables = {"trend_rows": csv_files.read_trends_csv(spark, trend_csv),
              "term_groups": csv_files.read_term_groups_csv(spark, term_groups_csv),
              "boundary_features": features.select(*BOUNDARY_FEATURES.fieldNames()),
              "region_aliases": aliases, "country_reference": countries}
    for name, table in tables.items():
        replace_table(table, table_path(folder, name))
    return folder


def load_checked_csv(spark: SparkSession, trend_csv: str, target: str | None = None) -> DataFrame:
    """Load a delivered trend CSV that may hold malformed lines, which go to a table of their own with their text.

    The files are parsed once. Rejected lines lie in ``<target>/lines/part=rejected``, the loaded rows in
    ``<target>/lines/part=loaded``; both are returned together, ``rejected_line`` telling them apart.
    """
    lines = posixpath.join(target or run_folder(spark, "checked-csv"), "lines")
    checked = csv_files.read_checked_csv(spark, trend_csv)
    part = F.when(F.col("rejected_line").isNull(), "loaded").otherwise("rejected")
    checked.withColumn("part", part).write.mode("overwrite").partitionBy("part").parquet(lines)
    return spark.read.schema(checked.schema).parquet(lines).select(*checked.columns)


def panels_from_files(spark: SparkSession, trend_csv: str, term_groups_csv: str, boundaries: str, aliases: DataFrame,
                      countries: DataFrame, target: str | None = None) -> DataFrame:
    """The drill-down panel of every boundary region, from delivered files; also writes the cleaned rows as CSV."""
    folder = import_files(spark, trend_csv, term_groups_csv, boundaries, aliases, countries, target)
    csv_files.write_csv(common.cleaned(spark, folder), posixpath.join(folder, "cleaned_csv"))
    return boundary_jobs.key_metrics_by_boundary_region(spark, folder)
