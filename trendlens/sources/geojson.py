"""GeoJSON boundary files: one FeatureCollection per country, written and read with Spark.

Writing groups a file's features (a bounded list: one country's first-level
regions) into one pretty-printed document per output folder
``<folder>/file_name=<name>/``. Reading uses a declared nested schema with
``multiLine``, from such folders or from plain files as delivered, then
explodes the features with their position in file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from trendlens.schemas import FEATURE_COLLECTION


def write_feature_collections(features: DataFrame, folder: str) -> None:
    """Write one multi-line GeoJSON FeatureCollection per ``file_name``, features in ``feature_pos`` order."""
    ordered = F.array_sort(F.collect_list(F.struct(
        "feature_pos", F.struct("type", "properties", "geometry").alias("f"))))
    docs = features.groupBy("file_name").agg(ordered.alias("fs")).select(
        "file_name",
        F.to_json(F.struct(
            F.lit("FeatureCollection").alias("type"),
            F.regexp_replace("file_name", r"\.json$", "").alias("name"),
            F.transform("fs", lambda x: x["f"]).alias("features"),
        ), {"pretty": "true"}).alias("value"))
    (docs.repartition("file_name").write.mode("overwrite")
     .partitionBy("file_name").text(folder))


def read_feature_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Read every FeatureCollection under ``folder``: one row per feature with its file and position."""
    docs = (spark.read.schema(FEATURE_COLLECTION).option("multiLine", "true").option("recursiveFileLookup", "true")
            .json(folder))
    # Plain files carry their own name; the writer above can only name the folder.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    named = F.regexp_extract(path, "/file_name=([^/]*)/[^/]*$", 1)
    name = F.when(named != "", named).otherwise(F.substring_index(path, "/", -1))
    return docs.select(name.alias("file_name"), F.posexplode("features").alias("pos", "feature")).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("position"), "feature.*")


def vertex_count(geometry: str = "geometry"):
    """Coordinate pairs in all rings of all polygons of a MultiPolygon."""
    return F.coalesce(F.size(F.flatten(F.flatten(F.col(f"{geometry}.coordinates")))), F.lit(0)).cast("bigint")
