"""Readers for the Parquet tables a job consumes, always with declared schemas."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from trendlens.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return posixpath.join(folder, f"{name}.parquet")


def require_columns(df: DataFrame, columns: list[str], source: str) -> None:
    """Stop if ``df`` lacks one of the ``columns``."""
    if missing := [c for c in columns if c not in df.columns]:
        raise ValueError(f"{source} lacks the columns {missing}")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``, binding its columns by name to the declared schema."""
    path, schema = table_path(folder, name), TABLE_SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(path)
    require_columns(spark.read.parquet(path), schema.fieldNames(), path)  # a declared schema alone would read nulls
    return spark.read.schema(schema).parquet(path)


def read_trend_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read trend rows landing as Parquet files in ``folder`` as a stream.

    ``file_glob`` selects which files of the folder belong to the stream.
    """
    reader = (spark.readStream.schema(TABLE_SCHEMAS["trend_rows"])
              .option("pathGlobFilter", file_glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table registered in the session catalog, checking its columns against the declared schema."""
    df = spark.table(name)
    short = name.split(".")[-1]
    schema = TABLE_SCHEMAS.get(short)
    if schema is not None:
        require_columns(df, schema.fieldNames(), name)
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def lookup_table(spark: SparkSession, rows: list[tuple], schema) -> DataFrame:
    """A small lookup table (aliases, countries, stop words) from rows given in code or configuration."""
    return spark.createDataFrame(rows, schema)
