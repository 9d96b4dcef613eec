"""Writers for the tables jobs produce, and the all-or-nothing star publication."""

from __future__ import annotations

import posixpath
import uuid

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def write_partitioned(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite",
                      dynamic: bool = False, finish: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Write ``df``, with ``dynamic`` replacing only the partitions that it holds.

    Rows are first dealt by the partition columns, so the number of files follows
    the size of the data; Spark splits large partitions and joins small ones.
    ``finish`` adds columns that follow from the others only then, so that they aren't moved.
    """
    dealt = df.hint("rebalance", *partition_by) if partition_by else df
    writer = (finish(dealt) if finish else dealt).write.option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.mode(mode).parquet(path)


def read_if_there(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


@contextmanager
def staged(df: DataFrame, root: str, partition_by: list[str] | None = None) -> Iterator[DataFrame]:
    """``df`` written to a new folder under ``root`` and read back; the folder is removed afterwards.

    This lets a job replace a table that ``df`` reads.
    """
    spark, path = df.sparkSession, posixpath.join(root, f"staged-{uuid.uuid4().hex[:12]}")
    write_partitioned(df, path, partition_by)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and return the table as written."""
    write_partitioned(df, path, partition_by)
    read = df.sparkSession.read.parquet(path)
    return read.select(*df.columns)


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], target: str,
                   partition_by: dict[str, list[str]] | None = None,
                   finish: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> str:
    """Write a set of tables as one new version under ``target`` and point readers at it.

    Each table goes to ``target/v-<id>/<name>``; only after all are written is
    the one-row ``target/_current`` table replaced, so readers see either the
    old set or the new one, never a mix. A rerun writes the same content
    under a new version. ``finish`` completes a table's rows as in :func:`write_partitioned`.
    """
    version = posixpath.join(target, f"v-{uuid.uuid4().hex[:12]}")
    for name, df in tables.items():
        write_partitioned(df, posixpath.join(version, name), (partition_by or {}).get(name),
                          finish=(finish or {}).get(name))
    spark.createDataFrame([(version,)], "version string").coalesce(1) \
        .write.mode("overwrite").parquet(posixpath.join(target, "_current"))
    return version


def read_published(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Read one table of the current version published under ``target``."""
    version = spark.read.parquet(posixpath.join(target, "_current")).first()["version"]
    return spark.read.parquet(posixpath.join(version, name))
