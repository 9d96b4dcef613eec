"""Shared fixtures: a local Spark session and DuckDB views over the test tables.

The folder holding the scale folders (sf0.001, sf0.01, sf0.1) comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from trendlens.runtime import SESSION_DEFAULTS


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_folder(name: str = "sf0.001") -> str:
    return os.path.join(data_root(), name)


def odd_folder() -> str | None:
    """A small copy of the tables with nulls, repeated rows and repeated keys, when present."""
    path = os.path.join(data_root(), "odd")
    return path if os.path.isdir(path) else None


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").appName("trendlens-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.ui.enabled", "false"))
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="trendlens-tests-"))
    yield session


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.sql(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{os.path.join(folder, name)}'")
    return con


def normalise(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value


def as_multiset(rows) -> list[str]:
    return sorted(repr(tuple(normalise(v) for v in r)) for r in rows)


@pytest.fixture
def tmp_folder():
    return tempfile.mkdtemp(prefix="trendlens-test-")
