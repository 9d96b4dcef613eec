"""Session defaults and the shared work area used for written tables and stream state."""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that matter at any scale: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions.
SESSION_DEFAULTS = {
    # Batch jobs need no web UI; pass {"spark.ui.enabled": "true"} in ``extra`` to get one.
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "trendlens",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. Only a local session without that
    setting gets a fresh private folder, as a cluster needs a shared one.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="trendlens-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return posixpath.join(shared_folder(spark), "trendlens", f"{name}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(posixpath.join(shared_folder(spark), "rdd-checkpoints"))


@contextmanager
def short_reads(spark: SparkSession, most: int = 32 << 20) -> Iterator[None]:
    """Jobs that run inside read at most ``most`` bytes of files in a task, or less if the session says so.

    By default a task reads up to 128 MB, which takes long where each row
    makes much work and no shuffle deals the rows anew.
    """
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    now = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(before)
    spark.conf.set(name, str(min(now, most)))
    try:
        yield
    finally:
        spark.conf.set(name, before)
