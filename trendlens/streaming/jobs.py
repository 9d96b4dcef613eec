"""Structured Streaming versions of the cleaning, dedup, upsert and running-count jobs.

Each job reads trend rows landing as Parquet files, keeps its progress (and
any aggregation state) in a checkpoint folder, and writes to a sink whose
final content does not depend on batch sizes or restarts:

* cleaned rows use the file sink, whose commit log makes every micro-batch land
  exactly once; distinct rows are added if the table lacks them;
* running counts and top terms are update-mode aggregations: each batch
  merges only the changed counts into a table partitioned by country, and
  recomputes top terms for the countries it touched;
* quality counters (one row per refresh date) are a complete-mode
  aggregation whose whole result replaces the sink each batch;
* the newest-refresh state is merged per batch with an idempotent upsert,
  so a batch replayed after a failure changes nothing.

Jobs run with ``availableNow``: they process everything present and stop;
run them again (or on a schedule) to pick up new files.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from trendlens.functions.dates import is_valid_date_text, strict_date
from trendlens.operators import cleaning, rankings, refresh
from trendlens.schemas import TREND_COLUMNS, TREND_ROWS
from trendlens.sources.sinks import read_if_there, staged, write_partitioned
from trendlens.sources.tables import read_trend_stream


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def clean_stream(spark: SparkSession, source: str, file_glob: str, aliases: DataFrame,
                 sink: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean each arriving row exactly as the batch job does and append it to the cleaned table."""
    rows = read_trend_stream(spark, source, file_glob, max_files_per_trigger)
    cleaned = cleaning.clean_trends(rows, aliases)
    _run(cleaned.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    return spark.read.parquet(sink).select(*cleaned.columns)


def dedup_stream(spark: SparkSession, source: str, file_glob: str, sink: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Emit each distinct trend row once, however often it repeats across batches and restarts.

    The table itself is the memory: it is partitioned by refresh date, and a
    batch adds those of its rows that the partitions of its dates lack. So no
    stream state grows, and a batch replayed after a failure adds nothing.
    """
    delivered = F.coalesce(F.date_format(strict_date("refresh_date"), "yyyy-MM-dd"), F.lit("undated"))
    schema = T.StructType([*TREND_ROWS.fields, T.StructField("delivered", T.StringType())])

    def add(batch: DataFrame, epoch_id: int) -> None:
        # Dealt by date first, so that rows move once, both to be compared and to be written.
        rows = batch.withColumn("delivered", delivered).repartition("delivered").distinct()
        known = read_if_there(batch.sparkSession, sink, schema)
        if known is None:
            rows.write.option("compression", "zstd").partitionBy("delivered").mode("append").parquet(sink)
            return
        rows = rows.persist()
        fresh = rows.subtract(known.join(F.broadcast(rows.select("delivered").distinct()), "delivered", "left_semi")
                              .select(*rows.columns))
        write_partitioned(fresh, sink, ["delivered"], mode="append")
        rows.unpersist()

    rows = read_trend_stream(spark, source, file_glob, max_files_per_trigger)
    _run(rows.writeStream.foreachBatch(add), checkpoint)
    return spark.read.schema(schema).parquet(sink).select(*TREND_COLUMNS)


def latest_refresh_stream(spark: SparkSession, source: str, file_glob: str, state: str, checkpoint: str,
                          staging_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the newest-refresh state table as refreshes stream in, late and out-of-order ones included."""
    rows = refresh.with_parsed_dates(read_trend_stream(spark, source, file_glob, max_files_per_trigger))

    def merge(batch: DataFrame, epoch_id: int) -> None:
        refresh.merge_latest(batch.sparkSession, state, batch, staging_root)

    _run(rows.writeStream.foreachBatch(merge), checkpoint)
    return refresh.read_state(spark, state)


def quality_counts_stream(spark: SparkSession, source: str, file_glob: str, sink: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Running data-quality counters per parsed refresh date (unparseable dates form one null group)."""
    rows = read_trend_stream(spark, source, file_glob, max_files_per_trigger)
    counts = rows.groupBy(strict_date("refresh_date").alias("refresh_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("region_code").isNull()).alias("null_region_code"),
        F.count_if(F.col("translate").isNull()).alias("null_translate"),
        F.count_if(F.col("score").isNull()).alias("null_score"),
        F.count_if(~is_valid_date_text("week")).alias("invalid_week"),
    )
    _run(counts.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(sink)), checkpoint)
    return spark.read.parquet(sink)


def _rank1_counts(spark: SparkSession, source: str, file_glob: str, aliases: DataFrame,
                  term_groups: DataFrame, max_files_per_trigger: int | None) -> DataFrame:
    rows = read_trend_stream(spark, source, file_glob, max_files_per_trigger)
    wide = cleaning.with_term_groups(cleaning.clean_trends(rows, aliases), term_groups)
    return rankings.rank1_term_counts(wide)


@contextmanager
def merged_counts(changed: DataFrame, counts_path: str, staging_root: str, by: list[str],
                  key: list[str]) -> Iterator[DataFrame]:
    """Merge changed running counts into a table partitioned by ``by``; gives the touched groups' rows.

    Only the touched groups are read and rewritten. The batch is computed once,
    and replaying the same changes gives the same table.
    """
    changed = changed.persist()
    current = read_if_there(changed.sparkSession, counts_path)
    merged = changed
    if current is not None:
        kept = (current.join(changed.select(*by).distinct(), by, "left_semi")
                .join(changed.select(*key), key, "left_anti"))
        merged = changed.unionByName(kept)
    with staged(merged, staging_root, by) as touched:
        write_partitioned(touched, counts_path, by, dynamic=True)
        yield touched
    changed.unpersist()


def rank1_counts_stream(spark: SparkSession, source: str, file_glob: str, aliases: DataFrame,
                        term_groups: DataFrame, sink: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, staging: str | None = None) -> DataFrame:
    """Keep rank-1 counts per country and translated term current.

    Running counts live in the checkpoint's state; each batch emits only the
    counts that changed (update mode) and merges them into the sink, which is
    partitioned by country, so a batch rewrites only the countries it touched.
    """
    counts = _rank1_counts(spark, source, file_glob, aliases, term_groups, max_files_per_trigger)
    staging = staging or posixpath.join(checkpoint, "_staging")

    def merge(batch: DataFrame, epoch_id: int) -> None:
        with merged_counts(batch, sink, staging, ["country_name"], ["country_name", "translate"]):
            pass

    _run(counts.writeStream.outputMode("update").foreachBatch(merge), checkpoint)
    return spark.read.parquet(sink).select("country_name", "translate", "count")


def top_rank1_terms_stream(spark: SparkSession, source: str, file_glob: str, aliases: DataFrame,
                           term_groups: DataFrame, sink: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, staging: str | None = None) -> DataFrame:
    """Keep the flagship answer current, recomputing tied top terms only for countries whose counts changed."""
    counts = _rank1_counts(spark, source, file_glob, aliases, term_groups, max_files_per_trigger)
    staging = staging or posixpath.join(checkpoint, "_staging")
    counts_path = posixpath.join(sink, "_counts")

    def publish(batch: DataFrame, epoch_id: int) -> None:
        with merged_counts(batch, counts_path, staging, ["country_name"], ["country_name", "translate"]) as touched:
            top = rankings.tied_top_terms(touched, ["country_name"], "translate")
            write_partitioned(top.select("country_name", "top_terms", "count"), posixpath.join(sink, "top"),
                              ["country_name"], dynamic=True)

    _run(counts.writeStream.outputMode("update").foreachBatch(publish), checkpoint)
    return spark.read.parquet(posixpath.join(sink, "top")).select("country_name", "top_terms", "count")


def stream_paths(root: str) -> dict[str, str]:
    """Sink, checkpoint and staging folders of one streaming job under ``root``."""
    return {name: posixpath.join(root, name) for name in ["sink", "checkpoint", "staging"]}


def late_rows_stream(spark: SparkSession, source: str, file_glob: str, late: str, on_time: str,
                     checkpoint: str, max_days: int = 42, max_files_per_trigger: int | None = None) -> DataFrame:
    """Route streamed rows into a late table and an on-time table.

    Each micro-batch writes its rows under ``batch=<id>`` of both tables,
    replacing that folder, so a batch replayed after a failure leaves the
    same content: the final late table equals the batch job's.
    """
    rows = refresh.with_parsed_dates(read_trend_stream(spark, source, file_glob, max_files_per_trigger))

    def route(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        late_rows, on_time_rows = refresh.split_late(batch, max_days)
        late_rows.select(*refresh.LATE_COLUMNS).write.mode("overwrite").parquet(
            posixpath.join(late, f"batch={epoch_id}"))
        on_time_rows.drop("days_after_week").write.mode("overwrite").parquet(
            posixpath.join(on_time, f"batch={epoch_id}"))
        batch.unpersist()

    _run(rows.writeStream.foreachBatch(route), checkpoint)
    return spark.read.parquet(late).select(*refresh.LATE_COLUMNS)
