"""1-based positions of rows within groups, without putting a whole group in one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` sends every row of
a group to one task; a group of unbounded size (all terms of a large
country) then limits the job. Here rows are range-partitioned and sorted on
(group, order) across many tasks, each row gets an increasing id, and a small
table of per-(task, group) counts gives every group's offset in earlier
tasks. The sorted rows are written first, so that ids stay fixed if a task
reruns, and so are the counts, so that Spark knows their size and moves no rows
to join a small table.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, Window, functions as F

from trendlens.runtime import run_folder
from trendlens.sources.sinks import replace_table

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def with_positions(df: DataFrame, by: list[str], order: list[Column], out: str = "position") -> DataFrame:
    """Add ``out``: the row's 1-based position within its ``by`` group under ``order``.

    ``order`` should be a total order within a group (ties get distinct,
    arbitrary positions).
    """
    folder = run_folder(df.sparkSession, "positions")
    sort_cols = [F.asc_nulls_first(c) for c in by] + list(order)
    ranked = replace_table(df.orderBy(*sort_cols)
                           .withColumn("_rid", F.monotonically_increasing_id())
                           .withColumn("_task", F.shiftright(F.col("_rid"), _ROW_BITS)), posixpath.join(folder, "rows"))
    spans = ranked.groupBy("_task", *by).agg(
        F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*by).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    spans = spans.select([F.col(c).alias(f"_s_{c}") for c in ["_task", *by]] + ["_first", "_before"])
    spans = replace_table(spans, posixpath.join(folder, "spans"))
    cond = ranked["_task"] == spans["_s__task"]
    for c in by:
        cond = cond & ranked[c].eqNullSafe(spans[f"_s_{c}"])
    joined = ranked.join(spans, cond)
    position = (F.col("_before") + (F.col("_rid") - F.col("_first")) + F.lit(1)).cast("int")
    return joined.withColumn(out, position).drop(
        "_rid", "_task", "_first", "_before", *[f"_s_{c}" for c in ["_task", *by]])
