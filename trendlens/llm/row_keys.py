"""The place of every row in its file, which tells rows with repeated or missing ids apart."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, functions as F

from trendlens.runtime import run_folder
from trendlens.sources.sinks import replace_table


def with_places(rows: DataFrame) -> tuple[DataFrame, Column]:
    """``rows`` and an expression for each one's place, a struct of two numbers.

    Rows just read from Parquet files have their places there. Others are written first, so that a task that runs again
    finds the same places.
    """
    def place(frame: DataFrame) -> Column:
        file = frame.metadataColumn("_metadata")
        return F.struct(F.xxhash64(file["file_path"]).alias("file"), file["row_index"].alias("row"))

    try:
        rows.select(place(rows))
    except AnalysisException:
        rows = replace_table(rows, run_folder(rows.sparkSession, "rows"))
    return rows, place(rows)
