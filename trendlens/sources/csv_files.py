"""Headed CSV files of trend rows: write with RFC-style quoting, read back with null tokens.

Columns bind by header name and are read as text, then cast, so audits can
still see bad values. A field becomes null when it is empty or exactly one of
the null tokens below; spaces around fields are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from trendlens.functions.dates import is_valid_date_text
from trendlens.schemas import TERM_GROUPS, TREND_COLUMNS
from trendlens.sources.tables import require_columns

# Texts read as null (the usual CSV reader defaults), besides the empty field.
NULL_TOKENS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


ROWS_PER_FILE = 500_000  # a file whose fields may hold line breaks is read by one task


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace ``path`` with headed CSV parts, gzipped; fields holding commas, quotes or line breaks are quoted."""
    writer = (df.write.mode("overwrite").options(**_CSV_OPTIONS).option("compression", "gzip")
              .option("maxRecordsPerFile", ROWS_PER_FILE))
    (writer.partitionBy(*partition_by) if partition_by else writer).csv(path)


def null_tokens_to_null(col: str, tokens=NULL_TOKENS):
    c = F.col(col)
    return F.when((c == F.lit("")) | c.isin(list(tokens)), F.lit(None)).otherwise(c)


def _read_columns(spark: SparkSession, path: str, columns: list[str], null_tokens, multi_line: bool = True,
                  with_file: bool = False) -> DataFrame:
    """The named columns of headed CSV files, as text; stops if one is missing. ``with_file`` adds each row's file_path."""
    raw = spark.read.options(**_CSV_OPTIONS).option("multiLine", multi_line).csv(path)
    require_columns(raw, columns, path)
    file = [F.col("_metadata.file_path").alias("file_path")] if with_file else []
    return raw.select(*file, *[null_tokens_to_null(c, null_tokens).alias(c) for c in columns])


def _typed(text: DataFrame) -> DataFrame:
    """Rank as int and score as double; what is no number becomes null."""
    return text.withColumns({"rank": F.col("rank").try_cast("int"), "score": F.col("score").try_cast("double")})


def read_trends_csv(spark: SparkSession, path: str, null_tokens=NULL_TOKENS,
                    multi_line: bool = True) -> DataFrame:
    """Read trend rows from headed CSV by column name; rank as int and score as double.

    ``multi_line`` allows quoted line breaks at the cost of splitting files
    only at file boundaries (each part file is still read in parallel).
    """
    return _typed(_read_columns(spark, path, TREND_COLUMNS, null_tokens, multi_line))


def read_checked_csv(spark: SparkSession, path: str, null_tokens=NULL_TOKENS) -> DataFrame:
    """Read trend rows from headed CSV that may hold malformed lines, one row per line but the header.

    ``rejected_line`` is the text of a line that has more or fewer fields than the header, or a quote still open at its
    end, with all else null; other lines are read as :func:`read_trends_csv` does. Every line stands by itself, so a
    broken one never swallows the next, and fields can't hold line breaks. Large files are read by many tasks.
    """
    names = spark.read.options(**_CSV_OPTIONS).csv(path)
    require_columns(names, TREND_COLUMNS, path)
    lines = spark.read.text(path)
    header = lines.first()["value"]
    options = _CSV_OPTIONS | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_malformed", "maxCharsPerColumn": "-1"}
    schema = ", ".join(f"`{c}` string" for c in [*names.columns, "_malformed"])
    line = F.col("value")
    open_quote = (F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))) % 2 == 1
    fields = lines.where(line != header).select(line, F.from_csv(line, schema, options).alias("f"))
    broken = open_quote | (line == "") | F.col("f._malformed").isNotNull()
    checked = fields.select(F.when(broken, line).alias("rejected_line"), *[
        F.when(~broken, F.col("f")[c]).alias(c) for c in TREND_COLUMNS])
    return _typed(checked.select(*[null_tokens_to_null(c, null_tokens).alias(c) for c in TREND_COLUMNS], "rejected_line"))


def locate_bad_dates(spark: SparkSession, path: str, columns=("week", "refresh_date"), null_tokens=NULL_TOKENS) -> DataFrame:
    """Where each invalid date stands in headed CSV files: (file_path, row, column_name, raw_value).

    ``row`` counts a file's records from 0, without the header; a record may span lines. Files are read in parallel, each
    by one task, which counts its records as they pass.
    """
    texts = _read_columns(spark, path, [*columns], null_tokens, with_file=True)
    bad = texts.select("file_path", *columns, *[(~is_valid_date_text(c)).alias(f"bad_{c}") for c in columns])

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, seen = None, 0
        for batch in batches:
            files = batch.column(0).to_pylist()
            row = np.empty(len(files), np.int64)
            for k, name in enumerate(files):
                file, seen = name, seen + 1 if name == file else 0
                row[k] = seen
            for k, name in enumerate(columns, 1):
                hits = np.flatnonzero(batch.column(k + len(columns)).to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(hits), pa.array(row[hits]), pa.array([name] * len(hits), pa.string()),
                     batch.column(k).take(hits)], ["file_path", "row", "column_name", "raw_value"])

    return bad.mapInArrow(located, "file_path string, row long, column_name string, raw_value string")


def read_cleaned_csv(spark: SparkSession, path: str, null_tokens=NULL_TOKENS) -> DataFrame:
    """Read cleaned trend rows back from headed CSV: dates parsed, region columns as text.

    The null tokens apply here too, so a final region name written as the
    text NA comes back as null, as the drill-down's region mapping expects.
    """
    from trendlens.functions.dates import strict_date

    text = _read_columns(spark, path, TREND_COLUMNS + ["region_name_cleaned", "region_name_final"], null_tokens)
    return text.withColumns({
        "week": strict_date("week"),
        "refresh_date": strict_date("refresh_date"),
        "rank": F.col("rank").try_cast("int"),
        "score": F.col("score").try_cast("double"),
    })


def read_term_groups_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read term groups from headed CSV by column name, whatever their order, with the same null tokens."""
    return _read_columns(spark, path, TERM_GROUPS.fieldNames(), NULL_TOKENS)
