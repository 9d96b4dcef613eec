"""Prepare the documents table for training: filter, deduplicate, decontaminate, redact and tokenize it.

Each stage takes the session, the documents that its predecessor kept, and the folder of the input tables. All but the
last return the columns of the documents table.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from trendlens.llm import byte_pairs, decontamination, near_duplicates, quality, secrets
from trendlens.runtime import run_folder
from trendlens.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of low quality."""
    return quality.good_documents(docs, spark.read.parquet(table_path(folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.first_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of an evaluation benchmark."""
    return decontamination.without_benchmark_passages(docs, spark.read.parquet(table_path(folder, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts."""
    return secrets.redact(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add token ids and their number."""
    return byte_pairs.with_tokens(docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each one's result is written to the shared folder and read again."""
    work, docs = run_folder(spark, "corpus"), spark.read.parquet(table_path(folder, "documents"))
    for place, (name, stage) in enumerate(STAGES, 1):
        path = posixpath.join(work, f"{place}-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
