"""The stages work on what is kept, and their decisions take effect."""

from __future__ import annotations

import os

import corpus_pipeline
from trendlens.llm import decontamination, near_duplicates, quality, secrets


def test_pipeline(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(folder + "/documents.parquet")
    kept = corpus_pipeline.run(spark, folder)
    assert kept.columns == [*docs.columns, "token_ids", "n_tokens"]
    assert 0 < kept.count() < docs.count()
    groups = near_duplicates.near_duplicate_groups(kept)
    assert groups.where("doc_id != component_id").count() == 0
    assert decontamination.benchmark_passages(kept, spark.read.parquet(folder + "/benchmark.parquet")).count() == 0
    assert secrets.scan_versions(kept).where("size(found) > 0").count() == 0
    assert kept.where("n_chars != length(text) or n_tokens != size(token_ids)").count() == 0
    labels = spark.read.parquet(folder + "/labels.parquet")
    good = quality.good_documents(docs, labels).select("doc_id")
    assert kept.join(good, "doc_id", "left_anti").count() == 0


def test_rows_with_repeated_or_missing_ids_are_treated_too(spark):
    """All texts but the benchmark's, and the password, are made up for the test."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    passage = spark.read.parquet(folder + "/benchmark.parquet").where("length(text) > 100").first()["text"]
    one, two = "one day the river rose over its banks", "nobody had seen such a long train before"
    secret = "the password=hunter2222 was changed"

    def after(stage, rows):
        docs = spark.createDataFrame([(i, text, len(text)) for i, text in rows], "doc_id long, text string, n_chars long")
        return sorted((tuple(r) for r in stage(spark, docs, folder).collect()), key=repr)

    rows = [(9, one), (7, one), (7, one), (None, one), (None, two), (None, two)]
    assert after(corpus_pipeline.drop_near_duplicates, rows) == [(7, one, len(one)), (None, two, len(two))]
    rows = [(None, passage), (None, two), (4, passage), (4, one)]
    assert after(corpus_pipeline.drop_benchmark_leaks, rows) == [(4, one, len(one)), (None, two, len(two))]
    hidden = "the [secret] was changed"
    rows = [(None, secret), (None, secret), (5, secret), (5, secret), (5, one)]
    assert after(corpus_pipeline.redact_secrets, rows) == sorted(
        [(5, hidden, len(hidden))] * 2 + [(5, one, len(one))] + [(None, hidden, len(hidden))] * 2, key=repr)


def test_stages_keep_the_columns_and_accept_no_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(folder + "/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns and result.count() == 0
    assert corpus_pipeline.tokenize(spark, docs, folder).count() == 0
