"""Streaming jobs: the final tables equal the batch results for any batching and across restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import as_multiset, scale_folder
from trendlens.operators import rankings
from trendlens.plans import common
from trendlens.streaming import jobs


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """Trend rows of the smallest scale split into five files, landing in two rounds."""
    root = str(tmp_path_factory.mktemp("landing"))
    rows = common.trends(spark, scale_folder()).withColumn("_part", F.abs(F.hash("week", "region_name")) % 5)
    files = []
    for i in range(5):
        path = os.path.join(root, f"part{i}")
        rows.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        files.append(next(f for f in os.listdir(path) if f.endswith(".parquet")))
        files[-1] = os.path.join(path, files[-1])
    return root, files


def land(files, src, upto):
    for i, f in enumerate(files[:upto]):
        target = os.path.join(src, f"trend_rows_{i}.parquet")
        if not os.path.exists(target):
            os.link(f, target)


def run_twice(spark, tmp_path, landing, job):
    """Run a job on the first files, stop, land the rest, and run it again on the same checkpoint."""
    _, files = landing
    src = str(tmp_path / "src")
    os.makedirs(src)
    land(files, src, 2)
    job(src)
    land(files, src, 5)
    return job(src)


def test_clean_stream_restart(spark, tmp_path, landing):
    folder = scale_folder()
    aliases = common.aliases(spark, folder)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    out = run_twice(spark, tmp_path, landing,
                    lambda src: jobs.clean_stream(spark, src, "*.parquet", aliases, sink, ckpt, 1))
    assert as_multiset(out.collect()) == as_multiset(common.cleaned(spark, folder).collect())


def test_dedup_stream_restart(spark, tmp_path, landing):
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    out = run_twice(spark, tmp_path, landing,
                    lambda src: jobs.dedup_stream(spark, src, "*.parquet", sink, ckpt, 2))
    expected = common.trends(spark, scale_folder()).distinct()
    assert as_multiset(out.collect()) == as_multiset(expected.collect())


def test_rank1_and_top_terms_streams_restart(spark, tmp_path, landing):
    folder = scale_folder()
    a, g = common.aliases(spark, folder), common.term_groups(spark, folder)
    sink, ckpt = str(tmp_path / "counts"), str(tmp_path / "ckpt1")
    counts = run_twice(spark, tmp_path, landing,
                       lambda src: jobs.rank1_counts_stream(spark, src, "*.parquet", a, g, sink, ckpt, 2))
    wide = common.wide(spark, folder)
    assert as_multiset(counts.collect()) == as_multiset(rankings.rank1_term_counts(wide).collect())
    src2 = tmp_path / "second"
    src2.mkdir()
    top = run_twice(spark, src2, landing,
                    lambda src: jobs.top_rank1_terms_stream(spark, src, "*.parquet", a, g,
                                                            str(tmp_path / "top"), str(tmp_path / "ckpt2"), 2))
    assert as_multiset(top.collect()) == as_multiset(rankings.top_rank1_terms(wide).collect())
