"""Archives written, normalised and read back. All pages are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random

import pytest

from trendlens.llm import warc

HTML = ["<p>one</p>", "", None, "<p>one</p>", "WARC/1.1\r\nWARC-Type: response\r\n\r\n", "é😀\r\n\r\n\x00" * 50, "",
        "x" * 3_000_000, "<p>one</p>", "\r\n"]


@pytest.fixture(scope="module")
def pages(spark):
    urls = ["http://a.example/1", None, "http://b.example/a b\r\nWARC-Type: x"]
    rows = [(i * 7 % 10, urls[i % 3], html, "clash") for i, html in enumerate(HTML)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, record_type string").repartition(3)


def expected(pages, least=0):
    html = {r["page_id"]: (r["html"] or "").encode() for r in pages.collect()}
    rows = set()
    for i, payload in html.items():
        first = min(k for k, other in html.items() if other == payload) if len(payload) >= least else i
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        rows.add((i, len(payload), digest, "response" if first == i else "revisit", None if first == i else first))
    return rows, html


@pytest.mark.parametrize("least", [0, 5])
def test_round_trip(spark, pages, tmp_folder, least):
    warc.write_streams(pages, tmp_folder, least_bytes=least)
    index = warc.normalise(spark, tmp_folder + "/streams", tmp_folder)
    rows = warc.read_records(index, with_payload=True).collect()
    want, html = expected(pages, least)
    assert {tuple(r)[:5] for r in rows} == want and len(rows) == len(html)
    assert all(r["payload"] == (html[r["page_id"]] if r["record_type"] == "response" else None) for r in rows)
    assert {tuple(r) for r in warc.read_records(index).collect()} == want


def test_repeated_and_missing_ids_give_one_record_a_row(spark, tmp_folder):
    rows = [(1, "a"), (2, "a"), (2, "a"), (2, "own"), (None, "a"), (None, "b"), (None, "b"), (3, "c"), (3, "c")]
    warc.write_streams(spark.createDataFrame(rows, "page_id long, html string").selectExpr("*", "'http://a.example' url"), tmp_folder)
    index = warc.normalise(spark, tmp_folder + "/streams", tmp_folder)
    got = [(r["page_id"], r["record_type"], r["refers_to"], r["payload"] and bytes(r["payload"]).decode())
           for r in warc.read_records(index, with_payload=True).collect()]
    want = [(1, "response", None, "a"), (2, "revisit", 1, None), (2, "revisit", 1, None), (2, "response", None, "own"),
            (None, "revisit", 1, None), (None, "response", None, "b"), (None, "response", None, "b"),
            (3, "response", None, "c"), (3, "response", None, "c")]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_each_record_is_a_member_and_the_text_stays_the_same(spark, pages, tmp_folder):
    warc.write_streams(pages, tmp_folder)
    index = warc.normalise(spark, tmp_folder + "/streams", tmp_folder).collect()
    names = sorted(os.listdir(tmp_folder + "/archives"))
    sources = sorted(n for n in os.listdir(tmp_folder + "/streams") if n.endswith(".gz"))
    assert len(names) == len(sources)  # nothing unfinished is left
    for name, source in zip(names, sources):
        with open(f"{tmp_folder}/archives/{name}", "rb") as file:
            data = file.read()
        with gzip.open(f"{tmp_folder}/streams/{source}") as file:
            assert gzip.decompress(data) == file.read()
        own = sorted((r["offset"], r["length"]) for r in index if r["archive"].endswith(name))
        assert sum(length for _, length in own) == len(data)
        for offset, length in own:
            assert gzip.decompress(data[offset:offset + length]).startswith(b"WARC/1.1\r\n")


def test_damaged_archives_are_reported_and_members_may_be_mixed(tmp_folder):
    record = b"WARC/1.0\r\nWARC-Type: metadata\r\nWARC-Record-ID: <urn:x>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    def rewritten(data):
        path = f"{tmp_folder}/{random.random()}.gz"
        with open(path, "wb") as file:
            file.write(data)
        return list(warc._rewrite("file:" + path, f"file:{tmp_folder}/out/x.warc.gz"))
    assert len(rewritten(gzip.compress(record * 2) + gzip.compress(record))) == 3
    assert rewritten(gzip.compress(b"")) == []
    for damaged in (record[:-6], record[:30]):
        with pytest.raises(ValueError):
            rewritten(gzip.compress(damaged))


def test_empty_table(spark, pages, tmp_folder):
    warc.write_streams(pages.limit(0), tmp_folder)
    assert warc.read_records(warc.normalise(spark, tmp_folder + "/streams", tmp_folder)).count() == 0
