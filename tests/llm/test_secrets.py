"""Secret spans against a plain regular-expression search. All credentials here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from trendlens.llm import secrets

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def brute_spans(text):
    text = text or ""
    spans = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans)


def made_up_texts():
    rng = random.Random(8)
    pieces = ['token = "', "secret=", "PassWord: ", "api_key='", "AKIA", "ABCDEFGHIJ0123456", "0123456789abcdef" * 2,
              "deadbeef", " ", "\n", "😀é", "abc", "=", ":", '"', "token", "x" * 7, "ABCD"]
    texts = ["".join(rng.choices(pieces, k=rng.choice([3, 10, 60]))) for _ in range(150)]
    return texts + [None, "", "plain", "secret=token:abcdefgh", "token=" + "ab12" * 9 + " end", texts[0], texts[0]] + [
        "password=hunter22 " * 3000]


@pytest.fixture(scope="module")
def frame(spark):
    rows = [(i, t, len(t or ""), "clash") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, n_chars long, blob string")


def as_spans(row):
    return [(s["start"], s["rule"], s["end"], s["kind"]) for s in row["found"]]


def test_spans_match_a_plain_search(frame):
    got = {r["doc_id"]: as_spans(r) for r in secrets.scan_versions(frame).collect()}
    assert got == {i: brute_spans(t) for i, t in enumerate(made_up_texts())}


def test_ledger_scans_only_new_texts_and_rules(spark, frame, tmp_folder):
    ledger = tmp_folder + "/ledger"
    first = frame.where("doc_id < 50")
    secrets.scan_versions(first, ledger, secrets.RULES[:2]).count()
    texts = made_up_texts()
    assert spark.read.parquet(ledger).count() == len({t or "" for t in texts[:50]})
    secrets.scan_versions(first, ledger, secrets.RULES[:2]).count()
    assert spark.read.parquet(ledger).count() == len({t or "" for t in texts[:50]})
    got = {r["doc_id"]: as_spans(r) for r in secrets.scan_versions(frame, ledger).collect()}
    assert got == {i: brute_spans(t) for i, t in enumerate(texts)}
    rules = {tuple(r["rules"]) for r in spark.read.parquet(ledger).where("size(rules) < 3").collect()}
    assert rules == {("assign/1", "access/1"), ("hex/1",)}


def test_counts_and_digest_of_the_documents_table(spark, frame, tmp_folder):
    frame.write.parquet(tmp_folder + "/documents.parquet")
    rows = {r["doc_id"]: r for r in secrets.document_secrets(spark, tmp_folder).collect()}
    for i, text in enumerate(made_up_texts()):
        spans = brute_spans(text)
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        assert rows[i]["spans"] == joined
        assert rows[i]["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        assert [rows[i][f"n_{k}"] for k in ("assign", "access", "hex")] == [
            sum(s[3] == k for s in spans) for k in ("assign", "access", "hex")]


def test_redaction_replaces_joined_spans(frame):
    kept = {r["doc_id"]: r for r in secrets.redact(frame).collect()}
    for i, text in enumerate(made_up_texts()):
        zones = []
        for start, _, end, _ in brute_spans(text):
            if zones and start <= zones[-1][1]:
                zones[-1][1] = max(end, zones[-1][1])
            else:
                zones.append([start, end])
        want = text
        for start, end in reversed(zones):
            want = want[:start] + "[secret]" + want[end:]
        assert kept[i]["text"] == want and kept[i]["n_chars"] == len(want or "")
    assert secrets.redact(frame).columns == frame.columns


def test_repeated_rows_keep_the_places_of_one_text(spark):
    text = "a token=abcdef123 and password: hunter2222 end"
    rows = [(1, text), (1, text), (1, text), (None, text + "!"), (None, text + "!"), (2, "plain"), (2, "plain")]
    found = secrets.scan_versions(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    assert all(as_spans(r) == ([] if r["doc_id"] == 2 else brute_spans(text)) for r in found)


def test_empty_table(frame):
    assert secrets.scan_versions(frame.limit(0)).count() == 0
    assert secrets.redact(frame.limit(0)).count() == 0
