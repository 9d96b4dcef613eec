"""Token ids and decoded texts against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random
import shutil

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trendlens.llm import byte_pairs

FILE = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encoder():
    with open(FILE, encoding="utf-8") as file:
        return byte_pairs.BytePairEncoder(file.read())


def made_up_texts():
    rng = random.Random(6)
    signs = "abcdefghijklmnop ABC  \n\t\r 0123456789 .,;'\"!?éüñßçøłЖяא中文ทय़😀👩‍👩‍👧\x00\x85\xa0 ​'ll 're's"
    texts = ["".join(rng.choices(signs, k=rng.choice([1, 7, 90, 900]))) for _ in range(400)]
    texts += ["", " ", "  a", "a<|endoftext|>b<|endoftext|>", "<|endoftext|", "ab12" * 500, "th" * 900, "中文" * 700,
              "word  and   more " * 9000, "x" * 70_000 + " y", " " * 70_000 + "z"]
    return texts


def test_same_ids_and_texts_as_the_library(encoder):
    library = Tokenizer.from_file(FILE)
    for text in made_up_texts():
        ids = library.encode(text, add_special_tokens=False).ids
        assert list(encoder.encode(text)) == ids
        assert encoder.decode(ids).decode() == library.decode(ids, skip_special_tokens=False) == text
    for ids in ([0], [200, 201, 120], [50256, 160]):
        assert encoder.decode(ids).decode() == library.decode(ids, skip_special_tokens=False)


def test_forced_cuts_cross_no_token(encoder):
    assert 0 < sum(encoder.joined) < 1 << 15
    assert encoder.joined[ord("t") << 8 | ord("h")] and not encoder.joined[ord("e") << 8 | ord(" ")]


def test_forgetting_changes_nothing(encoder, monkeypatch):
    texts = made_up_texts()[:80]
    whole = [list(encoder.encode(t)) for t in texts]
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 5)
    assert [list(encoder.encode(t)) for t in texts] == whole


def test_columns_on_a_table(spark, tmp_folder):
    texts = [*made_up_texts(), None]
    path = shutil.copy(FILE, tmp_folder)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    rows = byte_pairs.with_tokens(docs, path).withColumn("back", byte_pairs.decoded(F.col("token_ids"))).collect()
    library = Tokenizer.from_file(FILE)
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["token_ids"] == library.encode(text, add_special_tokens=False).ids
        assert (row["n_tokens"], row["back"]) == (len(row["token_ids"]), text)
    assert byte_pairs.with_tokens(docs.limit(0)).count() == 0


def test_digests_of_the_documents_table(spark, tmp_folder):
    texts = ["One text, two tests.", None, "Übung"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(tmp_folder + "/documents.parquet")
    library = Tokenizer.from_file(FILE)
    for row in byte_pairs.document_tokens(spark, tmp_folder).collect():
        text = texts[row["doc_id"]] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
