"""Piece ids against the library whose results they must equal."""

from __future__ import annotations

import hashlib
import os
import pickle
import random

import numpy as np
import pytest
import sentencepiece

from trendlens.llm import sentence_pieces as pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=PATH)


def test_made_up_texts_give_the_librarys_ids(library, monkeypatch):
    monkeypatch.setattr(pieces, "PIECE", 9)
    monkeypatch.setattr(pieces, "REMEMBERED", 50)
    monkeypatch.setattr(pieces, "PAIRS", 50)
    encoder = pickle.loads(pickle.dumps(pieces.load_encoder(PATH)))
    rng = random.Random(5)
    parts = [*" " * 6, *"abcdeéthins\n\t128.,'(", "▁", "ﬁ", "梦", "\U0001F600", "\x00", "<s>", "<0x41>", " " * 11, " " * 40, "the", "ing", "İß"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randrange(30)))
        ids = encoder.encode(text).tolist()
        assert ids == library.encode(text, add_bos=True, add_eos=True)
        assert encoder.decode(ids).decode() == library.decode(ids)
    for _ in range(4000):  # ids in any order, with bytes that form no characters
        ids = [rng.choice([rng.randrange(1, 32000), rng.randrange(3, 259)]) for _ in range(rng.randrange(12))]
        assert encoder.decode(ids).decode() == library.decode(ids)


def test_dead_ends_are_taken_back():
    # Joins give "ab" first, so that "a" + "bc" never arises, though "abc" has no piece of its own.
    names = ["▁", "a", "b", "c", "d", "ab", "bc", "cd", "bcd"]
    scores = [0, 0, 0, 0, 0, -1, -3, -2, -4]
    encoder = pieces.PieceEncoder({p: (i, s) for i, (p, s) in enumerate(zip(names, scores))}, [*range(100, 356)], 98, 99)
    for text in ("abcd", "abc", "bcdbc", "aabcdbcab", "bcd" * 40 + "c"):
        assert encoder.split(text) == encoder.joined(text)


def test_models_that_mix_letters_and_signs_are_refused():
    with pytest.raises(ValueError):
        pieces.PieceEncoder({"a.": (0, 0.0), "a": (1, 0.0), ".": (2, 0.0)}, [*range(256)], 1, 2)


def test_documents(spark, library, tmp_folder):
    texts = [None, "", " ", "a" * 70_000, "word " * 30_000, "Zwei Wörter\n", "Zwei Wörter\n", "梦\U0001F600 \x00"]
    docs = spark.createDataFrame([(i if i != 5 else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, piece_ids string")
    rows = pieces.with_piece_ids(docs).collect()
    assert sorted(r["piece_ids"] for r in rows) == sorted(library.encode(t or "", add_bos=True, add_eos=True) for t in texts)
    assert all(r["n_pieces"] == len(r["piece_ids"]) for r in rows)
    docs.write.parquet(f"{tmp_folder}/documents.parquet")
    found = {tuple(r) for r in pieces.document_pieces(spark, tmp_folder).collect()}
    want = set()
    for i, t in enumerate(texts):
        ids = library.encode(t or "", add_bos=True, add_eos=True)
        want.add((i if i != 5 else None, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                  hashlib.sha256((t or "").encode()).hexdigest()))
    assert found == want
    assert pieces.with_piece_ids(docs.limit(0)).collect() == []
