"""Byte-pair encoding of texts, and back, with forced-boundary splitting.

Merges only ever join neighbouring bytes that stand next to each other inside
some token of the vocabulary. Where two neighbouring bytes do so in no token,
no merge can cross, so the text is certainly cut there. Each fragment between
cuts is encoded by itself, and the results are concatenated.

The vocabulary is a byte-level tokenizer file (JSON) of the ``tokenizers``
library. Results equal that library's, without special tokens added and with
those in the text recognised. A null text counts as empty and has no tokens.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterable
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from trendlens.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Texts are split into words, numbers, runs of other signs and white space before any merge.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space after another sign always starts a word, so long texts are read in pieces cut there.
WORD_START = regex.compile(r"(?<=\S)(?= )")
PIECE = 1 << 16
#: Words that a task remembers, twice over.
REMEMBERED = 300_000


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in tokenizer files: itself if printable, else the next from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


class BytePairEncoder:
    def __init__(self, definition: str):
        """``definition``: the content of a tokenizer file."""
        spec = json.loads(definition)
        added = spec["added_tokens"]
        before = spec["pre_tokenizer"]
        if (spec["normalizer"] or before["type"] != "ByteLevel" or before["add_prefix_space"] or not before["use_regex"]
                or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)):
            raise ValueError("only plain byte-level tokenizer files are supported")
        letters = _byte_letters()
        vocabulary = spec["model"]["vocab"]
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items()}
        self.byte_ids = [0] * 256
        self.joined = bytearray(1 << 16)
        for i, token in self.bytes_of.items():
            if len(token) == 1:
                self.byte_ids[token[0]] = i
            for a, b in zip(token, token[1:]):
                self.joined[a << 8 | b] = 1
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.ranks = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.results = [vocabulary[a + b] for a, b in pairs]
        self.special = {t["content"]: t["id"] for t in added}
        self.bytes_of |= {i: content.encode() for content, i in self.special.items()}
        names = sorted(self.special, key=len, reverse=True)
        self.special_names = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        #: Packed ids of words met lately, and of those met before them; a word that comes up again stays.
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def __getstate__(self):
        return self.__dict__ | {"words": {}, "older": {}}

    def _merged(self, fragment: bytes) -> list[int]:
        """Join the neighbouring pair of the lowest rank, leftmost first, until none is left."""
        ids, ranks = [self.byte_ids[b] for b in fragment], self.ranks
        if len(ids) < 64:
            rank_of, none = ranks.get, len(self.results)
            waiting = [rank_of(pair, none) for pair in zip(ids, ids[1:])]
            while waiting and (rank := min(waiting)) < none:
                k = waiting.index(rank)
                ids[k:k + 2] = [self.results[rank]]
                del waiting[k]
                if k:
                    waiting[k - 1] = rank_of((ids[k - 1], ids[k]), none)
                if k < len(waiting):
                    waiting[k] = rank_of((ids[k], ids[k + 1]), none)
            return ids
        # For long fragments: pairs wait in a heap, and links between neighbours replace deletions.
        after = [*range(1, len(ids)), -1]
        before = [*range(-1, len(ids) - 1)]
        waiting = [(ranks[pair], k, *pair) for k, pair in enumerate(zip(ids, ids[1:])) if pair in ranks]
        heapify(waiting)
        while waiting:
            rank, k, a, b = heappop(waiting)
            follower = after[k]
            if ids[k] != a or follower < 0 or ids[follower] != b:
                continue
            ids[k], ids[follower], after[k] = self.results[rank], -1, after[follower]
            if after[k] >= 0:
                before[after[k]] = k
            for left in (before[k], k):
                right = after[left] if left >= 0 else -1
                if right >= 0 and (pair := (ids[left], ids[right])) in ranks:
                    heappush(waiting, (ranks[pair], left, *pair))
        return [i for i in ids if i >= 0]

    def _word(self, word: str) -> bytes:
        """Encode a word fragment by fragment, unless it is still remembered."""
        packed = self.words.get(word) or self.older.get(word)
        if packed is None:
            data, joined, ids, start = word.encode(), self.joined, [], 0
            for cut in [k for k in range(1, len(data)) if not joined[data[k - 1] << 8 | data[k]]]:
                ids += self._merged(data[start:cut])
                start = cut
            packed = array("i", ids + self._merged(data[start:])).tobytes()
        if len(self.words) >= REMEMBERED:
            self.older, self.words = self.words, {}
        self.words[word] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text."""
        packed = []
        for part in self.special_names.split(text) if self.special_names else [text]:
            if part in self.special:
                packed.append(array("i", [self.special[part]]).tobytes())
                continue
            start = 0
            while start < len(part):
                cut = WORD_START.search(part, start + PIECE) if len(part) - start > PIECE else None
                end = cut.start() if cut else len(part)
                known = self.words.get
                packed.append(b"".join([known(word) or self._word(word) for word in WORDS.findall(part, start, end)]))
                start = end
        return np.frombuffer(b"".join(packed), np.int32)

    def decode(self, ids: Iterable[int]) -> bytes:
        """The text in UTF-8; bytes that form no character, as in ids cut out of a text, become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace").encode()


def _shared_encoder(tokenizer: str | None) -> Broadcast:
    """The encoder, sent to each executor once. The driver reads the file; a vocabulary is a few megabytes."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        return SparkSession.active().sparkContext.broadcast(BytePairEncoder(file.read()))


def encoded(text: Column, tokenizer: str | None = None) -> Column:
    """Token ids of a text column. ``tokenizer``: path of a tokenizer file that the driver can open."""
    encoder = _shared_encoder(tokenizer)

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        return pa.array([encoder.value.encode(text.as_py()) for text in texts], pa.list_(pa.int32()))

    return ids_of(F.coalesce(text, F.lit("")))


def decoded(ids: Column, tokenizer: str | None = None) -> Column:
    """The text that a column of token ids stands for."""
    encoder = _shared_encoder(tokenizer)

    @F.arrow_udf("string")
    def text_of(ids: pa.Array) -> pa.Array:
        return pa.array([encoder.value.decode(row.values.to_numpy().tolist()) for row in ids], pa.binary()).cast(pa.string())

    return text_of(F.coalesce(ids, F.array().cast("array<int>")))


def with_tokens(docs: DataFrame, tokenizer: str | None = None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and ``n_tokens``, which replace columns of these names."""
    ids = docs.withColumn("token_ids", encoded(F.col(text_col), tokenizer))
    return ids.withColumn("n_tokens", F.size("token_ids").cast("long"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many tokens, and digests of the ids (decimal, joined by commas) and of the decoded text."""
    docs = with_tokens(spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text"))
    return docs.select("doc_id", "n_tokens",
                       F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2(decoded(F.col("token_ids")), 256).alias("decoded_sha256"))
