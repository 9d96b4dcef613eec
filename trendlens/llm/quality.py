"""Quality of documents from a linear-chain conditional random field over their lines.

Every line is labelled good or bad. Its features are shares of capitals, digits
and signs, word length and repetition, and the same figures of the lines before
and after. A document's label stands for all of its lines in training. The
forward-backward algorithm gives each line's probability of being good, and a
document's score is their mean, weighted by line length.

The model learns from a bounded sample of labelled documents (``LEARN_DOCS``). Of those
longer than ``LEARN_CHARS`` it reads lines from all over; scores are of whole texts.
An empty or null text is one empty line.
"""

from __future__ import annotations

from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from trendlens.llm.samples import held_out, learning_rows, stretches, text_groups
from trendlens.sources.tables import table_path

LEARN_DOCS, LEARN_CHARS = 4000, 20_000
THRESHOLD = 0.3

_KINDS = np.zeros(256, np.uint8)  # 0: small letters, spaces, letters beyond ASCII
_KINDS[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = 1
_KINDS[list(b"0123456789")] = 2
_KINDS[list(b".,;:'\"?()-")] = 3
_KINDS[list(b"!#$%&*+/<=>@[\\]^_`{|}~")] = 4
_KINDS = _KINDS.tobytes()


class Lines(NamedTuple):
    features: np.ndarray  #: a row per line
    length: np.ndarray  #: characters of each line, in bytes, and one for its end
    count: np.ndarray  #: lines of each document


def read_lines(texts: list[bytes]) -> Lines:
    """Line features of whole texts."""
    joined = b"\n".join(texts)
    lines = joined.split(b"\n")
    length = np.fromiter(map(len, lines), np.int64, len(lines)) + 1
    starts = np.cumsum(length) - length
    kinds = np.frombuffer(joined.translate(_KINDS) + b"\0", np.uint8)
    words = np.zeros((len(lines), 3))
    for k, line in enumerate(lines):
        parts = line.split()
        words[k] = len(parts), len(set(parts)), sum(map(eq, parts, parts[1:]))
    total = np.maximum(words[:, 0], 1)
    capitals, digits, stops, signs = (
        np.add.reduceat(kinds == kind, starts, dtype=np.int64) / length for kind in (1, 2, 3, 4))
    own = np.column_stack([
        capitals, digits, stops, signs, np.minimum(20 * signs, 1), np.minimum(length / total, 40) / 10,
        words[:, 1] / total, np.minimum(5 * words[:, 2] / total, 1), np.log(length) / 10, words[:, 0] == 0])
    count = np.array([text.count(b"\n") + 1 for text in texts])
    last = np.cumsum(count) - 1
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[last - count + 1] = after[last] = 0
    edge = np.zeros((len(lines), 2))
    edge[last - count + 1, 0] = edge[last, 1] = 1
    return Lines(np.column_stack([own, before, after, edge, np.ones(len(lines))]), length, count)


class LineField:
    """Label weights and transition weights of a two-label chain."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights, self.moves = weights, moves

    def marginals(self, lines: Lines, weight: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probabilities of being bad and good, and the expected moves between labels.

        ``weight`` says how much each document's moves count; without it they are not added up.

        All documents advance together, the longest first, so that those still running are a prefix.
        """
        good = 1 / (1 + np.exp(-np.clip(lines.features @ self.weights, -30, 30)))
        given = np.column_stack([1 - good, good])
        moves = np.exp(self.moves)
        order = np.argsort(-lines.count, kind="stable")
        count = lines.count[order]
        first = (np.cumsum(lines.count) - lines.count)[order]
        running = np.searchsorted(-count, -np.arange(1, count[0] + 1), side="right") if len(count) else []
        ahead = given.copy()
        ahead[first] /= ahead[first].sum(axis=1, keepdims=True)
        for step, n in enumerate(running[1:], 1):
            at = first[:n] + step
            now = (ahead[at - 1] @ moves) * given[at]
            ahead[at] = now / now.sum(axis=1, keepdims=True)
        back, expected = np.ones_like(given), np.zeros((2, 2))
        for step, n in reversed([*enumerate(running)][1:]):
            at = first[:n] + step
            onward = given[at] * back[at]
            now = onward @ moves.T
            if weight is not None:
                pair = ahead[at - 1][:, :, None] * moves * onward[:, None, :]
                expected += np.tensordot(weight[order[:n]] / pair.sum(axis=(1, 2)), pair, 1)
            back[at - 1] = now / now.sum(axis=1, keepdims=True)
        both = ahead * back
        return both / both.sum(axis=1, keepdims=True), expected

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Length-weighted share of good lines of each text."""
        lines = read_lines(texts)
        good = self.marginals(lines)[0][:, 1] * lines.length
        starts = np.cumsum(lines.count) - lines.count
        return np.clip(np.add.reduceat(good, starts) / np.add.reduceat(lines.length, starts), 0, 1)


def learn(texts: list[bytes], labels: list[int], rounds: int = 200, rate: float = 0.1) -> LineField:
    """Maximum likelihood with a small penalty on large weights, by gradient steps of adapted size (Adam).

    The lines of good and of bad documents count the same in sum. Without texts, every line is as likely good as bad.
    """
    if not texts:
        return LineField(np.zeros(read_lines([b""]).features.shape[1]), np.zeros((2, 2)))
    lines, labels = read_lines(texts), np.asarray(labels)
    weight = 1 / (2 * np.maximum(np.bincount(labels, lines.count, 2), 1))[labels]
    label, of_line = np.repeat(labels, lines.count), np.repeat(weight, lines.count)
    seen = np.diag(np.bincount(labels, weight * (lines.count - 1), 2))
    size = lines.features.shape[1]
    theta, mean, spread = np.zeros(size + 4), np.zeros(size + 4), np.zeros(size + 4)
    for step in range(1, rounds + 1):
        found, expected = LineField(theta[:size], theta[size:].reshape(2, 2)).marginals(lines, weight)
        slope = np.concatenate([lines.features.T @ (of_line * (label - found[:, 1])), (seen - expected).ravel()])
        slope -= 1e-4 * theta
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        theta = theta + rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return LineField(theta[:size], theta[size:].reshape(2, 2))


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> LineField:
    """Learn from documents with a label of 0 or 1, without those held out for testing."""
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy(id_col).agg(F.max(label_col).alias("_label"))
    sample = (docs.select(id_col, stretches(F.coalesce(text_col, F.lit("")), LEARN_CHARS, 20).alias("_text"))
              .join(learning_rows(known, id_col, LEARN_DOCS), id_col).select("_text", "_label").toArrow().sort_by(
                  [("_text", "ascending"), ("_label", "ascending")]))
    return learn([text.encode() for text in sample["_text"].to_pylist()], sample["_label"].to_pylist())


def quality_score(text: Column, model: LineField) -> Column:
    """Score from 0 to 1 of a text column, higher for better texts."""
    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([model.scores(group) for group in text_groups(texts)]))

    return scores(F.coalesce(text, F.lit("")).cast("binary"))


def good_documents(docs: DataFrame, labels: DataFrame, text_col: str = "text", threshold: float = THRESHOLD,
                   **columns) -> DataFrame:
    """``docs`` without those that score below the threshold."""
    model = learn_quality(docs, labels, text_col=text_col, **columns)
    return docs.where(quality_score(F.col(text_col), model) >= threshold)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: whether it was held out from learning, its score, and 1 if the score reaches the threshold."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    model = learn_quality(docs, spark.read.parquet(table_path(folder, "labels")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
