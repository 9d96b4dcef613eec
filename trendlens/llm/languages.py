"""Language of a text by a convolutional network over its bytes.

Texts are cut into windows of ``WINDOW`` bytes. Each byte is embedded, filters of
several widths run over the window, the strongest response of each is kept, and
a softmax layer gives the probabilities of the languages. A text's answer is the
normalised geometric mean of its windows' probabilities, weighted by length.

The network learns in numpy from a bounded sample of texts of known language
(``LEARN_DOCS``, the same number for each language if there are enough), and of long
ones from ``LEARN_CHARS`` characters from all over. Texts that are null or have no
letter are ``und`` (undetermined) with score 0, as are all if nothing was learned.
Of languages equally likely the first in the alphabet wins. Repeated rows count each time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from trendlens.llm.samples import held_out, learning_rows, stretches, text_groups
from trendlens.sources.tables import table_path

WINDOW = 256
EMBEDDED, WIDTHS, FILTERS = 4, (2, 3, 4), 8
LEARN_DOCS, LEARN_CHARS = 3000, 1024
#: Windows computed at a time, which bounds memory.
BATCH = 512


def windows_of(text: bytes) -> np.ndarray:
    """A row per window, the last one filled up with zero bytes; none for an empty text."""
    return np.frombuffer(text + bytes(-len(text) % WINDOW), np.uint8).reshape(-1, WINDOW)


class ByteNetwork:
    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages, reach, wide = languages, max(WIDTHS), FILTERS * len(WIDTHS)
        #: Which of the bytes ahead each filter sees: one matrix holds the filters of all widths.
        self.sees = np.repeat(np.arange(reach)[:, None] < np.repeat(WIDTHS, FILTERS), EMBEDDED, axis=0)
        self.layers = [rng.normal(0, 1, (256, EMBEDDED)), rng.normal(0, 0.4, (reach * EMBEDDED, wide)) * self.sees,
                       np.zeros(wide), rng.normal(0, 0.1, (wide, len(languages))), np.zeros(len(languages))]
        self.layers = [x.astype(np.float32) for x in self.layers]

    def _responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What each filter sees at each place, and its response there."""
        embedded = self.layers[0][windows].reshape(len(windows), -1)
        seen = np.lib.stride_tricks.sliding_window_view(embedded, max(WIDTHS) * EMBEDDED, axis=1)[:, ::EMBEDDED]
        return seen, (np.ascontiguousarray(seen).reshape(-1, seen.shape[2]) @ self.layers[1]).reshape(*seen.shape[:2], -1)

    def _log_chances(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled + self.layers[2], 0) @ self.layers[3] + self.layers[4]
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def log_chances(self, windows: np.ndarray) -> np.ndarray:
        """Log probability of each language for each window."""
        return np.concatenate([np.zeros((0, len(self.languages)), np.float32), *(
            self._log_chances(self._responses(windows[k:k + BATCH])[1].max(axis=1)) for k in range(0, len(windows), BATCH))])

    def slopes(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradient of the mean log probability of the right languages, per layer."""
        table, filters, offset, out, _ = self.layers
        seen, responses = self._responses(windows)
        rows, best = np.arange(len(windows))[:, None], responses.argmax(axis=1)
        pooled = np.take_along_axis(responses, best[:, None], 1)[:, 0]
        active = np.maximum(pooled + offset, 0)
        wrong = -np.exp(self._log_chances(pooled))
        wrong[np.arange(len(labels)), labels] += 1
        wrong /= len(labels)
        back = (wrong @ out.T) * (active > 0)
        # Only the place of a filter's strongest response takes part.
        at_filters = np.einsum("wf,wfk->kf", back, seen[rows, best]) * self.sees
        at_table = np.zeros_like(table)
        bytes_seen = windows[rows[:, :, None], best[:, :, None] + np.arange(max(WIDTHS))]
        np.add.at(at_table, bytes_seen, (back[:, :, None] * filters.T).reshape(*bytes_seen.shape, EMBEDDED))
        return [at_table, at_filters, back.sum(axis=0), active.T @ wrong, wrong.sum(axis=0)]

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """Most probable language and its probability for each text; ``und`` and 0 for empty ones."""
        names, chances = ["und"] * len(texts), np.zeros(len(texts))
        cut = [windows_of(text) for text in texts]
        if not self.languages or not sum(map(len, cut)):
            return names, chances
        found = self.log_chances(np.concatenate(cut)).astype(float)
        start = 0
        for k, (text, windows) in enumerate(zip(texts, cut)):
            if len(windows):
                weight = np.full(len(windows), WINDOW / len(text))
                weight[-1] -= (-len(text) % WINDOW) / len(text)
                mean = np.exp(weight @ found[start:start + len(windows)])
                names[k], chances[k] = self.languages[mean.argmax()], mean.max() / mean.sum()
                start += len(windows)
        return names, chances


def learn(texts: list[bytes], languages: list[str], rounds: int = 8, rate: float = 0.01, seed: int = 0) -> ByteNetwork:
    """Train on the windows of ``texts`` in random batches, with steps of adapted size (Adam)."""
    names = sorted(set(languages))
    network, rng = ByteNetwork(names, seed), np.random.default_rng(seed)
    cut = [windows_of(text) for text in texts]
    if not sum(map(len, cut)):
        return ByteNetwork([])
    windows = np.concatenate(cut)
    labels = np.repeat([names.index(x) for x in languages], [len(x) for x in cut])
    mean, spread, step = [0.0] * 5, [0.0] * 5, 0
    for _ in range(rounds):
        for batch in np.array_split(rng.permutation(len(windows)), -(-len(windows) // 128)):
            step += 1
            for k, slope in enumerate(network.slopes(windows[batch], labels[batch])):
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                spread[k] = 0.999 * spread[k] + 0.001 * slope**2
                network.layers[k] += (rate * (mean[k] / (1 - 0.9**step))
                                      / (np.sqrt(spread[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return network


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> ByteNetwork:
    """Learn from documents of known language, without those held out for testing."""
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    sample = (learning_rows(known, id_col, LEARN_DOCS, lang_col)
              .select(stretches(F.col(text_col), LEARN_CHARS, 4).alias("text"), F.col(lang_col).alias("lang"))
              .toArrow().sort_by([("text", "ascending"), ("lang", "ascending")]))
    return learn([text.encode() for text in sample["text"].to_pylist()], sample["lang"].to_pylist())


def language(text: Column, network: ByteNetwork) -> Column:
    """Struct of ``lang`` and ``score`` for a text column."""
    @F.arrow_udf("struct<lang: string, score: double>")
    def predicted(texts: pa.Array) -> pa.Array:
        parts = [network.predict(group) for group in text_groups(texts)]
        return pa.StructArray.from_arrays([pa.array([x for names, _ in parts for x in names], pa.string()),
                                           pa.array(np.concatenate([x for _, x in parts]))], ["lang", "score"])

    lettered = F.when(text.rlike(r"\p{L}"), text.cast("binary"))
    return predicted(F.coalesce(lettered, F.lit(b"")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: whether it was held out from learning, the predicted language, and its probability."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    network = learn_languages(docs)
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        language(F.col("text"), network).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
