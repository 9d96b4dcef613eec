"""Find documents that hold passages of evaluation benchmarks.

Every window of a document that is as long as a benchmark item is compared with
the items of that length. Texts are runs of five words (letters and digits,
ASCII case ignored), weighted by how often they occur, and two texts match if
the shared weight is at least 0.8 of their joint weight. In a document shorter
than the item the window is the whole document.

1. Windows that hold too few known shingles to reach that similarity are passed
   over, which loses nothing.
2. The others get a 64-bit SimHash fingerprint. The index holds each item's
   eight fingerprint blocks with every change of up to two bits, so that it
   returns all items within 23 differing bits: more than that would change some
   block by three. Texts of 0.8 similarity differ in about eight bits.
3. The exact weighted similarity decides.

The benchmark is read in blocks of a bounded number of items and words, each
held against all documents, so what a task holds doesn't grow with its size.
An item of two to four words is one shorter run, which a text must hold as it is. A single word is no passage, so
such items match nothing; neither do null items or texts. In scripts without spaces, every character is a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from trendlens.llm.word_hashes import shingle_hashes, word_hashes
from trendlens.sources.tables import table_path

SHINGLE_WORDS = 5
BLOCKS, BLOCK_FLIPS = 8, 2
RADIUS = BLOCKS * (BLOCK_FLIPS + 1) - 1
#: Together they bound one block of the benchmark, which every task holds; a longer item is a block by itself.
ITEMS_PER_BLOCK, BYTES_PER_BLOCK = 20_000, 8 << 20
#: Characters of scripts that put no spaces between words. They all lie beyond U+0DFF, and looking up the script of a
#: character costs far more than comparing its number.
UNSPACED = (r"([\x{e00}-\x{10ffff}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]])")
_SKETCH_BITS = 22
_FLIPS = np.array([sum(1 << b for b in bits) for n in range(BLOCK_FLIPS + 1) for bits in combinations(range(8), n)])


def fingerprints(shingles: np.ndarray) -> np.ndarray:
    """SimHash of each row of a matrix of shingle hashes."""
    rows, width = shingles.shape
    bits = np.unpackbits(np.ascontiguousarray(shingles).view(np.uint8).reshape(rows, width, 8), axis=2)
    return np.packbits(2 * bits.sum(axis=1, dtype=np.int32) > width, axis=1).view(np.uint64).ravel()


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


class BenchmarkIndex:
    """Fingerprint blocks and weighted shingles of one block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], similarity: float):
        self.similarity = similarity
        worded = [(i, word_hashes((text or "").encode())) for i, text in items]
        shingled = [(i, shingle_hashes(words, SHINGLE_WORDS)) for i, words in worded if len(words) >= SHINGLE_WORDS]
        #: For each number of words below a whole shingle, the ids of the items with each run.
        self.short: dict[int, dict[int, list[int]]] = {}
        for i, words in worded:
            if 1 < len(words) < SHINGLE_WORDS:
                run = int(shingle_hashes(words, len(words))[0])
                self.short.setdefault(len(words), {}).setdefault(run, []).append(i)
        self.ids = [i for i, _ in shingled]
        self.weights = [np.unique(s, return_counts=True) for _, s in shingled]
        size = np.array([len(s) for _, s in shingled], np.int64)
        self.sizes, group = np.unique(size, return_inverse=True)
        self.codes = np.array([fingerprints(s[None])[0] for _, s in shingled], np.uint64)
        # Which sizes of items each known shingle occurs in.
        pairs = np.unique(np.rec.fromarrays([np.concatenate([s for _, s in shingled] or [np.zeros(0, np.uint64)]),
                                             np.repeat(group, size)], names="shingle,size"))
        self.known, first = np.unique(pairs["shingle"], return_index=True)
        self.known_starts, self.known_sizes = np.append(first, len(pairs)), pairs["size"].astype(np.int64)
        self.sketch = np.zeros(1 << _SKETCH_BITS, bool)
        self.sketch[self.known >> np.uint64(64 - _SKETCH_BITS)] = True
        # For each size, block and block value: the items within BLOCK_FLIPS bits of it.
        blocks = self.codes.view(np.uint8).reshape(-1, BLOCKS)
        keys = ((group[:, None, None] * BLOCKS + np.arange(BLOCKS)[None, :, None]) * 256
                + (blocks[:, :, None] ^ _FLIPS)).ravel()
        order = np.argsort(keys, kind="stable")
        self.listed = order // (BLOCKS * len(_FLIPS))
        self.list_starts = _starts(np.bincount(keys, minlength=len(self.sizes) * BLOCKS * 256))

    def candidates(self, size: int, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (window, item of that size) whose fingerprints differ in at most RADIUS bits."""
        keys = ((size * BLOCKS + np.arange(BLOCKS)) * 256 + codes.view(np.uint8).reshape(-1, BLOCKS)).ravel()
        first, count = self.list_starts[keys], self.list_starts[keys + 1] - self.list_starts[keys]
        place = np.repeat(first - _starts(count)[:-1], count) + np.arange(count.sum())
        pairs = np.unique(np.repeat(np.arange(len(keys)) // BLOCKS, count) * len(self.ids) + self.listed[place])
        window, item = np.divmod(pairs, max(1, len(self.ids)))
        near = np.bitwise_count(codes[window] ^ self.codes[item]) <= RADIUS
        return window[near], item[near]

    def shared(self, item: int, shingles: np.ndarray) -> float:
        """Exact weighted similarity of an item and a window."""
        known, weight = self.weights[item]
        seen, times = np.unique(shingles, return_counts=True)
        place = np.minimum(np.searchsorted(known, seen), len(known) - 1)
        common = np.minimum(weight[place], times)[known[place] == seen].sum()
        return float(common / (weight.sum() + len(shingles) - common))

    def matches(self, text: bytes) -> dict[int, tuple[float, int, int]]:
        """For each item found in a text: best similarity, first word and number of words of that window."""
        words = word_hashes(text)
        best: dict[int, tuple[float, int, int]] = {}
        for size, items in self.short.items():
            runs = shingle_hashes(words, size)
            for place in np.flatnonzero(np.isin(runs, np.fromiter(items, np.uint64)))[::-1].tolist():
                best |= dict.fromkeys(items[int(runs[place])], (1.0, place, size))
        shingles = shingle_hashes(words, SHINGLE_WORDS)
        hits = np.flatnonzero(self.sketch[shingles >> np.uint64(64 - _SKETCH_BITS)])
        place = np.searchsorted(self.known, shingles[hits])
        real = place < len(self.known)
        hits, place = hits[real], place[real]
        real = self.known[place] == shingles[hits]
        hits, place = hits[real], place[real]
        count = self.known_starts[place + 1] - self.known_starts[place]
        of = self.known_sizes[np.repeat(self.known_starts[place] - _starts(count)[:-1], count) + np.arange(count.sum())]
        hits = np.repeat(hits, count)
        for size in np.unique(of):
            full = int(self.sizes[size])
            width = min(full, len(shingles))
            least = self.similarity * (full + width) / (1 + self.similarity) - 1e-9
            own = hits[of == size]
            if len(own) < least:
                continue
            until = np.zeros(len(shingles) + 1, np.int32)
            until[own + 1] = 1
            until = np.cumsum(until, out=until)
            near = np.flatnonzero(until[width:] - until[:len(until) - width] >= least)
            step = max(1, (1 << 14) // width)
            for part in (near[k:k + step] for k in range(0, len(near), step)):
                windows = shingles[part[:, None] + np.arange(width)]
                for window, item in zip(*self.candidates(size, fingerprints(windows))):
                    score = self.shared(item, windows[window])
                    if score >= self.similarity and score > best.get(self.ids[item], (0,))[0]:
                        best[self.ids[item]] = score, int(part[window]), width + SHINGLE_WORDS - 1
        return best


def _worded(text: str) -> Column:
    """A text column in lower case, with characters that are words by themselves set apart."""
    return F.regexp_replace(F.lower(text), UNSPACED, " $1 ")


def _item_blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[int, str]]]:
    """The benchmark in blocks, read partition by partition."""
    block, held = [], 0
    rows = benchmark.select(F.col(id_col).cast("long"), F.col(text_col)).where(F.col(text_col).isNotNull()).distinct()
    for item, text in rows.toLocalIterator():
        if block and (len(block) >= ITEMS_PER_BLOCK or held + len(text) > BYTES_PER_BLOCK):
            yield block
            block, held = [], 0
        block.append((item, text))
        held += len(text)
    if block:
        yield block


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """One row per document and benchmark item found in it: ids, similarity, and the words of the best window.

    Items with the same id count as one, with the better match.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"),
                        _worded(text_col).cast("binary").alias("text")).where(F.col("text").isNotNull())
    schema = "id long, item long, similarity double, first_word long, n_words long"

    def against(items: list[tuple[int, str]]) -> DataFrame:
        index = spark.sparkContext.broadcast(BenchmarkIndex(items, similarity))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(name.as_py(), item, *match) for name, text in zip(*batch.columns)
                        for item, match in index.value.matches(text.as_py()).items()]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, kind) for column, kind in
                         zip(zip(*rows), (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()))],
                        ["id", "item", "similarity", "first_word", "n_words"])

        return texts.mapInArrow(search, schema)

    worded = benchmark.withColumn(item_text_col, _worded(item_text_col))
    found = None
    for items in _item_blocks(worded, item_col, item_text_col):
        part = against(items)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = texts.limit(0).selectExpr("id", "id item", "0D similarity", "id first_word", "id n_words")
    best = F.max_by(F.struct("similarity", "first_word", "n_words"), F.struct("similarity", -F.col("first_word")))
    return (found.groupBy("id", "item").agg(best.alias("best"))
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "best.*"))


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                               item_text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item, whatever their ids.

    Every row is judged by its text alone, where it lies, so nothing is shuffled and the documents are read once.
    """
    def clean(items: list[tuple[int, str]]) -> Column:
        index = docs.sparkSession.sparkContext.broadcast(BenchmarkIndex(items, similarity))

        @F.arrow_udf("boolean")
        def found_none(texts: pa.Array) -> pa.Array:
            return pa.array([not index.value.matches(text.as_py() or b"") for text in texts], pa.bool_())

        return found_none(_worded(text_col).cast("binary"))

    worded = benchmark.withColumn(item_text_col, _worded(item_text_col))
    for items in _item_blocks(worded, item_col, item_text_col):
        docs = docs.where(clean(items))
    return docs


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the ``documents`` table."""
    return benchmark_passages(spark.read.parquet(table_path(folder, "documents")),
                              spark.read.parquet(table_path(folder, "benchmark")))
