"""Exact search for the vectors with the highest inner product, by vector-approximation files.

Each component of a vector is approximated by one of ``CELLS`` equal cells, and
with the distance from the middle of its cells a vector's score is known to lie
between two bounds. A search scans the cells only. Then it reads exact vectors in
the order of their upper bounds, until the k-th best score found is above all
bounds that are left.

Queries and vectors are dealt into blocks of about ``BLOCK`` rows. Each pair of
blocks is one task's work, which keeps its memory the same at any table size, and
the best of all blocks are merged. Components are integers, so scores are exact.

Rows without an id or vector, or with a null component, take no part. Rows with the
same id count as one, with the smallest vector; shorter vectors end in zeros.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from trendlens.runtime import ensure_checkpoint_dir
from trendlens.sources.tables import table_path

CELLS, BLOCK = 64, 4096
#: Queries whose bounds are held at a time, and exact vectors read at a time.
QUERIES, READ = 512, 64


def best_of_block(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int,
                  low: int, high: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query position, id, score) of each query's ``k`` best vectors, ties to smaller ids.

    Components lie between ``low`` and ``high``; a query's ``own`` id is no candidate. ``ids`` are sorted.
    """
    width = max(1.0, (high - low + 1) / CELLS)
    cells = ((vectors - low) // width).astype(np.uint8)
    middle = (low + (cells + 0.5) * width).astype(np.float32)
    off = np.sqrt(((vectors - middle) ** 2).sum(axis=1, dtype=float))
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for start in range(0, len(queries), QUERIES):
        asked = queries[start:start + QUERIES]
        length = np.sqrt((asked.astype(float) ** 2).sum(axis=1))
        about = (asked.astype(np.float32) @ middle.T).astype(float)
        # Besides the distance from the middle: what single precision may lose.
        slack = length[:, None] * off + 1e-5 * length[:, None] * np.sqrt((middle.astype(float) ** 2).sum(axis=1)) + 1
        upper = about + slack
        place = np.searchsorted(ids, own[start:start + QUERIES])
        is_own = (place < len(ids)) & (ids[np.minimum(place, len(ids) - 1)] == own[start:start + QUERIES])
        upper[np.flatnonzero(is_own), place[is_own]] = -np.inf
        lower = np.where(np.isinf(upper), -np.inf, about - slack)
        least = np.partition(lower, -k, axis=1)[:, -k] if lower.shape[1] > k else np.full(len(asked), -np.inf)
        for row, query in enumerate(asked):
            rest = np.flatnonzero((upper[row] >= least[row]) & (upper[row] > -np.inf))
            rest = rest[np.argsort(-upper[row, rest], kind="stable")]
            best, scores = rest[:0], np.zeros(0, np.int64)
            for begin in range(0, len(rest), READ):
                if len(best) == k and scores[-1] > upper[row, rest[begin]]:
                    break
                read = rest[begin:begin + READ]
                best, scores = np.append(best, read), np.append(scores, vectors[read] @ query)
                order = np.lexsort((best, -scores))[:k]
                best, scores = best[order], scores[order]
            found.append((np.full(len(best), start + row), ids[best], scores))
    return tuple(np.concatenate(part) for part in zip(*found))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """query_id, rank from 1, ``id_col`` and score: the ``k`` best other rows for each row where ``is_query`` holds."""
    ensure_checkpoint_dir(vectors.sparkSession)
    known = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"),
                            is_query.alias("asks"))
             .where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
             .groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")).checkpoint(eager=True))
    total, asking, size, low, high = known.agg(
        F.count(F.lit(1)), F.count_if("asks"), F.max(F.size("vector")), F.min(F.array_min("vector")),
        F.max(F.array_max("vector"))).first()
    size, low, high = size or 0, min(low or 0, 0), max(high or 0, 0)

    def dealt(rows: DataFrame, own: str, of: int, other: str, others: int) -> DataFrame:
        """Rows in blocks, once for each block of the other side."""
        blocks, copies = -(-of // BLOCK) or 1, -(-others // BLOCK) or 1
        filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("vector")))
        return rows.select("id", filled.alias("vector"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))).alias(other))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        columns = [np.zeros(0, np.int64)] * 3
        if len(left) and len(right):
            right = right.sort_by("id")
            own, ids = left["id"].to_numpy(), right["id"].to_numpy()
            queries, held = (t["vector"].combine_chunks().flatten().to_numpy().reshape(len(t), size) for t in (left, right))
            query, found, score = best_of_block(queries, held, own, ids, k, low, high)
            columns = [own[query], found, score]
        return pa.table(columns, ["query_id", "id", "score"])

    queries = dealt(known.where("asks"), "query_block", asking, "block", total)
    blocks = dealt(known, "block", total, "query_block", asking)
    found = (queries.groupBy("query_block", "block").cogroup(blocks.groupBy("query_block", "block"))
             .applyInArrow(search, "query_id long, id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def whole_numbers(vector: Column, scale: int = 64) -> Column:
    """Components times ``scale``, rounded down; null if one is not finite."""
    numbers = F.transform(vector, lambda x: x.cast("double"))
    odd = F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(numbers, lambda x: F.floor(x * scale)))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches among the ``embeddings`` for every twentieth id."""
    vectors = spark.read.parquet(table_path(folder, "embeddings")).select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return nearest(vectors, F.col("vec_id") % 20 == 0)
