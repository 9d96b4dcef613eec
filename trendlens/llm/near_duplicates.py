"""Near-duplicate documents by SimHash fingerprints.

Words are separated by ASCII white space, with A-Z in lower case. Each run of
``shingle_words`` words (repeats included; a shorter text is one shingle) is
hashed with XXH64, and a fingerprint bit is set if it is set in more than half
of the hashes. Texts whose fingerprints differ in at most ``radius`` bits are
linked, and linked texts form groups, named by their smallest id.

Every link is found without comparing all pairs. Distinct fingerprints are
range-partitioned by Gray rank, so that a group of neighbours shares most bits.
One summary per group (their number is bounded) forms the upper index, which
tells each fingerprint which other groups could hold a neighbour. Inside a group
the same kind of index finds the neighbours. Only one link per fingerprint and
batch leaves a task, so large groups of similar texts give no quadratic output.

A null text, like one without words, has fingerprint zero and is linked like
any other. A row with a null id gets its group's name but names none itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from trendlens.llm.gray_index import GrayIndex, spanning_links
from trendlens.llm.row_keys import with_places
from trendlens.operators.components import component_labels
from trendlens.runtime import ensure_checkpoint_dir
from trendlens.sources.tables import table_path

SEED = 42
#: Shingles hashed and fingerprints searched at a time, which bounds a task's memory.
CHUNK = 1 << 15
#: Groups of the upper index: at least the first, and more once a group would pass FINGERPRINTS_PER_GROUP,
#: up to the last, which bounds what is sent to every task to one megabyte.
LEAST_GROUPS, MOST_GROUPS, FINGERPRINTS_PER_GROUP = 64, 1 << 16, 100_000


def simhash(text: bytes | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of a UTF-8 text, as an unsigned number."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words = [b" ".join(words)]
        shingle_words = 1
    total = len(words) - shingle_words + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, total, CHUNK):
        size = min(CHUNK, total - start)
        runs = zip(*(words[start + k:start + k + size] for k in range(shingle_words)))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), np.uint64, size)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = 3, place: Column | None = None) -> DataFrame:
    """(id, fingerprint as a signed 64-bit number) of every row, and its ``place`` if given."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.fromiter((simhash(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64)), *batch.columns[2:]],
                                             ["id", "code", *names])

    names = ["place"] if place is not None else []
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"),
                        *([place.alias("place")] if names else []))
    kinds = [f"{name} {texts.schema[name].dataType.simpleString()}" for name in names]
    return texts.mapInArrow(hashed, ", ".join(["id long, code long", *kinds]))


def _gray_rank(code) -> F.Column:
    """Gray rank as a signed number that sorts like the unsigned one."""
    rank = code
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
    return rank.bitwiseXOR(F.lit(-(1 << 63)))


def _search_groups(radius: int):
    """Task over rows sorted by group: a group's own fingerprints first, then those sent to it."""
    def links(queries, names, index, ids):
        for start in range(0, len(queries), CHUNK):
            query, leaf = index.within(queries[start:start + CHUNK], radius)
            if len(query):
                a, b = spanning_links(names[start:start + CHUNK][query], ids[leaf])
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    def indexed(parts):
        """Index of a group's own fingerprints, and the links among them."""
        codes, ids = (np.concatenate(column) for column in zip(*parts))
        index = GrayIndex(codes)
        return index, ids, links(codes, ids, index, ids)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, parts, index, ids = None, [], None, None
        for batch in batches:
            place, guest, code, name = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            code = code.view(np.uint64)
            cuts = np.flatnonzero((place[1:] != place[:-1]) | (guest[1:] != guest[:-1])) + 1
            for start, end in zip([0, *cuts], [*cuts, len(place)]):
                if start < end and (guest[start] or place[start] != group) and parts:
                    index, ids, among = indexed(parts)
                    parts = []
                    yield from among
                if start < end and guest[start]:
                    yield from links(code[start:end], name[start:end], index, ids)
                elif start < end:
                    group = place[start]
                    parts.append((code[start:end], name[start:end]))
        if parts:
            yield from indexed(parts)[2]

    return search


def fingerprint_links(codes: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) that connect all of ``codes`` (id, code; codes distinct, ids not null) within ``radius`` bits.

    Two codes within the radius end up connected, directly or through others.
    """
    spark = codes.sparkSession
    ensure_checkpoint_dir(spark)
    codes = codes.checkpoint(eager=True)
    groups = min(MOST_GROUPS, max(LEAST_GROUPS, -(-codes.count() // FINGERPRINTS_PER_GROUP)))
    placed = (codes.select("id", "code", _gray_rank(F.col("code")).alias("rank"))
              .repartitionByRange(groups, "rank").withColumn("place", F.spark_partition_id())
              .checkpoint(eager=True))
    top = (placed.groupBy("place").agg(F.bit_and("code").alias("low"), F.bit_or("code").alias("high"))
           .orderBy("place").collect())
    places = np.array([r["place"] for r in top], np.int32)
    low, high = (np.array([r[k] for r in top], np.int64).view(np.uint64) for k in ("low", "high"))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        upper = GrayIndex(low, high)
        for batch in batches:
            name, code, home = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            query, leaf = upper.within(code.view(np.uint64), radius)
            onward = places[leaf] >= home[query]  # each pair of groups meets once
            query, leaf = query[onward], leaf[onward]
            yield pa.RecordBatch.from_arrays(
                [pa.array(places[leaf]), pa.array(places[leaf] != home[query]),
                 pa.array(code[query]), pa.array(name[query])], ["place", "guest", "code", "id"])

    sent = placed.select("id", "code", "place").mapInArrow(route, "place int, guest boolean, code long, id long")
    ordered = (sent.withColumn("rank", _gray_rank(F.col("code"))).repartition("place")
               .sortWithinPartitions("place", "guest", "rank").select("place", "guest", "code", "id"))
    return ordered.mapInArrow(_search_groups(radius), "a long, b long")


def _grouped(codes: DataFrame, radius: int) -> DataFrame:
    """``codes`` (code and more) with ``group``, one of the codes of its group.

    Fingerprints are linked by themselves, whatever the ids of their documents, so no link is lost.
    """
    links = fingerprint_links(codes.select(F.col("code").alias("id"), "code"), radius)
    return (codes.join(component_labels(links).withColumnRenamed("node", "code"), "code", "left")
            .withColumn("group", F.coalesce("label", "code")).drop("label"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """One row per document: ``id_col``, fingerprint (16 hex digits) and component_id."""
    ensure_checkpoint_dir(docs.sparkSession)
    hashed = with_fingerprints(docs, id_col, text_col, shingle_words).checkpoint(eager=True)
    grouped = _grouped(hashed.groupBy("code").agg(F.min("id").alias("id")).checkpoint(eager=True), radius)
    names = grouped.groupBy("group").agg(F.min("id").alias("component_id"))
    named = grouped.join(names, "group").select("code", "component_id")
    return hashed.join(named, "code").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """One row of each group of near-duplicates in ``docs``: one with the smallest id, or any if all ids are null."""
    ensure_checkpoint_dir(docs.sparkSession)
    rows, place = with_places(docs)
    hashed = with_fingerprints(rows, id_col, text_col, shingle_words, place).checkpoint(eager=True)
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "place"))
    codes = hashed.groupBy("code").agg(first.alias("first")).checkpoint(eager=True)
    kept = _grouped(codes, radius).groupBy("group").agg(F.min("first").alias("first")).select("first.place")
    dropped = hashed.select("place").join(kept, "place", "left_anti")
    # The rows to drop grow with the documents, so they are never sent to every task.
    return rows.join(dropped.hint("merge"), place == dropped["place"], "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table: three-word shingles, at most two differing bits."""
    return near_duplicate_groups(spark.read.parquet(table_path(folder, "documents")))
