"""Audit how far the word use of a corpus's sources differs within each language.

Words are runs of letters; A-Z count as small letters and every character beyond
ASCII belongs to a word. A language keeps the words that enough of its documents
hold. Each source, and the language as a whole, gives a kept word the share

    p = 1 + floor(10**9 * (count + 5) / (all kept words counted + 5 * number of kept words))

in whole billionths, so that results are exact. Two reports come out for every
source: its distance from each other source of the language, the sum of the
differences of all shares, and the words that stand out in it against the
language.

One pass over the documents translates each text's bytes so that only words and
spaces remain, splits it and counts it. A task adds up its documents' counts, so
one row per source and word leaves it. Distances are summed over the words that
two sources share; the many words that one or both lack are added in bulk, by how
often each count occurs.

Null texts, languages and sources count as empty. A source without words is
compared like any other, and a language without kept words has distances of zero.
Repeated rows count each time. An empty table gives no rows. Rows of equal value
are ranked by name, in UTF-8 order.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from trendlens.runtime import ensure_checkpoint_dir
from trendlens.sources.tables import table_path

#: Letters in lower case and bytes of characters beyond ASCII as they are; all else separates words.
WORD_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
#: Long texts are split in pieces of about so many bytes, and a task passes its counts on once it holds so many.
PIECE, HELD = 1 << 20, 1 << 18
UNITS, PRIOR = 10**9, 5


def count_words(text: bytes) -> Counter[bytes]:
    """How often each word occurs in a UTF-8 text."""
    text, found, start = text.translate(WORD_BYTES), Counter(), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = len(text) if end < 0 else end
        found.update(text[start:end].split())
        start = end
    return found


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["lang", "source", "term", "n", "docs"]
    times, docs, held = defaultdict(Counter), defaultdict(Counter), 0

    def rows() -> pa.RecordBatch:
        flat = [(*group, term, n, docs[group][term]) for group, terms in times.items() for term, n in terms.items()]
        kinds = (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*flat), kinds)], names)

    for batch in batches:
        for lang, source, text in zip(*batch.columns):
            group, found = (lang.as_py(), source.as_py()), count_words(text.as_py())
            held -= len(times[group])
            times[group].update(found)
            docs[group].update(found.keys())
            held += len(times[group])
            if held >= HELD:
                yield rows()
                times, docs, held = defaultdict(Counter), defaultdict(Counter), 0
    if held:
        yield rows()


def source_word_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       source_col: str = "source") -> DataFrame:
    """(lang, source, term, n, docs): how often a source uses each word, and in how many documents."""
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counted = texts.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        _counted, "lang string, source string, term binary, n long, docs long")
    return (counted.withColumn("term", F.col("term").cast("string"))
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _share(count: str | Column, total: str, kept: str = "kept") -> Column:
    """A word's share in billionths; decimals keep large counts exact."""
    count = F.col(count) if isinstance(count, str) else count
    above = F.lit(UNITS).cast("decimal(10,0)") * (count + PRIOR).cast("decimal(19,0)")
    return 1 + F.call_function("div", above, (F.col(total) + PRIOR * F.col(kept)).cast("decimal(19,0)"))


def _distances(used: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) of every two sources of a language.

    With a and b for two sources' shares of a word and a0, b0 for those of a word that they lack, the sum of |a - b|
    over all kept words is that of |a - b0| over the first's words and of |a0 - b| over the second's, plus |a0 - b0| for
    every other word, plus a correction for each word that both have.
    """
    def renamed(rows: DataFrame, *columns: str) -> DataFrame:
        return rows.select(*[F.col(c).alias(f"{c}_b" if c in columns else c) for c in rows.columns])

    first = used.select("lang", "term", "source", "p", "absent")
    both = (first.join(renamed(first, "source", "p", "absent"), ["lang", "term"]).where("source != source_b")
            .groupBy("lang", "source", "source_b")
            .agg(F.sum(F.expr("abs(p - p_b) - abs(p - absent_b) - abs(absent - p_b) + abs(absent - absent_b)")).alias("shared")))
    others = groups.select("lang", F.col("source").alias("source_b"), F.col("absent").alias("absent_b"),
                           F.col("words").alias("words_b"))
    by_count = used.groupBy("lang", "source", "p").agg(F.count("*").alias("times"))
    alone = (by_count.join(others, "lang").where("source != source_b").groupBy("lang", "source", "source_b")
             .agg(F.sum(F.expr("times * abs(p - absent_b)")).alias("own")))
    other_way = alone.select("lang", F.col("source").alias("source_b"), F.col("source_b").alias("source"),
                             F.col("own").alias("own_b"))
    pair = ["lang", "source", "source_b"]
    rest = F.expr("(kept - words - words_b) * abs(absent - absent_b)")
    value = sum((F.coalesce(F.col(c), F.lit(0)) for c in ("shared", "own", "own_b")), F.coalesce(rest, F.lit(0)))
    return (groups.join(others, "lang").where("source != source_b")
            .join(both, pair, "left").join(alone, pair, "left").join(other_way, pair, "left")
            .select("lang", "source", F.col("source_b").alias("item"), value.alias("value")))


def source_divergence(docs: DataFrame, least_docs: int = 30, top_terms: int = 50, **columns: str) -> DataFrame:
    """(lang, source, part, item, value, rank): per source, part ``pair`` ranks all other sources of its language by
    distance, and part ``term`` the ``top_terms`` words that stand out most against the language.

    A language keeps the words that at least ``least_docs`` of its documents hold.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    word = Window.partitionBy("lang", "term")
    kept = (source_word_counts(docs, **columns)
            .select("lang", "source", "term", "n", F.sum("docs").over(word).alias("docs"), F.sum("n").over(word).alias("lang_n"))
            .where(F.col("docs") >= least_docs).drop("docs").checkpoint(eager=True))
    langs = (kept.groupBy("lang", "term").agg(F.sum("n").alias("n"))
             .groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count("*").alias("kept")))
    named = [F.coalesce(F.col(columns.get(f"{c}_col", c)).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    groups = (docs.select(*named).distinct()
              .join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("words")),
                    ["lang", "source"], "left").na.fill(0, ["total", "words"])
              .join(langs, "lang", "left").withColumn("absent", _share(F.lit(0), "total")).checkpoint(eager=True))
    used = kept.join(groups, ["lang", "source"]).withColumn("p", _share("n", "total"))
    over = F.col("p") - _share("lang_n", "lang_total")
    terms = used.select("lang", "source", F.col("term").alias("item"), over.alias("value")).where("value > 0")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    return ranked(_distances(used, groups), "pair").unionByName(
        ranked(terms, "term").where(F.col("rank") <= top_terms))


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of the ``documents`` table, and the words that stand out in each."""
    return source_divergence(spark.read.parquet(table_path(folder, "documents")))


# DuckDB SQL stating the same result, with every word of every source written out; tests compare.
DOCUMENT_SOURCES_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), words AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x60\x7B-\x7F]+')) AS term FROM texts
), kept AS (
    SELECT lang, term, count(*) AS n FROM words GROUP BY lang, term HAVING count(DISTINCT doc) >= 30
), langs AS (
    SELECT lang, sum(n) AS total, count(*) AS v FROM kept GROUP BY lang
), used AS (
    SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL
), groups AS (
    SELECT DISTINCT lang, source FROM texts
), totals AS (
    SELECT g.lang, g.source, coalesce(sum(n), 0) AS total FROM groups g LEFT JOIN used USING (lang, source) GROUP BY ALL
), shares AS (
    SELECT t.lang, t.source, k.term, coalesce(u.n, 0) AS n,
           1 + 1000000000 * (coalesce(u.n, 0) + 5) // (t.total + 5 * l.v) AS p, 1 + 1000000000 * (k.n + 5) // (l.total + 5 * l.v) AS q
    FROM totals t JOIN langs l USING (lang) JOIN kept k USING (lang) LEFT JOIN used u USING (lang, source, term)
), distances AS (
    SELECT a.lang, a.source, b.source AS other, sum(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
), rows AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN distances d ON d.lang = a.lang AND d.source = a.source AND d.other = b.source
    UNION ALL SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
       CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER) AS rank
FROM rows QUALIFY part = 'pair' OR rank <= 50
"""
