"""Word tables behind the word cloud.

Texts are first counted per group (rows repeating a term collapse to one
text with a weight), then tokenised and exploded, so the work scales with
distinct texts rather than rows. Keeping the top words per group is a rank
filter that Spark plans as a group limit applied before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

# A token is a maximal run of Unicode word characters and apostrophes that
# starts with a word character.
TOKEN_PATTERN = r"(?U)\w[\w']*"
DIGITS_ONLY = r"^\p{Nd}+$"


def texts_by_group(rows: DataFrame, by: list[str], text_col: str) -> DataFrame:
    """Distinct non-null texts per group with how many rows hold each (column ``n``)."""
    return (rows.where(F.col(text_col).isNotNull())
            .groupBy(*by, F.col(text_col).alias("_text")).agg(F.count(F.lit(1)).alias("n")))


def strip_possessive(word: Column) -> Column:
    """Drop a trailing 's (any case)."""
    return F.when(F.lower(word).endswith("'s"), word.substr(F.lit(1), F.length(word) - 2)).otherwise(word)


def tokens(text: Column, lower: bool = True) -> Column:
    """Tokens of a text, a trailing 's stripped from each."""
    t = F.lower(text) if lower else text
    return F.transform(F.regexp_extract_all(t, F.lit(TOKEN_PATTERN), 0), strip_possessive)


def word_counts(rows: DataFrame, by: list[str], text_col: str, stop_words: DataFrame,
                max_words: int = 200) -> DataFrame:
    """Per group, lower-cased single-word counts, top ``max_words`` with weight = count / top count.

    Tokens of digits only and stop words are dropped; ties go to the
    smaller word by code point.
    """
    texts = texts_by_group(rows, by, text_col)
    words = texts.select(*by, "n", F.explode(tokens(F.col("_text"))).alias("word"))
    words = words.where(~F.col("word").rlike(DIGITS_ONLY))
    words = words.join(F.broadcast(stop_words.select("word").distinct()), "word", "left_anti")
    counts = words.groupBy(*by, "word").agg(F.sum("n").alias("count"))
    return top_weighted(counts, by, "word", "count", max_words)


def top_weighted(counts: DataFrame, by: list[str], item: str, value: str, max_items: int) -> DataFrame:
    """Keep the top items per group (ties to the smaller item) and add weight = value / group max."""
    w = Window.partitionBy(*by).orderBy(F.desc(value), F.asc(item))
    top = counts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= max_items).drop("_rn")
    return top.withColumn("weight", F.col(value) / F.max(value).over(Window.partitionBy(*by)))


def _not_stop(df: DataFrame, col: str, stop: DataFrame) -> DataFrame:
    return df.join(stop, F.lower(F.col(col)) == stop["_stop"], "left_anti")


def _fuse(items: DataFrame, by: list[str], item: str) -> tuple[DataFrame, DataFrame]:
    """Merge case variants and simple plurals of weighted items (column ``n`` holds weights).

    A lower-cased key ending in 's' (not 'ss') whose singular is also a key
    of the group merges into the singular. Each merged key keeps its most
    frequent case variant as standard form (ties to the smallest).
    Returns the fused table (by..., key, standard, count) and the key map
    (by..., lower, key) from each lower-cased item to its merged key.

    A plural and its singular share a stem, so the check is a window over
    (group, stem), a handful of keys, instead of a self-join.
    """
    low = items.withColumn("_low", F.lower(F.col(item)))
    plural = F.col("_low").endswith("s") & ~F.col("_low").endswith("ss")
    low = low.withColumn("_stem", F.when(plural, F.expr("substring(_low, 1, length(_low) - 1)"))
                         .otherwise(F.col("_low")))
    has_singular = F.max((F.col("_low") == F.col("_stem")).cast("int")).over(Window.partitionBy(*by, "_stem"))
    merges = (F.col("_low") != F.col("_stem")) & (has_singular == 1)
    merged = low.select(
        *by, "n", "_low",
        F.when(merges, F.col("_stem")).otherwise(F.col("_low")).alias("key"),
        F.when(merges, F.expr(f"substring({item}, 1, length({item}) - 1)")).otherwise(F.col(item)).alias("form"))
    forms = merged.groupBy(*by, "key", "form").agg(F.sum("n").alias("fn"))
    fused = forms.groupBy(*by, "key").agg(
        F.min_by("form", F.struct(-F.col("fn"), F.col("form"))).alias("standard"),
        F.sum("fn").alias("count"))
    key_map = merged.select(*by, F.col("_low").alias("lower"), "key").distinct()
    return fused, key_map


def collocation_score(pair: Column, first: Column, second: Column, total: Column) -> Column:
    """How much more often two words stand together than chance has it: the G statistic of their two-by-two table.

    Each cell of the table (either word with or without the other) adds twice its count times the logarithm of count
    over expected count; empty cells add nothing.
    """
    cells = [(pair, first, second), (first - pair, first, total - second),
             (second - pair, total - first, second), (total - first - second + pair, total - first, total - second)]
    return 2 * sum((F.when((seen > 0) & (row > 0) & (column > 0), seen * F.log(seen * total / (row * column))).otherwise(0.0)
                    for seen, row, column in cells), F.lit(0.0))


def cloud_frequencies(rows: DataFrame, by: list[str], text_col: str, stop_words: DataFrame,
                      max_words: int = 200, collocation_threshold: float = 30.0) -> DataFrame:
    """The weighted word table behind a word cloud, per group.

    Tokens keep their case; 's is stripped and digit-only tokens dropped.
    Single words (stop words removed) fuse case variants and simple
    plurals. Adjacent word pairs within one text (neither a stop word) that
    score above ``collocation_threshold`` become entries of their own and
    their count is taken off both words. Entries with no count left are
    dropped; the top ``max_words`` are kept, weight = count / top count.
    Returns (by..., word, count, weight).
    """
    stop = F.broadcast(stop_words.select(F.lower("word").alias("_stop")).distinct())
    texts = texts_by_group(rows, by, text_col).withColumn(
        "toks", F.filter(tokens(F.col("_text"), lower=False), lambda w: ~w.rlike(DIGITS_ONLY)))
    uni = texts.select(*by, "n", F.explode("toks").alias("tok"))
    uni = _not_stop(uni, "tok", stop)
    pairs = texts.where(F.size("toks") >= 2).select(
        *by, "n", F.explode(F.arrays_zip(F.slice("toks", 1, F.size("toks") - 1).alias("a"),
                                         F.expr("slice(toks, 2, size(toks) - 1)").alias("b"))).alias("p"))
    pairs = pairs.select(*by, "n", F.col("p.a").alias("a"), F.col("p.b").alias("b"))
    pairs = _not_stop(_not_stop(pairs, "a", stop), "b", stop)
    pairs = pairs.withColumn("tok", F.concat_ws(" ", "a", "b"))

    n_words = uni.groupBy(*by).agg(F.sum("n").alias("n_words"))
    words, word_keys = _fuse(uni.select(*by, "n", "tok"), by, "tok")
    bigrams, _ = _fuse(pairs.select(*by, "n", "tok"), by, "tok")

    # Each pair's two words, looked up under their merged single-word keys.
    parts = F.split(F.col("key"), " ")
    bigrams = bigrams.withColumn("w1", parts.getItem(0)).withColumn("w2", parts.getItem(1))

    def side(name: str) -> DataFrame:
        looked = word_keys.select(*by, F.col("lower").alias(name), F.col("key").alias(f"{name}_u"))
        counts = words.select(*by, F.col("key").alias(f"{name}_u"), F.col("count").alias(f"c_{name}"))
        return looked.join(counts, [*by, f"{name}_u"])

    scored = (bigrams.join(side("w1"), [*by, "w1"]).join(side("w2"), [*by, "w2"])
              .join(n_words, by)
              .withColumn("score", collocation_score(
                  F.col("count").cast("double"), F.col("c_w1").cast("double"),
                  F.col("c_w2").cast("double"), F.col("n_words").cast("double"))))
    colloc = scored.where(F.col("score") > F.lit(collocation_threshold))
    discounts = (colloc.select(*by, F.col("w1_u").alias("ukey"), "count")
                 .unionByName(colloc.select(*by, F.col("w2_u").alias("ukey"), "count"))
                 .groupBy(*by, "ukey").agg(F.sum("count").alias("minus")))
    single = (words.join(discounts.withColumnRenamed("ukey", "key"), [*by, "key"], "left")
              .select(*by, F.col("standard").alias("word"),
                      (F.col("count") - F.coalesce(F.col("minus"), F.lit(0))).alias("count"),
                      F.lit("word").alias("kind")))
    paired = colloc.select(*by, F.col("standard").alias("word"), "count", F.lit("pair").alias("kind"))
    entries = single.unionByName(paired).where(F.col("count") > 0)
    return top_weighted(entries, by, "word", "count", max_words)
