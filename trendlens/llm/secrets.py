"""Find credentials in every version of a set of texts, scanning each distinct text once per rule version.

A ledger, a Parquet table, records which texts (by the SHA-256 of their content)
were scanned with which rule versions, and what was found. A run

1. addresses each row by its content,
2. scans only texts that the ledger lacks, with only the rules it lacks for them,
   and appends one row per scanned text, and
3. joins the findings back to every row with that content.

A row of the ledger holds both the fact of the scan and its findings, so a run
that stops halfway leaves nothing to repair; findings repeated by concurrent
runs count once. Without a ledger path, a run starts with an empty one.

A null text counts as empty, and an empty table gives no rows. Matches of one
rule don't overlap: it takes the leftmost match, then drops it if its secret
part is too short. Positions count characters, ends exclusive.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from trendlens.llm.row_keys import with_places
from trendlens.runtime import ensure_checkpoint_dir, run_folder
from trendlens.sources.tables import table_path


class Rule(NamedTuple):
    """``pattern`` is a Java regular expression; what its ``group`` matches must have ``least`` characters."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1


#: An assigned password or token, an access key id, and a long hexadecimal string.
RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
)
LEDGER = ("blob string, rules array<string>, "
          "found array<struct<start: bigint, end: bigint, kind: string, version: int>>")


def _names(rules: tuple[Rule, ...]) -> Column:
    return F.array(*[F.lit(f"{rule.kind}/{rule.version}") for rule in rules])


def _matches(text: Column, rule: Rule) -> Column:
    """For each match: characters since the last one, its own, and those of its secret part."""
    def lengths(parts: Column) -> Column:
        return F.transform(parts, lambda part: F.length(part))

    pattern = F.lit(rule.pattern)
    return F.arrays_zip(lengths(F.split(text, rule.pattern, -1)).alias("gap"),
                        lengths(F.regexp_extract_all(text, pattern, F.lit(0))).alias("whole"),
                        lengths(F.regexp_extract_all(text, pattern, F.lit(rule.group))).alias("secret"))


def _scan(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger rows of ``texts`` (blob, pending, text), where ``pending`` names the rules to apply."""
    hits = F.array(*[
        F.when(F.array_contains("pending", f"{rule.kind}/{rule.version}") & F.col("text").rlike(rule.pattern),
               F.struct(F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"),
                        F.lit(rule.least).alias("least"), _matches(F.col("text"), rule).alias("matches")))
        for rule in rules])
    found = texts.select("blob", "pending", F.explode_outer(F.filter(hits, lambda hit: hit.isNotNull())).alias("hit"))
    # One row per match; a text without any keeps one row. Rows that repeat both id and text all come here: their
    # matches are the same and count once, so that lengths add up to places in one text.
    rows = (found.select("blob", "pending", "hit.kind", "hit.version", "hit.least",
                         F.posexplode_outer("hit.matches").alias("place", "match"))
            .select("*", "match.*").drop("match").distinct().repartition("blob"))
    so_far = F.sum(F.col("gap") + F.col("whole")).over(Window.partitionBy("blob", "kind", "version").orderBy("place"))
    span = F.struct((F.col("end") - F.col("whole")).alias("start"), F.col("end"), F.col("kind"), F.col("version"))
    return (rows.withColumn("end", so_far).groupBy("blob")
            .agg(F.first("pending").alias("rules"),
                 F.collect_list(F.when(F.col("secret") >= F.col("least"), span)).alias("found")))


def scan_versions(versions: DataFrame, ledger: str | None = None, rules: tuple[Rule, ...] = RULES,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``versions``: ``id_col``, blob, and found: its spans by start, then in the rules' order."""
    spark = versions.sparkSession
    ensure_checkpoint_dir(spark)
    ledger = ledger or run_folder(spark, "secret-ledger")
    no_rows = spark.range(0).select(F.from_json(F.lit("{}"), LEDGER).alias("row")).select("row.*")
    no_rows.write.mode("append").parquet(ledger)  # so that a new ledger can be read
    known = spark.read.schema(LEDGER).parquet(ledger)

    text = F.coalesce(F.col(text_col), F.lit(""))
    addressed = versions.select(F.col(id_col).alias("id"), F.sha2(text.cast("binary"), 256).alias("blob"), text.alias("text"))
    rows = addressed.select("id", "blob").checkpoint(eager=True)
    seen = known.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
    unseen = (rows.groupBy("blob").agg(F.min("id").alias("id")).join(seen, "blob", "left")
              .select("blob", "id", F.array_except(_names(rules), F.coalesce("seen", F.array().cast("array<string>")))
                      .alias("pending"))
              .where(F.size("pending") > 0))
    texts = (addressed.alias("a").join(unseen.alias("u"), (F.col("a.blob") == F.col("u.blob"))
                                       & F.col("a.id").eqNullSafe(F.col("u.id")))
             .select("a.blob", "pending", "text"))
    _scan(texts, rules).write.mode("append").parquet(ledger)

    order = F.create_map(*[x for place, rule in enumerate(rules) for x in (F.lit(f"{rule.kind}/{rule.version}"), F.lit(place))])
    found = (spark.read.schema(LEDGER).parquet(ledger).where(F.size("found") > 0)
             .select("blob", F.explode("found").alias("span")).distinct()
             .withColumn("rule", order[F.concat_ws("/", "span.kind", "span.version")]).where(F.col("rule").isNotNull())
             .groupBy("blob").agg(F.array_sort(F.collect_list(F.struct("span.start", "rule", "span.end", "span.kind")))
                                  .alias("found")))
    return (rows.join(found, "blob", "left")
            .select(F.col("id").alias(id_col), "blob",
                    F.coalesce("found", F.array().cast(found.schema["found"].dataType)).alias("found")))


def redact(docs: DataFrame, placeholder: str = "[secret]", text_col: str = "text", length_col: str | None = "n_chars",
           ledger: str | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with each secret, overlapping ones as one, replaced; ``length_col`` follows where a text changed.

    Findings are joined by content, so ids may repeat or be null, and only to texts that match a rule, so the others
    stay where they are.
    """
    rows, place = with_places(docs)
    versions = rows.select(place.alias("place"), text_col)
    found = scan_versions(versions, ledger, rules, "place", text_col).where(F.size("found") > 0).dropDuplicates(["blob"])
    spans = found.select("blob", F.posexplode("found").alias("place", "span"))
    before = Window.partitionBy("blob").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    # The text from the end of all earlier spans up to this one is kept, if there is any or this is the first.
    kept = (spans.withColumn("from", F.coalesce(F.max("span.end").over(before), F.lit(0)))
            .groupBy("blob").agg(
                F.array_sort(F.collect_list(F.when((F.col("span.start") > F.col("from")) | (F.col("place") == 0), F.struct(
                    "from", (F.col("span.start") - F.col("from")).alias("size"))))).alias("kept"),
                F.max("span.end").alias("end")))
    text = F.coalesce(F.col(text_col), F.lit(""))
    suspect = reduce(or_, [text.rlike(rule.pattern) for rule in rules])
    joined = (rows.where(suspect).select(F.struct(*docs.columns).alias("row"), F.sha2(text.cast("binary"), 256).alias("blob"))
              .join(kept, "blob", "left"))
    text = F.col("row")[text_col]
    parts = F.transform("kept", lambda part: F.substring(text, (part["from"] + 1).cast("int"), part["size"].cast("int")))
    rest = F.substring(text, (F.col("end") + 1).cast("int"), F.lit(2**31 - 1))
    changed = F.when(F.col("end").isNotNull(), F.concat(F.array_join(parts, placeholder), F.lit(placeholder), rest)).otherwise(text)
    columns = {text_col: changed}
    if length_col in docs.columns:
        columns[length_col] = F.when(F.col("end").isNotNull(), F.length(changed).cast(docs.schema[length_col].dataType)).otherwise(
            F.col("row")[length_col])
    redacted = joined.select(*[columns.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
    return rows.where(~suspect).select(*docs.columns).unionByName(redacted)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each kind, a digest of the spans, and the spans as ``kind:start:end``."""
    found = scan_versions(spark.read.parquet(table_path(folder, "documents")))
    spans = F.array_join(F.transform("found", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [(F.size("found") - F.size(F.array_remove(F.col("found.kind"), rule.kind))).cast("long").alias(f"n_{rule.kind}")
              for rule in RULES]
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
