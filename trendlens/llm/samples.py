"""Bounded samples of labelled rows to learn from, rows set aside to test on, and groups of texts of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

_STEPS = 1 << 30
#: Up to so many classes, their counts are sent to every task.
MOST_SENT = 10_000
#: Texts are scored in groups of about so many bytes.
GROUP_BYTES = 4 << 20


def held_out(doc_id: Column) -> Column:
    """True for the fifth of ids that no model learns from; a null id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learning_rows(rows: DataFrame, id_col: str, size: int, class_col: str | None = None) -> DataFrame:
    """About ``size`` of the ``rows`` that are not held out, or all if there are fewer; always the same ones.

    With ``class_col``, each class gets the same part of ``size``, so that rare ones are learned too.
    """
    rows = rows.where(~held_out(F.col(id_col)))
    step = F.pmod(F.xxhash64(id_col, F.lit("sample")), F.lit(_STEPS))
    if class_col is None:
        return rows.where(step < int(min(1.0, size / max(1, rows.count())) * _STEPS))
    counts = rows.groupBy(F.col(class_col).alias("_class")).agg(F.count("*").alias("_rows"))
    classes = counts.count()
    if classes <= MOST_SENT:  # else Spark deals both sides by class
        counts = F.broadcast(counts)
    share = size / max(1, classes) / F.col("_rows")
    return (rows.join(counts, F.col(class_col) == F.col("_class")).where(step < F.least(share, F.lit(1.0)) * _STEPS)
            .select(*rows.columns))


def stretches(text: Column, size: int, parts: int) -> Column:
    """A text, or if it has more than ``size`` characters, ``parts`` stretches from its start to its end, in lines of their own."""
    part = size // parts
    apart = (F.length(text) - part) / (parts - 1)
    found = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda k: F.substring(text, (k * apart).cast("int") + 1, F.lit(part)))
    return F.when(F.length(text) > size, F.array_join(found, "\n")).otherwise(text)


def text_groups(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts in order, in groups of bounded size; a longer text is a group by itself."""
    group, held = [], 0
    for text in texts:
        group.append(text.as_py())
        held += len(group[-1])
        if held >= GROUP_BYTES:
            yield group
            group, held = [], 0
    if group:
        yield group
