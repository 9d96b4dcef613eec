"""Ratcliff/Obershelp similarity of region names.

ratio(a, b) = 2M / (len(a) + len(b)), where M sums the longest common
substring of a and b (earliest in a, then earliest in b) and, recursively,
the same on the pieces to its left and right; 1.0 when both are empty. It is
not symmetric. Python's ``difflib`` computes exactly this when its junk
heuristic is off, so the UDFs call it on each candidate list.

To find names' best matches, however poor, a task takes a block of names and one of
choices. M is at most the length of the longest common subsequence, which is quickly found
for all choices at once, so the likeliest are compared first, until no other can win. Where only matches from a cutoff on
count, :func:`most_ratio` first drops the pairs that can't reach it, inside Spark.
"""

from collections.abc import Iterator
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import Column, functions as F, types as T
from pyspark.sql.functions import pandas_udf

# Match keys hold only these signs.
KEY_SIGNS = "abcdefghijklmnopqrstuvwxyz0123456789_"

MATCH_TYPE = T.StructType([
    T.StructField("choice", T.StringType()),
    T.StructField("score", T.DoubleType()),
])


def ratio(a: str, b: str) -> float:
    return SequenceMatcher(None, a, b, autojunk=False).ratio()


def _best_match_udf():
    """A vectorised UDF picking, per row, the best choice of an array for a name; ties go to the smallest choice.

    Everything it calls is defined inside, so executors need only the
    standard library and pandas, not this package.
    """
    def best_of(names: pd.Series, choices: pd.Series) -> pd.DataFrame:
        from difflib import SequenceMatcher as Matcher

        out_choice, out_score = [], []
        for name, options in zip(names, choices):
            best_choice, best_score = None, -1.0
            if name is not None and options is not None:
                for choice in options:
                    if choice is None:
                        continue
                    match = Matcher(None, name, choice, autojunk=False)
                    # Both are upper bounds of the ratio; a choice that could still tie is compared.
                    if match.real_quick_ratio() < best_score or match.quick_ratio() < best_score:
                        continue
                    sc = match.ratio()
                    if best_choice is None or sc > best_score or (sc == best_score and choice < best_choice):
                        best_choice, best_score = choice, sc
            out_choice.append(best_choice)
            out_score.append(best_score if best_choice is not None else None)
        return pd.DataFrame({"choice": out_choice, "score": out_score})

    # Marked as not repeatable, so that a filter on the score doesn't run it twice.
    return pandas_udf(best_of, MATCH_TYPE).asNondeterministic()


# Best choice b for name a by ratio(a=name, b=choice).
best_choice_for_name = _best_match_udf()


def _best_matcher():
    """A function for ``mapInPandas`` that finds each name's best choice by ratio(a=name, b=choice).

    Rows hold ``country_name`` and arrays ``names`` and ``choices``; ties go to the smallest choice. Everything it calls
    is defined inside, so executors need only pandas, numpy and the standard library, not this package.
    """
    def best_matches(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from difflib import SequenceMatcher as Matcher

        import numpy as np
        import pandas as pd

        for block in blocks:
            for country, names, choices in zip(block["country_name"], block["names"], block["choices"]):
                choices = sorted(choices)
                lengths = np.array([len(choice) for choice in choices])
                places = {sign: i for i, sign in enumerate(sorted(set("".join(choices))))}
                # The signs at each position of the choices that are so long, the longest choices first.
                longest = np.argsort(-lengths, kind="stable")
                columns = [np.array([places[choices[i][k]] for i in longest[:np.count_nonzero(lengths > k)]])
                           for k in range(lengths.max())]

                def in_order(name: str) -> np.ndarray:
                    """For each choice, the most signs that it has in common with the name in the same order."""
                    shared = np.zeros(len(choices), np.int64)
                    for start in range(0, len(name), 64):  # a bit for each sign; pieces of a longer name add up to no less
                        piece, bits = name[start:start + 64], [0] * (len(places) + 1)
                        for k, sign in enumerate(piece):
                            bits[places.get(sign, -1)] |= 1 << k
                        bits, free = np.array(bits, np.uint64), np.full(len(choices), 2**64 - 1, np.uint64)
                        for column in columns:
                            left = free[:len(column)]
                            hit = left & bits[column]
                            left[:] = (left + hit) | (left - hit)
                        shared[longest] += np.bitwise_count(~free & np.uint64((1 << len(piece)) - 1))
                    return shared

                matchers, found = {}, []
                for name in names:
                    most = np.where(lengths + len(name) > 0, 2.0 * in_order(name) / np.maximum(lengths + len(name), 1), 1.0)
                    best, score = -1, -1.0
                    likeliest = int(most.argmax())
                    least = Matcher(None, name, choices[likeliest], autojunk=False).ratio()
                    likely = np.flatnonzero(most >= least)
                    for i in likely[np.argsort(-most[likely], kind="stable")].tolist():
                        if most[i] < score:
                            break
                        if most[i] == score and i > best:
                            continue
                        if i not in matchers:
                            matchers[i] = Matcher(None, "", choices[i], autojunk=False)
                        matchers[i].set_seq1(name)
                        likeness = matchers[i].ratio()
                        if likeness > score or (likeness == score and i < best):
                            best, score = i, likeness
                    found.append((country, name, choices[best], score))
                yield pd.DataFrame(found, columns=["country_name", "name", "choice", "score"])

    return best_matches


best_matches = _best_matcher()
MATCHES = "country_name string, name string, choice string, score double"


def _pair_ratio(a: pd.Series, b: pd.Series) -> pd.Series:
    """ratio(a, b) of each row."""
    from difflib import SequenceMatcher as Matcher

    return pd.Series([Matcher(None, x, y, autojunk=False).ratio() for x, y in zip(a, b)], dtype="float64")


# Marked as not repeatable, so that a filter on the score doesn't run it twice.
pair_ratio = pandas_udf(_pair_ratio, T.DoubleType()).asNondeterministic()


def most_ratio(a: Column, b: Column, letters_a: Column, letters_b: Column) -> Column:
    """An upper bound of ratio(a, b) from how often each letter occurs, as :func:`letter_counts` gives it.

    The two texts can share no more than each letter's smaller count, whatever the order.
    """
    shared = F.aggregate(F.zip_with(letters_a, letters_b, lambda m, n: F.least(m, n)), F.lit(0), lambda total, n: total + n)
    return 2.0 * shared / F.greatest(F.length(a) + F.length(b), F.lit(1))


def letter_counts(key: Column) -> Column:
    """Occurrences of each sign that a match key can hold."""
    return F.array(*[F.length(key) - F.length(F.replace(key, F.lit(sign), F.lit(""))) for sign in KEY_SIGNS])


@pandas_udf(T.DoubleType())
def round_score(scores: pd.Series) -> pd.Series:
    """Round to three decimals: the multiple of 0.001 nearest the double's exact value, ties to even.

    Spark's ``bround`` rounds the shortest decimal text of a double instead
    (0.0125 gives 0.012, not 0.013), so the exact rule runs in Python.
    """
    return scores.map(lambda x: None if x is None or x != x else round(float(x), 3))
