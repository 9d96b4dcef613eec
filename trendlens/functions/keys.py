"""Letters-only match keys used to pair data region names with boundary names.

The key of a text: null becomes empty; compatibility decomposition (NFKD);
every non-ASCII character dropped; then only ASCII letters, digits and
underscore kept; lower-cased. Letters with no decomposition (ł, ø, ß, other
scripts) vanish rather than being transliterated, so keys may collide.

Spark has no Unicode normalisation built in, so the decomposition runs in a
vectorised pandas UDF. Callers apply it to distinct names only and join the
keys back, never to fact rows.
"""

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F, types as T
from pyspark.sql.functions import pandas_udf


@pandas_udf(T.StringType())
def nfkd_ascii(names: pd.Series) -> pd.Series:
    """NFKD-decompose and drop non-ASCII characters; null becomes empty."""
    def one(value):
        if value is None or (isinstance(value, float) and value != value):
            return ""
        return unicodedata.normalize("NFKD", value).encode("ascii", "ignore").decode("ascii")
    return names.map(one)


def match_key(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(nfkd_ascii(c), r"[^A-Za-z0-9_]", ""))


def with_match_key(df: DataFrame, name_col: str, key_col: str = "match_key") -> DataFrame:
    """Add the match key of ``name_col``, computed once per distinct name and joined back.

    The distinct name list is small next to the rows, so the UDF touches
    each name once and the join back is planned by size.
    """
    names = (df.select(name_col).distinct()
             .withColumn(key_col, match_key(name_col)))
    return df.join(names, df[name_col].eqNullSafe(names[name_col]), "left") \
             .drop(names[name_col])
