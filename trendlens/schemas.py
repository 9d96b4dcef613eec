"""Declared schemas of the input tables and of the cleaned trend rows.

Inputs are always read with these schemas so that columns bind by name and a
missing or retyped column fails loudly instead of being inferred.
"""

from pyspark.sql import types as T

TREND_COLUMNS = [
    "country_name", "country_code", "region_name", "region_code", "term",
    "translate", "week", "refresh_date", "rank", "score",
]

TREND_ROWS = T.StructType([
    T.StructField("country_name", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("translate", T.StringType()),
    T.StructField("week", T.StringType()),
    T.StructField("refresh_date", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
])

CLEAN_COLUMNS = TREND_COLUMNS + ["region_name_cleaned", "region_name_final"]

TERM_GROUPS = T.StructType([
    T.StructField("translate", T.StringType()),
    T.StructField("normalized_term", T.StringType()),
])

REGION_ALIASES = T.StructType([
    T.StructField("alias", T.StringType()),
    T.StructField("target", T.StringType()),
])

COUNTRY_REFERENCE = T.StructType([
    T.StructField("country_name", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("iso3", T.StringType()),
    T.StructField("latin_script", T.BooleanType()),
])

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])

BOUNDARY_PROPERTY_NAMES = [
    "GID_1", "GID_0", "COUNTRY", "NAME_1", "VARNAME_1", "NL_NAME_1",
    "TYPE_1", "ENGTYPE_1", "CC_1", "HASC_1", "ISO_1",
]

BOUNDARY_PROPERTIES = T.StructType(
    [T.StructField(name, T.StringType()) for name in BOUNDARY_PROPERTY_NAMES]
)

GEOMETRY = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField(
        "coordinates",
        T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))),
    ),
])

BOUNDARY_FEATURES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("feature_pos", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("properties", BOUNDARY_PROPERTIES),
    T.StructField("geometry", GEOMETRY),
])

# One GeoJSON FeatureCollection file, as written by a boundary gazetteer.
FEATURE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("properties", BOUNDARY_PROPERTIES),
    T.StructField("geometry", GEOMETRY),
])

FEATURE_COLLECTION = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("features", T.ArrayType(FEATURE)),
])

TABLE_SCHEMAS = {
    "trend_rows": TREND_ROWS,
    "term_groups": TERM_GROUPS,
    "region_aliases": REGION_ALIASES,
    "country_reference": COUNTRY_REFERENCE,
    "stop_words": STOP_WORDS,
    "boundary_features": BOUNDARY_FEATURES,
}
