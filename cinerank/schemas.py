"""Declared schemas of the stored tables and of published results.

Reads bind these schemas by column name, so a stored file with extra or
reordered columns still loads, and a missing column fails loudly.
"""

from pyspark.sql import types as T

FILM_COLUMNS = ["mid", "name", "descri", "timelong", "issue", "shoot", "language", "genres", "actors", "director"]

FILMS = T.StructType(
    [T.StructField("mid", T.LongType())] + [T.StructField(c, T.StringType()) for c in FILM_COLUMNS[1:]]
)

RATINGS = T.StructType(
    [
        T.StructField("uid", T.LongType()),
        T.StructField("mid", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

TAGS = T.StructType(
    [
        T.StructField("uid", T.LongType()),
        T.StructField("mid", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

LINES = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("value", T.StringType())])

APP_LOG = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("arrived", T.TimestampType()),
    ]
)

FACTORS = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("features", T.ArrayType(T.FloatType()))]
)

REC = T.StructType([T.StructField("mid", T.LongType()), T.StructField("score", T.DoubleType())])
RECS = T.ArrayType(REC)

RATING_EVENTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("uid", T.LongType()),
        T.StructField("mid", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

# Stored tables by name, as read by sources.tables.
TABLE_SCHEMAS = {
    "films": FILMS,
    "film_ratings": RATINGS,
    "film_tags": TAGS,
    "film_lines": LINES,
    "rating_lines": LINES,
    "tag_lines": LINES,
    "app_log": APP_LOG,
    "user_factors": FACTORS,
    "item_factors": FACTORS,
}
