"""Declared schemas of the rating tables."""

from __future__ import annotations

from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("rating_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

GENRE_NAMES_SCHEMA = T.StructType(
    [
        T.StructField("genre", T.StringType()),
        T.StructField("position", T.IntegerType()),
    ]
)

# Table name -> declared schema, for the tables a data folder holds.
TABLES = {
    "dev_ratings": RATINGS_SCHEMA,
    "final_ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "rating_feed": FEED_SCHEMA,
    "genre_names": GENRE_NAMES_SCHEMA,
}
