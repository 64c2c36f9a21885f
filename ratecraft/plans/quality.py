"""Row validation and catalogue consistency.

``quarantine_reasons`` gives every row the first rule it fails; the clean rows
and the quarantined rows (with their reason) are then written as two tables.
``catalog_consistency`` compares each rating's denormalised title and genres
with the movie catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.operators.joins import left_join_null_safe
from ratecraft.sources.store import read_stored, write_table

# Valid ratings: half stars from 0.5 to 5.0.
VALID_RATINGS = [x / 2 for x in range(1, 11)]


def _blank(c: Column) -> Column:
    return (c == F.lit("")) | (F.trim(c) == F.lit(""))


def quarantine_reason(df: DataFrame) -> Column:
    """The first failed rule: no_user, no_rating, bad_rating, na_text, blank_text; else null."""
    rating = F.col("rating")
    title, genres = F.col("title"), F.col("genres")
    return (
        F.when(F.col("user_id").isNull(), "no_user")
        .when(rating.isNull() | F.isnan(rating), "no_rating")
        .when(~rating.isin(VALID_RATINGS), "bad_rating")
        .when(F.coalesce((title == "NA") | (genres == "NA"), F.lit(False)), "na_text")
        .when(F.coalesce(_blank(title) | _blank(genres), F.lit(False)), "blank_text")
    )


def with_quarantine_reason(df: DataFrame) -> DataFrame:
    """``df`` plus reason (null for a row that passes every rule)."""
    return df.withColumn("reason", quarantine_reason(df))


def route_ratings(df: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write passing rows to ``clean_path`` and failing rows with their reason to
    ``quarantine_path``; return rating_id and reason of every row, read back."""
    judged = with_quarantine_reason(df)
    write_table(judged.filter(F.col("reason").isNull()).drop("reason"), clean_path)
    write_table(judged.filter(F.col("reason").isNotNull()), quarantine_path)
    spark = df.sparkSession
    clean = read_stored(spark, clean_path).select("rating_id", F.lit(None).cast("string").alias("reason"))
    bad = read_stored(spark, quarantine_path).select("rating_id", "reason")
    return clean.unionByName(bad)


def catalog_consistency(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """rating_id and issue for every rating whose movie is missing from the catalogue
    (unknown_movie), or whose title (title_differs) or genres (genres_differs) differ exactly."""
    catalogue = movies.select(
        "movie_id", F.col("title").alias("_cat_title"), F.col("genres").alias("_cat_genres"), F.lit(True).alias("_known")
    )
    joined = left_join_null_safe(ratings.select("rating_id", "movie_id", "title", "genres"), catalogue, ["movie_id"])
    issue = (
        F.when(F.col("_known").isNull(), "unknown_movie")
        .when(~F.col("title").eqNullSafe(F.col("_cat_title")), "title_differs")
        .when(~F.col("genres").eqNullSafe(F.col("_cat_genres")), "genres_differs")
    )
    return joined.select("rating_id", issue.alias("issue")).filter(F.col("issue").isNotNull())
