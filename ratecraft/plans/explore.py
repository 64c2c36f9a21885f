"""Exploration reports over a ratings table: the data behind the usual charts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.columns import epoch_to_timestamp, rating_year, release_year
from ratecraft.operators.aggregates import distinct_with_null, group_count, group_mean, mean_scalar, usable
from ratecraft.operators.ranking import global_row_number, top_k


def dataset_summary(df: DataFrame) -> DataFrame:
    """One row: n_ratings, n_movies, n_users, avg_rating, first_at, last_at, span_seconds, n_genre_sets."""
    ok = usable(df).select(F.avg("rating")).scalar()
    return df.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        distinct_with_null("movie_id").alias("n_movies"),
        distinct_with_null("user_id").alias("n_users"),
        F.min("ts").alias("_min"),
        F.max("ts").alias("_max"),
        distinct_with_null("genres").alias("n_genre_sets"),
    ).select(
        "n_ratings",
        "n_movies",
        "n_users",
        ok.alias("avg_rating"),
        epoch_to_timestamp("_min").alias("first_at"),
        epoch_to_timestamp("_max").alias("last_at"),
        (F.col("_max") - F.col("_min")).alias("span_seconds"),
        "n_genre_sets",
    )


def most_rated_movie(df: DataFrame) -> Column:
    """Scalar subquery: the movie with the most rows, ties to the smallest id.

    One aggregate over the per-movie counts with ``max_by``; no sort.
    """
    counts = group_count(df, ["movie_id"])
    return counts.select(F.max_by("movie_id", F.struct(F.col("n"), -F.col("movie_id")))).scalar()


def item_rating_profile(df: DataFrame) -> DataFrame:
    """Per movie with usable rows: item_index (by ascending id), movie_id, avg_rating, global_avg."""
    means = group_mean(df, ["movie_id"])
    indexed = global_row_number(means, [F.col("movie_id").asc()], "item_index")
    return indexed.select("item_index", "movie_id", "avg_rating", mean_scalar(df).alias("global_avg"))


def user_genre_coverage(df: DataFrame, limit: int = 1500, lo: int = 1, hi: int = 15) -> DataFrame:
    """Distinct (user_id, genres) pairs, the first ``limit`` by user (nulls last) and genres,
    and only then those with lo <= user_id <= hi."""
    pairs = df.select("user_id", "genres").distinct()
    first = top_k(pairs, [F.col("user_id").asc_nulls_last(), F.col("genres").asc_nulls_last()], limit)
    return first.filter(F.col("user_id").between(lo, hi))


def releases_per_year(df: DataFrame) -> DataFrame:
    """Distinct titles per release year (null year as its own row).

    Titles are made distinct before the year is extracted, so the pattern
    runs once per title, not once per rating.
    """
    titles = df.select("title").distinct()
    return titles.groupBy(release_year("title").alias("release_year")).agg(F.count(F.lit(1)).alias("n_titles"))


def item_yearly_trend(df: DataFrame, movie_id: int | None = None) -> DataFrame:
    """Per UTC rating year of one movie (default: the most rated): rating_year, n, avg_rating."""
    target = F.lit(movie_id) if movie_id is not None else most_rated_movie(df)
    rows = usable(df).filter(F.col("movie_id") == target)
    return rows.groupBy(rating_year("ts").alias("rating_year")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating")
    )


def filter_item(df: DataFrame, movie_id: int | None = None) -> DataFrame:
    """The rows of one movie (default: the most rated), unchanged."""
    target = F.lit(movie_id) if movie_id is not None else most_rated_movie(df)
    return df.filter(F.col("movie_id") == target)
