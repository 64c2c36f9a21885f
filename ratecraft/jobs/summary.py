"""Summaries, counts, ranks and exploration reports of the development ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.functions.columns import SECONDS_PER_DAY, epoch_to_utc_date, is_half_star, rating_year
from ratecraft.jobs._common import dev, rounded
from ratecraft.operators import aggregates as agg
from ratecraft.operators.joins import left_join_null_safe
from ratecraft.operators.ranking import dense_index, global_row_number, popularity_order, top_k
from ratecraft.plans import explore

# Relative accuracy of the approximate aggregates.
DISTINCT_USERS_RSD = 0.01
# Groups whose estimate is below this are counted exactly (estimates of groups
# under 100 users are far below it).
EXACT_BELOW = 1000
QUANTILE_ACCURACY = 10000


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.row_count(dev(spark, data_dir))


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.distinct_count(
        dev(spark, data_dir), {"n_movies": "movie_id", "n_users": "user_id", "n_genre_sets": "genres"}
    )


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return rounded(agg.global_mean(dev(spark, data_dir)), "mu")


def time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.time_bounds(dev(spark, data_dir))


def time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return rounded(agg.time_span(dev(spark, data_dir)), "span_days")


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return rounded(agg.group_mean(dev(spark, data_dir), ["movie_id"]), "avg_rating")


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.group_count(dev(spark, data_dir), ["movie_id"])


def distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.distinct_pairs(dev(spark, data_dir), ["user_id", "genres"])


def median_support(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.median_support(dev(spark, data_dir))


def dense_item_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return dense_index(dev(spark, data_dir), "movie_id", "item_index")


def items_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = agg.group_count(dev(spark, data_dir), ["movie_id"])
    return global_row_number(counts, popularity_order(), "position").select("position", "movie_id", "n")


def most_rated_item(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    counts = agg.group_count(dev(spark, data_dir), ["movie_id"])
    return top_k(counts, popularity_order(), k).select("movie_id", "n")


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rounded(explore.dataset_summary(dev(spark, data_dir)), "avg_rating")


def item_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return rounded(explore.item_rating_profile(dev(spark, data_dir)), "avg_rating", "global_avg")


def user_genre_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.user_genre_coverage(dev(spark, data_dir))


def releases_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.releases_per_year(dev(spark, data_dir))


def item_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return rounded(explore.item_yearly_trend(dev(spark, data_dir)), "avg_rating")


def approx_distinct_users_by_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimates of distinct users per genres, exact for small groups.

    The estimate is one partial aggregate (sketches merge map-side, so a hot
    genres value costs no more than any other).  Groups whose estimate is small
    are then counted exactly from their distinct (genres, user) pairs.
    """
    rows = dev(spark, data_dir).select("genres", "user_id")
    est = rows.groupBy("genres").agg(F.approx_count_distinct("user_id", DISTINCT_USERS_RSD).alias("approx"))
    small = est.filter(F.col("approx") < EXACT_BELOW).select(F.col("genres").alias("small"))
    exact = (
        rows.filter(F.col("user_id").isNotNull())
        .join(small, F.col("genres").eqNullSafe(F.col("small")), "left_semi")
        .distinct()
        .groupBy("genres")
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    return left_join_null_safe(est, exact, ["genres"]).select(
        "genres",
        F.when(F.col("approx") < EXACT_BELOW, F.coalesce(F.col("exact"), F.lit(0)))
        .otherwise(F.col("approx"))
        .cast("bigint")
        .alias("approx_users"),
    )


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: exact n and approximate p50 and p90 (values taken from the movie's ratings)."""
    rows = agg.usable(dev(spark, data_dir))
    q = F.percentile_approx("rating", [0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "movie_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def half_star_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC rating year: usable ratings, how many are half stars (0.5, 1.5, ...)
    and their share.

    Years with no half stars at all use the older whole-star scale; the change
    of scale shows where a model might treat the two eras apart.
    """
    rows = agg.usable(dev(spark, data_dir))
    half = is_half_star("rating")
    out = rows.groupBy(rating_year("ts").alias("rating_year")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(half).alias("n_half")
    ).select("rating_year", "n", "n_half", (F.col("n_half") / F.col("n")).alias("half_share"))
    return rounded(out.orderBy("rating_year"), "half_share")


def user_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user with usable development ratings: n ratings, first_ts and last_ts
    (epoch seconds), span_days between them, active_months (distinct UTC
    calendar months with a rating) and per_active_month (n / active_months).

    A long span with few active months marks a user whose tastes may have
    drifted between visits.  Ratings are first counted per (user, month),
    which partial aggregation does before the shuffle, so a user holding a
    large share of the rows reaches the per-user step as one row per month.
    """
    rows = agg.usable(dev(spark, data_dir)).filter(F.col("user_id").isNotNull())
    month = F.trunc(epoch_to_utc_date("ts"), "month").alias("month")
    per_month = rows.groupBy("user_id", month).agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    per_user = per_month.groupBy("user_id").agg(
        F.sum("n").alias("n"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("active_months"),
    )
    out = per_user.select(
        "user_id",
        "n",
        "first_ts",
        "last_ts",
        ((F.col("last_ts") - F.col("first_ts")) / F.lit(float(SECONDS_PER_DAY))).alias("span_days"),
        "active_months",
        (F.col("n") / F.col("active_months")).alias("per_active_month"),
    )
    return rounded(out, "span_days", "per_active_month")
