"""Models fitted on the development ratings and applied to the held-out ratings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.functions.columns import SECONDS_PER_YEAR, is_half_star, is_usable_rating, rating_year, scaled_report_double
from ratecraft.jobs._common import dev, final, movies, rounded
from ratecraft.operators.aggregates import mean_scalar
from ratecraft.operators.joins import left_join_null_safe
from ratecraft.plans import regression
from ratecraft.plans.effects import (
    FINAL_MODEL,
    GENRES_USER,
    ITEM,
    ITEM_YEAR,
    USER,
    USER_PENALIZED,
    fit_additive,
)
from ratecraft.plans.evaluate import error_by_group, support_band
from ratecraft.plans.evaluate import rmse as rmse_of
from ratecraft.jobs.effects import store_final_model
from ratecraft.plans.recommend import recommend_from_stored
from ratecraft.plans.recommend import recommend_top_movies as recommend
from ratecraft.plans.recommend import recommendation_precision as precision_of


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of predicting every usable held-out rating by the development mean."""
    mu = mean_scalar(dev(spark, data_dir))
    scored = rmse_of(final(spark, data_dir).withColumn("prediction", mu))
    return rounded(scored, "rmse")


def fill_missing_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each held-out row's plain movie effect, 0.0 for a movie never rated in development."""
    model = fit_additive(dev(spark, data_dir), {"m": (ITEM,)})
    out = left_join_null_safe(final(spark, data_dir).select("rating_id", "movie_id"), model.effect_table("m", 1).drop("n"), ["movie_id"])
    return rounded(out.select("rating_id", "movie_id", F.coalesce("effect", F.lit(0.0)).alias("effect")), "effect")


def left_join_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each held-out row's user effect (alone), null for a user unseen in development."""
    model = fit_additive(dev(spark, data_dir), {"m": (USER,)})
    users = model.effect_table("m", 1).select("user_id", F.col("effect").alias("user_effect"))
    out = left_join_null_safe(final(spark, data_dir).select("rating_id", "user_id"), users, ["user_id"])
    return rounded(out, "user_effect")


def left_join_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each held-out row's (genres, user) effect, undivided, null when unseen."""
    model = fit_additive(dev(spark, data_dir), {"m": (GENRES_USER,)})
    pairs = model.effect_table("m", 1).select("genres", "user_id", F.col("effect").alias("pair_effect"))
    out = left_join_null_safe(final(spark, data_dir).select("rating_id", "genres", "user_id"), pairs, ["genres", "user_id"])
    return rounded(out, "pair_effect")


def left_join_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each held-out row with the final model's three effects, null where unseen."""
    model = fit_additive(dev(spark, data_dir), {"final": FINAL_MODEL})
    out = final(spark, data_dir).select("rating_id", "movie_id", "user_id", "genres")
    for pos, name in ((1, "b_i"), (2, "b_u"), (3, "b_gu")):
        t = model.effect_table("final", pos)
        keys = [c for c in t.columns if c not in ("n", "effect")]
        out = left_join_null_safe(out, t.select(*keys, F.col("effect").alias(name)), keys)
    return rounded(out.select("rating_id", "b_i", "b_u", "b_gu"), "b_i", "b_u", "b_gu")


def predict_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final model's prediction for each held-out row."""
    model = fit_additive(dev(spark, data_dir), {"final": FINAL_MODEL})
    return model.predict(final(spark, data_dir), {"final": "prediction"}).select("rating_id", "prediction")


def validation_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the final model on the development ratings; n and RMSE on the held-out ratings."""
    model = fit_additive(dev(spark, data_dir), {"final": FINAL_MODEL})
    return rounded(rmse_of(model.predict(final(spark, data_dir), {"final": "prediction"})), "rmse")


def final_error_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final model's held-out error per UTC rating year: n, mean residual and RMSE.

    A model without a time stage is fitted once on all development years; a
    mean residual that moves with the year shows the drift it leaves.
    """
    model = fit_additive(dev(spark, data_dir), {"final": FINAL_MODEL})
    scored = model.predict(final(spark, data_dir), {"final": "prediction"})
    out = error_by_group(scored, [rating_year("ts").alias("rating_year")]).orderBy("rating_year")
    return rounded(out, "mean_residual", "rmse")


def final_error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final model's held-out error by how often the movie was rated in development.

    support_band is the number of decimal digits of the movie's count of
    usable development ratings (1 for 1-9, 2 for 10-99, ...), and 0 for a movie
    never rated there, whose movie effect counts 0.  It shows how much of the
    error comes from thinly rated movies, the ones the support penalty shrinks.
    """
    model = fit_additive(dev(spark, data_dir), {"final": FINAL_MODEL})
    scored = model.predict(final(spark, data_dir), {"final": "prediction"})
    support = model.effect_table("final", 1).select("movie_id", F.col("n").alias("_support"))
    with_support = left_join_null_safe(scored, support, ["movie_id"])
    out = error_by_group(with_support, [support_band("_support").alias("support_band")]).orderBy("support_band")
    return rounded(out, "mean_residual", "rmse")


def regularized_user_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final model with the support penalty on users too, scored on the held-out ratings."""
    stages = (FINAL_MODEL[0], USER_PENALIZED, FINAL_MODEL[2])
    model = fit_additive(dev(spark, data_dir), {"m": stages})
    return rounded(rmse_of(model.predict(final(spark, data_dir), {"m": "prediction"})), "rmse")


def item_year_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final model plus a (movie, rating year) stage, scored on the held-out ratings."""
    def with_year(df: DataFrame) -> DataFrame:
        return df.withColumn("rating_year", rating_year("ts"))

    model = fit_additive(with_year(dev(spark, data_dir)), {"m": (*FINAL_MODEL, ITEM_YEAR)})
    scored = model.predict(with_year(final(spark, data_dir)), {"m": "prediction"})
    return rounded(rmse_of(scored), "rmse")


def time_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    out = regression.time_regression(dev(spark, data_dir))
    return rounded(out, "intercept").withColumn("coef_ts", scaled_report_double("coef_ts", SECONDS_PER_YEAR))


def time_user_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    out = regression.time_user_regression(dev(spark, data_dir))
    return rounded(out, "intercept").withColumn(
        "coef_ts", scaled_report_double("coef_ts", SECONDS_PER_YEAR)
    )


def predict_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time regression fitted on the development ratings, applied to each held-out row."""
    coefs = regression.time_regression(dev(spark, data_dir))
    return regression.predict_linear(coefs, final(spark, data_dir), ["ts"]).select("rating_id", "prediction")


def recommend_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten recommendations per user among the 100 most rated movies."""
    return rounded(recommend(dev(spark, data_dir), movies(spark, data_dir)), "prediction")


def recommendation_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision of the ten recommendations per user against the held-out ratings.

    Recommendations come from the development ratings as in
    recommend_top_movies; a recommended movie is a hit when the user rated it
    4 stars or more in the held-out set.  Users without held-out ratings are
    not judged.
    """
    recs = recommend(dev(spark, data_dir), movies(spark, data_dir))
    return rounded(precision_of(recs, final(spark, data_dir)), "precision")


def recommend_heldout_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten recommendations for each user with a held-out rating, served from the
    stored final model.

    The final model is fitted and stored once (as by refit_final_model); the
    recommendations then read only the stored effect tables, the catalogue and
    the development ratings (for the movies each user has already rated).  A
    user new to the held-out set has no user effects, so their list follows
    the movie effects alone.
    """
    stored = store_final_model(spark, data_dir)
    people = final(spark, data_dir).filter(F.col("user_id").isNotNull()).select("user_id").distinct()
    recs = recommend_from_stored(stored, people, dev(spark, data_dir), movies(spark, data_dir))
    return rounded(recs, "prediction")


def era_split_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final model fitted separately on the whole-star and half-star eras.

    The half-star era starts at the earliest usable development rating that
    is a half star; every earlier rating belongs to the whole-star era.  Each
    era's development ratings get their own final model, and each held-out
    rating is scored by the model of its era.  Rows: era (whole_star,
    half_star, all), n and rmse; without any half star there is one era.
    """
    rows = dev(spark, data_dir)
    held = final(spark, data_dir)
    start = rows.filter(is_usable_rating("rating") & is_half_star("rating")).agg(F.min("ts")).first()[0]
    if start is None:
        eras = [("whole_star", rows, held)]
    else:
        before, after = F.col("ts") < F.lit(start), F.col("ts") >= F.lit(start)
        eras = [
            ("whole_star", rows.filter(before), held.filter(before)),
            ("half_star", rows.filter(after), held.filter(after)),
        ]
    parts = []
    for name, train, test in eras:
        model = fit_additive(train, {"final": FINAL_MODEL})
        scored = model.predict(test, {"final": "prediction"})
        parts.append(scored.select(F.lit(name).alias("era"), "rating", "prediction"))
    scored = reduce(DataFrame.unionByName, parts)
    per_era = error_by_group(scored, ["era"])
    overall = error_by_group(scored.withColumn("era", F.lit("all")), ["era"])
    return rounded(per_era.unionByName(overall).select("era", "n", "rmse"), "rmse")
