"""Effect tables and fitted models on the development ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.functions.columns import rating_year
from ratecraft.jobs._common import dev, genre_names, output_dir, rounded
from ratecraft.plans.evaluate import support_band
from ratecraft.operators import aggregates as agg
from ratecraft.plans.effects import (
    FINAL_MODEL,
    GENRES,
    GENRES_USER,
    ITEM,
    ITEM_PENALIZED,
    ITEM_YEAR,
    MODEL_GENRE,
    MODEL_ITEM_USER,
    MODEL_PENALIZED_ITEM_USER,
    MODEL_USER_GENRE,
    USER,
    Stage,
    fit_additive,
)
from ratecraft.sources.store import read_stored, write_table

LONG_COLUMNS = ["stage", "movie_id", "user_id", "genres", "n", "effect"]


def _single(spark: SparkSession, data_dir: str, stage: Stage) -> DataFrame:
    model = fit_additive(dev(spark, data_dir), {"m": (stage,)})
    return model.effect_table("m", 1)


def item_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return rounded(_single(spark, data_dir, ITEM), "effect")


def penalized_item_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    out = agg.support_penalty(_single(spark, data_dir, ITEM_PENALIZED), 0.9)
    return rounded(out.select("movie_id", "n", "penalty", "effect"), "penalty", "effect")


def user_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return rounded(_single(spark, data_dir, USER), "effect")


def genre_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return rounded(_single(spark, data_dir, GENRES), "effect")


def user_genre_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return rounded(_single(spark, data_dir, GENRES_USER), "effect")


def residual_mean(spark: SparkSession, data_dir: str, divisor: float = 1.0) -> DataFrame:
    """Per user: the mean of rating - mu - b_i (b_i the plain movie effect) / divisor."""
    model = fit_additive(dev(spark, data_dir), {"m": (ITEM, Stage("user", ("user_id",), divisor=divisor))})
    return rounded(model.effect_table("m", 2), "effect")


def support_penalty(spark: SparkSession, data_dir: str, factor: float = 0.9) -> DataFrame:
    counts = agg.support_penalty(agg.support_counts(dev(spark, data_dir)), factor)
    return rounded(counts.select("movie_id", "n", "median_n", "penalty"), "median_n", "penalty")


def shrink_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    plain = agg.support_penalty(_single(spark, data_dir, ITEM), 0.9)
    out = plain.select("movie_id", "effect", "penalty", (F.col("effect") * F.col("penalty")).alias("shrunk"))
    return rounded(out, "effect", "penalty", "shrunk")


def _long(spark: SparkSession, data_dir: str, stages) -> DataFrame:
    model = fit_additive(dev(spark, data_dir), {"m": stages})
    return rounded(model.long_form("m").select(*LONG_COLUMNS), "effect")


def model_item_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return _long(spark, data_dir, MODEL_ITEM_USER)


def model_penalized_item_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return _long(spark, data_dir, MODEL_PENALIZED_ITEM_USER)


def model_user_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return _long(spark, data_dir, MODEL_USER_GENRE)


def model_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return _long(spark, data_dir, MODEL_GENRE)


def store_final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the final model on all development ratings, store one effect table per
    stage (``stage=k``) and return the stored model in long form, unrounded."""
    path = output_dir(spark, "final_model", data_dir)
    model = fit_additive(dev(spark, data_dir), {"final": FINAL_MODEL})
    write_table(model.long_form("final"), path, partition_by=["stage"])
    stored = read_stored(spark, path).withColumn("stage", F.col("stage").cast("int"))
    return stored.select(*LONG_COLUMNS)


def refit_final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the final model on all development ratings, store one effect table per
    stage (``stage=k``) and return the stored model in long form."""
    return rounded(store_final_model(spark, data_dir), "effect")


def single_genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre name: usable rows whose genres contain it, and their mean rating - mu.

    Rows are first summed per genres combination (map-side), so only the small
    per-combination table is split into names and summed again.
    """
    rows = agg.usable(dev(spark, data_dir))
    mu = agg.mean_scalar(rows)
    combos = rows.groupBy("genres").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating") - mu).alias("s"))
    parts = combos.select(F.explode(F.array_distinct(F.split("genres", r"\|", -1))).alias("genre"), "n", "s")
    per_name = parts.groupBy("genre").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    names = genre_names(spark, data_dir).select("genre")
    out = names.join(per_name, "genre", "left").select(
        "genre",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.when(F.col("n") > 0, F.col("s") / F.col("n")).alias("effect"),
    )
    return rounded(out, "effect")


def movie_year_effect_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC rating year, how far a (movie, rating year) stage fitted after the
    final model moves the development ratings.

    Columns: rating_year, n_movies (movies rated that year), n (their usable
    ratings), mean_effect and rms_effect (the stage's effect averaged, and
    root-mean-squared, over those ratings).  Small values in every year mean
    the stage adds many parameters for little change.
    """
    rows = dev(spark, data_dir).withColumn("rating_year", rating_year("ts"))
    model = fit_additive(rows, {"m": (*FINAL_MODEL, ITEM_YEAR)})
    table = model.effect_table("m", len(FINAL_MODEL) + 1)
    e, n = F.col("effect"), F.col("n")
    out = table.groupBy("rating_year").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.sum(n).alias("n"),
        (F.sum(n * e) / F.sum(n)).alias("mean_effect"),
        F.sqrt(F.sum(n * e * e) / F.sum(n)).alias("rms_effect"),
    )
    return rounded(out.orderBy("rating_year"), "mean_effect", "rms_effect")


def genre_user_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the final model's (genres, user) effects depend on their support.

    Groups of the third stage are banded by the number of decimal digits of
    their count of usable development ratings (1 for 1-9, 2 for 10-99, ...).
    Per band: n_groups, n (their ratings) and rms_effect, the root-mean-square
    of the divided effect over those ratings.  Large effects in the thinnest
    bands are what the stage's divisor damps.
    """
    model = fit_additive(dev(spark, data_dir), {"final": FINAL_MODEL})
    table = model.effect_table("final", len(FINAL_MODEL))
    e, n = F.col("effect"), F.col("n")
    out = table.groupBy(support_band("n").alias("support_band")).agg(
        F.count(F.lit(1)).alias("n_groups"),
        F.sum(n).alias("n"),
        F.sqrt(F.sum(n * e * e) / F.sum(n)).alias("rms_effect"),
    )
    return rounded(out.orderBy("support_band"), "rms_effect")
