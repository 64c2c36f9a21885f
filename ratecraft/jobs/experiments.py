"""Splits of the development ratings and model experiments on a stratified half split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratecraft.jobs._common import dev, rounded
from ratecraft.operators import split
from ratecraft.plans import evaluate
from ratecraft.sources.store import materialize

# Seed of the experiment split and salt of the holdout split.
SPLIT_SEED = 42
HOLDOUT_SALT = "holdout"


def holdout_split(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """rating_id and is_validation for about ``fraction`` of the rows, from a salted hash."""
    return split.holdout_split(dev(spark, data_dir), fraction, HOLDOUT_SALT).select("rating_id", "is_validation")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """rating_id, stratum and is_test of every usable development rating."""
    return split.stratified_split(dev(spark, data_dir), 0.5, SPLIT_SEED).select("rating_id", "stratum", "is_test")


def split_complement(spark: SparkSession, data_dir: str) -> DataFrame:
    """rating_id of the training half."""
    drawn = split.stratified_split(dev(spark, data_dir), 0.5, SPLIT_SEED)
    return split.split_complement(drawn).select("rating_id")


def equalize_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """rating_id of the test half cut to the size of the training half."""
    drawn = split.stratified_split(dev(spark, data_dir).select("rating_id", "rating"), 0.5, SPLIT_SEED)
    return split.equalize_split(materialize(drawn)).select("rating_id")


def _halves(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    cols = ["rating_id", "user_id", "movie_id", "rating", "ts", "genres"]
    train, test = split.experiment_halves(dev(spark, data_dir).select(*cols), 0.5, SPLIT_SEED)
    return train, test


def effect_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _halves(spark, data_dir)
    return rounded(evaluate.effect_scoreboard(train, test), "rmse", "mu")


def effect_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _halves(spark, data_dir)
    return rounded(evaluate.effect_relevance(evaluate.effect_scoreboard(train, test)), "rmse")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _halves(spark, data_dir)
    return rounded(evaluate.compare_models(train, test), "rmse")


def tune_genre_user_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _halves(spark, data_dir)
    return rounded(evaluate.tune_genre_user_weight(train, test), "rmse")


def tune_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _halves(spark, data_dir)
    return rounded(evaluate.tune_penalty(train, test), "rmse")


def tune_penalty_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error by which movies count as rarely rated and how strongly their effect is shrunk."""
    train, test = _halves(spark, data_dir)
    return rounded(evaluate.tune_penalty_cutoff(train, test), "rmse")


def predictor_subset_search(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _halves(spark, data_dir)
    return rounded(evaluate.predictor_subset_search(train, test), "rmse")
