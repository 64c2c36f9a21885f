"""Helpers shared by the named queries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.functions.columns import report_double
from ratecraft.sources.store import input_tag, store_root
from ratecraft.sources.tables import load_genre_names, load_movies, load_ratings


def dev(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_ratings(spark, data_dir, "dev_ratings")


def final(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_ratings(spark, data_dir, "final_ratings")


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_movies(spark, data_dir)


def genre_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_genre_names(spark, data_dir)


def rounded(df: DataFrame, *columns: str) -> DataFrame:
    """Report the named computed doubles rounded; other columns pass unchanged."""
    return df.select(*[report_double(c).alias(c) if c in columns else F.col(c) for c in df.columns])


def output_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Where a job stores its table for a given input folder."""
    return os.path.join(store_root(spark), job, input_tag(data_dir))
