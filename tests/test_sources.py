"""Checked reads, stored tables and pushdown into the Parquet scan."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ratecraft.schema import RATINGS_SCHEMA
from ratecraft.sources.tables import SchemaMismatch, load_ratings, load_table


def test_missing_column_is_named(spark, scratch):
    path = os.path.join(scratch, "no_genres.parquet")
    spark.createDataFrame([(1, 1, 1, 4.0, 0, "t")], "rating_id bigint, user_id bigint, movie_id bigint, rating double, ts bigint, title string").write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaMismatch, match="genres"):
        load_table(spark, path, RATINGS_SCHEMA)


def test_mistyped_column_is_named(spark, scratch):
    path = os.path.join(scratch, "text_rating.parquet")
    spark.createDataFrame([(1, 1, 1, "4.0", 0, "t", "g")], "rating_id bigint, user_id bigint, movie_id bigint, rating string, ts bigint, title string, genres string").write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaMismatch, match="rating"):
        load_table(spark, path, RATINGS_SCHEMA)


def test_projection_and_filter_reach_the_scan(spark, sf0001):
    df = load_ratings(spark, sf0001).filter(F.col("user_id") == 3).select("rating_id", "rating")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<rating_id:bigint,user_id:bigint,rating:double>" in plan or "struct<rating_id:bigint,user_id:bigint,rating:double>" in plan
    assert "EqualTo(user_id,3)" in plan
