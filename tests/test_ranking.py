"""Global ranks and split sizes that must hold whatever the sort's partitions are."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratecraft.operators.ranking import global_row_number
from ratecraft.operators.split import equalize_split, holdout_split


def test_every_rank_once_with_a_wide_column(spark):
    n = 1_500_000
    rows = spark.range(n).select(((F.col("id") * 7919) % n).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    ranked = global_row_number(rows, [F.col("k").asc()], "rank")
    found = ranked.agg(F.count("*"), F.countDistinct("rank"), F.count_if(F.col("rank") != F.col("k") + 1), F.max("text")).first()
    assert tuple(found)[:3] == (n, n, 0)


@pytest.mark.parametrize("drawn", [0, 1, 5, 8, 10])
def test_equalize_keeps_the_smallest_keys(spark, drawn):
    split = spark.range(100).select(F.col("id").alias("rating_id"), (F.col("id") % 10 < drawn).alias("is_test"))
    keep = min(drawn, 10 - drawn) * 10
    expected = [i for i in range(100) if i % 10 < drawn][:keep]
    assert sorted(r["rating_id"] for r in equalize_split(split).collect()) == expected


@pytest.mark.parametrize("fraction, expected", [(0.0, 0), (1.0, 500)])
def test_holdout_of_nothing_and_everything(spark, fraction, expected):
    split = holdout_split(spark.range(500).withColumnRenamed("id", "rating_id"), fraction)
    assert split.where("is_validation").count() == expected
