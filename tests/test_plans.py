"""Physical plans stay on the JVM and never rank rating rows in one task."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from ratecraft.jobs import experiments, holdout, summary
from ratecraft.operators.joins import left_join_null_safe
from ratecraft.operators.ranking import popularity_order
from ratecraft.plans.effects import ITEM, fit_additive


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation(spark, sf0001):
    for df in (
        holdout.validation_rmse(spark, sf0001),
        experiments.model_comparison(spark, sf0001),
        holdout.recommend_top_movies(spark, sf0001),
    ):
        plan = plan_of(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_split_windows_are_partitioned(spark, sf0001):
    plan = plan_of(experiments.stratified_split(spark, sf0001))
    specs = re.findall(r"windowspecdefinition\(([^,)]*)", plan)
    assert specs and all(s.startswith("stratum") for s in specs)


def test_popularity_rank_uses_sorted_partitions(spark, sf0001):
    # The sort is behind a written table, so it is planned here by itself: every
    # window left in the query ranks the one row per sorted partition.
    ranked = summary.items_by_popularity(spark, sf0001)
    assert "rangepartitioning" in plan_of(summary.group_count(spark, sf0001).orderBy(*popularity_order()))
    windows = re.findall(r"windowspecdefinition\(([^,)]*)", plan_of(ranked))
    assert windows and all(order.startswith("_part") for order in windows)


def test_hot_movie_join_is_split(spark):
    # One movie holds a third of the rows and the effect table is not
    # broadcast: adaptive execution must split the hot movie's partition of
    # the null-safe join instead of giving all its rows to one task.
    n = 60_000
    rows = spark.range(n).select(
        F.col("id").alias("rating_id"),
        (F.col("id") % 997).alias("user_id"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 5000 + 2).alias("movie_id"),
        ((F.col("id") % 10 + 1) / 2).alias("rating"),
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        model = fit_additive(rows, {"m": (ITEM,)})
        joined = left_join_null_safe(rows, model.effect_table("m", 1).drop("n"), ["movie_id"])
        counted = joined.agg(
            F.count(F.lit(1)).alias("n"), F.count("effect").alias("matched"), F.sum("rating_id").alias("ids")
        )
        assert tuple(counted.collect()[0]) == (n, n, n * (n - 1) // 2)
        plan = plan_of(counted)
        assert "SortMergeJoin(skew=true)" in plan and "AQEShuffleRead skewed" in plan, plan
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
