"""Properties of the holdout and stratified splits on the development ratings."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ratecraft.operators import split as split_module
from ratecraft.operators.split import equalize_split, experiment_halves, holdout_split, nth_smallest, stratified_split
from ratecraft.sources.tables import load_ratings


def test_holdout_share_and_repeatability(spark, sf001):
    df = load_ratings(spark, sf001)
    a = holdout_split(df).select("rating_id", "is_validation")
    b = holdout_split(df.repartition(13).orderBy(F.rand(7))).select("rating_id", "is_validation")
    share = a.agg(F.avg(F.col("is_validation").cast("double"))).first()[0]
    assert abs(share - 0.1) <= 0.01
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_strata_sizes_are_exact(spark, sf001):
    drawn = stratified_split(load_ratings(spark, sf001), 0.5, 42)
    for r in drawn.groupBy("stratum").agg(F.count("*").alias("n"), F.count_if("is_test").alias("t")).collect():
        assert r["t"] == math.ceil(0.5 * r["n"])


def test_draw_does_not_depend_on_partitioning(spark, sf001):
    df = load_ratings(spark, sf001)
    a = stratified_split(df, 0.5, 42).select("rating_id", "stratum", "is_test")
    b = stratified_split(df.repartition(23), 0.5, 42).select("rating_id", "stratum", "is_test")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_halves_are_disjoint_and_sized(spark, sf001):
    df = load_ratings(spark, sf001)
    usable = df.filter("rating IS NOT NULL AND NOT isnan(rating)").count()
    drawn = stratified_split(df, 0.5, 42)
    n_test = drawn.filter("is_test").count()
    assert drawn.count() == usable
    train, test = experiment_halves(df, 0.5, 42)
    n_train = train.count()
    assert n_train + n_test == usable
    assert test.count() == min(n_test, n_train)
    assert train.join(test, "rating_id").count() == 0
    kept_max = test.agg(F.max("rating_id")).first()[0]
    dropped = drawn.filter("is_test").join(test, "rating_id", "left_anti")
    assert dropped.filter(F.col("rating_id") < kept_max).count() == 0


def test_other_fractions(spark, sf001):
    df = load_ratings(spark, sf001)
    for p in (0.1, 0.8):
        drawn = stratified_split(df, p, 7)
        for r in drawn.groupBy("stratum").agg(F.count("*").alias("n"), F.count_if("is_test").alias("t")).collect():
            assert r["t"] == math.ceil(round(p * r["n"], 9))
        kept = equalize_split(drawn)
        assert kept.count() == min(drawn.filter("is_test").count(), drawn.filter("not is_test").count())


def test_draw_does_not_depend_on_bucket_sizes(spark, sf001, monkeypatch):
    # The bucket size and the refinement of boundary buckets only change how
    # the draw is found, never which rows it takes.  A tiny edge limit forces
    # the refinement steps that only very large tables reach otherwise.
    df = load_ratings(spark, sf001)
    want = stratified_split(df, 0.5, 42).select("rating_id", "stratum", "is_test")
    want_rows = sorted(want.collect())
    for per_bucket, edge in ((1, 3), (10**9, 3), (50, 10**6)):
        monkeypatch.setattr(split_module, "ROWS_PER_BUCKET", per_bucket)
        monkeypatch.setattr(split_module, "EDGE_LIMIT", edge)
        got = stratified_split(df, 0.5, 42).select("rating_id", "stratum", "is_test")
        assert sorted(got.collect()) == want_rows


def test_nth_smallest_key_is_found_among_gaps_and_repeats(spark, monkeypatch):
    monkeypatch.setattr(split_module, "KEY_RANGES", 3)
    keys = sorted([-(2**40), -5, 0, 0, 7, 7, 7, 8, 1_000, 2**50, 2**50 + 1])
    df = spark.createDataFrame([(k,) for k in keys], "rating_id long")
    assert [nth_smallest(df, "rating_id", n) for n in range(1, len(keys) + 1)] == keys
