"""Edge cases of audits, time and title functions, penalties, ranks, splits and predictions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ratecraft.functions.columns import is_half_star, rating_year, release_year
from ratecraft.operators import aggregates as agg
from ratecraft.operators import audit
from ratecraft.operators.ranking import dense_index, global_row_number, popularity_order, top_k
from ratecraft.operators.split import equalize_split, stratified_split
from ratecraft.plans.effects import GENRES, fit_additive
from ratecraft.plans.evaluate import error_by_group, rmse, support_band
from ratecraft.plans.explore import releases_per_year
from ratecraft.plans.recommend import recommendation_precision

RATINGS = "rating_id bigint, user_id bigint, movie_id bigint, rating double, ts bigint, title string, genres string"


def test_na_blank_and_null_cells(spark):
    df = spark.createDataFrame(
        [(1, "NA"), (2, "na"), (3, ""), (4, " "), (5, "  "), (6, None)], "id bigint, s string"
    )
    row = audit.audit_table(df).first()
    assert (row["n_na_text"], row["n_blank"], row["n_null"], row["n_nan"]) == (1, 2, 1, 0)
    assert audit.count_na_cells(df).first().asDict() == {"n_na_text": 1, "n_null": 1}


def test_nan_is_not_null(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, None), (3, 4.0)], "id bigint, rating double")
    row = audit.audit_table(df).first()
    assert (row["n_null"], row["n_nan"]) == (1, 1)
    mean = agg.global_mean(df).first()
    assert (mean["n"], mean["mu"]) == (1, 4.0)


def test_release_year_takes_first_four_digit_year(spark):
    titles = ["Orbit 2001 (1968)", "Twice (1984) (1956)", "No year", "Span (1990-1992)", None, "Odd (19xx)", "Short (199)"]
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    got = [r[0] for r in df.select(release_year("title")).collect()]
    assert got == [1968, 1984, None, None, None, None, None]


def test_rating_year_is_utc(spark):
    df = spark.createDataFrame([(946684799,), (946684800,)], "ts bigint")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert [r[0] for r in df.select(rating_year("ts")).collect()] == [1999, 2000]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_penalty_below_median_only(spark):
    counts = spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "movie_id bigint, n bigint")
    got = {r["movie_id"]: r["penalty"] for r in agg.support_penalty(counts, 0.9).collect()}
    assert got == {1: 0.9, 2: 1.0, 3: 1.0}


def test_even_median_is_interpolated(spark):
    counts = spark.createDataFrame([(i, i) for i in (1, 2, 3, 4)], "movie_id bigint, n bigint")
    assert agg.support_penalty(counts).first()["median_n"] == 2.5


def test_null_rating_left_out_of_rmse(spark):
    df = spark.createDataFrame([(3.0, 4.0), (None, 4.0), (float("nan"), 4.0)], "rating double, prediction double")
    row = rmse(df).first()
    assert row["n"] == 1 and row["rmse"] == pytest.approx(1.0)


def test_null_genres_is_one_group_and_applies(spark):
    train = spark.createDataFrame(
        [(1, 1, 1, 4.0, 0, "t", None), (2, 2, 1, 2.0, 0, "t", None), (3, 3, 2, 3.0, 0, "t", "X")], RATINGS
    )
    test = spark.createDataFrame([(9, 1, 1, 3.0, 0, "t", None)], RATINGS)
    m = fit_additive(train, {"g": (GENRES,)})
    table = {r["genres"]: r["effect"] for r in m.effect_table("g", 1).collect()}
    assert table == {None: pytest.approx(0.0), "X": pytest.approx(0.0)}
    assert m.predict(test, {"g": "p"}).first()["p"] == pytest.approx(3.0)


def test_dense_index_by_id(spark):
    df = spark.createDataFrame([(500,), (7,), (20,), (7,)], "movie_id bigint")
    assert {r["movie_id"]: r["item_index"] for r in dense_index(df, "movie_id", "item_index").collect()} == {7: 1, 20: 2, 500: 3}


def test_global_row_number_does_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("movie_id"), (F.col("id") % 13).alias("n"))
    a = global_row_number(df.repartition(17), popularity_order(), "position")
    b = global_row_number(df.coalesce(1), popularity_order(), "position")
    got_a = sorted((r["movie_id"], r["position"]) for r in a.collect())
    got_b = sorted((r["movie_id"], r["position"]) for r in b.collect())
    assert got_a == got_b
    assert sorted(p for _, p in got_a) == list(range(1, 5001))


def test_most_rated_tie_goes_to_lower_id(spark):
    counts = spark.createDataFrame([(5, 3), (2, 3), (9, 1)], "movie_id bigint, n bigint")
    assert [r["movie_id"] for r in top_k(counts, popularity_order(), 1).collect()] == [2]


def test_constant_rating_gives_one_stratum(spark):
    df = spark.createDataFrame([(i, 1, 1, 3.0, 0, "t", "g") for i in range(1, 6)], RATINGS)
    drawn = stratified_split(df, 0.5, 42)
    assert {r["stratum"] for r in drawn.collect()} == {1}
    assert drawn.filter("is_test").count() == 3
    assert drawn.filter("not is_test").count() == 2
    kept = equalize_split(drawn).collect()
    assert len(kept) == 2
    test_ids = sorted(r["rating_id"] for r in drawn.filter("is_test").collect())
    assert sorted(r["rating_id"] for r in kept) == test_ids[:2]


def test_predictions_are_not_clipped(spark):
    train = spark.createDataFrame([(1, 1, 1, 5.0, 0, "t", "g"), (2, 2, 2, 5.0, 0, "t", "h")], RATINGS)
    m = fit_additive(train, {"g": (GENRES,)})
    assert m.predict(train, {"g": "p"}).agg(F.max("p")).first()[0] == pytest.approx(5.0)
    # mu 4 plus the effect of a group with mean 6 is 6, above the top of the scale.
    train = spark.createDataFrame([(1, 1, 1, 6.0, 0, "t", "g"), (2, 2, 2, 2.0, 0, "t", "h")], RATINGS)
    m = fit_additive(train, {"g": (GENRES,)})
    top = m.predict(train, {"g": "p"}).agg(F.max("p")).first()[0]
    assert top == pytest.approx(6.0) and not math.isnan(top)


def test_error_by_group_skips_unusable_labels(spark):
    df = spark.createDataFrame(
        [("a", 4.0, 3.0), ("a", 2.0, 3.0), ("a", None, 3.0), ("b", float("nan"), 1.0), ("b", 5.0, 4.5), (None, 1.0, 2.0)],
        "g string, rating double, prediction double",
    )
    got = {r["g"]: (r["n"], r["mean_residual"], r["rmse"]) for r in error_by_group(df, ["g"]).collect()}
    assert got == {"a": (2, 0.0, 1.0), "b": (1, 0.5, 0.5), None: (1, -1.0, 1.0)}


def test_support_band_counts_digits(spark):
    df = spark.createDataFrame([(None,), (1,), (9,), (10,), (99,), (100,), (123456,)], "n bigint")
    assert [r[0] for r in df.select(support_band("n")).collect()] == [0, 1, 1, 2, 2, 3, 6]


def test_recommendation_precision_counts_each_recommendation_once(spark):
    recs = spark.createDataFrame(
        [(1, 1, 10), (1, 2, 11), (2, 1, 10), (2, 2, 12), (3, 1, 10)], "user_id bigint, rank int, movie_id bigint"
    )
    heldout = spark.createDataFrame(
        [
            (1, 10, 4.0), (1, 10, 5.0),  # the same movie rated twice counts as one hit
            (1, 11, 3.5),
            (2, 12, float("nan")),  # unusable: user 2 is judged through the next row only
            (2, 99, 4.5),
            (None, 10, 5.0),
            (4, 10, 5.0),  # a user with no recommendations adds nothing
        ],
        "user_id bigint, movie_id bigint, rating double",
    )
    row = recommendation_precision(recs, heldout).first().asDict()
    assert row == {"n_users": 2, "n_recommended": 4, "n_hits": 1, "precision": 0.25, "n_users_with_hit": 1}


def test_half_star_only_between_whole_stars(spark):
    df = spark.createDataFrame([(0.5,), (1.0,), (1.5,), (4.5,), (5.0,), (None,), (float("nan"),)], "rating double")
    got = [r[0] for r in df.select(F.coalesce(is_half_star("rating"), F.lit(False))).collect()]
    assert got == [True, False, True, True, False, False, False]
