"""A ten-row training table whose effects and RMSEs were worked out in exact fractions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratecraft.plans.effects import (
    CANDIDATE_MODELS,
    GENRES,
    GENRES_USER,
    ITEM,
    ITEM_PENALIZED,
    MODEL_GENRE,
    MODEL_ITEM_USER,
    MODEL_PENALIZED_ITEM_USER,
    MODEL_USER_GENRE,
    USER,
    fit_additive,
)
from ratecraft.plans.evaluate import compare_models, effect_scoreboard, rmse

GENRES_OF = {10: "A|B", 20: "A|B", 30: "C", 40: "C", 99: "D"}
TRAIN = [(1, 10, 5.0), (1, 20, 4.0), (1, 30, 3.0), (2, 10, 4.0), (2, 20, 2.0),
         (2, 40, 1.0), (3, 10, 4.5), (3, 20, 3.0), (3, 30, 5.0), (4, 10, 3.5)]
TEST = [(1, 40, 2.0), (2, 30, 3.0), (4, 30, 4.0), (9, 10, 4.5), (3, 99, 3.5), (9, 99, 3.0)]
SCHEMA = "rating_id bigint, user_id bigint, movie_id bigint, rating double, ts bigint, genres string"


def frame(spark, rows, first_id):
    data = [(first_id + i, u, m, r, 1_000_000_000, GENRES_OF[m]) for i, (u, m, r) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)


@pytest.fixture(scope="module")
def halves(spark):
    return frame(spark, TRAIN, 1), frame(spark, TEST, 100)


def effects(model, name, pos, keys):
    rows = model.effect_table(name, pos).collect()
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r["effect"] for r in rows}


def close(got: dict, want: dict):
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-6), k


def test_single_effects(halves):
    train, _ = halves
    m = fit_additive(train, {"i": (ITEM,), "p": (ITEM_PENALIZED,), "u": (USER,)})
    close(effects(m, "i", 1, ["movie_id"]), {10: 0.75, 20: -0.5, 30: 0.5, 40: -2.5})
    close(effects(m, "p", 1, ["movie_id"]), {10: 0.75, 20: -0.5, 30: 0.45, 40: -2.25})
    close(effects(m, "u", 1, ["user_id"]), {1: 0.5, 2: -7 / 6, 3: 2 / 3, 4: 0.0})


def test_stacked_user_effects(halves):
    train, _ = halves
    m = fit_additive(train, {"m1": MODEL_ITEM_USER, "m2": MODEL_PENALIZED_ITEM_USER})
    close(effects(m, "m1", 2, ["user_id"]), {1: 0.25, 2: -5 / 12, 3: 5 / 12, 4: -0.75})
    close(effects(m, "m2", 2, ["user_id"]), {1: 0.266667, 2: -0.5, 3: 0.433333, 4: -0.75})


def test_third_stages(halves):
    train, _ = halves
    m = fit_additive(train, {"m3": MODEL_USER_GENRE, "m4": MODEL_GENRE})
    close(
        effects(m, "m3", 3, ["genres", "user_id"]),
        {("A|B", 1): 0.060833, ("A|B", 2): -0.0125, ("A|B", 3): -0.030833, ("A|B", 4): 0.0,
         ("C", 1): -0.121667, ("C", 2): 0.025, ("C", 3): 0.061667},
    )
    close(effects(m, "m4", 3, ["genres"]), {"A|B": 0.05, "C": -0.116667})


def test_model_3_predictions_in_test_order(halves):
    train, test = halves
    m = fit_additive(train, {"m3": MODEL_USER_GENRE})
    got = [r["p"] for r in m.predict(test, {"m3": "p"}).orderBy("rating_id").collect()]
    assert got == pytest.approx([1.395, 3.475, 3.2, 4.25, 3.933333, 3.5], abs=1e-6)


def test_rmse_of_mean_and_single_effects(halves):
    train, test = halves
    specs = {"mean": (), "item": (ITEM,), "item_p": (ITEM_PENALIZED,), "user": (USER,),
             "genres": (GENRES,), "gu": (GENRES_USER,)}
    m = fit_additive(train, specs)
    want = {"mean": 0.816497, "item": 0.620819, "item_p": 0.544671, "user": 1.031899,
            "genres": 0.691297, "gu": 1.040833}
    pred = m.predict(test, {k: f"p_{k}" for k in specs})
    for name, value in want.items():
        assert rmse(pred, f"p_{name}").first()["rmse"] == pytest.approx(value, abs=1e-6), name


def test_model_comparison_finds_model_2(halves):
    train, test = halves
    rows = {r["model"]: r for r in compare_models(train, test, CANDIDATE_MODELS).collect()}
    assert [rows[k]["rmse"] for k in (1, 2, 3, 4)] == pytest.approx([0.570291, 0.512573, 0.537266, 0.546072], abs=1e-6)
    assert [k for k, r in rows.items() if r["is_best"]] == [2]


def test_scoreboard_with_constant_time(halves):
    train, test = halves
    board = {r["label"]: r for r in effect_scoreboard(train, test).collect()}
    assert board["mean"]["rmse"] == pytest.approx(0.816497, abs=1e-6)
    # A constant timestamp gives slope 0, so the time line predicts the mean.
    assert board["time"]["rmse"] == pytest.approx(board["mean"]["rmse"], abs=1e-12)
    assert board["mean"]["mu"] == pytest.approx(3.5)
    assert [board[k]["position"] for k in ("mean", "item", "time_user")] == [1, 2, 8]


def test_long_form_of_model_3(halves):
    train, _ = halves
    long = fit_additive(train, {"m3": MODEL_USER_GENRE}).long_form("m3")
    assert long.columns == ["stage", "movie_id", "user_id", "genres", "n", "effect"]
    counts = {r["stage"]: r["c"] for r in long.groupBy("stage").agg(F.count("*").alias("c")).collect()}
    assert counts == {0: 1, 1: 4, 2: 4, 3: 7}
    zero = long.filter("stage = 0").first()
    assert zero["n"] == 10 and zero["effect"] == pytest.approx(3.5)
