"""Studies beyond the final model, on small tables and on the given ones."""

from __future__ import annotations

import pytest
from ratecraft.plans import backtest, variants
from ratecraft.plans.evaluate import rmse
from ratecraft.sources.tables import load_ratings

RATINGS = "rating_id long, user_id long, movie_id long, rating double, ts long, genres string"


def test_a_single_year_has_nothing_to_learn_from(spark):
    rows = spark.createDataFrame([(1, 1, 1, 4.0, 0, "A"), (2, 1, 2, None, 10**9, "A")], RATINGS)
    assert backtest.yearly_backtest(rows).collect() == [] and backtest.yearly_backtest(rows.limit(0)).collect() == []


def test_order_of_genres_does_not_matter(spark):
    rows = [(i, i % 3, i % 4, 1.0 + i % 5, 0, ("A|B", "B", "A|B|x", "")[i % 4]) for i in range(40)]
    turned = [(*row[:5], "|".join(reversed(row[5].split("|")))) for row in rows]
    names = spark.createDataFrame([("A",), ("B",), ("C",)], "genre string")
    one, other = (variants.single_genre_model(t, t, names).orderBy("model").collect() for t in (spark.createDataFrame(r, RATINGS) for r in (rows, turned)))
    assert [r["model"] for r in one] == ["genre", "genre_user"]
    assert [r["rmse"] for r in one] == pytest.approx([r["rmse"] for r in other], abs=1e-12)


def test_ratings_are_dealt_out_once_and_narrow_for_all_test_years(spark, sf0001):
    plan = backtest.yearly_backtest(load_ratings(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    initial = plan.split("Initial Plan")[-1]
    # One exchange of the ratings by user, and one of the totals; neither carries a yearly effect.
    exchanges = [line for line in initial.splitlines() if " Exchange " in line]
    assert len(exchanges) == 2 and sum("hashpartitioning(user_id" in line for line in exchanges) == 1
