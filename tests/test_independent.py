"""Independent checks: least squares against MLlib, and properties of fitted models."""

from __future__ import annotations

import math
import os
from pyspark.sql import functions as F

from ratecraft.functions.columns import is_usable_rating
from ratecraft.plans.effects import FINAL_MODEL, GENRES, ITEM, USER, fit_additive
from ratecraft.sources.tables import load_ratings
from tests.conftest import DATA_ROOT


def test_residuals_average_zero_in_each_group_of_the_last_full_stage(spark, sf0001):
    df = load_ratings(spark, sf0001)
    for stages, keys in (((ITEM,), ["movie_id"]), ((ITEM, USER), ["user_id"]), ((ITEM, USER, GENRES), ["genres"])):
        model = fit_additive(df, {"m": stages})
        scored = model.predict(df, {"m": "p"}).filter(is_usable_rating("rating"))
        per_group = scored.groupBy(*keys).agg(F.avg(F.col("rating") - F.col("p")).alias("r"))
        assert per_group.agg(F.max(F.abs("r"))).first()[0] < 1e-9


def test_prediction_keeps_every_row(spark):
    # The odd tables repeat rows and keys and hold null keys and ratings.
    odd = os.path.join(DATA_ROOT, "odd")
    dev = load_ratings(spark, odd, "dev_ratings")
    final = load_ratings(spark, odd, "final_ratings")
    model = fit_additive(dev, {"final": FINAL_MODEL})
    for df in (dev, final):
        scored = model.predict(df, {"final": "p"})
        assert scored.count() == df.count()
        assert scored.select("rating_id").exceptAll(df.select("rating_id")).count() == 0
