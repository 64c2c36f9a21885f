"""The approximate queries stay within their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ratecraft.jobs import summary
from ratecraft.sources.tables import load_ratings


def test_distinct_users_within_bounds(spark, sf001):
    got = {r["genres"]: r["approx_users"] for r in summary.approx_distinct_users_by_genres(spark, sf001).collect()}
    exact = {
        r["genres"]: r["n"]
        for r in load_ratings(spark, sf001).groupBy("genres").agg(F.count_distinct("user_id").alias("n")).collect()
    }
    assert set(got) == set(exact)
    assert all(got[g] == n for g, n in exact.items() if n < 100)
    within = sum(1 for g, n in exact.items() if abs(got[g] - n) <= 0.05 * n)
    assert within >= 0.95 * len(exact)


def test_quantiles_within_rank_bounds(spark, sf001):
    rows = load_ratings(spark, sf001).filter("rating IS NOT NULL AND NOT isnan(rating)")
    values = {r["movie_id"]: sorted(r["v"]) for r in rows.groupBy("movie_id").agg(F.collect_list("rating").alias("v")).collect()}
    for r in summary.approx_rating_quantiles(spark, sf001).collect():
        v = values[r["movie_id"]]
        n = len(v)
        assert r["n"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            lo, hi = max(1, target - slack), min(n, target + slack)
            assert v[lo - 1] <= got <= v[hi - 1]
