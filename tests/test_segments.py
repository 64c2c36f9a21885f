"""Segments of users by the genres they watch, on small tables."""

from __future__ import annotations

import os

import numpy as np
import pytest
from ratecraft.plans.segments import genre_profiles, segment_users

RATINGS = "user_id long, rating double, genres string"
PROFILES = "user_id long, n long, profile array<double>"


def spread(rows) -> float:
    total = 0.0
    for segment in {row["segment"] for row in rows}:
        points = np.array([row["profile"] for row in rows if row["segment"] == segment])
        weights = np.array([row["n"] for row in rows if row["segment"] == segment], dtype=float)
        total += float(weights @ ((points - np.average(points, axis=0, weights=weights)) ** 2).sum(1))
    return total


def test_profiles_count_whole_parts_of_usable_rows(spark):
    rows = [(1, 4.0, "A|B|A"), (1, 3.0, "B"), (1, None, "A"), (1, float("nan"), "A"), (2, 1.0, "a|AB| A|"), (None, 2.0, "A")]
    found = {row["user_id"]: (row["n"], row["profile"]) for row in genre_profiles(spark.createDataFrame(rows, RATINGS), ["A", "B"]).collect()}
    assert found == {1: (2, [0.5, 1.0]), 2: (1, [0.0, 0.0])}


def test_spread_is_the_least_over_all_groupings(spark):
    # Nine users on a line, where the best groups are neighbours: try every cut into three.
    places, ratings = [0.0, 0.05, 0.1, 0.4, 0.45, 0.55, 0.8, 0.9, 1.0], [1, 50, 2, 3, 9, 4, 30, 1, 2]
    users = [(i, n, [x]) for i, (x, n) in enumerate(zip(places, ratings))]
    cuts = [
        spread([{"segment": (i >= a) + (i >= b), "n": n, "profile": p} for i, n, p in users]) for a in range(1, 9) for b in range(a + 1, 9)
    ]
    found = segment_users(spark.createDataFrame(users, PROFILES), 3).collect()
    assert len({row["segment"] for row in found}) == 3 and spread(found) == pytest.approx(min(cuts))


@pytest.mark.parametrize("sample", [4000, 1, 3])
def test_every_segment_has_users_however_small_the_sample(spark, sample):
    users = [(i, 1 + 1000 * (i < 3), [float(i % 5), 0.5]) for i in range(40)]
    table = spark.createDataFrame(users, PROFILES)
    for most, expected in ((4, 4), (5, 5), (8, 5)):
        found = segment_users(table, most, sample).collect()
        sizes = [sum(row["n"] for row in found if row["segment"] == s) for s in range(1, expected + 1)]
        assert {row["segment"] for row in found} == set(range(1, expected + 1)) and sizes == sorted(sizes, reverse=True)
        assert expected < 5 or spread(found) == pytest.approx(0)


def test_empty_and_single_tables(spark):
    table = spark.createDataFrame([(7, 3, [0.5, 0.5])], PROFILES)
    assert segment_users(table.limit(0)).collect() == []
    assert [row["segment"] for row in segment_users(table).collect()] == [1]
    bare = segment_users(genre_profiles(spark.createDataFrame([(1, 4.0, "A"), (2, 3.0, "B")], RATINGS), []))
    assert [row["segment"] for row in bare.collect()] == [1, 1]
