"""Fair ratings against a dense solution, starter movies against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from ratecraft.functions.columns import is_usable_rating
from ratecraft.plans.fair import fair_movie_ratings
from ratecraft.sources.tables import load_ratings


def test_fair_ratings_equal_the_dense_solution(spark, sf0001):
    ratings = load_ratings(spark, sf0001)
    rows = [(r["movie_id"], r["user_id"], r["rating"]) for r in ratings.where(is_usable_rating("rating")).collect()]
    movies, users = ({key: at for at, key in enumerate(dict.fromkeys(row[side] for row in rows))} for side in (0, 1))
    stars = np.array([row[2] for row in rows])
    squares, right = 5.0 * np.eye(len(movies) + len(users)), np.zeros(len(movies) + len(users))
    for (movie, user, _), left in zip(rows, stars - stars.mean()):
        pair = [movies[movie], len(movies) + users[user]]
        squares[np.ix_(pair, pair)] += 1
        right[pair] += left
    effects = np.linalg.solve(squares, right)
    want = {movie: stars.mean() + effects[at] + effects[len(movies) :].mean() for movie, at in movies.items()}
    found = {r["movie_id"]: r["fair_rating"] for r in fair_movie_ratings(ratings).collect()}
    assert found == pytest.approx(want, abs=1e-3)
