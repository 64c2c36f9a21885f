"""Movie ratings freed from who happened to rate them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.columns import is_usable_rating
from ratecraft.operators.joins import left_join_null_safe
from ratecraft.sources.store import materialize

PENALTY = 5.0
# Largest distance, in stars, that a fair rating may still have from its final value.
TOLERANCE = 1e-4


def fair_movie_ratings(ratings: DataFrame, penalty: float = PENALTY, tolerance: float = TOLERANCE) -> DataFrame:
    """Each movie's rating as if all users had rated it: ``movie_id, n, avg_rating, fair_rating``.

    Movie and user effects are fitted together by least squares with ``penalty``
    times their squares.  Each kind is solved exactly with the other held, in
    turn, until the change still to come, judged by how fast changes shrink, is
    below ``tolerance``.  ``fair_rating`` is the mean rating plus the movie's
    effect and the mean effect of all users.  Users without an id are one user.
    """
    rows = ratings.where(is_usable_rating("rating"))
    mean = rows.agg(F.avg("rating")).first()[0]
    pair = rows.groupBy("movie_id", "user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars"))
    pairs = materialize(pair.withColumn("total", F.col("stars") - F.col("n") * F.lit(mean)))

    def solve(key: str, other: str, effects: DataFrame | None, shift: float) -> DataFrame:
        known: Column = F.lit(0.0)
        joined = pairs
        if effects is not None:
            joined, known = left_join_null_safe(pairs, effects.select(other, "effect"), [other]), F.col("effect") + shift
        left = F.sum(F.col("total") - F.col("n") * known) / (F.sum("n") + penalty)
        return materialize(joined.groupBy(key).agg(F.sum("n").alias("n"), F.sum("stars").alias("stars"), left.alias("effect")))

    movies, users, shift, level, change = None, None, 0.0, 0.0, None
    while True:
        before, level_before = movies, level
        movies = solve("movie_id", "user_id", users, shift)
        users = solve("user_id", "movie_id", movies, 0.0)
        of_movies, of_users = (table.agg(F.count(F.lit(1)).alias("n"), F.sum("effect").alias("sum")).first() for table in (movies, users))
        if not of_movies["n"]:
            break
        # Moving a constant from one kind to the other changes no prediction, only the penalty; its best value is known.
        shift = (of_movies["sum"] - of_users["sum"]) / (of_movies["n"] + of_users["n"])
        level = of_users["sum"] / of_users["n"]
        if before is not None:
            moved = left_join_null_safe(movies.select("movie_id", "effect"), before.select("movie_id", F.col("effect").alias("old")), ["movie_id"])
            last, change = change, moved.agg(F.max(F.abs(F.col("effect") + level - F.col("old") - level_before))).first()[0]
            if change == 0 or (last and change < last and change * change / (last - change) < tolerance):
                break
    return movies.select("movie_id", "n", (F.col("stars") / F.col("n")).alias("avg_rating"), (F.lit(mean) + F.col("effect") + F.lit(level)).alias("fair_rating"))
