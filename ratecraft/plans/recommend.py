"""Top-k recommendations from the final additive model.

Candidates are the most rated movies (a fixed number, so the candidate list
has a proven size bound and travels as one small array).  For each user the
job builds one row holding the user's effect, the candidates the user already
rated and the user's (genres, user) effects restricted to the candidates'
genres; all three are bounded by the candidate count.  Scoring, filtering and
the top-k are then higher-order array functions on that row, so no
user x movie pairs are shuffled and no per-user window is needed.

The effects come either from a fresh fit or from a model stored in long form,
so a stored model can serve recommendations without being refitted.  A
recommendation list can be judged against held-out ratings by its precision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.columns import is_usable_rating
from ratecraft.operators.joins import left_join_null_safe
from ratecraft.operators.ranking import popularity_order, top_k
from ratecraft.plans.effects import FINAL_MODEL, fit_additive


def recommend_top_movies(ratings: DataFrame, movies: DataFrame, n_candidates: int = 100, k: int = 10) -> DataFrame:
    """One row per (user_id, rank): the k best-predicted candidates the user has not rated.

    A prediction is mu + b_i + b_u + b_gu with the candidate's genres from the
    catalogue; an unseen effect counts 0; ties go to the smaller movie_id.
    """
    model = fit_additive(ratings, {"final": FINAL_MODEL})
    return recommend_from_effects(
        model.mu,
        model.effect_table("final", 1),
        model.effect_table("final", 2),
        model.effect_table("final", 3),
        ratings.filter(F.col("user_id").isNotNull()).select("user_id").distinct(),
        ratings,
        movies,
        n_candidates,
        k,
    )


def recommend_from_stored(long_form: DataFrame, people: DataFrame, ratings: DataFrame, movies: DataFrame,
                          n_candidates: int = 100, k: int = 10) -> DataFrame:
    """Recommendations for ``people`` (user_id) from a final model stored in long form.

    ``long_form`` has stage 0 holding mu and stages 1 to 3 the movie, user and
    (genres, user) effects, as the final model is stored; ``ratings`` gives the
    movies each user has already rated.  Nothing is refitted.
    """
    mu = long_form.filter(F.col("stage") == 0).select(F.first("effect")).scalar()

    def stage(position: int, keys: list[str]) -> DataFrame:
        return long_form.filter(F.col("stage") == position).select(*keys, "n", "effect")

    return recommend_from_effects(
        mu,
        stage(1, ["movie_id"]),
        stage(2, ["user_id"]),
        stage(3, ["genres", "user_id"]),
        people,
        ratings,
        movies,
        n_candidates,
        k,
    )


def recommend_from_effects(mu: Column, items: DataFrame, users: DataFrame, pairs: DataFrame, people: DataFrame,
                           ratings: DataFrame, movies: DataFrame, n_candidates: int = 100,
                           k: int = 10) -> DataFrame:
    """One row per (user_id, rank) for each user in ``people``, from effect tables.

    ``items`` (movie_id, n, effect), ``users`` (user_id, effect) and ``pairs``
    (genres, user_id, effect) are the three stages; the candidates are the
    ``n_candidates`` movies with the largest n, and a user's rated movies
    (in ``ratings``) are never recommended to them.
    """
    users = users.select("user_id", F.col("effect").alias("b_u"))
    pairs = pairs.select("genres", "user_id", F.col("effect").alias("b_gu"))

    # The candidates: at most n_candidates rows.
    cands = top_k(items, popularity_order(), n_candidates).select("movie_id", F.col("effect").alias("b_i"))
    cands = left_join_null_safe(cands, movies.select("movie_id", "genres"), ["movie_id"])
    cand_list = cands.select(F.collect_list(F.struct("movie_id", "b_i", "genres"))).scalar()

    rated = (
        ratings.filter(F.col("user_id").isNotNull())
        .join(F.broadcast(cands.select("movie_id")), "movie_id", "left_semi")
        .groupBy("user_id")
        .agg(F.collect_set("movie_id").alias("rated"))
    )
    cand_genres = cands.select("genres").filter(F.col("genres").isNotNull()).distinct()
    genre_effects = (
        pairs.filter(F.col("user_id").isNotNull())
        .join(F.broadcast(cand_genres), "genres", "left_semi")
        .groupBy("user_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("genres", "b_gu"))).alias("gu"))
    )
    per_user = (
        people.join(users, "user_id", "left")
        .join(rated, "user_id", "left")
        .join(genre_effects, "user_id", "left")
        .withColumn("_mu", mu)
        .withColumn("_cands", cand_list)
    )

    def score(c):
        b_gu = F.coalesce(F.when(F.col("gu").isNotNull() & c["genres"].isNotNull(), F.try_element_at(F.col("gu"), c["genres"])), F.lit(0.0))
        pred = F.col("_mu") + c["b_i"] + F.coalesce(F.col("b_u"), F.lit(0.0)) + b_gu
        return F.struct((-pred).alias("neg"), c["movie_id"].alias("movie_id"), pred.alias("prediction"))

    unrated = F.filter(F.col("_cands"), lambda c: ~F.coalesce(F.array_contains(F.col("rated"), c["movie_id"]), F.lit(False)))
    best = F.slice(F.array_sort(F.transform(unrated, score)), 1, k)
    return per_user.select("user_id", F.posexplode(best).alias("pos", "r")).select(
        "user_id",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("r.movie_id").alias("movie_id"),
        F.col("r.prediction").alias("prediction"),
    )


def recommendation_precision(recs: DataFrame, heldout: DataFrame, liked_from: float = 4.0,
                             label: str = "rating") -> DataFrame:
    """How many recommendations the held-out ratings confirm, as one row.

    Only users with a usable held-out rating are judged.  A recommended movie
    is a hit when the user gave it at least ``liked_from`` stars in some
    held-out rating.  Columns: n_users, n_recommended, n_hits, precision
    (n_hits / n_recommended) and n_users_with_hit.

    Every step is keyed by user or by (user, movie) after the recommendations
    and held-out rows are reduced to distinct keys, so a user with very many
    held-out ratings still contributes at most one row per recommended movie.
    """
    usable = heldout.filter(is_usable_rating(label) & F.col("user_id").isNotNull())
    users = usable.select("user_id").distinct()
    liked = (
        usable.filter(F.col(label) >= F.lit(float(liked_from)))
        .select("user_id", "movie_id")
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    judged = recs.join(users, "user_id", "left_semi").join(liked, ["user_id", "movie_id"], "left")
    per_user = judged.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.coalesce(F.col("_hit"), F.lit(False))).alias("_hits")
    )
    return per_user.agg(
        F.count(F.lit(1)).alias("n_users"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_recommended"),
        F.coalesce(F.sum("_hits"), F.lit(0)).cast("bigint").alias("n_hits"),
        F.count_if(F.col("_hits") > 0).alias("n_users_with_hit"),
    ).select(
        "n_users",
        "n_recommended",
        "n_hits",
        (F.col("n_hits") / F.col("n_recommended")).alias("precision"),
        "n_users_with_hit",
    )
