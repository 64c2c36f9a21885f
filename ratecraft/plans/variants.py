"""Variants of the final model whose stages do not fit one group per row, scored against it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.columns import is_usable_rating, rating_year
from ratecraft.operators.joins import left_join_null_safe
from ratecraft.operators.ranking import dense_index
from ratecraft.plans.effects import FINAL_MODEL, GENRES_USER_DAMPED, ITEM_PENALIZED, USER, Stage, fit_additive, rmse_columns
from ratecraft.sources.store import materialize

LONG_SPAN_SECONDS = 31_536_000
# Chosen by the error on halves of the development ratings.
FACTORS = 8
FACTOR_PENALTY = 0.15
FACTOR_ROUNDS = 8


def genre_parts(names: DataFrame) -> Column:
    """The distinct parts of ``genres`` that are genre names; ``names`` is the fixed vocabulary, about twenty rows."""
    known = names.select(F.collect_set("genre")).scalar()
    return F.array_intersect(F.split("genres", r"\|", -1), known)


def mean_over_parts(rows: DataFrame, effects: DataFrame, keys: Sequence[str], parts: Column, name: str) -> DataFrame:
    """``rows`` plus ``name``: the plain mean of the effects of a row's genre parts, unseen ones counting 0; 0 without parts.

    The value depends on the genres and the other keys only, so it is looked up
    once for each different combination.
    """
    wanted = ["genres", *(key for key in keys if key != "part")]
    each = rows.select(*wanted).distinct().select(*wanted, F.explode(parts).alias("part"))
    found = left_join_null_safe(each, effects, keys)
    means = found.groupBy(*wanted).agg(F.avg(F.coalesce("effect", F.lit(0.0))).alias(name))
    return left_join_null_safe(rows, means, wanted).withColumn(name, F.coalesce(name, F.lit(0.0)))


def single_genre_model(train: DataFrame, test: DataFrame, names: DataFrame) -> DataFrame:
    """Error of two models with effects of single genres: ``model, n, rmse``.

    After the movie and user effects, ``genre`` adds the mean remainder of each
    genre and ``genre_user`` that of each genre and user, divided by 10.  A
    rating with several genres counts for each and takes the mean of their effects.
    """
    base = fit_additive(train, {"base": (ITEM_PENALIZED, USER)})
    parts = genre_parts(names)
    left = base.predict(train.where(is_usable_rating("rating")), {"base": "_base"}).select("user_id", F.explode(parts).alias("part"), (F.col("rating") - F.col("_base")).alias("left"))
    # Summed per genre and user once; the genre effects follow from these sums.
    sums = materialize(left.groupBy("part", "user_id").agg(F.sum("left").alias("total"), F.count(F.lit(1)).alias("n")))
    genre = sums.groupBy("part").agg((F.sum("total") / F.sum("n")).alias("effect"))
    genre_user = sums.select("part", "user_id", (F.col("total") / F.col("n") / 10).alias("effect"))

    scored = base.predict(test.where(is_usable_rating("rating")), {"base": "_base"})
    scored = mean_over_parts(scored, genre, ["part"], parts, "genre")
    scored = mean_over_parts(scored, genre_user, ["part", "user_id"], parts, "genre_user")
    models = F.explode(F.array(*[F.struct(F.lit(name).alias("model"), (F.col("_base") + F.col(name)).alias("prediction")) for name in ("genre", "genre_user")]))
    return scored.select("rating", models.alias("m")).select("rating", "m.*").groupBy("model").agg(F.count(F.lit(1)).alias("n"), *rmse_columns("rating", {"rmse": "prediction"}))


def user_span_model(train: DataFrame, test: DataFrame, long_span: int = LONG_SPAN_SECONDS) -> DataFrame:
    """Whether a user effect per rating year helps for users active longer than ``long_span`` seconds: ``long_span, n, rmse_base, rmse_by_year``.

    Their user stage is fitted per calendar year; all others keep one effect.
    """
    spans = train.where(is_usable_rating("rating")).groupBy("user_id").agg((F.max("ts") - F.min("ts") > long_span).alias("long_span"))
    spans = materialize(spans)

    def with_period(rows: DataFrame) -> DataFrame:
        known = left_join_null_safe(rows, spans, ["user_id"]).withColumn("long_span", F.coalesce("long_span", F.lit(False)))
        return known.withColumn("period", F.when(F.col("long_span"), rating_year("ts")))

    by_year = (ITEM_PENALIZED, Stage("user_period", ("user_id", "period")), GENRES_USER_DAMPED)
    models = fit_additive(with_period(train), {"base": FINAL_MODEL, "by_year": by_year})
    scored = models.predict(with_period(test.where(is_usable_rating("rating"))), {"base": "_base", "by_year": "_by_year"})
    return scored.groupBy("long_span").agg(F.count(F.lit(1)).alias("n"), *rmse_columns("rating", {"rmse_base": "_base", "rmse_by_year": "_by_year"}))


def latent_factor_model(train: DataFrame, test: DataFrame) -> DataFrame:
    """Error of hidden taste factors on top of the final model: ``n, rmse_mean, rmse_additive, rmse``.

    Alternating least squares fits one vector per user and per movie to what the
    final model leaves of their ratings; repeated ratings of a movie count by
    their mean.  The prediction is the final model's plus the product of the two
    vectors, which counts 0 for users and movies without one.
    """
    model = fit_additive(train, {"final": FINAL_MODEL})
    usable = train.where(is_usable_rating("rating") & F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    left = model.predict(usable, {"final": "_final"}).groupBy("user_id", "movie_id").agg(F.avg(F.col("rating") - F.col("_final")).alias("left"))
    left = materialize(left)
    # The factors are stored by whole numbers of 32 bits, which ids may exceed.
    users, items = materialize(dense_index(left, "user_id", "user")), materialize(dense_index(left, "movie_id", "item"))
    numbered = left.join(users, "user_id").join(items, "movie_id").select(F.col("user").cast("int"), F.col("item").cast("int"), F.col("left").cast("float"))
    learner = ALS(rank=FACTORS, maxIter=FACTOR_ROUNDS, regParam=FACTOR_PENALTY, userCol="user", itemCol="item", ratingCol="left", seed=0, checkpointInterval=4)
    factors = learner.fit(numbered)

    scored = model.predict(test.where(is_usable_rating("rating")), {"final": "_final"})
    of_user = users.join(factors.userFactors, F.col("user") == F.col("id")).select("user_id", F.col("features").alias("_user"))
    of_item = items.join(factors.itemFactors, F.col("item") == F.col("id")).select("movie_id", F.col("features").alias("_item"))
    scored = left_join_null_safe(left_join_null_safe(scored, of_user, ["user_id"]), of_item, ["movie_id"])
    product = F.aggregate(F.zip_with("_user", "_item", lambda x, y: (x * y).cast("double")), F.lit(0.0), lambda total, x: total + x)
    scored = scored.withColumn("_mean", model.mu).withColumn("_factors", F.col("_final") + F.coalesce(product, F.lit(0.0)))
    return scored.agg(F.count(F.lit(1)).alias("n"), *rmse_columns("rating", {"rmse_mean": "_mean", "rmse_additive": "_final", "rmse": "_factors"}))
