"""Scoring and comparing models on a test set.

Every table here scores all of its models in one aggregate over the test
rows: the predictions of all models are columns of the same rows, so the test
set is read and joined once, whatever the number of models.  The small
result row is then fanned out into one row per model.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.columns import is_usable_rating
from ratecraft.plans.effects import (
    CANDIDATE_MODELS,
    GENRES,
    GENRES_USER,
    GENRES_USER_DAMPED,
    ITEM,
    ITEM_PENALIZED,
    MODEL_PENALIZED_ITEM_USER,
    USER,
    Stage,
    fit_additive,
    rmse_columns,
)
from ratecraft.plans.regression import fit_least_squares, linear_prediction

# Scoreboard rows in order: label -> additive stages, or regression features.
SCOREBOARD_ADDITIVE = {
    "mean": (),
    "item": (ITEM,),
    "item_penalized": (ITEM_PENALIZED,),
    "user": (USER,),
    "genres": (GENRES,),
    "genres_user": (GENRES_USER,),
}
SCOREBOARD_LINEAR = {
    "time": ("ts",),
    "time_user": ("ts", "user_id"),
}
SCOREBOARD_ORDER = ["mean", "item", "item_penalized", "user", "genres", "genres_user", "time", "time_user"]

# Stages that the predictor subset search combines, always in this order.
SUBSET_STAGES = (ITEM_PENALIZED, USER, GENRES, GENRES_USER_DAMPED)

# Tuning grids.
GENRE_USER_DIVISORS = (1.0, 2.0, 5.0, 10.0, 20.0, 50.0, 100.0)
PENALTY_FACTORS = tuple(round(0.5 + 0.05 * i, 2) for i in range(11))
PENALTY_CUTOFFS = (0.25, 0.5, 0.75, 0.9)
CUTOFF_FACTORS = (0.5, 0.7, 0.9, 1.0)


def rmse(df: DataFrame, prediction: str = "prediction", label: str = "rating") -> DataFrame:
    """One row: n rows with a usable label and the RMSE of ``prediction`` over them."""
    return df.agg(
        F.count_if(is_usable_rating(label)).alias("n"),
        *rmse_columns(label, {"rmse": prediction}),
    )


def error_by_group(df: DataFrame, keys: Sequence[str | F.Column], prediction: str = "prediction",
                   label: str = "rating") -> DataFrame:
    """Per group of ``keys`` among the rows with a usable label: their number n,
    the mean residual (label less prediction) and the RMSE.

    Groups are few (years, support bands), and the aggregate combines partial
    sums on the map side, so a group holding most rows costs no more than any
    other.
    """
    residual = F.col(label) - F.col(prediction)
    return df.filter(is_usable_rating(label)).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(residual).alias("mean_residual"),
        F.sqrt(F.avg(residual * residual)).alias("rmse"),
    )


def support_band(n: str | F.Column) -> F.Column:
    """The number of decimal digits of a rating count (1 for 1-9, 2 for 10-99, ...),
    and 0 for a null count (a key never rated)."""
    c = F.col(n) if isinstance(n, str) else n
    return F.coalesce(F.length(c.cast("string")), F.lit(0)).cast("int")


def _fan_out(one_row: DataFrame, items: Sequence[tuple[object, str]], value_type: str) -> DataFrame:
    """Turn one row of per-model RMSE columns into rows (key, rmse)."""
    pairs = F.array(*[F.struct(F.lit(k).cast(value_type).alias("key"), F.col(c).alias("rmse")) for k, c in items])
    return one_row.select(F.inline(pairs))


def _best_flag(scores: DataFrame, key: str, tie_key: F.Column) -> DataFrame:
    """Add is_best for the lowest rmse, ties broken by the smallest ``tie_key``.

    The scores table holds one row per model (a fixed, small number), so the
    winner is found by a minimum over all of them in one aggregate, kept as a
    scalar subquery.
    """
    best = scores.select(F.min(F.struct(F.col("rmse"), tie_key.alias("t"), F.col(key).alias("k"))).getField("k")).scalar()
    return scores.withColumn("is_best", F.col(key) == best)


def effect_scoreboard(train: DataFrame, test: DataFrame, label: str = "rating") -> DataFrame:
    """Eight rows: position, label, the test RMSE of the mean, of each single effect
    and of both regressions, and mu, the training mean, on every row."""
    models = fit_additive(train, SCOREBOARD_ADDITIVE, label)
    pred = models.predict(test, {m: f"_p_{m}" for m in SCOREBOARD_ADDITIVE})
    for name, feats in SCOREBOARD_LINEAR.items():
        coefs = fit_least_squares(train, feats, label)
        pred = pred.withColumn(f"_p_{name}", linear_prediction(coefs, feats))
    one = pred.agg(*rmse_columns(label, {m: f"_p_{m}" for m in SCOREBOARD_ORDER}))
    items = [(i + 1, m) for i, m in enumerate(SCOREBOARD_ORDER)]
    arr = F.array(
        *[
            F.struct(F.lit(pos).cast("int").alias("position"), F.lit(m).alias("label"), F.col(m).alias("rmse"))
            for pos, m in items
        ]
    )
    return one.select(F.inline(arr)).withColumn("mu", models.mu)


def effect_relevance(scoreboard: DataFrame, threshold: float = 0.99) -> DataFrame:
    """label, rmse and is_relevant = rmse < threshold (advisory: no row is removed)."""
    return scoreboard.select("label", "rmse", (F.col("rmse") < F.lit(float(threshold))).alias("is_relevant"))


def compare_models(train: DataFrame, test: DataFrame, models: Mapping[int, Sequence[Stage]] = CANDIDATE_MODELS,
                   label: str = "rating") -> DataFrame:
    """One row per model number: rmse on the test set and is_best (ties to the lower number)."""
    fitted = fit_additive(train, {str(k): v for k, v in models.items()}, label)
    pred = fitted.predict(test, {str(k): f"_p_{k}" for k in models})
    one = pred.agg(*rmse_columns(label, {f"m{k}": f"_p_{k}" for k in models}))
    scores = _fan_out(one, [(k, f"m{k}") for k in models], "int").withColumnRenamed("key", "model")
    return _best_flag(scores, "model", F.col("model"))


def line_errors(scored: DataFrame, lines: Mapping[float, tuple[str, str]], weights: Mapping[float, float],
                label: str = "rating") -> DataFrame:
    """RMSE of predictions that are linear in a weight: ``line, setting, rmse``.

    ``lines`` names each line's prediction columns at the weights 0 and 1, and
    ``weights`` maps each reported setting to its weight.  The squared error is then quadratic in the weight, so three sums per line give
    the error at every weight, however fine the grid.
    """
    ok = is_usable_rating(label)
    sums = []
    for at_0, at_1 in lines.values():
        error, slope = F.col(at_1) - F.col(label), F.col(at_1) - F.col(at_0)
        sums.append(F.struct(*[F.avg(F.when(ok, term)).alias(name) for name, term in
                               (("ee", error * error), ("es", error * slope), ("ss", slope * slope))]))
    one = scored.agg(*[total.alias(f"_line_{i}") for i, total in enumerate(sums)])

    def at(i: int, weight: float) -> Column:
        s, step = F.col(f"_line_{i}"), F.lit(float(weight) - 1.0)
        return F.sqrt(F.greatest(s["ee"] + 2 * step * s["es"] + step * step * s["ss"], F.lit(0.0)))

    return one.select(F.inline(F.array(*[
        F.struct(F.lit(float(line)).alias("line"), F.lit(float(setting)).alias("setting"), at(i, weight).alias("rmse"))
        for i, line in enumerate(lines) for setting, weight in weights.items()
    ])))


def tune_genre_user_weight(train: DataFrame, test: DataFrame, divisors: Sequence[float] = GENRE_USER_DIVISORS,
                           label: str = "rating") -> DataFrame:
    """Model 3 with the (genres, user) stage divided by each w: rmse and is_best (ties to smaller w)."""
    fitted = fit_additive(train, {"without": MODEL_PENALIZED_ITEM_USER, "whole": (*MODEL_PENALIZED_ITEM_USER, GENRES_USER)}, label)
    pred = fitted.predict(test, {"without": "_without", "whole": "_whole"})
    errors = line_errors(pred, {1.0: ("_without", "_whole")}, {w: 1.0 / w for w in divisors}, label)
    return _best_flag(errors.select(F.col("setting").alias("divisor"), "rmse"), "divisor", F.col("divisor"))


def _penalty_errors(train: DataFrame, test: DataFrame, cutoffs: Sequence[float], factors: Sequence[float], label: str) -> DataFrame:
    """``cutoff, factor, rmse`` of model 2 for each pair.

    Both of its stages are linear in the factor, so each cutoff needs only the
    fit that drops the effects of rarely rated movies, beside the one that keeps all.
    """
    specs = {"kept": (ITEM, USER)} | {
        f"dropped_{i}": (Stage("item", ITEM.keys, penalty=0.0, cutoff=float(q)), USER) for i, q in enumerate(cutoffs)
    }
    pred = fit_additive(train, specs, label).predict(test, {name: f"_{name}" for name in specs})
    errors = line_errors(pred, {q: (f"_dropped_{i}", "_kept") for i, q in enumerate(cutoffs)}, {f: f for f in factors}, label)
    return errors.select(F.col("line").alias("cutoff"), F.col("setting").alias("factor"), "rmse")


def tune_penalty(train: DataFrame, test: DataFrame, factors: Sequence[float] = PENALTY_FACTORS,
                 label: str = "rating") -> DataFrame:
    """Model 2 with the movie penalty set to each f: rmse and is_best (ties to larger f)."""
    scores = _penalty_errors(train, test, [0.5], factors, label).select("factor", "rmse")
    return _best_flag(scores, "factor", -F.col("factor"))


def tune_penalty_cutoff(train: DataFrame, test: DataFrame, cutoffs: Sequence[float] = PENALTY_CUTOFFS,
                        factors: Sequence[float] = CUTOFF_FACTORS, label: str = "rating") -> DataFrame:
    """Model 2 for each pair of cutoff and factor: ``cutoff, factor, rmse, is_best``.

    Movies with fewer ratings than the ``cutoff`` quantile over all movies have
    their effect multiplied by ``factor``.  Errors equal to 9 decimals tie, to
    the larger factor, then the smaller cutoff.
    """
    scores = _penalty_errors(train, test, cutoffs, factors, label)
    order = F.struct(F.round("rmse", 9), -F.col("factor"), F.col("cutoff"))
    return scores.withColumn("is_best", order == scores.select(F.min(order)).scalar())


def predictor_subsets(stages: Sequence[Stage] = SUBSET_STAGES) -> dict[str, tuple[Stage, ...]]:
    """Every non-empty subset of ``stages``, in their order, named by labels joined with "+"."""
    out = {}
    for k in range(1, len(stages) + 1):
        for combo in combinations(stages, k):
            out["+".join(s.label for s in combo)] = tuple(combo)
    return out


def predictor_subset_search(train: DataFrame, test: DataFrame, stages: Sequence[Stage] = SUBSET_STAGES,
                            label: str = "rating") -> DataFrame:
    """One row per non-empty stage subset: stages, rmse and rank (by rmse, ties by name)."""
    specs = predictor_subsets(stages)
    cols = {name: f"_p_{i}" for i, name in enumerate(specs)}
    fitted = fit_additive(train, specs, label)
    pred = fitted.predict(test, cols)
    one = pred.agg(*rmse_columns(label, {f"s{i}": c for i, c in enumerate(cols.values())}))
    arr = F.array(*[F.struct(F.col(f"s{i}").alias("rmse"), F.lit(name).alias("stages")) for i, name in enumerate(specs)])
    return one.select(F.posexplode(F.array_sort(arr)).alias("pos", "s")).select(
        F.col("s.stages").alias("stages"),
        F.col("s.rmse").alias("rmse"),
        (F.col("pos") + 1).cast("int").alias("rank"),
    )
