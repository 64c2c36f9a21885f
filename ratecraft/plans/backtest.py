"""The final model as it would have been used: each year predicted from all earlier ones.

One model per test year would read the ratings once per year.  Instead every
stage is fitted for all test years at once.  The first stage's effects, an array
of one per test year for each key, are joined to the ratings.  What the later
stages and the errors need of a rating are sums over its group, so the ratings
are dealt out by user while they are still narrow, and summed where they lie.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.functions.columns import is_usable_rating, rating_year
from ratecraft.operators.joins import left_join_null_safe
from ratecraft.plans.effects import FINAL_MODEL, Stage
from ratecraft.sources.store import materialize

# Effects of the first stage that are sent to every executor, 64 MB; more are joined by a shuffle.
SENT_EFFECTS = 8_000_000



def stage_effects(groups: DataFrame, stage: Stage, counts: Sequence[Column], sums: Sequence[Column]) -> list[Column]:
    """Per test year the stage's effect, given each group's rows and the sum of what earlier stages leave; null without rows.

    The mean is divided as the stage says, and shrunk where a group has fewer
    rows than the cutoff quantile of all groups with rows.
    """
    effects = [total / F.nullif(n, F.lit(0)) / stage.divisor for n, total in zip(counts, sums)]
    if stage.penalty is None:
        return effects
    cutoffs = groups.agg(*[F.percentile(F.when(n > 0, n.cast("double")), stage.cutoff) for n in counts]).first()
    return [F.when(n < cutoff, effect * stage.penalty).otherwise(effect) for n, cutoff, effect in zip(counts, cutoffs, effects)]


def running_total(columns: Sequence[Column]) -> list[Column]:
    """The sum of each column and all before it."""
    return list(accumulate(columns, lambda a, b: a + b))


def fit_first(rows: DataFrame, stage: Stage, means: Sequence[float]) -> DataFrame:
    """Per group of the stage's keys ``first``, an array of its effects, one for the ratings before each test year."""
    years = range(len(means))
    in_year = lambda value, year: F.coalesce(F.sum(F.when(F.col("year") == year, value)), F.lit(0))
    groups = rows.groupBy(*stage.keys).agg(*[in_year(F.lit(1), y).alias(f"n_{y}") for y in years], *[in_year(F.col("rating"), y).alias(f"sum_{y}") for y in years])
    groups = materialize(groups)
    counts, totals = (running_total([F.col(f"{name}_{y}") for y in years]) for name in ("n", "sum"))
    effects = stage_effects(groups, stage, counts, [total - n * mean for n, total, mean in zip(counts, totals, means)])
    return materialize(groups.select(*stage.keys, F.array(*effects).alias("first")))


def yearly_backtest(ratings: DataFrame, stages: Sequence[Stage] = FINAL_MODEL) -> DataFrame:
    """Per UTC year but the first with usable ratings: ``rating_year, n_train, n_test, rmse_mean, rmse``.

    The model is fitted on the usable ratings of all earlier years, its median
    counts included, and predicts those of the year; ``rmse_mean`` is the error
    of predicting the earlier years' mean.  Without two such years the result is
    empty.
    """
    keys = sorted({key for stage in stages for key in stage.keys})
    rows = ratings.where(is_usable_rating("rating")).select(*keys, "rating", rating_year("ts").alias("year"))
    per_year = rows.groupBy("year").agg(F.count(F.lit(1)), F.sum("rating"), F.sum(F.col("rating") ** 2)).orderBy("year").collect()
    if len(per_year) < 2:
        return ratings.sparkSession.createDataFrame([], "rating_year int, n_train long, n_test long, rmse_mean double, rmse double")
    totals = list(accumulate(((n, total) for _, n, total, _ in per_year), lambda a, b: (a[0] + b[0], a[1] + b[1])))[:-1]
    means = [total / n for n, total in totals]
    # Years are numbered from 0; fit number k knows the years up to k and is tested on year k + 1.
    number = F.array_position(F.array(*[F.lit(year) for year, *_ in per_year]), F.col("year")) - 1
    rows, fits = rows.withColumn("year", number.cast("int")), range(len(means))

    first, later = fit_first(rows, stages[0], means), stages[1:]
    if first.count() * len(means) <= SENT_EFFECTS:
        first = F.broadcast(first)
    if later:
        rows = rows.repartition(*later[0].keys)
    rows = left_join_null_safe(rows, first, stages[0].keys)
    effect = lambda fit: F.coalesce(F.get("first", fit), F.lit(0.0))
    # Computed ahead of the sums, so that each of them stays a short expression.
    left = [F.when(F.col("year") <= fit, F.col("rating") - effect(F.lit(fit))).otherwise(0.0).alias(f"left_{fit}") for fit in fits]
    rows = rows.select(*keys, "year", (F.col("rating") - effect(F.col("year") - 1)).alias("tested"), *left)
    sums = [F.count_if(F.col("year") == year).alias(f"n_{year}") for year in range(len(per_year))]
    sums += [F.sum(f"left_{fit}").alias(f"left_{fit}") for fit in fits]
    for fit in fits:
        tested = F.when(F.col("year") == fit + 1, F.col("tested")).otherwise(0.0)
        sums += [F.sum(tested).alias(f"tested_{fit}"), F.sum(tested * tested).alias(f"squares_{fit}")]
    group_keys = sorted({key for stage in later for key in stage.keys})
    groups = rows.groupBy(*group_keys).agg(*sums)
    if any(stage.penalty is not None for stage in later):
        groups = materialize(groups)

    known = running_total([F.col(f"n_{fit}") for fit in fits])
    groups = groups.withColumns({f"predicted_{fit}": F.lit(mean) for fit, mean in enumerate(means)})
    for stage in later:
        whole = set(stage.keys) == set(group_keys)
        over = lambda value: value if whole else F.sum(value).over(Window.partitionBy(*stage.keys))
        groups = groups.withColumns({f"of_{fit}": over(known[fit]) for fit in fits} | {f"rest_{fit}": over(F.col(f"left_{fit}") - known[fit] * F.col(f"predicted_{fit}")) for fit in fits})
        effects = stage_effects(groups.dropDuplicates(list(stage.keys)), stage, *([F.col(f"{name}_{fit}") for fit in fits] for name in ("of", "rest")))
        groups = groups.withColumns({f"predicted_{fit}": F.col(f"predicted_{fit}") + F.coalesce(effect, F.lit(0.0)) for fit, effect in enumerate(effects)})

    # The squared errors of a group follow from its sums, for all its ratings have the same later effects.
    results = []
    for fit, ((year, n, rated, squares), (n_train, _), mean) in enumerate(zip(per_year[1:], totals, means)):
        predicted = F.col(f"predicted_{fit}")
        errors = F.sum(F.col(f"squares_{fit}") - 2 * predicted * F.col(f"tested_{fit}") + F.col(f"n_{fit + 1}") * predicted**2)
        mean_error = max(squares - 2 * mean * rated + n * mean**2, 0.0) / n
        values = {"rating_year": F.lit(year), "n_train": F.lit(n_train).cast("long"), "n_test": F.lit(n).cast("long"), "rmse_mean": F.lit(mean_error**0.5), "rmse": F.sqrt(F.greatest(errors, F.lit(0.0)) / n)}
        results.append(F.struct(*[value.alias(name) for name, value in values.items()]))
    return groups.agg(F.array(*results).alias("years")).select(F.inline("years"))
