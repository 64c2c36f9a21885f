"""Aggregates over rating rows.

All are hash aggregates with map-side partial aggregation, so a hot movie or
user (one key may hold a large share of the rows) is combined inside each map
task before the shuffle and never lands whole in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.columns import epoch_to_timestamp, is_usable_rating


def usable(df: DataFrame, label: str = "rating") -> DataFrame:
    """Rows whose label is neither null nor NaN: the rows every fit and score uses."""
    return df.filter(is_usable_rating(label))


def distinct_with_null(c: str | Column) -> Column:
    """Exact number of distinct values, a null counting as one value of its own."""
    col = F.col(c) if isinstance(c, str) else c
    return (F.count_distinct(col) + F.max(F.when(col.isNull(), 1).otherwise(0))).cast("bigint")


def row_count(df: DataFrame) -> DataFrame:
    """One row: n, all rows."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def distinct_count(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row with an exact distinct count per column; ``columns`` maps output name to column."""
    return df.agg(*[distinct_with_null(c).alias(name) for name, c in columns.items()])


def global_mean(df: DataFrame, label: str = "rating") -> DataFrame:
    """One row: n usable rows and mu, their mean label."""
    u = usable(df, label)
    return u.agg(F.count(F.lit(1)).alias("n"), F.avg(label).alias("mu"))


def mean_scalar(df: DataFrame, label: str = "rating") -> Column:
    """The mean usable label as a scalar subquery, computed once per query."""
    return usable(df, label).select(F.avg(label)).scalar()


def time_bounds(df: DataFrame, ts: str = "ts") -> DataFrame:
    """One row: min_ts, max_ts and the same instants as UTC timestamps."""
    return df.agg(F.min(ts).alias("min_ts"), F.max(ts).alias("max_ts")).select(
        "min_ts",
        "max_ts",
        epoch_to_timestamp("min_ts").alias("first_at"),
        epoch_to_timestamp("max_ts").alias("last_at"),
    )


def time_span(df: DataFrame, ts: str = "ts") -> DataFrame:
    """One row: first_at, last_at, span_seconds and span_days, both end points included."""
    return time_bounds(df, ts).select(
        "first_at",
        "last_at",
        (F.col("max_ts") - F.col("min_ts")).alias("span_seconds"),
        ((F.col("max_ts") - F.col("min_ts")) / F.lit(86400.0)).alias("span_days"),
    )


def group_mean(df: DataFrame, keys: Sequence[str], label: str = "rating") -> DataFrame:
    """Per group with usable rows: n and avg_rating."""
    return (
        usable(df, label)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), F.avg(label).alias("avg_rating"))
    )


def group_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group: n, all its rows."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def distinct_pairs(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The distinct key combinations; a null is a value of its own."""
    return df.select(*keys).distinct()


def support_counts(df: DataFrame, key: str = "movie_id", label: str = "rating") -> DataFrame:
    """Per key with usable rows: n."""
    return usable(df, label).groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def exact_median(df: DataFrame, col: str = "n") -> Column:
    """Exact median of a column as a scalar subquery (mean of the middle two when even).

    ``percentile`` keeps a map of value -> frequency, so on support counts,
    which take few distinct values, its state stays small at any scale.
    """
    return df.select(F.percentile(F.col(col).cast("double"), 0.5)).scalar()


def median_support(df: DataFrame, key: str = "movie_id", label: str = "rating") -> DataFrame:
    """One row: n_movies with usable rows and median_n, the exact median of their counts."""
    counts = support_counts(df, key, label)
    return counts.agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.percentile(F.col("n").cast("double"), 0.5).alias("median_n"),
    )


def support_penalty(counts: DataFrame, factor: float = 0.9, col: str = "n") -> DataFrame:
    """Add median_n and penalty = factor where the count is strictly below the median, else 1."""
    med = exact_median(counts, col)
    return counts.withColumn("median_n", med).withColumn(
        "penalty", F.when(F.col(col) < F.col("median_n"), F.lit(float(factor))).otherwise(F.lit(1.0))
    )
