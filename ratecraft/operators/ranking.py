"""Exact global ranks without a single-partition window.

A window with an ORDER BY but no PARTITION BY moves every row into one task.
Instead the rows are sorted with ``orderBy`` (a range-partitioned sort whose
boundaries Spark samples over the whole sort key, so ties on a leading column
are split by the later ones), each row takes its position inside its sorted
partition, and a table of partition sizes, one row per partition, turns those
positions into global ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.sources.store import materialize

# monotonically_increasing_id() keeps the partition index in its upper 31 bits
# and the record number inside the partition in its lower 33 bits.
_RECORD_BITS = 33


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` plus ``name``, its 1-based rank under ``order``.

    ``order`` must be a total order (end it with a unique column) so that the
    ranks do not depend on partitioning or on recomputation.
    """
    # Written once: sorting again for the sizes could draw other partition boundaries.
    tagged = materialize(
        df.orderBy(*order).select(
            "*",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_mid"),
        )
    )
    tagged = tagged.withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), _RECORD_BITS)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition of the sort: a bounded table, so ordering it in one
    # task and broadcasting it is safe at any data size.
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
        .drop("_part", "_mid", "_local", "_offset")
    )


def dense_index(df: DataFrame, key: str, name: str) -> DataFrame:
    """One row per distinct ``key``: the key and its rank in ascending order, from 1 without gaps."""
    return global_row_number(df.select(key).distinct(), [F.col(key).asc_nulls_last()], name).select(key, name)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order``; planned as a per-partition top-k and a merge."""
    return df.orderBy(*order).limit(k)


def popularity_order(n: str = "n", key: str = "movie_id") -> list[Column]:
    """Most rows first, ties to the smaller key."""
    return [F.col(n).desc(), F.col(key).asc_nulls_last()]
