"""Many-to-one left joins of rating rows against keyed effect tables.

A null key is a group of its own when effects are fitted, so lookups match
null to null (``<=>``).  Spark still plans such joins as equi-joins on
(coalesced key, is-null flag), so they hash or sort-merge like any other, and
adaptive execution broadcasts the lookup side when its measured size is under
the broadcast threshold.  No side is forced to broadcast here because an
effect table such as (genres, user) can approach the size of the ratings.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_null_safe(left: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``left`` with the non-key columns of ``lookup`` attached by ``keys``.

    Every left row is kept exactly once provided ``lookup`` is unique on
    ``keys``; columns of unmatched rows are null.
    """
    keys = list(keys)
    temp = [f"__join_key_{i}" for i in range(len(keys))]
    right = lookup.select(
        *[F.col(k).alias(t) for k, t in zip(keys, temp)],
        *[c for c in lookup.columns if c not in keys],
    )
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(t)) for k, t in zip(keys, temp)])
    return left.join(right, cond, "left").drop(*temp)


def left_join_chain(left: DataFrame, lookups: Sequence[tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Attach several keyed lookups in turn, in one plan."""
    return reduce(lambda acc, lk: left_join_null_safe(acc, lk[0], lk[1]), lookups, left)


def fill_missing(df: DataFrame, columns: Sequence[str], value: float = 0.0) -> DataFrame:
    """Replace nulls in the named effect columns by ``value``; other columns are untouched."""
    return df.select(
        *[F.coalesce(F.col(c), F.lit(value)).alias(c) if c in columns else F.col(c) for c in df.columns]
    )
