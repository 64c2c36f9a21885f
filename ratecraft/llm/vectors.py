"""Helpers for tables of embedding vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for vectors with components, all of them present and finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def as_matrix(vectors) -> np.ndarray:
    """Rows of equally long vectors as one matrix of doubles."""
    return np.stack([np.asarray(vector, dtype=np.float64) for vector in vectors])


def block_of(count: int, size: int, *keys: str) -> Column:
    """Spread ``count`` rows over blocks of about ``size`` rows by a hash of their keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(max(1, -(-count // size)))).cast("int")
