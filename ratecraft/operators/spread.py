"""Spreading a table stored in fewer splits than the session has cores."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """``df`` redistributed round-robin when it has fewer partitions than cores.

    A Parquet file with a single row group is read by one task however many
    cores there are, and every step before the first shuffle inherits that.
    CPU-heavy row work (such as hashing every row) is worth a redistribution
    first; the branches of one query that read the same rows share the single
    exchange.  A large table has far more splits than cores and is returned
    unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
