"""Tables that jobs store for later jobs.

Stored tables live under one root folder.  By default it is a ``ratecraft``
folder inside the session's warehouse directory (``spark.sql.warehouse.dir``),
the shared location a cluster names for managed data; the setting
``ratecraft.store.dir`` overrides it.  Writes overwrite, so rerunning a job
leaves one copy, and every job returns what it stored, read back.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

STORE_SETTING = "ratecraft.store.dir"


def store_root(spark: SparkSession) -> str:
    """Root folder of stored tables for this session."""
    root = spark.conf.get(STORE_SETTING, None)
    if root:
        return root
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/ratecraft"


def input_tag(*paths: str) -> str:
    """A short stable tag for a set of input paths, so that stored results and
    stream progress of different inputs never mix.  Only local paths depend on
    the working directory; those with a scheme, such as ``s3a://``, are whole."""
    whole = [p if urlparse(p).scheme else os.path.abspath(p) for p in paths]
    digest = hashlib.sha1("\n".join(whole).encode()).hexdigest()
    return digest[:12]


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing any earlier copy."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table back."""
    return spark.read.parquet(path)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` or, when
    the session names none, from a folder under the store root."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or store_root(spark).rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the checkpoint folder and return it read back.

    Used between the steps of multi-step fits, so that later steps neither
    recompute nor re-plan earlier ones, and a lost executor costs a re-read of
    the written table instead of a replay of every earlier shuffle.  Parquet
    keeps the copy columnar, so later steps read only the columns they use.
    """
    spark = df.sparkSession
    path = checkpoint_dir(spark).rstrip("/") + f"/ratecraft-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
