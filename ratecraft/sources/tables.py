"""Checked Parquet readers.

A table is read with its declared schema.  The file's own schema (from the
Parquet footers, no data scan) is compared with the declaration first, so a
missing or mistyped column fails with an error naming the column instead of
surfacing later as a cast error or silent nulls.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ratecraft.schema import (
    FEED_SCHEMA,
    GENRE_NAMES_SCHEMA,
    MOVIES_SCHEMA,
    RATINGS_SCHEMA,
)


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or holds it with another type."""


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside a data folder (one Parquet file or folder each)."""
    return os.path.join(data_dir, f"{name}.parquet")


def _same_type(found: T.DataType, declared: T.DataType) -> bool:
    if found == declared:
        return True
    # Parquet timestamps with or without a UTC adjustment both read as instants.
    return isinstance(declared, T.TimestampType) and isinstance(
        found, (T.TimestampType, T.TimestampNTZType)
    )


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise SchemaMismatch naming the first declared column that is missing or mistyped."""
    by_name = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in by_name:
            raise SchemaMismatch(f"{what}: column '{field.name}' is missing")
        if not _same_type(by_name[field.name], field.dataType):
            raise SchemaMismatch(
                f"{what}: column '{field.name}' has type "
                f"{by_name[field.name].simpleString()}, expected {field.dataType.simpleString()}"
            )


def load_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table, check it against ``schema`` and return exactly its columns.

    Values are returned as stored: nothing is trimmed, cased, cast or dropped.
    Column pruning and filters applied later still reach the Parquet scan.
    """
    raw = spark.read.parquet(path)
    check_schema(raw.schema, schema, path)
    return raw.select(*[f.name for f in schema.fields])


def load_ratings(spark: SparkSession, data_dir: str, name: str = "dev_ratings") -> DataFrame:
    """A ratings table (development or held-out) with its declared schema."""
    return load_table(spark, table_path(data_dir, name), RATINGS_SCHEMA)


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movie catalogue."""
    return load_table(spark, table_path(data_dir, "movies"), MOVIES_SCHEMA)


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating event feed, read as a batch."""
    return load_table(spark, table_path(data_dir, "rating_feed"), FEED_SCHEMA)


def load_genre_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed genre vocabulary."""
    return load_table(spark, table_path(data_dir, "genre_names"), GENRE_NAMES_SCHEMA)
