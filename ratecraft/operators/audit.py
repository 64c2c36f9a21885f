"""Cell-level audits: "NA" text, blank text, nulls and NaN ratings.

Each audit is one aggregate over the table with one conditional count per
column, so the whole table is read once with map-side partial counts.  Cells
are judged by their text form; numbers never read as "NA" or blank, so only
string columns take part in the text checks (comparing a number with "NA"
would also fail under ANSI mode).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _float_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def _total(counts: list[Column]) -> Column:
    if not counts:
        return F.lit(0).cast("bigint")
    return reduce(lambda a, b: a + b, counts).cast("bigint")


def na_text_count(df: DataFrame) -> Column:
    """Cells whose text is exactly "NA" (case and blanks count)."""
    return _total([F.count_if(F.col(c) == F.lit("NA")) for c in _string_columns(df)])


def blank_count(df: DataFrame) -> Column:
    """Cells whose text is exactly "" or exactly one space."""
    return _total([F.count_if(F.col(c).isin("", " ")) for c in _string_columns(df)])


def null_count(df: DataFrame) -> Column:
    """Null cells over all columns (a NaN is not null)."""
    return _total([F.count_if(F.col(c).isNull()) for c in df.columns])


def nan_count(df: DataFrame) -> Column:
    """NaN cells over the floating-point columns."""
    return _total([F.count_if(F.isnan(F.col(c))) for c in _float_columns(df)])


def count_na_cells(df: DataFrame) -> DataFrame:
    """One row: n_na_text, n_null."""
    return df.agg(na_text_count(df).alias("n_na_text"), null_count(df).alias("n_null"))


def count_blank_cells(df: DataFrame) -> DataFrame:
    """One row: n_blank."""
    return df.agg(blank_count(df).alias("n_blank"))


def audit_table(df: DataFrame) -> DataFrame:
    """One row: n_rows, n_na_text, n_blank, n_null, n_nan, all in a single pass."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        na_text_count(df).alias("n_na_text"),
        blank_count(df).alias("n_blank"),
        null_count(df).alias("n_null"),
        nan_count(df).alias("n_nan"),
    )


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column in table order: position, column_name, data_type, n_rows.

    The names and types come from the schema; the row count is one aggregate
    whose single row is then fanned out over the (schema-sized) column list.
    """
    columns = F.array(
        *[
            F.struct(
                F.lit(i + 1).cast("int").alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return (
        df.agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.explode(columns).alias("c"), "n_rows")
        .select("c.position", "c.column_name", "c.data_type", "n_rows")
    )
