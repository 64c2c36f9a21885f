"""Comparison of Spark results with DuckDB results of the same statement."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("dev_ratings", "final_ratings", "movies", "rating_feed", "genre_names")


def duckdb_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NaT:
        return None
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) if isinstance(x, str) else (2, repr(x)) for x in row)


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duckdb(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    out = []
    for r in rel.fetchall():
        out.append(tuple(_norm(None if (isinstance(v, float) and False) else v) for v in r))
    return cols, out


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        try:
            return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
        except (TypeError, ValueError):
            return False
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def differences(spark_rows, duck_rows, tol: float = 1e-9, limit: int = 5) -> list[str]:
    """Human-readable differences between two row sets (order ignored)."""
    s_cols, s = spark_rows
    d_cols, d = duck_rows
    problems = []
    if list(s_cols) != list(d_cols):
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
        return problems
    if len(s) != len(d):
        problems.append(f"row counts differ: {len(s)} vs {len(d)}")
    s_sorted = sorted(s, key=_key)
    d_sorted = sorted(d, key=_key)
    for a, b in zip(s_sorted, d_sorted):
        if len(a) != len(b) or not all(_close(x, y, tol) for x, y in zip(a, b)):
            problems.append(f"spark {a} != duckdb {b}")
            if len(problems) >= limit:
                break
    return problems
