"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Time conversions never depend on the session time zone:
instants come from ``timestamp_seconds`` and calendar fields from
``date_from_unix_date``, which are defined in UTC.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_YEAR = 31557600  # Julian year, used to express per-second slopes readably

# Release year in a title: an opening parenthesis, exactly four ASCII digits
# and a closing parenthesis; the first occurrence wins.
RELEASE_YEAR_PATTERN = r"\(([0-9]{4})\)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_usable_rating(rating: str | Column = "rating") -> Column:
    """True for a rating that is neither null nor NaN (false, not null, otherwise)."""
    r = _col(rating)
    return F.coalesce(r.isNotNull() & ~F.isnan(r), F.lit(False))


def is_half_star(rating: str | Column = "rating") -> Column:
    """True for a rating that lies halfway between whole stars (0.5, 1.5, ...)."""
    return (_col(rating) * 2) % 2 == 1


def epoch_to_timestamp(ts: str | Column = "ts") -> Column:
    """The instant ``ts`` seconds after 1970-01-01T00:00:00 UTC."""
    return F.timestamp_seconds(_col(ts))


def epoch_to_utc_date(ts: str | Column = "ts") -> Column:
    """The UTC calendar day of epoch seconds ``ts``."""
    return F.date_from_unix_date(F.floor(_col(ts) / SECONDS_PER_DAY).cast("int"))


def rating_year(ts: str | Column = "ts") -> Column:
    """The UTC calendar year of epoch seconds ``ts``."""
    return F.year(epoch_to_utc_date(ts)).cast("int")


def release_year(title: str | Column = "title") -> Column:
    """Integer year of the first ``(dddd)`` in a title, else null."""
    found = F.regexp_extract(_col(title), RELEASE_YEAR_PATTERN, 1)
    return F.when(found != "", found.cast("int")).cast("int")


def report_double(x: str | Column, digits: int = 6) -> Column:
    """A computed double as reported: rounded to ``digits`` decimals after a
    1e-9 nudge off exact rounding ties, with -0.0 turned into 0.0."""
    return F.round(_col(x) + F.lit(1e-9), digits) + F.lit(0.0)


def scaled_report_double(x: str | Column, scale: float, digits: int = 6) -> Column:
    """Report a tiny quantity (such as a per-second slope) by rounding it at
    ``scale`` times its size and dividing back."""
    return report_double(_col(x) * F.lit(float(scale)), digits) / F.lit(float(scale))


def null_safe_key_match(left: DataFrame, right: DataFrame, keys: list[str] | tuple[str, ...]) -> Column:
    """Join condition on ``keys`` in which a null key matches a null key."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])
