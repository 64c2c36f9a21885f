"""Column expressions used across the package."""

from ratecraft.functions.columns import (
    epoch_to_timestamp,
    epoch_to_utc_date,
    is_usable_rating,
    null_safe_key_match,
    rating_year,
    release_year,
    report_double,
    scaled_report_double,
)

__all__ = [
    "epoch_to_utc_date",
    "is_usable_rating",
    "null_safe_key_match",
    "report_double",
    "scaled_report_double",
]
