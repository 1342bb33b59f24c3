"""Scalar column functions (year parsing, safe casts, rounding, UTC dates)."""

from panelkit.functions.scalars import (
    days_since_new_year_after,
    is_yearly_time,
    nan_to_null,
    percent_to_fraction,
    round_half_away,
    round_half_even,
    safe_double,
    strict_cast,
    to_millions,
    try_year_from_prefixed,
    try_year_from_range_end,
    utc_date,
    utc_timestamp,
    week_monday,
    year_from_prefixed,
    year_prefix,
    year_text_key,
)

__all__ = [
    "days_since_new_year_after",
    "is_yearly_time",
    "nan_to_null",
    "percent_to_fraction",
    "round_half_away",
    "round_half_even",
    "safe_double",
    "strict_cast",
    "to_millions",
    "try_year_from_prefixed",
    "try_year_from_range_end",
    "utc_date",
    "utc_timestamp",
    "week_monday",
    "year_from_prefixed",
    "year_prefix",
    "year_text_key",
]
