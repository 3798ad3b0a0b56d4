"""Column expressions used across the layers."""

from basketlake.functions.expr import (
    flag,
    flag_to_int,
    latest_first,
    percent_text,
    rounded_mean,
    rounded_ratio,
    threshold_band,
    thousands_text,
    weekday_name,
)

__all__ = [
    "flag", "flag_to_int", "latest_first", "percent_text", "rounded_mean", "rounded_ratio",
    "threshold_band", "thousands_text", "weekday_name",
]
