"""Column expressions shared by the operators, all built from Spark's own functions."""

from lakeledger.functions.columns import (
    completed_years,
    digits_only,
    hours_between,
    mask_all_but_last,
    month_start,
    normalise_spaces,
    not_true,
    utc_date,
)

__all__ = [
    "completed_years",
    "digits_only",
    "hours_between",
    "mask_all_but_last",
    "month_start",
    "normalise_spaces",
    "not_true",
    "utc_date",
]
