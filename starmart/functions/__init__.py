"""Column expressions shared by the warehouse operators.

All of them are built from Spark's own expressions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from starmart.functions.calendar import date_parts, strict_date, sunday_week, utc_date
from starmart.functions.rounding import exact_mean, exact_ratio, exact_sum, exact_value, merge_exact_sums, round_half_away

__all__ = [
    "date_parts",
    "exact_mean",
    "exact_ratio",
    "exact_sum",
    "exact_value",
    "merge_exact_sums",
    "round_half_away",
    "strict_date",
    "sunday_week",
    "utc_date",
]
