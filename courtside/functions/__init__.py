"""Column expressions: null filling, dates and weeks, prediction formulas, text typing."""

from courtside.functions.dates import exact_date, utc_date, utc_micros_of_date, year_week
from courtside.functions.fill import fill_nulls_by_type

__all__ = [
    "exact_date",
    "utc_date",
    "utc_micros_of_date",
    "year_week",
    "fill_nulls_by_type",
]
