"""Column expressions used across the jobs."""

from quotemill.functions.calendar import iso_week, iso_year, month_text, year_week
from quotemill.functions.values import canonical_volume_text, nan_to_null, volume_text

__all__ = [
    "canonical_volume_text",
    "iso_week",
    "iso_year",
    "month_text",
    "nan_to_null",
    "volume_text",
    "year_week",
]
