"""Column-level helpers shared by the operators: dates, money and text rules."""

from shopsignals.functions.dates import (
    as_of_date,
    at_or_after_day,
    before_day,
    on_or_before_day_start,
    utc_day,
    utc_midnight_ts,
    year_month,
)
from shopsignals.functions.money import growth_pct, ratio_pct, yoy_growth_pct
from shopsignals.functions.text import EMAIL_PATTERN, STRICT_EMAIL_PATTERN, digits_only, email_pattern, trim_spaces

__all__ = [
    "as_of_date",
    "at_or_after_day",
    "before_day",
    "on_or_before_day_start",
    "utc_day",
    "utc_midnight_ts",
    "year_month",
    "growth_pct",
    "ratio_pct",
    "yoy_growth_pct",
    "EMAIL_PATTERN",
    "STRICT_EMAIL_PATTERN",
    "digits_only",
    "email_pattern",
    "trim_spaces",
]
