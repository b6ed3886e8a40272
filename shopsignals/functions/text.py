"""Text rules used when cleaning customer records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# E-mail patterns checked on the raw value. The default one lets the dot
# after the host match any character, so 'a@bcd' and 'a@b@c' pass; the
# strict one requires a literal dot.
EMAIL_PATTERN = "^[^@]+@[^@]+.[^@]+$"
STRICT_EMAIL_PATTERN = r"^[^@]+@[^@]+\.[^@]+$"


def email_pattern(strict: bool = False) -> str:
    return STRICT_EMAIL_PATTERN if strict else EMAIL_PATTERN


def trim_spaces(col: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs stay."""
    return F.trim(col)


def digits_only(col: Column) -> Column:
    """Keep only the ASCII digits of a phone number."""
    return F.regexp_replace(col, "[^0-9]", "")
