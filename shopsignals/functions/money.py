"""Exact percentage arithmetic on decimal money.

Spark's decimal division keeps only six fractional digits before a final
``round``, which can round twice. Growth figures are instead computed with
integer division on the scaled values, so ``round half up`` is applied once to
the exact ratio.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _idiv(num: Column, den: Column) -> Column:
    """Exact ``floor(num / den)`` of two non-negative integral values.

    Decimal remainders are exact, so ``num - num % den`` is a multiple of
    ``den`` and the division that follows has no fraction to round.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    return ((n - n % d) / d).cast("decimal(38,0)")


def _cents(x: Column) -> Column:
    """Money with two decimals as an exact whole number of cents."""
    return (x * F.lit(100)).cast("decimal(38,0)")


def _sign(x: Column) -> Column:
    return F.when(x < 0, F.lit(-1)).otherwise(F.lit(1))


def growth_pct(current: Column, previous: Column) -> Column:
    """``100 * (current - previous) / previous`` rounded half up to 2 places.

    NULL when ``previous`` is NULL or 0. Result type decimal(35,2).
    """
    cur_c, prev_c = _cents(current), _cents(previous)
    diff = cur_c - prev_c
    num = F.abs(diff) * F.lit(20000) + F.abs(prev_c)
    den = F.abs(prev_c) * F.lit(2)
    hundredths = _idiv(num, den)
    signed = hundredths * _sign(diff) * _sign(previous)
    return F.when(
        previous.isNull() | current.isNull() | (previous == 0), F.lit(None)
    ).otherwise((signed / F.lit(100)).cast("decimal(35,2)"))


def yoy_growth_pct(current: Column, previous: Column) -> Column:
    """Ratio ``(current - previous) / previous`` rounded half up to 6 places,
    times 100, rounded half up to 2 places. NULL when previous is NULL or 0."""
    cur_c, prev_c = _cents(current), _cents(previous)
    diff = cur_c - prev_c
    num = F.abs(diff) * F.lit(2_000_000) + F.abs(prev_c)
    den = F.abs(prev_c) * F.lit(2)
    millionths = _idiv(num, den)
    hundredths = _idiv(millionths + F.lit(50), F.lit(100))
    signed = hundredths * _sign(diff) * _sign(previous)
    return F.when(
        previous.isNull() | current.isNull() | (previous == 0), F.lit(None)
    ).otherwise((signed / F.lit(100)).cast("decimal(35,2)"))


def ratio_pct(part: Column, whole: Column, result_type: str = "decimal(27,2)") -> Column:
    """``100 * part / whole`` rounded half up to 2 places; NULL when whole is 0
    or NULL. Both arguments are non-negative integer counts."""
    num = part.cast("decimal(20,0)") * F.lit(20000) + whole.cast("decimal(20,0)")
    den = whole.cast("decimal(20,0)") * F.lit(2)
    hundredths = _idiv(num, den)
    return F.when(whole.isNull() | (whole == 0), F.lit(None)).otherwise(
        (hundredths / F.lit(100)).cast(result_type)
    )
