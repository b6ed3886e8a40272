"""Date handling in UTC, independent of the session time zone.

Timestamps in the shop's tables are instants. Every report works on their UTC
calendar date, so day boundaries are computed from epoch microseconds rather
than through the session time zone. The helpers also accept DATE columns and
ISO date strings, which is how small hand-made inputs usually arrive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MICROS_PER_DAY = 86_400_000_000


def as_of_date(as_of: str | dt.date | dt.datetime | None = None) -> dt.date:
    """Resolve a reporting date once per job.

    ``None`` means today in UTC; strings are ISO dates (``YYYY-MM-DD``).
    """
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(str(as_of)[:10])


def _kind(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def utc_day(df: DataFrame, name: str) -> Column:
    """UTC calendar date of column ``name`` as a DATE column."""
    kind = _kind(df, name)
    col = F.col(name)
    if isinstance(kind, T.DateType):
        return col
    if isinstance(kind, T.TimestampType):
        micros = F.unix_micros(col)
        day = F.lit(_MICROS_PER_DAY)
        whole_days = F.call_function("div", micros - F.pmod(micros, day), day)
        return F.date_from_unix_date(whole_days.cast("int"))
    return F.to_date(col)


def utc_midnight_ts(day: dt.date) -> Column:
    """Literal TIMESTAMP for 00:00 UTC of ``day``."""
    return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))


def _bound(df: DataFrame, name: str, day: dt.date) -> tuple[Column, Column]:
    """Return (column, literal) comparable so that the literal is 00:00 UTC of day.

    Comparing the raw column with a typed literal keeps the predicate
    pushable into the Parquet scan.
    """
    kind = _kind(df, name)
    col = F.col(name)
    if isinstance(kind, T.DateType):
        return col, F.lit(day)
    if isinstance(kind, T.TimestampType):
        return col, utc_midnight_ts(day)
    if isinstance(kind, T.TimestampNTZType):
        return col, F.lit(day.isoformat()).cast("timestamp_ntz")
    return F.to_timestamp(col), F.lit(day.isoformat()).cast("timestamp")


def at_or_after_day(df: DataFrame, name: str, day: dt.date) -> Column:
    """``name >= day 00:00 UTC``; NULL never qualifies. No upper bound."""
    col, lit = _bound(df, name, day)
    return col >= lit


def before_day(df: DataFrame, name: str, day: dt.date) -> Column:
    """``name < day 00:00 UTC``."""
    col, lit = _bound(df, name, day)
    return col < lit


def on_or_before_day_start(df: DataFrame, name: str, day: dt.date) -> Column:
    """``name <= day 00:00 UTC``: a time later on ``day`` counts as after it."""
    col, lit = _bound(df, name, day)
    return col <= lit


def trailing_start(as_of: dt.date, days: int) -> dt.date:
    """First day of a trailing window of ``days`` days ending at ``as_of``."""
    return as_of - dt.timedelta(days=days)


def year_month(df: DataFrame, name: str) -> Column:
    """``yyyy-MM`` text of the UTC date of column ``name``."""
    return F.date_format(utc_day(df, name), "yyyy-MM")
