"""Time helpers: calendar days in a time zone, as instants the Parquet scan can prune on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_midnight(day: str | dt.date, tz: str) -> Column:
    """The UTC instant of 00:00 local time on ``day`` in ``tz`` (a constant expression).

    Built from the local wall clock, so a day with a clock change is 23 or 25 hours long.
    """
    return F.to_utc_timestamp(F.lit(str(day)).cast("timestamp_ntz"), tz)


def day_bounds(day: str | dt.date, tz: str = "UTC") -> tuple[Column, Column]:
    """``[start, end)`` instants of the calendar day ``day`` in ``tz``."""
    d = dt.date.fromisoformat(str(day))
    return local_midnight(d, tz), local_midnight(d + dt.timedelta(days=1), tz)


def on_day(ts: Column, day: str | dt.date, tz: str = "UTC") -> Column:
    """True when the instant ``ts`` falls on ``day`` in ``tz``; folds to a pushed range filter."""
    start, end = day_bounds(day, tz)
    return (ts >= start) & (ts < end)


def local_day(ts: Column, tz: str = "UTC") -> Column:
    """The calendar date of an instant in ``tz``, in a UTC session."""
    return F.to_date(ts) if tz == "UTC" else F.to_date(F.from_utc_timestamp(ts, tz))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of an instant. Jobs pin the session time zone to UTC."""
    return F.to_date(ts)


def iso_week_monday(ts: Column) -> Column:
    """Monday of the ISO week of the UTC date of an instant."""
    return F.to_date(F.date_trunc("week", ts))
