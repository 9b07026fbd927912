"""Calendar arithmetic on zone-less timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def add_months_eom(ts: Column, months: Column | int) -> Column:
    """Add whole months keeping the time of day; a month's last day maps to the target
    month's last day (31 Jan + 1 = 28/29 Feb, and 28 Feb 2025 + 1 = 31 Mar 2025)."""
    n = months if isinstance(months, Column) else F.lit(months)
    moved = F.timestamp_add("MONTH", n, ts)
    day = F.to_date(ts)
    eom = day == F.last_day(day)
    time_of_day = ts - F.to_date(ts).cast("timestamp_ntz")
    to_eom = F.last_day(F.to_date(moved)).cast("timestamp_ntz") + time_of_day
    return F.when(eom, to_eom).otherwise(moved)


def months_between_rounded(end: Column, start: Column) -> Column:
    """Months from ``start`` to ``end``, rounded half up to a whole number.

    Whole when both fall on the same day of month or both on a month's last day;
    otherwise whole months plus the remaining days and time over 31 days.
    """
    return F.round(F.months_between(end, start, False), 0).cast("int")


def day_start(ts: Column) -> Column:
    return F.to_date(ts).cast("timestamp_ntz")


def timestamp_value(value: dt.datetime | str) -> Column:
    """A zone-less timestamp literal from a datetime or ISO text (a report's as-of time)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")
