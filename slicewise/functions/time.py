"""Calendar and clock expressions with the service's conventions.

All of them work on ``timestamp_ntz`` and ``date`` values and do not depend on the session time
zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def minute_index(ts: Column) -> Column:
    """Whole minutes since 1970-01-01 00:00 of a timestamp truncated to its minute.

    Built from the calendar date, hour and minute fields, so no time-zone conversion is
    involved for ``timestamp_ntz`` values.
    """
    days = F.datediff(F.to_date(ts), F.lit(dt.date(1970, 1, 1)))
    return (days.cast("bigint") * 1440 + F.hour(ts) * 60 + F.minute(ts)).cast("bigint")


def microsecond_index(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 on the timestamp's own clock."""
    seconds = F.extract(F.lit("SECOND"), ts)
    return minute_index(ts) * 60_000_000 + (seconds * 1_000_000).cast("bigint")


def minutes_long(minutes: Column | int) -> Column:
    """A day-time interval of so many minutes."""
    minutes = F.lit(minutes) if isinstance(minutes, int) else minutes
    return F.make_dt_interval(F.lit(0), F.lit(0), minutes)


def minute_gap(start: Column, end: Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``: both truncated to the minute, then
    subtracted. 09:00:50 to 09:07:10 is 7; the gap is negative when ``end`` is earlier."""
    return minute_index(end) - minute_index(start)


def sunday_week_of_year(ts: Column) -> Column:
    """Week number within the calendar year: week 1 holds 1 January and each Sunday starts the
    next week, so values run from 1 to 54."""
    d = F.to_date(ts)
    jan_first = F.trunc(d, "year")
    return ((F.dayofyear(d) + F.dayofweek(jan_first) - 2) / 7).cast("int") + 1


def sunday_weeks_between(anchor: Column, d: Column) -> Column:
    """Signed number of Sunday-to-Saturday weeks from the anchor's week to ``d``'s week."""
    return F.floor((F.datediff(d, anchor) - F.dayofweek(d) + F.dayofweek(anchor)) / 7).cast("int")


def sunday_on_or_before(d: Column) -> Column:
    return F.date_sub(F.to_date(d), F.dayofweek(d) - 1)


def anchored_period_start(anchor: Column, d: Column, days: int = 7) -> Column:
    """Latest date on or before ``d`` that lies a whole number of periods from the anchor."""
    return F.date_sub(d, F.pmod(F.datediff(d, anchor), F.lit(days)))


def date_literal(value: str | dt.date) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)
