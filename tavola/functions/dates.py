"""Calendar arithmetic with the conventions the reports use.

Week numbers start on Sunday with week 1 holding 1 January (values 1 to 54),
weekdays run Sunday = 1 to Saturday = 7, and minute differences count the
minute boundaries crossed.  All of it is plain date arithmetic, independent
of the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sunday_week(d: Column | str) -> Column:
    """Week of the year, weeks starting on Sunday, week 1 holding 1 January."""
    d = _col(d).cast("date")
    first_weekday = F.dayofweek(F.trunc(d, "year"))
    return ((F.dayofyear(d) + first_weekday - 2) / 7).cast("int") + 1


def weekday_sunday_first(ts: Column | str) -> Column:
    """Day of the week, Sunday 1 to Saturday 7."""
    return F.dayofweek(_col(ts))


def minute_number(ts: Column | str) -> Column:
    """Whole minutes since 1970-01-01 00:00 of a zone-less timestamp."""
    seconds = F.timestamp_diff("SECOND", F.lit(EPOCH).cast("timestamp_ntz"), _col(ts))
    return F.floor(seconds / 60)


def minutes_crossed(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (09:00:50 → 09:02:10 is 2)."""
    return (minute_number(end) - minute_number(start)).cast("int")


def seven_day_period(d: Column | str, anchor: dt.date) -> Column:
    """Seven-day period number counted from ``anchor``, which starts period 1."""
    days = F.datediff(_col(d), F.lit(anchor))
    return (F.floor(days / 7) + 1).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` as a whole number."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))
