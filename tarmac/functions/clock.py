"""Dates and clock times of the on-time feed.

The feed carries the flight date as three unpadded ints and clock times as HHMM ints
(545 is 05:45, 5 is 00:05, 2400 is the midnight that ends the day). These helpers turn them
into real dates and wall-clock timestamps with integer arithmetic, so they stay inside
whole-stage codegen and never throw under ANSI mode: an impossible value gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_from_parts(year, month, day) -> Column:
    """Date built from year, month and day ints; NULL for a NULL part or a day that does not exist."""
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(_col(year), _col(month), _col(day), zero, zero, zero).cast("date")


def valid_hhmm(value) -> Column:
    """True when an HHMM int is a real clock time: 0 to 2359 with minutes below 60, or 2400."""
    v = _col(value)
    return v.between(0, 2400) & ((v % 100) < 60)


def hhmm_to_timestamp(date, value) -> Column:
    """Wall-clock timestamp (timestamp_ntz) of an HHMM int on a date.

    2400 is the midnight that starts the next day; an invalid clock or a NULL date gives NULL.
    """
    v = _col(value)
    hours = (v / 100).cast("int")
    minutes = (v % 100).cast("int")
    at_midnight = _col(date).cast("timestamp_ntz")
    return F.when(valid_hhmm(v), at_midnight + F.make_dt_interval(F.lit(0), hours, minutes))


def hhmm_minutes(value) -> Column:
    """Minutes after midnight of an HHMM int; NULL for an invalid clock."""
    v = _col(value)
    return F.when(valid_hhmm(v), (v / 100).cast("int") * 60 + v % 100)


def bad_hhmm(value) -> Column:
    """True when an HHMM int is present but not a clock time (2400 counts as valid)."""
    v = _col(value)
    return v.isNotNull() & ~valid_hhmm(v)


def epoch_day(date) -> Column:
    """Days since 1970-01-01 of a date, as an int."""
    return F.datediff(_col(date), F.lit("1970-01-01").cast("date"))


def utc_epoch_day(ts) -> Column:
    """UTC calendar day number of an instant, independent of the session time zone."""
    return F.floor(F.unix_seconds(_col(ts)) / 86400).cast("long")
