"""UTC hour, day and hour-of-day of timestamps, independent of the session zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc(dt: datetime) -> datetime:
    """``dt`` as an aware UTC datetime; naive values are read as UTC."""
    return dt.replace(tzinfo=timezone.utc) if dt.tzinfo is None else dt.astimezone(timezone.utc)


def ts_lit(dt: datetime) -> Column:
    """A timestamp literal for an instant, whatever the session time zone."""
    return F.lit(utc(dt))


def utc_hour(ts: Column) -> Column:
    """``ts`` truncated to the whole UTC hour."""
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour_of_day(ts: Column) -> Column:
    """The UTC hour of day (0-23) of ``ts``."""
    return F.pmod(F.floor(F.unix_seconds(ts) / F.lit(3600)), F.lit(24)).cast("int")


def day_start(d: date) -> datetime:
    return datetime(d.year, d.month, d.day, tzinfo=timezone.utc)


def hour_floor(dt: datetime) -> datetime:
    return utc(dt).replace(minute=0, second=0, microsecond=0)
