"""Report scope: an inclusive range of UTC hours, a router choice and bots.

``Scope.where(df)`` filters a rollup on its bare ``hour`` column with
literal bounds (pushed into the Parquet scan) and, when the store is
partitioned by ``day``, on that partition column too.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.timeutil import day_start, hour_floor, ts_lit, utc

UNROUTED = "unrouted"

# Longest custom range, in days, before its start is moved up.
MAX_CUSTOM_DAYS = 365

RANGE_PRESETS = ("today", "7d", "30d", "custom")


@dataclass(frozen=True)
class Scope:
    """Hours ``start`` to ``end`` (both inclusive, UTC), optional router, bots.

    ``include_bots=False`` drops only the 'unrouted' rows: routed bot traffic
    stays in every rollup. ``time_only`` scopes ignore router and bots.
    """

    start: datetime
    end: datetime
    router: str | None = None
    include_bots: bool = False

    def __post_init__(self):
        object.__setattr__(self, "start", utc(self.start))
        object.__setattr__(self, "end", utc(self.end))

    def hour_predicate(self, hour: Column | None = None) -> Column:
        h = F.col("hour") if hour is None else hour
        return (h >= ts_lit(self.start)) & (h <= ts_lit(self.end))

    def predicate(self, time_only: bool = False) -> Column:
        cond = self.hour_predicate()
        if not time_only:
            if self.router:
                cond = cond & (F.col("router") == self.router)
            if not self.include_bots:
                cond = cond & (F.col("router") != UNROUTED)
        return cond

    def where(self, df: DataFrame, time_only: bool = False) -> DataFrame:
        cond = self.predicate(time_only)
        if "day" in df.columns:
            cond = cond & F.col("day").between(
                F.lit(self.start.date()), F.lit(self.end.date())
            )
        return df.where(cond)

    def with_bots(self) -> "Scope":
        return replace(self, include_bots=True)

    def previous(self) -> "Scope":
        """The window of equal length ending where this one starts.

        The two windows share the start hour, as the dashboard compares them.
        """
        span = self.end - self.start
        return replace(self, start=self.start - span, end=self.start)

    @staticmethod
    def custom(first_day: date, last_day: date, **kw) -> "Scope":
        """Whole UTC days ``first_day`` to ``last_day``: 00:00 to 23:00 inclusive.

        The start is moved up to at most 365 days before the end. One day is
        allowed; a reversed range is an error.
        """
        if last_day < first_day:
            raise ValueError(f"custom range ends before it starts: {first_day} > {last_day}")
        first_day = max(first_day, last_day - timedelta(days=MAX_CUSTOM_DAYS))
        return Scope(day_start(first_day), day_start(last_day) + timedelta(hours=23), **kw)

    @staticmethod
    def preset(name: str, now: datetime, start: date | None = None, end: date | None = None, **kw) -> "Scope":
        """Dashboard ranges: 'today', '7d' and '30d' run from UTC midnight 0,
        7 or 30 days back to the current hour; 'custom' takes ``start``/``end``."""
        now = utc(now)
        if name == "custom":
            if start is None or end is None:
                raise ValueError("a custom range needs start and end dates")
            return Scope.custom(start, end, **kw)
        back = {"today": 0, "7d": 7, "30d": 30}
        if name not in back:
            raise ValueError(f"unknown range {name!r}; expected one of {RANGE_PRESETS}")
        first = day_start(now.date() - timedelta(days=back[name]))
        return Scope(first, hour_floor(now), **kw)
