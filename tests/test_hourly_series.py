"""Hourly series and lookup plans, with results worked out by hand."""

from __future__ import annotations

from datetime import date, datetime
from logweave.operators import parsing as PR
from logweave.operators import rollups as RU
from logweave.operators.scope import Scope
from logweave.plans import reports as R

SCOPE = Scope.custom(date(2026, 10, 1), date(2026, 10, 2))
REQUESTS = "hour timestamp, router string, path string, method string, status int, hits bigint, bytes bigint, duration bigint"


def requests(spark):
    at = lambda day, hour: datetime(2026, 10, day, hour)
    return spark.createDataFrame([
        (at(1, 9), "a", "/", "GET", 200, 3, 10, 40), (at(1, 9), "b", "/x", "GET", 200, 1, 0, 1), (at(2, 9), "a", "/", "GET", 200, 2, 5, 7),
        (at(2, 10), "unrouted", "/", "GET", 404, 9, 9, 9), (at(3, 9), "a", "/", "GET", 200, 8, 8, 8)], REQUESTS)


def test_hourly_bandwidth_and_latency(spark):
    first, second = datetime(2026, 10, 1, 9), datetime(2026, 10, 2, 9)
    assert [tuple(r) for r in R.bandwidth_hourly(requests(spark), SCOPE).collect()] == [(first, 10), (second, 5)]
    assert [tuple(r) for r in R.latency_series(requests(spark), SCOPE, daily=False).collect()] == [(first, 10), (second, 3)]


def test_hourly_overlay_counts_a_visitor_once_per_hour_of_day(spark):
    seen = spark.createDataFrame([(datetime(2026, 10, 1, 9), "a", "v1"), (datetime(2026, 10, 2, 9), "a", "v1"), (datetime(2026, 10, 2, 9), "b", "v2"), (datetime(2026, 10, 2, 11), "a", "v3")], "hour timestamp, router string, ip_hash string")
    assert [tuple(r) for r in R.hourly_traffic_overlay(requests(spark), seen, SCOPE).collect()] == [
        ("hour", "2026-10-01T09:00:00Z", 4, 1), ("hour", "2026-10-02T09:00:00Z", 2, 2), ("hour_of_day", "9", 6, 2)]


def shuffled_columns(df) -> str:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return "".join(line for line in plan.splitlines() if "Aggregate" in line)


def test_raw_text_is_not_shuffled(spark):
    lines = spark.createDataFrame([("f", 1, "x")], "file string, line_no bigint, line string")
    for df in (PR.parse_access_logs(lines), RU.rollup_visitors(RU.labelled_requests(lines, "salt", repeats=True))):
        assert "first(line#" not in shuffled_columns(df)
