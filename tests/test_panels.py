"""Panels that combine several reports, with totals worked out by hand."""

from __future__ import annotations

from datetime import date, datetime, timezone

from logweave.operators.scope import Scope
from logweave.plans import panels as PN
from logweave.plans import reports as R

from .test_reports_small import SCOPE, H, req


def test_top_paths_report(spark):
    rows = [(H(1), "web", "/a", "GET", 200, 2, 20, 9), (H(3), "web", "/a", "GET", 500, 4, 10, 9), (H(3), "shop", "/b", "GET", 200, 3, 1, 3),
            (H(3), "web", "/c", "GET", 200, 1, 1, 1), (H(3), "unrouted", "/a", "GET", 404, 50, 1, 1)]
    got = [(r["path"], r["hits"], r["avg_ms"], r["bytes"], r["pct"], r["trend"]) for r in PN.top_paths_report(req(spark, rows), SCOPE, k=2).collect()]
    assert got == [("/a", 6, 3, 30, 60.0, [2, 4]), ("/b", 3, 1, 1, 30.0, [3])]


def test_status_code_drilldown(spark):
    rows = [(H(1), "web", "/x", "GET", 404, 5, 50, 10), (H(2), "web", "/x", "GET", 200, 1, 0, 0), (H(2), "web", "/x", "GET", 301, 1, 0, 0),
            (H(2), "web", "/x", "GET", 500, 2, 0, 0), (H(2), "web", "/y", "GET", 404, 1, 0, 0), (H(2), "web", "/z", "GET", 200, 9, 0, 0)]
    first, second = PN.status_code_drilldown(req(spark, rows), SCOPE, 404, alt_k=2).collect()
    assert (first["path"], first["hits"], first["bytes"], first["avg_ms"]) == ("/x", 5, 50, 2)
    assert [tuple(s) for s in first["alt_statuses"]] == [(500, 2), (200, 1)]
    assert first["apache_rule"] == "Redirect 301 /x /"
    assert second["path"] == "/y" and second["alt_statuses"] == []
    assert {r["apache_rule"] + r["traefik_rule"] for r in PN.status_code_drilldown(req(spark, rows), SCOPE, 200).collect()} == {""}


def test_security_summary(spark):
    rows = [(H(1), "unrouted", "/.env", "GET", 404, 7, 0, 0), (H(1), "web", "/slow", "GET", 200, 10, 0, 1234),
            (H(1), "web", "/slow", "GET", 503, 10, 0, 1000), (H(1), "web", "/once", "GET", 200, 1, 0, 99999)]
    agents = spark.createDataFrame([(H(1), "web", "Edge", 3), (H(1), "web", "curl bot", 0), (H(1), "web", "bot", 1)],
                                   "hour timestamp, router string, category string, hits bigint")
    assert tuple(PN.security_summary(req(spark, rows), agents, SCOPE).first()) == (7, 3, 1, 25.0, 75.0, 10, 111)
    assert tuple(PN.security_summary(req(spark, []), agents.limit(0), SCOPE).first()) == (0, 0, 0, 0.0, 0.0, 0, 0)


def test_period_comparison(spark):
    day = Scope(H(10), H(11))
    rows = [(H(10, 5), "web", "/", "GET", 200, 30, 100, 300), (H(9, 5), "web", "/", "GET", 200, 20, 100, 400), (H(8), "web", "/", "GET", 200, 900, 1, 1)]
    visitors = spark.createDataFrame([(H(10, 5), "web", "v1"), (H(10, 6), "web", "v1")], "hour timestamp, router string, ip_hash string")
    got = {r[0]: tuple(r)[1:] for r in PN.period_comparison(req(spark, rows), visitors, day).collect()}
    assert got == {"requests": (30, 20, 50.0, "up"), "visitors": (1, 0, 100.0, "up"), "bytes": (100, 100, 0.0, "neutral"), "avg_ms": (10, 20, -50.0, "down")}


def test_time_range_totals(spark):
    now = datetime(2024, 2, 20, 6, 30, tzinfo=timezone.utc)
    rows = [(H(20, 6), "web", "/", "GET", 200, 1, 0, 0), (H(20, 7), "web", "/", "GET", 200, 10, 0, 0), (H(13), "web", "/", "GET", 200, 100, 0, 0),
            (H(12, 23), "web", "/", "GET", 200, 1000, 0, 0), (H(20), "unrouted", "/", "GET", 404, 5, 0, 0)]
    got = {r["range_name"]: r["hits"] for r in R.time_range_totals(req(spark, rows), now, date(2024, 2, 12), date(2024, 2, 12)).collect()}
    assert got == {"today": 1, "7d": 101, "30d": 1101, "custom": 1000}
