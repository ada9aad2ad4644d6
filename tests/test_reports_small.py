"""Reports on small rollups built in the test, with odd rows and repeated keys."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest

from logweave.operators.scope import Scope
from logweave.plans import panels as PN
from logweave.plans import reports as R

REQ = "hour timestamp, router string, path string, method string, status int, hits bigint, bytes bigint, duration bigint"
H = lambda d, h=0: datetime(2024, 2, d, h, tzinfo=timezone.utc)
SCOPE = Scope(H(1), H(29, 23))


def req(spark, rows):
    return spark.createDataFrame(rows, REQ)


def test_top_paths_adds_rows_of_one_path_and_skips_unrouted(spark):
    rows = [(H(3), "shop", "/cart?id=7", "POST", 302, 4, 8, 2), (H(9, 4), "blog", "/cart?id=7", "GET", 500, 7, 1, 1),
            (H(3), "shop", "/Cart?id=7", "GET", 200, 9, 0, 0), (H(4), "unrouted", "/cart?id=7", "GET", 404, 31, 0, 0)]
    ranked = lambda scope: [(r["path"], r["hits"]) for r in R.top_paths(req(spark, rows), scope).collect()]
    assert ranked(SCOPE) == [("/cart?id=7", 11), ("/Cart?id=7", 9)]
    assert ranked(SCOPE.with_bots()) == [("/cart?id=7", 42), ("/Cart?id=7", 9)]


def test_paths_page(spark):
    rows = [(H(1), "web", p, "GET", 200, n, n, n) for p, n in zip("/a /b /c /d /e".split(), (100, 80, 60, 40, 20))]
    got = R.paths_page(req(spark, rows), SCOPE, page=2, size=2).collect()
    assert [r["path"] for r in got] == ["/c", "/d"] and got[0]["total_count"] == 5 and got[0]["total_pages"] == 3
    with pytest.raises(ValueError):
        R.paths_page(req(spark, rows), SCOPE, size=0)


def test_daily_trends(spark):
    rows = [(H(1, 1), "web", "/", "GET", 200, 10, 0, 0), (H(1, 5), "web", "/", "GET", 200, 5, 0, 0),
            (H(2), "web", "/", "GET", 200, 20, 0, 0), (H(3), "web", "/", "GET", 200, 8, 0, 0),
            (H(1), "web", "/api", "GET", 200, 1, 0, 0), (H(3), "web", "/api", "GET", 200, 2, 0, 0)]
    got = {r["path"]: r["trend"] for r in R.path_daily_trends(req(spark, rows), SCOPE, ["/", "/api", "/none"]).collect()}
    assert got == {"/": [15, 20, 8], "/api": [1, 2]}


def test_alternate_statuses(spark):
    rows = [(H(1), "web", "/p", "GET", s, n, 0, 0) for s, n in ((200, 100), (304, 30), (201, 20), (404, 10))]
    got = R.path_alternate_statuses(req(spark, rows), SCOPE, "/p", 200).collect()
    assert [(r["status"], r["hits"]) for r in got] == [(304, 30), (201, 20), (404, 10)]


def test_latency_percentiles(spark):
    lat = "hour timestamp, router string, bucket string, hits bigint"
    buckets = ["0-10ms", "10-50ms", "50-100ms", "100-500ms", "500-1000ms", "1000+ms"]
    df = spark.createDataFrame([(H(1), "web", b, n) for b, n in zip(buckets, (900, 50, 30, 15, 4, 1))], lat)
    assert tuple(R.latency_percentiles(df, SCOPE).collect()[0]) == (5, 30, 300)
    one = spark.createDataFrame([(H(1), "web", "100-500ms", 1)], lat)
    assert tuple(R.latency_percentiles(one, SCOPE).collect()[0]) == (300, 300, 300)
    empty = spark.createDataFrame([], lat)
    assert tuple(R.latency_percentiles(empty, SCOPE).collect()[0]) == (0, 0, 0)


def test_latency_series_and_slowest(spark):
    rows = [(H(1, 1), "web", "/a", "GET", 200, 100, 0, 1_000_000), (H(2, 2), "web", "/a", "GET", 200, 80, 0, 400_000),
            (H(1), "web", "/slow", "GET", 200, 2, 0, 99_999), (H(1), "web", "/b", "GET", 200, 6, 0, 60),
            (H(1), "web", "/c", "GET", 200, 5, 0, 5)]
    got = [r["avg_ms"] for r in R.latency_series(req(spark, rows[:2]), SCOPE).collect()]
    assert got == [10_000, 5_000]
    slow = [r["path"] for r in R.slowest_paths(req(spark, rows), SCOPE).collect()]
    assert "/slow" not in slow and slow[0] == "/a"


def test_threat_patterns(spark):
    # Made-up probes; routed traffic to the same paths is no threat.
    rows = [(H(2), "unrouted", "/old/.env.bak", "GET", 404, 3, 0, 0), (H(2, 5), "unrouted", "/old/.env.bak", "HEAD", 404, 2, 0, 0),
            (H(2), "unrouted", "/blog/wp-content/x", "GET", 404, 11, 0, 0), (H(5), "unrouted", "/hello", "GET", 404, 4, 0, 0),
            (H(2), "blog", "/blog/wp-content/x", "GET", 200, 90, 0, 0)]
    got = {r["category"]: (r["hits"], r["examples"]) for r in R.threat_patterns(req(spark, rows), SCOPE).collect()}
    assert got == {"WordPress": (11, ["/blog/wp-content/x"]), "Environment": (5, ["/old/.env.bak"]), "Other": (4, ["/hello"])}


def test_bot_vs_human(spark):
    rows = [(H(6), "blog", "Edge", 3), (H(6, 1), "shop", "Edge", 4), (H(6), "blog", "bingbot", 5), (H(7), "unrouted", "bot", 6)]
    agents = spark.createDataFrame(rows, "hour timestamp, router string, category string, hits bigint")
    got = {r["category"]: (r["is_bot"], r["hits"], r["human_hits"], r["bot_hits"]) for r in R.bot_vs_human(agents, SCOPE).collect()}
    assert got == {"Edge": (False, 7, 7, 11), "bingbot": (True, 5, 7, 11), "bot": (True, 6, 7, 11)}


def test_error_trends(spark):
    rows = [(H(1), "web", "/", "GET", 500, 10, 0, 0), (H(1), "unrouted", "/", "GET", 502, 5, 0, 0),
            (H(1), "web", "/", "GET", 200, 7, 0, 0), (H(2), "web", "/", "GET", 500, 20, 0, 0)]
    assert [r["hits"] for r in R.error_trends(req(spark, rows), SCOPE).collect()] == [15, 20]


def test_period_comparison_and_deltas(spark):
    s = Scope(datetime(2024, 2, 12, 0, tzinfo=timezone.utc), datetime(2024, 2, 12, 14, tzinfo=timezone.utc))
    p = s.previous()
    assert (p.start, p.end) == (datetime(2024, 2, 11, 10, tzinfo=timezone.utc), s.start)
    df = spark.createDataFrame([(200, 100), (50, 100), (100, 0), (0, 0), (0, 100)], "c bigint, p bigint")
    from pyspark.sql import functions as F
    got = [r[0] for r in df.select(PN.delta_pct(F.col("c"), F.col("p"))).collect()]
    assert got == [100.0, -50.0, 100.0, 0.0, -100.0]


def test_cumulative_share(spark):
    br = "hour timestamp, router string, browser string, hits bigint"
    df = spark.createDataFrame([(H(1), "web", b, n) for b, n in (("Chrome", 800), ("Firefox", 150), ("Safari", 50))], br)
    got = R.browser_cumulative_share(df, SCOPE).collect()
    assert got[0]["start_pct"] == 0.0 and got[0]["pct"] == 80.0 and got[-1]["end_pct"] == 100.0
    assert all(a["end_pct"] == b["start_pct"] for a, b in zip(got, got[1:]))


def test_total_stats_empty_is_zeros(spark):
    vis = spark.createDataFrame([], "hour timestamp, router string, ip_hash string")
    assert tuple(R.total_stats(req(spark, []), vis, SCOPE).collect()[0]) == (0, 0, 0, 0)


def test_redirect_rules(spark):
    rows = [(H(1), "web", "/Old/a.php", "GET", 404, 3, 0, 0), (H(1), "web", "/", "GET", 404, 1, 0, 0),
            (H(1), "web", "noslash", "GET", 404, 1, 0, 0)]
    got = {r["path"]: r for r in PN.redirect_plan(req(spark, rows), SCOPE).collect()}
    assert got["/Old/a.php"]["apache_rule"] == "Redirect 301 /Old/a.php /"
    assert got["/Old/a.php"]["traefik_rule"] == (
        "middlewares:\n  redirect_old_a_php:\n    redirectRegex:\n"
        '      regex: "^(https?://[^/]+)/Old/a\\.php"\n      replacement: "${1}/"\n      permanent: true'
    )
    assert "redirect_root:" in got["/"]["traefik_rule"]
    assert got["noslash"]["apache_rule"] == "" and got["noslash"]["traefik_rule"] == ""


def test_custom_range_rules():
    s = Scope.custom(date(2025, 6, 1), date(2026, 11, 20))
    assert s.start == datetime(2025, 11, 20, tzinfo=timezone.utc)
    assert s.end == datetime(2026, 11, 20, 23, tzinfo=timezone.utc)
    with pytest.raises(ValueError):
        Scope.custom(date(2026, 1, 2), date(2026, 1, 1))
