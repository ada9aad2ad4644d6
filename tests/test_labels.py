"""Agent labels and referrer hosts."""

from __future__ import annotations

from pyspark.sql import functions as F
from logweave.functions import web as W

# (agent, is_bot, category, browser, os)
AGENTS = [
    ("Mozilla/5.0 (Windows NT 10.0) Chrome/121.0 Safari/537.36", False, "Chrome", "Chrome", "Windows"),
    ("Mozilla/5.0 (X11; Linux x86_64) Firefox/122.0", False, "Firefox", "Firefox", "Linux"),
    ("Mozilla/5.0 (Macintosh) Version/17.2 Safari/605.1", False, "Safari", "Safari", "macOS"),
    ("Mozilla/5.0 (iPhone; like Mac OS X) Safari/604.1", False, "Safari", "Safari", "iOS"),
    ("Mozilla/5.0 (Linux; Android 14) Chrome/121.0 Safari/537.36", False, "Chrome", "Chrome", "Android"),
    ("Mozilla/5.0 (Windows NT 10.0) Chrome/121.0 Edg/121.0", False, "Edge", "Edge", "Windows"),
    ("Mozilla/5.0 (Windows NT 10.0) Chrome/121.0 OPR/107.0", False, "Chrome", "Opera", "Windows"),
    ("Mozilla/5.0 (X11; CrOS) Chromium/121.0 Chrome/121.0 Safari/537.36", False, "unknown", "Chrome", "ChromeOS"),
    ("Microsoft Office/16.0 (Windows NT 10.0)", False, "unknown", "Other", "ChromeOS"),
    ("Mozilla/5.0 (Linux; Android 6.0) (compatible; Googlebot/2.1)", True, "googlebot", "Bot", "Android"),
    ("Baiduspider/2.0", True, "baiduspider", "Bot", "Other"),
    ("facebookexternalhit/1.1", True, "facebookexternalhit", "Bot", "Other"),
    ("curl/8.5.0", True, "bot", "Bot", "Other"),
    ("Mozilla/5.0", True, "bot", "Bot", "Other"),
    ("  Mozilla/5.0 ", True, "bot", "Bot", "Other"),
    ("", True, "unknown", "Unknown", "Other"),
    ("FeedReader/3.1", False, "unknown", "Other", "Other"),
]


def test_referrer_hosts(spark):
    cases = [
        ("", ""),
        ("example.com/p", ""),
        ("https://example.com:8080/p", "example.com:8080"),
        ("https://u:p@Ex.com/a", "Ex.com"),
        ("https://ref7.example.org/?q=1", "ref7.example.org"),
        ("//cdn.example.net/x", "cdn.example.net"),
        ("https://[2001:db8::7]/x", "[2001:db8::7]"),
    ]
    df = spark.createDataFrame(cases, "r string, h string")
    got = df.select(W.referrer_host(F.col("r")).alias("g"), "h").collect()
    assert all(r["g"] == r["h"] for r in got), got


def test_latency_bucket_edges(spark):
    ms = [0, 10, 11, 50, 51, 100, 101, 500, 501, 1000, 1001]
    df = spark.createDataFrame([(m,) for m in ms], "d bigint")
    got = [r[0] for r in df.select(W.latency_bucket(F.col("d"))).collect()]
    counts = [got.count(b) for b in W.BUCKET_ORDER]
    assert counts == [2, 2, 2, 2, 2, 1]


def test_ip_hash(spark):
    import hashlib

    df = spark.createDataFrame([("10.1.2.3",), ("2001:DB8::1",), ("unknown",)], "ip string")
    got = [r[0] for r in df.select(W.ip_hash(F.col("ip"), "fixture-salt")).collect()]
    want = [hashlib.sha256(("fixture-salt" + ip).encode()).hexdigest()[:16] for ip in ("10.1.2.3", "2001:DB8::1", "unknown")]
    assert got == want


def test_threat_categories(spark):
    paths = [("/wp-admin", "WordPress"), ("/XMLRPC.php", "WordPress"), ("/.env", "Environment"),
             ("/admin/config.php", "Environment"), ("/phpmyadmin", "Admin Panels"), ("/shell.php", "Scripts"),
             ("/run.cgi", "Scripts"), ("/random-path", "Other")]
    df = spark.createDataFrame(paths, "p string, c string")
    got = df.select(W.threat_category(F.col("p")).alias("g"), "c").collect()
    assert all(r["g"] == r["c"] for r in got), got
