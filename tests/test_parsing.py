"""Line parsing, rejects and format votes on small made-up lines."""

from __future__ import annotations

from datetime import datetime, timezone

from logweave.operators import parsing as PR

# Made-up log lines in both formats, plus junk.
LINES = [
    ("a", 1, '192.0.2.7 - kim [05/Mar/2024:09:41:03 +0000] "GET /docs?p=2 HTTP/2.0" 200 4096 "https://example.org/a" '
             '"Firefox/122.0" 31 "web@docker" "http://10.1.0.2:80" 18ms'),
    ("a", 2, '192.0.2.8 - - [05/Mar/2024:09:42:00 +0000] "GET /.env HTTP/1.1" 404 21 "-" "-" 32 "-" "-" 0ms'),
    ("a", 3, '192.0.2.9 - - [05/Mar/2024:19:30:00 -0800] "HEAD /up HTTP/1.1" 304 - "-" "FeedReader/3.1"'),
    ("a", 4, '2001:db8::5 - - [05/Mar/2024:10:00:00 +0000] "POST /orders HTTP/1.1" 201 64 "-" "curl/8.5.0" 1.234'),
    ("a", 5, '192.0.2.9 - - [31/Feb/2024:10:00:00 +0000] "GET / HTTP/1.1" 200 1 "-" "-"'),
    ("a", 6, "upstream closed the connection"),
    ("a", 6, "upstream closed the connection"),
    ("a", 7, ""),
    ("a", 8, '192.0.2.9 - - [05/Mar/2024:10:00:00 +0000] "GET / HTTP/1.1" 99999999999999999999999 1 "-" "-"'),
    ("a", 9, '192.0.2.9 - - [05/Mar/2024:10:00:00 +0000] "GET / HTTP/1.1" 200 1 "-" "-" 0.0005\r'),
]


def _lines(spark, rows=LINES):
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")


def test_auto_parse_fields(spark):
    got = {r["line_no"]: r for r in PR.parse_access_logs(_lines(spark)).collect()}
    assert set(got) == {1, 2, 3, 4, 9}
    one = got[1]
    assert (one["format"], one["path"], one["duration_ms"], one["router"], one["user"] if "user" in one else None) == (
        "traefik", "/docs?p=2", 18, "web@docker", None)
    two = got[2]
    assert (two["referer"], two["user_agent"], two["router"], two["backend"]) == ("", "", "", "")
    three = got[3]
    assert (three["format"], three["router"], three["bytes"], three["duration_ms"]) == ("combined", "server", 0, 0)
    assert three["ts"].astimezone(timezone.utc) == datetime(2024, 3, 6, 3, 30, tzinfo=timezone.utc)
    assert got[4]["duration_ms"] == 1234
    assert got[9]["duration_ms"] == 1


def test_forced_combined_reads_counter_as_seconds(spark):
    got = {r["line_no"]: r for r in PR.parse_combined_lines(_lines(spark)).collect()}
    assert got[1]["router"] == "server" and got[1]["duration_ms"] == 31000


def test_rejects_and_reasons(spark):
    got = {r["line_no"]: r["reason"] for r in PR.quarantine_rejected_lines(_lines(spark)).collect()}
    assert got == {5: "bad_value", 6: "no_match", 8: "bad_value"}


def test_accepted_plus_rejected_is_every_line(spark):
    lines = _lines(spark)
    n = PR.distinct_lines(lines).count()
    assert PR.parse_access_logs(lines).count() + PR.quarantine_rejected_lines(lines).count() == n


def _vote_file(spark, name, n_traefik, n_combined):
    t = LINES[0][2]
    c = LINES[2][2]
    rows = [(name, i + 1, t) for i in range(n_traefik)] + [(name, n_traefik + i + 1, c) for i in range(n_combined)]
    return rows


def test_format_votes(spark):
    rows = []
    for name, t, c in [("t30", 3, 0), ("t21", 2, 1), ("t11", 1, 1), ("c03", 0, 3), ("c12", 1, 2)]:
        rows += _vote_file(spark, name, t, c)
    rows += [("empty", 1, "")]
    # A Traefik-shaped file where the first ten lines decide, whatever follows.
    rows += [("long", i, LINES[0][2]) for i in range(1, 11)] + [("long", i, LINES[2][2]) for i in range(11, 40)]
    got = {r["file"]: (r["traefik_hits"], r["combined_hits"], r["format"]) for r in
           PR.detect_log_format(_lines(spark, rows)).collect()}
    assert got["t30"][2] == "traefik" and got["t21"][2] == "traefik" and got["t11"][2] == "traefik"
    assert got["c03"][2] == "combined" and got["c12"][2] == "combined"
    assert got["empty"] == (0, 0, "traefik")
    assert got["long"] == (10, 0, "traefik")
    # An impossible date still votes.
    bad = _lines(spark, [("x", 1, LINES[4][2])])
    assert PR.detect_log_format(bad).collect()[0]["combined_hits"] == 1
