"""Visitor estimates against exact counts, and unusual hours against plain medians. All rows are made up."""

from __future__ import annotations

import os
import random
import tempfile
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from statistics import median
from logweave.plans.unusual import unusual_hours
from logweave.store.reach import add_visitor_summaries, visitor_reach

FIRST = datetime(2024, 1, 1, tzinfo=timezone.utc)
VISITORS = "hour timestamp, router string, ip_hash string"
REQUESTS = "hour timestamp, router string, path string, method string, status int, hits bigint, bytes bigint, duration bigint"


def test_unusual_hours_match_plain_medians(spark):
    rng = random.Random(2)
    rows = []
    for router, start in (("web", 0), ("new", 500)):
        for at in range(start, 24 * 7 * 6 + 5):
            if at not in (700, 701):  # an outage
                rows.append((at, router, 200, rng.randint(95, 105)))
        rows += [(900, router, 200, 800), (905, router, 503, 7), (906, router, 503, 5)]
    values = defaultdict(int)
    for at, router, status, hits in rows:
        values[router, at, "requests"] += hits
        values[router, at, "errors"] += hits * (status >= 500)
    expected = []
    for router, start in (("web", 0), ("new", 500)):
        for metric in ("requests", "errors"):
            for at in range(start, 24 * 7 * 6 + 5):
                peers = [values.get((router, k, metric), 0) for k in range(start, 24 * 7 * 6 + 5) if (k - at) % 168 == 0]
                usual = median(peers)
                deviation, value = median(abs(v - usual) for v in peers), values.get((router, at, metric), 0)
                if abs(value - usual) > 5 * max(deviation, 1):
                    expected.append((router, at, metric, value, usual, deviation))
    table = spark.createDataFrame([(FIRST + timedelta(hours=at), router, "/", "GET", status, hits, 0, 0) for at, router, status, hits in rows], REQUESTS)
    found = [(r.router, int((r.hour.astimezone(timezone.utc) - FIRST).total_seconds()) // 3600, *r[2:]) for r in unusual_hours(table).collect()]
    assert sorted(found) == sorted(expected) and {700, 900, 905} <= {at for _, at, *_ in expected}
    assert 906 not in {at for _, at, *_ in expected} and unusual_hours(table.limit(0)).count() == 0
