"""Copies of log files, lost and doubled imports, and their repair. All log lines are made up."""

from __future__ import annotations

import os
import random
import tempfile
from datetime import date, datetime, timezone

from logweave.operators.copies import duplicate_log_files
from logweave.operators.rollups import ingest_lines
from logweave.operators.scope import Scope
from logweave.store.reconcile import store_differences

SCHEMA = "file string, line_no long, line string"


def plain_copies(rows):
    content = {}
    for file, line_no, line in set(rows):
        content.setdefault(file, {})[line_no] = line
    content = {f: [t for _, t in sorted(c.items()) if t] for f, c in content.items()}
    content = {f: c for f, c in content.items() if c}
    for file, own in content.items():
        size, best = min((-len(c), f) for f, c in content.items() if c[: len(own)] == own)
        if best != file:
            yield (file, best, len(own), -size)


def test_copies_match_a_plain_comparison(spark):
    rng = random.Random(8)
    logs = [[rng.choice("abc") for _ in range(40)] for _ in range(3)]
    files = {"whole": logs[0], "copy": logs[0], "begin": logs[0][:17], "later": logs[0][5:], "one": logs[0][:1], "swapped": [logs[0][1], logs[0][0], *logs[0][2:]],
             "longer": logs[0] + ["more"], "other": logs[1], "other.gz": logs[1], "Other": logs[1], "last": logs[2], "blank": [" "], "none": ["", ""]}
    rows = []
    for name, text in files.items():
        line_no = 0
        for line in text:
            # Line numbers may skip, and empty lines may lie between.
            line_no += rng.randint(1, 4)
            rows.append((name, line_no, line))
            if rng.random() < 0.2:
                line_no += 1
                rows.append((name, line_no, ""))
    rows += rng.sample(rows, 20)
    lines = spark.createDataFrame(rows, SCHEMA).repartition(3)
    expected = sorted(plain_copies(rows))
    assert ("copy", "longer", 40, 41) in expected and len(expected) >= 6
    for run_lines in (7, 100_000):
        assert sorted(map(tuple, duplicate_log_files(lines, run_lines).collect())) == expected
    assert duplicate_log_files(lines.limit(0)).count() == 0


def request(hour, router="web@docker", path="/", day=5):
    return f'192.0.2.{hour} - - [{day:02d}/Jan/2024:{hour:02d}:10:00 +0000] "GET {path} HTTP/1.1" 200 10 "-" "Firefox/1" 1 "{router}" "-" 5ms'


LIVE = [request(1), request(1), request(2), request(3, "-"), request(4), request(9, day=7), "no request"]
LINES = [(f, n, line) for f in ("/l/access.log.1", "/l/access.log.1.gz") for n, line in enumerate(LIVE, 1)]
SCOPE = Scope.custom(date(2024, 1, 5), date(2024, 1, 6))
AT = lambda hour, day=5: datetime(2024, 1, day, hour, tzinfo=timezone.utc)


def differences(store, lines):
    found = store_differences(store.read("hourly_requests"), lines, SCOPE).collect()
    return sorted((r.hour.astimezone(timezone.utc), *r[1:]) for r in found)
