"""First lines and rejected lines of large files, without putting all their text in order. All lines are made up."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from logweave.operators import parsing as PR
from logweave.operators.rollups import dated_rejects
from logweave.sources.logs import read_log_files

TRAEFIK = '1.2.3.4 - - [14/Nov/2026:10:00:00 +0000] "GET / HTTP/1.1" 200 5 "-" "x" 1 "web@docker" "http://a" 3ms'
COMBINED = '1.2.3.4 - - [14/Nov/2026:10:00:00 +0000] "GET / HTTP/1.1" 200 5 "-" "x"'


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_formats_come_from_the_first_filled_lines(spark):
    rng = random.Random(7)
    rows, expected = [], {}
    for n in range(30):
        numbers = sorted(rng.sample(range(1, rng.choice([12, 70, 5000])), 11))
        lines = [(f"f{n}", at, rng.choice(["", TRAEFIK, COMBINED, "junk"])) for at in numbers] + [(f"f{n}", 6000 + k, COMBINED) for k in range(rng.choice([0, 20]))]
        first = [line for _, _, line in lines if line][:10]
        votes = first.count(TRAEFIK), first.count(COMBINED)
        expected[f"f{n}"] = (*votes, "combined" if votes[1] > votes[0] else "traefik")
        rows += lines + rng.sample(lines, 5)
    found = PR.detect_log_format(spark.createDataFrame(rng.sample(rows, len(rows)), "file string, line_no long, line string"))
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected
    assert "BroadcastHashJoin" in plan_of(found)


def test_rejects_take_the_hour_before_them(spark):
    rng = random.Random(8)
    rows, expected = [], []
    for file in ("a", "b", "c"):
        hour, share = None, rng.choice([0.05, 0.5, 0.98])
        for at in sorted(rng.sample(range(1, 1500), 900)):
            if rng.random() < share:
                rows.append((file, at, f"bad {at}", None, "no_match", datetime(2000, 1, 1)))
                expected.append((file, at, f"bad {at}", "no_match", hour))
            else:
                hour = datetime(2026, 11, 14) + timedelta(hours=rng.randrange(4))
                rows.append((file, at, None, "traefik", None, hour))
    labelled = spark.createDataFrame(rng.sample(rows, len(rows)), "file string, line_no long, line string, format string, reject_reason string, hour timestamp_ntz")
    found = dated_rejects(labelled).select("file", "line_no", "line", "reason", "hour")
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_numbering_lines_moves_no_text(spark, tmp_path):
    (tmp_path / "access.log").write_text("a\n\nb\n")
    lines = read_log_files(spark, str(tmp_path))
    assert sorted(r[1:] for r in lines.collect()) == [(1, "a"), (2, ""), (3, "b")]
    assert "SortMergeJoin" not in plan_of(lines)
