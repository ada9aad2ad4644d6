"""Format changes inside log files against a search over all cuts. All lines are made up."""

from __future__ import annotations

import random
from itertools import groupby

import pytest

from logweave.operators.format_changes import FORMATS, KINDS, LINE_COSTS, STRETCH_COST, log_format_changes

COMBINED = '10.0.0.1 - - [15/Nov/2026:10:00:00 +0000] "GET /a HTTP/1.1" 200 5 "-" "curl"'
TEXTS = {"traefik": COMBINED + ' 7 "web@file" "http://10.0.0.9" 3ms', "combined": COMBINED, "other": '{"path": "/a"}'}
LINES = "file string, line_no long, line string"


def cheapest_cut(numbers: list[int], kinds: list[str]) -> list[tuple]:
    """The best cut of a file by the stated order, keeping the best one for every last format."""
    best = {}
    for number, kind in zip(numbers, kinds):
        costs = LINE_COSTS[KINDS.index(kind)]
        options = {f: [] for f in FORMATS}
        for f, cost in zip(FORMATS, costs):
            if not best:
                options[f].append((cost, 1, ((number, f),)))
            for g, (total, n, path) in best.items():
                options[f].append((total + cost, n, path) if f == g else (total + cost + STRETCH_COST, n + 1, path + ((number, f),)))
        best = {f: min(o) for f, o in options.items()}
    path = min(best.values())[2]
    out = []
    for at, (first, name) in enumerate(path):
        own = [n for n in numbers if n >= first and (at + 1 == len(path) or n < path[at + 1][0])]
        out.append((first, own[-1], name, len(own)))
    return out


@pytest.mark.parametrize("run_lines", [7, 64, 100_000])
def test_stretches_are_the_cheapest_cut(spark, run_lines):
    rng = random.Random(run_lines)
    files = {}
    for name in range(12):
        kinds = []
        while len(kinds) < 150:
            pool = rng.choice([["traefik"], ["combined"], ["other"], ["traefik", "combined"], list(KINDS)])
            kinds += [rng.choice(pool) for _ in range(rng.choice([1, 9, 10, 11, 20, 40]))]
        files[f"f{name}"] = (sorted(rng.sample(range(1, 400), len(kinds))), kinds)
    files["one"] = ([5], ["other"])
    # Ten lines of another format cost as much as a stretch of their own; the end of a file needs only one change.
    files["tie"] = (list(range(1, 51)), ["traefik"] * 40 + ["combined"] * 10)
    rows = [(f, n, TEXTS[k]) for f, (numbers, kinds) in files.items() for n, k in zip(numbers, kinds)]
    rows += rng.sample(rows, 40) + [("one", 6, ""), ("empty", 1, "")]
    rng.shuffle(rows)
    found = [tuple(r) for r in log_format_changes(spark.createDataFrame(rows, LINES), run_lines).collect()]
    assert sorted(found) == sorted((f, *s) for f, file in files.items() for s in cheapest_cut(*file))
    assert {len(list(g)) for _, g in groupby(sorted(f for f, *_ in found))} - {1}


def test_no_lines(spark):
    assert log_format_changes(spark.createDataFrame([], LINES)).count() == 0
