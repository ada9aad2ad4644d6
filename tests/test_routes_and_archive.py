"""Route patterns and the archive of expired days against plain Python. All rows are made up."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter, defaultdict
from datetime import  timezone

from logweave.plans.route_patterns import path_patterns

REQUESTS = "router string, path string, hits long, bytes long, duration long"


def settle(pages: dict[tuple, int], settled: tuple = ()) -> dict[tuple, tuple]:
    """The pattern of every page, one group of equally settled pages at a time."""
    at, out, groups = len(settled), {}, defaultdict(dict)
    hits = Counter()
    for page, n in pages.items():
        if len(page) > at:
            hits[page[at]] += n
        else:
            out[page] = settled
    for page, n in pages.items():
        if len(page) > at:
            groups[page[at] if hits[page[at]] * 100 >= hits.total() else "*"][page] = n
    for text, group in groups.items():
        out |= settle(group, (*settled, text))
    return out


def test_patterns_match_settling_by_hand(spark):
    rng = random.Random(5)
    paths = ["", "/", "//", "/a/", "/*/x", "/a/b?q=/c", "/a/b?", "/lonely/with/many/segments"]
    for _ in range(900):
        paths.append(rng.choice([f"/user/{rng.randrange(300)}/edit", f"/item/{rng.randrange(300)}", f"/{rng.choice('ab')}/{rng.randrange(2)}/", f"/{rng.randrange(9999)}/x?{rng.random()}"]))
    rows = [(rng.choice(["web", "api", "unrouted"]), p, rng.randint(1, 9), 10, rng.randint(0, 99)) for p in paths + paths[:90]]
    rows += [("web", p, 1, 1, 1) for p in paths[:8]]
    routed = [r for r in rows if r[0] != "unrouted"]
    pages = Counter()
    for _, p, hits, *_ in routed:
        pages[tuple(p.split("?")[0].split("/"))] += hits
    patterns = {page: "/".join(p) for page, p in settle(pages).items()}
    behind, sums = defaultdict(set), defaultdict(lambda: [0, 0, 0])
    for _, p, *numbers in routed:
        pattern = patterns[tuple(p.split("?")[0].split("/"))]
        behind[pattern].add(p)
        sums[pattern] = [a + b for a, b in zip(sums[pattern], numbers)]
    expected = [(p, len(behind[p]), h, b, d // h) for p, (h, b, d) in sums.items()]
    assert sorted(map(tuple, path_patterns(spark.createDataFrame(rows, REQUESTS)).collect())) == sorted(expected)
    assert {"/user/*/edit", "/item/*", "/a/0/", "/*/x"} <= set(patterns.values())
    assert path_patterns(spark.createDataFrame([], REQUESTS)).count() == 0
