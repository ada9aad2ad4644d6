"""Redirect targets and scanner campaigns against comparing all pairs. All rows are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from logweave.plans.campaigns import scanner_campaigns
from logweave.plans.live_pages import LONG, closest_live_pages, meeting_points, rarest_first

REQUESTS = "router string, path string, status int, hits long"


def sequences(page: str) -> set[str]:
    text = "".join(c.lower() if c.isascii() else c for c in page)
    return {text[k:k + 3] for k in range(len(text) - 2)}


def test_targets_are_the_most_similar_live_pages(spark):
    rng = random.Random(3)
    words = ["shop", "Blog", "über", "item", "page", "archiv", "news", "a", "x1", "😀😀", "2024"]
    path = lambda: "/" + "/".join(rng.choice(words) + rng.choice(["", "", str(rng.randrange(30))]) for _ in range(rng.randint(1, 4)))
    rows = [(rng.choice(["web", "web", "unrouted"]), path() + rng.choice(["", "?q=1"]), rng.choice([200, 301, 404, 404, 404, 500]), rng.randint(1, 9)) for _ in range(600)]
    rows += [("web", "/", 200, 1), ("web", "/q", 404, 2), ("web", "", 404, 1), ("web", "/zzzzzz", 404, 3), ("web", "/SHOP/Item", 200, 1), ("web", "/shop/item", 200, 1)]
    pages = defaultdict(Counter)
    for router, p, status, hits in rows:
        if router != "unrouted":
            pages[p.split("?")[0]][status] += hits
    live = [p for p, s in pages.items() if s[200]]
    expected = []
    for page, seen in pages.items():
        if seen[404] and not seen[200] and not seen[301]:
            rated = [(-len(sequences(page) & sequences(t)) / len(sequences(page) | sequences(t) or {""}), t) for t in live]
            unlike, target = min(rated)
            expected.append((page, seen[404], target, -unlike) if unlike <= -0.5 else (page, seen[404], "/", 0.0))
    found = closest_live_pages(spark.createDataFrame(rows, REQUESTS))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert len({likeness for *_, likeness in expected}) > 5
    assert closest_live_pages(spark.createDataFrame([], REQUESTS)).count() == 0


def test_long_and_short_pages_meet_too(spark):
    rng = random.Random(5)
    texts = ["/ab", "/abc", "/aaaaaa"] + ["/" + "".join(rng.choice("abcdefgh") for _ in range(n)) for n in (LONG - 5, LONG, LONG + 4, 2 * LONG, 150)]
    changed = {text: [text.upper(), text + "b", text[:-1], text[:len(text) * 3 // 4], text + text[1:len(text) // 2][::-1]] for text in texts}
    live = [page for pages in changed.values() for page in pages if page not in texts]
    expected = []
    for page in texts:
        unlike, target = min((-len(sequences(page) & sequences(t)) / len(sequences(page) | sequences(t) or {""}), t) for t in live)
        expected.append((page, 1, target, -unlike) if unlike <= -0.5 else (page, 1, "/", 0.0))
    rows = [("web", page, 404, 1) for page in texts] + [("web", page, 200, 1) for page in live]
    assert sorted(map(tuple, closest_live_pages(spark.createDataFrame(rows, REQUESTS)).collect())) == sorted(expected)


def test_pages_of_one_section_are_hardly_compared(spark):
    rng = random.Random(6)
    rows = [(f"/static/js/app.{rng.randrange(16**8):08x}.js", n >= 100) for n in range(3100)]
    pages = rarest_first(spark.createDataFrame(rows, "page string, live boolean"))
    missing, live = (meeting_points(pages.where(pages.live == served), 50, not served).select("key", "page") for served in (False, True))
    assert missing.join(live.withColumnRenamed("page", "target"), "key").count() < 100 * 3000 // 20


def test_campaigns_are_chains_of_alike_clients(spark):
    rng = random.Random(4)
    probes = {}
    for group in range(6):
        base = [f"/g{group}/{k}.php" for k in range(rng.choice([3, 5, 10, 20]))]
        for n in range(12):
            own = set(rng.sample(base, rng.randint(max(1, len(base) - 3), len(base)))) | {f"/own{rng.randrange(99)}" for _ in range(rng.randint(0, 2))}
            probes[f"{rng.randrange(16**6):06x}"] = own | {"/.env"}
    probes |= {"few1": {"/.env", "/a"}, "few2": {"/.env", "/a"}, "alone": {"/p", "/q", "/r"}}
    rows = [("", client, path + rng.choice(["", "?x"])) for client, paths in probes.items() for path in paths for _ in range(rng.randint(1, 2))]
    rows += [("web", "alone", "/g0/1.php"), ("web", "human", "/")]
    campaign = {c: c for c, paths in probes.items() if len(paths) >= 3}
    for _ in campaign:
        for a in campaign:
            for b in campaign:
                if len(probes[a] & probes[b]) * 5 >= len(probes[a] | probes[b]) * 4:
                    campaign[a] = campaign[b] = min(campaign[a], campaign[b])
    sizes, requests = Counter(campaign.values()), Counter(client for router, client, _ in rows if not router)
    expected = [(c, name, sizes[name], len(probes[c]), requests[c]) for c, name in campaign.items() if sizes[name] > 1]
    table = "router string, ip_hash string, path string"
    assert sorted(map(tuple, scanner_campaigns(spark.createDataFrame(rows, table)).collect())) == sorted(expected)
    assert len(set(sizes.values())) > 3
    assert scanner_campaigns(spark.createDataFrame([], table)).count() == 0
