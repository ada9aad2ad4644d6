"""Conversation repair against a search over all lists of edits.

All turns are made up for these tests, and so are their faults.
"""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from logweave.llm.conversations import Prices, conversation_digests, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, position int, edit string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(rows, prices):
    """Cost, edits and result by trying ever dearer lists of edits."""
    waiting, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, made = heapq.heappop(waiting)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        if at == len(rows) and last in ("", "a"):
            return cost, audit, list(made)
        fits = [r for r in ("user", "assistant") if r[0] in FOLLOWS[last]]
        steps = [(prices.insert, "I", at, r, "") for r in fits]
        if at < len(rows):
            role, text, fault = rows[at]
            steps.append((prices.delete, "D", at + 1, None, None))
            if fault not in ("blank", "duplicate"):
                extra = prices.truncated * (fault == "truncated")
                steps += [(extra, "K", at + 1, role, text)] if role and role[0] in FOLLOWS[last] else []
                steps += [(extra + prices.rerole, "R", at + 1, r, text) for r in fits]
        for price, edit, to, role, text in steps:
            heapq.heappush(waiting, (cost + price, audit + edit, to, role[0] if role else last, made + (((role, text),) if role else ())))


def expected(turns, prices):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn, role or "", text or ""))
    for conv_id, rows in conversations.items():
        rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
        seen, faulty = set(), []
        for _, role, text in rows:
            visible = re.sub("[\x20\x09-\x0d]", "", text)
            fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else ""
            seen.add((role, text))
            faulty.append((role, text, fault))
        numbers = {r[0] for r in rows if r[0] is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        count = lambda fault: sum(f == fault for _, _, f in faulty)
        illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        cost, audit, made = cheapest(faulty, prices)
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in made).encode()).hexdigest() if made else None
        yield (conv_id, gaps, count("blank"), count("duplicate"), count("truncated"), illegal, cost, audit, digest)


def made_up_turns():
    rng = random.Random(3)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    texts = ["Why?", "Because.", "so it goes", "", None, " \n", "Ends well! \t", "é ", "No. ", "x" * 300 + "."]
    turns = [(c, rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.4 else f"Line {rng.random()}.") for c in range(60) for _ in range(rng.randint(1, 9))]
    turns += [(None, 1, "user", "Nobody's."), (None, 2, "assistant", "Indeed.")]
    # One conversation holds most of all rows, and so is parsed in pieces.
    return turns + [(77, k // 2, rng.choice(roles[:5]), f"Row {k // 3}." if k % 5 else "cut") for k in range(2500)]


@pytest.mark.parametrize("prices", [Prices(), Prices(rerole=9, delete=8, insert=3, truncated=1)])
def test_repairs_are_the_cheapest(spark, prices):
    turns = made_up_turns()
    repairs = repair_conversations(spark.createDataFrame([(*t, 1, "x") for t in turns], SCHEMA).repartition(3), prices)
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repairs.turns).collect()}
    got = [(*r, digests.get(r.conv_id)) for r in repairs.totals.collect()]
    assert sorted(got, key=repr) == sorted(expected(turns, prices), key=repr)
    assert repairs.turns.columns == ["conv_id", "position", "number", "role", "text", "edit"]


def test_no_conversations(spark):
    repairs = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert repairs.turns.count() == repairs.totals.count() == conversation_digests(repairs.turns).count() == 0
