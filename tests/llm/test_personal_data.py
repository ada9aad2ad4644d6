"""Personal data against plain regular expressions; every address and number is made up or random."""

from __future__ import annotations

import random
import re
import time

from logweave.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    figures = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(f - 9 if f > 9 else f for f in figures) % 10 == 0


def plain_spans(text):
    fits = {
        "email": lambda m: True, "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
        "card": lambda m: 12 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d), "phone": lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15}
    return sorted((m.start(), k, m.end()) for k, (name, pattern) in enumerate(PLAIN.items()) for m in re.finditer(pattern, text) if fits[name](m[0]))


def test_common_kinds_match_plain_expressions(spark):
    rng = random.Random(9)
    pieces = ["a", "b.c", "@", "@", ".", "1", "25", "4111 1111 1111 1111", "+1 ", "(", ") ", "-", " ", "é", "x_y", "10.0.0.1", ".256", "a@b.co", "\n", "+49 30 1234567", "79927398713000"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 30))) for _ in range(1500)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    for row in personal_data.find_personal_data(table).collect():
        found = [(s.start, s["rank"], s.end) for s in row.spans if s.kind in personal_data.BASE]
        assert found == plain_spans(texts[row.doc_id]), texts[row.doc_id]


def test_long_runs_take_linear_time(spark):
    """Runs of a million characters would take hours in quadratic time."""
    texts = ["x" * 1_000_000 + " @ a@b.c", "1" * 1_000_000 + " 1.1", "a@b.c " * 10_000]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    begin = time.monotonic()
    sizes = {r.doc_id: len(r.text) for r in personal_data.mask_personal_data(table).collect()}
    assert sizes == {0: 1_000_000 + len(" @ [EMAIL]"), 1: len(texts[1]), 2: 8 * 10_000} and time.monotonic() - begin < 120
