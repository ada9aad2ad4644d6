"""Nearest vectors against a plain search over all pairs; all vectors are made up here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweave.llm import vector_search

SCHEMA = "id long, vector array<double>"


def plain_search(rows, queries, k):
    usable = lambda r: r[0] is not None and r[1] and all(x is not None and np.isfinite(x) for x in r[1])
    rows, found = list(filter(usable, rows)), []
    for query, vector in filter(usable, queries):
        scores = [(-sum(a * b for a, b in zip(vector, v)), i) for i, v in rows if i != query and len(v) == len(vector)]
        found += [(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def found_by(spark, rows, queries, k):
    frames = [spark.createDataFrame(r, SCHEMA).repartition(3) for r in (rows, queries)]
    return sorted(map(tuple, vector_search.nearest_vectors(*frames, k).collect()))


def test_nearest_vectors_match_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "GROUP", 20)
    rng = np.random.default_rng(5)
    rows = [(i, rng.integers(-9, 9, 40).astype(float).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(200)]  # many copies of one vector
    rows += [(2000 + i, [float(i), 1.0]) for i in range(5)] + [rows[3], rows[3]]
    rows += [(3000, None), (3001, []), (3002, [None, 1.0]), (3003, [float("nan")] * 40), (3004, [float("inf")] * 40), (None, rows[0][1])]
    queries = [r for r in rows if r[0] is None or r[0] % 5 == 0] + [rows[3], rows[3]]
    assert found_by(spark, rows, queries, 6) == plain_search(rows, queries, 6)


def test_few_survivors_are_compacted_without_loss(spark):
    """Clear clusters, so that bounds drop most pairs early; numbers too large for single precision."""
    rng = np.random.default_rng(6)
    centres = rng.integers(-3000, 3000, (8, 64))
    rows = [(i, (centres[i % 8] + rng.integers(-3, 3, 64)).astype(float).tolist()) for i in range(6000)]
    assert found_by(spark, rows, rows[:40], 5) == plain_search(rows, rows[:40], 5)


@pytest.mark.parametrize("rows, queries", [([], []), ([(1, [1.0])], []), ([], [(1, [1.0])]), ([(1, [1.0])], [(1, [1.0])])])
def test_nothing_to_find(spark, rows, queries):
    assert found_by(spark, rows, queries, 3) == []


def test_whole_steps(spark):
    rows = spark.createDataFrame([([0.5, -0.01, None, float("nan"), float("inf"), 1e300],), (None,)], "v array<double>")
    got = [r[0] for r in rows.select(vector_search.whole_steps(F.col("v"))).collect()]
    assert got == [[32.0, -1.0, None, None, None, 64e300], None]
