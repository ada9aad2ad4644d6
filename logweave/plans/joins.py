"""Joins of a large table with a table that holds each key once.

Adaptive execution picks the strategy from the sizes it measures: a small
lookup side is broadcast, so a hot key of the large side isn't shuffled; for a
larger one it splits the partitions of hot keys. Nothing is counted beforehand.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def lookup_join(large: DataFrame, small: DataFrame, on: str | Sequence[str], how: str = "left") -> DataFrame:
    """``large.join(small, on, how)`` for joins that keep or filter the rows of ``large``."""
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"unsupported lookup join type {how!r}")
    return large.join(small, [on] if isinstance(on, str) else list(on), how)
