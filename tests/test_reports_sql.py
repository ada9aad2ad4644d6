"""Each report with reference SQL returns the same rows, in the same order, as DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from logweave import jobs as J
from logweave.plans.sql import reference_sql

from .conftest import rows_equal

SQL = reference_sql()
TABLES = ("access_lines", "hourly_requests", "hourly_visitors", "hourly_referrers", "hourly_agents", "hourly_browsers",
          "hourly_systems", "hourly_latency", "hourly_countries")


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_reference_sql(spark, sf001, duck, name):
    expected = duck.execute(SQL[name]).fetchall()
    got = getattr(J, name)(spark, sf001).collect()
    ordered = "ORDER BY" in SQL[name]
    assert rows_equal(got, expected, ordered=ordered), f"{name}: {got[:3]} != {expected[:3]}"
