"""Comparing the stored rollups with the raw logs, and repairing hours that differ.

An import that was lost or ran twice leaves hours whose stored requests don't match
the logs. The logs are counted again, each content once however often it was rotated,
compressed or copied, and the differing hours are replaced in all rollups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.timeutil import utc_date
from logweave.operators import parsing as PR
from logweave.operators.copies import duplicate_log_files
from logweave.operators.enrich import rollup_keys
from logweave.operators.rollups import ingest_lines
from logweave.operators.scope import Scope
from logweave.plans.joins import lookup_join
from logweave.schemas import ROLLUPS
from logweave.store.maintenance import count_rows
from logweave.store.store import RollupStore

KEY = ["hour", "router"]


def _logged(lines: DataFrame, scope: Scope) -> DataFrame:
    """Accepted lines per hour and router of the scope's hours; only these few columns are shuffled."""
    parsed = PR.parse_by_detected_format(lines.where(F.col("line") != ""), PR.detect_log_format(lines))
    dated = rollup_keys(PR.accepted(parsed)).where(scope.hour_predicate())
    once = dated.select("file", "line_no", "hour", F.col("router_key").alias("router")).dropDuplicates(["file", "line_no"])
    return once.groupBy(*KEY).agg(F.count("*").alias("log_hits"))


def store_differences(requests: DataFrame, lines: DataFrame, scope: Scope) -> DataFrame:
    """Hours and routers in which the stored request rollup and the raw logs disagree.

    Only the hours of ``scope`` count, with all routers. Returns ``hour, router,
    log_hits, stored_hits, difference``: negative for lost requests, positive
    for those stored too often; a side without any has 0.
    """
    covered = duplicate_log_files(lines).select("file")
    return _differences(requests, lookup_join(lines, covered, "file", "left_anti"), scope)


def _differences(requests: DataFrame, lines: DataFrame, scope: Scope) -> DataFrame:
    stored = requests.where(scope.hour_predicate()).groupBy(*KEY).agg(F.sum("hits").alias("stored_hits"))
    both = _logged(lines, scope).join(stored, KEY, "full")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("log_hits", "stored_hits")]
    difference = (F.col("stored_hits") - F.col("log_hits")).alias("difference")
    return both.select(*KEY, *counts).select("*", difference).where("difference != 0")


def repair_store(store: RollupStore, lines: DataFrame, networks: DataFrame | None, salt: str, scope: Scope) -> DataFrame:
    """Replace every differing hour and router in all eight rollups by a fresh count from the logs.

    The logs must be complete for the hours of ``scope``. All tables change in
    one commit, so a run that fails leaves the store as it was, and a repeated
    one finds nothing to do. Days without a difference aren't rewritten.
    Returns ``table_name, deleted, written`` in rows, for every table.
    """
    copies = duplicate_log_files(lines).select("file").persist()
    once = lookup_join(lines, copies, "file", "left_anti")
    differences = _differences(store.read("hourly_requests", with_day=True).where(_days(scope)), once, scope)
    wrong = differences.select(*KEY).persist()
    days = {d.isoformat() for (d,) in wrong.select(utc_date(F.col("hour"))).distinct().collect()}
    names = [r.table for r in ROLLUPS]
    if not days:
        wrong.unpersist()
        copies.unpersist()
        return store.spark.createDataFrame([(name, 0, 0) for name in names], "table_name string, deleted long, written long")
    result = ingest_lines(once, networks, salt)
    manifest, kept, rewritten, before = store.manifest(), {}, {}, {}
    for name in names:
        parts = manifest.tables.get(name, [])
        kept[name] = [p.only(lambda d: d not in days) for p in parts if p.days is not None]
        before[name] = store.read_parts(name, [p if p.days is None else p.only(lambda d: d in days) for p in parts])
        fresh = lookup_join(result.rollups[name], wrong, KEY, "left_semi")
        rewritten[name] = lookup_join(before[name], wrong, KEY, "left_anti").unionByName(fresh)
    staying = count_rows({name: lookup_join(df, wrong, KEY, "left_anti") for name, df in before.items()})
    sizes = count_rows(before)
    now = store.rewrite(kept, rewritten)
    held = {path for parts in kept.values() for path in (p.path for p in parts)}
    after = count_rows({name: store.read_parts(name, [p for p in now.tables.get(name, []) if p.path not in held]) for name in names})
    result.release()
    wrong.unpersist()
    copies.unpersist()
    rows = [(name, sizes[name] - staying[name], after[name] - staying[name]) for name in names]
    return store.spark.createDataFrame(rows, "table_name string, deleted long, written long")


def _days(scope: Scope):
    return F.col("day").between(F.lit(scope.start.date()), F.lit(scope.end.date()))
