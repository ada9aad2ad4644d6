"""Expired days as small daily totals, so that long-term trends outlive the hourly rows."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.timeutil import day_start, ts_lit, utc_date
from logweave.operators.scope import UNROUTED
from logweave.schemas import REQUESTS_ROLLUP, ROLLUPS, VISITORS_ROLLUP
from logweave.session import checkpointed
from logweave.store.maintenance import DEFAULT_RETENTION_DAYS, retention_cutoff
from logweave.store.store import RollupStore

DAYS, LABELS = "archived_days", "archived_labels"


def _daily_totals(requests: DataFrame, visitors: DataFrame) -> DataFrame:
    """``day, router`` with summed requests and distinct visitors, of the router and of the whole day."""
    day, client = utc_date(F.col("hour")).alias("day"), F.col("ip_hash")
    sums = requests.groupBy(day, "router").agg(*[F.sum(m).alias(m) for m in REQUESTS_ROLLUP.measures])
    seen = visitors.select(day, "router", "ip_hash").distinct()
    by_router = seen.groupBy("day", "router").agg(F.count("*").alias("visitors"))
    by_day = seen.where(F.col("router") != UNROUTED).groupBy("day").agg(F.count_distinct(client).alias("day_visitors"))
    return sums.join(by_router, ["day", "router"], "full").join(by_day, "day", "left").fillna(0)


def archive_expired_days(store: RollupStore, now: datetime, days: int = DEFAULT_RETENTION_DAYS) -> DataFrame:
    """Move whole days past the retention limit from the hourly tables to the archive.

    Returns the new rows of the stored table ``archived_days``: ``day, router, hits,
    bytes, duration, visitors, day_visitors``. Daily requests by label (referrer,
    browser and so on) go to ``archived_labels``. The archive holds no visitor hashes, so
    the distinct visitors of a day can't be added up any further; ``day_visitors``
    leaves out unrouted traffic.

    Archive and deletion are one commit, and a second run finds nothing to do. Requests
    that arrive for an archived day later on become further rows of that day. Drafts of
    files whose format is still open stay in the hourly tables.
    """
    edge = retention_cutoff(now, days).date()
    before = F.col("hour") < ts_lit(day_start(edge))
    manifest = store.manifest()
    expired, kept, rewritten = {}, {}, {}
    for name in (r.table for r in ROLLUPS):
        parts = manifest.tables.get(name, [])
        given = [p for p in parts if p.days is None]
        own = [p.only(lambda d: d < edge.isoformat()) for p in parts if p.days is not None and not p.draft]
        expired[name] = store.read_parts(name, [*given, *own]).where(before)
        kept[name] = [p if p.draft else p.only(lambda d: d >= edge.isoformat()) for p in parts if p.days is not None]
        if given:
            rewritten[name] = store.read_parts(name, given).where(F.coalesce(~before, F.lit(True)))
    totals = checkpointed(_daily_totals(expired[REQUESTS_ROLLUP.table], expired[VISITORS_ROLLUP.table]))
    midnight = F.col("day").cast("timestamp").alias("hour")
    labels = checkpointed(reduce(DataFrame.unionByName, [
        expired[r.table].groupBy(utc_date(F.col("hour")).alias("day"), "router", F.lit(r.table).alias("source"), F.col(r.labels[0]).alias("label"))
        .agg(F.sum("hits").alias("hits")) for r in ROLLUPS if r not in (REQUESTS_ROLLUP, VISITORS_ROLLUP)]))
    if not (totals.isEmpty() and labels.isEmpty()):
        archive = {DAYS: totals.withColumn("hour", midnight), LABELS: labels.withColumn("hour", midnight)}
        store.rewrite(kept | {name: manifest.tables.get(name, []) for name in archive}, rewritten | archive)
    return totals
