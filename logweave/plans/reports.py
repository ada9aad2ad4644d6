"""Reports over the hourly rollups: traffic, content, status, audience,
latency and security.

Every report takes rollup DataFrames and a ``Scope`` and returns a lazy
DataFrame; nothing is collected. Repeated keys in the store simply add, so
reports work on merged and unmerged stores alike (except where a report
says it merges first).

Conventions:

- ``hits``, ``bytes`` are sums; ``avg_ms`` is ``sum(duration) div sum(hits)``,
  an integer truncated toward zero, 0 without hits.
- Shares are ``hits / total * 100`` as doubles. The total is a one-row
  aggregate cross-joined back, so no report funnels its groups through one
  task with an unpartitioned window.
- Top-k is ``orderBy(metric desc, key asc).limit(k)``, which Spark runs as a
  per-partition top-k followed by a merge. String keys compare by code point.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from logweave.functions import labels as L
from logweave.functions import web as W
from logweave.functions.timeutil import ts_lit, utc_date, utc_hour_of_day
from logweave.operators.scope import UNROUTED, Scope

DEFAULT_K = 10
COUNTRY_K = 20
ALT_STATUS_K = 5
MIN_SLOW_HITS = 5
EXAMPLES_PER_THREAT = 3

MOBILE_OS = ("iOS", "Android")
DESKTOP_OS = ("Windows", "macOS", "Linux", "ChromeOS")


# ----------------------------------------------------------------- helpers

def avg_ms(duration: Column, hits: Column) -> Column:
    """Integer mean latency, ``duration div hits`` (truncated toward zero); 0 without hits."""
    return F.when(hits == 0, F.lit(0).cast("bigint")).otherwise(
        F.call_function("div", duration.cast("bigint"), hits.cast("bigint"))
    )


def with_share(grouped: DataFrame, value: str = "hits", out: str = "pct") -> DataFrame:
    """Adds ``out = value / total * 100`` over all rows of ``grouped``."""
    total = grouped.agg(F.sum(value).alias("_share_total"))
    share = F.when(
        F.col("_share_total") > 0, F.col(value).cast("double") / F.col("_share_total").cast("double") * F.lit(100.0)
    ).otherwise(F.lit(0.0))
    return grouped.crossJoin(F.broadcast(total)).withColumn(out, share).drop("_share_total")


def _hits_by(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("hits").alias("hits"))


def _path_measures(df: DataFrame, key: str = "path") -> DataFrame:
    return df.groupBy(key).agg(
        F.sum("hits").alias("hits"),
        F.sum("bytes").alias("bytes"),
        F.sum("duration").alias("_dur"),
    ).withColumn("avg_ms", avg_ms(F.col("_dur"), F.col("hits")))


def top_k(df: DataFrame, metric: str, key: str | Sequence[str], k: int) -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    return df.orderBy(F.desc(metric), *[F.asc(c) for c in keys]).limit(k)


def _day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", utc_date(F.col("hour")))


def _breakdown(df: DataFrame, scope: Scope, key: str, time_only: bool = False) -> DataFrame:
    g = _hits_by(scope.where(df, time_only), key)
    return with_share(g).orderBy(F.desc("hits"), F.asc(key)).select(key, "hits", "pct")


# ------------------------------------------------------------------ traffic

def requests_hourly(requests: DataFrame, scope: Scope) -> DataFrame:
    """Hits per UTC hour with rows in scope, ascending."""
    return _hits_by(scope.where(requests), "hour").orderBy("hour").select("hour", "hits")


def requests_daily(requests: DataFrame, scope: Scope) -> DataFrame:
    """Hits per UTC day with rows in scope, ascending."""
    return _hits_by(_day(scope.where(requests)), "day").orderBy("day").select("day", "hits")


def visitors_hourly(visitors: DataFrame, scope: Scope) -> DataFrame:
    """Distinct visitor hashes per hour, across routers."""
    return (
        scope.where(visitors)
        .groupBy("hour")
        .agg(F.count_distinct("ip_hash").alias("visitors"))
        .orderBy("hour")
    )


def visitors_daily(visitors: DataFrame, scope: Scope) -> DataFrame:
    """Distinct visitor hashes per day, counted over the day (not summed from hours)."""
    return (
        _day(scope.where(visitors))
        .groupBy("day")
        .agg(F.count_distinct("ip_hash").alias("visitors"))
        .orderBy("day")
    )


def total_stats(requests: DataFrame, visitors: DataFrame, scope: Scope) -> DataFrame:
    """One row: hits, distinct visitors, bytes and avg_ms; zeros when empty."""
    r = scope.where(requests).agg(
        F.coalesce(F.sum("hits"), F.lit(0)).cast("bigint").alias("hits"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        F.coalesce(F.sum("duration"), F.lit(0)).cast("bigint").alias("_dur"),
    )
    v = scope.where(visitors).agg(F.count_distinct("ip_hash").cast("bigint").alias("visitors"))
    return r.crossJoin(v).select("hits", "visitors", "bytes", avg_ms(F.col("_dur"), F.col("hits")).alias("avg_ms"))


def router_list(requests: DataFrame) -> DataFrame:
    """Every non-empty router name in the store, ascending ('unrouted' included)."""
    return requests.select("router").where(F.col("router") != "").distinct().orderBy("router")


def requests_by_hour_of_day(requests: DataFrame, scope: Scope) -> DataFrame:
    g = _hits_by(scope.where(requests).withColumn("hour_of_day", utc_hour_of_day(F.col("hour"))), "hour_of_day")
    return with_share(g).orderBy("hour_of_day").select("hour_of_day", "hits", "pct")


def visitors_by_hour_of_day(visitors: DataFrame, scope: Scope) -> DataFrame:
    return (
        scope.where(visitors)
        .withColumn("hour_of_day", utc_hour_of_day(F.col("hour")))
        .groupBy("hour_of_day")
        .agg(F.count_distinct("ip_hash").alias("visitors"))
        .orderBy("hour_of_day")
    )


def bandwidth_daily(requests: DataFrame, scope: Scope) -> DataFrame:
    return (
        _day(scope.where(requests)).groupBy("day").agg(F.sum("bytes").alias("bytes")).orderBy("day")
    )


def bandwidth_hourly(requests: DataFrame, scope: Scope) -> DataFrame:
    return scope.where(requests).groupBy("hour").agg(F.sum("bytes").alias("bytes")).orderBy("hour")


def traffic_overlay(requests: DataFrame, visitors: DataFrame, scope: Scope) -> DataFrame:
    """Daily hits with the day's distinct visitors (0 if none) beside them."""
    hits = _hits_by(_day(scope.where(requests)), "day")
    vis = _day(scope.where(visitors)).groupBy("day").agg(F.count_distinct("ip_hash").alias("visitors"))
    return (
        hits.join(vis, "day", "left")
        .select("day", "hits", F.coalesce(F.col("visitors"), F.lit(0)).cast("bigint").alias("visitors"))
        .orderBy("day")
    )


def hourly_traffic_overlay(requests: DataFrame, visitors: DataFrame, scope: Scope) -> DataFrame:
    """Hits with distinct visitors beside them, per UTC hour and per hour of day.

    ``grain`` is 'hour' or 'hour_of_day'; ``period`` the hour in ISO form, or
    '0' to '23'. Periods without requests have no row.
    """
    grains = F.explode(F.array(
        F.struct(F.lit("hour").alias("grain"), F.date_format("hour", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("period")),
        F.struct(F.lit("hour_of_day").alias("grain"), F.hour("hour").cast("string").alias("period"))))
    keys = ["grain", "period"]
    hits = scope.where(requests).groupBy("hour").agg(F.sum("hits").alias("hits")).select("hits", grains.alias("g"))
    hits = hits.groupBy("g.grain", "g.period").agg(F.sum("hits").alias("hits"))
    seen = scope.where(visitors).select("hour", "ip_hash").distinct().select("ip_hash", grains.alias("g"))
    seen = seen.groupBy("g.grain", "g.period").agg(F.count_distinct("ip_hash").alias("visitors"))
    return hits.join(seen, keys, "left").select(*keys, "hits", F.coalesce("visitors", F.lit(0)).cast("bigint").alias("visitors")).orderBy(*keys)


def time_range_totals(requests: DataFrame, now: datetime, custom_start: date, custom_end: date) -> DataFrame:
    """The four dashboard ranges resolved against ``now``, with routed hits in each.

    One pass over the hours from the first start to the last end computes all four sums.
    """
    scopes = [(name, Scope.preset(name, now, custom_start, custom_end)) for name in ("today", "7d", "30d", "custom")]
    widest = Scope(min(s.start for _, s in scopes), max(s.end for _, s in scopes))
    sums = widest.where(requests).agg(
        *[
            F.coalesce(F.sum(F.when(s.hour_predicate(), F.col("hits"))), F.lit(0)).cast("bigint").alias(f"h{i}")
            for i, (_, s) in enumerate(scopes)
        ]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("range_name"),
                ts_lit(s.start).alias("from_hour"),
                ts_lit(s.end).alias("to_hour"),
                F.col(f"h{i}").alias("hits"),
            )
            for i, (name, s) in enumerate(scopes)
        ]
    )
    return sums.select(F.inline(rows))


# ------------------------------------------------------------------ content

def top_paths(requests: DataFrame, scope: Scope, k: int = DEFAULT_K) -> DataFrame:
    g = _path_measures(scope.where(requests))
    return top_k(g, "hits", "path", k).select("path", "hits", "avg_ms", "bytes")


def top_referrers(referrers: DataFrame, scope: Scope, k: int = DEFAULT_K) -> DataFrame:
    return top_k(_hits_by(scope.where(referrers), "referrer"), "hits", "referrer", k).select("referrer", "hits")


def top_not_found(requests: DataFrame, scope: Scope, k: int = DEFAULT_K) -> DataFrame:
    g = _path_measures(scope.where(requests).where(F.col("status") == 404))
    return top_k(g, "hits", "path", k).select("path", "hits", "avg_ms", "bytes")


PAGE_SORT_KEYS = ("path", "bytes", "avg_ms")


def paths_page(requests: DataFrame, scope: Scope, page: int = 1, size: int = 25, sort: str = "hits",
               order: str = "desc") -> DataFrame:
    """One page (1-based) of the path table with total paths and pages.

    ``sort`` is 'path', 'bytes', 'avg_ms' or anything else for hits; the order
    is descending unless ``order == 'asc'``; ties by path ascending.
    """
    if size <= 0:
        raise ValueError(f"page size must be positive, got {size}")
    page = max(int(page), 1)
    key = sort if sort in PAGE_SORT_KEYS else "hits"
    g = _path_measures(scope.where(requests)).select("path", "hits", "avg_ms", "bytes")
    direction = F.asc(key) if order == "asc" else F.desc(key)
    ordering = [direction] if key == "path" else [direction, F.asc("path")]
    rows = g.orderBy(*ordering).offset((page - 1) * size).limit(size)
    totals = g.agg(F.count(F.lit(1)).cast("bigint").alias("total_count")).withColumn(
        "total_pages", F.ceil(F.col("total_count") / F.lit(size)).cast("bigint")
    )
    return rows.crossJoin(F.broadcast(totals)).orderBy(*ordering)


def merge_rows(df: DataFrame, key: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Rows with equal ``key`` merged by adding ``measures``."""
    return df.groupBy(*key).agg(*[F.sum(m).alias(m) for m in measures])


def paths_summary(requests: DataFrame, scope: Scope) -> DataFrame:
    """One row: hits, bytes, avg_ms and min/max of per-entry means over merged entries."""
    merged = merge_rows(
        scope.where(requests), ["hour", "router", "path", "method", "status"], ["hits", "bytes", "duration"]
    )
    entry_ms = F.when(F.col("hits") != 0, avg_ms(F.col("duration"), F.col("hits")))
    agg = merged.agg(
        F.coalesce(F.sum("hits"), F.lit(0)).cast("bigint").alias("hits"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        F.coalesce(F.sum("duration"), F.lit(0)).cast("bigint").alias("_dur"),
        F.coalesce(F.min(entry_ms), F.lit(0)).cast("bigint").alias("min_ms"),
        F.coalesce(F.max(entry_ms), F.lit(0)).cast("bigint").alias("max_ms"),
    )
    return agg.select("hits", "bytes", avg_ms(F.col("_dur"), F.col("hits")).alias("avg_ms"), "min_ms", "max_ms")


def path_drilldown(requests: DataFrame, scope: Scope, path: str) -> DataFrame:
    g = (
        scope.where(requests)
        .where(F.col("path") == path)
        .groupBy("method", "status")
        .agg(F.sum("hits").alias("hits"), F.sum("bytes").alias("bytes"), F.sum("duration").alias("_dur"))
    )
    return g.select("method", "status", "hits", "bytes", avg_ms(F.col("_dur"), F.col("hits")).alias("avg_ms")).orderBy(
        F.desc("hits"), "method", "status"
    )


def _daily_trend(daily: DataFrame) -> DataFrame:
    """``path, trend``: hits per day in date order, from ``path, day, hits`` rows."""
    return daily.groupBy("path").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("day", "hits"))), lambda x: x["hits"]).alias("trend")
    )


def path_daily_trends(requests: DataFrame, scope: Scope, paths: Sequence[str]) -> DataFrame:
    """Per listed path with rows in scope, its daily hits in day order (gaps not filled).

    A trend holds at most one entry per day of the scope.
    """
    if not paths:
        return requests.sparkSession.createDataFrame(
            [], StructType([StructField("path", requests.schema["path"].dataType), StructField("trend", ArrayType(LongType()))])
        )
    daily = _hits_by(_day(scope.where(requests).where(F.col("path").isin(*paths))), "path", "day")
    return _daily_trend(daily).orderBy("path")


# ------------------------------------------------------------------ status

def status_classes(requests: DataFrame, scope: Scope) -> DataFrame:
    g = _hits_by(scope.where(requests).withColumn("status_class", W.status_class(F.col("status"))), "status_class")
    return g.orderBy("status_class").select("status_class", "hits")


def status_codes(requests: DataFrame, scope: Scope) -> DataFrame:
    g = _hits_by(scope.where(requests), "status").withColumn("status_class", W.status_class(F.col("status")))
    return with_share(g).orderBy(F.desc("hits"), "status").select("status", "status_class", "hits", "pct")


def status_class_drilldown(requests: DataFrame, scope: Scope, status_class: str) -> DataFrame:
    """Codes within one class ('2xx' to '5xx') with their share of the class."""
    if status_class not in W.STATUS_CLASSES:
        raise ValueError(f"status class must be one of {W.STATUS_CLASSES}, got {status_class!r}")
    low = int(status_class[0]) * 100
    g = _hits_by(scope.where(requests).where(F.col("status").between(low, low + 99)), "status")
    return (
        with_share(g)
        .withColumn("status_class", F.lit(status_class))
        .orderBy(F.desc("hits"), "status")
        .select("status", "status_class", "hits", "pct")
    )


def _check_code(code: int) -> None:
    if not 100 <= code <= 599:
        raise ValueError(f"status code must be within 100-599, got {code}")


def status_code_paths(requests: DataFrame, scope: Scope, code: int, k: int = DEFAULT_K) -> DataFrame:
    _check_code(code)
    g = _path_measures(scope.where(requests).where(F.col("status") == code))
    return top_k(g, "hits", "path", k).select("path", "hits", "bytes", "avg_ms")


def path_alternate_statuses(requests: DataFrame, scope: Scope, path: str, exclude: int,
                            k: int = ALT_STATUS_K) -> DataFrame:
    g = _hits_by(
        scope.where(requests).where((F.col("path") == path) & (F.col("status") != exclude)), "status"
    )
    return top_k(g, "hits", "status", k).select("status", "hits")


def status_code_methods(requests: DataFrame, scope: Scope, code: int) -> DataFrame:
    g = _hits_by(scope.where(requests).where(F.col("status") == code), "method")
    return with_share(g).orderBy(F.desc("hits"), "method").select("method", "hits", "pct")


def method_breakdown(requests: DataFrame, scope: Scope) -> DataFrame:
    return _breakdown(requests, scope, "method")


# ----------------------------------------------------------------- audience

def agent_category_breakdown(agents: DataFrame, scope: Scope) -> DataFrame:
    return _breakdown(agents, scope, "category")


def browser_breakdown(browsers: DataFrame, scope: Scope) -> DataFrame:
    return _breakdown(browsers, scope, "browser")


def os_breakdown(systems: DataFrame, scope: Scope) -> DataFrame:
    return _breakdown(systems, scope, "os")


def country_breakdown(countries: DataFrame, scope: Scope, k: int = COUNTRY_K) -> DataFrame:
    """Top ``k`` countries; shares are within those ``k``."""
    top = top_k(_hits_by(scope.where(countries), "country"), "hits", "country", k)
    return with_share(top).orderBy(F.desc("hits"), "country").select("country", "hits", "pct")


def cumulative_share(breakdown: DataFrame, key: str) -> DataFrame:
    """Adds running ``start_pct``/``end_pct`` to a small ordered breakdown.

    Integer hits are summed first and divided last, so the final end is
    exactly 100 and each start equals the previous end; all 0 when the total
    is 0. The running window spans the breakdown's rows only (one per label).
    """
    w = Window.orderBy(F.desc("hits"), F.asc(key)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = breakdown.agg(F.sum("hits").alias("_t"))
    df = breakdown.select(key, "hits").crossJoin(F.broadcast(total)).withColumn("_r", F.sum("hits").over(w))
    t = F.col("_t").cast("double")
    pct = lambda v: F.when(F.col("_t") > 0, v.cast("double") / t * F.lit(100.0)).otherwise(F.lit(0.0))
    return df.select(
        key,
        "hits",
        pct(F.col("hits")).alias("pct"),
        pct(F.col("_r") - F.col("hits")).alias("start_pct"),
        pct(F.col("_r")).alias("end_pct"),
    ).orderBy(F.desc("hits"), F.asc(key))


def browser_cumulative_share(browsers: DataFrame, scope: Scope) -> DataFrame:
    return cumulative_share(_hits_by(scope.where(browsers), "browser"), "browser")


def device_split(systems: DataFrame, scope: Scope) -> DataFrame:
    """One row: mobile and desktop hits and shares; other systems left out."""
    s = scope.where(systems).agg(
        F.coalesce(F.sum(F.when(F.col("os").isin(*MOBILE_OS), F.col("hits"))), F.lit(0)).cast("bigint").alias("mobile_hits"),
        F.coalesce(F.sum(F.when(F.col("os").isin(*DESKTOP_OS), F.col("hits"))), F.lit(0)).cast("bigint").alias("desktop_hits"),
    )
    total = (F.col("mobile_hits") + F.col("desktop_hits")).cast("double")
    pct = lambda c: F.when(total > 0, F.col(c).cast("double") / total * F.lit(100.0)).otherwise(F.lit(0.0))
    return s.select("mobile_hits", "desktop_hits", pct("mobile_hits").alias("mobile_pct"), pct("desktop_hits").alias("desktop_pct"))


def bot_vs_human(agents: DataFrame, scope: Scope) -> DataFrame:
    """Categories with their bot flag and the bot and human totals on every row."""
    g = _hits_by(scope.where(agents, time_only=True), "category").withColumn("is_bot", L.is_bot_category(F.col("category")))
    totals = g.agg(
        F.coalesce(F.sum(F.when(~F.col("is_bot"), F.col("hits"))), F.lit(0)).cast("bigint").alias("human_hits"),
        F.coalesce(F.sum(F.when(F.col("is_bot"), F.col("hits"))), F.lit(0)).cast("bigint").alias("bot_hits"),
    )
    return (
        g.crossJoin(F.broadcast(totals))
        .select("category", "is_bot", "hits", "human_hits", "bot_hits")
        .orderBy(F.desc("hits"), "category")
    )


def bot_breakdown(agents: DataFrame, scope: Scope) -> DataFrame:
    bots = _hits_by(scope.where(agents, time_only=True), "category").where(L.is_bot_category(F.col("category")))
    return with_share(bots).orderBy(F.desc("hits"), "category").select("category", "hits", "pct")


# ------------------------------------------------------------------ latency

def _bucket_hits(latency: DataFrame, scope: Scope) -> DataFrame:
    g = _hits_by(scope.where(latency), "bucket").withColumn("_rank", W.bucket_rank(F.col("bucket")))
    return g.where(F.col("_rank") > 0)


def latency_histogram(latency: DataFrame, scope: Scope) -> DataFrame:
    return with_share(_bucket_hits(latency, scope)).orderBy("_rank").select("bucket", "hits", "pct")


PERCENTILES = (("p50", 0.50), ("p95", 0.95), ("p99", 0.99))


def latency_percentiles(latency: DataFrame, scope: Scope) -> DataFrame:
    """p50, p95 and p99 as bucket representative values; zeros when empty.

    For each p the threshold is ``floor(total * p)``; the answer is the first
    non-empty bucket, fastest first, whose running hits reach it. The running
    sum spans at most the six bucket rows.
    """
    b = _bucket_hits(latency, scope)
    w = Window.orderBy("_rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = b.agg(F.sum("hits").alias("_total"))
    run = b.crossJoin(F.broadcast(total)).withColumn("_run", F.sum("hits").over(w))
    aggs = []
    for name, p in PERCENTILES:
        thr = F.floor(F.col("_total").cast("double") * F.lit(p))
        rank = F.min(F.when(F.col("_run") >= thr, F.col("_rank")))
        value = F.when(rank.isNull(), F.lit(0)).otherwise(W.bucket_representative(rank))
        aggs.append(value.cast("bigint").alias(name))
    return run.agg(*aggs)


def latency_series(requests: DataFrame, scope: Scope, daily: bool = True) -> DataFrame:
    """Request-weighted mean latency per UTC day (or hour)."""
    period = "day" if daily else "hour"
    df = _day(scope.where(requests)) if daily else scope.where(requests)
    g = df.groupBy(period).agg(F.sum("duration").alias("_d"), F.sum("hits").alias("_h"))
    return g.select(period, avg_ms(F.col("_d"), F.col("_h")).alias("avg_ms")).orderBy(period)


def slowest_paths(requests: DataFrame, scope: Scope, k: int = DEFAULT_K, min_hits: int = MIN_SLOW_HITS) -> DataFrame:
    g = _path_measures(scope.where(requests).where(F.col("hits") != 0)).where(F.col("hits") >= min_hits)
    return top_k(g, "avg_ms", "path", k).select("path", "hits", "avg_ms", "bytes")


# ----------------------------------------------------------------- security

def unrouted_hourly(requests: DataFrame, scope: Scope) -> DataFrame:
    df = requests.where(scope.hour_predicate() & (F.col("router") == UNROUTED))
    return _hits_by(df, "hour").orderBy("hour").select("hour", "hits")


def top_probed_paths(requests: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Most requested unrouted paths over all stored history."""
    g = _path_measures(requests.where(F.col("router") == UNROUTED))
    return top_k(g, "hits", "path", k).select("path", "hits", "avg_ms")


def top_scanners(scanners: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Unrouted client hashes ranked by distinct active hours, over all history."""
    g = (
        scanners.where(F.col("router") == UNROUTED)
        .groupBy("ip_hash")
        .agg(F.count_distinct("hour").cast("bigint").alias("active_hours"))
    )
    return top_k(g, "active_hours", "ip_hash", k).select("ip_hash", "active_hours")


THREAT_MODES = ("traefik", "combined")


def threat_patterns(requests: DataFrame, scope: Scope, mode: str = "traefik") -> DataFrame:
    """Probing requests by threat category with shares and three example paths.

    ``mode`` 'traefik' reads unrouted rows; 'combined' (no routers) reads
    rows with status >= 400. Examples are the category's three smallest
    distinct paths, kept whole.
    """
    if mode not in THREAT_MODES:
        raise ValueError(f"threat mode must be one of {THREAT_MODES}, got {mode!r}")
    probing = F.col("router") == UNROUTED if mode == "traefik" else F.col("status") >= 400
    paths = _hits_by(scope.where(requests, time_only=True).where(probing), "path").withColumn(
        "category", W.threat_category(F.col("path"))
    )
    hits = _hits_by(paths, "category")
    w = Window.partitionBy("category").orderBy("path")
    examples = (
        paths.select("category", "path")
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= EXAMPLES_PER_THREAT)
        .groupBy("category")
        .agg(F.sort_array(F.collect_list("path")).alias("examples"))
    )
    return (
        with_share(hits)
        .join(examples, "category", "left")
        .select("category", "hits", "pct", "examples")
        .orderBy(F.desc("hits"), "category")
    )


def error_trends(requests: DataFrame, scope: Scope) -> DataFrame:
    df = _day(scope.where(requests, time_only=True).where(F.col("status").between(500, 599)))
    return _hits_by(df, "day").orderBy("day").select("day", "hits")


def error_paths(requests: DataFrame, scope: Scope, k: int = DEFAULT_K) -> DataFrame:
    g = _path_measures(scope.where(requests, time_only=True).where(F.col("status").between(500, 599)))
    return top_k(g, "hits", "path", k).select("path", "hits", "avg_ms", "bytes")


# -------------------------------------------------------------- store audits

def approx_daily_visitors(visitors: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct visitor hashes per UTC day (HyperLogLog++), all history.

    Mergeable sketches make this cheap for long ranges; with ``rsd=0.01`` the
    estimate stays well within 5% of the exact count.
    """
    return (
        _day(visitors)
        .groupBy("day")
        .agg(F.approx_count_distinct("ip_hash", rsd).cast("double").alias("visitors_estimate"))
        .orderBy("day")
    )


def rollup_consistency_audit(requests: DataFrame, agents: DataFrame, browsers: DataFrame, systems: DataFrame,
                             latency: DataFrame) -> DataFrame:
    """(hour, router) pairs where the five request-counting rollups disagree.

    The five tables are stacked and summed in one aggregation on
    ``(hour, router)`` instead of four joins.
    """
    names = ("requests_hits", "agents_hits", "browsers_hits", "systems_hits", "latency_hits")
    parts = [requests, agents, browsers, systems, latency]
    stacked = None
    for i, df in enumerate(parts):
        part = df.select("hour", "router", F.lit(i).alias("_src"), F.col("hits").cast("bigint").alias("hits"))
        stacked = part if stacked is None else stacked.unionByName(part)
    sums = stacked.groupBy("hour", "router").agg(
        *[F.coalesce(F.sum(F.when(F.col("_src") == i, F.col("hits"))), F.lit(0)).cast("bigint").alias(n)
          for i, n in enumerate(names)]
    )
    first = F.col(names[0])
    agree = F.lit(True)
    for n in names[1:]:
        agree = agree & (F.col(n) == first)
    return sums.where(~agree).select("hour", "router", *names).orderBy("hour", "router")
