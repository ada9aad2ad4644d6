"""Composite panels and pages built from several reports.

Small sides (a top-k list, a one-row total) are joined by broadcast; their
size is bounded by ``k`` or is one row, so no size check is needed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from logweave.operators.scope import Scope
from logweave.plans import reports as R

# Characters the redirect regex escapes with a backslash.
REGEX_SPECIALS = r".?+*{}[]()|^$\\"

# Change beyond which a compared metric counts as up or down, in percent.
DIRECTION_THRESHOLD_PCT = 0.5


# ----------------------------------------------------------- redirect rules

def apache_redirect_rule(path: Column) -> Column:
    """``Redirect 301 <path> /`` for paths starting with '/', else ''."""
    return F.when(path.startswith("/"), F.concat(F.lit("Redirect 301 "), path, F.lit(" /"))).otherwise(F.lit(""))


def traefik_redirect_rule(path: Column) -> Column:
    """A Traefik redirectRegex middleware sending ``path`` to the site root.

    The regex backslash-escapes ``. ? + * { } [ ] ( ) | ^ $ \\`` and nothing
    else; it is written inside double quotes as is, so ``\\.`` appears in the
    YAML text unchanged even though it is not a valid YAML escape. The name
    is the path without its first '/', lower-cased, with every character
    outside ``a-z0-9-`` replaced by '_', or 'root' when nothing is left. Paths
    come from clients: the rules are text to review, never to apply blindly.
    """
    escaped = F.regexp_replace(path, r"([.?+*{}\[\]()|^$\\])", r"\\$1")
    name = F.regexp_replace(F.lower(F.substring(path, 2, 1 << 30)), r"[^a-z0-9-]", "_")
    name = F.when(name == "", F.lit("root")).otherwise(name)
    text = F.concat(
        F.lit("middlewares:\n  redirect_"),
        name,
        F.lit(':\n    redirectRegex:\n      regex: "^(https?://[^/]+)'),
        escaped,
        F.lit('"\n      replacement: "${1}/"\n      permanent: true'),
    )
    return F.when(path.startswith("/"), text).otherwise(F.lit(""))


def _scope_total(requests: DataFrame, scope: Scope) -> DataFrame:
    return scope.where(requests).agg(F.sum("hits").alias("_all_hits"))


def _pct_of(total_col: str = "_all_hits") -> Column:
    return F.when(
        F.col(total_col) > 0, F.col("hits").cast("double") / F.col(total_col).cast("double") * F.lit(100.0)
    ).otherwise(F.lit(0.0))


def redirect_plan(requests: DataFrame, scope: Scope, k: int = R.DEFAULT_K) -> DataFrame:
    """Top 404 paths with their share of all hits and redirect rules to '/'."""
    top = R.top_not_found(requests, scope, k)
    return (
        top.crossJoin(F.broadcast(_scope_total(requests, scope)))
        .select(
            "path", "hits", "avg_ms", "bytes", _pct_of().alias("pct"),
            apache_redirect_rule(F.col("path")).alias("apache_rule"),
            traefik_redirect_rule(F.col("path")).alias("traefik_rule"),
        )
        .orderBy(F.desc("hits"), "path")
    )


# ----------------------------------------------------------- content panel

def top_paths_report(requests: DataFrame, scope: Scope, k: int = R.DEFAULT_K) -> DataFrame:
    """Top paths with their share of all hits in scope and their daily trend."""
    top = R.top_paths(requests, scope, k)
    chosen = F.broadcast(top.select("path"))
    daily = R._day(scope.where(requests).join(chosen, "path", "left_semi"))
    trends = R._daily_trend(R._hits_by(daily, "path", "day"))
    return (
        top.crossJoin(F.broadcast(_scope_total(requests, scope)))
        .join(F.broadcast(trends), "path", "left")
        .select("path", "hits", "avg_ms", "bytes", _pct_of().alias("pct"), "trend")
        .orderBy(F.desc("hits"), "path")
    )


ALT_STATUS_TYPE = ArrayType(
    StructType([StructField("status", IntegerType()), StructField("hits", LongType())]), containsNull=False
)


def status_code_drilldown(requests: DataFrame, scope: Scope, code: int, k: int = R.DEFAULT_K,
                          alt_k: int = R.ALT_STATUS_K) -> DataFrame:
    """Top paths for ``code``, each with its top other statuses; 404 adds redirect rules.

    The per-path loop of alternate statuses is a join of the top-k paths
    (broadcast, at most ``k`` rows) with the scoped rollup, then a top-n per
    path window.
    """
    top = R.status_code_paths(requests, scope, code, k)
    chosen = F.broadcast(top.select("path"))
    others = R._hits_by(
        scope.where(requests).where(F.col("status") != code).join(chosen, "path", "left_semi"), "path", "status"
    )
    w = Window.partitionBy("path").orderBy(F.desc("hits"), F.asc("status"))
    ranked = others.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= alt_k)
    alts = ranked.groupBy("path").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("_rn", "status", "hits"))),
            lambda x: F.struct(x["status"].alias("status"), x["hits"].alias("hits")),
        ).alias("alt_statuses")
    )
    empty = F.array().cast(ALT_STATUS_TYPE)
    rules = code == 404
    return (
        top.join(F.broadcast(alts), "path", "left")
        .select(
            "path", "hits", "bytes", "avg_ms",
            F.coalesce(F.col("alt_statuses"), empty).cast(ALT_STATUS_TYPE).alias("alt_statuses"),
            (apache_redirect_rule(F.col("path")) if rules else F.lit("")).alias("apache_rule"),
            (traefik_redirect_rule(F.col("path")) if rules else F.lit("")).alias("traefik_rule"),
        )
        .orderBy(F.desc("hits"), "path")
    )


# --------------------------------------------------------- period comparison

def delta_pct(current: Column, previous: Column) -> Column:
    """Percent change; from a previous 0 it is 100 when current > 0, else 0."""
    return F.when(previous == 0, F.when(current > 0, F.lit(100.0)).otherwise(F.lit(0.0))).otherwise(
        (current - previous).cast("double") / previous.cast("double") * F.lit(100.0)
    )


def period_comparison(requests: DataFrame, visitors: DataFrame, scope: Scope) -> DataFrame:
    """Headline totals of ``scope`` against the preceding window of equal length."""
    cur = R.total_stats(requests, visitors, scope)
    prev = R.total_stats(requests, visitors, scope.previous())
    metrics = (("requests", "hits"), ("visitors", "visitors"), ("bytes", "bytes"), ("avg_ms", "avg_ms"))
    both = cur.select(*[F.col(c).alias(f"c_{c}") for _, c in metrics]).crossJoin(
        prev.select(*[F.col(c).alias(f"p_{c}") for _, c in metrics])
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("metric"),
                F.col(f"c_{c}").alias("current_value"),
                F.col(f"p_{c}").alias("previous_value"),
            )
            for name, c in metrics
        ]
    )
    out = both.select(F.inline(rows))
    d = delta_pct(F.col("current_value"), F.col("previous_value"))
    return out.withColumn("delta_pct", d).withColumn(
        "direction",
        F.when(F.col("delta_pct") > DIRECTION_THRESHOLD_PCT, F.lit("up"))
        .when(F.col("delta_pct") < -DIRECTION_THRESHOLD_PCT, F.lit("down"))
        .otherwise(F.lit("neutral")),
    )


# ---------------------------------------------------------------- security

def security_summary(requests: DataFrame, agents: DataFrame, scope: Scope, mode: str = "traefik") -> DataFrame:
    """One row: threat hits, bot/human split, 5xx total and the slowest mean."""
    threats = R.threat_patterns(requests, scope, mode).agg(
        F.coalesce(F.sum("hits"), F.lit(0)).cast("bigint").alias("threat_hits")
    )
    bvh = R._hits_by(scope.where(agents, time_only=True), "category").withColumn(
        "is_bot", R.L.is_bot_category(F.col("category"))
    ).agg(
        F.coalesce(F.sum(F.when(~F.col("is_bot"), F.col("hits"))), F.lit(0)).cast("bigint").alias("human_hits"),
        F.coalesce(F.sum(F.when(F.col("is_bot"), F.col("hits"))), F.lit(0)).cast("bigint").alias("bot_hits"),
    )
    errors = R.error_trends(requests, scope).agg(F.coalesce(F.sum("hits"), F.lit(0)).cast("bigint").alias("total_5xx"))
    slowest = R.slowest_paths(requests, scope, k=1).agg(
        F.coalesce(F.max("avg_ms"), F.lit(0)).cast("bigint").alias("slowest_avg_ms")
    )
    both = F.col("human_hits") + F.col("bot_hits")
    bot_pct = F.when(both > 0, F.col("bot_hits").cast("double") / both.cast("double") * F.lit(100.0)).otherwise(F.lit(0.0))
    human_pct = F.when(both > 0, F.lit(100.0) - bot_pct).otherwise(F.lit(0.0))
    return (
        threats.crossJoin(bvh).crossJoin(errors).crossJoin(slowest)
        .select("threat_hits", "human_hits", "bot_hits", bot_pct.alias("bot_pct"), human_pct.alias("human_pct"),
                "total_5xx", "slowest_avg_ms")
    )


# ------------------------------------------------------------------- pages

def _panel_rows(name: str, df: DataFrame) -> DataFrame:
    """A panel as ``panel, position, row``: its rows in order, each as JSON."""
    w = Window.orderBy(F.monotonically_increasing_id())
    ordered = df.select(F.to_json(F.struct(*df.columns)).alias("row"))
    return ordered.select(F.lit(name).alias("panel"), F.row_number().over(w).alias("position"), "row")


def stack_panels(panels: dict[str, DataFrame]) -> DataFrame:
    """All panels of a page as one long table; each panel is small by design."""
    out = None
    for name, df in panels.items():
        part = _panel_rows(name, df.coalesce(1))
        out = part if out is None else out.unionByName(part)
    return out


def overview_panels(tables: dict[str, DataFrame], scope: Scope, daily: bool = True) -> dict[str, DataFrame]:
    """The dashboard overview: traffic, content, status, audience and latency panels.

    The scoped request and visitor rollups are shared by most panels.
    """
    req = tables["hourly_requests"]
    vis = tables["hourly_visitors"]
    series = R.requests_daily(req, scope) if daily else R.requests_hourly(req, scope)
    return {
        "totals": R.total_stats(req, vis, scope),
        "comparison": period_comparison(req, vis, scope),
        "requests_series": series,
        "visitors_series": R.visitors_daily(vis, scope) if daily else R.visitors_hourly(vis, scope),
        "traffic_overlay": R.traffic_overlay(req, vis, scope),
        "bandwidth_series": R.bandwidth_daily(req, scope) if daily else R.bandwidth_hourly(req, scope),
        "latency_series": R.latency_series(req, scope, daily),
        "requests_by_hour_of_day": R.requests_by_hour_of_day(req, scope),
        "visitors_by_hour_of_day": R.visitors_by_hour_of_day(vis, scope),
        "top_paths": top_paths_report(req, scope),
        "top_referrers": R.top_referrers(tables["hourly_referrers"], scope),
        "top_not_found": redirect_plan(req, scope),
        "paths_summary": R.paths_summary(req, scope),
        "status_classes": R.status_classes(req, scope),
        "status_codes": R.status_codes(req, scope),
        "methods": R.method_breakdown(req, scope),
        "agent_categories": R.agent_category_breakdown(tables["hourly_agents"], scope),
        "browsers": R.browser_cumulative_share(tables["hourly_browsers"], scope),
        "systems": R.os_breakdown(tables["hourly_systems"], scope),
        "devices": R.device_split(tables["hourly_systems"], scope),
        "countries": R.country_breakdown(tables["hourly_countries"], scope),
        "latency_histogram": R.latency_histogram(tables["hourly_latency"], scope),
        "latency_percentiles": R.latency_percentiles(tables["hourly_latency"], scope),
        "slowest_paths": R.slowest_paths(req, scope),
    }


def security_panels(tables: dict[str, DataFrame], scope: Scope, mode: str = "traefik") -> dict[str, DataFrame]:
    req = tables["hourly_requests"]
    agents = tables["hourly_agents"]
    return {
        "summary": security_summary(req, agents, scope, mode),
        "threats": R.threat_patterns(req, scope, mode),
        "bot_vs_human": R.bot_vs_human(agents, scope),
        "bots": R.bot_breakdown(agents, scope),
        "error_trends": R.error_trends(req, scope),
        "error_paths": R.error_paths(req, scope),
        "slowest_paths": R.slowest_paths(req, scope),
    }


def overview_report(tables: dict[str, DataFrame], scope: Scope, daily: bool = True,
                    storage: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """The overview page as one ``panel, position, row`` table.

    The rollups, cut to the scope and the window it is compared with, are
    persisted once so the two dozen panels read them from memory rather than
    rescanning the store.
    """
    from dataclasses import replace

    wide = replace(scope.previous(), end=scope.end, include_bots=True)
    scoped = {name: wide.where(df, time_only=True).persist(storage) for name, df in tables.items()}
    return stack_panels(overview_panels(scoped, scope, daily))


def security_report(tables: dict[str, DataFrame], scope: Scope, mode: str = "traefik") -> DataFrame:
    """The security page as one ``panel, position, row`` table."""
    return stack_panels(security_panels(tables, scope, mode))
