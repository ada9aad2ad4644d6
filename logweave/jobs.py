"""Ready-to-run jobs: each takes a Spark session and a folder of input tables.

The folder holds one Parquet table per name (``access_lines``,
``geo_networks``, ``log_positions`` and the eight ``hourly_*`` rollups, each
as ``<folder>/<name>.parquet``). Every job returns a lazy DataFrame; jobs
that write put their output in a new folder under the session's shared
work folder (``spark.checkpoint.dir``).

Report jobs default to ``DEFAULT_WINDOW`` (whole UTC days 2026-09-01 to
2026-11-20, routed traffic) and take ``scope=`` for any other window. Jobs
that depend on the current time take ``now=``; visitor hashes use the salt
in the ``spark.logweave.salt`` setting or the variable LOGWEAVE_SALT.
"""

from __future__ import annotations

import os
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from logweave.operators import enrich as E
from logweave.operators import geo as G
from logweave.operators import parsing as PR
from logweave.operators import rollups as RU
from logweave.operators.copies import duplicate_log_files as find_copies
from logweave.operators.format_changes import log_format_changes as find_format_changes
from logweave.operators.scope import Scope
from logweave.plans import panels as PN
from logweave.plans import reports as R
from logweave.plans import visits as V
from logweave.plans.campaigns import scanner_campaigns as find_campaigns
from logweave.plans.live_pages import closest_live_pages as find_live_pages
from logweave.plans.route_patterns import path_patterns as fold_paths
from logweave.plans.unusual import unusual_hours as find_unusual_hours
from logweave.session import fresh_work_dir, use_utc
from logweave.sources.logs import read_log_files, read_rotated_logs, read_table
from logweave.store import reach as RE
from logweave.store import reconcile as RC
from logweave.store.store import RollupStore

DEFAULT_WINDOW = Scope.custom(date(2026, 9, 1), date(2026, 11, 20))
DEFAULT_NOW = datetime(2026, 11, 30, 6, 30, tzinfo=timezone.utc)
COMPARISON_WINDOW = Scope.custom(date(2026, 11, 10), date(2026, 11, 20))
LOGGED_WINDOW = Scope.custom(date(2026, 11, 14), date(2026, 11, 20))
CUSTOM_RANGE = (date(2025, 6, 1), date(2026, 11, 20))
SALT_CONF = "spark.logweave.salt"
SALT_VARIABLE = "LOGWEAVE_SALT"


def salt_of(spark: SparkSession) -> str:
    """The visitor-hash salt: keep it stable across runs, and secret."""
    salt = spark.conf.get(SALT_CONF, None) or os.environ.get(SALT_VARIABLE)
    if not salt:
        raise ValueError(f"set {SALT_CONF} or {SALT_VARIABLE} to a secret; without it visitor hashes can be reversed")
    return salt


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name)


def _lines(spark, d):
    return _t(spark, d, "access_lines")


def _labelled(spark, d, repeats: bool = False) -> DataFrame:
    """Requests of all lines parsed per line, with every label."""
    return RU.labelled_requests(_lines(spark, d), salt_of(spark), repeats=repeats)


# ------------------------------------------------------------ parse & label

def parse_traefik_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.parse_traefik_lines(_lines(spark, tables_dir))


def parse_combined_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.parse_combined_lines(_lines(spark, tables_dir))


def parse_access_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.parse_access_logs(_lines(spark, tables_dir))


def quarantine_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.quarantine_rejected_lines(_lines(spark, tables_dir))


def detect_log_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.detect_log_format(_lines(spark, tables_dir))


def read_rotated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of rotated ``access.log.N[.gz]`` generations."""
    return read_rotated_logs(_lines(spark, tables_dir))


def classify_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.classify_traffic(parse_access_logs(spark, tables_dir)).select("file", "line_no", "is_bot", "traffic_class")


def classify_agent_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.classify_agent_category(parse_access_logs(spark, tables_dir)).select("file", "line_no", "category")


def classify_browser(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.classify_browser(parse_access_logs(spark, tables_dir)).select("file", "line_no", "browser")


def classify_os(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.classify_os(parse_access_logs(spark, tables_dir)).select("file", "line_no", "os")


def pseudonymize_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.pseudonymize_ips(parse_access_logs(spark, tables_dir), salt_of(spark)).select("file", "line_no", "ip_hash")


def geolocate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.geolocate_requests(parse_access_logs(spark, tables_dir), _t(spark, tables_dir, "geo_networks"))


def log_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    from logweave.plans.files import log_file_stats as stats

    return stats(_lines(spark, tables_dir))


def log_format_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of one line format in every log file, those of files that change it while open included."""
    columns = ("file", "line_no", "line")
    return find_format_changes(_lines(spark, tables_dir).select(*columns).unionByName(_t(spark, tables_dir, "reformatted_lines").select(*columns)))


def scanner_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scanning clients grouped by the paths they probe."""
    return find_campaigns(E.pseudonymize_ips(parse_access_logs(spark, tables_dir), salt_of(spark)))


# -------------------------------------------------------------- rollups

def rollup_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RU.rollup_requests(_labelled(spark, tables_dir))


def rollup_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RU.rollup_visitors(_labelled(spark, tables_dir, repeats=True))


def rollup_scanners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RU.rollup_scanners(_labelled(spark, tables_dir, repeats=True))


def rollup_referrers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RU.rollup_referrers(_labelled(spark, tables_dir))


def rollup_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RU.rollup_agents(_labelled(spark, tables_dir))


def rollup_browsers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RU.rollup_browsers(_labelled(spark, tables_dir))


def rollup_os(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RU.rollup_os(_labelled(spark, tables_dir))


def rollup_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RU.rollup_latency(_labelled(spark, tables_dir))


def rollup_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RU.rollup_countries(_labelled(spark, tables_dir), _t(spark, tables_dir, "geo_networks"))


def top_scanners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_scanners(rollup_scanners(spark, tables_dir))


def ingest_access_logs(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Batch ingest of every log file into a new store; returns the request rollup.

    Each file is parsed in its detected format; all eight rollups, the
    scanner set and the rejected lines are written to the store in one
    commit.
    """
    store = RollupStore(spark, store_root or fresh_work_dir(spark, "ingest-store"))
    store_lines(store, _lines(spark, tables_dir), _t(spark, tables_dir, "geo_networks"))
    return store.read("hourly_requests")


def store_lines(store: RollupStore, lines: DataFrame, networks: DataFrame | None, unique: bool = False) -> None:
    """Add the rollups, scanners, rejected lines and file formats of ``lines`` to a store in one commit."""
    result = RU.ingest_lines(lines, networks, salt_of(store.spark), unique=unique)
    store.append(result.rollups | {"rejected_lines": result.rejects, "log_formats": result.formats})
    result.release()


def ingest_log_files(store: RollupStore, folder: str, networks: DataFrame | None) -> DataFrame:
    """Batch ingest of all plain and gzipped log files in a folder; returns the stored request rollup."""
    use_utc(store.spark)
    store_lines(store, read_log_files(store.spark, folder), networks, unique=True)
    return store.read("hourly_requests")


def visitor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of human clients, with entry page, exit page and length."""
    return V.visitor_sessions(RU.labelled_requests(_lines(spark, tables_dir), salt_of(spark)))


def rejected_line_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per log file and day by reason, to catch a format change in a log source."""
    columns = ("file", "line_no", "line")
    lines = _lines(spark, tables_dir).select(*columns).unionByName(_t(spark, tables_dir, "reformatted_lines").select(*columns))
    return V.rejected_line_trends(lines)


def broken_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths once served that have since answered 404, with the requests lost."""
    return V.broken_paths(_t(spark, tables_dir, "hourly_requests"))


def duplicate_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log files whose lines another file also holds, so that none is imported twice."""
    return find_copies(_lines(spark, tables_dir))


def reconcile_store_with_logs(spark: SparkSession, tables_dir: str, scope: Scope = LOGGED_WINDOW) -> DataFrame:
    """Hours whose stored requests differ from the raw logs: lost or doubled imports."""
    return RC.store_differences(_t(spark, tables_dir, "hourly_requests"), _lines(spark, tables_dir), scope)


def visitor_reach(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Estimated visitors per router over the last day, week and month, from stored summaries."""
    store = RollupStore(spark, store_root or fresh_work_dir(spark, "visitor-summaries"))
    RE.add_visitor_summaries(store, _t(spark, tables_dir, "hourly_visitors"))
    return RE.visitor_reach(store)


def unusual_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which a router's requests or server errors differ strongly from other weeks."""
    return find_unusual_hours(_t(spark, tables_dir, "hourly_requests"))


# -------------------------------------------------------------- reports

def _rq(spark, d):
    return _t(spark, d, "hourly_requests")


def _vs(spark, d):
    return _t(spark, d, "hourly_visitors")


def requests_hourly(spark, tables_dir, scope: Scope = DEFAULT_WINDOW):
    return R.requests_hourly(_rq(spark, tables_dir), scope)


def requests_daily(spark, tables_dir, scope: Scope = DEFAULT_WINDOW):
    return R.requests_daily(_rq(spark, tables_dir), scope)


def visitors_hourly(spark, tables_dir, scope: Scope = DEFAULT_WINDOW):
    return R.visitors_hourly(_vs(spark, tables_dir), scope)


def visitors_daily(spark, tables_dir, scope: Scope = DEFAULT_WINDOW):
    return R.visitors_daily(_vs(spark, tables_dir), scope)


def total_stats(spark, tables_dir, scope: Scope = DEFAULT_WINDOW):
    return R.total_stats(_rq(spark, tables_dir), _vs(spark, tables_dir), scope)


def router_list(spark, tables_dir):
    return R.router_list(_rq(spark, tables_dir))


def requests_by_hour_of_day(spark, tables_dir, scope: Scope = DEFAULT_WINDOW):
    return R.requests_by_hour_of_day(_rq(spark, tables_dir), scope)


def visitors_by_hour_of_day(spark, tables_dir, scope: Scope = DEFAULT_WINDOW):
    return R.visitors_by_hour_of_day(_vs(spark, tables_dir), scope)


def bandwidth_daily(spark, tables_dir, scope: Scope = DEFAULT_WINDOW):
    return R.bandwidth_daily(_rq(spark, tables_dir), scope)


def bandwidth_hourly(spark, tables_dir, scope: Scope = DEFAULT_WINDOW):
    return R.bandwidth_hourly(_rq(spark, tables_dir), scope)


def hourly_traffic_overlay(spark, tables_dir, scope: Scope = DEFAULT_WINDOW):
    return R.hourly_traffic_overlay(_rq(spark, tables_dir), _vs(spark, tables_dir), scope)


def traffic_overlay(spark, tables_dir, scope: Scope = DEFAULT_WINDOW):
    return R.traffic_overlay(_rq(spark, tables_dir), _vs(spark, tables_dir), scope)


def time_range_totals(spark, tables_dir, now: datetime = DEFAULT_NOW, custom: tuple[date, date] = CUSTOM_RANGE):
    return R.time_range_totals(_rq(spark, tables_dir), now, custom[0], custom[1])


def top_paths(spark, tables_dir, scope: Scope = DEFAULT_WINDOW, k: int = R.DEFAULT_K):
    return R.top_paths(_rq(spark, tables_dir), scope, k)


def top_referrers(spark, tables_dir, scope: Scope = DEFAULT_WINDOW, k: int = R.DEFAULT_K):
    return R.top_referrers(_t(spark, tables_dir, "hourly_referrers"), scope, k)


def top_not_found(spark, tables_dir, scope: Scope = DEFAULT_WINDOW, k: int = R.DEFAULT_K):
    return R.top_not_found(_rq(spark, tables_dir), scope, k)


def paths_page(spark, tables_dir, scope: Scope = DEFAULT_WINDOW, page: int = 2, size: int = 25,
               sort: str = "bytes", order: str = "desc"):
    return R.paths_page(_rq(spark, tables_dir), scope, page, size, sort, order)


def paths_summary(spark, tables_dir, scope: Scope = DEFAULT_WINDOW):
    return R.paths_summary(_rq(spark, tables_dir), scope)


def path_drilldown(spark, tables_dir, scope: Scope = DEFAULT_WINDOW, path: str = "/"):
    return R.path_drilldown(_rq(spark, tables_dir), scope, path)


TREND_PATHS = ("/", "/healthz", "/cart", "/no/such/path")


def path_daily_trends(spark, tables_dir, scope: Scope = DEFAULT_WINDOW, paths=TREND_PATHS):
    return R.path_daily_trends(_rq(spark, tables_dir), scope, list(paths))


def top_paths_report(spark, tables_dir, scope: Scope = DEFAULT_WINDOW, k: int = R.DEFAULT_K):
    return PN.top_paths_report(_rq(spark, tables_dir), scope, k)


def redirect_plan(spark, tables_dir, scope: Scope = DEFAULT_WINDOW, k: int = R.DEFAULT_K):
    return PN.redirect_plan(_rq(spark, tables_dir), scope, k)


def status_classes(spark, tables_dir, scope: Scope = DEFAULT_WINDOW):
    return R.status_classes(_rq(spark, tables_dir), scope)


def status_codes(spark, tables_dir, scope: Scope = DEFAULT_WINDOW):
    return R.status_codes(_rq(spark, tables_dir), scope)


def status_class_drilldown(spark, tables_dir, scope: Scope = DEFAULT_WINDOW, status_class: str = "4xx"):
    return R.status_class_drilldown(_rq(spark, tables_dir), scope, status_class)


def status_code_paths(spark, tables_dir, scope: Scope = DEFAULT_WINDOW, code: int = 502, k: int = R.DEFAULT_K):
    return R.status_code_paths(_rq(spark, tables_dir), scope, code, k)


def path_alternate_statuses(spark, tables_dir, scope: Scope = DEFAULT_WINDOW, path: str = "/", exclude: int = 200):
    return R.path_alternate_statuses(_rq(spark, tables_dir), scope, path, exclude)


def status_code_methods(spark, tables_dir, scope: Scope = DEFAULT_WINDOW, code: int = 404):
    return R.status_code_methods(_rq(spark, tables_dir), scope, code)


def method_breakdown(spark, tables_dir, scope: Scope = DEFAULT_WINDOW):
    return R.method_breakdown(_rq(spark, tables_dir), scope)


def status_code_drilldown(spark, tables_dir, scope: Scope = DEFAULT_WINDOW, code: int = 404, k: int = R.DEFAULT_K):
    return PN.status_code_drilldown(_rq(spark, tables_dir), scope, code, k)


def agent_category_breakdown(spark, tables_dir, scope: Scope = DEFAULT_WINDOW):
    return R.agent_category_breakdown(_t(spark, tables_dir, "hourly_agents"), scope)


def browser_breakdown(spark, tables_dir, scope: Scope = DEFAULT_WINDOW):
    return R.browser_breakdown(_t(spark, tables_dir, "hourly_browsers"), scope)


def os_breakdown(spark, tables_dir, scope: Scope = DEFAULT_WINDOW):
    return R.os_breakdown(_t(spark, tables_dir, "hourly_systems"), scope)


def country_breakdown(spark, tables_dir, scope: Scope = DEFAULT_WINDOW, k: int = R.COUNTRY_K):
    return R.country_breakdown(_t(spark, tables_dir, "hourly_countries"), scope, k)


def device_split(spark, tables_dir, scope: Scope = DEFAULT_WINDOW):
    return R.device_split(_t(spark, tables_dir, "hourly_systems"), scope)


def browser_cumulative_share(spark, tables_dir, scope: Scope = DEFAULT_WINDOW):
    return R.browser_cumulative_share(_t(spark, tables_dir, "hourly_browsers"), scope)


def bot_vs_human(spark, tables_dir, scope: Scope = DEFAULT_WINDOW):
    return R.bot_vs_human(_t(spark, tables_dir, "hourly_agents"), scope)


def bot_breakdown(spark, tables_dir, scope: Scope = DEFAULT_WINDOW):
    return R.bot_breakdown(_t(spark, tables_dir, "hourly_agents"), scope)


def latency_histogram(spark, tables_dir, scope: Scope = DEFAULT_WINDOW):
    return R.latency_histogram(_t(spark, tables_dir, "hourly_latency"), scope)


def latency_percentiles(spark, tables_dir, scope: Scope = DEFAULT_WINDOW):
    return R.latency_percentiles(_t(spark, tables_dir, "hourly_latency"), scope)


def latency_series(spark, tables_dir, scope: Scope = DEFAULT_WINDOW):
    return R.latency_series(_rq(spark, tables_dir), scope, daily=True)


def latency_series_hourly(spark, tables_dir, scope: Scope = DEFAULT_WINDOW):
    return R.latency_series(_rq(spark, tables_dir), scope, daily=False)


def slowest_paths(spark, tables_dir, scope: Scope = DEFAULT_WINDOW, k: int = R.DEFAULT_K):
    return R.slowest_paths(_rq(spark, tables_dir), scope, k)


def unrouted_hourly(spark, tables_dir, scope: Scope = DEFAULT_WINDOW):
    return R.unrouted_hourly(_rq(spark, tables_dir), scope)


def top_probed_paths(spark, tables_dir, k: int = R.DEFAULT_K):
    return R.top_probed_paths(_rq(spark, tables_dir), k)


def threat_patterns(spark, tables_dir, scope: Scope = DEFAULT_WINDOW, mode: str = "traefik"):
    return R.threat_patterns(_rq(spark, tables_dir), scope, mode)


def error_trends(spark, tables_dir, scope: Scope = DEFAULT_WINDOW):
    return R.error_trends(_rq(spark, tables_dir), scope)


def error_paths(spark, tables_dir, scope: Scope = DEFAULT_WINDOW, k: int = R.DEFAULT_K):
    return R.error_paths(_rq(spark, tables_dir), scope, k)


def security_summary(spark, tables_dir, scope: Scope = DEFAULT_WINDOW, mode: str = "traefik"):
    return PN.security_summary(_rq(spark, tables_dir), _t(spark, tables_dir, "hourly_agents"), scope, mode)


def period_comparison(spark, tables_dir, scope: Scope = COMPARISON_WINDOW):
    return PN.period_comparison(_rq(spark, tables_dir), _vs(spark, tables_dir), scope)


def closest_live_pages(spark, tables_dir):
    """A redirect target for every page that only answers 404."""
    return find_live_pages(_rq(spark, tables_dir))


def path_patterns(spark, tables_dir):
    """Traffic by route pattern, ids and slugs folded."""
    return fold_paths(_rq(spark, tables_dir))


def approx_daily_visitors(spark, tables_dir):
    return R.approx_daily_visitors(_vs(spark, tables_dir))


def rollup_consistency_audit(spark, tables_dir):
    t = lambda n: _t(spark, tables_dir, n)
    return R.rollup_consistency_audit(
        t("hourly_requests"), t("hourly_agents"), t("hourly_browsers"), t("hourly_systems"), t("hourly_latency")
    )


STORE_TABLES = (
    "hourly_requests", "hourly_visitors", "hourly_referrers", "hourly_agents",
    "hourly_browsers", "hourly_systems", "hourly_latency", "hourly_countries",
)


def _store_tables(spark, tables_dir) -> dict[str, DataFrame]:
    return {n: _t(spark, tables_dir, n) for n in STORE_TABLES}


def overview_report(spark, tables_dir, scope: Scope = DEFAULT_WINDOW):
    return PN.overview_report(_store_tables(spark, tables_dir), scope)


def security_report(spark, tables_dir, scope: Scope = DEFAULT_WINDOW, mode: str = "traefik"):
    return PN.security_report(_store_tables(spark, tables_dir), scope, mode)
