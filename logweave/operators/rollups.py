"""The hourly rollups, and the batch ingest that builds all of them.

Each rollup is a hash aggregation on ``(hour, router, label)``: Spark
combines map-side first, so what is shuffled is at most one row per key per
task, and a hot router or path is already summed before the exchange.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators import parsing as PR
from logweave.operators.enrich import UNROUTED, label_requests
from logweave.operators.geo import geolocate
from logweave.plans.joins import lookup_join
from logweave.schemas import (
    AGENTS_ROLLUP,
    BROWSERS_ROLLUP,
    COUNTRIES_ROLLUP,
    DRAFT_OF,
    LATENCY_ROLLUP,
    REFERRERS_ROLLUP,
    REQUESTS_ROLLUP,
    SCANNERS_ROLLUP,
    SYSTEMS_ROLLUP,
    VISITORS_ROLLUP,
    Rollup,
)


def _router():
    return F.col("router_key").alias("router")


def _draft(labelled: DataFrame) -> list[str]:
    """The column ``draft_of``, if there: the file of rows that may be withdrawn. It's part of every key."""
    return [c for c in labelled.columns if c == DRAFT_OF]


def rollup_requests(labelled: DataFrame) -> DataFrame:
    """Hits, bytes and total ms per ``(hour, router, path, method, status)``; all traffic."""
    return labelled.groupBy("hour", _router(), "path", "method", "status", *_draft(labelled)).agg(
        F.count(F.lit(1)).alias("hits"),
        F.sum("bytes").alias("bytes"),
        F.sum("duration_ms").alias("duration"),
    )


def rollup_visitors(labelled: DataFrame) -> DataFrame:
    """Distinct ``(hour, router, ip_hash)`` of human traffic (routed, not a bot)."""
    return labelled.where(F.col("traffic_class") == "human").select("hour", _router(), "ip_hash", *_draft(labelled)).distinct()


def rollup_scanners(labelled: DataFrame) -> DataFrame:
    """Distinct ``(hour, 'unrouted', ip_hash)`` of traffic that matched no router."""
    return labelled.where(F.col("traffic_class") == "unrouted").select("hour", _router(), "ip_hash", *_draft(labelled)).distinct()


def _count_by(labelled: DataFrame, label: str, where=None) -> DataFrame:
    df = labelled if where is None else labelled.where(where)
    return df.groupBy("hour", _router(), label, *_draft(labelled)).agg(F.count(F.lit(1)).alias("hits"))


def rollup_referrers(labelled: DataFrame) -> DataFrame:
    """Hits per referring host; requests without a host give no row."""
    return _count_by(labelled, "referrer", F.col("referrer") != "")


def rollup_agents(labelled: DataFrame) -> DataFrame:
    return _count_by(labelled, "category")


def rollup_browsers(labelled: DataFrame) -> DataFrame:
    return _count_by(labelled, "browser")


def rollup_os(labelled: DataFrame) -> DataFrame:
    return _count_by(labelled, "os")


def rollup_latency(labelled: DataFrame) -> DataFrame:
    """Hits per latency bucket; empty buckets have no row."""
    return _count_by(labelled, "bucket")


def rollup_countries(labelled: DataFrame, networks: DataFrame) -> DataFrame:
    """Hits per client country; addresses that resolve to no country are left out.

    Requests are first counted per ``(hour, router, ip)``, so the lookup runs
    once per address and hour rather than once per request.
    """
    per_ip = labelled.groupBy("hour", "router_key", "ip", *_draft(labelled)).agg(F.count(F.lit(1)).alias("n"))
    located = geolocate(per_ip, networks)
    return (
        located.where(F.col("country") != "")
        .groupBy("hour", _router(), "country", *_draft(labelled))
        .agg(F.sum("n").alias("hits"))
    )


def empty_rollup(spark, rollup: Rollup) -> DataFrame:
    return spark.createDataFrame([], rollup.schema())


@dataclass
class IngestResult:
    """Outputs of one batch ingest: the rollups by table name, rejects and formats."""

    rollups: dict[str, DataFrame]
    rejects: DataFrame
    formats: DataFrame
    labelled: DataFrame

    def release(self) -> None:
        self.labelled.unpersist()
        self.formats.unpersist()


def build_rollups(labelled: DataFrame, networks: DataFrame | None) -> dict[str, DataFrame]:
    """All rollups of labelled requests, keyed by store table name."""
    spark = labelled.sparkSession
    out = {
        REQUESTS_ROLLUP.table: rollup_requests(labelled),
        VISITORS_ROLLUP.table: rollup_visitors(labelled),
        REFERRERS_ROLLUP.table: rollup_referrers(labelled),
        AGENTS_ROLLUP.table: rollup_agents(labelled),
        BROWSERS_ROLLUP.table: rollup_browsers(labelled),
        SYSTEMS_ROLLUP.table: rollup_os(labelled),
        LATENCY_ROLLUP.table: rollup_latency(labelled),
        COUNTRIES_ROLLUP.table: (
            rollup_countries(labelled, networks) if networks is not None else empty_rollup(spark, COUNTRIES_ROLLUP)
        ),
        SCANNERS_ROLLUP.table: rollup_scanners(labelled),
    }
    return {t: df.select(*_columns(t), *_draft(df)) for t, df in out.items()}


def _columns(table: str) -> list[str]:
    from logweave.schemas import ROLLUPS_BY_TABLE

    return ROLLUPS_BY_TABLE[table].columns


_LABELLED_COLUMNS = (
    "hour", "router_key", "path", "method", "status", "bytes", "duration_ms", "ip", "ip_hash",
    "traffic_class", "category", "browser", "os", "bucket", "referrer",
)


# Lines of a file that are put in order together.
_RUN_LINES = 100_000
# Lines whose bits fit in a positive long.
_STRETCH_LINES = 60


def carried_forward(lines: DataFrame, column: str, needed: Column | None = None) -> DataFrame:
    """``lines`` with nulls of ``column`` filled from the nearest earlier line of the file that has a value.

    A file is cut into runs of lines, and the last value of each run carries
    over to the next ones, so no task sorts a whole file. With ``needed`` only
    runs with such a line are sorted, and only such lines returned.
    """
    needed = F.lit(True) if needed is None else needed
    cut = lines.withColumn("run", F.floor(F.col("line_no") / _RUN_LINES)).withColumn("needed", needed)
    runs = cut.groupBy("file", "run").agg(
        F.max_by(column, F.when(F.col(column).isNotNull(), F.col("line_no"))).alias("last"), F.max("needed").alias("any"))
    earlier = Window.partitionBy("file").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("file", "run", "any", F.last("last", ignorenulls=True).over(earlier).alias("carried")).where("any")
    before = Window.partitionBy("file", "run").orderBy("line_no")
    filled = cut.join(runs, ["file", "run"]).withColumn(column, F.coalesce(F.last(column, ignorenulls=True).over(before), "carried"))
    return filled.where("needed").select(*lines.columns)


def dated_rejects(labelled: DataFrame) -> DataFrame:
    """Rejected lines with the hour of the nearest accepted line before them in their file, else null.

    Accepted lines are noted as one bit each, for every hour of a stretch of lines,
    so only rejected lines and one line of each stretch are put in order.
    """
    bad, number = F.col("format").isNull(), F.col("line_no")
    stretch, place = F.floor(number / _STRETCH_LINES).alias("stretch"), F.pmod(number, F.lit(_STRETCH_LINES)).cast("int")
    bit = lambda at: F.call_function("shiftleft", F.lit(1).cast("long"), at)
    hours = labelled.where(~bad).groupBy("file", stretch, "hour").agg(F.bit_or(bit(place)).alias("at"), F.max("line_no").alias("last"))
    stretches = hours.groupBy("file", "stretch").agg(
        F.collect_list(F.struct("at", "hour")).alias("hours"), F.max(F.struct("last", "hour")).alias("end"))
    earlier = F.transform("hours", lambda h: F.struct(h["at"].bitwiseAND(bit(F.col("place")) - 1).alias("at"), h["hour"].alias("hour")))
    nearest = F.array_max(F.filter(earlier, lambda h: h["at"] > 0))["hour"]
    rejects = labelled.where(bad).select("file", "line_no", "line", F.col("reject_reason").alias("reason"), stretch, place.alias("place"), *_draft(labelled))
    near = lookup_join(rejects, stretches.drop("end"), ["file", "stretch"]).select("file", "line_no", "line", "reason", nearest.alias("hour"), *_draft(labelled))
    ends = stretches.select("file", F.col("end.last").alias("line_no"), F.lit(None).cast("string").alias("line"),
                            F.lit(None).cast("string").alias("reason"), F.col("end.hour").alias("hour"))
    return carried_forward(near.unionByName(ends, allowMissingColumns=True), "hour", F.col("reason").isNotNull())


def ingest_lines(lines: DataFrame, networks: DataFrame | None, salt: str, formats: DataFrame | None = None, unique: bool = False,
                 storage: StorageLevel = StorageLevel.MEMORY_AND_DISK, keep: Callable[[DataFrame], DataFrame] | None = None) -> IngestResult:
    """Parse, label and roll up a batch of log lines.

    Listed-twice lines count once (``unique`` says that there are none, so lines are only spread over the tasks) and '' lines are skipped. Each file is
    parsed in its detected format (or in ``formats``, a ``file, format``
    table). The labelled requests are persisted once and feed every rollup
    and the rejects; call ``release()`` when the outputs are written.

    Lines with a value in an optional column ``draft_of`` (their file) keep their
    text, and their rows stay apart from those of other files. ``keep`` writes the
    labelled requests and returns them as read back, instead of persisting them.
    """
    clean = lines.where(F.col("line") != "").repartition("file", "line_no") if unique else PR.distinct_lines(lines)
    if formats is None:
        formats = PR.detect_log_format(lines).persist()
    parsed = PR.parse_by_detected_format(clean, formats)
    needed = F.col("format").isNull() | (F.col(DRAFT_OF).isNotNull() if DRAFT_OF in lines.columns else F.lit(False))
    keep_line = F.when(needed, F.col("line")).alias("line")
    staged = parsed.select("file", "line_no", keep_line, *[c for c in parsed.columns if c not in ("file", "line_no", "line")])
    labelled = label_requests(staged, salt)
    labelled = labelled.persist(storage) if keep is None else keep(labelled.select("file", "line_no", "line", "format", "reject_reason", *_LABELLED_COLUMNS, *_draft(labelled)))
    ok = labelled.where(F.col("format").isNotNull()).select(*_LABELLED_COLUMNS, *_draft(labelled))
    rejects = dated_rejects(labelled)
    return IngestResult(rollups=build_rollups(ok, networks), rejects=rejects, formats=formats, labelled=labelled)


def labelled_requests(lines: DataFrame, salt: str, fmt: str = "auto", repeats: bool = False) -> DataFrame:
    """Accepted requests of ``lines`` parsed per line (``fmt``), with every label.

    With ``repeats`` a line that is listed twice stays so, which sets of
    visitors don't mind and which needs no shuffle.
    """
    parsed = PR.accepted(PR.parse_lines(lines.where(F.col("line") != ""), fmt)) if repeats else PR.parsed_once(lines, fmt)
    return label_requests(parsed, salt)


def is_unrouted(router_col) -> F.Column:
    return router_col == UNROUTED
