"""Schemas of the inputs, the request event and the eight hourly rollups."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    LongType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LINES = StructType(
    [
        StructField("file", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("line", StringType(), False),
    ]
)

REQUEST_FIELDS = [
    ("ip", StringType()),
    ("ts", TimestampType()),
    ("method", StringType()),
    ("path", StringType()),
    ("protocol", StringType()),
    ("status", IntegerType()),
    ("bytes", LongType()),
    ("referer", StringType()),
    ("user_agent", StringType()),
    ("router", StringType()),
    ("backend", StringType()),
    ("duration_ms", LongType()),
]

REQUESTS = StructType(
    [StructField("file", StringType()), StructField("line_no", LongType())]
    + [StructField(n, t) for n, t in REQUEST_FIELDS]
)

REQUEST_COLUMNS = [n for n, _ in REQUEST_FIELDS]

NETWORKS = StructType([StructField("network", StringType()), StructField("country", StringType())])

LEDGER = StructType(
    [
        StructField("file", StringType(), False),
        StructField("read_offset", LongType(), False),
        StructField("inode", LongType(), False),
        StructField("file_size", LongType(), False),
    ]
)


@dataclass(frozen=True)
class Rollup:
    """An hourly rollup table: its key after ``hour, router`` and its measures."""

    table: str
    labels: tuple[str, ...]
    measures: tuple[str, ...]

    @property
    def key(self) -> list[str]:
        return ["hour", "router", *self.labels]

    @property
    def columns(self) -> list[str]:
        return [*self.key, *self.measures]

    def schema(self) -> StructType:
        types = {
            "hour": TimestampType(),
            "status": IntegerType(),
            "hits": LongType(),
            "bytes": LongType(),
            "duration": LongType(),
        }
        return StructType([StructField(c, types.get(c, StringType())) for c in self.columns])


REQUESTS_ROLLUP = Rollup("hourly_requests", ("path", "method", "status"), ("hits", "bytes", "duration"))
VISITORS_ROLLUP = Rollup("hourly_visitors", ("ip_hash",), ())
REFERRERS_ROLLUP = Rollup("hourly_referrers", ("referrer",), ("hits",))
AGENTS_ROLLUP = Rollup("hourly_agents", ("category",), ("hits",))
BROWSERS_ROLLUP = Rollup("hourly_browsers", ("browser",), ("hits",))
SYSTEMS_ROLLUP = Rollup("hourly_systems", ("os",), ("hits",))
LATENCY_ROLLUP = Rollup("hourly_latency", ("bucket",), ("hits",))
COUNTRIES_ROLLUP = Rollup("hourly_countries", ("country",), ("hits",))
SCANNERS_ROLLUP = Rollup("hourly_scanners", ("ip_hash",), ())

# The eight rollups the reports read, in their usual order.
ROLLUPS = (
    REQUESTS_ROLLUP,
    VISITORS_ROLLUP,
    REFERRERS_ROLLUP,
    AGENTS_ROLLUP,
    BROWSERS_ROLLUP,
    SYSTEMS_ROLLUP,
    LATENCY_ROLLUP,
    COUNTRIES_ROLLUP,
)

ROLLUPS_BY_TABLE = {r.table: r for r in (*ROLLUPS, SCANNERS_ROLLUP)}

QUARANTINE = StructType(
    [
        StructField("file", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
        StructField("reason", StringType()),
    ]
)

# Rejected lines as stored: with the hour of the nearest accepted line before them in their file.
STORED_REJECTS = StructType([*QUARANTINE.fields, StructField("hour", TimestampType())])

#: A column of rows that may be withdrawn: the file they come from, whose format is still open.
DRAFT_OF = "draft_of"

# Lines of files whose format is still open, dated like rejected lines, with the format in which they were
# rolled up, and the line numbers processed so far.
HELD_LINES = StructType([*LINES.fields, StructField("hour", TimestampType()), StructField("format", StringType())])
LINE_SPANS = StructType([StructField("file", StringType()), StructField("first", LongType()), StructField("last", LongType())])

VISITOR_SKETCHES = StructType([StructField("hour", TimestampType()), StructField("router", StringType()), StructField("sketch", BinaryType())])

# Totals of expired days; ``hour`` is the day's midnight.
ARCHIVED_DAYS = StructType([
    StructField("hour", TimestampType()), StructField("router", StringType()),
    *[StructField(c, LongType()) for c in ("hits", "bytes", "duration", "visitors", "day_visitors")]])
ARCHIVED_LABELS = StructType([
    StructField("hour", TimestampType()), *[StructField(c, StringType()) for c in ("router", "source", "label")], StructField("hits", LongType())])

FORMATS = StructType(
    [
        StructField("file", StringType()),
        StructField("traefik_hits", LongType()),
        StructField("combined_hits", LongType()),
        StructField("format", StringType()),
    ]
)
