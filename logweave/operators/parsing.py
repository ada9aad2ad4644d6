"""Parsing log lines into typed requests, rejects and per-file formats.

All of it is narrow, JVM-side work except for two steps that need a
shuffle: removing requests of listed-twice lines (key ``file, line_no``) and the
per-file format vote, which finds the places of each file's first ten lines
before their text is exchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions import patterns as P
from logweave.plans.joins import lookup_join
from logweave.schemas import REQUEST_COLUMNS

FORMATS = ("traefik", "combined", "auto")

# Line numbers whose bits fit in a long.
_RUN_BITS = 64

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines, one per ``(file, line_no)``.

    Rows equal in file and line_no are copies of one line, so any one of
    them stands for it. Only '' is empty: blank text of spaces is a line.
    """
    return lines.where(F.col("line") != "").dropDuplicates(["file", "line_no"])


def parsed_once(lines: DataFrame, fmt: str = "auto") -> DataFrame:
    """The accepted requests of ``lines``, one per ``(file, line_no)``.

    Lines are parsed before repeats are removed, so only the columns that are
    used later are shuffled, not the raw text.
    """
    return accepted(parse_lines(lines.where(F.col("line") != ""), fmt)).drop("line").dropDuplicates(["file", "line_no"])


def _dash_to_empty(c: Column) -> Column:
    return F.when(c == "-", F.lit("")).otherwise(c)


_TYPED = ("ip", "ts", "method", "path", "protocol", "status", "bytes", "referer", "user_agent", "router", "backend", "duration_ms")


def _typed_columns(parts: str, prefix: str, traefik: bool) -> list[Column]:
    """Typed fields from the captured groups in array column ``parts``.

    ``status`` stays a bigint here so that the validity test can see values
    outside the int range.
    """
    g = F.col(parts)
    if traefik:
        nbytes = g[7].try_cast("bigint")
        duration = g[12].try_cast("bigint")
        router = _dash_to_empty(g[10])
        backend = _dash_to_empty(g[11])
    else:
        nbytes = F.when(g[7] == "-", F.lit(0).cast("bigint")).otherwise(g[7].try_cast("bigint"))
        token = g[10]
        millis = F.round(token.try_cast("double") * F.lit(1000.0)).try_cast("bigint")
        duration = F.when(token.rlike(P.SECONDS_PATTERN), millis).otherwise(F.lit(0).cast("bigint"))
        router = F.lit("server")
        backend = F.lit("")
    cols = {
        "ip": g[0],
        "ts": F.try_to_timestamp(g[2], F.lit(P.CLF_TIME_FORMAT)),
        "method": g[3],
        "path": g[4],
        "protocol": g[5],
        "status": g[6].try_cast("bigint"),
        "bytes": nbytes,
        "referer": _dash_to_empty(g[8]),
        "user_agent": _dash_to_empty(g[9]),
        "router": router,
        "backend": backend,
        "duration_ms": duration,
    }
    return [cols[n].alias(prefix + n) for n in _TYPED]


def _valid(prefix: str, parts: str) -> Column:
    c = lambda n: F.col(prefix + n)
    return (
        F.col(parts).isNotNull()
        & c("ts").isNotNull()
        & c("status").between(_INT_MIN, _INT_MAX)
        & c("bytes").isNotNull()
        & c("duration_ms").isNotNull()
    )


def parse_lines(lines: DataFrame, fmt: str | Column = "auto") -> DataFrame:
    """Parse every row of ``lines`` (``file, line_no, line``).

    ``fmt`` is 'traefik', 'combined', 'auto' (Traefik first, then Combined, per
    line) or a string column naming the format of each row (as the per-file
    detection gives). Returns the input columns plus the request columns,
    ``format`` (the format that accepted the line, null if none) and
    ``reject_reason``: null when accepted, 'no_match' when no tried pattern
    matches, else 'bad_value' (a matching line with an impossible date or a
    number that does not fit: a status beyond the int range counts too).

    The steps are separate projections of plain columns, so each regular
    expression and each conversion runs once per line and the generated code
    stays small.
    """
    if isinstance(fmt, str) and fmt not in FORMATS:
        raise ValueError(f"unknown log format {fmt!r}; expected one of {FORMATS}")
    keep = list(lines.columns)
    df = lines
    if not isinstance(fmt, str):
        df = df.withColumn("_fmt", fmt)
    use_t = not (isinstance(fmt, str) and fmt == "combined")
    if use_t:
        t_gate = F.col("_fmt") != "combined" if not isinstance(fmt, str) else F.lit(True)
        df = df.withColumn("_tp", F.when(t_gate, P.traefik_fields(F.col("line"))))
        df = df.select("*", *_typed_columns("_tp", "_t_", True))
        df = df.withColumn("_t_ok", _valid("_t_", "_tp"))
    else:
        df = df.withColumn("_tp", F.lit(None).cast("array<string>")).withColumn("_t_ok", F.lit(False))

    if isinstance(fmt, str) and fmt == "traefik":
        c_gate = F.lit(False)
    elif isinstance(fmt, str) and fmt == "combined":
        c_gate = F.lit(True)
    elif isinstance(fmt, str):
        c_gate = ~F.col("_t_ok")
    else:
        c_gate = F.col("_fmt") == "combined"
    if not (isinstance(fmt, str) and fmt == "traefik"):
        df = df.withColumn("_cp", F.when(c_gate, P.combined_fields(F.col("line"))))
        df = df.select("*", *_typed_columns("_cp", "_c_", False))
        df = df.withColumn("_c_ok", _valid("_c_", "_cp"))
    else:
        df = df.withColumn("_cp", F.lit(None).cast("array<string>")).withColumn("_c_ok", F.lit(False))

    fmt_col = F.when(F.col("_t_ok"), F.lit("traefik")).when(F.col("_c_ok"), F.lit("combined"))
    matched = F.col("_tp").isNotNull() | F.col("_cp").isNotNull()
    reason = F.when(fmt_col.isNull(), F.when(matched, F.lit("bad_value")).otherwise(F.lit("no_match")))
    df = df.withColumn("format", fmt_col).withColumn("reject_reason", reason)

    out = []
    for n in _TYPED:
        if use_t and not (isinstance(fmt, str) and fmt == "traefik"):
            v = F.when(F.col("_t_ok"), F.col("_t_" + n)).when(F.col("_c_ok"), F.col("_c_" + n))
        elif use_t:
            v = F.when(F.col("_t_ok"), F.col("_t_" + n))
        else:
            v = F.when(F.col("_c_ok"), F.col("_c_" + n))
        if n == "status":
            v = v.cast("int")
        out.append(v.alias(n))
    # The result leaves through a one-row generator: filters on parsed or
    # derived columns stay above it instead of being copied into (and
    # re-evaluated inside) the parsing projections below.
    row = F.struct(*[F.col(c) for c in keep], *out, F.col("format"), F.col("reject_reason"))
    return df.select(F.inline(F.array(row)))


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("format").isNotNull())


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("format").isNull()).select("file", "line_no", "line", F.col("reject_reason").alias("reason"))


def parse_traefik_lines(lines: DataFrame) -> DataFrame:
    """Typed requests from the lines that fit Traefik extended CLF."""
    return parsed_once(lines, "traefik").select("file", "line_no", *REQUEST_COLUMNS)


def parse_combined_lines(lines: DataFrame) -> DataFrame:
    """Typed requests from the lines that fit Combined (router 'server')."""
    return parsed_once(lines, "combined").select("file", "line_no", *REQUEST_COLUMNS)


def parse_access_logs(lines: DataFrame) -> DataFrame:
    """Per line: Traefik if it fits, else Combined; keeps which format took it."""
    return parsed_once(lines, "auto").select(
        "file", "line_no", *REQUEST_COLUMNS, "format"
    )


def quarantine_rejected_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines neither format accepts, with 'no_match' or 'bad_value'."""
    return rejected(parse_lines(distinct_lines(lines), "auto"))


def _run() -> Column:
    return F.floor(F.col("line_no") / _RUN_BITS).alias("run")


def _head_runs(lines: DataFrame, sample: int) -> DataFrame:
    """``file, run, n``: the runs of ``_RUN_BITS`` lines in which the first ``sample`` non-empty lines of each file lie.

    The numbers of the non-empty lines are first noted as one bit each, for runs of
    ``_RUN_BITS`` lines. That shows which runs hold the first lines of a file, so
    only the text of those few runs is put in order, however large the file is.
    """
    number, filled = F.col("line_no"), F.col("line") != ""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(number, F.lit(_RUN_BITS)).cast("int"))
    runs = lines.groupBy("file", _run()).agg(F.bit_count(F.bit_or(F.when(filled, bit).otherwise(F.lit(0).cast("long")))).alias("n"))
    earlier = Window.partitionBy("file").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    return runs.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).where(F.col("before") < sample)


def first_lines(lines: DataFrame, sample: int = 10, runs: DataFrame | None = None) -> DataFrame:
    """The first ``sample`` non-empty lines of each file (``runs``: where they lie, if known)."""
    some = (_head_runs(lines, sample) if runs is None else runs).where(F.col("n") > 0).select("file", "run")
    w = Window.partitionBy("file").orderBy("line_no")
    return (
        lines.where(F.col("line") != "")
        .select("file", "line_no", "line", _run())
        .join(F.broadcast(some), ["file", "run"], "left_semi")
        .dropDuplicates(["file", "line_no"])
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= sample)
    )


def format_votes(first: DataFrame, *others: Column) -> DataFrame:
    """Per file: how many of its ``first`` lines vote for each format, and ``others``, more aggregates."""
    t = P.matches_traefik(F.col("line"))
    c = ~t & P.matches_combined(F.col("line"))
    return first.groupBy("file").agg(F.count_if(t).alias("traefik_hits"), F.count_if(c).alias("combined_hits"), *others)


def voted_format() -> Column:
    return F.when(F.col("combined_hits") > F.col("traefik_hits"), F.lit("combined")).otherwise(F.lit("traefik"))


def detect_log_format(lines: DataFrame, sample: int = 10) -> DataFrame:
    """Per file: votes of its first ``sample`` non-empty lines and the format.

    A line votes Traefik when it matches that pattern, else Combined when it
    matches that one; only the pattern counts, not the values. Combined wins
    only with strictly more votes, so ties (0-0 included) give Traefik.
    """
    runs = _head_runs(lines, sample)
    return (
        runs.select("file").distinct().join(format_votes(first_lines(lines, sample, runs)), "file", "left")
        .select(
            "file",
            F.coalesce("traefik_hits", F.lit(0)).cast("bigint").alias("traefik_hits"),
            F.coalesce("combined_hits", F.lit(0)).cast("bigint").alias("combined_hits"),
        )
        .withColumn("format", voted_format())
    )


def parse_by_detected_format(lines: DataFrame, formats: DataFrame) -> DataFrame:
    """Parse each line in its file's detected format (see ``detect_log_format``).

    ``lines`` should already be distinct non-empty lines. The per-file
    formats are attached by a lookup join (one row per file).
    """
    with_fmt = lookup_join(lines, formats.select("file", F.col("format").alias("_file_format")), "file")
    parsed = parse_lines(with_fmt, F.col("_file_format"))
    return parsed.drop("_file_format")
