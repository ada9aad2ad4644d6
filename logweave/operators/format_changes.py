"""Where a log file changes its line format while it is open.

A file is cut into stretches of one format each, at the least total cost: lines
that don't fit their stretch cost something, and so does every further stretch, so
a few odd lines don't make a stretch of their own.

Finding the cheapest cut needs the lines in order, but no task reads a whole file.
Files are split into runs of lines. For a run it is enough to know what the way
through it costs between any two formats, a small table. Adding these tables up from
the end of the file tells each run what comes after it; then every run cuts itself,
once for each format that the line before it may have; and a pass from the beginning
picks the cuts that follow from each other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions import patterns as P
from logweave.plans.joins import lookup_join
from logweave.session import checkpointed

#: Line numbers of a file that are put in order together.
RUN_LINES = 100_000

KINDS = ("traefik", "combined", "other")
FORMATS = ("combined", "mixed", "other", "traefik")
#: What a line of each kind (row) costs in a stretch of each format (column).
LINE_COSTS = np.array([[3, 1, 3, 0], [0, 1, 3, 3], [3, 3, 0, 3]])
STRETCH_COST = 30

# Costs are compared first and numbers of stretches second, so both are kept in one integer.
_UNIT = 1 << 31
_NEVER = 1 << 58
_START = len(FORMATS)  # stands for the format before a file's first line
_CHANGE = np.vstack([(STRETCH_COST * _UNIT + 1) * (1 - np.eye(_START, dtype=np.int64)), np.zeros((1, _START), np.int64)])

_RUNS = "file string, run long, lines long, last_line long, kinds array<long>, places array<long>, firsts array<long>, befores array<long>, costs array<long>"
_CUTS = "file string, run long, lines long, last_line long, left array<long>, cuts array<array<struct<first_line: long, before: long, place: long, format: long>>>"


def _ways(kinds: np.ndarray, lengths: np.ndarray, after: np.ndarray) -> np.ndarray:
    """The least cost from each group of equal lines to the end, by the format before it.

    ``after`` has the cost of what follows the last group, by its format.
    """
    least = np.empty((len(kinds) + 1, _START + 1, after.shape[1]), np.int64)
    least[-1, :_START] = after
    own = LINE_COSTS[kinds] * lengths[:, None] * _UNIT
    for at in range(len(kinds) - 1, -1, -1):
        least[at] = (_CHANGE[:, :, None] + (own[at][:, None] + least[at + 1, :_START])[None]).min(axis=1)
    return least


def _summed_up(key: tuple, lines: pd.DataFrame) -> pd.DataFrame:
    """One run of lines as groups of equal kind, and the costs of all ways through it."""
    lines = lines.drop_duplicates("line_no").sort_values("line_no")
    number, kind = lines.line_no.to_numpy(), lines.kind.to_numpy()
    places = np.flatnonzero(np.r_[True, kind[1:] != kind[:-1]])
    befores = np.where(places > 0, number[places - 1], -1)
    ends = np.where(np.eye(_START, dtype=bool), 0, _NEVER)
    costs = _ways(kind[places], np.diff(np.r_[places, len(kind)]), ends)[0]
    return pd.DataFrame([(*key, len(kind), number[-1], kind[places], places, number[places], befores, costs.ravel())])


def _costs_after(key: tuple, runs: pd.DataFrame) -> pd.DataFrame:
    """For each run of a file what the runs behind it cost, by the format before them."""
    after, out = np.zeros(_START, np.int64), []
    for run, costs in runs.sort_values("run", ascending=False)[["run", "costs"]].itertuples(index=False):
        out.append((*key, run, after))
        after = (costs.reshape(_START + 1, _START) + after).min(axis=1)[:_START]
        after = after - after.min()  # only differences matter
    return pd.DataFrame(out)


def _cut(key: tuple, runs: pd.DataFrame) -> pd.DataFrame:
    """The cheapest cuts of one run for every format before it, and the format each leaves behind."""
    run = runs.iloc[0]
    lengths = np.diff(np.r_[run.places, run.lines])
    least = _ways(run.kinds, lengths, run.after[:, None])[:, :, 0]
    onward = (LINE_COSTS[run.kinds] * lengths[:, None] * _UNIT + least[1:, :_START])[:, None] + _CHANGE
    # Of equal ways the one that changes earlier is taken, then the first format by name.
    stays = np.eye(_START + 1, _START, dtype=np.int64)
    steps = (2 * onward + stays).argmin(axis=2).tolist()
    left, cuts = [], []
    for now in range(_START + 1):
        found = []
        for at, step in enumerate(steps):
            if step[now] != now:
                now = step[now]
                found.append((int(run.firsts[at]), int(run.befores[at]), int(run.places[at]), now))
        left.append(now)
        cuts.append(found)
    return pd.DataFrame([(*key, run.lines, run.last_line, left, cuts)])


def _followed(key: tuple, runs: pd.DataFrame) -> pd.DataFrame:
    """The format before each run of a file, and the lines before it."""
    now, place, before, out = _START, 0, -1, []
    for run, left, lines, last in runs.sort_values("run")[["run", "left", "lines", "last_line"]].itertuples(index=False):
        out.append((*key, run, now, place, before))
        now, place, before = int(left[now]), place + lines, last
    return pd.DataFrame([(*row, place, before) for row in out])


def log_format_changes(lines: DataFrame, run_lines: int = RUN_LINES) -> DataFrame:
    """Stretches of one format in each file: ``file, first_line, last_line, format, lines``.

    ``lines`` has ``file, line_no, line``; '' isn't a line, and a line listed twice is
    one. Formats are 'traefik', 'combined', 'other' (neither) and 'mixed' (both in turn).
    Of equally cheap cuts the one with the fewest stretches counts, then the one that
    changes earliest, then the first format by name. Files without lines have no row.
    """
    text = F.col("line")
    kind = F.when(P.matches_traefik(text), 0).when(P.matches_combined(text), 1).otherwise(2)
    kinds = lines.where(text != "").select("file", F.floor(F.col("line_no") / run_lines).alias("run"), "line_no", kind.alias("kind"))
    runs = checkpointed(kinds.groupBy("file", "run").applyInPandas(_summed_up, _RUNS))
    after = runs.select("file", "run", "costs").groupBy("file").applyInPandas(_costs_after, "file string, run long, after array<long>")
    cuts = checkpointed(runs.drop("costs").join(after, ["file", "run"]).groupBy("file", "run").applyInPandas(_cut, _CUTS))
    taken = cuts.drop("cuts").groupBy("file").applyInPandas(
        _followed, "file string, run long, entered int, start long, line_before long, total long, end long")
    chosen = lookup_join(cuts.select("file", "run", "cuts"), taken, ["file", "run"], "inner")
    begun = chosen.select("file", "start", "line_before", "total", "end", F.explode(F.get("cuts", F.col("entered"))).alias("cut"))
    begun = begun.select(
        "file", "total", "end", "cut.first_line", (F.col("start") + F.col("cut.place")).alias("place"),
        F.when(F.col("cut.place") > 0, F.col("cut.before")).otherwise(F.col("line_before")).alias("before"),
        F.get(F.array(*map(F.lit, FORMATS)), F.col("cut.format")).alias("format"))
    following = Window.partitionBy("file").orderBy("first_line")
    return begun.select(
        "file", "first_line", F.coalesce(F.lead("before").over(following), "end").alias("last_line"), "format",
        (F.coalesce(F.lead("place").over(following), "total") - F.col("place")).alias("lines"))
