"""Log files that hold the same lines, after rotation, compression or copying.

A file's content is its sequence of non-empty lines. Every line gets a hash that
includes its place in that sequence, and the hashes of all lines up to some place,
combined by exclusive or, identify the beginning of the file that ends there. So one
file begins with all of another exactly if one of its lines has the number and the
combined hash of the other's last line: an equi-join of lines with files.

Files are cut into runs of lines. A run's lines are put in order on their own, and
only counts and hashes of whole runs are carried from one to the next, so no task
holds a whole file. Instead of the text, 128 bits of each line are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.plans.joins import lookup_join

#: Line numbers of a file that are put in order together.
RUN_LINES = 100_000
HASHES = ("low", "high")


def _carried(runs: DataFrame, **sums) -> DataFrame:
    """For each run of a file what the runs before it add up to."""
    before = Window.partitionBy("file").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    return runs.select("file", "run", *[F.coalesce(total.over(before), F.lit(0)).alias(name) for name, total in sums.items()])


def file_beginnings(lines: DataFrame, run_lines: int = RUN_LINES) -> DataFrame:
    """``file, lines, low, high``: for every non-empty line how many there are up to it, and the hash of all of them."""
    text = lines.where(F.col("line") != "")
    hashed = text.select("file", F.floor(F.col("line_no") / run_lines).alias("run"), "line_no", F.xxhash64("line").alias("low"), F.xxhash64(F.lit(1), "line").alias("high"))
    once = hashed.repartition("file", "run").dropDuplicates(["file", "run", "line_no"])
    in_run = Window.partitionBy("file", "run").orderBy("line_no")
    starts = _carried(once.groupBy("file", "run").agg(F.count("*").alias("n")), start=F.sum("n"))
    placed = lookup_join(once.withColumn("place", F.row_number().over(in_run)), starts, ["file", "run"], "inner")
    number = F.col("start") + F.col("place")
    placed = placed.select("file", "run", "line_no", number.alias("lines"), *[F.xxhash64(number, h).alias(h) for h in HASHES])
    whole = placed.groupBy("file", "run").agg(*[F.bit_xor(h).alias(h) for h in HASHES])
    before = _carried(whole, **{f"{h}_before": F.bit_xor(h) for h in HASHES})
    so_far = in_run.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = lookup_join(placed.select("file", "run", "lines", *[F.bit_xor(h).over(so_far).alias(h) for h in HASHES]), before, ["file", "run"], "inner")
    return running.select("file", "lines", *[F.col(h).bitwiseXOR(F.col(f"{h}_before")).alias(h) for h in HASHES])


def duplicate_log_files(lines: DataFrame, run_lines: int = RUN_LINES) -> DataFrame:
    """Files whose whole content another file begins with: ``file, covered_by, lines, covered_by_lines``.

    ``lines`` has ``file, line_no, line``; a line listed twice is one line, and
    '' isn't a line of the content. ``covered_by`` is the file with the most lines
    that begins with all of ``file``, of equally long ones the first by name. It
    has no row itself, so importing all files without a row imports every content once.
    """
    beginnings = file_beginnings(lines, run_lines)
    key = ["lines", *HASHES]
    files = beginnings.groupBy("file").agg(F.max(F.struct(*key)).alias("end")).select("file", "end.*")
    # Files of equal content are looked up once, however many they are.
    contents = files.select(*key).distinct()
    holders = lookup_join(beginnings, contents, key, "left_semi")
    longest = lookup_join(holders, files.select("file", F.col("lines").alias("size")), "file", "inner").groupBy(*key).agg(
        F.min(F.struct((-F.col("size")).alias("most"), F.col("file").alias("name"))).alias("best"))
    covered = lookup_join(files, longest, key, "inner").where(F.col("file") != F.col("best.name"))
    return covered.select("file", F.col("best.name").alias("covered_by"), "lines", (-F.col("best.most")).alias("covered_by_lines"))
