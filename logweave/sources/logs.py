"""Log line sources: line tables, plain and gzipped files, rotated generations.

``read_log_files`` numbers the lines of each file without sending a file
through one task: Spark reads each file split in order, so a row's position
within its split is its offset from the split's first row; a small table of
per-split line counts (one row per split) gives each split's starting line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DEFAULT_BASE_NAME = "access.log"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_log_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``file, line_no, line`` of plain or gzipped text files, 1-based line numbers.

    Lines are split on '\\n' only; one trailing '\\r' is removed, as line
    readers of log files do. Empty lines are kept (they have line numbers).
    """
    return numbered_lines(_raw_lines(spark.read.option("lineSep", "\n").text(list(paths) if not isinstance(paths, str) else paths)))


def stream_log_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the lines of files that land whole in ``folder``, to be numbered in each batch."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _raw_lines(reader.text(folder))


def _raw_lines(text: DataFrame) -> DataFrame:
    return text.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.regexp_replace(F.col("value"), r"\r\z", "").alias("line"),
    )


def numbered_lines(raw: DataFrame) -> DataFrame:
    """``file, line_no, line`` of the lines of whole files, as read with the start of their file split."""
    raw = raw.withColumn("_mid", F.monotonically_increasing_id())
    blocks = raw.groupBy("file", "_block").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0))).select(
        "file", "_block", "_first", "_before"
    )
    # One row per file split goes to every task, so the text is neither shuffled nor sorted.
    numbered = raw.join(F.broadcast(starts), ["file", "_block"])
    return numbered.select(
        "file", (F.col("_before") + (F.col("_mid") - F.col("_first")) + 1).cast("bigint").alias("line_no"), "line"
    )


def rotated_generation(file_col, base_name: str = DEFAULT_BASE_NAME):
    """Generation N of ``<base>.N`` or ``<base>.N.gz`` (N a positive integer), else null."""
    name = F.regexp_extract(file_col, r"([^/]*)$", 1)
    pattern = "^" + base_name.replace(".", r"\.") + r"\.([0-9]+)(\.gz)?$"
    n = F.regexp_extract(name, pattern, 1).try_cast("int")
    return F.when(name.rlike(pattern) & (n > 0), n)


def read_rotated_logs(lines: DataFrame, base_name: str = DEFAULT_BASE_NAME) -> DataFrame:
    """Non-empty lines of rotated generations, once per ``(file, line_no)``.

    The live ``<base>``, copies such as ``<base>.3.bak`` or ``<base>-20261128``
    and other logs are left out; ``<base>.N`` and ``<base>.N.gz`` both count.
    """
    gen = rotated_generation(F.col("file"), base_name)
    return (
        lines.where((F.col("line") != "") & gen.isNotNull())
        .dropDuplicates(["file", "line_no"])
        .select("file", gen.alias("generation"), "line_no", "line")
    )


def rotated_log_files(spark: SparkSession, folder: str, base_name: str = DEFAULT_BASE_NAME) -> DataFrame:
    """Lines of the rotated generations found in a folder of log files."""
    lines = read_log_files(spark, f"{folder.rstrip('/')}/{base_name}.*")
    return read_rotated_logs(lines, base_name)
