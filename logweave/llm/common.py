"""What several corpus operators share: lineage cuts and word hashing."""

from __future__ import annotations

import re

import numpy as np
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from logweave.session import checkpoint_root

#: Rows handed to a Python worker at once. Texts can be long, so this is what bounds a worker's memory.
BATCH_ROWS = 1000


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def storage(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder and the folder's path there."""
    return fs.FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", folder))


def small_batches(spark: SparkSession) -> None:
    """Lower the rows of an Arrow batch to ``BATCH_ROWS``, unless they are fewer already."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, str(BATCH_ROWS))


def text_of(df: DataFrame, column: str = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(df[column], F.lit(""))


def word_hashes(words: list[str] | list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words; fewer words make one run, none make none."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    n = len(hashes) - size + 1
    out = hashes[:n].copy()
    for k in range(1, size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[k : n + k]
    return mixed(out)
