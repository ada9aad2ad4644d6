"""Near-duplicate documents by SimHash fingerprints and covering masks.

Documents link when their 64-bit fingerprints differ in at most ``radius``
bits. Candidate pairs come from covering locality-sensitive hashing: each bit
position gets a non-zero vector of ``radius + 1`` bits, and each non-zero
vector ``v`` of that length gives one mask, the positions whose vector has odd
overlap with ``v``. For any ``radius`` positions some ``v`` overlaps evenly
with all of them, so two fingerprints that differ there alone agree on that
mask: every pair within the radius meets in some table, without exception.

Copies are folded into one fingerprint before any comparison. A bucket with
more members than a Hamming ball has points is not compared pair by pair:
its members are sent to the points of their balls instead, and two of them
share a point exactly if they lie within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from logweave.llm.common import checkpointed, small_batches, text_of
from logweave.operators.components import connected_components

BITS = 64


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A to Z in lower
    case. A bit is set if it is set in over half of the shingles' XXH64 values
    (seed 42), each shingle counted as often as it occurs.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles: Iterator[bytes] = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=42), shingles), np.dtype("<u8"))
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    """``fingerprint`` of a column of texts."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def covering_masks(radius: int) -> list[int]:
    """Masks of which, for any ``radius`` bit positions, one leaves out all of them."""
    vectors = (1 << (radius + 1)) - 1
    return [sum(1 << i for i in range(BITS) if ((i % vectors + 1) & v).bit_count() % 2) for v in range(1, vectors + 1)]


def near_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints (column ``fp``).

    All links are within ``radius`` bits (an even number) and they connect
    whatever is that close, though not each close pair need be listed.
    """
    if radius < 2 or radius % 2:
        raise ValueError("radius must be an even number of bits, 2 or more")
    ball = [sum(1 << i for i in at) for k in range(radius // 2 + 1) for at in combinations(range(BITS), k)]
    tables = [F.col("fp").bitwiseAND(F.lit(_signed(m))) for m in covering_masks(radius)]
    members = prints.select("fp", F.posexplode(F.array(*tables)).alias("mask", "bucket"))
    sizes = members.groupBy("mask", "bucket").agg(F.count("*").alias("n")).filter("n > 1")
    shared = checkpointed(members.join(sizes, ["mask", "bucket"]))

    few = shared.filter(F.col("n") <= len(ball))
    left = few.select("mask", "bucket", F.col("fp").alias("a"))
    right = few.select("mask", "bucket", F.col("fp").alias("b"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius
    pairs = left.join(right, ["mask", "bucket"]).filter((F.col("a") < F.col("b")) & close).select("a", "b")

    crowd = shared.filter(F.col("n") > len(ball)).select("fp").distinct()
    flips = F.transform(F.array(*[F.lit(_signed(x)) for x in ball]), lambda x: F.col("fp").bitwiseXOR(x))
    points = crowd.select("fp", F.explode(flips).alias("point"))
    lowest = points.groupBy("point").agg(F.min("fp").alias("a"), F.count("*").alias("n")).filter("n > 1")
    met = points.join(lowest, "point").filter("a < fp").select("a", F.col("fp").alias("b"))
    return pairs.unionByName(met).distinct()


def _labelled(docs: DataFrame, shingle_words: int, radius: int) -> tuple[DataFrame, DataFrame]:
    """Rows ``doc_id, key, check, fp``, and ``fp, component_id`` of each distinct fingerprint."""
    small_batches(docs.sparkSession)
    rows = docs.select(F.col("doc_id"), text_of(docs).alias("text")).select("doc_id", *_row_key("doc_id", "text"), fingerprint_column(F.col("text"), shingle_words).alias("fp"))
    rows = checkpointed(rows)
    prints = checkpointed(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    parts = connected_components(near_links(prints.select("fp"), radius)).withColumnRenamed("node", "fp")
    parts = checkpointed(parts.join(prints, "fp"))
    firsts = parts.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = parts.join(firsts, "root").select("fp", "component_id", "root")
    labels = prints.join(linked, "fp", "left").select(
        "fp", F.coalesce("component_id", "first_id").alias("component_id"), F.coalesce("root", "fp").alias("root"))
    return rows, labels


def _row_key(doc_id: str, text: str) -> tuple[Column, Column]:
    """96 bits that tell rows of different id or text apart, without their text."""
    return F.xxhash64(doc_id, text).alias("key"), F.crc32(F.encode(F.col(text), "UTF-8")).alias("check")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """The near-duplicate group of every document.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (signed long)
    and ``component_id``, the smallest ``doc_id`` that links of at most
    ``radius`` differing bits reach, the row's own included. Texts without
    words (null, empty, blank) have fingerprint 0 and link like any other.
    Repeated rows are returned as often as they occur; a null ``doc_id`` is
    never the smallest. An empty table gives an empty result.
    """
    rows, labels = _labelled(docs, shingle_words, radius)
    return rows.join(labels, "fp").select("doc_id", F.col("fp").alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with only one row of each near-duplicate group, columns as given.

    The row with the smallest ``doc_id`` stays; among rows of one id the choice
    follows a hash of the text, and of fully repeated rows one stays.
    """
    rows, labels = _labelled(docs, shingle_words, radius)
    rank = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key", "check")
    chosen = rows.join(labels, "fp").groupBy("root").agg(F.min(rank).alias("row")).select("row.key", "row.check")
    held = docs.select(F.struct("*").alias("row"), F.col("doc_id"), text_of(docs).alias("text"))
    held = held.select("row", *_row_key("doc_id", "text")).join(chosen, ["key", "check"])
    first = Window.partitionBy("key", "check").orderBy("key")
    return held.withColumn("copy", F.row_number().over(first)).filter("copy = 1").select("row.*")
