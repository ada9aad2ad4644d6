"""Dealing documents into shards of equal bytes, tokens and rows.

Vector bin packing: every group of equal texts is a vector of bytes, tokens
and rows. Groups are placed from large to small, each on the shard whose
residual capacity has the highest dot product with it. Only groups of notable
size are placed one by one; the others are first put together by a hash into
a fixed number of bundles, so what is placed has a bounded number however
many documents there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.common import checkpointed, text_of

#: Bundles of small groups for each shard. A group is placed by itself if it exceeds an average bundle.
BUNDLES = 256
#: Stretches within a shard that number their documents separately.
STRETCHES = 512
MEASURES = ("bytes", "tokens", "rows")


def pack(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item of ``sizes`` (items x measures), placed from large to small."""
    total = np.maximum(sizes.sum(axis=0), 1)
    share = sizes / total * shards
    room = np.ones((shards, sizes.shape[1]))
    out = np.zeros(len(sizes), dtype=np.int64)
    for item in np.argsort(-share.max(axis=1), kind="stable"):
        out[item] = np.argmax(room @ share[item])
        room[out[item]] -= share[item]
    return out


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """The shard of every document and its place there.

    Returns one row per input row: ``doc_id``, ``bytes`` (UTF-8 length of the
    text plus 1), ``text_crc32``, ``shard`` (from 0) and ``slot``, which counts
    the documents of a shard from 0 without gaps. Equal texts share a shard,
    unless they alone exceed a shard's capacity: then they are split by a hash
    of their id into as many parts as they would fill. A null text counts as
    empty. Repeated rows and null ids each get a slot of their own.
    """
    text = text_of(docs)
    raw = F.encode(text, "UTF-8")
    rows = checkpointed(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("bytes"), F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("tokens"),
        F.crc32(raw).alias("text_crc32"), F.unhex(F.md5(raw)).alias("content"), F.xxhash64("doc_id").alias("turn")))

    sums = [F.sum(m).alias(m) for m in MEASURES]
    groups = checkpointed(rows.groupBy("content").agg(F.sum("bytes").alias("bytes"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")))
    whole = [float(x or 0) for x in groups.agg(*sums).first()]
    share = F.greatest(*[F.col(m) / F.lit(max(t, 1.0)) for m, t in zip(MEASURES, whole)])
    bundles = shards * BUNDLES
    bundle = F.pmod(F.xxhash64("content"), F.lit(bundles)).cast("int")
    groups = groups.select("*", share.alias("share"), bundle.alias("bundle"))
    large = groups.filter(F.col("share") > 1 / bundles)
    # At most one group for each bundle and measure can be that large.
    alone = [(bytes(r.content), k, parts, *(r[m] / parts for m in MEASURES))
             for r in large.toLocalIterator() for parts in [max(1, int(np.ceil(r.share * shards - 1e-9)))] for k in range(parts)]
    mixed = [(r.bundle, *(r[m] for m in MEASURES)) for r in groups.filter(F.col("share") <= 1 / bundles).groupBy("bundle").agg(*sums).collect()]
    sizes = np.array([x[3:] for x in alone] + [x[1:] for x in mixed], dtype=float).reshape(-1, len(MEASURES))
    places = pack(sizes, shards).tolist()

    spark = docs.sparkSession
    by_content: dict[bytes, list[int]] = {}
    for (content, *_), shard in zip(alone, places):
        by_content.setdefault(content, []).append(shard)
    own = spark.createDataFrame(list(by_content.items()), "content binary, own array<int>")
    common = spark.createDataFrame([(b, s) for (b, *_), s in zip(mixed, places[len(alone):])], "bundle int, common int")
    part = F.element_at("own", (F.pmod("turn", F.size("own")) + 1).cast("int"))
    placed = (
        rows.withColumn("bundle", bundle).join(F.broadcast(own), "content", "left").join(F.broadcast(common), "bundle", "left")
        .select("doc_id", "bytes", "text_crc32", F.coalesce(F.when(F.col("own").isNotNull(), part), "common").alias("shard"),
                F.pmod(F.xxhash64("turn", "content"), F.lit(STRETCHES)).cast("int").alias("stretch"))
    )
    counts = placed.groupBy("shard", "stretch").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    order = Window.partitionBy("shard", "stretch").orderBy("doc_id", "text_crc32")
    return placed.join(F.broadcast(starts), ["shard", "stretch"]).select(
        "doc_id", "bytes", "text_crc32", "shard", (F.col("start") + F.row_number().over(order) - 1).alias("slot"))
