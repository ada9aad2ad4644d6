"""Route patterns: paths that differ only in ids or slugs, folded into one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.web import page_of
from logweave.operators.scope import UNROUTED
from logweave.plans.joins import lookup_join
from logweave.plans.reports import avg_ms
from logweave.session import checkpointed

MEASURES = ("paths", "hits", "bytes", "duration")


def path_patterns(requests: DataFrame, percent: int = 1) -> DataFrame:
    """Traffic by route pattern: ``pattern, paths, hits, bytes, avg_ms``.

    ``requests`` is the stored request rollup. Paths without their query strings are
    settled segment by segment: among paths that were settled alike so far, a segment
    text with at least ``percent`` % of their requests stays, and every other becomes
    '*'. ``paths`` counts the stored paths behind a pattern, query strings included.

    A path that nothing else was settled like keeps the rest of its segments, so there
    are as many steps as different paths have segments in common, not as the longest has.
    """
    routed = requests.where(F.col("router") != UNROUTED)
    paths = routed.groupBy("path").agg(*[F.sum(m).alias(m) for m in MEASURES[1:]])
    pages = paths.groupBy(page_of(F.col("path")).alias("page")).agg(F.count("*").alias("paths"), *[F.sum(m).alias(m) for m in MEASURES[1:]])
    pending = checkpointed(pages.select(F.split("page", "/").alias("rest"), F.array().cast("array<string>").alias("settled"), *MEASURES))
    done = None
    while not pending.isEmpty():
        texts = pending.groupBy("settled", F.col("rest")[0].alias("text")).agg(F.sum("hits").alias("hits"), F.count("*").alias("pages"))
        groups = texts.groupBy("settled").agg(F.sum("hits").alias("all_hits"), (F.sum("pages") == 1).alias("alone"))
        frequent = lookup_join(texts, groups, "settled", "inner").where(F.col("hits") * 100 >= F.col("all_hits") * percent)
        staying = frequent.select("settled", "text", "alone")
        known = lookup_join(pending.withColumn("text", F.col("rest")[0]), staying, ["settled", "text"])
        taken = F.when(F.col("alone"), F.col("rest")).when(F.col("alone").isNotNull(), F.array("text")).otherwise(F.array(F.lit("*")))
        step = known.withColumn("taken", taken)
        step = checkpointed(step.select(
            F.slice("rest", F.size("taken") + 1, F.size("rest")).alias("rest"), F.concat("settled", "taken").alias("settled"), *MEASURES))
        ended = step.where(F.size("rest") == 0).drop("rest")
        done = ended if done is None else done.unionByName(ended)
        pending = step.where(F.size("rest") > 0)
    if done is None:
        done = pending.drop("rest")
    patterns = done.groupBy(F.array_join("settled", "/").alias("pattern")).agg(*[F.sum(m).alias(m) for m in MEASURES])
    return patterns.select("pattern", "paths", "hits", "bytes", avg_ms(F.col("duration"), F.col("hits")).alias("avg_ms"))
