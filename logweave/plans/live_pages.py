"""Redirect targets for missing pages: the live page with the most similar path."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.web import ascii_lower, page_of
from logweave.operators.scope import UNROUTED
from logweave.operators.similar_sets import sizes_fit
from logweave.plans.joins import lookup_join
from logweave.session import checkpointed

#: Percentages of likeness that are searched in turn; a page needs the last one to be a target.
LEVELS = (75, 60, 50)

#: Pages with more sequences than this meet at single ones, as they have too many pairs.
LONG = 60


def _sequences(text: Column) -> Column:
    """The distinct three-character sequences of a text as numbers."""
    starts = F.when(F.length(text) >= 3, F.sequence(F.lit(1), F.length(text) - 2)).otherwise(F.array().cast("array<int>"))
    code = lambda at: F.ascii(F.substring(text, at, F.lit(1))).cast("long")
    return F.array_distinct(F.transform(starts, lambda at: (code(at) * 2**21 + code(at + 1)) * 2**21 + code(at + 2)))


def rarest_first(pages: DataFrame) -> DataFrame:
    """``page, live, items, size``: the sequences of each page that has any, ASCII case aside, in one order for all pages."""
    lowered = pages.select("page", "live", ascii_lower(F.col("page")).alias("text"))
    items = lowered.select("page", "live", F.explode(_sequences(F.col("text"))).alias("item"))
    holders = items.groupBy("item").agg(F.count("*").alias("holders"))
    ranked = F.sort_array(F.collect_list(F.struct("holders", "item")))
    return lookup_join(items, holders, "item", "inner").groupBy("page", "live").agg(ranked.getField("item").alias("items")).withColumn("size", F.size("items"))


def meeting_points(pages: DataFrame, level: int, missing: bool) -> DataFrame:
    """``pages`` once for each ``key`` that a missing and a live page share if they are alike by ``level`` %.

    Pages that share n sequences have two of them among all but the n - 2 last of
    either page. The shorter page of two needs more of its sequences in common than the
    longer one, so each page has keys for both cases.
    """
    size, keys = F.col("size"), []
    for shorter in (True, False):
        shared = F.ceil(size * 2 * level / (100 + level)) if shorter else F.ceil(size * level / 100)
        first = lambda more: F.slice("items", F.lit(1), (size - shared + more).cast("int"))
        case = F.lit(shorter == missing)
        alone = F.transform(first(1), lambda a: F.xxhash64(case, a))
        pairs = F.flatten(F.transform(first(2), lambda a, at: F.transform(F.slice(first(2), at + 2, size), lambda b: F.xxhash64(case, a, b))))
        few, least = (1, size) if shorter else (2, shared)
        keys += [F.when((size <= few) | (size > LONG), alone), F.when((size > 1) & (least <= LONG), pairs)]
    none = F.array().cast("array<bigint>")
    return pages.select("page", "size", F.explode(F.concat(*[F.coalesce(k, none) for k in keys])).alias("key"))


def closest_live_pages(requests: DataFrame) -> DataFrame:
    """For every page that only answers 404: ``page, hits, target, likeness``.

    ``requests`` is the stored request rollup; pages are paths without their query
    string. ``likeness`` is the share of three-character sequences that both pages
    have, of equally similar pages the first by name is the target. Without a live
    page of at least half the sequences in common the target is '/', with likeness 0.

    Very similar pages are searched first, which takes few comparisons, and only
    pages without such a match go on to the next level. Pages are compared where they
    share two of their rarest sequences, so the beginning that all pages of a
    section have brings none together.
    """
    hits, status = F.col("hits"), F.col("status")
    pages = requests.where(F.col("router") != UNROUTED).groupBy(page_of(F.col("path")).alias("page")).agg(
        F.sum(F.when(status == 404, hits)).alias("hits"),
        F.bool_or(status.between(200, 399)).alias("served"), F.bool_or(status.between(200, 299)).alias("live"))
    pages = checkpointed(pages.where(F.col("live") | (~F.col("served") & F.col("hits").isNotNull())))
    ranked = checkpointed(rarest_first(pages))
    live, missing = ranked.where("live"), ranked.where(~F.col("live"))
    targets = live.select(F.col("page").alias("target"), F.col("items").alias("others"))
    found = None
    for level in LEVELS:
        a, b = meeting_points(missing, level, True), meeting_points(live, level, False).select("key", F.col("page").alias("target"), F.col("size").alias("other"))
        met = a.join(b, "key").where(sizes_fit(F.col("size"), F.col("other"), level)).select("page", "target").distinct()
        pairs = lookup_join(lookup_join(met, missing.select("page", "items"), "page", "inner"), targets, "target", "inner")
        both = pairs.select("page", "target", F.size(F.array_intersect("items", "others")).alias("both"), (F.size("items") + F.size("others")).alias("sum"))
        rated = both.withColumn("either", F.col("sum") - F.col("both")).where(F.col("both") * 100 >= F.col("either") * level)
        best = F.min(F.struct((-F.col("both") / F.col("either")).alias("unlike"), "target")).alias("best")
        closest = checkpointed(rated.groupBy("page").agg(best))
        missing = missing.join(closest, "page", "left_anti")
        found = closest if found is None else found.unionByName(closest)
    return pages.where(~F.col("live")).join(found, "page", "left").select(
        "page", "hits", F.coalesce("best.target", F.lit("/")).alias("target"), F.coalesce(-F.col("best.unlike"), F.lit(0.0)).alias("likeness"))
