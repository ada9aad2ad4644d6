"""Candidates for similar sets, without comparing every set with every other.

The items of all sets are put in one order, the rarest first. Two sets that share at
least a given part of their items must then share one of their first few, so only
sets that meet there are compared. An item that nearly every set holds comes last
and brings hardly any sets together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.plans.joins import lookup_join
from logweave.session import checkpointed


def ordered_items(members: DataFrame) -> DataFrame:
    """``id, item, size, before``: each set's size and how many of its items surely come before this one.

    ``members`` has every ``item`` of every set ``id`` once. Items are counted by
    stretches of the order instead of being sorted, so a set of any size is spread
    over many tasks.
    """
    holders = members.groupBy("item").agg(F.count("*").alias("holders"))
    stretch = F.struct(F.floor(F.log2("holders")).alias("level"), F.shiftright(F.xxhash64("item"), 56).alias("part"))
    placed = checkpointed(lookup_join(members, holders, "item", "inner").select("id", "item", stretch.alias("stretch")))
    counts = placed.groupBy("id", "stretch").agg(F.count("*").alias("n"))
    own = Window.partitionBy("id")
    earlier = own.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    known = counts.select("id", "stretch", F.sum("n").over(own).alias("size"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return lookup_join(placed, known, ["id", "stretch"], "inner").select("id", "item", "size", "before")


def first_items(ordered: DataFrame, percent: int) -> DataFrame:
    """The rows of ``ordered_items`` of which two sets share one if ``percent`` % of their union is in both."""
    shared = F.floor((F.col("size") * percent + 99) / 100)
    return ordered.where(F.col("before") <= F.col("size") - shared)


def sizes_fit(one: Column, other: Column, percent: int) -> Column:
    """Whether sets of these sizes can have ``percent`` % of their union in common."""
    return F.least(one, other) * 100 >= F.greatest(one, other) * percent
