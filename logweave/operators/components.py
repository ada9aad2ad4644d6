"""Connected components of a graph that is only ever held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has an edge.

    ``edges`` has two columns of integers or of strings. Returns ``node, root``, one row per
    node, roots included. Alternating star contractions: first every larger
    neighbour of a node moves to the smallest node around it, then every
    smaller one does; the number of repetitions grows with the logarithm of
    the component size. Minima are pre-aggregated before each shuffle, so a
    node with very many neighbours is never gathered in one task.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    stars = edges.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).filter("a < b").distinct()
    stars, before = checkpointed(stars), None
    while (now := _signature(stars)) != before:
        stars, before = checkpointed(_contracted(stars)), now
    roots = stars.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    return stars.select(F.col("b").alias("node"), F.col("a").alias("root")).unionByName(roots)


def _contracted(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    large = both.filter("v > u").join(lowest, "u").select(F.col("low").alias("a"), F.col("v").alias("b")).distinct()
    lowest = large.groupBy("b").agg(F.min("a").alias("low"))
    return (
        large.join(lowest, "b")
        .select(F.explode(F.array(F.struct(F.col("low").alias("a"), F.col("b").alias("b")),
                                  F.struct(F.col("low").alias("a"), F.col("a").alias("b")))).alias("e"))
        .select("e.a", "e.b").filter("a < b").distinct()
    )


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
