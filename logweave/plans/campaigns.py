"""Scanning clients that probe nearly the same paths: one campaign behind many addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.web import page_of
from logweave.operators.components import connected_components
from logweave.operators.similar_sets import first_items, ordered_items, sizes_fit
from logweave.plans.joins import lookup_join
from logweave.session import checkpointed


def _alike(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of sets that have at least ``percent`` % of their union in common."""
    pairs = pairs.where(sizes_fit(F.col("a_size"), F.col("b_size"), percent)).distinct()
    shared = pairs.join(members.withColumnRenamed("id", "a"), "a").join(members.withColumnRenamed("id", "b"), ["b", "item"])
    both = shared.groupBy("a", "b", "a_size", "b_size").agg(F.count("*").alias("both"))
    return both.where(F.col("both") * 100 >= (F.col("a_size") + F.col("b_size") - F.col("both")) * percent).select("a", "b")


def scanner_campaigns(requests: DataFrame, percent: int = 80, fewest: int = 3) -> DataFrame:
    """Clients in a campaign: ``ip_hash, campaign, clients, paths, requests``.

    ``requests`` are labelled requests; only those without a router count. Clients
    are alike if ``percent`` % of the paths that either probes are probed by both, and
    a chain of alike clients is a campaign, named after its first client. Clients
    with under ``fewest`` paths, and those like no other, have no row.

    Clients with equal paths are compared as one. Those that meet at a rare path are
    compared with one of them first, which joins most of a large campaign; all
    others are then compared only across the groups found so far.
    """
    probes = checkpointed(requests.where(F.col("router") == "").groupBy("ip_hash", page_of(F.col("path")).alias("item")).agg(F.count("*").alias("requests")))
    same = ["paths", "low", "high"]
    clients = probes.groupBy("ip_hash").agg(
        F.count("*").alias("paths"), F.sum("requests").alias("requests"),
        F.bit_xor(F.xxhash64("item")).alias("low"), F.bit_xor(F.xxhash64(F.lit(1), "item")).alias("high")).where(F.col("paths") >= fewest)
    sets = checkpointed(clients.groupBy(*same).agg(F.min("ip_hash").alias("id"), F.count("*").alias("clients")))
    members = checkpointed(lookup_join(probes.select(F.col("ip_hash").alias("id"), "item"), sets.select("id"), "id", "left_semi"))

    first = checkpointed(first_items(ordered_items(members), percent).select("item", "id", "size"))
    one = first.groupBy("item").agg(F.min(F.struct("id", "size")).alias("one"))
    near = lookup_join(first, one, "item", "inner").where(F.col("id") != F.col("one.id"))
    links = checkpointed(_alike(near.select(F.col("one.id").alias("a"), F.col("id").alias("b"), F.col("one.size").alias("a_size"), F.col("size").alias("b_size")), members, percent))
    joined = connected_components(links).select(F.col("node").alias("id"), "root")
    first = lookup_join(first, joined, "id").withColumn("root", F.coalesce("root", "id"))
    apart = first.groupBy("item").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most")
    first = lookup_join(first, apart.select("item"), "item", "left_semi")
    a, b = (first.select("item", *[F.col(c).alias(n) for c, n in (("id", s), ("size", f"{s}_size"), ("root", f"{s}_root"))]) for s in "ab")
    across = a.join(b, "item").where("a_root < b_root").select("a", "b", "a_size", "b_size")
    links = links.unionByName(_alike(across, members, percent))

    roots = connected_components(links).select(F.col("node").alias("id"), F.col("root").alias("campaign"))
    sets = checkpointed(sets.join(roots, "id", "left").withColumn("campaign", F.coalesce("campaign", "id")))
    sizes = sets.groupBy("campaign").agg(F.sum("clients").alias("clients")).where(F.col("clients") > 1)
    found = lookup_join(clients, sets.select(*same, "campaign"), same, "inner")
    return lookup_join(found, sizes, "campaign", "inner").select("ip_hash", "campaign", "clients", "paths", "requests")
