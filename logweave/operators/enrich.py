"""Labelling of typed requests: traffic class, agent category, browser,
operating system, pseudonymous visitor hash, referrer host, latency bucket
and the rollup keys ``hour`` and ``router``.

Every label is a built-in column expression, so a labelled request is one
narrow projection and labels no report needs are pruned away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions import labels as L
from logweave.functions import web as W
from logweave.functions.timeutil import utc_hour

UNROUTED = "unrouted"


def classify_traffic(requests: DataFrame) -> DataFrame:
    """Adds ``is_bot`` and ``traffic_class`` ('unrouted', 'bot' or 'human')."""
    bot = L.is_bot(F.col("user_agent"))
    return requests.withColumn("is_bot", bot).withColumn(
        "traffic_class", L.traffic_class(F.col("router"), F.col("is_bot"))
    )


def classify_agent_category(requests: DataFrame) -> DataFrame:
    """Adds ``category``: a named crawler, 'bot', or a coarse browser name."""
    return requests.withColumn("category", L.agent_category(F.col("user_agent")))


def classify_browser(requests: DataFrame) -> DataFrame:
    """Adds ``browser``: one of eight browser labels."""
    return requests.withColumn("browser", L.browser(F.col("user_agent")))


def classify_os(requests: DataFrame) -> DataFrame:
    """Adds ``os``: one of seven operating-system labels (bots too)."""
    return requests.withColumn("os", L.operating_system(F.col("user_agent")))


def pseudonymize_ips(requests: DataFrame, salt: str) -> DataFrame:
    """Adds ``ip_hash``, a salted truncated SHA-256 of the address as logged.

    The salt must be stable across runs and kept secret: with a new salt the
    same visitor hashes differently and is counted again.
    """
    return requests.withColumn("ip_hash", W.ip_hash(F.col("ip"), salt))


def rollup_keys(requests: DataFrame) -> DataFrame:
    """Adds ``hour`` (UTC hour of ``ts``) and ``router_key`` ('' becomes 'unrouted')."""
    return requests.withColumn("hour", utc_hour(F.col("ts"))).withColumn(
        "router_key", F.when(F.col("router") == "", F.lit(UNROUTED)).otherwise(F.col("router"))
    )


def label_requests(requests: DataFrame, salt: str) -> DataFrame:
    """All labels at once, sharing one lower-casing of the agent per label rule."""
    bot = L.is_bot(F.col("user_agent"))
    df = requests.withColumn("is_bot", bot)
    df = df.select(
        "*",
        L.traffic_class(F.col("router"), F.col("is_bot")).alias("traffic_class"),
        L.agent_category(F.col("user_agent"), F.col("is_bot")).alias("category"),
        L.browser(F.col("user_agent"), F.col("is_bot")).alias("browser"),
        L.operating_system(F.col("user_agent")).alias("os"),
        W.ip_hash(F.col("ip"), salt).alias("ip_hash"),
        W.referrer_host(F.col("referer")).alias("referrer"),
        W.latency_bucket(F.col("duration_ms")).alias("bucket"),
    )
    return rollup_keys(df)
