"""Spark session helpers: a local builder and the shared work folder.

Jobs that write (the rollup store, streaming checkpoints, lineage cuts) put
their files under the folder the cluster names in ``spark.checkpoint.dir``.
A local session without that setting gets a private folder, registered as the
checkpoint directory; on a cluster its absence is an error.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_local_session(
    cores: str = "*", shuffle_partitions: int = 8, app_name: str = "logweave", driver_memory: str = "8g"
) -> SparkSession:
    """A local session with UTC time, adaptive execution and no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; all hours and days are UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir``, else a new private one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all machines of the cluster share")
    local = tempfile.mkdtemp(prefix="logweave-work-")
    log.warning("%s is not set; using the local folder %s", CHECKPOINT_CONF, local)
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared work folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
