"""Hours that differ strongly from the same hour of other weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

METRICS = ("requests", "errors")
WEEK_HOURS = 7 * 24


def _median(values: Column) -> Column:
    """The median of an array of numbers; of an even number of them the mean of the middle two."""
    middle = lambda v, at: F.element_at(v, at.cast("int"))
    n = F.size(values)
    return F.transform(F.array(F.array_sort(values)), lambda v: (middle(v, F.floor((n + 1) / 2)) + middle(v, F.floor(n / 2) + 1)) / 2.0)[0]


def unusual_hours(requests: DataFrame, times: float = 5.0) -> DataFrame:
    """Outages, surges and attacks: ``router, hour, metric, value, usual, deviation``.

    ``requests`` is the stored request rollup. Every hour from a router's first
    one to the last of all is compared with its peers, the same hour of the week
    in other weeks: ``usual`` is their median and ``deviation`` the median distance
    from it, both of which outliers hardly move. An hour is unusual if it lies more
    than ``times`` the deviation, or than ``times`` 1, from the usual value. Hours
    without requests have value 0 and can be unusual too.
    """
    hits = F.col("hits")
    hourly = requests.groupBy("router", "hour").agg(
        F.sum(hits).alias("requests"), F.sum(F.when(F.col("status").between(500, 599), hits).otherwise(0)).alias("errors"))
    number = F.floor(F.unix_seconds("hour") / 3600)
    known = hourly.select("router", number.alias("at"), *METRICS)
    end = requests.agg(F.max(number).alias("end"))
    routers = known.groupBy("router").agg(F.min("at").alias("begin")).join(F.broadcast(end))
    hours = routers.select("router", F.explode(F.sequence("begin", "end")).alias("at"))
    filled = hours.join(known, ["router", "at"], "left").fillna(0, list(METRICS))
    # As many peers as there are weeks in the store, so they fit in one row.
    peers = filled.groupBy("router", F.pmod("at", F.lit(WEEK_HOURS)).alias("slot")).agg(F.collect_list(F.struct("at", *METRICS)).alias("peers"))
    each = peers.select("router", "peers", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"peers.{m}").alias("numbers")) for m in METRICS])).alias("m"))
    usual = each.select("router", "peers.at", "m.*", _median(F.col("m.numbers")).alias("usual"))
    spread = usual.withColumn("deviation", _median(F.transform("numbers", lambda v: F.abs(v - F.col("usual")))))
    rows = spread.select("router", "metric", "usual", "deviation", F.explode(F.arrays_zip(F.col("at"), F.col("numbers").alias("value"))).alias("p"))
    found = rows.select("router", F.timestamp_seconds(F.col("p.at") * 3600).alias("hour"), "metric", F.col("p.value").alias("value"), "usual", "deviation")
    return found.where(F.abs(F.col("value") - F.col("usual")) > times * F.greatest("deviation", F.lit(1.0)))
