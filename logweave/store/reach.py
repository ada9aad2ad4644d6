"""Visitor numbers for any range of days from small stored summaries.

A summary is a HyperLogLog sketch of the visitors of one hour and router, a few
kilobytes at most. Sketches merge without counting anybody twice, so any range
and any set of routers can be answered without reading visitor hashes again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.timeutil import utc_date
from logweave.operators.scope import Scope
from logweave.store.store import RollupStore

TABLE = "visitor_sketches"
#: Buckets of a sketch, as a power of two: the standard error is 0.7 %, and far less for small numbers.
PRECISION = 14
SPANS = (1, 7, 30)


def add_visitor_summaries(store: RollupStore, visitors: DataFrame, batch_id: str | None = None) -> None:
    """Add summaries of new ``hour, router, ip_hash`` rows to the store.

    Earlier summaries stay as they are: late visitors of an old hour get another one
    beside it, and visitors seen before don't count again.
    """
    sketch = F.hll_sketch_agg("ip_hash", F.lit(PRECISION)).alias("sketch")
    store.append({TABLE: visitors.groupBy("hour", "router").agg(sketch)}, batch_id)


def visitors_between(store: RollupStore, scope: Scope) -> DataFrame:
    """Estimated visitors of the scope's hours and routers together, as one row ``visitors``."""
    chosen = scope.where(store.read(TABLE, with_day=True))
    return chosen.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0)).cast("double").alias("visitors"))


def visitor_reach(store: RollupStore, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """For each day and router with visitors, the estimated visitors of the last 1, 7 and 30 days.

    Spans are calendar days that end with the day itself. Returns ``day, router``
    and ``visitors_<span>d`` for each span.
    """
    daily = store.read(TABLE).groupBy(utc_date(F.col("hour")).alias("day"), "router").agg(F.hll_union_agg("sketch").alias("sketch"))
    in_order = Window.partitionBy("router").orderBy(F.unix_date("day"))
    last = lambda n: F.hll_sketch_estimate(F.hll_union_agg("sketch").over(in_order.rangeBetween(1 - n, 0))).cast("double")
    return daily.select("day", "router", *[last(n).alias(f"visitors_{n}d") for n in spans])
