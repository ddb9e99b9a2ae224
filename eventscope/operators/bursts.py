"""Failure bursts: per key, a burst opens at the first event not yet in a burst (time t0) and takes
every following event with time at most ``t0 + within``; the next event opens the next burst.

Unlike a session window this does not keep extending, and whether an event opens a burst depends
on every earlier event of the key. The plan still never runs a sequential loop over a key:

1. Rows are pre-aggregated to one row per ``(key, time)`` with a count - a partial aggregate, so a
   hot key collapses map-side. All rows at one instant are in the same burst, and a key has at most
   one row per distinct instant, so its rows are bounded by the time span, not by the row count.
2. For integer times, the offset of an instant from its burst's first instant is a state in
   ``0..within``, and each instant maps the previous state to the next one (``s + gap`` while that
   stays within the limit, else 0). These maps compose, so the state of every instant is the
   composition of all maps before it - a prefix computed by pointer doubling: pass k composes each
   row's map with the one ``2^k`` rows earlier (``lag``). ``ceil(log2(run length))`` passes suffice,
   where a run is a stretch of instants with gaps of at most ``within`` (no burst spans a wider gap).
3. ``time - state`` is each instant's burst start, and bursts are a group-by on it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bursts(df: DataFrame, keys: list[str], time: str, within: int, min_count: int = 2) -> DataFrame:
    """``*keys, first_time, last_time, event_count`` for every burst with at least ``min_count`` rows.

    ``time`` must hold integers (epoch seconds) and ``within`` be a non-negative integer.
    """
    w = int(within)
    per_instant = df.groupBy(*keys, time).agg(F.count(F.lit(1)).alias("__n"))
    by_key = Window.partitionBy(*keys).orderBy(time) if keys else Window.orderBy(time)
    gap = F.col(time) - F.lag(time).over(by_key)
    # The map of an instant, as an array indexed by the previous state: a first instant or a gap
    # wider than the limit maps every state to 0 (a new burst).
    step = F.array(*[F.when(F.lit(s) + gap <= w, F.lit(s) + gap).otherwise(F.lit(0)) for s in range(w + 1)])
    rows = per_instant.withColumn("__f", step.cast("array<bigint>")).withColumn(
        "__run_start", F.coalesce(gap > w, F.lit(True))
    )

    longest = (
        rows.withColumn("__run", F.sum(F.col("__run_start").cast("bigint")).over(
            by_key.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "__run").count().agg(F.max("count")).first()[0]
    )
    passes = max(1, math.ceil(math.log2(longest))) if longest and longest > 1 else 0
    for k in range(passes):
        earlier = F.lag("__f", 2**k).over(by_key)
        composed = F.transform(earlier, lambda v: F.element_at(F.col("__f"), (v + 1).cast("int")))
        rows = rows.withColumn("__f", F.coalesce(composed, F.col("__f")))

    anchored = rows.withColumn("__start", F.col(time) - F.element_at("__f", 1))
    found = anchored.groupBy(*keys, "__start").agg(
        F.max(time).alias("last_time"), F.sum("__n").alias("event_count")
    )
    return found.select(*keys, F.col("__start").alias("first_time"), "last_time", "event_count").where(
        F.col("event_count") >= min_count
    )
