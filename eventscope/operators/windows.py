"""Event-time window counts.

Windows are half-open ``[end - size, end)`` and aligned to the epoch, so with a 60 minute size and
a 5 minute slide every event falls in 12 windows; the label of a window is its end in epoch
milliseconds. Only windows holding at least one row are produced.

Rows that share a key and fall in the same windows are counted once, as a run: the first and the last of
these windows with the count. A key's runs in time order give its
spans, stretches of windows in which its count stays the same. Single windows are made from spans, where they are
needed; the ranking streams (:func:`eventscope.operators.topn.top_n_of_spans`) keep only the best of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventscope.functions.time import window_end_ms


def interval_ms(interval: str) -> Column:
    """The length of an interval such as ``"5 minutes"`` in milliseconds."""
    return F.expr(f"unix_millis(timestamp_seconds(0) + INTERVAL {interval})")


def window_runs(df: DataFrame, keys: list[str], ts: str, size: str, slide: str, count_name: str = "count", *more: Column) -> DataFrame:
    """Rows by key and the windows that hold them: ``*keys, first_ms, last_ms, count_name``, the ends of the
    first and the last window, and the aggregates ``more``."""
    t, size_ms, slide_ms = F.unix_millis(ts), interval_ms(size), interval_ms(slide)
    before = t - size_ms
    run = [*keys, "first_ms", "last_ms"]
    rows = df.where(F.col(ts).isNotNull()).select(
        *keys,
        (before - F.pmod(before, slide_ms) + slide_ms + size_ms).alias("first_ms"),
        (t - F.pmod(t, slide_ms) + size_ms).alias("last_ms"), *([ts] if more else []),
    )
    return deal(rows, *run).groupBy(*run).agg(F.count(F.lit(1)).alias(count_name), *more)


# Shuffles into more tasks than this keep the rows that a task sends in memory and sort them.
UNSORTED = 200


def deal(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal ``keys`` in one task, for keys that few rows share.

    Grouping before a shuffle would hold nearly every row that a task reads, and a file can be read by a single
    task. So rows are dealt out first, into more tasks than other shuffles have.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(tasks, min(FINER * tasks, UNSORTED)), *keys)


# Windows in a period. Periods are worked off one by one, so what a task holds at a time is close in time.
PERIOD = 96
# Spans are made in so many times the tasks of other shuffles, as each run can become many rows there.
FINER = 8


def spans_of_runs(runs: DataFrame, keys: list[str], slide_ms: Column, count_name: str = "count") -> DataFrame:
    """Stretches of windows that hold equally many rows of a key: ``*keys, first_ms, last_ms, slide_ms, count_name``,
    with the ends of the first and the last window. The count of a key rises where a run starts and falls after its
    last window. No span goes beyond a period, so a key that is always busy is dealt over many tasks."""
    period_ms = slide_ms * PERIOD
    # Windows need not end at whole multiples of the slide, but they all end equally far behind one.
    begin = lambda end: F.col(end) - F.pmod(F.col(end) - F.pmod(end, slide_ms), period_ms)
    periods = F.sequence(begin("first_ms"), begin("last_ms"), period_ms)
    together = ["period", *keys]
    tasks = FINER * int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = runs.select(*keys, "first_ms", "last_ms", slide_ms.alias("slide_ms"), F.col(count_name).alias("by"),
                      F.explode(periods).alias("period")).repartition(tasks, *together)
    rise = F.greatest("first_ms", "period")
    fall = F.least(F.col("last_ms"), F.col("period") + F.col("slide_ms") * (PERIOD - 1)) + F.col("slide_ms")
    edges = F.array(F.struct(rise.alias("at"), F.col("by")), F.struct(fall.alias("at"), (-F.col("by")).alias("by")))
    changes = cut.select(*together, "slide_ms", F.explode(edges).alias("edge")).select(*together, "slide_ms", "edge.at", "edge.by")
    in_time = Window.partitionBy(*together).orderBy("at")
    held = changes.select(*keys, "at", "slide_ms", F.sum("by").over(in_time).alias(count_name), F.lead("at").over(in_time).alias("until"))
    return held.where((F.col(count_name) > 0) & (F.col("until") > F.col("at"))).select(
        *keys, F.col("at").alias("first_ms"), (F.col("until") - F.col("slide_ms")).alias("last_ms"), "slide_ms", count_name)


def counts_of_spans(spans: DataFrame, keys: list[str], count_name: str = "count") -> DataFrame:
    """Rows per window and key: ``window_end_ms, *keys, count_name``."""
    return spans.select(F.explode(F.sequence("first_ms", "last_ms", "slide_ms")).alias("window_end_ms"), *keys, count_name)


def sliding_spans(df: DataFrame, keys: list[str], ts: str, size: str, slide: str, count_name: str = "count") -> DataFrame:
    """The spans of the rows of ``df``, see :func:`spans_of_runs`."""
    return spans_of_runs(window_runs(df, keys, ts, size, slide, count_name), keys, interval_ms(slide), count_name)


def windowed_counts(
    df: DataFrame,
    keys: list[str],
    ts: str = "ts",
    size: str = "60 minutes",
    slide: str | None = "5 minutes",
    count_name: str = "count",
) -> DataFrame:
    """Rows per window and key: ``window_end_ms, *keys, count_name``. ``slide=None`` gives tumbling windows."""
    if slide and slide != size:
        return counts_of_spans(sliding_spans(df, keys, ts, size, slide, count_name), keys, count_name)
    return (
        df.groupBy(F.window(F.col(ts), size).alias("window"), *keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .select(window_end_ms("window").alias("window_end_ms"), *keys, count_name)
    )
