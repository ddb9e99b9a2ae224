"""Approximate top-N per window with mergeable Misra-Gries summaries (Agarwal et al., "Mergeable
Summaries", PODS 2012).

Each task summarises its rows into at most ``k`` counters per window, so the shuffle carries at
most ``k`` rows per window per task however many distinct keys there are - the long tail is never
shipped. Summaries are merged by adding counters and subtracting the (k+1)-th largest sum. Every
estimate undercounts by at most ``V / (k + 1)`` where ``V`` is the window's row count, so the
default ``k = 999`` keeps the error within ``V / 1000``, and the key at rank r has a true count of at
least the r-th largest true count minus that error.

Keys whose counter falls to zero are still kept (with estimate 0) up to ``k`` per window and task,
so a window with at least N distinct keys always reports N of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventscope import ship_code_by_value


def _prune(acc: pd.DataFrame, k: int) -> pd.DataFrame:
    """Keep the ``k`` largest counters per window, less the (k+1)-th largest (the Misra-Gries step)."""
    acc = acc.sort_values(["w", "cnt"], ascending=[True, False], kind="stable")
    pos = acc.groupby("w", sort=False).cumcount()
    cut = acc.loc[pos == k, ["w", "cnt"]].rename(columns={"cnt": "cut"})
    kept = acc.loc[pos < k].merge(cut, on="w", how="left")
    kept["cnt"] = kept["cnt"] - kept["cut"].fillna(0).astype("int64")
    return kept.drop(columns="cut")


def _merge(parts: list[pd.DataFrame], k: int) -> pd.DataFrame:
    merged = pd.concat(parts, ignore_index=True).groupby(["w", "key"], sort=False)["cnt"].sum().reset_index()
    return _prune(merged, k)


def _window_ends(seconds: np.ndarray, size_s: int, slide_s: int) -> tuple[np.ndarray, np.ndarray]:
    """Every epoch-aligned window ``[end - size, end)`` holding each time: (row index, end in ms)."""
    base = np.floor_divide(seconds, slide_s)
    steps = np.arange(1, -(-size_s // slide_s) + 2)
    ends = (base[:, None] + steps[None, :]) * slide_s
    inside = (ends - size_s <= seconds[:, None]) & (ends > seconds[:, None])
    rows, cols = np.nonzero(inside)
    return rows, ends[rows, cols] * 1000


def _summarise(k: int, size_s: int, slide_s: int, buffer_rows: int = 500_000):
    """Per task: each Arrow batch of (time, key) rows is fanned out to its windows and counted exactly;
    counts are merged and cut back to ``k`` counters per window whenever the buffered counts exceed
    ``buffer_rows`` rows, and once at the end. Where that leaves more than half of them, as windows are many or
    have few keys each, they are passed on as a summary of their own, so that a task's memory does not grow
    with its rows. The errors of summaries add up to no more than that of one over all rows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: list[pd.DataFrame] = []
        buffered = 0
        for pdf in batches:
            if pdf.empty:
                continue
            rows, ends = _window_ends(pdf["t"].to_numpy(dtype="int64"), size_s, slide_s)
            fanned = pd.DataFrame({"w": ends, "key": pdf["key"].to_numpy()[rows]})
            part = fanned.groupby(["w", "key"], sort=False).size().rename("cnt").reset_index()
            parts.append(part)
            buffered += len(part)
            if buffered > buffer_rows:
                parts = [_merge(parts, k)]
                buffered = len(parts[0])
                if buffered > buffer_rows // 2:
                    yield parts[0][["w", "key", "cnt"]]
                    parts, buffered = [], 0
        if parts:
            acc = _merge(parts, k)
            if not acc.empty:
                yield acc[["w", "key", "cnt"]]

    return run


def _seconds(df: DataFrame, interval: str) -> int:
    """Whole seconds of an interval literal such as ``"5 minutes"``."""
    row = df.sparkSession.sql(f"SELECT unix_seconds(timestamp_seconds(0) + INTERVAL {interval}) AS s").first()
    return int(row["s"])


def approx_top_n_per_window(
    df: DataFrame,
    key: str,
    ts: str,
    size: str,
    slide: str,
    n: int,
    count_name: str = "view_count",
    k: int = 999,
) -> DataFrame:
    """``window_end_ms, rank, key, count_name``: the top ``n`` keys per window by estimated count."""
    ship_code_by_value()
    k = max(int(k), int(n))
    key_type = df.schema[key].dataType
    size_s, slide_s = _seconds(df, size), _seconds(df, slide)
    rows = df.select(F.unix_seconds(F.col(ts)).alias("t"), F.col(key).alias("key"))
    schema = T.StructType(
        [T.StructField("w", T.LongType()), T.StructField("key", key_type), T.StructField("cnt", T.LongType())]
    )
    summaries = rows.mapInPandas(_summarise(k, size_s, slide_s), schema)
    merged = summaries.groupBy("w", "key").agg(F.sum("cnt").alias("s"))
    # The estimates need no more than the k + 1 largest sums; up to 1,000 Spark cuts before the shuffle.
    place = F.row_number().over(Window.partitionBy("w").orderBy(F.col("s").desc(), F.col("key").asc()))
    largest = merged.withColumn("place", place).where(F.col("place") <= k + 1)
    cut = F.max(F.when(F.col("place") == k + 1, F.col("s"))).over(Window.partitionBy("w"))
    estimated = largest.withColumn("est", F.col("s") - F.coalesce(cut, F.lit(0)))
    rank = Window.partitionBy("w").orderBy(F.col("est").desc(), F.col("key").asc())
    ranked = estimated.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= n)
    return ranked.select(
        F.col("w").alias("window_end_ms"), "rank", F.col("key").alias(key), F.col("est").alias(count_name)
    )
