"""Leaderboard texts: one block of text per window from its ranked rows.

The ranked rows are gathered per window with ``collect_list`` - bounded by N rows per window, since
the input is already cut to the top N - sorted by rank and joined into one string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventscope.functions.time import epoch_ms_to_utc_text

# Item leaderboard: a header with a full-width colon and the window end in epoch milliseconds,
# then one line per rank: "{rank}:商品ID={item_id}浏览量={count}".
ITEM_HEADER = "时间："
ITEM_LINE = "%d:商品ID=%d浏览量=%d\n"

# URL leaderboard: a header with an ASCII colon and the window end as UTC text,
# then one line per rank: "No{rank}: url={url} 流量={count}".
URL_HEADER = "时间:"
URL_LINE = "No%d: url=%s 流量=%d\n"


def _leaderboard(ranked: DataFrame, header: Column, line: Column) -> DataFrame:
    per_window = ranked.groupBy("window_end_ms").agg(
        F.array_sort(F.collect_list(F.struct(F.col("rank"), line.alias("text")))).alias("lines")
    )
    return per_window.select(
        "window_end_ms",
        F.concat(header, F.array_join(F.transform("lines", lambda x: x.getField("text")), "")).alias("report"),
    )


def item_leaderboard(ranked: DataFrame, key: str = "item_id", count: str = "view_count") -> DataFrame:
    """``window_end_ms, report`` from ranked item rows (window_end_ms, rank, item_id, view_count)."""
    header = F.concat(F.lit(ITEM_HEADER), F.col("window_end_ms").cast("string"), F.lit("\n"))
    line = F.format_string(ITEM_LINE, F.col("rank"), F.col(key), F.col(count))
    return _leaderboard(ranked, header, line)


def url_leaderboard(ranked: DataFrame, key: str = "url", count: str = "view_count") -> DataFrame:
    """``window_end_ms, report`` from ranked URL rows (window_end_ms, rank, url, view_count)."""
    header = F.concat(F.lit(URL_HEADER), epoch_ms_to_utc_text(F.col("window_end_ms")), F.lit("\n"))
    line = F.format_string(URL_LINE, F.col("rank"), F.col(key), F.col(count))
    return _leaderboard(ranked, header, line)
