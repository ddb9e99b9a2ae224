"""What a windowed stream misses: rows that arrive after some of their windows have closed.

Such rows are left out of closed windows without a word. Here a stored table is replayed through the stream in
steps of arrival, and each trigger's rows are held against the watermark that judges them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventscope.plans.clickstream_lines import CSV_FIELDS_QUERY
from eventscope.sources.sinks import new_run_dir
from eventscope.sources.tables import SEQ_PER_DAY, read_lines
from eventscope.streaming.rankings import (
    RANKED_ITEMS,
    close_ranking,
    item_events,
    read_ranking,
    start_counts,
    start_hot_items_stream,
    url_events,
)
from eventscope.streaming.replay import replay
from eventscope.streaming.sinks import read_batches, write_batch_once

REPORT_SCHEMA = T.StructType([
    T.StructField("stream", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("watermark", T.TimestampType()),
    T.StructField("missed_window_ends_ms", T.ArrayType(T.LongType())),
    T.StructField("dropped_from_all", T.BooleanType()),
])
MISSED_SCHEMA = "window_end_ms long, item_id long, missed_views long"


def window_ends_ms(ts: str, size_s: int, slide_s: int) -> Column:
    """The ends of all windows that hold a time, as an array."""
    second = F.unix_seconds(ts)
    ends = F.transform(F.sequence(F.lit(1), F.lit(-(-size_s // slide_s))), lambda i: (F.floor(second / slide_s) + i) * slide_s)
    return F.transform(F.filter(ends, lambda e: e - size_s <= second), lambda e: e * 1000)


def late_rows(good: DataFrame, watermark_ms: int, size_s: int, slide_s: int) -> DataFrame:
    """Rows with ``ts`` that miss a window, as it ends at or before the watermark: the row, ``missed`` and
    ``dropped_from_all``."""
    ends = window_ends_ms("ts", size_s, slide_s)
    missed = F.filter(ends, lambda e: e <= watermark_ms)
    return good.where(F.unix_millis("ts") < watermark_ms).select("*", ends.alias("ends"), missed.alias("missed")).where(F.size("missed") > 0).select(
        "*", (F.size("missed") == F.size("ends")).alias("dropped_from_all")).drop("ends")


def stream_late_data_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the raw lines, two days at a time, through the window counts of the hot-items and hot-URLs streams; return
    every row that came too late for a window, with its trigger, its watermark and the windows missed."""
    reports = []
    for table, events, key, size_s, slide_s, disorder in (
        ("access_log", url_events, "url", 60, 5, "60 seconds"),
        ("behavior_csv", item_events, "item_id", 3600, 300, "1 millisecond"),
    ):
        work = new_run_dir(spark, f"late_{table}")

        def report(rows: DataFrame, step: int, watermark: int) -> None:
            late = late_rows(rows, watermark, size_s, slide_s).select(
                F.lit(table).alias("stream"), F.lit(step).cast("long").alias("batch_id"), "seq", "ts",
                F.timestamp_millis(F.lit(watermark)).alias("watermark"), F.col("missed").alias("missed_window_ends_ms"),
                "dropped_from_all")
            write_batch_once(late, os.path.join(work, "late"), step)

        replay(read_lines(spark, tables_dir, table), 2 * SEQ_PER_DAY, os.path.join(work, "pace"), lambda pace, arrived: start_counts(
            pace, events, key, f"{size_s} seconds", f"{slide_s} seconds", disorder, os.path.join(work, "out"),
            os.path.join(work, "checkpoint"), lambda spans, _: spans.write.format("noop").mode("overwrite").save(), late=report, arrived=arrived))
        reports.append(read_batches(spark, os.path.join(work, "late"), REPORT_SCHEMA))
    return reports[0].unionByName(reports[1])


def stream_replay_hot_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the clickstream lines through the hot-items stream, six hours of arrival a trigger; return each
    window's ranking with the views of its items that came after the window had closed."""
    work = new_run_dir(spark, "replay_hot_items")
    out, checkpoint, missed = (os.path.join(work, d) for d in ("out", "checkpoint", "missed"))

    def count_missed(events: DataFrame, step: int, watermark: int) -> None:
        late = late_rows(events.where(F.col("item_id").isNotNull()), watermark, 3600, 300)
        write_batch_once(late.select(F.explode("missed").alias("window_end_ms"), "item_id").groupBy(
            "window_end_ms", "item_id").agg(F.count(F.lit(1)).alias("missed_views")), missed, step)

    replay(read_lines(spark, tables_dir, "behavior_csv"), SEQ_PER_DAY // 4, os.path.join(work, "pace"),
           lambda pace, arrived: start_hot_items_stream(pace, out, checkpoint, leaderboard=None, late=count_missed, arrived=arrived))
    close_ranking(spark, out, checkpoint, "item_id", 3, leaderboard=None)
    sums = read_batches(spark, missed, MISSED_SCHEMA).groupBy("window_end_ms", "item_id").agg(
        F.sum("missed_views").alias("missed_views"))
    return read_ranking(spark, out, RANKED_ITEMS).join(sums, ["window_end_ms", "item_id"], "left").select(
        "window_end_ms", "rank", "item_id", "view_count", F.coalesce("missed_views", F.lit(0)).alias("missed_views"))


STREAM_REPLAY_HOT_ITEMS_SQL = CSV_FIELDS_QUERY + """
, g AS (SELECT item_id, b, epoch_s, seq // 2764800000000 AS step FROM r WHERE reason IS NULL),
m AS (SELECT step, max(max(epoch_s)) OVER (ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
      FROM g GROUP BY step),
c AS (SELECT (epoch_s // 300 + i) * 300 AS e, item_id,
             count(*) FILTER (newest IS NULL OR (epoch_s // 300 + i) * 300 >= newest) AS view_count,
             count(*) FILTER ((epoch_s // 300 + i) * 300 < newest) AS missed_views
      FROM g JOIN m USING (step), range(1, 13) t(i) WHERE b = 'pv' GROUP BY ALL)
SELECT e * 1000 AS window_end_ms, CAST(rank AS INTEGER) AS rank, item_id, view_count, missed_views FROM (
  SELECT *, row_number() OVER (PARTITION BY e ORDER BY view_count DESC, item_id) AS rank FROM c WHERE view_count > 0)
WHERE rank <= 3
"""
