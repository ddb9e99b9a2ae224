"""Jobs over the raw clickstream lines (``behavior_csv``): ingest with quarantine, the whole hot-items
job, lateness in arrival order, and hot items with late views dropped as a stream would."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventscope.operators.ordering import with_prior_max
from eventscope.operators.reports import item_leaderboard
from eventscope.operators.topn import top_n_by_count
from eventscope.functions.time import window_end_ms
from eventscope.plans.common import PAGE_VIEW, ranked_windows
from eventscope.sources import clickstream as cs
from eventscope.sources.sinks import TYPED, new_run_dir, read_parsed_lines, write_parsed_lines, write_table
from eventscope.sources.tables import read_lines

# ---------------------------------------------------------------------------------------------
# Ingest


ACTIONS = "seq long, user_id long, item_id long, category_id int, behavior string, ts timestamp"


def run_ingest_clickstream(lines: DataFrame, path: str) -> None:
    """Parse every line once and write the typed actions and the bad lines together to ``path``."""
    write_parsed_lines(cs.parse_clickstream_lines(lines), ["user_id", "item_id", "category_id", "behavior", "ts"], path)


def ingest_clickstream_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the clickstream lines into a fresh table with a quarantine; return the typed user actions
    of every well-formed line, with its arrival position."""
    path = os.path.join(new_run_dir(spark, "ingest_clickstream_csv"), "lines")
    run_ingest_clickstream(read_lines(spark, tables_dir, "behavior_csv"), path)
    return read_parsed_lines(spark, path, TYPED, ACTIONS)


def clickstream_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every clickstream line that cannot be parsed, with the first reason found, to a fresh
    quarantine table; return it."""
    path = os.path.join(new_run_dir(spark, "clickstream_bad_lines"), "quarantine")
    write_table(cs.clickstream_bad(cs.parse_clickstream_lines(read_lines(spark, tables_dir, "behavior_csv"))), path)
    return spark.read.parquet(path)


# The clickstream parse in DuckDB: the five fields, trimmed, with strict integer checks.
CSV_FIELDS_QUERY = r"""
WITH p AS (
  SELECT seq, line, string_split(line, ',') AS parts FROM behavior_csv),
f AS (
  SELECT seq, line, len(parts) AS n,
         regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS u,
         regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS i,
         regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS c,
         regexp_replace(parts[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS b,
         regexp_replace(parts[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s
  FROM p),
t AS (
  SELECT seq, line, n, b,
         CASE WHEN regexp_full_match(u, '[+-]?[0-9]+') THEN TRY_CAST(u AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(i, '[+-]?[0-9]+') THEN TRY_CAST(i AS BIGINT) END AS item_id,
         CASE WHEN regexp_full_match(c, '[+-]?[0-9]+') THEN TRY_CAST(c AS INTEGER) END AS category_id,
         CASE WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN TRY_CAST(s AS BIGINT) END AS epoch_s
  FROM f),
r AS (
  SELECT *, CASE WHEN n < 5 THEN 'fields' WHEN user_id IS NULL THEN 'user_id' WHEN item_id IS NULL THEN 'item_id'
                 WHEN category_id IS NULL THEN 'category_id' WHEN epoch_s IS NULL THEN 'epoch_s' END AS reason
  FROM t)
"""

INGEST_CLICKSTREAM_CSV_SQL = CSV_FIELDS_QUERY + """
SELECT seq, user_id, item_id, category_id, b AS behavior, to_timestamp(epoch_s) AS ts FROM r WHERE reason IS NULL
"""

CLICKSTREAM_BAD_LINES_SQL = CSV_FIELDS_QUERY + "SELECT seq, line, reason FROM r WHERE reason IS NOT NULL"


# ---------------------------------------------------------------------------------------------
# Whole hot-items job


def hot_items_from_lines(lines: DataFrame, size: str = "60 minutes", slide: str = "5 minutes", n: int = 3) -> DataFrame:
    """Raw clickstream lines to the top ``n`` items by page views per sliding window, without writing tables."""
    views = cs.clickstream_good(cs.parse_clickstream_lines(lines)).where(F.col("behavior") == PAGE_VIEW)
    return ranked_windows(views, "item_id", "view_count", size, slide, n)


def run_hot_items_job(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    size: str = "60 minutes",
    slide: str = "5 minutes",
    n: int = 3,
    strict: bool = False,
) -> dict[str, str]:
    """The whole hot-items job: parse, quarantine bad lines (or stop on the first one when ``strict``),
    rank the top ``n`` items by page views per sliding window, and write tables under ``out_dir``:
    ``ranked``, ``reports`` and ``lines``, which holds the page views and the quarantine of one pass."""
    paths = {k: os.path.join(out_dir, k) for k in ("ranked", "reports", "lines")}
    parsed = cs.parse_clickstream_lines(lines)
    if strict:
        parsed = cs.require_all_good(parsed)
    write_parsed_lines(parsed.where(F.col("reason").isNotNull() | (F.col("behavior") == PAGE_VIEW)), ["item_id", "ts"], paths["lines"])
    views = read_parsed_lines(spark, paths["lines"], TYPED, "item_id long, ts timestamp")
    write_table(ranked_windows(views, "item_id", "view_count", size, slide, n), paths["ranked"])
    write_table(item_leaderboard(spark.read.parquet(paths["ranked"])), paths["reports"])
    return paths


def hot_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole hot-items job with its defaults into a fresh folder; return the ranked table."""
    paths = run_hot_items_job(spark, read_lines(spark, tables_dir, "behavior_csv"), new_run_dir(spark, "hot_items_job"))
    return spark.read.parquet(paths["ranked"])


HOT_ITEMS_JOB_SQL = CSV_FIELDS_QUERY + """
, v AS (SELECT item_id, epoch_s FROM r WHERE reason IS NULL AND b = 'pv'),
c AS (SELECT (epoch_s // 300 + i) * 300000 AS window_end_ms, item_id, count(*) AS view_count
      FROM v, range(1, 13) t(i) GROUP BY ALL)
SELECT window_end_ms, CAST(rank AS INTEGER) AS rank, item_id, view_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC, item_id) AS rank FROM c)
WHERE rank <= 3
"""


# ---------------------------------------------------------------------------------------------
# Lateness in arrival order


def typed_lines_with_prior_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good clickstream lines with ``max_seen`` = greatest epoch seconds of earlier good lines."""
    lines = read_lines(spark, tables_dir, "behavior_csv")
    good = cs.parse_clickstream_lines(lines).where(F.col("reason").isNull()).select(
        "seq", "item_id", "behavior", "epoch_s", "ts")
    return with_prior_max(good, "seq", "epoch_s", "max_seen", sized_from=lines.select("seq"))


def late_clickstream_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good lines whose event time is behind the newest event time seen before them."""
    rows = typed_lines_with_prior_max(spark, tables_dir)
    late = rows.where(F.col("epoch_s") < F.col("max_seen"))
    return late.select(
        "seq", "ts", F.timestamp_seconds("max_seen").alias("max_seen_ts"),
        (F.col("max_seen") - F.col("epoch_s")).alias("lateness_s"),
    )


LATE_CLICKSTREAM_LINES_SQL = CSV_FIELDS_QUERY + """
, g AS (SELECT seq, epoch_s, max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
        FROM r WHERE reason IS NULL)
SELECT seq, to_timestamp(epoch_s) AS ts, to_timestamp(m) AS max_seen_ts, m - epoch_s AS lateness_s
FROM g WHERE epoch_s < m
"""


def hot_items_with_late_drop(
    spark: SparkSession, tables_dir: str, size: str = "60 minutes", slide: str = "5 minutes", n: int = 3
) -> DataFrame:
    """Hot items as an ascending-time stream computes them: a view counts only in windows that were
    still open when it arrived, i.e. whose end is after the newest event time seen before it."""
    rows = typed_lines_with_prior_max(spark, tables_dir).where(F.col("behavior") == PAGE_VIEW)
    windowed = rows.select(F.window("ts", size, slide).alias("window"), "item_id", "max_seen")
    end_s = window_end_ms("window") / 1000
    open_windows = windowed.where(F.col("max_seen").isNull() | (end_s > F.col("max_seen")))
    counts = open_windows.groupBy(window_end_ms("window").alias("window_end_ms"), "item_id").agg(
        F.count(F.lit(1)).alias("view_count")
    )
    return top_n_by_count(counts, ["window_end_ms"], "item_id", "view_count", n).select(
        "window_end_ms", "rank", "item_id", "view_count"
    )


HOT_ITEMS_WITH_LATE_DROP_SQL = CSV_FIELDS_QUERY + """
, g AS (SELECT seq, item_id, b, epoch_s,
               max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
        FROM r WHERE reason IS NULL),
c AS (SELECT (epoch_s // 300 + i) * 300 AS e, item_id, count(*) AS view_count
      FROM g, range(1, 13) t(i)
      WHERE b = 'pv' AND (m IS NULL OR (epoch_s // 300 + i) * 300 > m) GROUP BY ALL)
SELECT e * 1000 AS window_end_ms, CAST(rank AS INTEGER) AS rank, item_id, view_count FROM (
  SELECT *, row_number() OVER (PARTITION BY e ORDER BY view_count DESC, item_id) AS rank FROM c)
WHERE rank <= 3
"""
