"""Web access-log analytics: ingest with quarantine, per-URL and per-address counts in one-minute
windows sliding by five seconds, the whole hot-URLs job, leaderboards, and lateness under the
sixty seconds of disorder that the streaming job allows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventscope.functions.time import window_end_ms
from eventscope.operators.heavy_hitters import approx_top_n_per_window
from eventscope.operators.ordering import with_prior_max
from eventscope.operators.reports import url_leaderboard
from eventscope.operators.topn import top_n_by_count
from eventscope.operators.windows import windowed_counts
from eventscope.plans.common import ranked_windows
from eventscope.sources import access_log as al
from eventscope.sources.sinks import TYPED, new_run_dir, read_parsed_lines, write_parsed_lines, write_table
from eventscope.sources.tables import read_lines

MINUTE, FIVE_S = "1 minute", "5 seconds"
ALLOWED_DISORDER_S = 60


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed requests from the well-formed access-log lines."""
    return al.access_log_good(al.parse_access_log_lines(read_lines(spark, tables_dir, "access_log")))


REQUESTS = "seq long, ip string, user_name string, ts timestamp, method string, url string"


def run_ingest_access_log(lines: DataFrame, path: str) -> None:
    """Parse every line once and write the typed requests and the bad lines together to ``path``."""
    write_parsed_lines(al.parse_access_log_lines(lines), ["ip", "user_name", "ts", "method", "url"], path)


def ingest_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the access-log lines into a fresh table with a quarantine; return the typed requests of
    every well-formed line: seq, ip, user_name, ts, method, url."""
    path = os.path.join(new_run_dir(spark, "ingest_access_log"), "lines")
    run_ingest_access_log(read_lines(spark, tables_dir, "access_log"), path)
    return read_parsed_lines(spark, path, TYPED, REQUESTS)


def access_log_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every access-log line that cannot be parsed, with its reason ('fields' or 'time'), to a
    fresh quarantine table; return it."""
    path = os.path.join(new_run_dir(spark, "access_log_bad_lines"), "quarantine")
    write_table(al.access_log_bad(al.parse_access_log_lines(read_lines(spark, tables_dir, "access_log"))), path)
    return spark.read.parquet(path)


# The access-log parse in DuckDB: single-space split and a strict dd/MM/yyyy:HH:mm:ss time.
_LOG_FIELDS = r"""
WITH p AS (SELECT seq, line, string_split(line, ' ') AS parts FROM access_log),
f AS (SELECT seq, line, len(parts) AS n, parts[1] AS ip, parts[3] AS user_name, parts[4] AS tm,
             parts[6] AS method, parts[7] AS url FROM p),
r AS (SELECT *, CASE WHEN n >= 7 AND regexp_full_match(tm, '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                          AND substr(tm, 18, 2) < '60'
                     THEN try_strptime(tm, '%d/%m/%Y:%H:%M:%S') END AS ts FROM f),
g AS (SELECT *, epoch_us(ts) // 1000000 AS es FROM r WHERE ts IS NOT NULL)
"""

INGEST_ACCESS_LOG_SQL = _LOG_FIELDS + "SELECT seq, ip, user_name, ts, method, url FROM g"

ACCESS_LOG_BAD_LINES_SQL = _LOG_FIELDS + """
SELECT seq, line, CASE WHEN n < 7 THEN 'fields' ELSE 'time' END AS reason FROM r WHERE ts IS NULL
"""


def _sliding(key: str, count_name: str, slide_s: int = 5, n_windows: int = 12) -> str:
    return f"""
, c AS (SELECT (es // {slide_s} + i) * {slide_s * 1000} AS window_end_ms, {key}, count(*) AS {count_name}
        FROM g, range(1, {n_windows + 1}) t(i) GROUP BY ALL)
"""


def _ranked(key: str, count_name: str, n: int) -> str:
    return f"""
SELECT window_end_ms, CAST(rank AS INTEGER) AS rank, {key}, {count_name} FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY {count_name} DESC, {key}) AS rank FROM c)
WHERE rank <= {n}
"""


def url_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per URL in every one-minute window sliding by five seconds."""
    return windowed_counts(requests(spark, tables_dir), ["url"], "ts", MINUTE, FIVE_S, "request_count")


URL_WINDOW_COUNTS_SQL = _LOG_FIELDS + _sliding("url", "request_count") + "SELECT * FROM c"


def hot_urls_of(reqs: DataFrame, size: str = MINUTE, slide: str = FIVE_S, n: int = 5) -> DataFrame:
    """Top ``n`` URLs by requests per window: window_end_ms, rank, url, view_count."""
    return ranked_windows(reqs, "url", "view_count", size, slide, n)


def hot_urls_from_lines(lines: DataFrame, size: str = MINUTE, slide: str = FIVE_S, n: int = 5) -> DataFrame:
    """Raw log lines to the top ``n`` URLs by requests per sliding window, without writing tables."""
    return hot_urls_of(al.access_log_good(al.parse_access_log_lines(lines)), size, slide, n)


def run_hot_urls_job(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    size: str = MINUTE,
    slide: str = FIVE_S,
    n: int = 5,
    allowed_disorder_s: int = ALLOWED_DISORDER_S,
    strict: bool = False,
) -> dict[str, str]:
    """The whole hot-URLs job on a finite input: parse, quarantine bad lines (or stop on the first
    one when ``strict``), rank, and write tables under ``out_dir``: ``ranked``, ``reports`` and ``lines``,
    which holds the requests to rank and the quarantine of one pass.

    On a finite input every window is complete once the input ends, so the allowed disorder only
    matters to the streaming form (:mod:`eventscope.streaming.rankings`); it is accepted here so
    both forms share one signature.
    """
    del allowed_disorder_s
    paths = {k: os.path.join(out_dir, k) for k in ("ranked", "reports", "lines")}
    parsed = al.parse_access_log_lines(lines)
    write_parsed_lines(al.require_all_good(parsed) if strict else parsed, ["url", "ts"], paths["lines"])
    write_table(hot_urls_of(read_parsed_lines(spark, paths["lines"], TYPED, "url string, ts timestamp"), size, slide, n), paths["ranked"])
    write_table(url_leaderboard(spark.read.parquet(paths["ranked"])), paths["reports"])
    return paths


def hot_urls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole hot-URLs job with its defaults into a fresh folder; return the ranked table."""
    paths = run_hot_urls_job(spark, read_lines(spark, tables_dir, "access_log"), new_run_dir(spark, "hot_urls_job"))
    return spark.read.parquet(paths["ranked"])


HOT_URLS_JOB_SQL = _LOG_FIELDS + _sliding("url", "view_count") + _ranked("url", "view_count", 5)


def hot_urls_6h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five URLs per six-hour window sliding by thirty minutes."""
    return hot_urls_of(requests(spark, tables_dir), "6 hours", "30 minutes", 5)


HOT_URLS_6H_SQL = _LOG_FIELDS + _sliding("url", "view_count", 1800, 12) + _ranked("url", "view_count", 5)


def hot_urls_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One leaderboard text per window of the hot-URLs ranking."""
    return url_leaderboard(hot_urls_of(requests(spark, tables_dir)))


HOT_URLS_REPORT_SQL = f"""
SELECT window_end_ms,
       '时间:' || strftime(to_timestamp(window_end_ms // 1000), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10) ||
       string_agg('No' || rank || ': url=' || url || ' 流量=' || view_count || chr(10), '' ORDER BY rank) AS report
FROM ({HOT_URLS_JOB_SQL}) h GROUP BY window_end_ms
"""


def hot_client_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five client addresses by requests per one-minute window sliding by five seconds."""
    return ranked_windows(requests(spark, tables_dir), "ip", "request_count", MINUTE, FIVE_S, 5)


HOT_CLIENT_IPS_SQL = _LOG_FIELDS + _sliding("ip", "request_count") + _ranked("ip", "request_count", 5)


def requests_with_prior_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests with ``es`` (epoch seconds) and ``max_seen`` = newest ``es`` of earlier good lines."""
    lines = read_lines(spark, tables_dir, "access_log")
    reqs = al.access_log_good(al.parse_access_log_lines(lines)).withColumn("es", F.unix_seconds("ts"))
    return with_prior_max(reqs, "seq", "es", "max_seen", sized_from=lines.select("seq"))


def late_log_lines(spark: SparkSession, tables_dir: str, allowed_s: int = ALLOWED_DISORDER_S) -> DataFrame:
    """Lines more than ``allowed_s`` seconds behind the newest event time seen before them."""
    rows = requests_with_prior_max(spark, tables_dir)
    late = rows.where(F.col("es") < F.col("max_seen") - allowed_s)
    return late.select(
        "seq", "ts", F.timestamp_seconds("max_seen").alias("max_seen_ts"),
        (F.col("max_seen") - F.col("es")).alias("lateness_s"),
    )


_PRIOR = """
, m AS (SELECT *, max(es) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM g)
"""

LATE_LOG_LINES_SQL = _LOG_FIELDS + _PRIOR + """
SELECT seq, ts, to_timestamp(mx)::TIMESTAMP AS max_seen_ts, mx - es AS lateness_s FROM m WHERE es < mx - 60
"""


def hot_urls_with_late_drop(
    spark: SparkSession, tables_dir: str, size: str = MINUTE, slide: str = FIVE_S, n: int = 5,
    allowed_s: int = ALLOWED_DISORDER_S,
) -> DataFrame:
    """Hot URLs as the streaming job computes them: a request counts only in windows still open when it
    arrived, i.e. whose end is after the newest event time seen before it minus ``allowed_s``."""
    rows = requests_with_prior_max(spark, tables_dir)
    windowed = rows.select(F.window("ts", size, slide).alias("window"), "url", "max_seen")
    end_s = window_end_ms("window") / 1000
    open_windows = windowed.where(F.col("max_seen").isNull() | (end_s > F.col("max_seen") - allowed_s))
    counts = open_windows.groupBy(window_end_ms("window").alias("window_end_ms"), "url").agg(
        F.count(F.lit(1)).alias("view_count")
    )
    return top_n_by_count(counts, ["window_end_ms"], "url", "view_count", n).select(
        "window_end_ms", "rank", "url", "view_count"
    )


HOT_URLS_WITH_LATE_DROP_SQL = _LOG_FIELDS + _PRIOR + """
, c AS (SELECT (es // 5 + i) * 5000 AS window_end_ms, url, count(*) AS view_count
        FROM m, range(1, 13) t(i) WHERE mx IS NULL OR (es // 5 + i) * 5 > mx - 60 GROUP BY ALL)
""" + _ranked("url", "view_count", 5)


def approx_hot_urls(spark: SparkSession, tables_dir: str, k: int = 999) -> DataFrame:
    """Approximate top five URLs per one-minute window sliding by five seconds (Misra-Gries
    estimates within ``V / (k + 1)`` of the truth for a window of ``V`` requests)."""
    return approx_top_n_per_window(requests(spark, tables_dir), "url", "ts", MINUTE, FIVE_S, 5, "view_count", k)
