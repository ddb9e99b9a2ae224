"""The five jobs as long-lived streams, started together from one place.

Each job keeps its outputs and its progress in a folder of its own under one work folder, so any of them
can be stopped, restarted or added later without touching the others. :func:`live_results` shows what all
of them have reported so far as one table.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventscope.operators.reports import item_leaderboard, url_leaderboard
from eventscope.plans.clickstream_lines import HOT_ITEMS_JOB_SQL
from eventscope.plans.logins import LOGIN_FAIL_JOB_SQL, LOGIN_FAIL_PATTERN_JOB_SQL
from eventscope.plans.orders import ORDER_TIMEOUT_JOB_SQL
from eventscope.plans.weblog import HOT_URLS_JOB_SQL
from eventscope.sources import access_log as al
from eventscope.sources import clickstream as cs
from eventscope.sources.tables import LINES_SCHEMA, LOGIN_EVENTS_SCHEMA, ORDER_EVENTS_SCHEMA, table_path
from eventscope.streaming import alerts, orders, rankings
from eventscope.streaming.closing import with_closing
from eventscope.streaming.sources import file_stream, stream_dir


@dataclass(frozen=True)
class Folder:
    """Where one job keeps what it writes."""

    root: str

    @property
    def out(self) -> str:
        return os.path.join(self.root, "out")

    @property
    def closing(self) -> str:
        return os.path.join(self.root, "closing")

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")

    @property
    def label(self) -> str:
        """A name for the job's query; active queries must not share one."""
        return "-".join(self.root.rstrip("/").split("/")[-2:])


@dataclass(frozen=True)
class Job:
    """How to start a job over its input, settle it when the input has ended, and read its results.

    ``start`` and ``close`` take the job's options, whose defaults are in ``options``.
    """

    table: str
    schema: T.StructType
    options: dict[str, Any]
    start: Callable[..., list[StreamingQuery]]
    close: Callable[..., None]
    read: Callable[[SparkSession, Folder], DataFrame]
    result: tuple[str, str, str, str]


def _ranking(start, source, schema: T.StructType, key: str, leaderboard):
    """Start, close and read functions of a ranking over raw lines, whose bad lines are quarantined."""
    parse, bad = source

    def begin(lines: DataFrame, at: Folder, available_now: bool, **options) -> list[StreamingQuery]:
        return [
            rankings.start_quarantine_stream(lines, parse, bad, os.path.join(at.out, "quarantine"), f"{at.checkpoint}_quarantine",
                                             f"{at.label}-quarantine", available_now),
            start(lines, at.out, at.checkpoint, available_now=available_now, label=at.label, **options),
        ]

    def close(spark: SparkSession, at: Folder, n: int, **options) -> None:
        rankings.close_ranking(spark, at.out, at.checkpoint, key, n, leaderboard)

    return begin, close, lambda spark, at: rankings.read_ranking(spark, at.out, schema)


def _login(build, schema: str, close, key: list[str]):
    def begin(events: DataFrame, at: Folder, available_now: bool, within: int) -> list[StreamingQuery]:
        return [alerts.start_alert_stream(build(events, within), at.out, at.checkpoint, available_now, at.label)]

    return (begin, lambda spark, at, within: close(spark, at.checkpoint, at.closing, within) if close else None,
            lambda spark, at: with_closing(spark.read.schema(schema).parquet(at.out), at.closing, key))


def _start_orders(events: DataFrame, at: Folder, available_now: bool, within: int) -> list[StreamingQuery]:
    return [orders.start_order_stream(events, at.out, at.checkpoint, within, available_now, at.label)]


JOBS = {
    "hot_items": Job(
        "behavior_csv", LINES_SCHEMA, {"size": "60 minutes", "slide": "5 minutes", "n": 3},
        *_ranking(rankings.start_hot_items_stream, (cs.parse_clickstream_lines, cs.clickstream_bad),
                  rankings.RANKED_ITEMS, "item_id", item_leaderboard),
        ("window_end_ms", "rank", "item_id", "view_count")),
    "hot_urls": Job(
        "access_log", LINES_SCHEMA, {"size": "1 minute", "slide": "5 seconds", "n": 5, "allowed_disorder": "60 seconds"},
        *_ranking(rankings.start_hot_urls_stream, (al.parse_access_log_lines, al.access_log_bad),
                  rankings.RANKED_URLS, "url", url_leaderboard),
        ("window_end_ms", "rank", "url", "view_count")),
    "login_fail": Job(
        "login_events", LOGIN_EVENTS_SCHEMA, {"within": 2},
        *_login(alerts.login_alerts_stream, alerts.ALERT_SCHEMA, None, ["event_id"]),
        ("event_id", "1", "user_id", "warning_msg")),
    "login_fail_pattern": Job(
        "login_events", LOGIN_EVENTS_SCHEMA, {"within": 2},
        *_login(alerts.login_pattern_stream, alerts.PATTERN_SCHEMA, alerts.close_pattern, ["last_event_id"]),
        ("first_event_id", "1", "user_id", "warning_msg")),
    "order_timeout": Job(
        "order_events", ORDER_EVENTS_SCHEMA, {"within": 900},
        _start_orders, lambda spark, at, within: orders.close_orders(spark, at.checkpoint, at.closing, within),
        lambda spark, at: orders.read_outcomes(spark, at.out, at.closing),
        ("create_event_id", "1", "order_id", "result_msg")),
}


def _options(job: str, options: dict[str, dict[str, Any]] | None) -> dict[str, Any]:
    given = (options or {}).get(job, {})
    unknown = given.keys() - JOBS[job].options.keys()
    if unknown:
        raise ValueError(f"{job} has no option {', '.join(sorted(unknown))}")
    return JOBS[job].options | given


def start_jobs(inputs: dict[str, DataFrame], work: str, options: dict[str, dict[str, Any]] | None = None,
               available_now: bool = True) -> list[StreamingQuery]:
    """Start the jobs named in ``inputs`` over their streams of lines or events.

    A job that ran before in ``work`` goes on where it stopped. With ``available_now`` each ends once it
    has read all there is; otherwise they run until stopped. ``options`` has settings by job.
    """
    return [query for job, stream in inputs.items()
            for query in JOBS[job].start(stream, Folder(os.path.join(work, job)), available_now, **_options(job, options))]


def close_jobs(spark: SparkSession, work: str, jobs: Iterable[str] = JOBS, options: dict[str, dict[str, Any]] | None = None) -> None:
    """Report what stopped jobs still hold back, as their inputs have ended. They can be started again."""
    for job in jobs:
        JOBS[job].close(spark, Folder(os.path.join(work, job)), **_options(job, options))


def live_results(spark: SparkSession, work: str, jobs: Iterable[str] = JOBS) -> DataFrame:
    """What the jobs have reported so far: job, result_id, rank, subject, detail."""

    def rows(job: str) -> DataFrame:
        result_id, rank, subject, detail = JOBS[job].result
        place: Column = F.lit(1) if rank == "1" else F.col(rank)
        return JOBS[job].read(spark, Folder(os.path.join(work, job))).select(
            F.lit(job).alias("job"), F.col(result_id).alias("result_id"), place.alias("rank"),
            F.col(subject).cast("string").alias("subject"), F.col(detail).cast("string").alias("detail"))

    return reduce(DataFrame.unionByName, map(rows, jobs))


def table_streams(spark: SparkSession, tables_dir: str, jobs: Iterable[str] = JOBS) -> dict[str, DataFrame]:
    """The inputs of the jobs, as streams of the tables under ``tables_dir``."""
    return {job: file_stream(spark, table_path(tables_dir, JOBS[job].table), JOBS[job].schema) for job in jobs}


ALL_JOBS_SQL = " UNION ALL ".join(
    f"SELECT '{job}' AS job, {result_id} AS result_id, CAST({rank} AS INTEGER) AS rank, "
    f"CAST({subject} AS VARCHAR) AS subject, CAST({detail} AS VARCHAR) AS detail FROM ({sql})"
    for job, sql in (("hot_items", HOT_ITEMS_JOB_SQL), ("hot_urls", HOT_URLS_JOB_SQL), ("login_fail", LOGIN_FAIL_JOB_SQL),
                     ("login_fail_pattern", LOGIN_FAIL_PATTERN_JOB_SQL), ("order_timeout", ORDER_TIMEOUT_JOB_SQL))
    for result_id, rank, subject, detail in [JOBS[job].result]
)


def stream_all_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all five jobs as streams over the tables to their ends; return all they report as one table."""
    work = stream_dir(spark, "all_jobs", tables_dir)
    for query in start_jobs(table_streams(spark, tables_dir), work):
        query.awaitTermination()
    close_jobs(spark, work)
    return live_results(spark, work)
