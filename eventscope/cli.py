"""Command-line entry points for the whole jobs, for ``spark-submit``:

    spark-submit --py-files eventscope.zip -m eventscope hot-items --lines IN --out OUT [--size ... --slide ... --n 3]
    python -m eventscope hot-urls --lines IN --text --out OUT --allowed-disorder 60
    python -m eventscope login-fail --events login_events.parquet --out OUT --within 2
    python -m eventscope login-pattern --events login_events.parquet --out OUT --within 2 --per-user
    python -m eventscope order-timeout --events order_events.parquet --out OUT --within 900
    python -m eventscope stream --hot-items DIR --login-fail DIR ... --out OUT [--until-stopped --set login_fail.within=5]

``--lines`` is a Parquet line table (seq, line) or, with ``--text``, a folder of text files.
Outputs are written under ``--out``, which must not exist yet. ``stream`` starts any or all of the jobs as
streams over folders of Parquet files; run again with the same ``--out``, it reads only what is new.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from eventscope.plans import clickstream_lines, logins, orders, weblog
from eventscope.sources.tables import LINES_SCHEMA, LOGIN_EVENTS_SCHEMA, ORDER_EVENTS_SCHEMA, spread
from eventscope.sources.text import read_text_lines
from eventscope.streaming.jobs import JOBS, close_jobs, start_jobs
from eventscope.streaming.sources import file_stream


def _lines(spark: SparkSession, args):
    if args.text:
        return read_text_lines(spark, args.lines)
    return spread(spark.read.schema(LINES_SCHEMA).parquet(args.lines))


def _stream(spark: SparkSession, args) -> dict:
    options: dict[str, dict] = {}
    for setting in args.set:
        name, value = setting.split("=", 1)
        job, option = name.split(".", 1)
        options.setdefault(job, {})[option] = int(value) if value.isdigit() else value
    inputs = {job: file_stream(spark, getattr(args, job), JOBS[job].schema) for job in JOBS if getattr(args, job)}
    queries = start_jobs(inputs, args.out, options, available_now=not args.until_stopped)
    for query in queries:
        query.awaitTermination()
    close_jobs(spark, args.out, inputs, options)
    return {job: f"{args.out}/{job}" for job in inputs}


def main(argv: list[str] | None = None) -> dict:
    parser = argparse.ArgumentParser(prog="eventscope")
    jobs = parser.add_subparsers(dest="job", required=True)

    items = jobs.add_parser("hot-items", help="top items by page views per sliding window")
    urls = jobs.add_parser("hot-urls", help="top URLs by requests per sliding window")
    for p, size, slide, n in ((items, "60 minutes", "5 minutes", 3), (urls, "1 minute", "5 seconds", 5)):
        p.add_argument("--lines", required=True)
        p.add_argument("--text", action="store_true", help="read --lines as text files")
        p.add_argument("--out", required=True)
        p.add_argument("--size", default=size)
        p.add_argument("--slide", default=slide)
        p.add_argument("--n", type=int, default=n)
        p.add_argument("--strict", action="store_true", help="stop on the first bad line")
    urls.add_argument("--allowed-disorder", type=int, default=60, help="seconds; only streams need it, a finite input is complete")

    fail = jobs.add_parser("login-fail", help="consecutive login failures in arrival order")
    pattern = jobs.add_parser("login-pattern", help="adjacent login failures within a limit")
    timeout = jobs.add_parser("order-timeout", help="order creations paid in time or timed out")
    for p, within in ((fail, 2), (pattern, 2), (timeout, 900)):
        p.add_argument("--events", required=True)
        p.add_argument("--out", required=True)
        p.add_argument("--within", type=int, default=within, help="seconds")
    pattern.add_argument("--per-user", action="store_true")

    streams = jobs.add_parser("stream", help="run jobs as streams, each over the folder given for it")
    for job in JOBS:
        streams.add_argument(f"--{job.replace('_', '-')}", metavar="DIR", dest=job)
    streams.add_argument("--out", required=True)
    streams.add_argument("--until-stopped", action="store_true", help="go on waiting for new files")
    streams.add_argument("--set", action="append", default=[], metavar="JOB.OPTION=VALUE",
                         help="; ".join(f"{job}: {', '.join(f'{k}={v}' for k, v in JOBS[job].options.items())}" for job in JOBS))

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"eventscope-{args.job}").getOrCreate()
    if args.job == "stream":
        return _stream(spark, args)
    if args.job == "hot-items":
        return clickstream_lines.run_hot_items_job(spark, _lines(spark, args), args.out, args.size, args.slide,
                                                   args.n, args.strict)
    if args.job == "hot-urls":
        return weblog.run_hot_urls_job(spark, _lines(spark, args), args.out, args.size, args.slide, args.n,
                                       args.allowed_disorder, args.strict)
    if args.job in ("login-fail", "login-pattern"):
        events = spread(spark.read.schema(LOGIN_EVENTS_SCHEMA).parquet(args.events))
        if args.job == "login-fail":
            return {"alerts": logins.run_login_fail_job(spark, events, args.out, args.within)}
        return {"matches": logins.run_login_fail_pattern_job(spark, events, args.out, args.within, args.per_user)}
    events = spread(spark.read.schema(ORDER_EVENTS_SCHEMA).parquet(args.events))
    return {"outcomes": orders.run_order_timeout_job(spark, events, args.out, args.within)}
