"""Streams against their batch jobs: several triggers, restarts from saved progress, files that
appear later, and late rows."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from eventscope.plans.clickstream_lines import (
    clickstream_bad_lines,
    hot_items_from_lines,
    hot_items_job,
    ingest_clickstream_csv,
)
from eventscope.plans.logins import failure_bursts, login_failure_alerts, login_failure_pattern
from eventscope.plans.orders import order_outcomes
from eventscope.plans.weblog import hot_urls_job
from eventscope.sources.sinks import work_root
from eventscope.sources.tables import (
    LOGIN_EVENTS_SCHEMA,
    ORDER_EVENTS_SCHEMA,
    read_lines,
    read_login_events,
    read_order_events,
)
from eventscope.streaming import alerts, jobs, orders
from eventscope.streaming.closing import with_closing
from eventscope.streaming.ingest import ingest_clickstream_stream
from eventscope.streaming.sources import file_stream


@pytest.fixture
def work(spark):
    return os.path.join(work_root(spark), "eventscope-tests", uuid.uuid4().hex)


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def write_pieces(df, folder, pieces, order):
    """Write ``df`` as ``pieces`` files in ``order``, one write each so that they arrive in order."""
    ranked = df.withColumn("__p", F.ntile(pieces).over(__import__("pyspark.sql").sql.Window.orderBy(*order)))
    for i in range(1, pieces + 1):
        ranked.where(F.col("__p") == i).drop("__p").coalesce(1).write.mode("append").parquet(
            os.path.join(folder, f"piece={i:03d}"))
    return folder


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_ingest_over_several_triggers_restart_and_new_files(spark, small, work):
    lines = read_lines(spark, small, "behavior_csv")
    src = os.path.join(work, "src")
    write_pieces(lines.where(F.col("seq") < lines.approxQuantile("seq", [0.7], 0.0)[0]), src, 3, ["seq"])
    out = os.path.join(work, "out")
    for q in ingest_clickstream_stream(spark, src, out, max_files_per_trigger=1):
        q.awaitTermination()
    rest = lines.where(F.col("seq") >= lines.approxQuantile("seq", [0.7], 0.0)[0])
    rest.coalesce(1).write.mode("append").parquet(os.path.join(src, "piece=999"))
    for _ in range(2):
        for q in ingest_clickstream_stream(spark, src, out, max_files_per_trigger=1):
            q.awaitTermination()
    typed = spark.read.parquet(os.path.join(out, "typed"))
    assert rows(typed) == rows(ingest_clickstream_csv(spark, small), typed.columns)
    bad = spark.read.parquet(os.path.join(out, "quarantine"))
    assert rows(bad) == rows(clickstream_bad_lines(spark, small), bad.columns)


def _login_stream(spark, events, folder, build, schema, order, close=None, key=()):
    """Stream the rows as four files, one a trigger, with a restart in between; return all that is found."""
    out, checkpoint, closing = (os.path.join(folder, d) for d in ("out", "checkpoint", "closing"))
    src = write_pieces(events, os.path.join(folder, "src"), 4, order)
    for _ in range(2):
        alerts.start_alert_stream(build(file_stream(spark, src, LOGIN_EVENTS_SCHEMA, 1)), out, checkpoint).awaitTermination()
        if close:
            close(spark, checkpoint, closing)
    return with_closing(spark.read.schema(schema).parquet(out), closing, list(key))


def test_login_streams_over_several_triggers(spark, small, work):
    ev = read_login_events(spark, small)
    in_time = ["epoch_s", "event_id"]
    got = _login_stream(spark, ev, os.path.join(work, "pattern"), alerts.login_pattern_stream, alerts.PATTERN_SCHEMA,
                        in_time, alerts.close_pattern, ["last_event_id"])
    assert rows(got) == rows(login_failure_pattern(ev), got.columns)
    got = _login_stream(spark, ev, os.path.join(work, "bursts"), alerts.login_bursts_stream, alerts.BURST_SCHEMA,
                        in_time, alerts.close_bursts, ["user_id", "first_fail_time"])
    assert rows(got) == rows(failure_bursts(ev), got.columns)
    got = _login_stream(spark, ev, os.path.join(work, "alerts"), alerts.login_alerts_stream, alerts.ALERT_SCHEMA, ["event_id"])
    assert rows(got) == rows(login_failure_alerts(ev), got.columns)


def test_login_pattern_keeps_second_copies_only_near_the_end_of_a_bucket(spark, work):
    rows = [(i, 1, None, "fail", t) for i, t in enumerate([0, 10, 30, 57, 58, 59, 60, 61])]
    src = os.path.join(work, "src")
    spark.createDataFrame(rows, LOGIN_EVENTS_SCHEMA).write.parquet(src)
    out, checkpoint = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    alerts.start_alert_stream(alerts.login_pattern_stream(file_stream(spark, src, LOGIN_EVENTS_SCHEMA), shards=4), out, checkpoint).awaitTermination()
    state = spark.read.format("statestore").load(checkpoint)
    held = state.select(F.explode("value.groupState.epoch_s").alias("t")).groupBy("t").count()
    # The first bucket has closed; of its rows only those less than two seconds before the next one are still held.
    assert sorted(map(tuple, held.collect())) == [(58, 1), (59, 1), (60, 1), (61, 1)]


def test_order_stream_over_several_triggers(spark, small, work):
    ev = read_order_events(spark, small)
    src = write_pieces(ev, os.path.join(work, "src"), 4, ["epoch_s", "event_id"])
    out, checkpoint, closing = (os.path.join(work, d) for d in ("out", "checkpoint", "closing"))
    for _ in range(2):
        orders.start_order_stream(file_stream(spark, src, ORDER_EVENTS_SCHEMA, 1), out, checkpoint).awaitTermination()
        orders.close_orders(spark, checkpoint, closing)
    got = orders.read_outcomes(spark, out, closing)
    assert rows(got.drop("output")) == rows(order_outcomes(ev), got.drop("output").columns)
    paid = got.where(F.col("output") == "main").select("result_msg").distinct().collect()
    assert [r.result_msg for r in paid] == ["order payed successfully"]


# Login rows made up for the tests: user 1 fails at 100 and 101, user 2 in the last second of the input.
OPEN_LOGINS = [(1, 1, None, "fail", 100), (2, 1, None, "fail", 101), (3, 2, None, "fail", 200), (4, 2, None, "fail", 200)]


def test_files_after_a_finished_run_are_the_only_ones_read(spark, work):
    src, out = os.path.join(work, "logins"), os.path.join(work, "jobs")

    def run(new_rows):
        spark.createDataFrame(new_rows, LOGIN_EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        stream = file_stream(spark, src, LOGIN_EVENTS_SCHEMA)
        queries = jobs.start_jobs({"login_fail_pattern": stream}, out)
        for query in queries:
            query.awaitTermination()
        jobs.close_jobs(spark, out, ["login_fail_pattern"])
        found = jobs.live_results(spark, out, ["login_fail_pattern"])
        return sorted(r.result_id for r in found.collect()), sum(p["numInputRows"] for p in queries[0].recentProgress)

    # Both pairs are found although no later row has closed their second yet.
    assert run(OPEN_LOGINS) == ([1, 3], 4)
    # A failure within the limit of the last one extends the open stretch; what was reported stays reported once.
    assert run([(5, 3, None, "fail", 201)]) == ([1, 3, 4], 1)
    # A time that no timestamp can hold is left out, and does not push event time past later rows.
    assert run([(6, 3, None, "fail", 9 * 10**18), (7, 3, None, "ok", 300), (8, 3, None, "fail", 301)]) == ([1, 3, 4], 3)
    assert run([(9, 1, None, "fail", 302)]) == ([1, 3, 4, 8], 1)


def test_all_jobs_take_their_options_and_refuse_others(spark, small, work):
    streams = jobs.table_streams(spark, small, ["hot_items", "order_timeout"])
    options = {"hot_items": {"size": "1 day", "slide": "6 hours", "n": 1}, "order_timeout": {"within": 86400}}
    for query in jobs.start_jobs(streams, work, options):
        query.awaitTermination()
    jobs.close_jobs(spark, work, streams, options)
    found = jobs.live_results(spark, work, streams)
    lines = read_lines(spark, small, "behavior_csv")
    expected = hot_items_from_lines(lines, "1 day", "6 hours", 1)
    assert rows(found.where("job = 'hot_items'"), ["result_id", "subject"]) == rows(
        expected.selectExpr("window_end_ms", "cast(item_id as string)"))
    outcomes = order_outcomes(read_order_events(spark, small), 86400)
    assert rows(found.where("job = 'order_timeout'"), ["result_id", "detail"]) == rows(
        outcomes, ["create_event_id", "result_msg"])
    with pytest.raises(ValueError, match="no option allowed_disorder"):
        jobs.start_jobs(streams, work, {"hot_items": {"allowed_disorder": "1 minute"}})
