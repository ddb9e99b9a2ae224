"""Whole jobs: their written outputs, strict mode, side outputs and the idempotent status merge."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from eventscope.plans import clickstream_lines, orders, weblog
from eventscope.sources.sinks import child_names, read_output, read_parsed_lines, work_root
from eventscope.sources.tables import LINES_SCHEMA, read_lines, read_order_events


@pytest.fixture
def out(spark):
    return os.path.join(work_root(spark), "eventscope-tests", uuid.uuid4().hex)


def test_hot_items_job_writes_ranked_reports_and_quarantine(spark, odd, out):
    paths = clickstream_lines.run_hot_items_job(spark, read_lines(spark, odd, "behavior_csv"), out)
    ranked = spark.read.parquet(paths["ranked"])
    assert ranked.count() == clickstream_lines.hot_items_job(spark, odd).count()
    reports = spark.read.parquet(paths["reports"])
    assert reports.count() == ranked.select("window_end_ms").distinct().count()
    quarantined = sorted(map(tuple, read_parsed_lines(spark, paths["lines"]).collect()))
    assert quarantined == sorted(map(tuple, clickstream_lines.clickstream_bad_lines(spark, odd).collect()))


def test_one_pass_writes_good_and_bad_lines(spark, out):
    # Made-up lines: the second has no user, the fourth an impossible day.
    clicks = spark.createDataFrame([(1, " 7,8,9,buy,60\r"), (2, ",8,9,pv,60")], LINES_SCHEMA)
    logs = spark.createDataFrame([(3, "1.2.3.4 - ann 02/06/2026:00:00:01 +0000 GET /a"), (4, "1.2.3.4 - - 32/06/2026:00:00:01 +0000 GET /a")], LINES_SCHEMA)
    clickstream_lines.run_ingest_clickstream(clicks, f"{out}/clicks")
    weblog.run_ingest_access_log(logs, f"{out}/logs")
    actions = read_parsed_lines(spark, f"{out}/clicks", "typed", clickstream_lines.ACTIONS).withColumn("ts", F.unix_seconds("ts"))
    requests = read_parsed_lines(spark, f"{out}/logs", "typed", weblog.REQUESTS).drop("ts")
    assert list(map(tuple, actions.collect())) == [(1, 7, 8, 9, "buy", 60)]
    assert list(map(tuple, requests.collect())) == [(3, "1.2.3.4", "ann", "GET", "/a")]
    assert list(map(tuple, read_parsed_lines(spark, f"{out}/clicks").collect())) == [(2, ",8,9,pv,60", "user_id")]
    assert [(r.seq, r.reason) for r in read_parsed_lines(spark, f"{out}/logs").collect()] == [(4, "time")]
    clickstream_lines.run_ingest_clickstream(clicks.limit(0), f"{out}/none")
    assert read_parsed_lines(spark, f"{out}/none").count() == 0


def test_strict_mode_stops_on_a_bad_line(spark, out):
    # Made-up lines, the second one malformed.
    bad = spark.createDataFrame([(1, "1,2,3,pv,1511658000"), (2, "header,line")], LINES_SCHEMA)
    with pytest.raises(Exception, match="bad clickstream line at seq 2"):
        clickstream_lines.run_hot_items_job(spark, bad, out, strict=True)
    with pytest.raises(Exception, match="bad access-log line"):
        weblog.run_hot_urls_job(spark, spark.createDataFrame([(1, "x")], LINES_SCHEMA), out + "-urls", strict=True)


def test_order_job_side_output(spark, odd, out):
    path = orders.run_order_timeout_job(spark, read_order_events(spark, odd), out)
    main, side = read_output(spark, path, "main"), read_output(spark, path, "side")
    assert main.where(F.col("result_msg") != orders.PAID_MSG).count() == 0
    assert side.where(F.col("result_msg") != orders.TIMEOUT_MSG).count() == 0
    assert side.where(F.col("pay_event_id").isNotNull()).count() == 0
    assert main.count() + side.count() == orders.order_outcomes(read_order_events(spark, odd)).count()


def test_status_merge_is_idempotent_and_upserts(spark, odd, out):
    events = read_order_events(spark, odd)
    first = sorted(map(tuple, orders.merge_order_status(spark, events, out).collect()))
    second = sorted(map(tuple, orders.merge_order_status(spark, events, out).collect()))
    assert first == second
    # A later run that sees only some orders replaces those and keeps the rest.
    some = events.where(F.col("order_id") % 2 == 0)
    third = {r.order_id: tuple(r) for r in orders.merge_order_status(spark, some, out).collect()}
    expected = {r[0]: r for r in first}
    for r in orders.order_status(orders.order_outcomes(some)).collect():
        expected[r.order_id] = tuple(r)
    assert third == expected


def test_status_merge_skips_an_interrupted_version(spark, odd, out):
    events = read_order_events(spark, odd)
    first = sorted(map(tuple, orders.merge_order_status(spark, events, out).collect()))
    # A version folder without a commit marker, as an interrupted write leaves behind.
    spark.createDataFrame([(1,)], "x int").write.parquet(os.path.join(out, "version=00000002", "_temporary"))
    again = sorted(map(tuple, orders.merge_order_status(spark, events, out).collect()))
    assert again == first
    assert os.path.isdir(os.path.join(out, "version=00000003"))


def test_parsed_lines_are_written_without_a_folder_for_each_side(spark):
    out = f"{work_root(spark)}/eventscope-tests/{uuid.uuid4().hex}"
    lines = spark.createDataFrame([(1, "1,2,3,pv,60"), (2, "bad")], "seq long, line string")
    clickstream_lines.run_ingest_clickstream(lines, out)
    # A folder for each side makes every task sort all its rows first.
    assert not [name for name in child_names(spark, out) if "=" in name]
    assert [r.seq for r in read_parsed_lines(spark, out).collect()] == [2]
    assert [r.seq for r in read_parsed_lines(spark, out, "typed", clickstream_lines.ACTIONS).collect()] == [1]
