"""Queries on a few made-up rows with the expected result written out. All rows are invented here."""

import os

from pyspark.sql import functions as F

from eventscope.operators.sequences import match_adjacent
from eventscope.plans import logins, orders
from eventscope.sources.tables import LOGIN_EVENTS_SCHEMA, ORDER_EVENTS_SCHEMA


def table(spark, folder, name, rows, schema) -> str:
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return str(folder)


def rows_of(df) -> set:
    return {tuple(r) for r in df.collect()}


def test_orphan_payments(spark, tmp_path):
    folder = table(spark, tmp_path, "order_events", [
        (1, 70, "pay", 1000), (2, 70, "create", 1100), (3, 70, "pay", 1200), (4, 70, "pay", 1300),  # before, settles, second
        (5, 71, "create", 5000), (6, 71, "create", 5500), (7, 71, "pay", 6000),  # settles only the later creation
        (8, 72, "create", 100), (9, 72, "pay", 1000),  # exactly at the limit: too late
        (10, 73, "create", 100), (11, 73, "other", 200), (12, 73, "pay", 999),  # one second before it
        (14, 74, "pay", 3599), (13, 74, "create", 3599), (14, 74, "pay", 3599),  # same second, by id; redelivered
        (16, 75, "create", 50), (15, 75, "pay", 50),  # same second, payment first
        (17, 76, " pay", 10), (18, None, "pay", 10), (19, 76, "pay", None), (20, 76, None, 10),  # no payments
        (21, 77, "create", 3590), (22, 77, "pay", 3610),  # across an hour
    ], ORDER_EVENTS_SCHEMA)
    assert rows_of(orders.orphan_payments(spark, folder)) == {
        (1, 70, 1000, False), (4, 70, 1300, True), (9, 72, 1000, True), (15, 75, 50, False)}


def test_order_status_of_latest_creation(spark):
    events = spark.createDataFrame([
        (1, 5, "create", 0), (2, 5, "pay", 10), (3, 5, "create", 2000), (4, 6, "create", 0), (5, 6, "create", 0), (6, 6, "pay", 1),
    ], ORDER_EVENTS_SCHEMA)
    assert rows_of(orders.order_status(orders.order_outcomes(events))) == {
        (5, 2, 1, 1, "order time out"), (6, 2, 2, 0, "order payed successfully")}


# event_id, user_id, ip, event_type, epoch_s
LOGINS = [
    (1, 1, "a", "fail", 59), (2, 2, "a", "fail", 60), (3, 2, "b", "fail", 61), (4, 2, "b", "success", 61),
    (5, 3, "a", "fail", 61), (6, 3, None, "fail", 62), (7, 3, "a", "fail", 64), (8, None, "a", "fail", 65), (9, 3, "a", "FAIL", 65),
]


def test_login_pattern_across_users(spark, tmp_path):
    folder = table(spark, tmp_path, "login_events", LOGINS, LOGIN_EVENTS_SCHEMA)
    assert rows_of(logins.login_pattern_cross_user(spark, folder)) == {(1, 2, 1, 2, 59, 60)}


def test_login_failures_per_address(spark, tmp_path):
    folder = table(spark, tmp_path, "login_events", LOGINS, LOGIN_EVENTS_SCHEMA)
    assert rows_of(logins.login_failures_per_ip(spark, folder)) == {
        (1, 2, "a", 1, 2, 59, 60), (2, 5, "a", 2, 3, 60, 61), (7, 8, "a", 3, None, 64, 65)}


def test_a_dense_minute_gives_the_matches_of_one_ordered_stream(spark):
    df = spark.range(6000).select(
        "id", (F.lit(600) + F.col("id") % 60).alias("t"), (F.xxhash64("id") % 3 == 0).alias("fails"))
    got = match_adjacent(df, [], ["t", "id"], "t", F.col("fails"), F.col("fails"), 2, ["id"])
    rows = sorted((r.t, r.id, r.fails) for r in df.collect())
    assert {(r.prev.id, r.id) for r in got.collect()} == {
        (a[1], b[1]) for a, b in zip(rows, rows[1:]) if a[2] and b[2] and b[0] - a[0] < 2}
