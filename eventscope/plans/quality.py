"""Validation reports on the typed inputs: rows the jobs skip, odd event types and repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import os

from eventscope.operators.quality import flag_repeats, odd_text, problems_array
from eventscope.sources.sinks import new_run_dir, write_table
from eventscope.sources.tables import read_login_events, read_order_events, read_user_actions

KNOWN_BEHAVIORS = ["pv", "cart", "fav", "buy"]


def _written(spark: SparkSession, report: DataFrame, job: str) -> DataFrame:
    path = os.path.join(new_run_dir(spark, job), "report")
    write_table(report, path)
    return spark.read.parquet(path)


def login_event_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the login validation report to a fresh table and return it."""
    return _written(spark, login_event_report(read_login_events(spark, tables_dir)), "login_event_checks")


def login_event_report(events: DataFrame) -> DataFrame:
    """Login rows with problems: event_id and an ordered array of problem names.

    A row is 'relogged' when a row with a smaller event_id has equal user_id, ip, event_type and
    epoch_s (nulls equal).
    """
    ev = flag_repeats(events, ["user_id", "ip", "event_type", "epoch_s"], "event_id", "relogged")
    problems = problems_array([
        ("null_user", F.col("user_id").isNull()),
        ("null_time", F.col("epoch_s").isNull()),
        ("null_type", F.col("event_type").isNull()),
        ("odd_type", odd_text("event_type")),
        ("relogged", F.col("relogged")),
    ])
    return ev.select("event_id", problems.alias("problems")).where(F.size("problems") > 0)


LOGIN_EVENT_CHECKS_SQL = r"""
WITH f AS (
  SELECT event_id,
         user_id IS NULL AS a, epoch_s IS NULL AS b, event_type IS NULL AS c,
         coalesce(event_type <> lower(regexp_replace(event_type, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), false) AS d,
         EXISTS (SELECT 1 FROM login_events o WHERE o.event_id < l.event_id
                 AND o.user_id IS NOT DISTINCT FROM l.user_id AND o.ip IS NOT DISTINCT FROM l.ip
                 AND o.event_type IS NOT DISTINCT FROM l.event_type AND o.epoch_s IS NOT DISTINCT FROM l.epoch_s) AS e
  FROM login_events l)
SELECT event_id, list_filter([CASE WHEN a THEN 'null_user' END, CASE WHEN b THEN 'null_time' END,
                              CASE WHEN c THEN 'null_type' END, CASE WHEN d THEN 'odd_type' END,
                              CASE WHEN e THEN 'relogged' END], lambda x: x IS NOT NULL) AS problems
FROM f WHERE a OR b OR c OR d OR e
"""


def order_event_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the order validation report to a fresh table and return it."""
    return _written(spark, order_event_report(read_order_events(spark, tables_dir)), "order_event_checks")


def order_event_report(ev: DataFrame) -> DataFrame:
    """Order event ids with problems: event_id, copies and an ordered array of problem names."""
    per_event = ev.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("order_id").isNull()).alias("null_order"),
        F.max(F.col("epoch_s").isNull()).alias("null_time"),
        F.max(F.col("event_type").isNull()).alias("null_type"),
        F.max(odd_text("event_type")).alias("odd_type"),
    )
    problems = problems_array([
        ("null_order", F.col("null_order")),
        ("null_time", F.col("null_time")),
        ("null_type", F.col("null_type")),
        ("odd_type", F.col("odd_type")),
        ("redelivered", F.col("copies") > 1),
    ])
    return per_event.select("event_id", "copies", problems.alias("problems")).where(F.size("problems") > 0)


ORDER_EVENT_CHECKS_SQL = r"""
WITH g AS (
  SELECT event_id, count(*) AS copies, bool_or(order_id IS NULL) AS a, bool_or(epoch_s IS NULL) AS b,
         bool_or(event_type IS NULL) AS c, coalesce(bool_or(event_type <> lower(regexp_replace(event_type, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))), false) AS d
  FROM order_events GROUP BY event_id)
SELECT event_id, copies,
       list_filter([CASE WHEN a THEN 'null_order' END, CASE WHEN b THEN 'null_time' END,
                    CASE WHEN c THEN 'null_type' END, CASE WHEN d THEN 'odd_type' END,
                    CASE WHEN copies > 1 THEN 'redelivered' END], lambda x: x IS NOT NULL) AS problems
FROM g WHERE a OR b OR c OR d OR copies > 1
"""


def user_actions_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven counts: null_item, null_category, null_behavior, null_time, odd_behavior, repeat, total.

    One grouping over all five columns gives every count: each group is a distinct row with its
    multiplicity, so repeats are the multiplicities minus one.
    """
    ua = read_user_actions(spark, tables_dir)
    groups = ua.groupBy(*ua.columns).agg(F.count(F.lit(1)).alias("n"))

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("bigint")

    odd = F.col("behavior").isNotNull() & ~F.col("behavior").isin(*KNOWN_BEHAVIORS)
    totals = groups.agg(
        rows_where(F.col("item_id").isNull()).alias("null_item"),
        rows_where(F.col("category_id").isNull()).alias("null_category"),
        rows_where(F.col("behavior").isNull()).alias("null_behavior"),
        rows_where(F.col("epoch_s").isNull()).alias("null_time"),
        rows_where(odd).alias("odd_behavior"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("repeat"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total"),
    )
    names = ["null_item", "null_category", "null_behavior", "null_time", "odd_behavior", "repeat", "total"]
    stacked = ", ".join(f"'{n}', {n}" for n in names)
    return totals.selectExpr(f"stack({len(names)}, {stacked}) AS (problem, rows)")


USER_ACTIONS_CHECKS_SQL = """
SELECT 'null_item' AS problem, count(*) FILTER (WHERE item_id IS NULL) AS rows FROM user_actions
UNION ALL SELECT 'null_category', count(*) FILTER (WHERE category_id IS NULL) FROM user_actions
UNION ALL SELECT 'null_behavior', count(*) FILTER (WHERE behavior IS NULL) FROM user_actions
UNION ALL SELECT 'null_time', count(*) FILTER (WHERE epoch_s IS NULL) FROM user_actions
UNION ALL SELECT 'odd_behavior', count(*) FILTER (WHERE behavior NOT IN ('pv', 'cart', 'fav', 'buy')) FROM user_actions
UNION ALL SELECT 'repeat', (SELECT count(*) FROM user_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_actions))
UNION ALL SELECT 'total', count(*) FROM user_actions
"""
