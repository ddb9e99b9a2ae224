"""Order payment tracking over ``order_events``: each creation is paid by the first later payment of
its order within the limit (fifteen minutes by default) or times out.

Rows with equal ``event_id`` are redeliveries of one event and count once. Events of an order are
ordered by ``(epoch_s, event_id)``; other events between a creation and its payment are skipped, and
one payment may settle several creations. Paid results are the main output and timeouts the side
output of the job.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventscope.functions.time import hour_start
from eventscope.operators.sequences import attach_recent, match_followed_by
from eventscope.sources.sinks import (
    new_run_dir,
    read_output,
    jobs_root,
    qualified_path,
    upsert_by_key,
    write_with_side_output,
)
from eventscope.sources.tables import read_order_events

CREATE, PAY = "create", "pay"
PAID_MSG = "order payed successfully"
TIMEOUT_MSG = "order time out"
PAY_LIMIT_S = 900


def _is(kind: str) -> Column:
    return F.coalesce(F.col("event_type") == F.lit(kind), F.lit(False))


def distinct_timed_events(events: DataFrame) -> DataFrame:
    """One row per event id, skipping events without an order or a time.

    Copies of an event are equal, so filtering before de-duplicating is exact and lets the filter
    reach the scan; the de-duplication is an aggregate whose partial step collapses copies map-side.
    """
    timed = events.where(F.col("order_id").isNotNull() & F.col("epoch_s").isNotNull())
    return timed.dropDuplicates(["event_id"])


def order_outcomes(events: DataFrame, within: int = PAY_LIMIT_S) -> DataFrame:
    """One row per creation: create_event_id, order_id, create_time, pay_event_id, pay_time, result_msg."""
    ev = distinct_timed_events(events)
    matched = match_followed_by(ev, ["order_id"], ["epoch_s", "event_id"], "epoch_s", _is(CREATE), _is(PAY),
                                within, ["event_id"])
    return matched.select(
        F.col("event_id").alias("create_event_id"), "order_id", F.col("epoch_s").alias("create_time"),
        F.col("next.event_id").alias("pay_event_id"), F.col("next.epoch_s").alias("pay_time"),
        F.when(F.col("matched"), F.lit(PAID_MSG)).otherwise(F.lit(TIMEOUT_MSG)).alias("result_msg"),
    )


def run_order_timeout_job(spark: SparkSession, events: DataFrame, out_dir: str, within: int = PAY_LIMIT_S) -> str:
    """The whole order-timeout job: paid results to the main output and timeouts to the side output,
    written in one pass under ``out_dir/outcomes`` (partitions ``output=main`` and ``output=side``).
    On a finite input every creation without a payment in time ends as a timeout."""
    path = os.path.join(out_dir, "outcomes")
    outcomes = order_outcomes(events, within)
    write_with_side_output(outcomes, path, F.col("result_msg") == F.lit(PAID_MSG))
    return path


def order_timeout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the order-timeout job into a fresh folder; return both outputs together."""
    path = run_order_timeout_job(spark, read_order_events(spark, tables_dir), new_run_dir(spark, "order_timeout_job"))
    paid = read_output(spark, path, "main")
    timed_out = read_output(spark, path, "side")
    return paid.unionByName(timed_out)


def _outcomes_sql(within: int) -> str:
    return f"""
WITH e AS (SELECT DISTINCT ON (event_id) * FROM order_events WHERE order_id IS NOT NULL AND epoch_s IS NOT NULL),
c AS (SELECT * FROM e WHERE event_type = 'create'),
p AS (SELECT * FROM e WHERE event_type = 'pay'),
cand AS (
  SELECT c.event_id AS create_event_id, c.order_id, c.epoch_s AS create_time, p.event_id AS pid, p.epoch_s AS pt,
         row_number() OVER (PARTITION BY c.event_id ORDER BY p.epoch_s, p.event_id) AS k
  FROM c LEFT JOIN p ON p.order_id = c.order_id
   AND (p.epoch_s > c.epoch_s OR (p.epoch_s = c.epoch_s AND p.event_id > c.event_id))),
o AS (
  SELECT create_event_id, order_id, create_time,
         CASE WHEN pt - create_time < {within} THEN pid END AS pay_event_id,
         CASE WHEN pt - create_time < {within} THEN pt END AS pay_time,
         CASE WHEN pt - create_time < {within} THEN 'order payed successfully' ELSE 'order time out' END AS result_msg
  FROM cand WHERE k = 1)
"""


ORDER_TIMEOUT_JOB_SQL = _outcomes_sql(900) + "SELECT * FROM o"


def _outcomes(spark: SparkSession, tables_dir: str, within: int = PAY_LIMIT_S) -> DataFrame:
    return order_outcomes(read_order_events(spark, tables_dir), within)


def orders_paid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creations paid within fifteen minutes (the job's main output)."""
    return _outcomes(spark, tables_dir).where(F.col("result_msg") == PAID_MSG).select(
        "create_event_id", "order_id", "result_msg"
    )


ORDERS_PAID_SQL = _outcomes_sql(900) + (
    "SELECT create_event_id, order_id, result_msg FROM o WHERE result_msg = 'order payed successfully'"
)


def orders_timed_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creations not paid within fifteen minutes (the job's side output)."""
    return _outcomes(spark, tables_dir).where(F.col("result_msg") == TIMEOUT_MSG).select(
        "create_event_id", "order_id", "result_msg"
    )


ORDERS_TIMED_OUT_SQL = _outcomes_sql(900) + (
    "SELECT create_event_id, order_id, result_msg FROM o WHERE result_msg = 'order time out'"
)


def orders_paid_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order outcomes with a one-day payment limit."""
    return _outcomes(spark, tables_dir, 86400).select("create_event_id", "order_id", "result_msg")


ORDERS_PAID_DAILY_SQL = _outcomes_sql(86400) + "SELECT create_event_id, order_id, result_msg FROM o"


def order_pay_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from creation to payment for every creation paid in time."""
    paid = _outcomes(spark, tables_dir).where(F.col("result_msg") == PAID_MSG)
    return paid.select("create_event_id", "order_id", "create_time", "pay_time",
                       (F.col("pay_time") - F.col("create_time")).alias("pay_delay_s"))


ORDER_PAY_DELAYS_SQL = _outcomes_sql(900) + """
SELECT create_event_id, order_id, create_time, pay_time, pay_time - create_time AS pay_delay_s
FROM o WHERE pay_event_id IS NOT NULL
"""


def orphan_payments(spark: SparkSession, tables_dir: str, within: int = PAY_LIMIT_S) -> DataFrame:
    """Payments that settle no creation in time: pay_event_id, order_id, pay_time, has_earlier_create.

    Among creations and payments alone, a payment settles something exactly when the event before it is
    a creation within the limit. Whether any creation precedes it needs only the order's first one, an
    aggregate with one row per order, so no order's events are gathered in one place.
    """
    events = read_order_events(spark, tables_dir).where(_is(CREATE) | _is(PAY))
    paired = attach_recent(distinct_timed_events(events), ["order_id"], ["epoch_s", "event_id"], ["event_type", "epoch_s"],
                           "epoch_s", within, 4 * within)
    settles = (F.col("prev.event_type") == CREATE) & (F.col("epoch_s") - F.col("prev.epoch_s") < within)
    unsettled = paired.where(_is(PAY) & ~F.coalesce(settles, F.lit(False)))
    first_create = events.where(_is(CREATE) & F.col("epoch_s").isNotNull()).groupBy("order_id").agg(
        F.min(F.struct(F.col("epoch_s").alias("t"), F.col("event_id").alias("id"))).alias("first_create")
    )
    earlier = F.col("first_create") < F.struct(F.col("epoch_s").alias("t"), F.col("event_id").alias("id"))
    return unsettled.join(first_create, "order_id", "left").select(
        F.col("event_id").alias("pay_event_id"), "order_id", F.col("epoch_s").alias("pay_time"),
        F.coalesce(earlier, F.lit(False)).alias("has_earlier_create"))


ORPHAN_PAYMENTS_SQL = _outcomes_sql(900) + """
SELECT p.event_id AS pay_event_id, p.order_id, p.epoch_s AS pay_time,
       EXISTS (SELECT 1 FROM c WHERE c.order_id = p.order_id
               AND (c.epoch_s < p.epoch_s OR (c.epoch_s = p.epoch_s AND c.event_id < p.event_id))) AS has_earlier_create
FROM p WHERE p.event_id NOT IN (SELECT pay_event_id FROM o WHERE pay_event_id IS NOT NULL)
"""


def order_outcome_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creations, paid and timed-out outcomes per UTC hour of creation."""
    o = _outcomes(spark, tables_dir)
    paid = (F.col("result_msg") == PAID_MSG).cast("bigint")
    return o.groupBy(hour_start("create_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("creates"), F.sum(paid).alias("paid"), F.sum(1 - paid).alias("timed_out")
    )


ORDER_OUTCOME_COUNTS_HOURLY_SQL = _outcomes_sql(900) + """
SELECT to_timestamp((create_time // 3600) * 3600)::TIMESTAMP AS hour_start, count(*) AS creates,
       count(pay_event_id) AS paid, count(*) - count(pay_event_id) AS timed_out
FROM o GROUP BY 1
"""


def order_status(outcomes: DataFrame) -> DataFrame:
    """Per order: creates, paid, timed_out and the result of its latest creation."""
    paid = (F.col("result_msg") == PAID_MSG).cast("bigint")
    return outcomes.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("creates"), F.sum(paid).alias("paid"), F.sum(1 - paid).alias("timed_out"),
        F.max_by("result_msg", F.struct("create_time", "create_event_id")).alias("last_result_msg"),
    )


def merge_order_status(spark: SparkSession, events: DataFrame, table_dir: str, within: int = PAY_LIMIT_S) -> DataFrame:
    """Upsert the order status computed from ``events`` into the table at ``table_dir``, keyed by order.

    Each merge commits a new version; rerunning over the same input rewrites equal rows, so the table
    is unchanged, and an interrupted run leaves the previous version in place.
    """
    return upsert_by_key(spark, order_status(order_outcomes(events, within)), table_dir, "order_id")


def order_status_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the order status of ``tables_dir`` into its status table and return the table."""
    tag = hashlib.sha1(qualified_path(spark, tables_dir).encode()).hexdigest()[:16]
    table_dir = os.path.join(jobs_root(spark), "tables", "order_status", tag)
    return merge_order_status(spark, read_order_events(spark, tables_dir), table_dir)


ORDER_STATUS_UPSERT_SQL = _outcomes_sql(900) + """
, ranked AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY create_time DESC, create_event_id DESC) AS k FROM o)
SELECT order_id, count(*) AS creates, count(pay_event_id) AS paid, count(*) - count(pay_event_id) AS timed_out,
       max(CASE WHEN k = 1 THEN result_msg END) AS last_result_msg
FROM ranked GROUP BY order_id
"""
