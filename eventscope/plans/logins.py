"""Login-failure detection over ``login_events``.

* Consecutive-failure alerts: a user's failure directly following another failure of that user
  less than two seconds earlier, judged in arrival order (``event_id``) or in event-time order.
* The failure pattern: two adjacent failures less than two seconds apart in the whole stream
  (users not compared: the pattern has no key), per user, or per client address.
* Failure bursts, windowed rankings of failing accounts and addresses, and hourly counts.

Event types are compared exactly: ``FAIL`` or `` fail`` is not a failure, and any other type,
null included, breaks a chain of failures.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventscope.functions.time import epoch_seconds_to_ts, hour_start
from eventscope.operators.bursts import bursts
from eventscope.operators.sequences import heavy_key_ranges, match_adjacent
from eventscope.plans.common import ranked_windows
from eventscope.sources.sinks import new_run_dir, write_table
from eventscope.sources.tables import read_login_events

FAIL = "fail"
ALERT_MSG = "login fail"
PATTERN_MSG = "login fail warning"


def is_fail(event_type: str = "event_type") -> Column:
    return F.coalesce(F.col(event_type) == F.lit(FAIL), F.lit(False))


def _timed(events: DataFrame, key: str = "user_id") -> DataFrame:
    return events.where(F.col(key).isNotNull() & F.col("epoch_s").isNotNull())


# ---------------------------------------------------------------------------------------------
# Consecutive-failure alerts


def login_failure_alerts(events: DataFrame, within: int = 2, arrival_order: bool = True,
                         rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Alerts ``event_id, user_id, first_fail_time, last_fail_time, warning_msg``.

    In arrival order (the default) a later-arriving failure with an earlier time still alerts, since
    the difference is then negative. In event-time order rows are ordered by ``(epoch_s, event_id)``.
    Users with more than ``rows_per_bucket`` rows are split over tasks; that changes no alert.
    """
    ev = _timed(events)
    if arrival_order:
        bucket = heavy_key_ranges(ev, "user_id", "event_id", rows_per_bucket)
        matched = match_adjacent(ev, ["user_id"], ["event_id"], "epoch_s", is_fail(), is_fail(), within,
                                 ["epoch_s"], bucket=bucket)
    else:
        matched = match_adjacent(ev, ["user_id"], ["epoch_s", "event_id"], "epoch_s", is_fail(), is_fail(),
                                 within, ["epoch_s"])
    return matched.select(
        "event_id", "user_id", F.col("prev.epoch_s").alias("first_fail_time"),
        F.col("epoch_s").alias("last_fail_time"), F.lit(ALERT_MSG).alias("warning_msg"),
    )


def run_login_fail_job(spark: SparkSession, events: DataFrame, out_dir: str, within: int = 2) -> str:
    """The whole login-failure job: alerts in arrival order, written to ``out_dir/alerts``."""
    path = os.path.join(out_dir, "alerts")
    write_table(login_failure_alerts(events, within), path)
    return path


def login_fail_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the login-failure job with its defaults into a fresh folder; return the alerts table."""
    path = run_login_fail_job(spark, read_login_events(spark, tables_dir), new_run_dir(spark, "login_fail_job"))
    return spark.read.parquet(path)


_E = "e AS (SELECT * FROM login_events WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL)"

LOGIN_FAIL_JOB_SQL = f"""
WITH {_E},
l AS (SELECT *, lag(event_type) OVER w AS pt, lag(epoch_s) OVER w AS ps FROM e
      WINDOW w AS (PARTITION BY user_id ORDER BY event_id))
SELECT event_id, user_id, ps AS first_fail_time, epoch_s AS last_fail_time, 'login fail' AS warning_msg
FROM l WHERE event_type = 'fail' AND pt = 'fail' AND epoch_s - ps < 2
"""


def login_fail_event_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive-failure alerts judged in event-time order, so late rows raise no backward alerts."""
    return login_failure_alerts(read_login_events(spark, tables_dir), 2, arrival_order=False)


LOGIN_FAIL_EVENT_ORDER_SQL = LOGIN_FAIL_JOB_SQL.replace("ORDER BY event_id", "ORDER BY epoch_s, event_id")


def login_alert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: number of arrival-order alerts and the first and last alert time."""
    alerts = login_failure_alerts(read_login_events(spark, tables_dir))
    return alerts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("alert_count"),
        F.min("last_fail_time").alias("first_alert_time"),
        F.max("last_fail_time").alias("last_alert_time"),
    )


LOGIN_ALERT_SUMMARY_SQL = f"""
SELECT user_id, count(*) AS alert_count, min(last_fail_time) AS first_alert_time, max(last_fail_time) AS last_alert_time
FROM ({LOGIN_FAIL_JOB_SQL}) a GROUP BY user_id
"""

# ---------------------------------------------------------------------------------------------
# The failure pattern: two adjacent failures within a limit


def login_failure_pattern(events: DataFrame, within: int = 2, per_user: bool = False,
                          bucket_seconds: int = 60) -> DataFrame:
    """Matches ``first_event_id, last_event_id, user_id, first_fail_time, last_fail_time, warning_msg``.

    Without ``per_user`` all rows form one stream ordered by ``(epoch_s, event_id)``: two users'
    failures can pair up, and another user's row in between prevents a match. The single stream is
    split into time buckets, so it never runs in one task.
    """
    ev = _timed(events)
    keys = ["user_id"] if per_user else []
    matched = match_adjacent(ev, keys, ["epoch_s", "event_id"], "epoch_s", is_fail(), is_fail(), within,
                             ["epoch_s", "event_id", "user_id"], bucket_seconds=bucket_seconds)
    return matched.select(
        F.col("prev.event_id").alias("first_event_id"), F.col("event_id").alias("last_event_id"),
        F.col("prev.user_id").alias("user_id"), F.col("prev.epoch_s").alias("first_fail_time"),
        F.col("epoch_s").alias("last_fail_time"), F.lit(PATTERN_MSG).alias("warning_msg"),
    )


def run_login_fail_pattern_job(spark: SparkSession, events: DataFrame, out_dir: str, within: int = 2,
                               per_user: bool = False) -> str:
    """The whole login-pattern job, written to ``out_dir/matches``."""
    path = os.path.join(out_dir, "matches")
    write_table(login_failure_pattern(events, within, per_user), path)
    return path


def login_fail_pattern_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the login-pattern job with its defaults (2 s, no key) into a fresh folder; return the matches."""
    path = run_login_fail_pattern_job(spark, read_login_events(spark, tables_dir),
                                      new_run_dir(spark, "login_fail_pattern_job"))
    return spark.read.parquet(path)


def _pattern_sql(within: int, partition: str = "") -> str:
    part = f"PARTITION BY {partition} " if partition else ""
    return f"""
WITH {_E},
l AS (SELECT *, lag(event_type) OVER w AS pt, lag(epoch_s) OVER w AS ps, lag(event_id) OVER w AS pid,
             lag(user_id) OVER w AS pu FROM e WINDOW w AS ({part}ORDER BY epoch_s, event_id))
SELECT pid AS first_event_id, event_id AS last_event_id, pu AS user_id, ps AS first_fail_time,
       epoch_s AS last_fail_time, 'login fail warning' AS warning_msg
FROM l WHERE event_type = 'fail' AND pt = 'fail' AND epoch_s - ps < {within}
"""


LOGIN_FAIL_PATTERN_JOB_SQL = _pattern_sql(2)


def login_fail_pattern_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed login pattern: adjacent failures of the same user less than two seconds apart."""
    return login_failure_pattern(read_login_events(spark, tables_dir), 2, per_user=True)


LOGIN_FAIL_PATTERN_PER_USER_SQL = _pattern_sql(2, "user_id")


def login_fail_pattern_60s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unkeyed login pattern with a sixty-second limit."""
    return login_failure_pattern(read_login_events(spark, tables_dir), 60)


LOGIN_FAIL_PATTERN_60S_SQL = _pattern_sql(60)


def login_pattern_cross_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches of the unkeyed pattern whose two failures belong to different users."""
    ev = _timed(read_login_events(spark, tables_dir))
    matched = match_adjacent(ev, [], ["epoch_s", "event_id"], "epoch_s", is_fail(), is_fail(), 2,
                             ["epoch_s", "event_id", "user_id"])
    return matched.where(F.col("prev.user_id") != F.col("user_id")).select(
        F.col("prev.event_id").alias("first_event_id"), F.col("event_id").alias("last_event_id"),
        F.col("prev.user_id").alias("first_user_id"), F.col("user_id").alias("last_user_id"),
        F.col("prev.epoch_s").alias("first_fail_time"), F.col("epoch_s").alias("last_fail_time"),
    )


LOGIN_PATTERN_CROSS_USER_SQL = f"""
WITH {_E},
l AS (SELECT *, lag(event_type) OVER w AS pt, lag(epoch_s) OVER w AS ps, lag(event_id) OVER w AS pid,
             lag(user_id) OVER w AS pu FROM e WINDOW w AS (ORDER BY epoch_s, event_id))
SELECT pid AS first_event_id, event_id AS last_event_id, pu AS first_user_id, user_id AS last_user_id,
       ps AS first_fail_time, epoch_s AS last_fail_time
FROM l WHERE event_type = 'fail' AND pt = 'fail' AND epoch_s - ps < 2 AND pu <> user_id
"""


def login_failures_per_ip(spark: SparkSession, tables_dir: str, within: int = 2) -> DataFrame:
    """Adjacent failures from the same client address less than two seconds apart, across accounts."""
    ev = _timed(read_login_events(spark, tables_dir), "ip")
    matched = match_adjacent(ev, ["ip"], ["epoch_s", "event_id"], "epoch_s", is_fail(), is_fail(), within,
                             ["epoch_s", "event_id", "user_id"])
    return matched.select(
        F.col("prev.event_id").alias("first_event_id"), F.col("event_id").alias("last_event_id"), "ip",
        F.col("prev.user_id").alias("first_user_id"), F.col("user_id").alias("last_user_id"),
        F.col("prev.epoch_s").alias("first_fail_time"), F.col("epoch_s").alias("last_fail_time"),
    )


LOGIN_FAILURES_PER_IP_SQL = """
WITH e AS (SELECT * FROM login_events WHERE ip IS NOT NULL AND epoch_s IS NOT NULL),
l AS (SELECT *, lag(event_type) OVER w AS pt, lag(epoch_s) OVER w AS ps, lag(event_id) OVER w AS pid,
             lag(user_id) OVER w AS pu FROM e WINDOW w AS (PARTITION BY ip ORDER BY epoch_s, event_id))
SELECT pid AS first_event_id, event_id AS last_event_id, ip, pu AS first_user_id, user_id AS last_user_id,
       ps AS first_fail_time, epoch_s AS last_fail_time
FROM l WHERE event_type = 'fail' AND pt = 'fail' AND epoch_s - ps < 2
"""

# ---------------------------------------------------------------------------------------------
# Bursts


def failure_bursts(events: DataFrame, within: int = 2, min_count: int = 2) -> DataFrame:
    """Per user, bursts of failures from a first failure t0 up to t0 + ``within`` inclusive; bursts
    with at least ``min_count`` failures: user_id, first_fail_time, last_fail_time, fail_count, warning_msg."""
    fails = _timed(events).where(is_fail())
    found = bursts(fails, ["user_id"], "epoch_s", within, min_count)
    return found.select(
        "user_id", F.col("first_time").alias("first_fail_time"), F.col("last_time").alias("last_fail_time"),
        F.col("event_count").alias("fail_count"),
        F.concat(F.lit(f"login fail in {within} seconds for"), F.col("event_count").cast("string"),
                 F.lit(" items.")).alias("warning_msg"),
    )


def login_fail_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-second failure bursts of two or more failures per user."""
    return failure_bursts(read_login_events(spark, tables_dir))


LOGIN_FAIL_BURSTS_SQL = """
WITH RECURSIVE f AS (
  SELECT user_id, epoch_s FROM login_events WHERE event_type = 'fail' AND user_id IS NOT NULL AND epoch_s IS NOT NULL),
a(user_id, t0) AS (
  SELECT user_id, min(epoch_s) FROM f GROUP BY user_id
  UNION ALL
  SELECT a.user_id, (SELECT min(f.epoch_s) FROM f WHERE f.user_id = a.user_id AND f.epoch_s > a.t0 + 2)
  FROM a WHERE a.t0 IS NOT NULL)
SELECT a.user_id, a.t0 AS first_fail_time, max(f.epoch_s) AS last_fail_time, count(*) AS fail_count,
       'login fail in 2 seconds for' || count(*) || ' items.' AS warning_msg
FROM a JOIN f ON f.user_id = a.user_id AND f.epoch_s BETWEEN a.t0 AND a.t0 + 2
WHERE a.t0 IS NOT NULL
GROUP BY a.user_id, a.t0 HAVING count(*) >= 2
"""

# ---------------------------------------------------------------------------------------------
# Counts and rankings


def login_outcome_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login events per event type (exactly as stored, null its own group) in each UTC hour."""
    ev = read_login_events(spark, tables_dir).where(F.col("epoch_s").isNotNull())
    return ev.groupBy(hour_start("epoch_s").alias("hour_start"), "event_type").agg(
        F.count(F.lit(1)).alias("events")
    )


LOGIN_OUTCOME_COUNTS_HOURLY_SQL = """
SELECT to_timestamp((epoch_s // 3600) * 3600)::TIMESTAMP AS hour_start, event_type, count(*) AS events
FROM login_events WHERE epoch_s IS NOT NULL GROUP BY ALL
"""


def _fails_with_ts(spark: SparkSession, tables_dir: str, key: str) -> DataFrame:
    ev = read_login_events(spark, tables_dir)
    return ev.where(is_fail() & F.col(key).isNotNull() & F.col("epoch_s").isNotNull()).withColumn(
        "ts", epoch_seconds_to_ts("epoch_s")
    )


def hot_failed_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five accounts with the most failed logins per hour-long window sliding by five minutes."""
    return ranked_windows(_fails_with_ts(spark, tables_dir, "user_id"), "user_id", "fail_count",
                          "60 minutes", "5 minutes", 5)


def _hot_fail_sql(key: str) -> str:
    return f"""
SELECT window_end_ms, CAST(rank AS INTEGER) AS rank, {key}, fail_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY fail_count DESC, {key}) AS rank FROM (
    SELECT (epoch_s // 300 + i) * 300000 AS window_end_ms, {key}, count(*) AS fail_count
    FROM login_events, range(1, 13) t(i)
    WHERE event_type = 'fail' AND {key} IS NOT NULL AND epoch_s IS NOT NULL GROUP BY ALL) c)
WHERE rank <= 5
"""


HOT_FAILED_ACCOUNTS_SQL = _hot_fail_sql("user_id")


def hot_failing_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five client addresses with the most failed logins per hour-long window sliding by five minutes."""
    return ranked_windows(_fails_with_ts(spark, tables_dir, "ip"), "ip", "fail_count", "60 minutes", "5 minutes", 5)


HOT_FAILING_IPS_SQL = _hot_fail_sql("ip")
