"""Streaming login-failure alerts, the unkeyed login pattern and failure bursts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from eventscope import ship_code_by_value
from eventscope.functions.time import epoch_seconds_to_ts
from eventscope.plans.logins import ALERT_MSG, FAIL, PATTERN_MSG, failure_bursts, login_failure_pattern
from eventscope.sources.tables import LOGIN_EVENTS_SCHEMA, table_path
from eventscope.streaming import state as st
from eventscope.streaming.closing import close_input, with_closing
from eventscope.streaming.sources import file_stream, start_stream, stream_dir

ALERT_SCHEMA = ("event_id long, user_id long, first_fail_time long, last_fail_time long, warning_msg string")
PATTERN_SCHEMA = ("first_event_id long, last_event_id long, user_id long, first_fail_time long, "
                  "last_fail_time long, warning_msg string")
BURST_SCHEMA = "user_id long, first_fail_time long, last_fail_time long, fail_count long, warning_msg string"


def _timed(events: DataFrame) -> DataFrame:
    """Rows with a user and a time that a timestamp can hold, which moves the watermark."""
    return events.withColumn("ts", epoch_seconds_to_ts("epoch_s")).where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull()).withWatermark("ts", "1 millisecond")


def login_alerts_stream(events: DataFrame, within: int = 2, shards: int = 256) -> DataFrame:
    """Arrival-order alerts as events arrive; each user's last failure is kept between triggers. State is keyed
    by ``shards`` hash shards of the user id, so a trigger makes at most that many state calls."""
    ship_code_by_value()
    rows = events.where(F.col("user_id").isNotNull() & F.col("epoch_s").isNotNull()).select(
        F.pmod(F.xxhash64("user_id"), F.lit(shards)).alias("shard"), "user_id", "event_id",
        F.coalesce(F.col("event_type") == FAIL, F.lit(False)).alias("is_fail"), "epoch_s",
    )
    return rows.groupBy("shard").applyInPandasWithState(
        st.consecutive_failures(within, ALERT_MSG), ALERT_SCHEMA, "user_id array<long>, last_time array<long>",
        "append", GroupStateTimeout.NoTimeout,
    )


def login_pattern_stream(events: DataFrame, within: int = 2, bucket_s: int = 60, shards: int = 1024) -> DataFrame:
    """The unkeyed pattern in event-time order. The single stream is cut into time buckets; rows of a bucket's
    last ``within`` seconds also go to the next one as context for its first row, so no bucket needs another.
    State is keyed by ``shards`` shards of the buckets, which settle all their closed buckets in one call."""
    ship_code_by_value()
    width = max(int(bucket_s), int(within))
    bucket = F.floor(F.col("epoch_s") / width)
    own = F.struct(bucket.alias("bucket"), F.lit(True).alias("own"))
    context = F.struct((bucket + 1).alias("bucket"), F.lit(False).alias("own"))
    near_end = F.pmod(F.col("epoch_s"), F.lit(width)) >= width - int(within)
    copies = F.explode(F.when(near_end, F.array(own, context)).otherwise(F.array(own)))
    rows = _timed(events).select(copies.alias("c"), "event_id", "user_id",
                        F.coalesce(F.col("event_type") == FAIL, F.lit(False)).alias("is_fail"), "epoch_s", "ts")
    rows = rows.select(F.pmod(F.col("c.bucket"), F.lit(shards)).alias("shard"), F.col("c.bucket").alias("bucket"),
                       "event_id", "user_id", "is_fail", "epoch_s", F.col("c.own").alias("own"), "ts")
    return rows.groupBy("shard").applyInPandasWithState(
        st.adjacent_failures_per_bucket(within, width, PATTERN_MSG), PATTERN_SCHEMA,
        "bucket array<long>, event_id array<long>, user_id array<long>, is_fail array<boolean>, "
        "epoch_s array<long>, own array<boolean>",
        "append", GroupStateTimeout.EventTimeTimeout,
    )


def login_bursts_stream(events: DataFrame, within: int = 2, min_count: int = 2, shards: int = 256) -> DataFrame:
    """Failure bursts per user, each reported once the watermark passes its end. Every row reaches
    the state function, which keeps only failures, so that all rows advance the watermark. State is
    keyed by ``shards`` hash shards of the user id and holds only rows and bursts not yet final."""
    ship_code_by_value()
    rows = _timed(events).select(F.pmod(F.xxhash64("user_id"), F.lit(shards)).alias("shard"), "user_id", "event_type",
                        "epoch_s", "ts")
    return rows.groupBy("shard").applyInPandasWithState(
        st.failure_bursts(within, min_count, FAIL), BURST_SCHEMA,
        "pending_user array<long>, pending_time array<long>, open_user array<long>, open_t0 array<long>, "
        "open_last array<long>, open_count array<long>", "append", GroupStateTimeout.EventTimeTimeout,
    )


def start_alert_stream(found: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True,
                       label: str | None = None) -> StreamingQuery:
    """Append what one of the login streams finds to the table at ``out_dir``."""
    writer = found.writeStream.format("parquet").outputMode("append").option("path", out_dir)
    return start_stream(writer, checkpoint_dir, label, available_now)


def _held_rows(state: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The rows that the arrays of a stream's state hold side by side."""
    return state.select(F.explode(F.arrays_zip(*(f"value.groupState.{c}" for c in columns))).alias("e")).select("e.*")


def close_pattern(spark: SparkSession, checkpoint_dir: str, closing_dir: str, within: int = 2) -> None:
    """Find the pattern in the stretch of time that is still open once a stopped stream's input has ended."""

    def matches(state: DataFrame) -> DataFrame:
        held = _held_rows(state, ("event_id", "user_id", "is_fail", "epoch_s", "own"))
        # Copies of the stretch before only serve as the first row of a match.
        rows = held.groupBy("event_id", "user_id", "is_fail", "epoch_s").agg(F.max("own").alias("own"))
        events = rows.withColumn("event_type", F.when(F.col("is_fail"), FAIL))
        own = rows.where("own").select(F.col("event_id").alias("last_event_id"))
        return login_failure_pattern(events, within).join(own, "last_event_id", "left_semi")

    close_input(spark, checkpoint_dir, closing_dir, matches)


def close_bursts(spark: SparkSession, checkpoint_dir: str, closing_dir: str, within: int = 2, min_count: int = 2) -> None:
    """Finish the bursts that are still open once a stopped stream's input has ended."""

    def found(state: DataFrame) -> DataFrame:
        later = _held_rows(state, ("pending_user", "pending_time")).toDF("user_id", "epoch_s")
        begun = _held_rows(state, ("open_user", "open_t0", "open_last", "open_count"))
        # A burst's first and last failure and how many it has are all that its continuation needs.
        times = F.concat(F.array("open_t0"), F.array_repeat("open_last", F.col("open_count").cast("int") - 1))
        begun = begun.select(F.col("open_user").alias("user_id"), F.explode(times).alias("epoch_s"))
        return failure_bursts(later.unionByName(begun).withColumn("event_type", F.lit(FAIL)), within, min_count)

    close_input(spark, checkpoint_dir, closing_dir, found)


def _run(spark: SparkSession, tables_dir: str, job: str, build, schema: str, close=None, key: tuple[str, ...] = ()) -> DataFrame:
    source = table_path(tables_dir, "login_events")
    work = stream_dir(spark, job, source)
    out, checkpoint, closing = (os.path.join(work, d) for d in ("out", "checkpoint", "closing"))
    start_alert_stream(build(file_stream(spark, source, LOGIN_EVENTS_SCHEMA)), out, checkpoint).awaitTermination()
    if close:
        close(spark, checkpoint, closing)
    return with_closing(spark.read.schema(schema).parquet(out), closing, list(key))


def stream_login_fail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``login_events`` through the arrival-order alerts; return the alerts."""
    return _run(spark, tables_dir, "login_fail", login_alerts_stream, ALERT_SCHEMA)


def stream_login_fail_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``login_events`` through the unkeyed login pattern to its end; return the matches."""
    return _run(spark, tables_dir, "login_fail_pattern", login_pattern_stream, PATTERN_SCHEMA, close_pattern,
                ("last_event_id",))


def stream_login_fail_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``login_events`` through the failure bursts to its end; return the bursts."""
    return _run(spark, tables_dir, "login_fail_bursts", login_bursts_stream, BURST_SCHEMA, close_bursts,
                ("user_id", "first_fail_time"))
