"""Streaming order timeout: paid results to the main output, timeouts to the side output, in one
file sink partitioned by output."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from eventscope import ship_code_by_value
from eventscope.functions.time import epoch_seconds_to_ts
from eventscope.plans.orders import CREATE, PAID_MSG, PAY, PAY_LIMIT_S, TIMEOUT_MSG, order_outcomes
from eventscope.sources.sinks import OUTPUT_COLUMN
from eventscope.sources.tables import ORDER_EVENTS_SCHEMA, table_path
from eventscope.streaming import state as st
from eventscope.streaming.closing import close_input, with_closing
from eventscope.streaming.sources import file_stream, start_stream, stream_dir

OUTCOME_SCHEMA = ("create_event_id long, order_id long, create_time long, pay_event_id long, pay_time long, "
                  f"result_msg string, {OUTPUT_COLUMN} string")


def order_outcomes_stream(events: DataFrame, within: int = PAY_LIMIT_S, shards: int = 256) -> DataFrame:
    """Outcomes per creation as events arrive; the watermark trails the newest event time by 1 ms.

    State is keyed by ``shards`` hash shards of the order id, so each trigger makes at most that
    many state calls however many orders are open; all orders of a shard are settled together.
    """
    ship_code_by_value()
    timed = events.withColumn("ts", epoch_seconds_to_ts("epoch_s")).where(
        F.col("order_id").isNotNull() & F.col("ts").isNotNull()).withWatermark("ts", "1 millisecond")
    rows = timed.select(F.pmod(F.xxhash64("order_id"), F.lit(shards)).alias("shard"), "order_id", "event_id",
                        "event_type", "epoch_s", "ts")
    return rows.groupBy("shard").applyInPandasWithState(
        st.order_outcomes(within, PAID_MSG, TIMEOUT_MSG), OUTCOME_SCHEMA,
        "order_id array<long>, event_id array<long>, kind array<int>, epoch_s array<long>", "append",
        GroupStateTimeout.EventTimeTimeout,
    )


def start_order_stream(events: DataFrame, out_dir: str, checkpoint_dir: str, within: int = PAY_LIMIT_S,
                       available_now: bool = True, label: str | None = None) -> StreamingQuery:
    """Write every outcome to ``out_dir``, paid ones under ``output=main``, timed-out ones under ``output=side``."""
    writer = order_outcomes_stream(events, within).writeStream.format("parquet").outputMode("append").option("path", out_dir)
    return start_stream(writer.partitionBy(OUTPUT_COLUMN), checkpoint_dir, label, available_now)


def close_orders(spark: SparkSession, checkpoint_dir: str, closing_dir: str, within: int = PAY_LIMIT_S) -> None:
    """Settle the orders that are still open once a stopped stream's input has ended."""

    def outcomes(state: DataFrame) -> DataFrame:
        s = "value.groupState"
        kind = F.when(F.col("e.kind") == st.CREATE, CREATE).otherwise(PAY)
        events = state.select(F.explode(F.arrays_zip(*(f"{s}.{c}" for c in ("order_id", "event_id", "kind", "epoch_s"))))
                              .alias("e")).select("e.order_id", "e.event_id", kind.alias("event_type"), "e.epoch_s")
        return order_outcomes(events, within).withColumn(
            OUTPUT_COLUMN, F.when(F.col("result_msg") == PAID_MSG, "main").otherwise("side"))

    close_input(spark, checkpoint_dir, closing_dir, outcomes, (OUTPUT_COLUMN,))


def read_outcomes(spark: SparkSession, out_dir: str, closing_dir: str) -> DataFrame:
    """All outcomes reported so far, and those of orders that were open when the input last ended."""
    return with_closing(spark.read.schema(OUTCOME_SCHEMA).parquet(out_dir), closing_dir, ["create_event_id"])


def stream_order_timeout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``order_events`` through the order timeout to its end; return both outputs together."""
    source = table_path(tables_dir, "order_events")
    work = stream_dir(spark, "order_timeout", source)
    out, checkpoint, closing = (os.path.join(work, d) for d in ("out", "checkpoint", "closing"))
    start_order_stream(file_stream(spark, source, ORDER_EVENTS_SCHEMA), out, checkpoint).awaitTermination()
    close_orders(spark, checkpoint, closing)
    return read_outcomes(spark, out, closing).drop(OUTPUT_COLUMN)
