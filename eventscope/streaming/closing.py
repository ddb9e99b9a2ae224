"""Results that a stream still holds back when its input pauses or ends.

A stream reports a window or a deadline once event time has passed it, so after the last file some stay
in its saved state. They are read from there with Spark's state data source and worked out by the batch
operators. The stream itself is left as it is: files that arrive later continue from the same state, and
what it then reports takes the place of what was worked out here.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventscope.sources.sinks import child_names
from eventscope.streaming.sinks import committed_batches, write_batch_once


def last_trigger(spark: SparkSession, checkpoint: str) -> int | None:
    """The number of the last finished trigger of a stream, or None before the first."""
    done = [int(n) for n in child_names(spark, os.path.join(checkpoint, "commits")) if n.isdigit()]
    return max(done, default=None)


def close_input(spark: SparkSession, checkpoint: str, closing_dir: str, work_out: Callable[[DataFrame], DataFrame],
                partition_by: tuple[str, ...] = ()) -> None:
    """Write what ``work_out`` makes of the stream's saved state (columns key and value), as if the input
    had ended after the last trigger. Call it when the stream has stopped; repeated calls change nothing."""
    trigger = last_trigger(spark, checkpoint)
    if trigger is not None:
        state = spark.read.format("statestore").option("batchId", trigger).load(checkpoint)
        write_batch_once(work_out(state), closing_dir, trigger, partition_by)


def with_closing(reported: DataFrame, closing_dir: str, key: list[str]) -> DataFrame:
    """What a stream has reported, and for keys without a report what :func:`close_input` last found."""
    spark = reported.sparkSession
    found = committed_batches(spark, closing_dir)
    if not found:
        return reported
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in reported.schema])
    held = spark.read.schema(schema).parquet(found[max(found)])
    return reported.unionByName(held.join(reported.select(*key).distinct(), key, "left_anti"))
