"""Replaying a stored table through a stream in steps of arrival, as if it were arriving again.

Every step is a range of ``seq``. The table is read once and dealt into a folder for each step, so that a trigger
reads its own rows and no others. The stream keeps its own state and watermark between triggers, so a replay shows
what the live stream would have reported, and which rows it would have dropped as late.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventscope.sources.sinks import child_names
from eventscope.streaming.sources import file_stream


# One task reads a file's rows that are stored together, so steps are kept in files that many tasks can share.
ROWS_PER_FILE = 200_000

PACE_SCHEMA = T.StructType([T.StructField("step", T.LongType())])


def replay(rows: DataFrame, width: int, pace_dir: str,
           start: Callable[[DataFrame, Callable[[int], DataFrame]], StreamingQuery]) -> None:
    """Feed ``rows`` to a stream, one trigger for all rows with equal ``floor(seq / width)``, in rising order.

    ``start(pace, arrived)`` starts one stream over ``pace``, which has a trigger for every step, and takes the rows
    of a trigger from ``arrived(batch_id)``. Its checkpoint and ``pace_dir``, a folder for the replay's own files,
    must be new.
    """
    spark, steps_dir = rows.sparkSession, os.path.join(pace_dir, "steps")
    step = F.expr(f"(seq - pmod(seq, {width}L)) div {width}L")
    # Dealt out once, as the rows of a step may lie anywhere in the table.
    dealt = rows.where("seq is not null").withColumn("step", step).write.partitionBy("step")
    dealt.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(steps_dir)
    steps = sorted(int(name.split("=")[1]) for name in child_names(spark, steps_dir) if name.startswith("step="))
    if not steps:
        return
    pace = os.path.join(pace_dir, "pace")
    spark.range(0, len(steps), numPartitions=len(steps)).toDF("step").write.parquet(pace)

    def arrived(batch_id: int) -> DataFrame:
        return spark.read.schema(rows.schema).parquet(os.path.join(steps_dir, f"step={steps[batch_id]}"))

    start(file_stream(spark, pace, PACE_SCHEMA, max_files_per_trigger=1), arrived).awaitTermination()
