"""Batch-id writes: a replay writes nothing and an interrupted attempt is never read."""

import os
import uuid

from eventscope.sources.sinks import work_root
from eventscope.streaming.sinks import read_batches, write_batch_once


def test_replays_and_interrupted_attempts(spark):
    table = os.path.join(work_root(spark), "eventscope-tests", uuid.uuid4().hex)
    one = spark.createDataFrame([(1,), (2,)], "x long")
    first = write_batch_once(one, table, 0)
    assert write_batch_once(one, table, 0) == first
    # Files of an attempt that stopped before its commit marker.
    spark.createDataFrame([(99,)], "x long").write.parquet(os.path.join(table, "batch=0000000001.interrupted"))
    os.remove(os.path.join(table, "batch=0000000001.interrupted", "_SUCCESS"))
    write_batch_once(spark.createDataFrame([(3,)], "x long"), table, 1)
    write_batch_once(spark.createDataFrame([(3,)], "x long"), table, 1)
    assert sorted(r.x for r in read_batches(spark, table, "x long").collect()) == [1, 2, 3]
