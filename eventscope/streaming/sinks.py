"""Exactly-once writes from ``foreachBatch``.

Every attempt at a micro-batch writes its own fresh folder ``batch=<id>.<attempt>``; an attempt is
complete once its ``_SUCCESS`` marker exists. A replayed batch that finds a complete attempt writes
nothing, and readers take exactly one complete attempt per batch id, so neither a replay nor a write
interrupted halfway can duplicate or lose rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventscope.sources.sinks import child_names, matching_paths, path_exists

BATCH_PREFIX = "batch="


def _batch_id(name: str) -> int | None:
    if not name.startswith(BATCH_PREFIX):
        return None
    digits = name[len(BATCH_PREFIX):].split(".", 1)[0]
    return int(digits) if digits.isdigit() else None


def committed_batches(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """Batch id -> folder of one complete attempt."""
    found: dict[int, str] = {}
    for name in sorted(child_names(spark, table_dir)):
        bid = _batch_id(name)
        if bid is None or bid in found:
            continue
        path = os.path.join(table_dir, name)
        if path_exists(spark, os.path.join(path, "_SUCCESS")):
            found[bid] = path
    return found


def committed_batch(spark: SparkSession, table_dir: str, batch_id: int) -> str | None:
    """The folder of one complete attempt at batch ``batch_id``, if there is any."""
    done = matching_paths(spark, os.path.join(table_dir, f"{BATCH_PREFIX}{batch_id:010d}.*/_SUCCESS")) if batch_id >= 0 else []
    return os.path.join(table_dir, os.path.basename(os.path.dirname(done[0]))) if done else None


def write_batch_once(df: DataFrame, table_dir: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as batch ``batch_id`` of the table at ``table_dir`` unless a complete attempt exists;
    returns the folder of the complete attempt."""
    done = committed_batch(df.sparkSession, table_dir, batch_id)
    if done:
        return done
    path = os.path.join(table_dir, f"{BATCH_PREFIX}{batch_id:010d}.{uuid.uuid4().hex[:12]}")
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return path


def read_batches(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """All batches of a table written by :func:`write_batch_once`, one complete attempt each."""
    paths = list(committed_batches(spark, table_dir).values())
    if not paths:
        return spark.createDataFrame([], schema)
    names = (T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).names
    return spark.read.schema(schema).option("basePath", table_dir).parquet(*paths).select(*names)
