"""Streaming sources and working folders."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventscope.sources.sinks import is_file, jobs_root, qualified_path


def file_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of folder ``path`` as they appear (or the single file ``path``)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_file(spark, path):
        # A single file is streamed as a one-file glob under its folder.
        folder, name = os.path.split(path)
        return reader.option("basePath", folder).parquet(os.path.join(folder, f"{name[:-1]}[{name[-1]}]"))
    return reader.parquet(path)


# Version of the streams' state and output layout. A checkpoint can only be resumed by the query
# shape that wrote it, so a release that changes a stream's state starts new folders.
STREAM_LAYOUT = "v10"


def stream_dir(spark: SparkSession, job: str, source: str) -> str:
    """The fixed working folder of ``job`` over ``source``: checkpoints and outputs live here, so a
    rerun resumes from its saved progress, and only reads files that are new since then."""
    tag = hashlib.sha1(qualified_path(spark, source).encode()).hexdigest()[:16]
    return os.path.join(jobs_root(spark), "streams", STREAM_LAYOUT, job, tag)


def start_stream(writer: DataStreamWriter, checkpoint: str, label: str | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Start a stream that ends once it has read all there is (``available_now``), or goes on."""
    writer = writer.option("checkpointLocation", checkpoint)
    if label:
        writer = writer.queryName(label)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
