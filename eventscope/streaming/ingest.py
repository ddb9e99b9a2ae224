"""Continuous ingest of raw line files into a typed table and a quarantine.

Two queries share the source: one appends typed rows, the other bad lines with their reason. Each
has its own checkpoint and writes through Spark's file sink, whose commit log makes every file
visible exactly once, whatever the trigger boundaries or restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventscope.sources import access_log as al
from eventscope.sources import clickstream as cs
from eventscope.sources.tables import LINES_SCHEMA, table_path
from eventscope.streaming.sources import file_stream, stream_dir


def _start(df: DataFrame, path: str, checkpoint: str, available_now: bool):
    # Named by its folder, unique per job and source, since active query names must be unique.
    label = "-".join(path.rstrip("/").split("/")[-3:])
    writer = df.writeStream.queryName(label).format("parquet").outputMode("append").option(
        "path", path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_ingest(spark: SparkSession, source_dir: str, out_dir: str, parse, good, bad,
                 max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the typed-table and quarantine queries over the line files of ``source_dir``."""
    def lines():
        return file_stream(spark, source_dir, LINES_SCHEMA, max_files_per_trigger)

    typed = _start(good(parse(lines())), os.path.join(out_dir, "typed"),
                   os.path.join(out_dir, "checkpoint_typed"), available_now)
    quarantine = _start(bad(parse(lines())), os.path.join(out_dir, "quarantine"),
                        os.path.join(out_dir, "checkpoint_quarantine"), available_now)
    return typed, quarantine


def ingest_clickstream_stream(spark: SparkSession, source_dir: str, out_dir: str, **kw):
    return start_ingest(spark, source_dir, out_dir, cs.parse_clickstream_lines, cs.clickstream_good,
                        cs.clickstream_bad, **kw)


def ingest_access_log_stream(spark: SparkSession, source_dir: str, out_dir: str, **kw):
    return start_ingest(spark, source_dir, out_dir, al.parse_access_log_lines, al.access_log_good,
                        al.access_log_bad, **kw)


def _run(spark: SparkSession, tables_dir: str, name: str, job: str, starter) -> DataFrame:
    source = table_path(tables_dir, name)
    out = stream_dir(spark, job, source)
    for q in starter(spark, source, out):
        q.awaitTermination()
    return spark.read.parquet(os.path.join(out, "typed"))


def stream_ingest_clickstream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest ``behavior_csv`` as a stream; return the typed table."""
    return _run(spark, tables_dir, "behavior_csv", "ingest_clickstream", ingest_clickstream_stream)


def stream_ingest_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest ``access_log`` as a stream; return the typed request table."""
    return _run(spark, tables_dir, "access_log", "ingest_access_log", ingest_access_log_stream)
