"""Following a folder of text files and landing each line once in a table, with a position that rises.

The position (``seq``) puts lines in the order in which their files arrived: by trigger, within a trigger
by file name, and within a file from top to bottom. The parsing jobs take it as the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventscope.sources.tables import LINES_SCHEMA
from eventscope.streaming.sinks import read_batches, write_batch_once
from eventscope.streaming.sources import start_stream

# A trigger's lines are numbered from its own number times this one.
LINES_PER_TRIGGER = 2**40


def number_lines(batch: DataFrame, trigger: int) -> DataFrame:
    """``seq, line`` of one trigger's lines (line, path, begin: the byte where its piece of the file begins).

    A file may be read in pieces by several tasks, but each piece is read from top to bottom by one. So the
    lines are counted by piece first, and each piece then starts where the ones before it end.
    """
    rows = batch.withColumn("at", F.monotonically_increasing_id())
    pieces = rows.groupBy("path", "begin").agg(F.count(F.lit(1)).alias("lines"), F.min("at").alias("first"))
    # One row for each piece of a new file, however many lines it has.
    before = Window.orderBy("path", "begin").rowsBetween(Window.unboundedPreceding, -1)
    start = F.lit(trigger * LINES_PER_TRIGGER) + F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first")
    starts = pieces.select("path", "begin", start.alias("start"))
    return rows.join(starts, ["path", "begin"]).select((F.col("start") + F.col("at")).alias("seq"), "line")


def start_landing(spark: SparkSession, folder: str, table_dir: str, checkpoint_dir: str, available_now: bool = True,
                  max_files_per_trigger: int | None = None, label: str | None = None) -> StreamingQuery:
    """Append the lines of every text file that appears in ``folder`` or below it to the table at ``table_dir``.

    Only a newline ends a line; carriage returns, tabs and empty lines stay as they are. Files must be
    complete when they appear (write them elsewhere and move them in). A restart goes on with the next file.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    lines = reader.load(folder).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("begin"))

    def land(batch: DataFrame, trigger: int) -> None:
        write_batch_once(number_lines(batch, trigger), table_dir, trigger)

    return start_stream(lines.writeStream.foreachBatch(land), checkpoint_dir, label, available_now)


def read_landed(spark: SparkSession, table_dir: str) -> DataFrame:
    """All lines landed so far: seq, line."""
    return read_batches(spark, table_dir, LINES_SCHEMA).select("seq", "line")
