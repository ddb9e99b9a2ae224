"""Loading the raw clickstream day by day, as it arrives, into a table partitioned by event date.

Every run writes the lines of one arrival day once, under the event dates they belong to, so late lines
join their own day. Lines are parsed once: bad ones go into the same write, without an event date, which
keeps them in a partition of their own as the quarantine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventscope.plans.clickstream_lines import CSV_FIELDS_QUERY
from eventscope.sources import clickstream as cs
from eventscope.sources.sinks import new_run_dir
from eventscope.sources.tables import SEQ_PER_DAY, read_lines
from eventscope.streaming.sinks import read_batches, write_batch_once

TABLE_SCHEMA = ("seq long, user_id long, item_id long, category_id int, behavior string, ts timestamp, line string, "
                "reason string, loaded_on date, event_date date")


def load_day(lines: DataFrame, day: int, table_dir: str) -> str:
    """Add the lines that arrived on ``day`` (days since 1970-01-01 UTC) to the table; returns the run's folder.

    A day that has been loaded is left as it is, whatever ``lines`` holds by then.
    """
    mine = lines.where((F.col("seq") >= day * SEQ_PER_DAY) & (F.col("seq") < (day + 1) * SEQ_PER_DAY))
    good = F.col("reason").isNull()
    date = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86_400).cast("int"))
    rows = cs.parse_clickstream_lines(mine).select(
        "seq", *(F.when(good, F.col(c)).alias(c) for c in ("user_id", "item_id", "category_id", "behavior", "ts")),
        F.when(~good, F.col("line")).alias("line"), "reason", F.date_from_unix_date(F.lit(day)).alias("loaded_on"),
        F.when(good, date).alias("event_date"))
    return write_batch_once(rows, table_dir, day, ("event_date",))


def load_new_days(lines: DataFrame, table_dir: str) -> None:
    """Load every arrival day in rising order; days loaded before cost no more than a look-up."""
    days = lines.select(F.floor(F.col("seq") / SEQ_PER_DAY).alias("day")).distinct().collect()
    for day in sorted(r.day for r in days):
        load_day(lines, day, table_dir)


def read_actions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed actions of all loaded days, with event_date (a partition) and loaded_on."""
    return read_batches(spark, table_dir, TABLE_SCHEMA).where("reason is null").drop("line", "reason")


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """The bad lines of all loaded days: seq, line, reason, loaded_on."""
    return read_batches(spark, table_dir, TABLE_SCHEMA).where("event_date is null and reason is not null").select(
        "seq", "line", "reason", "loaded_on")


def clickstream_daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load ``behavior_csv`` one arrival day after another; return a summary of the table by event date."""
    table = os.path.join(new_run_dir(spark, "clickstream_daily_load"), "actions")
    load_new_days(read_lines(spark, tables_dir, "behavior_csv"), table)
    return read_actions(spark, table).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("actions"), F.count_distinct("user_id").alias("users"),
        F.count_if(F.col("loaded_on") > F.col("event_date")).alias("late_actions"))


CLICKSTREAM_DAILY_LOAD_SQL = CSV_FIELDS_QUERY + """
SELECT DATE '1970-01-01' + CAST(epoch_s // 86400 AS INTEGER) AS event_date, count(*) AS actions,
       count(DISTINCT user_id) AS users, count(*) FILTER (seq // 11059200000000 > epoch_s // 86400) AS late_actions
FROM r WHERE reason IS NULL GROUP BY 1
"""
