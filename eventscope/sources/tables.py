"""Typed readers with fixed schemas. Reading with an explicit schema means no inference pass and
lets Parquet prune columns and push filters into the scan."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USER_ACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("epoch_s", T.LongType()),
    ]
)

# Raw text tables: one line per row with its arrival position.
LINES_SCHEMA = T.StructType([T.StructField("seq", T.LongType()), T.StructField("line", T.StringType())])

# How far the arrival position of raw lines rises in a day.
SEQ_PER_DAY = 128_000_000 * 86_400

LOGIN_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("epoch_s", T.LongType()),
    ]
)

ORDER_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("epoch_s", T.LongType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) under ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


SCAN_PARTITIONS_CONF = "eventscope.scan.partitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal a scan's rows over as many partitions as the session conf ``eventscope.scan.partitions`` says.

    A table stored as one large row group is read by a single task, which would then parse, fan out
    and pre-aggregate every row alone. For such files set the conf to the number of task slots; it is
    unset by default, and scans then keep the splits they have, without a shuffle.
    """
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS_CONF, None)
    return df.repartition(int(partitions)) if partitions else df


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return spread(reader.parquet(table_path(tables_dir, name)))


def read_user_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_actions", USER_ACTIONS_SCHEMA)


def read_lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A raw text table (``behavior_csv`` or ``access_log``): columns seq, line."""
    return read_table(spark, tables_dir, name, LINES_SCHEMA)


def read_login_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "login_events", LOGIN_EVENTS_SCHEMA)


def read_order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_events", ORDER_EVENTS_SCHEMA)
