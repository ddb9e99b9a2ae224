"""Reading the text tables and keeping intermediate results."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The Parquet table ``table`` of ``folder``, through Spark's reader only, so any store works."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def keep(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the cluster's checkpoint folder.

    The copy survives lost executors and ends the lineage, so later steps neither repeat the work nor
    see other values of it. Only a local session without a checkpoint folder gets one of its own.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not context.master.startswith("local[") and context.master != "local":
                raise ValueError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
            folder = tempfile.mkdtemp(prefix="run-")
        context.setCheckpointDir(folder)
    return df.checkpoint()
