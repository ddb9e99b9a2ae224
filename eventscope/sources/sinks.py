"""Table sinks: plain Parquet tables, one-pass side outputs and an idempotent keyed upsert."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_COLUMN = "output"


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, where jobs keep their outputs.

    Raises when it is unset: executors must all reach this folder, so no machine-local fallback
    is chosen here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root


NAMESPACE_CONF = "eventscope.namespace"


def jobs_root(spark: SparkSession) -> str:
    """Folder of this library's job outputs: the work root, then the namespace set in the session
    conf ``eventscope.namespace`` (default ``default``), so separate deployments never share state."""
    return os.path.join(work_root(spark), "eventscope", spark.conf.get(NAMESPACE_CONF, "default"))


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; never reused, never removed."""
    return os.path.join(jobs_root(spark), "runs", job, f"run-{uuid.uuid4().hex}")


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_with_side_output(df: DataFrame, path: str, is_main, main: str = "main", side: str = "side") -> None:
    """Write the main and the side output in one pass, as partitions ``output=main`` and ``output=side``."""
    tagged = df.withColumn(OUTPUT_COLUMN, F.when(is_main, F.lit(main)).otherwise(F.lit(side)))
    write_table(tagged, path, partition_by=[OUTPUT_COLUMN])


def read_output(spark: SparkSession, path: str, which: str) -> DataFrame:
    """One output of a table written by :func:`write_with_side_output` (partition pruned)."""
    df = spark.read.parquet(path)
    return df.where(F.col(OUTPUT_COLUMN) == which).drop(OUTPUT_COLUMN)


TYPED, QUARANTINE = "typed", "quarantine"
BAD_LINES = "seq long, line string, reason string"


def write_parsed_lines(parsed: DataFrame, typed: list[str], path: str) -> None:
    """Write parsed lines in one pass: good ones with seq and the columns ``typed``, bad ones with seq, line
    and reason. Read either with :func:`read_parsed_lines`.

    The side is an ordinary column: a task that writes a folder for each side first sorts all its rows by side.
    """
    good = F.col("reason").isNull()
    rows = parsed.select("seq", *(F.when(good, F.col(c)).alias(c) for c in typed), F.when(~good, F.col("line")).alias("line"), "reason")
    write_table(rows.withColumn(OUTPUT_COLUMN, F.when(good, F.lit(TYPED)).otherwise(F.lit(QUARANTINE))), path)


def read_parsed_lines(spark: SparkSession, path: str, which: str = QUARANTINE, schema: str = BAD_LINES) -> DataFrame:
    """One side of a table written by :func:`write_parsed_lines`; without rows if it has none."""
    table = spark.read.schema(f"{schema}, {OUTPUT_COLUMN} string").parquet(path)
    return table.where(F.col(OUTPUT_COLUMN) == which).drop(OUTPUT_COLUMN)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system and folder spelt out: the same from every current directory."""
    fs, hpath, _ = _hadoop_fs(spark, path)
    return hpath.makeQualified(fs.getUri(), fs.getWorkingDirectory()).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster file system (local, HDFS or an object store)."""
    fs, hpath, _ = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def child_names(spark: SparkSession, path: str) -> list[str]:
    fs, hpath, _ = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, in order; one look-up, however many other files there are."""
    fs, hpath, _ = _hadoop_fs(spark, pattern)
    return sorted(st.getPath().toString() for st in fs.globStatus(hpath) or [])


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself wrote earlier in the same run."""
    fs, hpath, _ = _hadoop_fs(spark, path)
    fs.delete(hpath, True)


VERSION_PREFIX = "version="


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Versions of a versioned table whose write committed (their folder holds ``_SUCCESS``)."""
    fs, root, jvm = _hadoop_fs(spark, table_dir)
    if not fs.exists(root):
        return []
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                versions.append(int(name[len(VERSION_PREFIX):]))
    return sorted(versions)


def all_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Every version folder, committed or left behind by an interrupted write."""
    return sorted(int(n[len(VERSION_PREFIX):]) for n in child_names(spark, table_dir) if n.startswith(VERSION_PREFIX))


def read_latest_version(spark: SparkSession, table_dir: str) -> DataFrame | None:
    versions = committed_versions(spark, table_dir)
    if not versions:
        return None
    return spark.read.parquet(os.path.join(table_dir, f"{VERSION_PREFIX}{versions[-1]:08d}"))


def upsert_by_key(spark: SparkSession, updates: DataFrame, table_dir: str, key: str) -> DataFrame:
    """Merge ``updates`` into the table at ``table_dir`` by ``key``: matched rows are replaced, new rows
    inserted, other rows kept. Each merge writes a new committed version, so a failed or repeated run
    never leaves a half-merged table, and merging the same updates twice leaves the rows unchanged.
    Returns the merged table as read back from storage.
    """
    current = read_latest_version(spark, table_dir)
    merged = updates if current is None else current.join(updates.select(key), key, "left_anti").unionByName(updates)
    # After every folder, so an interrupted earlier write is never written into again.
    versions = all_versions(spark, table_dir)
    nxt = (versions[-1] + 1) if versions else 1
    target = os.path.join(table_dir, f"{VERSION_PREFIX}{nxt:08d}")
    write_table(merged, target)
    return spark.read.parquet(target)
