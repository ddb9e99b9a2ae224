"""From raw documents to training shards: each stage works on what the one before it kept.

``run`` applies the stages in order. Every stage's result is written as Parquet and read again, so a
lost executor or a rerun never repeats more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventscope.llm.contamination import find_passages
from eventscope.llm.mixing import mix_sources
from eventscope.llm.neardup import near_duplicates
from eventscope.llm.quality import score_quality
from eventscope.llm.queries import KEEP_SCORE, SHARDS, source_weight
from eventscope.llm.sharding import shard_by_size
from eventscope.llm.tables import read
from eventscope.sources.sinks import new_run_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _documents(docs: DataFrame) -> DataFrame:
    return docs.select(*COLUMNS)


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose quality score rejects them. Scores depend on the text alone, so rows that
    share a doc_id stay if the best of their texts does."""
    scores = score_quality(docs, read(spark, folder, "labels"), learn_from=F.lit(True))
    rejected = scores.groupBy("doc_id").agg(F.max("score").alias("score")).where(F.col("score") < KEEP_SCORE)
    return _documents(docs).join(rejected, "doc_id", "left_anti")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group: that with the smallest doc_id, once."""
    others = near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    left = _documents(docs).join(others, "doc_id", "left_anti")
    return left.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(left.where("doc_id is null"))


def drop_leaked_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    leaks = find_passages(docs, read(spark, folder, "benchmark")).select(
        F.col("doc_id").alias("leak_id"), "text_code").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("leak_id")) & (F.xxhash64("text") == F.col("text_code"))
    return _documents(docs).join(leaks, same, "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the mix of sources asks: not at all, once or twice."""
    mixed = mix_sources(docs, source_weight, share=1.5, most=2, carry=COLUMNS[1:])
    times = F.when(F.col("size") > 0, F.col("taken") / F.col("size")).otherwise(0).cast("int")
    return _documents(mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(0), times))))


def deal_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document its shard and its slot there."""
    return shard_by_size(docs, SHARDS, carry=COLUMNS[1:])


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_leaked_documents),
    ("mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs, work = read(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for i, (name, stage) in enumerate(STAGES):
        path = os.path.join(work, f"{i}-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
