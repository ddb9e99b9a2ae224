"""The operators of this package applied to the tables of a folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os
from hashlib import sha256

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventscope.llm.clustering import cluster_vectors
from eventscope.llm.contamination import find_passages
from eventscope.llm.mixing import mix_sources
from eventscope.llm.neardup import near_duplicates
from eventscope.llm.neighbours import nearest_vectors
from eventscope.llm.personal import KINDS, personal_data
from eventscope.llm.quality import score_quality
from eventscope.llm.repeats import remove_repeated_passages
from eventscope.llm.scoring import score_texts
from eventscope.llm.sharding import shard_by_size
from eventscope.llm.tables import read
from eventscope.llm.tokens import count_tokens
from eventscope.llm.vectorcodes import compress_vectors
from eventscope.llm.warc import page_records, read_archives, write_archives
from eventscope.sources.sinks import new_run_dir

SHARDS = 40
KEEP_SCORE = 0.3
CONTEXT_TOKENS = 4096
VOCABULARY = "piece_bpe_32k.model"


def fold(doc_id: str = "doc_id") -> Column:
    """One of five folds of the documents, by checksum of the id; rows without an id are in none."""
    return F.crc32(F.col(doc_id).cast("string")) % 5


def source_weight(i: int) -> int:
    """Weights of the sources in code-point order: 3, 1, 2 and again."""
    return (3, 1, 2)[i % 3]


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes; equal texts share a shard."""
    return shard_by_size(read(spark, folder, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a mix of 1.5 times all words, sources weighing 3, 1, 2 in turn, none over twice."""
    return mix_sources(read(spark, folder, "documents"), source_weight, share=1.5, most=2)


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learnt from the labels outside fold 0."""
    scored = score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"), learn_from=fold() != 0)
    return scored.select(
        "doc_id", F.coalesce(fold() == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 4,096. The vocabulary file is looked
    up in the folder that the environment variable TOKENIZER_DIR names."""
    counted = count_tokens(read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives, equal ones as revisits, and what reading the archives gives."""
    archives = new_run_dir(spark, "web_archives")
    write_archives(page_records(read(spark, folder, "pages")), archives)
    page = lambda column: F.nullif(F.regexp_extract(column, "<urn:page:(.*)>", 1), F.lit("")).cast("long")
    return read_archives(spark, archives, payloads=False).where("record_type != 'gap'").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"),
    )


def leaked_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the passage and the part of it that was found."""
    return find_passages(read(spark, folder, "documents"), read(spark, folder, "benchmark")).drop("text_code")


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones, as a digest of its words."""
    left = remove_repeated_passages(read(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document; the one with the smallest doc_id is kept."""
    grouped = near_duplicates(read(spark, folder, "documents"))
    return grouped.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "class_id")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents, learnt from those outside fold 1."""
    scored = score_texts(read(spark, folder, "documents"), learn_from=fold() != 1)
    return scored.withColumn("held_out", F.coalesce(fold() == 1, F.lit(False)))


def nearest(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors to every fiftieth embedding."""
    return nearest_vectors(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def numbers_sha256(numbers: np.ndarray) -> str:
    """Checksum of whole numbers written in decimal and joined by commas."""
    return sha256(",".join(map(str, numbers.ravel().tolist())).encode()).hexdigest()


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, how far it lies from the centroid, and how tight the clusters are."""
    seeded = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    rows, centroids = cluster_vectors(read(spark, folder, "embeddings"), order=seeded, k=8, rounds=10)
    sums = {r.cluster: r.total for r in rows.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    clusters = spark.createDataFrame(
        [(c, sums.get(c, 0), sum(sums.values()), numbers_sha256(row)) for c, row in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row for each of the eight centroids is broadcast.
    return rows.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as 16 one-byte codes, with the error that the codes make, alone and over its label."""
    rows, books = compress_vectors(read(spark, folder, "embeddings"), parts=16, entries=64, rounds=2, carry=("label",))
    labels = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return rows.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error",
        F.lit(numbers_sha256(books)).alias("codebooks_sha256"))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data. Counts and checksum cover the well-formed spans,
    ``spans`` also those that the classifier adds."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    found = personal_data(read(spark, folder, "documents")).withColumn("sure", F.filter("spans", lambda s: s["well_formed"]))
    count = lambda kind: F.size(F.filter("sure", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(written("sure"), 256).alias("base_sha256"),
                        written("spans").alias("spans"))
