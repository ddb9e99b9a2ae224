"""Mixing sources to target weights by fitting word budgets exactly.

Every source gets a share of a total budget by weight. A share above the source's size repeats the
whole source; what remains is a subset-sum problem over its documents. They are counted by exact length,
an even part of every length is taken, and bounded-knapsack dynamic programming over the lengths fits
the last few thousand words. Which documents of a length are taken is decided by seeded hashes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventscope.llm.tables import keep

BUCKETS = 256
FIT_WORDS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: dict[str | None, int], weight_of: Callable[[int], float], share: float, most: float) -> dict[str | None, float]:
    """Split ``share`` of all words over the sources by weight.

    Sources are taken by code point, null last; ``weight_of`` gives the weight of the i-th. No target
    exceeds ``most`` times its source's size: what is over goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weight_of(i) for i, s in enumerate(order)}
    targets, open_, budget = {}, set(order), share * sum(sizes.values())
    while open_:
        per_weight = budget / sum(weight[s] for s in open_)
        full = {s for s in open_ if per_weight * weight[s] >= most * sizes[s]}
        if not full:
            return targets | {s: per_weight * weight[s] for s in open_}
        targets |= {s: float(most * sizes[s]) for s in full}
        budget, open_ = max(0.0, budget - sum(targets[s] for s in full)), open_ - full
    return targets


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come as near ``budget`` as can be
    from below. Lengths are distinct and positive."""
    total = int((lengths * counts).sum())
    taken = np.minimum(counts, (counts * (budget / total if total else 0)).astype(np.int64))
    left = int(budget - (lengths * taken).sum())
    order = np.argsort(-lengths)
    for i in order:
        more = min(int(counts[i] - taken[i]), max(0, left - FIT_WORDS) // int(lengths[i]))
        taken[i] += more
        left -= more * int(lengths[i])
    # Bounded knapsack: counts are cut into powers of two, and each sum keeps the item that reached it first.
    reached, by, items = np.zeros(left + 1, bool), np.full(left + 1, -1), []
    reached[0] = True
    for i in order:
        free, piece = min(int(counts[i] - taken[i]), left // int(lengths[i])), 1
        while free > 0:
            piece = min(piece, free)
            step = piece * int(lengths[i])
            new = np.flatnonzero(reached[:-step] & ~reached[step:]) + step
            reached[new], by[new] = True, len(items)
            items.append((i, piece, step))
            free, piece = free - piece, 2 * piece
        if reached[left]:
            break
    at = int(np.flatnonzero(reached)[-1])
    while at:
        i, piece, step = items[by[at]]
        taken[i] += piece
        at -= step
    return taken


def _fit_source(rows: pd.DataFrame) -> pd.DataFrame:
    lengths, counts = rows["size"].to_numpy(), rows["n"].to_numpy()
    rows["picked"] = fit_lengths(lengths, counts, int(rows["budget"].iloc[0]))
    return rows[["source_key", "size", "picked"]]


def mix_sources(
    docs: DataFrame, weight_of: Callable[[int], float], share: float = 1.0, most: float = 2, seed: int = 7,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Decide how often each document enters the mix: 0 to ``most`` times, rounded up.

    The i-th source by code point (null last) weighs ``weight_of(i)``, and all targets together make
    ``share`` of the words there are. Sizes count words; null texts have none and are never repeated.
    Repeated rows are documents of their own. An empty table gives an empty result. The same rows and
    seed give the same mix, in any partitioning.

    Returns doc_id, size, source_size, target, taken (words: a multiple of size) and ``carry``.
    """
    key = F.when(F.col("source").isNull(), F.lit("-")).otherwise(F.concat(F.lit("+"), "source"))
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    rows = docs.select(
        F.struct("doc_id", *carry).alias("row"), key.alias("source_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), order.alias("order"),
        F.pmod(order, F.lit(BUCKETS)).cast("int").alias("bucket"),
    )
    if not carry:
        rows = keep(rows)
    counted = keep(rows.groupBy("source_key", "size", "bucket").agg(F.count(F.lit(1)).alias("n")))
    # One row for each source comes to the driver.
    sums = {r.source_key: r.words for r in counted.groupBy("source_key").agg(F.sum(F.col("size") * F.col("n")).alias("words")).collect()}
    names = {k: None if k == "-" else k[1:] for k in sums}
    targets = source_targets({names[k]: n for k, n in sums.items()}, weight_of, share, most)
    plan = [(k, n, float(targets[names[k]]), int(targets[names[k]] // n) if n else 0) for k, n in sums.items()]
    plan = docs.sparkSession.createDataFrame(plan, "source_key string, source_size long, target double, whole long").withColumn(
        "budget", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long")
    )
    lengths = counted.where("size > 0").groupBy("source_key", "size").agg(F.sum("n").alias("n"))
    picked = lengths.join(plan, "source_key").groupBy("source_key").applyInPandas(
        _fit_source, "source_key string, size long, picked long"
    )
    # Documents of one length are ranked within buckets, so that no task sorts a whole length.
    earlier = Window.partitionBy("source_key", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    quotas = counted.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(
        picked, ["source_key", "size"], "left"
    ).select("source_key", "size", "bucket", (F.coalesce("picked", F.lit(0)) - F.col("before")).alias("quota"))
    rank = F.row_number().over(Window.partitionBy("source_key", "size", "bucket").orderBy("order"))
    return (
        rows.join(quotas, ["source_key", "size", "bucket"])
        .withColumn("extra", (rank <= F.col("quota")).cast("long"))
        .join(plan, "source_key")
        .select("row.*", "size", "source_size", "target", (F.col("size") * (F.col("whole") + F.col("extra"))).alias("taken"))
    )
