"""Language-model scores by deleted interpolation of n-gram estimates.

All pairs of neighbouring words of the training texts are counted and kept as a table. The chance of a
word is its share among what followed the word before it, mixed with its share of all words, which in
turn is mixed with a uniform one. The weight of the first depends on how often the word before was seen;
weights are learnt by expectation-maximisation on counts held out from the estimates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventscope.llm.tables import keep
from eventscope.llm.wordarrays import Texts, blocks, read_words

KNOWN = 1_000_000
BUCKETS = 64
END = np.int64(1)


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of all words with an end token after each text, that of the token before each (a text begins
    after an end), and where each text begins."""
    size = len(texts.code) + len(texts)
    ends = texts.first[1:] + np.arange(len(texts))
    is_word = np.ones(size, bool)
    is_word[ends] = False
    code = np.full(size, END)
    code[is_word] = texts.code.view(np.int64)
    first = np.concatenate([[0], ends + 1])
    before = np.concatenate([[END], code[:-1]])
    return code, before, first


def _pairs(before: np.ndarray, code: np.ndarray) -> np.ndarray:
    """One hash for two words in order; ``_pair`` is the same for columns."""
    turned = before.view(np.uint64)
    return (turned << np.uint64(1) | turned >> np.uint64(63)).view(np.int64) ^ code


def _pair(before: str, code: str) -> Column:
    return F.shiftleft(before, 1).bitwiseOR(F.shiftrightunsigned(before, 63)).bitwiseXOR(F.col(code))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in blocks(batch):
            code, _, first = _tokens(read_words(part["text"], lower=True))
            held = np.repeat(part["held"].to_numpy(zero_copy_only=False), np.diff(first))
            codes, at, n = np.unique(code, return_inverse=True, return_counts=True)
            apart = np.bincount(at[held], minlength=len(codes))
            yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(n), pa.array(apart)], ["code", "n", "held"])


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in blocks(batch):
            code, before, first = _tokens(read_words(part["text"], lower=True))
            held = np.repeat(part["held"].to_numpy(zero_copy_only=False), np.diff(first))
            pairs, one, at, n = np.unique(_pairs(before, code), return_index=True, return_inverse=True, return_counts=True)
            apart = np.bincount(at[held], minlength=len(pairs))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (before[one], code[one], n, apart)], ["before", "code", "n", "held"])


def interpolation_weights(bucket: np.ndarray, odds: np.ndarray, n: np.ndarray, rounds: int = 25) -> np.ndarray:
    """For each bucket the weight of the finer of two estimates that makes held-out counts ``n`` most
    likely, where ``odds`` is the finer estimate divided by the coarser one."""
    weights = np.full(BUCKETS, 0.5)
    for _ in range(rounds):
        fine = weights[bucket] * odds
        share = n * fine / (fine + 1 - weights[bucket])
        weights = (np.bincount(bucket, share, BUCKETS) + 1e-3) / (np.bincount(bucket, n, BUCKETS) + 2e-3)
    return weights


def _learn_weights(held: DataFrame) -> np.ndarray:
    """Weights from rows of bucket, odds and n. Odds in steps of an eighth of a doubling bound what is
    collected."""
    step = F.when(F.col("odds") > 0, F.round(F.log2("odds") * 8))
    rows = held.where("n > 0").groupBy("bucket", step.alias("step")).agg(F.sum("n").alias("n")).collect()
    odds = [0.0 if r.step is None else 2.0 ** (r.step / 8) for r in rows]
    return interpolation_weights(np.array([r.bucket for r in rows], int), np.array(odds), np.array([r.n for r in rows], float))


def _bucket(n: Column) -> Column:
    """Contexts by the logarithm of their frequency."""
    return F.floor(F.log2(n + 1)).cast("int")


def score_texts(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Score every whole text under a model learnt from the rows where ``learn_from`` holds.

    A text is its words, A-Z as a-z, and one end. base_score sums log10((c + 0.5) / (N + 0.5 (V + 1)))
    with the training count c of each token, N of all and V distinct ones; score is the model's log10
    probability. Null and empty texts are an end alone. Repeated rows are learnt and scored each; with
    nothing to learn from, every word is unknown. An empty table gives no rows.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens, base_score and score.
    """
    held = F.pmod(F.xxhash64("doc_id", "text"), F.lit(8)) == 0
    training = docs.select("doc_id", "text", F.coalesce(learn_from, F.lit(False)).alias("learns")).where("learns").select("text", held.alias("held"))
    counts = keep(training.mapInArrow(_count, "code long, n long, held long").groupBy("code").agg(F.sum("n").alias("n"), F.sum("held").alias("held")))
    total, apart, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("held"), F.lit(0)), F.count(F.lit(1))).first()
    uniform, main = 1 / (distinct + 1), max(1, total - apart)
    left = F.col("n") - F.col("held")
    share = float(_learn_weights(counts.select(F.lit(0).alias("bucket"), (left / (main * uniform)).alias("odds"), F.col("held").alias("n")))[0]) if total else 0.0
    single = lambda n, of: share * n / max(1, of) + (1 - share) * uniform

    # Every pair of words with what its two words count; c is the first word, w the second.
    words = lambda name: counts.select(F.col("code").alias(f"{name}_code"), F.col("n").alias(f"{name}_n"), F.col("held").alias(f"{name}_held"))
    pairs = keep(
        training.mapInArrow(_count_pairs, "before long, code long, n long, held long").groupBy("before", "code").agg(
            F.sum("n").alias("n"), F.sum("held").alias("held"))
        .join(words("c"), F.col("before") == F.col("c_code")).join(words("w"), F.col("code") == F.col("w_code"))
        .select(_pair("before", "code").alias("pair"), "n", "held", "c_n", "c_held", "w_n", "w_held"))
    seen = F.col("c_n") - F.col("c_held")
    weights = _learn_weights(pairs.select(
        _bucket(seen).alias("bucket"), (left / F.greatest(seen, F.lit(1)) / single(F.col("w_n") - F.col("w_held"), main)).alias("odds"), F.col("held").alias("n")))
    weight = lambda n: F.element_at(F.array(*(F.lit(float(w)) for w in weights)), _bucket(n) + 1)

    # The chance of a word is (1 - weight) * single + weight * n / c_n. The first part is a factor of each
    # word for itself; pairs seen in training add the logarithm of what the second part multiplies it by.
    more = F.log10(1 + weight(F.col("c_n")) / (1 - weight(F.col("c_n"))) * F.col("n") / F.col("c_n") / single(F.col("w_n"), total))
    gains = pairs.select("pair", "n", more.alias("gain"))
    alone = F.log10(single(F.col("n"), total)) + F.log10(1 - weight(F.col("n")))
    # No more than KNOWN words can make up one part in KNOWN each; so with pairs.
    often = F.col("n") * KNOWN >= total
    known = counts.where(often).select("code", "n", alone.alias("alone")).toArrow().sort_by("code")
    common = gains.where(often).select("pair", "gain").toArrow().sort_by("pair")
    codes, ns, alones = (known[c].to_numpy() for c in ("code", "n", "alone"))
    model = docs.sparkSession.sparkContext.broadcast((codes, np.log10(ns + 0.5), alones, *(common[c].to_numpy() for c in ("pair", "gain"))))
    unseen, unknown = float(np.log10(0.5)), float(np.log10((1 - share) * uniform))

    def find(sorted_: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(sorted_, wanted), max(0, len(sorted_) - 1))
        return at, sorted_[at] == wanted if len(sorted_) else np.zeros(len(wanted), bool)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, logs, alones, common, gains = model.value
        for batch in batches:
            for part in blocks(batch):
                code, before, first = _tokens(read_words(part["text"], lower=True))
                at, found = find(codes, code)
                log, model_log = np.full(len(code), unseen), np.full(len(code), unknown)
                log[found], model_log[found] = logs[at[found]], alones[at[found]]
                at, paired = find(common, _pairs(before, code))
                model_log[paired] += gains[at[paired]]
                sums = [np.add.reduceat(x, first[:-1]) for x in (found.astype(np.int64), log, model_log)]
                rest = np.concatenate([[0], np.cumsum(~found)])[first]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_code"], pa.array(np.diff(first)), *map(pa.array, sums), pa.ListArray.from_arrays(rest.astype(np.int32), code[~found])],
                    ["doc_id", "text_code", "n_tokens", "n_known", "log", "model", "rest"])

    def rare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = model.value[3]
        for batch in batches:
            for part in blocks(batch):
                code, before, first = _tokens(read_words(part["text"], lower=True))
                pair, text = _pairs(before, code), np.repeat(np.arange(len(part)), np.diff(first))
                rare = ~find(common, pair)[1]
                pair, text = pair[rare], text[rare]
                order = np.lexsort((pair, text))
                pair, text = pair[order], text[order]
                begin = np.flatnonzero(np.concatenate([[True], (pair[1:] != pair[:-1]) | (text[1:] != text[:-1])])[: len(pair)])
                yield pa.RecordBatch.from_arrays(
                    [part["text_code"].take(pa.array(text[begin])), pa.array(pair[begin]), pa.array(np.diff(np.append(begin, len(pair))))],
                    ["text_code", "pair", "times"])

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_code"), "text")
    scored = keep(texts.mapInArrow(
        score, "doc_id long, text_code long, n_tokens long, n_known long, log double, model double, rest array<long>"
    ).withColumn("row", F.monotonically_increasing_id()))
    # Rarer words and pairs are looked up by joins, and only those that training has.
    more = scored.select("row", F.explode("rest").alias("code")).join(
        counts.select("code", (F.log10(F.col("n") + 0.5) - unseen).alias("gain"), (alone - unknown).alias("alone")), "code").groupBy("row").agg(
        F.count(F.lit(1)).alias("more"), F.sum("gain").alias("gain"), F.sum("alone").alias("alone"))
    # Equal texts share a code, so their sum is that of all copies.
    copies = scored.groupBy("text_code").agg(F.count(F.lit(1)).alias("copies"))
    paired = texts.mapInArrow(rare_pairs, "text_code long, pair long, times long").join(gains.where(~often).select("pair", "gain"), "pair").groupBy(
        "text_code").agg(F.sum(F.col("times") * F.col("gain")).alias("paired")).join(copies, "text_code").select(
        "text_code", (F.col("paired") / F.col("copies")).alias("paired"))
    or_none = lambda column: F.coalesce(column, F.lit(0.0))
    return scored.drop("rest").join(more, "row", "left").join(paired, "text_code", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("log") + or_none("gain") - F.col("n_tokens") * float(np.log10(total + 0.5 * (distinct + 1)))).alias("base_score"),
        (F.col("model") + or_none("alone") + or_none("paired")).alias("score"))
