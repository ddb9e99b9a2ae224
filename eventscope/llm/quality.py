"""A quality classifier for texts: ridge regression on random Fourier features, calibrated.

A text is described by statistics of its words. Random cosines of them approximate a Gaussian kernel,
so a linear fit on the cosines separates what no single statistic does. The fit needs only sums over
rows, which every partition adds up for itself; isotonic regression on rows the fit has not seen turns
its output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventscope.llm.tables import keep
from eventscope.llm.wordarrays import Texts, blocks, read_words

MOST_TRAINING_ROWS = 200_000
PARTITIONS = 32
COSINES = 256
SPAN = 16

_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_LOWER = np.zeros(256, bool)
_LOWER[97:123] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_SYMBOL = np.isin(np.arange(256), list(b"#$%&*+/<=>@[\\]^_`{|}~"))
_LOUD = np.isin(np.arange(256), list(b"!?"))


def _shares(flags: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text the share of its words that are flagged, and the largest share in any stretch of
    ``SPAN`` words, so that a bad part shows in a long text."""
    sums = np.concatenate([[0], np.cumsum(flags)])
    words = np.diff(first)
    share = (sums[first[1:]] - sums[first[:-1]]) / np.maximum(words, 1)
    stretches = -(-words // SPAN)
    text = np.repeat(np.arange(len(words)), stretches)
    begin = first[text] + SPAN * (np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches))
    end = np.minimum(begin + SPAN, first[text + 1])
    worst = np.zeros(len(words))
    np.maximum.at(worst, text, (sums[end] - sums[begin]) / SPAN)
    return share, worst


def word_statistics(texts: Texts) -> np.ndarray:
    """One row of statistics for each text; a text without words has zeros."""
    sums = {}
    for name, kind in (("upper", _UPPER), ("lower", _LOWER), ("digit", _DIGIT), ("symbol", _SYMBOL), ("loud", _LOUD)):
        running = np.concatenate([[0], np.cumsum(kind[texts.data], dtype=np.int64)])
        sums[name] = running[texts.end] - running[texts.start]
    length = (texts.end - texts.start).astype(float)
    same = np.zeros(len(length), bool)
    same[1:] = texts.code[1:] == texts.code[:-1]
    same[texts.first[:-1][texts.first[:-1] < len(same)]] = False
    text = texts.text_of_word()
    order = np.lexsort((texts.code, text))
    again = np.zeros(len(length), bool)
    again[order[1:]] = (texts.code[order[1:]] == texts.code[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    columns = [np.log1p(np.diff(texts.first))]
    for flags in (
        (sums["upper"] > 1) & (sums["lower"] == 0), sums["loud"] > 1, sums["symbol"] > 0, sums["symbol"] > 2,
        sums["digit"] > 0, same, length == 1,
    ):
        columns += _shares(flags, texts.first)
    columns.append(_shares(again, texts.first)[0])
    running = np.concatenate([[0], np.cumsum(length)])
    columns.append((running[texts.first[1:]] - running[texts.first[:-1]]) / np.maximum(np.diff(texts.first), 1))
    return np.stack(columns, axis=1).astype(np.float32)


def _floats(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in blocks(batch):
            yield pa.RecordBatch.from_arrays([part["doc_id"], _floats(word_statistics(read_words(part["text"])))], ["doc_id", "stats"])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(float)


@dataclass
class Kernel:
    """Random cosines of standardised statistics."""

    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray

    def cosines(self, stats: np.ndarray) -> np.ndarray:
        z = np.clip((stats - self.mean) / self.scale, -6, 6)
        waves = np.cos(z @ self.waves + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, z, np.ones((len(z), 1))])


def make_kernel(mean: np.ndarray, scale: np.ndarray, width: float = 4.0, seed: int = 11) -> Kernel:
    rng = np.random.default_rng(seed)
    return Kernel(mean, np.maximum(scale, 1e-3), rng.normal(0, 1 / width, (len(mean), COSINES)), rng.uniform(0, 2 * np.pi, COSINES))


def isotonic(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function nearest to ``labels``, by pooling neighbours that fall; as the points
    (mean score, value) of its steps."""
    pools: list[list[float]] = []
    for s, y, w in sorted(zip(scores, labels, weights)):
        pools.append([s * w, y * w, w])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    pooled = np.array(pools)
    return pooled[:, 0] / pooled[:, 2], pooled[:, 1] / pooled[:, 2]


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, ridge: float = 1e-3) -> DataFrame:
    """Score every document from 0 to 1: the probability that its quality label is 1.

    Labels are learnt only where ``learn_from``, a condition on doc_id, holds; at most about
    ``MOST_TRAINING_ROWS`` labelled rows are used, drawn by hash. A fifth of them calibrates the fit.
    Scores depend on the text alone. Null and empty texts get the score of a text without words. Without
    usable labels every score is 0.5. Repeated rows are scored each; an empty table gives no rows.

    Returns doc_id and score.
    """
    described = keep(docs.select("doc_id", "text").mapInArrow(_describe, "doc_id long, stats array<float>"))
    known = labels.where("quality in (0, 1) and doc_id is not null").where(learn_from).groupBy("doc_id").agg(
        F.max("quality").cast("double").alias("quality"))
    known = described.join(known, "doc_id").withColumn("draw", F.xxhash64(F.lit(5), "doc_id"))
    count = known.count()
    if not count:
        return described.select("doc_id", F.lit(0.5).alias("score"))
    part = min(1.0, MOST_TRAINING_ROWS / count)
    known = keep(known.where(F.pmod("draw", F.lit(1_000_000)) < int(part * 1_000_000)))
    width = len(known.first().stats)
    moments = known.select(*(f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(width))).first()
    kernel = make_kernel(np.array(moments[:width]), np.array(moments[width:]))
    calibrates = F.pmod(F.hash("doc_id"), F.lit(5)) == 0

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            x = kernel.cosines(_matrix(batch["stats"]))
            total = total + x.T @ np.column_stack([x, batch["quality"].to_numpy()])
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    # One matrix of fixed size from each of a fixed number of partitions.
    sums = known.where(~calibrates).select("stats", "quality").coalesce(PARTITIONS).mapInArrow(add_up, "sums binary").collect()
    size = COSINES + width + 1
    normal = sum((np.frombuffer(r.sums).reshape(size, size + 1) for r in sums), np.zeros((size, size + 1)))
    penalty = ridge * max(1.0, normal[-1, -2]) * np.eye(size)
    penalty[-1, -1] = 1e-9
    fitted = np.linalg.solve(normal[:, :-1] + penalty, normal[:, -1])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = kernel.cosines(_matrix(batch["stats"])) @ fitted if len(batch) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(raw)], ["key", "raw"])

    # Scores in steps of 0.001 bound what calibration collects.
    steps = known.where(calibrates).select("quality", "stats").mapInArrow(predict, "key double, raw double").groupBy(
        F.round("raw", 3).alias("raw")).agg(F.avg("key").alias("y"), F.count(F.lit(1)).alias("n")).orderBy("raw").collect()
    at, value = isotonic(*(np.array([r[i] for r in steps], float) for i in range(3))) if steps else (np.arange(2.0), np.arange(2.0))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in predict(batches):
            scores = np.interp(batch["raw"].to_numpy(), at, value)
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(np.clip(scores, 0, 1))], ["doc_id", "score"])

    return described.select("doc_id", "stats").mapInArrow(score, "doc_id long, score double")
