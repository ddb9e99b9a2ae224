"""Finding benchmark passages in documents, paraphrases included, by latent semantic retrieval.

A randomised singular value decomposition of the TF-IDF matrix of the benchmark's passages gives each
word a short vector. Stretches of every document whose summed vectors point the way of a piece of a
passage are candidates, and the longest common subsequence with the words of the whole passage decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventscope.llm.wordarrays import blocks, read_words

DIMENSIONS = 256
PASSAGES_PER_BLOCK = 5_000
HALF = 16
NEAR = 0.4
WEIGHT = 0.25
RARE = 0.05
COPIED = 0.75
ANSWERED = 0.5
MOST_PRODUCTS = 8_000_000


@dataclass
class Passages:
    """A bounded block of passages and the vectors of their words. Passages are searched for in pieces
    about as long as a stretch of text; each has its passage, its latent vector and the weight of its
    telling words, those that few passages have."""

    ids: np.ndarray
    words: list[np.ndarray]
    answers: list[np.ndarray]
    terms: np.ndarray
    telling: np.ndarray
    vectors: np.ndarray
    passage: np.ndarray
    latent: np.ndarray
    weight: np.ndarray


def _find(terms: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(terms, codes), len(terms) - 1)
    return at, terms[at] == codes


def _project(passages: DataFrame, terms: np.ndarray, weights: np.ndarray, base: np.ndarray) -> np.ndarray:
    """A' A ``base`` for the weighted passage-by-term matrix A: each partition adds up its own passages
    and sends the rows of the terms it met."""
    shared = passages.sparkSession.sparkContext.broadcast((terms, weights, base.astype(np.float32)))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weights, base = shared.value
        total, met = np.zeros_like(base), np.zeros(len(terms), bool)
        for batch in batches:
            texts = read_words(batch["text"], lower=True)
            for i in range(len(texts)):
                at, count = np.unique(_find(terms, texts.code[texts.first[i] : texts.first[i + 1]])[0], return_counts=True)
                row = count * weights[at]
                total[at] += np.outer(row, row @ base[at])
                met[at] = True
        at = np.flatnonzero(met)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array([r.tobytes() for r in total[at]], pa.binary())], ["term", "row"])

    out = np.zeros(base.shape)
    for r in passages.select("text").mapInArrow(add_up, "term long, row binary").collect():
        out[r.term] += np.frombuffer(r.row, np.float32)
    return out


def latent_passages(passages: DataFrame, seed: int = 3) -> Passages:
    """Fit the latent space of a block of passages (item_id, text and perhaps answer)."""
    rows = passages.collect()
    texts = read_words(pa.array([r.text for r in rows], pa.string()), lower=True)
    answers = read_words(pa.array([r.answer for r in rows], pa.string()), lower=True)
    terms, of_word = np.unique(texts.code, return_inverse=True)
    once = np.unique(np.stack([texts.text_of_word(), of_word]), axis=1)
    passages_with = np.bincount(once[1], minlength=len(terms))
    weights = np.log(1 + len(rows) / passages_with)
    telling = np.where(passages_with <= max(1, RARE * len(rows)), weights**2, 0)
    base = np.random.default_rng(seed).normal(size=(len(terms), min(DIMENSIONS + 8, len(terms))))
    for _ in range(2):
        base = np.linalg.qr(_project(passages, terms, weights, np.linalg.qr(base)[0]))[0]
    _, turn = np.linalg.eigh(base.T @ _project(passages, terms, weights, base))
    vectors = (weights[:, None] * (base @ turn[:, ::-1][:, :DIMENSIONS])).astype(np.float32)
    cut = lambda t: [t.code[a:b] for a, b in zip(t.first[:-1], t.first[1:])]
    pieces = [(i, of_word[piece]) for i, (a, b) in enumerate(zip(texts.first[:-1], texts.first[1:]))
              for piece in np.array_split(np.arange(a, b), max(1, round((b - a) / (2 * HALF))))]
    return Passages(
        np.array([r.item_id for r in rows]), cut(texts), cut(answers), terms, telling, vectors, np.array([i for i, _ in pieces]),
        np.stack([vectors[w].sum(axis=0) for _, w in pieces]), np.array([telling[w].sum() for _, w in pieces]))


def common_subsequence(passage: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit for each word of the passage."""
    places: dict[int, int] = {}
    for i, code in enumerate(passage.tolist()):
        places[code] = places.get(code, 0) | 1 << i
    full = open_ = (1 << len(passage)) - 1
    for code in text.tolist():
        if code in places:
            hit = open_ & places[code]
            open_ = ((open_ + hit) | (open_ - hit)) & full
    return len(passage) - open_.bit_count()


def _candidates(code: np.ndarray, p: Passages, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of a run of words, each of two halves, and the passages with a piece whose direction
    they share.

    A stretch must also hold telling words worth a quarter of the piece's, so common words alone never
    make a candidate, and vectors are only added up where the weight suffices for some piece.
    """
    at, known = _find(p.terms, code)
    place = np.flatnonzero(known)
    half, at = place // HALF, at[place]
    weighs = np.bincount(half, p.telling[at], len(code) // HALF + 2)
    weighs = weighs[:-1] + weighs[1:]
    heavy = weighs >= WEIGHT * p.weight.min()
    needed = np.concatenate([heavy, [False]]) | np.concatenate([[False], heavy])
    half, at = half[needed[half]], at[needed[half]]
    if not len(half):
        return half, half
    halves = np.zeros((len(needed), p.vectors.shape[1]), np.float32)
    rank = np.arange(len(half)) - np.searchsorted(half, half)
    for r in range(HALF):
        halves[half[rank == r]] += p.vectors[at[rank == r]]
    full = np.flatnonzero(heavy)
    step, found = max(1, MOST_PRODUCTS // len(unit)), []
    for some in (full[i : i + step] for i in range(0, len(full), step)):
        both = halves[some] + halves[some + 1]
        near = both @ unit.T > NEAR * np.linalg.norm(both, axis=1)[:, None]
        stretch, piece = np.nonzero(near & (weighs[some, None] >= WEIGHT * p.weight))
        found.append(np.unique(np.stack([some[stretch], p.passage[piece]]), axis=1))
    return tuple(np.concatenate(found, axis=1))


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which documents hold which passages of ``benchmark`` (item_id, text and, if it has it, answer).

    A passage is found where three quarters of its words follow in order; if the benchmark has answers,
    half of them are enough where all words of the answer stand nearby. A-Z count as a-z. The benchmark
    is taken in blocks of ``PASSAGES_PER_BLOCK``, each held against all documents. Null and empty texts
    hold nothing and null or empty passages are in nothing. Repeated rows are found each.

    Returns doc_id, text_code (a hash of the text, for rows whose ids repeat), item_id and shared, the
    part of the passage's words that was found.
    """
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    usable = benchmark.select("item_id", "text", answer.alias("answer")).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    block_count = -(-usable.count() // PASSAGES_PER_BLOCK)
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_code"), "text")
    schema = "doc_id long, text_code long, item_id long, shared double"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(block_count):
        part = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(block_count)) == block)
        if part.isEmpty():
            continue
        shared = docs.sparkSession.sparkContext.broadcast(latent_passages(part).__dict__)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            p = Passages(**shared.value)
            unit = p.latent / np.maximum(np.linalg.norm(p.latent, axis=1), 1e-9)[:, None]
            for batch in batches:
                for rows_ in blocks(batch):
                    texts = read_words(rows_["text"], lower=True)
                    text = texts.text_of_word()
                    best: dict[tuple[int, int], float] = {}
                    for half, k in zip(*_candidates(texts.code, p, unit)):
                        reach = len(p.words[k])
                        begin, end = half * HALF - reach, (half + 2) * HALF + reach
                        for i in np.unique(text[max(0, half * HALF) : (half + 2) * HALF]):
                            if best.get((i, k), 0) < 1:
                                words = texts.code[max(begin, texts.first[i]) : min(end, texts.first[i + 1])]
                                share = common_subsequence(p.words[k], words) / reach
                                answered = len(p.answers[k]) and np.isin(p.answers[k], words).all()
                                if share >= (ANSWERED if answered else COPIED):
                                    best[i, k] = max(share, best.get((i, k), 0))
                    at = pa.array([i for i, _ in best], pa.int64())
                    yield pa.RecordBatch.from_arrays([
                        rows_["doc_id"].take(at), rows_["text_code"].take(at), pa.array([int(p.ids[k]) for _, k in best], pa.int64()),
                        pa.array(list(best.values()), pa.float64())], ["doc_id", "text_code", "item_id", "shared"])

        found = found.unionByName(rows.mapInArrow(search, schema))
    return found
