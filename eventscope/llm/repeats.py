"""Removing passages that an earlier document already holds, found by difference-cover anchors.

Passages are windows of 13 words. Hashing every position would be wasteful: of the positions modulo 7
only 0, 1 and 3 are anchors. Any two residues differ by some pair of these, so wherever a passage starts
in two documents, one offset below 7 makes both positions anchors, and the 7 words from there lie inside
the passage. Passages are therefore only looked for around anchors that two documents share.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventscope.llm.membership import make_filter, may_hold
from eventscope.llm.wordarrays import Texts, blocks, read_words, windows

PASSAGE = 13
PERIOD = 7
COVER = (0, 1, 3)
ANCHOR = PASSAGE - PERIOD + 1


def _anchors(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position, text and hash of the anchors of all texts that are long enough for a passage."""
    text = texts.text_of_word()
    place = np.arange(len(text)) - texts.first[text]
    fits = place + ANCHOR <= np.diff(texts.first)[text]
    at = np.flatnonzero(np.isin(place % PERIOD, COVER) & fits)
    return at, text[at], windows(texts.code, ANCHOR)[at]


def _ids(part: pa.RecordBatch) -> np.ndarray:
    return part["doc_id"].to_numpy()


def _rows(code: np.ndarray, doc: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(doc)], ["code", "doc"])


def _ends(code: np.ndarray, doc: np.ndarray) -> pa.RecordBatch:
    """For each hash the smallest and the largest document that has it."""
    order = np.lexsort((doc, code))
    code, doc = code[order], doc[order]
    first = np.concatenate([[True], code[1:] != code[:-1]])[: len(code)]
    last = np.concatenate([first[1:], [True]])[: len(code)]
    last[last] = doc[last] != doc[first]
    return _rows(code[first | last], doc[first | last])


def _emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in blocks(batch):
            _, text, code = _anchors(read_words(part["text"]))
            yield _ends(code, _ids(part)[text])


def _covered(starts: np.ndarray, size: int, count: int) -> np.ndarray:
    """Which of ``count`` places lie in a stretch of ``size`` from one of ``starts``; ends are cut off."""
    steps = np.zeros(count + 1, np.int64)
    np.add.at(steps, np.clip(starts, 0, count), 1)
    np.add.at(steps, np.clip(starts + size, 0, count), -1)
    return np.cumsum(steps[:-1]) > 0


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut from each document the words of every 13-word passage that also starts in a document with a
    smaller doc_id. Passages are judged on the texts as they came, not on what is left of them.

    Words are kept as written, joined by single spaces. Null texts have no words. Rows without a doc_id
    have no order: they neither lose words nor cost others any. Rows with one doc_id count as one
    document. An empty table gives no rows. Returns doc_id, n_words, n_removed and text.
    """
    known = docs.select("doc_id", "text").where("doc_id is not null")
    ends = known.mapInArrow(_emit_anchors, "code long, doc long").repartition("code").groupBy("code").agg(
        F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high")
    shared = make_filter(ends, F.col("code"))

    def emit_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                texts = read_words(part["text"])
                at, _, code = _anchors(texts)
                near = _covered(at[may_hold(shared.value, code)] - (PERIOD - 1), PERIOD, len(texts.code))
                text = texts.text_of_word()
                starts = np.flatnonzero(near & (np.arange(len(text)) + PASSAGE <= texts.first[text + 1] if len(text) else near))
                code, doc = windows(texts.code, PASSAGE)[starts], _ids(part)[text[starts]]
                order = np.lexsort((doc, code))
                code, doc = code[order], doc[order]
                new = np.concatenate([[True], (code[1:] != code[:-1]) | (doc[1:] != doc[:-1])])[: len(code)]
                yield _rows(code[new], doc[new])

    passages = known.mapInArrow(emit_passages, "code long, doc long")
    low = F.min("doc").over(Window.partitionBy("code"))
    cuts = passages.withColumn("low", low).where("doc > low").groupBy(F.col("doc").alias("doc_id")).agg(
        F.collect_set("code").alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                texts, out = read_words(part["text"]), []
                for i, cuts_ in enumerate(part["cuts"]):
                    words = texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes().split()
                    stays = np.ones(len(words), bool)
                    if cuts_.is_valid:
                        found = windows(texts.code[texts.first[i] : texts.first[i + 1]], PASSAGE).view(np.int64)
                        stays = ~_covered(np.flatnonzero(np.isin(found, cuts_.values.to_numpy())), PASSAGE, len(words))
                    out.append((len(words), len(words) - int(stays.sum()), b" ".join(compress(words, stays)).decode("utf-8", "replace")))
                n, removed, text = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(text, pa.string())],
                    ["doc_id", "n_words", "n_removed", "text"])

    return docs.select("doc_id", "text").join(cuts, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, text string")
