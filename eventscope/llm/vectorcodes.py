"""Compressing vectors to one byte for each part: the number of the nearest entry in that part's codebook.

The nearest entry is found by equal-average search. Entries are sorted by the sum of their components. A
part of w components whose sum is g away from an entry's is at least g * g / w away from it in squared
distance, so the search starts at the part's own sum, goes outwards, and ends once that bound exceeds the
best distance found.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventscope.llm.tables import keep
from eventscope.llm.wholevectors import matrix, sums_over, whole_vectors


class Codes(NamedTuple):
    """``rows``: vec_id, codes (binary, one byte a part), error and the columns carried along;
    ``codebooks``: whole numbers by part, entry and position."""

    rows: DataFrame
    codebooks: np.ndarray


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts`` the nearest entry of ``book``, the first of equally near ones, and its
    squared distance, by equal-average search."""
    n, width = parts.shape
    order = np.argsort(book.sum(1), kind="stable")
    sums, entries = book.sum(1)[order], book[order]
    own = parts.sum(1)
    best, entry = np.full(n, np.iinfo(np.int64).max), np.full(n, len(book))
    above = np.searchsorted(sums, own)
    below = above - 1
    far = np.iinfo(np.int64).max
    rows = np.arange(n)
    while len(rows):
        up, down = above[rows], below[rows]
        gap_up = np.where(up < len(book), sums[np.minimum(up, len(book) - 1)] - own[rows], far)
        gap_down = np.where(down >= 0, own[rows] - sums[np.maximum(down, 0)], far)
        gap = np.minimum(gap_up, gap_down)
        # Ends once gap * gap > width * best; at equality an earlier entry may still be as near.
        go_on = (gap < far) & (gap <= np.sqrt(width * best[rows].astype(float)) + 1)
        rows, up, down, upwards = rows[go_on], up[go_on], down[go_on], (gap_up <= gap_down)[go_on]
        at = np.where(upwards, up, down)
        away, found = ((parts[rows] - entries[at]) ** 2).sum(1), order[at]
        better = (away < best[rows]) | ((away == best[rows]) & (found < entry[rows]))
        best[rows[better]], entry[rows[better]] = away[better], found[better]
        above[rows[upwards]] += 1
        below[rows[~upwards]] -= 1
    return entry, best


def encode(vectors: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entry of every part of every vector, and each vector's squared distance from its entries."""
    width = books.shape[2]
    found = [nearest_entries(vectors[:, p * width : (p + 1) * width], book) for p, book in enumerate(books)]
    return np.stack([entry for entry, _ in found], 1), sum(away for _, away in found)


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, dims: int = 64,
                     scale: int = 256, column: str = "embedding", carry: tuple[str, ...] = ()) -> Codes:
    """Learn a codebook for each of ``parts`` equal parts of the vectors and code all vectors with them.

    Components count as the floor of ``scale`` times their value. The codebooks start as the parts of the
    ``entries`` vectors with the smallest vec_id (nulls last, ties by the vector); with fewer vectors they
    are smaller. Each of ``rounds`` rounds gives every part its nearest entry, the first of equally near
    ones, and moves each entry to the floor of its parts' mean; an entry without parts stays.

    Null vectors, those of other lengths and those with null, infinite or NaN components are left out.
    Repeated rows are coded each. An empty table gives no rows.
    """
    if dims % parts or not 0 < entries <= 256:
        raise ValueError("vectors must divide into equal parts, and codebooks hold 1 to 256 entries")
    usable = keep(whole_vectors(vectors, column, dims, scale, "vec_id", *carry))
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    width = dims // parts
    books = np.array([r.vector for r in first], np.int64).reshape(-1, parts, width).transpose(1, 0, 2)

    def add(total: np.ndarray, batch: pa.RecordBatch) -> None:
        x = matrix(batch["vector"], dims)
        codes, _ = encode(x, books)
        for p in range(parts):
            np.add.at(total[p, :, :width], codes[:, p], x[:, p * width : (p + 1) * width])
            total[p, :, width] += np.bincount(codes[:, p], minlength=total.shape[1])

    for _ in range(rounds if first else 0):
        total = sums_over(usable.select("vector"), add, (parts, len(first), width + 1))
        count = total[:, :, width:]
        books = np.where(count > 0, total[:, :, :width] // np.maximum(count, 1), books)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, error = encode(matrix(batch["vector"], dims), books)
            others = [batch[c] for c in batch.schema.names if c != "vector"]
            yield pa.RecordBatch.from_arrays(
                [*others, pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary()), pa.array(error)],
                [*(c for c in batch.schema.names if c != "vector"), "codes", "error"])

    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in usable.schema if f.name != "vector"]
    return Codes(usable.mapInArrow(code, ", ".join([*columns, "codes binary", "error long"])), books)
