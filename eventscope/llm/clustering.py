"""Grouping vectors around centroids, with a small approximation of every vector scanned in its place.

Each component is kept as the number of its cell, one byte, in a table beside the vectors. Lookup tables
made from the centroids turn a vector's cells into an interval for every centroid: how much farther than
the likeliest centroid it lies. Where no interval reaches zero, the nearest centroid is known. Full
vectors are fetched only for the others, and for those that change centroid and so move a sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventscope.llm.tables import keep
from eventscope.llm.wholevectors import matrix, sums_over, whole_vectors

CELLS = 256


class Clusters(NamedTuple):
    """``rows``: vec_id, cluster, distance (squared); ``centroids``: one row of whole numbers each."""

    rows: DataFrame
    centroids: np.ndarray


def nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and its squared distance."""
    away = np.stack([((vectors - c) ** 2).sum(1) for c in centroids], 1)
    best = away.argmin(1)
    return best, away[np.arange(len(best)), best]


def cell_edges(low: np.ndarray, high: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Where the cells of each dimension begin and end. Inner cells share four standard deviations on
    either side of the mean evenly; the outer two reach as far as the data, so that a few far vectors do
    not widen every cell."""
    inner = np.linspace(np.maximum(low, mean - 4 * spread), np.minimum(high + 1, mean + 4 * spread), CELLS + 1, axis=1)
    edges = np.clip(np.rint(inner).astype(np.int64), low[:, None], high[:, None] + 1)
    edges[:, 0], edges[:, -1] = low, high + 1
    return edges


def to_cells(vectors: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(e, v, "right") - 1 for e, v in zip(edges, vectors.T)], 1).astype(np.uint8)


class CellBounds:
    """Lookup tables by dimension and cell for one set of centroids."""

    def __init__(self, edges: np.ndarray, centroids: np.ndarray):
        begin, last = edges[:, :-1, None], edges[:, 1:, None] - 1
        c = centroids.T[:, None, :]
        self.middle = ((begin + last) // 2 - c) ** 2
        # The difference of two squared distances is linear in the component, so least at a cell's end.
        self.farther = [
            c * c - b * b + np.minimum(-2 * begin * (c - b), -2 * last * (c - b))
            for b in (row[:, None, None] for row in centroids)
        ]

    @staticmethod
    def _look_up(table: np.ndarray, cells: np.ndarray) -> np.ndarray:
        return sum(t[c] for t, c in zip(table, cells.T))

    def nearest(self, cells: np.ndarray) -> np.ndarray:
        """The nearest centroid of each vector as far as its cells decide it, else -1."""
        out = self._look_up(self.middle, cells).argmin(1)
        for b in np.unique(out):
            rows = np.flatnonzero(out == b)
            least = self._look_up(self.farther[b], cells[rows])
            least[:, b] = 1
            out[rows[(least <= 0).any(1)]] = -1
        return out


def _statistics(vectors: DataFrame, dims: int) -> tuple[np.ndarray, ...]:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = matrix(batch["vector"], dims)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v) for v in (np.arange(dims), np.full(dims, len(x)), x.min(0), x.max(0),
                                           x.sum(0).astype(float), (x.astype(float) ** 2).sum(0))],
                    ["dim", "n", "low", "high", "total", "squares"])

    parts = vectors.mapInArrow(task, "dim long, n long, low long, high long, total double, squares double")
    found = parts.groupBy("dim").agg(
        F.min("low"), F.max("high"), F.sum("total") / F.sum("n"), F.sum("squares") / F.sum("n")).orderBy("dim").collect()
    low, high, mean, squares = (np.array([r[i] for r in found]) for i in range(1, 5))
    return low, high, mean, np.sqrt(np.maximum(squares - mean**2, 0))


def _add_rows(total: np.ndarray, vectors: np.ndarray, cluster: np.ndarray, sign: int = 1) -> None:
    """Add vectors to the sums of their clusters; the last column counts them."""
    for c in np.unique(cluster):
        mine = vectors[cluster == c]
        total[c, :-1] += sign * mine.sum(0)
        total[c, -1] += sign * len(mine)


def _moved_centroids(centroids: np.ndarray, total: np.ndarray) -> np.ndarray:
    count = total[:, -1:]
    return np.where(count > 0, total[:, :-1] // np.maximum(count, 1), centroids)


def cluster_vectors(vectors: DataFrame, order: Column, k: int = 8, rounds: int = 10, dims: int = 64,
                    scale: int = 1024, column: str = "embedding") -> Clusters:
    """Group vectors around ``k`` centroids in ``rounds`` rounds of assigning and averaging.

    Components count as the floor of ``scale`` times their value, and centroids as the floor of their
    vectors' mean, so results are exact and the same in every run. The first ``k`` vectors by ``order``
    (nulls last, ties by the vector) are the first centroids; with fewer vectors there are fewer. Equally
    near centroids go to the smaller number, and a centroid without vectors stays where it is.

    Null vectors, those of other lengths and those with null, infinite or NaN components are left out. A
    null vec_id and repeated rows are kept as rows of their own. An empty table gives no rows.
    """
    usable = whole_vectors(vectors, column, dims, scale, "vec_id", order.alias("order"))
    usable = keep(usable.withColumn("row", F.monotonically_increasing_id()))
    first = usable.orderBy(F.col("order").asc_nulls_last(), "vector").select("vector").limit(k).collect()
    if not first:
        return Clusters(usable.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")),
                        np.zeros((0, dims), np.int64))
    centroids = np.array([r.vector for r in first], np.int64)
    edges = cell_edges(*_statistics(usable, dims))

    def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = to_cells(matrix(batch["vector"], dims), edges)
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array([c.tobytes() for c in cells], pa.binary())],
                                             ["row", "cells"])

    small = keep(usable.select("row", "vector").mapInArrow(approximate, "row long, cells binary"))
    full = usable.select("row", "vector")

    def add_all(total: np.ndarray, batch: pa.RecordBatch) -> None:
        x = matrix(batch["vector"], dims)
        _add_rows(total, x, nearest_centroid(x, centroids)[0])

    before, total = centroids, sums_over(full, add_all, (len(centroids), dims + 1)) if rounds else None
    for done in range(rounds):
        if done:
            total += _changes(small, full, edges, before, centroids)
        before, centroids = centroids, _moved_centroids(centroids, total)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest_centroid(matrix(batch["vector"], dims), centroids)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    kind = usable.schema["vec_id"].dataType.simpleString()
    rows = usable.select("vec_id", "vector").mapInArrow(assign, f"vec_id {kind}, cluster int, distance long")
    return Clusters(rows, centroids)


def undecided(small: DataFrame, edges: np.ndarray, before: np.ndarray, after: np.ndarray) -> DataFrame:
    """The vectors (``row``) whose cells leave open whether their nearest centroid changes between two
    sets of centroids, or show that it does."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        old, new = CellBounds(edges, before), CellBounds(edges, after)
        for batch in batches:
            if len(batch):
                cells = np.frombuffer(b"".join(batch["cells"].to_pylist()), np.uint8).reshape(len(batch), -1)
                was, now = old.nearest(cells), new.nearest(cells)
                open_ = np.flatnonzero((was < 0) | (was != now))
                yield pa.RecordBatch.from_arrays([batch["row"].take(pa.array(open_))], ["row"])

    return small.mapInArrow(task, "row long")


def _changes(small: DataFrame, full: DataFrame, edges: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """How the sums of all clusters change when vectors go from the centroids ``before`` to ``after``."""
    dims = edges.shape[0]

    def add(total: np.ndarray, batch: pa.RecordBatch) -> None:
        x = matrix(batch["vector"], dims)
        was, now = nearest_centroid(x, before)[0], nearest_centroid(x, after)[0]
        moved = was != now
        _add_rows(total, x[moved], was[moved], -1)
        _add_rows(total, x[moved], now[moved])

    fetched = full.join(undecided(small, edges, before, after), "row")
    return sums_over(fetched.select("vector"), add, (len(after), dims + 1))
