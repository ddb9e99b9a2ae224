"""Vectors of whole numbers: exact sums and distances that do not depend on the order of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest component for which squared distances over 64 dimensions and their sums fit 64 bits.
LARGEST = 2**26


def whole_vectors(df: DataFrame, column: str, dims: int, scale: int, *carry: Column | str) -> DataFrame:
    """The rows whose vector has ``dims`` components, none null, infinite or NaN, with ``vector`` holding
    the floor of ``scale`` times each component, and the columns of ``carry``."""
    usable = (F.size(column) == dims) & F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return df.where(usable).select(
        *carry, F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    """A column of such vectors as rows of a matrix. Components too large for exact distances are an error."""
    out = column.flatten().to_numpy().reshape(-1, dims)
    if len(out) and max(int(out.max()), -int(out.min())) > LARGEST:
        raise ValueError(f"vector components beyond {LARGEST} have no exact distances in 64 bits")
    return out


def sums_over(df: DataFrame, add: Callable[[np.ndarray, pa.RecordBatch], None], shape: tuple[int, ...]) -> np.ndarray:
    """Let ``add`` add every batch of ``df`` to an array of whole numbers; return the sum of all tasks'
    arrays. Spark adds them up, so the driver gets one array whatever the number of tasks."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64)
        for batch in batches:
            if len(batch):
                add(total, batch)
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"slot": pa.array(slots), "value": pa.array(total.ravel()[slots])})

    out = np.zeros(int(np.prod(shape)), np.int64)
    for slot, value in df.mapInArrow(task, "slot long, value long").groupBy("slot").agg(F.sum("value")).collect():
        out[slot] = value
    return out.reshape(shape)
