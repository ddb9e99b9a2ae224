"""Top-N per group.

``row_number`` with a filter on it is planned with a ``WindowGroupLimit`` on both sides of the
shuffle: each map task keeps only its local top N per group before exchanging, so a group with
millions of keys ships at most N rows per task. Ties are broken by the given key order, which makes
the ranking deterministic (count descending, then key ascending).

Streams rank their sliding windows from spans (:mod:`eventscope.operators.windows`). A row for every window and key would
be up to twelve times the input to sort, so each task lays out some spans at a time and keeps only their best.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventscope import ship_code_by_value
from eventscope.operators.windows import PERIOD


def top_n(
    df: DataFrame,
    group_by: list[str],
    order_by: list[Column],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Keep ranks 1..n of each group under ``order_by``; adds an int ``rank`` column."""
    spec = Window.partitionBy(*group_by).orderBy(*order_by) if group_by else Window.orderBy(*order_by)
    return df.withColumn(rank, F.row_number().over(spec)).where(F.col(rank) <= n)


def top_n_by_count(df: DataFrame, group_by: list[str], key: str, count: str, n: int, rank: str = "rank") -> DataFrame:
    """Rank keys by ``count`` descending, then ``key`` ascending, within each group; keep ranks 1..n."""
    return top_n(df, group_by, [F.col(count).desc(), F.col(key).asc()], n, rank)


# Rows for windows and keys that are laid out at a time.
LAID_OUT = 1_000_000


def best_of(spans: pa.Table, groups: list[str], key: str, count: str, n: int) -> pa.Table:
    """The first ``n`` keys of each window and group among ``spans``."""
    spans = spans.take(pc.sort_indices(spans, [(count, "descending"), (key, "ascending")], null_placement="at_start"))
    first, last, slide = (spans[c].to_numpy() for c in ("first_ms", "last_ms", "slide_ms"))
    period = first // (slide * PERIOD)
    lists = pd.DataFrame({"period": period, **{g: pc.rank(spans[g], tiebreaker="min").to_numpy() for g in groups}})
    # A number for each window of each group, and below it the place of the span among all.
    window = lists.groupby(list(lists.columns), sort=False).ngroup().to_numpy() * PERIOD + first // slide - period * PERIOD
    bits = len(spans).bit_length()
    length = (last - first) // slide + 1
    nth = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    places = np.repeat((window << bits) + np.arange(len(spans)), length) + (nth << bits)
    places.sort()
    of = places >> bits
    best = np.ones(len(places), dtype=bool)
    best[n:] = of[n:] != of[:-n]
    span = places[best] & ((1 << bits) - 1)
    ends = first[span] + (of[best] - window[span]) * slide[span]
    return spans.select([*groups, key, count]).take(pa.array(span)).add_column(0, "window_end_ms", pa.array(ends))


def top_n_of_spans(spans: DataFrame, groups: list[str], key: str, count: str, n: int, rank: str = "rank") -> DataFrame:
    """Ranks 1..n of ``key`` in each window and group, from spans: ``window_end_ms, *groups, rank, key, count``."""
    ship_code_by_value()
    columns = [*groups, key, count]

    def best(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += pc.sum(pc.divide(pc.subtract(batch["last_ms"], batch["first_ms"]), batch["slide_ms"])).as_py() or 0
            size += len(batch)
            if size >= LAID_OUT:
                yield from best_of(pa.Table.from_batches(held), groups, key, count, n).to_batches()
                held, size = [], 0
        if size:
            yield from best_of(pa.Table.from_batches(held), groups, key, count, n).to_batches()

    schema = T.StructType([T.StructField("window_end_ms", T.LongType()), *(spans.schema[c] for c in columns)])
    few = spans.mapInArrow(best, schema)
    return top_n_by_count(few, ["window_end_ms", *groups], key, count, n, rank).select("window_end_ms", *groups, rank, key, count)
