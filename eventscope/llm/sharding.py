"""Sharding a corpus so that the largest shard is as small as it can be.

Equal texts stay together. Texts are put in the order of their hashes, whose first bits cut that order
into a fixed number of cells; the cells, in order, are the atomic groups. The smallest capacity with
which one greedy sweep fits them into the shards is found by binary search, and the cuts are made at
that capacity. The driver only sees one size per cell, whatever the number of rows.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventscope.llm.tables import keep

CELL_BITS = 16
CHUNKS = 512


def _sweep(ends: list[int], begin: int, capacity: int, shards: int) -> bool:
    """Whether the groups from ``begin`` on fit into ``shards`` shards of ``capacity``, filled greedily.
    ``ends[i]`` is the size of the first i groups."""
    for _ in range(shards):
        if begin == len(ends) - 1:
            return True
        begin = bisect_right(ends, ends[begin] + capacity) - 1
    return begin == len(ends) - 1


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Where to cut ordered groups into at most ``shards`` contiguous parts whose largest is smallest.

    Returns the index of the first group of every part. Among the cuts that the smallest capacity
    allows, each part ends as near as it can to an even share of what is left.
    """
    ends = [0, *accumulate(sizes)]
    low, high = max([0, -(-ends[-1] // shards), *sizes]), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if _sweep(ends, 0, middle, shards) else (middle + 1, high)
    starts, begin = [], 0
    for left in range(shards, 0, -1):
        if begin == len(sizes):
            break
        starts.append(begin)
        full = bisect_right(ends, ends[begin] + low) - 1
        even = bisect_right(ends, ends[begin] + (ends[-1] - ends[begin]) // left) - 1
        if left == 1:
            begin = full
            continue
        near = sorted((even, even + 1), key=lambda e: abs(ends[min(e, full)] - ends[begin] - (ends[-1] - ends[begin]) / left))
        begin = next((e for e in near if begin < e <= full and _sweep(ends, e, low, left - 1)), full)
    return starts


def _choose(cells: dict[int, int], shards: int) -> tuple[list[int], list[int]]:
    """Cells that get a shard of their own, as they exceed an even share, and the first cell of each
    other shard."""
    alone, rest, left = [], sum(cells.values()), shards
    for cell in sorted(cells, key=lambda c: (-cells[c], c)):
        if left < 2 or cells[cell] * left <= rest:
            break
        alone.append(cell)
        rest, left = rest - cells[cell], left - 1
    order = sorted(cells.keys() - set(alone))
    return alone, [order[i] for i in minimax_cuts([cells[c] for c in order], left)]


def _size(text: Column, overhead: int) -> Column:
    return F.octet_length(text).cast("long") + F.lit(overhead)


def shard_by_size(docs: DataFrame, shards: int, overhead: int = 16, carry: tuple[str, ...] = ()) -> DataFrame:
    """Deal all rows into shards 0 to ``shards - 1`` of near equal size, equal texts together.

    A row's size is the UTF-8 length of its text plus ``overhead``; a null text counts as empty. A text
    whose copies exceed an even share fills a shard of its own. Slots number the rows of a shard from 0
    without gaps. An empty table gives an empty result; repeated rows each get a slot.

    Returns doc_id, size, text_crc32, shard, slot and the columns of ``docs`` named in ``carry``.
    """
    text = F.coalesce("text", F.lit(""))
    code = F.xxhash64(text)
    rows = docs.select(
        "doc_id", *carry, _size(text, overhead).alias("size"), F.crc32(text).alias("text_crc32"),
        F.shiftrightunsigned(code, 64 - CELL_BITS).cast("int").alias("cell"),
        F.pmod(F.xxhash64("doc_id", code), F.lit(CHUNKS)).cast("int").alias("chunk"),
    )
    slim = keep(rows.drop(*carry))
    cells = {r.cell: r.size for r in slim.groupBy("cell").agg(F.sum("size").alias("size")).collect()}
    alone, starts = _choose(cells, shards)
    if not cells:
        shard = F.lit(0)
    else:
        shard = reduce(lambda n, s: n + (F.col("cell") >= s).cast("int"), starts[1:], F.lit(len(alone)))
        for i, cell in enumerate(alone):
            shard = F.when(F.col("cell") == cell, i).otherwise(shard)
    shard = shard.alias("shard")
    # A shard's rows are numbered in chunks, so that no task sorts a whole shard.
    counts = slim.select(shard, "chunk").groupBy("shard", "chunk").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("shard", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))
    place = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("doc_id", "text_crc32", "size"))
    # At most one row for every shard and chunk is broadcast.
    return (rows if carry else slim).select("*", shard).join(F.broadcast(begins), ["shard", "chunk"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("begin") + place - 1).alias("slot"), *carry
    )
