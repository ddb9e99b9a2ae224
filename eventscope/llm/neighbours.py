"""Nearest vectors by cosine, found along several shifted space-filling curves.

Vectors are projected to a few dimensions, differently for every curve, and ordered by their place on a
Hilbert curve. Each order is cut into blocks of equal size; a query is compared with the blocks around
its own on every curve, and the findings are merged. Blocks that many vectors with one key make larger,
and the queries of a block, are split by hash, so no task compares more than a fixed number. How far to look is measured: a sample of queries
is held against all vectors, and the width is the one that reaches their true neighbours.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventscope.llm.tables import keep
from eventscope.llm.wordarrays import mix

CURVES = 6
PLANES, BITS = 5, 8
BLOCK_ROWS = 2048
QUERY_ROWS = 16_384
ROWS_AT_ONCE = 512
COPIES_AT_ONCE = 16_384
SAMPLE = 200
FOUND = 0.97


def hilbert_key(cells: np.ndarray) -> np.ndarray:
    """The place of grid cells (rows of PLANES numbers below 2**BITS) on a Hilbert curve."""
    x, top = cells.astype(np.int64).T.copy(), 1 << (BITS - 1)
    q = top
    while q > 1:
        for i in range(len(x)):
            high, swap = (x[i] & q) > 0, (x[0] ^ x[i]) & (q - 1)
            x[0] ^= np.where(high, q - 1, swap)
            x[i] ^= np.where(high, 0, swap)
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip, q = np.zeros_like(x[0]), top
    while q > 1:
        flip ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(BITS - 1, -1, -1):
        for row in x:
            key = key << 1 | (row >> bit & 1)
    return key


def curve_keys(vectors: np.ndarray, seed: int = 17) -> np.ndarray:
    """One key for each vector and curve; every curve has its own projection and shift."""
    rng, size = np.random.default_rng(seed), vectors.shape[1]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    keys = []
    for _ in range(CURVES):
        planes = np.linalg.qr(rng.normal(size=(size, max(PLANES, 1))))[0] if size >= PLANES else rng.normal(size=(size, PLANES))
        place = unit @ planes * np.sqrt(size) / 8 + 0.5 + rng.uniform(-0.1, 0.1, PLANES)
        keys.append(hilbert_key(np.clip(place, 0, 1 - 1e-9) * (1 << BITS)))
    return np.stack(keys, axis=1)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.stack([np.asarray(v.values, np.float64) for v in column])


def _best(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """(query, id, cosine) of each query's ``k`` nearest; equal vectors score exactly alike."""
    norms, out = np.linalg.norm(vectors, axis=1), []
    products = (row for i in range(0, len(queries), ROWS_AT_ONCE) for row in queries[i : i + ROWS_AT_ONCE] @ vectors.T / norms)
    for i, (q, rough) in enumerate(zip(queries, products)):
        least = np.partition(rough, -k)[-k] - 1e-9 * np.linalg.norm(q) if len(rough) > k else -np.inf
        at = np.flatnonzero(rough >= least)
        score = (vectors[at] * q).sum(axis=1) / (np.sqrt((vectors[at] ** 2).sum(axis=1)) * np.sqrt((q * q).sum()))
        out += [(i, int(ids[at[j]]), float(score[j])) for j in np.lexsort((ids[at], -score))[:k]]
    return out


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _top(found: DataFrame, key: str, k: int) -> DataFrame:
    order = Window.partitionBy(key).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding) that ``is_query`` picks, the ``k`` nearest others.

    Nearness is the cosine in double precision, ties go to the smaller vec_id. Vectors that are null or
    zero, have null or non-finite parts, or another length than most take no part. Equal vectors are
    searched once and the index keeps their ``k + 1`` smallest ids, which is all a result can show, so
    any number of copies costs one. An empty table gives no rows.

    Returns query_id, rank (from 1), vec_id and score.
    """
    rows = vectors.where("vec_id is not null").where(_usable(F.col("embedding"))).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("asks"), F.size("embedding").alias("length"))
    common = rows.groupBy("length").count().orderBy(F.desc("count"), "length").first()
    rows = rows.where(F.col("length") == (common.length if common else 0)).withColumn("code", F.xxhash64("embedding"))
    copy = F.row_number().over(Window.partitionBy("code").orderBy("vec_id"))
    asking = rows.where("asks").select("vec_id", "code")

    def add_keys(batches):
        for batch in batches:
            if len(batch):
                keys = curve_keys(_matrix(batch["embedding"]))
                column = pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * CURVES, keys.ravel())
                yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "keys"])

    index = keep(
        rows.withColumn("copy", copy).where(F.col("copy") <= k + 1).select("vec_id", "code", "embedding")
        .mapInArrow(add_keys, "vec_id long, code long, embedding array<double>, keys array<long>"))
    count = index.count()
    # Cuts between blocks; rows that share a key stay together, so a block can be larger.
    blocks = max(1, -(-count // BLOCK_ROWS))
    keys = index.select(*(F.col("keys")[c].cast("double").alias(f"k{c}") for c in range(CURVES)))
    steps = [i / blocks for i in range(1, blocks)]
    cuts = [np.array(c) for c in keys.approxQuantile(keys.columns, steps, 0.1 / blocks)] if count and steps else [np.zeros(0)] * CURVES

    def blocks_of(keys_: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, keys_[:, i], "right") for i, c in enumerate(cuts)], axis=1)

    wanted = index.join(asking.select("code").distinct(), "code", "left_semi").groupBy("code").agg(
        F.first("embedding").alias("embedding"), F.first("keys").alias("keys"))
    width = _measure_width(index, wanted, blocks_of, k)

    def sizes(rows_: DataFrame) -> np.ndarray:
        """How many rows each block of each curve has."""
        def count_rows(batches):
            for batch in batches:
                if len(batch):
                    place = blocks_of(np.stack([np.asarray(v.values) for v in batch["keys"]])) + np.arange(CURVES) * blocks
                    at, n = np.unique(place, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(n)], ["place", "n"])

        out = np.zeros(CURVES * blocks, np.int64)
        for r in rows_.select("keys").mapInArrow(count_rows, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
            out[r.place] = r.n
        return out.reshape(CURVES, blocks)

    # A block's vectors are in so many parts and the queries that look there in so many tiles.
    parts = np.maximum(1, sizes(index) // BLOCK_ROWS)
    until = np.pad(np.cumsum(sizes(wanted), axis=1), ((0, 0), (1, 0)))
    here = np.arange(blocks)
    tiles = np.maximum(1, -(-(until[:, np.minimum(here + width + 1, blocks)] - until[:, np.maximum(here - width, 0)]) // QUERY_ROWS))

    def spread(reach: int, own: np.ndarray, other: np.ndarray):
        """Send each row to its piece of the blocks within reach, once for every piece of the other side."""
        step = max(1, COPIES_AT_ONCE // int(min(other.sum(), CURVES * (2 * reach + 1) * other.max())))

        def place(batches):
            for batch in (b.slice(i, step) for b in batches for i in range(0, len(b), step)):
                block = blocks_of(np.stack([np.asarray(v.values) for v in batch["keys"]]))
                near = block[:, :, None] + np.arange(-reach, reach + 1)
                row, curve, at = np.nonzero((near >= 0) & (near < blocks))
                to = near[row, curve, at]
                piece = (mix(batch[0].to_numpy())[row] % own[curve, to].astype(np.uint64)).astype(np.int64)
                copies = other[curve, to]
                against = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
                row, curve, to, piece = (np.repeat(x, copies) for x in (row, curve, to, piece))
                picked = batch.select([0, 1]).take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, (curve, to, piece, against)), *picked.columns], ["curve", "block", "own", "other", "id", "vector"])
        return place

    schema = "curve long, block long, own long, other long, id long, vector array<double>"
    placed = index.select("vec_id", "embedding", "keys").mapInArrow(spread(0, parts, tiles), schema)
    asked = wanted.select("code", "embedding", "keys").mapInArrow(spread(width, tiles, parts), schema)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = _best(_matrix(right["vector"]), _matrix(left["vector"]), left["id"].to_numpy(), k + 1) if len(left) and len(right) else []
        codes = right["id"].to_pylist()
        return pa.table({
            "code": pa.array([codes[i] for i, _, _ in found], pa.int64()), "vec_id": pa.array([v for _, v, _ in found], pa.int64()),
            "score": pa.array([s for _, _, s in found], pa.float64())})

    found = placed.groupBy("curve", "block", "own", "other").cogroup(asked.groupBy("curve", "block", "other", "own")).applyInArrow(
        search, "code long, vec_id long, score double").distinct()
    best = _top(found, "code", k + 1).drop("rank")
    pairs = asking.withColumnRenamed("vec_id", "query_id").join(best, "code").where("vec_id != query_id")
    return _top(pairs, "query_id", k).select("query_id", "rank", "vec_id", "score")


def _measure_width(index: DataFrame, wanted: DataFrame, blocks_of, k: int) -> int:
    """How many blocks to either side hold the true neighbours of at most ``SAMPLE`` queries."""
    sample = wanted.orderBy(F.xxhash64("code")).limit(SAMPLE).collect()
    if not sample:
        return 0
    queries = np.array([r.embedding for r in sample])

    def search(batches):
        for batch in batches:
            if len(batch):
                found = _best(queries, _matrix(batch["embedding"]), np.arange(len(batch)), k + 1)
                i, row, score = zip(*found)
                picked = batch.select(["vec_id", "keys"]).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(score), *picked.columns], ["query", "score", "vec_id", "keys"])

    near = index.select("vec_id", "embedding", "keys").mapInArrow(search, "query long, score double, vec_id long, keys array<long>")
    true = _top(near, "query", k + 1).select("query", "keys").collect()
    own = blocks_of(np.array([r["keys"] for r in sample]))
    away = np.abs(blocks_of(np.array([r["keys"] for r in true])) - own[[r.query for r in true]]).min(axis=1)
    return int(np.quantile(away, FOUND, method="higher"))
