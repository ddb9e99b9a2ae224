"""Near-duplicate documents by SuperMinHash signatures, banding, exact verification and components.

Every shingle ranks all places of the signature by a permutation of its own and adds a random fraction;
a place keeps the lowest value that any shingle gives it. Ranks within one shingle exclude each other,
which lowers the variance against independent hashes, and once every place holds a value below the next
rank, no later rank can change it and the work stops.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventscope.llm.components import connected_components
from eventscope.llm.membership import make_filter, may_hold
from eventscope.llm.tables import keep
from eventscope.llm.wordarrays import Texts, blocks, mix, read_words, windows

SHINGLE = 5
PLACES = 128
BANDS, ROWS = 32, 4
TILE = 256


def shingle_sets(texts: Texts) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle as a whole."""
    codes = windows(texts.code, SHINGLE)
    for begin, end in zip(texts.first[:-1], texts.first[1:]):
        if end - begin >= SHINGLE:
            yield np.unique(codes[begin : end - SHINGLE + 1])
        else:
            yield windows(texts.code[begin:end], end - begin) if end > begin else codes[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The SuperMinHash signature of a set. Permutations are steps of odd width around the places."""
    out = np.full(PLACES, 2**32 - 1, np.uint32)
    begin = (shingles & np.uint64(PLACES - 1)).astype(np.int64)
    step = (shingles >> np.uint64(7)).astype(np.int64) & (PLACES - 1) | 1
    low, count = 0, max(1, -(-6 * PLACES // len(shingles)))
    while low < PLACES:
        ranks = np.arange(low, min(low + count, PLACES))
        place = begin[:, None] + step[:, None] * ranks & PLACES - 1
        fraction = mix(shingles[:, None] + ranks.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03)) >> np.uint64(39)
        np.minimum.at(out, place, ranks.astype(np.uint32) << np.uint32(25) | fraction.astype(np.uint32))
        low += count
        if out.max() < low << 25:
            break
    return out


def set_code(shingles: np.ndarray) -> int:
    """One 64-bit hash of a whole set."""
    both = np.array([np.bitwise_xor.reduce(shingles), np.add.reduce(mix(shingles + np.uint64(1))), len(shingles)], np.uint64)
    return int(windows(both, 3).view(np.int64)[0])


def band_hashes(signatures: list[np.ndarray]) -> np.ndarray:
    """A hash of each band of each signature; equal bands of different positions differ."""
    places = np.array(signatures, np.uint32).reshape(-1, BANDS, ROWS).astype(np.uint64)
    bucket = np.tile(np.arange(BANDS, dtype=np.uint64), (len(places), 1))
    for row in range(ROWS):
        bucket = mix(bucket * np.uint64(0x9E3779B97F4A7C15) + places[:, :, row])
    return bucket.view(np.int64)


def _packed_bands(sets: list[np.ndarray]) -> pa.Array:
    """The band hashes of each set, half the size of its signature; null for an empty set."""
    hashes = iter(band_hashes([signature(s) for s in sets if len(s)]))
    return pa.array([next(hashes).tobytes() if len(s) else None for s in sets], pa.binary())


def _bands(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), np.int64).reshape(-1, BANDS)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in blocks(batch):
            sets = list(shingle_sets(read_words(part["text"], lower=True)))
            code = [set_code(s) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(code, pa.int64()), _packed_bands(sets)],
                ["doc_id", "n_shingles", "code", "bands"],
            )


def _band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            node = np.repeat(batch["code"].to_numpy(), BANDS)
            yield pa.RecordBatch.from_arrays([pa.array(_bands(batch["bands"]).ravel()), pa.array(node)], ["bucket", "node"])


def _sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingle sets behind the codes in ``wanted`` (code, doc_id of one document that has it)."""
    ids = make_filter(wanted, F.xxhash64("doc_id"))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch.filter(pa.array(may_hold(ids.value, batch["key"].to_numpy())))):
                sets = [s for s in shingle_sets(read_words(part["text"], lower=True)) if len(s)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([set_code(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary()),
                    _packed_bands(sets),
                ], ["code", "members", "bands"])

    found = docs.select(F.xxhash64("doc_id").alias("key"), "text").mapInArrow(collect, "code long, members binary, bands binary")
    return found.join(wanted.select("code"), "code", "left_semi").dropDuplicates(["code"])


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share ``percent`` of their union or more."""
    small, large = sorted((x, y), key=len)
    if 100 * len(small) < percent * len(large):
        return False
    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
    shared = int((large[at] == small).sum())
    return 100 * shared >= percent * (len(x) + len(y) - shared)


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose sets are similar."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch["one"], batch["other"])
            similar = [_similar(*(np.frombuffer(s.as_buffer(), np.uint64) for s in pair), percent) for pair in both]
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    one = sets.select(F.col("code").alias("a"), F.col("members").alias("one"))
    other = sets.select(F.col("code").alias("b"), F.col("members").alias("other"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other").mapInArrow(check, "a long, b long")


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The runs of rows with equal keys in a sorted partition."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        if not len(table):
            continue
        values = [table[k].to_numpy() for k in keys]
        cuts = np.flatnonzero(np.any([v[1:] != v[:-1] for v in values], axis=0)) + 1
        begins = [0, *cuts.tolist()]
        for begin, end in zip(begins, begins[1:]):
            yield table.slice(begin, end - begin)
        rest = table.slice(begins[-1])
    if rest is not None:
        yield rest


def _links_across(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between classes that share a bucket and have different roots.

    The rows of a bucket are dealt into tiles of about ``TILE``, those of its most frequent root apart from
    the others, which come first. Tiles meet in twos, each two in a task of their own, so neither a large
    bucket nor its pairs are ever gathered. Tiles of the most frequent root only meet the others, so few
    strangers in a large bucket send each of its rows few times. A pair that shares several buckets is compared
    in the first.
    """
    tiles = lambda n: F.ceil(n / TILE).cast("int")
    mixed = placed.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("n")).groupBy("bucket").agg(
        F.max_by("root", F.struct("n", "root")).alias("main"), F.max("n").alias("most"), F.sum("n").alias("n")
    ).where("most < n").select("bucket", "main", tiles(F.col("most")).alias("large"), tiles(F.col("n") - F.col("most")).alias("small"))
    among = lambda tiles: F.pmod(F.xxhash64("node"), tiles).cast("int")
    is_main = F.col("root") == F.col("main")
    rows = placed.join(mixed, "bucket").withColumn("tile", F.when(is_main, F.col("small") + among("large")).otherwise(among("small")))
    last = F.when(is_main, F.col("small") - 1).otherwise(F.col("small") + F.col("large") - 1)
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), last)).alias("meets")).select(
        "bucket", F.least("tile", "meets").alias("i"), F.greatest("tile", "meets").alias("j"), "tile", "node", "root")
    keys = ["bucket", "i", "j"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, keys):
            if len(run) < 2:
                continue
            node, root, tile = (run[c].to_numpy() for c in ("node", "root", "tile"))
            buckets = _bands(run["bands"])
            band = int(np.flatnonzero(buckets[0] == run["bucket"][0].as_py())[0])
            members = [np.frombuffer(s.as_buffer(), np.uint64) for s in run["members"]]
            across = run["i"][0].as_py() != run["j"][0].as_py()
            links = []
            for k in range(len(node) - 1):
                other = root[k + 1 :] != root[k]
                if across:
                    other &= tile[k + 1 :] != tile[k]
                other &= ~(buckets[k + 1 :, :band] == buckets[k, :band]).any(axis=1)
                links += [(node[k], node[m]) for m in np.flatnonzero(other) + k + 1 if _similar(members[k], members[m], percent)]
            if links:
                a, b = zip(*links)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    full = rows.join(sets.withColumnRenamed("code", "node"), "node")
    return full.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents whose sets of five-word shingles share ``percent`` of their union or more, directly
    or through others. A-Z count as a-z.

    Documents with equal sets are one class, and classes that share a band of their signatures are
    candidates. Each band's bucket first compares its classes with one of them, which joins most of a large
    group; then all pairs of a bucket that are still in different groups are compared, so no link between
    groups is lost. Links are confirmed on whole sets.

    Texts without words, null ones included, have no shingles and stand alone. component_id is the
    smallest doc_id of the group; null ids are passed over. Repeated rows are in one group. An empty table
    gives no rows. Returns doc_id, n_shingles, class_id (equal sets have equal ones) and component_id.
    """
    signed = keep(docs.select("doc_id", "text").mapInArrow(
        _sign, "doc_id long, n_shingles long, code long, bands binary"))
    classes = keep(signed.where("code is not null").groupBy("code").agg(
        F.min("doc_id").alias("doc_id"), F.min("bands").alias("bands")))
    bands = classes.select("code", "bands").mapInArrow(_band, "bucket long, node long")
    shared = bands.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = keep(bands.join(shared, "bucket").select("bucket", "node"))
    sets = keep(_sets(docs, classes.select("code", "doc_id").join(
        members.select(F.col("node").alias("code")).distinct(), "code", "left_semi")))
    leaders = members.groupBy("bucket").agg(F.min_by("node", F.xxhash64("node", "bucket")).alias("other"))
    led = members.join(leaders, "bucket").where("node != other")
    pairs = led.select(F.greatest("node", "other").alias("a"), F.least("node", "other").alias("b")).distinct()
    links = keep(_links(pairs, sets, percent))
    roots = connected_components(links)
    # Whatever shares a bucket with the class that it was compared with first has met that one already.
    placed = keep(led.join(roots, "node", "left").select("bucket", "node", F.coalesce("root", "node").alias("root")))
    roots = keep(connected_components(links.unionByName(_links_across(placed, sets, percent))))
    group = F.coalesce("root", "code")
    named = classes.join(roots.withColumnRenamed("node", "code"), "code", "left").select("code", "doc_id", group.alias("group"))
    names = named.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    of_class = named.join(names, "group").select("code", "component_id")
    return signed.drop("bands").join(of_class, "code", "left").select(
        "doc_id", "n_shingles", F.col("code").alias("class_id"),
        F.when(F.col("code").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )
