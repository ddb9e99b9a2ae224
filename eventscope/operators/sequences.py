"""Sequence matching over keyed, ordered events, without one task per key.

Two cores cover every pattern:

* :func:`match_adjacent` - the row directly before each row within its key (strict adjacency,
  "A immediately followed by B");
* :func:`attach_next_target` - the first later row of a kind within its key (relaxed adjacency,
  "A followed by B, other events skipped").

A plain ``Window.partitionBy(key)`` would put every row of a key into one task, and one account or
order may hold a large share of all rows. Both cores therefore split each key into buckets of a
non-decreasing function of the order (a time range, or a range of arrival positions) and run the
window per ``(key, bucket)``. Under a time limit, rows near a bucket's edge are copied into its
neighbour, so the data is read and shuffled once. Arrival order has no such limit, and a stream without
a key may hold very many rows in any time range: there rows first meet within small parts, and only
matches and the ends of the parts go on to a second window. No plan joins the data with itself.

Rows with a null key or a null order column must be removed by the caller.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__bucket"
_COPY = "__copy"
_PART = "__bucket_part"
_KNOWN = "__known"


def time_buckets(time: str, width: int) -> Column:
    """Bucket of an integer time column: ``floor(time / width)``."""
    return F.floor(F.col(time) / F.lit(width))


def range_buckets(df: DataFrame, col: str, rows_per_bucket: int = 1_000_000) -> Column:
    """Equal-width buckets over the value range of ``col``, about ``rows_per_bucket`` rows each.

    Runs one small aggregate (min, max, count) to size the buckets. The bucket is computed in double
    precision, which keeps it non-decreasing in ``col`` - the only property the cores rely on.
    """
    stats = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"), F.count(col).alias("n")).first()
    if stats is None or stats["n"] == 0:
        return F.lit(0).cast("bigint")
    lo, hi, n = float(stats["lo"]), float(stats["hi"]), int(stats["n"])
    buckets = max(1, math.ceil(n / rows_per_bucket))
    width = max((hi - lo) / buckets, 1.0)
    return F.floor((F.col(col).cast("double") - F.lit(lo)) / F.lit(width))


def _row_struct(carry: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in carry])


def heavy_key_ranges(df: DataFrame, key: str, col: str, rows_per_range: int = 1_000_000, most_keys: int = 1000) -> Column:
    """Ranges of ``col`` for the keys with more than ``rows_per_range`` rows; null for all other keys.

    One aggregate, combined before its shuffle, finds the heavy keys. At most ``most_keys`` of them, the
    heaviest, are split; any further one has less than one part in ``most_keys`` of all rows.
    """
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.min(col).alias("lo"), F.max(col).alias("hi"))
    heavy = sizes.where(F.col("n") > rows_per_range).orderBy(F.desc("n"), key).limit(most_keys).collect()
    if not heavy:
        return F.lit(None).cast("bigint")
    lo = F.create_map(*[F.lit(v) for r in heavy for v in (r[key], float(r.lo))])
    width = F.create_map(*[F.lit(v) for r in heavy for v in (r[key], max((r.hi - r.lo) * rows_per_range / r.n, 1.0))])
    place = F.floor((F.col(col).cast("double") - lo[F.col(key)]) / width[F.col(key)])
    return F.when(F.col(key).isin([r[key] for r in heavy]), place)


def _matches_and_ends(df: DataFrame, keys: list[str], order: list[str], carry: list[str], part: Column, hit) -> DataFrame:
    """Let rows meet the one before them within their ``part``, and keep what can still matter: rows for
    which ``hit(previous row)`` holds, and the first and last row of each part, whose neighbours are in
    other parts. A null part is a whole key, so it has no such ends.

    Adds the previous row as ``__known``. ``__bucket_part`` becomes null for the ends, so that they can
    be matched with each other, and stays for the others.
    """
    inside = Window.partitionBy(*keys, _PART).orderBy(*order)
    met = df.withColumn(_PART, part).withColumn(_KNOWN, F.lag(_row_struct(carry)).over(inside)).withColumn(
        "__more", F.lead(F.lit(True)).over(inside))
    is_end = F.col(_PART).isNotNull() & (F.col(_KNOWN).isNull() | F.col("__more").isNull())
    return met.where(is_end | hit(F.col(_KNOWN))).withColumn(_PART, F.when(~is_end, F.col(_PART))).drop("__more")


def _with_copies(df: DataFrame, bucket: Column, copied: Column, step: int) -> DataFrame:
    """Put every row in its bucket, and rows where ``copied`` holds also ``step`` buckets further."""
    places = F.when(copied, F.array(F.lit(0), F.lit(step))).otherwise(F.array(F.lit(0)))
    return df.withColumn(_COPY, F.explode(places)).withColumn(_BUCKET, bucket + F.col(_COPY))


def attach_recent(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    carry: list[str],
    time: str,
    within: int,
    width: int,
    out: str = "prev",
) -> DataFrame:
    """Add struct column ``out`` with the ``carry`` columns of the previous row of the same key, where
    one that lies ``within`` or more before its successor may be left out.

    ``order`` must start with ``time`` and be unique within a key.

    The last ``within`` of each bucket of ``width`` (at least ``within``) is copied into the next one,
    so one scan and one shuffle suffice.
    """
    late = F.pmod(F.col(time), F.lit(width)) > width - within
    placed = _with_copies(df, time_buckets(time, width), late, 1)
    before = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    return placed.withColumn(out, F.lag(_row_struct(carry)).over(before)).where(F.col(_COPY) == 0).drop(_COPY, _BUCKET)


def attach_next_target(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    is_target: Column,
    carry: list[str],
    bucket: Column,
    out: str = "next",
) -> DataFrame:
    """Add struct column ``out`` with the ``carry`` columns of the first later row of the same key for
    which ``is_target`` holds, searching the rest of the row's bucket and the whole next bucket.

    Exact for callers that only accept a target within one bucket width of the row: a target two
    buckets on is always further away than that. Targets are copied into the bucket before theirs, so
    one scan and one shuffle suffice. The search is a running ``last(..., ignorenulls)`` over the rows
    after the current one in descending order, which Spark evaluates incrementally, one pass per bucket.
    """
    placed = _with_copies(df.withColumn("__is_target", is_target), bucket, F.col("__is_target"), -1)
    later = (
        Window.partitionBy(*keys, _BUCKET)
        .orderBy(*[F.col(c).desc() for c in order])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    target = F.when(F.col("__is_target"), _row_struct(carry))
    found = placed.withColumn(out, F.last(target, ignorenulls=True).over(later))
    return found.where(F.col(_COPY) == 0).drop("__is_target", _COPY, _BUCKET)


def match_adjacent(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    time: str,
    is_first: Column,
    is_second: Column,
    within: int,
    carry: list[str],
    bucket: Column | None = None,
    bucket_seconds: int = 60,
) -> DataFrame:
    """Strict sequence: a row matching ``is_second`` whose directly preceding row of the same key
    matches ``is_first`` and lies less than ``within`` (in ``time`` units) before it.

    Every adjacent pair is judged, so k quick matches in a row give k-1 results. Any other row in
    between breaks the pair. Returns the input rows that complete a match, with struct ``prev``
    holding the first row's ``carry`` columns (and its time).

    When ``bucket`` is None the order is taken to start with ``time`` and buckets are time ranges at
    least ``within`` wide, so only the previous bucket is searched; without ``keys`` each instant is
    first matched by itself, so a dense range is spread over many tasks. A caller-supplied ``bucket``
    (ranges of arrival positions, null for keys that stay whole) is searched without that limit, since
    the time difference may then be negative.
    """
    flagged = df.withColumn("__a", is_first).withColumn("__b", is_second)
    fields = ["__a", time, *[c for c in carry if c != time]]
    width = max(int(within), int(bucket_seconds), 1)

    def hit(prev: Column) -> Column:
        soon = (F.col(time) - prev.getField(time)) < F.lit(within)
        return F.coalesce(F.col("__b") & prev.getField("__a") & soon, F.lit(False))

    if bucket is None and keys:
        return attach_recent(flagged, keys, order, fields, time, int(within), width).where(hit(F.col("prev"))).drop("__a", "__b")
    rest = _matches_and_ends(flagged, keys, order, fields, F.col(time) if bucket is None else bucket, hit)
    if bucket is None:
        paired = attach_recent(rest, [_PART], order, fields, time, int(within), width)
    else:
        before = Window.partitionBy(*keys, _PART).orderBy(*order)
        paired = rest.withColumn("prev", F.lag(_row_struct(fields)).over(before))
    return paired.withColumn("prev", F.coalesce(_KNOWN, "prev")).where(hit(F.col("prev"))).drop("__a", "__b", _PART, _KNOWN)


def match_followed_by(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    time: str,
    is_first: Column,
    is_second: Column,
    within: int,
    carry: list[str],
) -> DataFrame:
    """Relaxed sequence with a time limit: every row matching ``is_first`` takes the first later row
    of its key matching ``is_second``, other rows skipped, and is matched when that row lies less than
    ``within`` after it. One second row may complete several first rows.

    Returns one row per first row with struct ``next`` (the second row's ``carry`` columns, or null)
    and boolean ``matched``; unmatched first rows are the timeouts.
    """
    fields = [time, *[c for c in carry if c != time]]
    width = max(int(within), 1)
    located = attach_next_target(df, keys, order, is_second, fields, time_buckets(time, width))
    firsts = located.where(is_first)
    nxt = F.col("next")
    matched = nxt.isNotNull() & ((nxt.getField(time) - F.col(time)) < F.lit(within))
    return firsts.withColumn("matched", F.coalesce(matched, F.lit(False))).withColumn(
        "next", F.when(F.col("matched"), nxt)
    )
