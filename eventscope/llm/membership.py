"""A filter of fixed size that tells which hashes may be in a table, for use inside tasks.

It never misses a member. Its size does not depend on the table, so it can be broadcast; the fuller it
is, the more other hashes pass, and an exact join has the last word.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 27
SECOND = 10  # every hash has two places: its highest bits, and those above this one


def make_filter(members: DataFrame, code: Column) -> Broadcast:
    """The filter of the 64-bit hashes ``code`` of all rows: 16 MB, whatever their number."""
    slots = F.array(F.shiftrightunsigned(code, 64 - BITS), F.shiftrightunsigned(code, SECOND) % (1 << BITS))
    slot = F.col("slot")
    words = members.select(F.explode(slots).alias("slot")).select(F.shiftright(slot, 6).cast("int").alias("word"), (slot % 64).cast("int").alias("bit")).groupBy(
        "word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()
    bits = np.zeros(1 << (BITS - 6), np.uint64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return members.sparkSession.sparkContext.broadcast(bits)


def may_hold(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    codes, found = codes.view(np.uint64), np.ones(len(codes), bool)
    for slot in (codes >> np.uint64(64 - BITS), (codes >> np.uint64(SECOND)) % np.uint64(1 << BITS)):
        found &= (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) > 0
    return found
