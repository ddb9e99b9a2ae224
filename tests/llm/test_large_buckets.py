"""Near-duplicate buckets of more classes than one tile holds."""

import numpy as np

from eventscope.llm.neardup import BANDS, TILE, _links_across


def test_strangers_in_a_large_bucket_meet_every_class(spark):
    # Made-up sets of ten shingles: a large group, and strangers that resemble one member or each other.
    size = 2 * TILE + 50
    sets = {n: np.arange(10, dtype=np.uint64) + np.uint64(100 * n) for n in range(size + 4)}
    roots = {n: 0 if n < size else n for n in sets}
    sets[size] = sets[7].copy()
    sets[size + 1] = sets[TILE + 9].copy()
    sets[size + 3] = sets[size + 2].copy()
    bands = lambda n: np.array([-5, *range(n * BANDS + 1, (n + 1) * BANDS)], np.int64).tobytes()
    placed = spark.createDataFrame([(-5, n, roots[n]) for n in sets], "bucket long, node long, root long")
    table = spark.createDataFrame([(n, bytearray(s.tobytes()), bytearray(bands(n))) for n, s in sets.items()],
                                  "code long, members binary, bands binary")
    found = sorted(tuple(sorted(r)) for r in _links_across(placed, table, 75).collect())
    assert found == [(7, size), (TILE + 9, size + 1), (size + 2, size + 3)]
