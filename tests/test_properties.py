"""The sequence operators against short brute-force definitions, on random small inputs with tiny
buckets so that bucket edges are crossed often."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventscope.operators.bursts import bursts
from eventscope.operators.ordering import with_prior_max
from eventscope.operators.sequences import heavy_key_ranges, match_adjacent, match_followed_by, range_buckets

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

# Small integer times with many ties, a few keys and a few kinds.
events = st.lists(
    st.tuples(st.integers(0, 2), st.integers(0, 40), st.sampled_from(["a", "b", "x"])), min_size=0, max_size=40
)


def frame(spark, rows):
    return spark.createDataFrame([(i, k, t, kind) for i, (k, t, kind) in enumerate(rows)],
                                 "id long, k long, t long, kind string")


def brute_adjacent(rows, within, keyed, order):
    rows = [(i, k, t, kind) for i, (k, t, kind) in enumerate(rows)]
    out = set()
    groups = {}
    for r in rows:
        groups.setdefault(r[1] if keyed else 0, []).append(r)
    for g in groups.values():
        g.sort(key=order)
        for p, c in zip(g, g[1:]):
            if p[3] == "a" and c[3] == "b" and c[2] - p[2] < within:
                out.add((p[0], c[0]))
    return out


@SETTINGS
@given(rows=events, within=st.integers(1, 6), keyed=st.booleans(), width=st.integers(1, 7))
def test_adjacent_in_time_order(spark, rows, within, keyed, width):
    df = frame(spark, rows)
    got = match_adjacent(df, ["k"] if keyed else [], ["t", "id"], "t", F.col("kind") == "a", F.col("kind") == "b",
                         within, ["id"], bucket_seconds=width)
    assert {(r.prev.id, r.id) for r in got.collect()} == brute_adjacent(rows, within, keyed, lambda r: (r[2], r[0]))


@SETTINGS
@given(rows=events, within=st.integers(1, 6), per_bucket=st.integers(1, 5))
def test_adjacent_in_arrival_order(spark, rows, within, per_bucket):
    df = frame(spark, rows)
    got = match_adjacent(df, ["k"], ["id"], "t", F.col("kind") == "a", F.col("kind") == "b", within, ["id"],
                         bucket=range_buckets(df, "id", per_bucket))
    assert {(r.prev.id, r.id) for r in got.collect()} == brute_adjacent(rows, within, True, lambda r: r[0])


@SETTINGS
@given(rows=events, within=st.integers(1, 6), heavy=st.sampled_from([1, 4, 10**9]), most=st.integers(1, 3))
def test_splitting_heavy_keys_changes_nothing(spark, rows, within, heavy, most):
    df = frame(spark, rows)
    got = match_adjacent(df, ["k"], ["id"], "t", F.col("kind") == "a", F.col("kind") == "b", within, ["id"],
                         bucket=heavy_key_ranges(df, "k", "id", heavy, most))
    assert {(r.prev.id, r.id) for r in got.collect()} == brute_adjacent(rows, within, True, lambda r: r[0])


@SETTINGS
@given(rows=events, within=st.integers(1, 8))
def test_followed_by(spark, rows, within):
    df = frame(spark, rows)
    got = match_followed_by(df, ["k"], ["t", "id"], "t", F.col("kind") == "a", F.col("kind") == "b", within, ["id"])
    found = {(r.id, r.next.id if r.matched else None) for r in got.collect()}
    expect = set()
    indexed = [(i, k, t, kind) for i, (k, t, kind) in enumerate(rows)]
    for a in indexed:
        if a[3] != "a":
            continue
        later = sorted((b for b in indexed if b[1] == a[1] and b[3] == "b" and (b[2], b[0]) > (a[2], a[0])),
                       key=lambda b: (b[2], b[0]))
        first = later[0] if later else None
        expect.add((a[0], first[0] if first is not None and first[2] - a[2] < within else None))
    assert found == expect


@SETTINGS
@given(rows=events, within=st.integers(0, 5))
def test_bursts(spark, rows, within):
    df = frame(spark, rows)
    got = {tuple(r) for r in bursts(df, ["k"], "t", within, 1).collect()}
    expect = set()
    for key in {k for k, _, _ in rows}:
        times = sorted(t for k, t, _ in rows if k == key)
        i = 0
        while i < len(times):
            t0, j = times[i], i
            while j < len(times) and times[j] <= t0 + within:
                j += 1
            expect.add((key, t0, times[j - 1], j - i))
            i = j
    assert got == expect


@SETTINGS
@given(values=st.lists(st.integers(-5, 50), max_size=40), per_bucket=st.integers(1, 6))
def test_prior_max(spark, values, per_bucket):
    df = spark.createDataFrame([(i * 3, v) for i, v in enumerate(values)], "seq long, v long")
    got = {r.seq: r.m for r in with_prior_max(df, "seq", "v", "m", per_bucket).collect()}
    expect = {i * 3: (max(values[:i]) if i else None) for i in range(len(values))}
    assert got == expect
