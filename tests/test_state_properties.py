"""The order-timeout state function, driven through random trigger splits the way Spark calls it,
equals a brute-force batch answer over the rows that were not late."""

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from eventscope.streaming import state as stf
from test_state_functions import FakeState

WITHIN = 10
END = 10**9

# Made-up order events: (order_id, kind, second); event ids follow generation order.
events = st.lists(st.tuples(st.integers(0, 2), st.sampled_from(["create", "pay", "other"]), st.integers(0, 60)),
                  max_size=25)


def brute(rows):
    out = {}
    for eid, o, kind, t in rows:
        if kind != "create":
            continue
        later = sorted((t2, e2) for e2, o2, k2, t2 in rows if o2 == o and k2 == "pay" and (t2, e2) > (t, eid))
        paid = bool(later) and later[0][0] - t < WITHIN
        out[eid] = (o, t, later[0][1] if paid else None, "paid" if paid else "late")
    return out


@settings(max_examples=300, deadline=None)
@given(rows=events, cuts=st.lists(st.integers(0, 25), max_size=4), copies=st.lists(st.integers(0, 24), max_size=3))
def test_orders_over_random_triggers(rows, cuts, copies):
    evs = [(i + 1, o, k, t) for i, (o, k, t) in enumerate(rows)]
    evs += [evs[c] for c in copies if c < len(evs)]
    bounds = sorted({0, len(evs), *[c for c in cuts if c <= len(evs)]})
    triggers = [evs[a:b] for a, b in zip(bounds, bounds[1:])]
    step = stf.order_outcomes(WITHIN, "paid", "late")
    states: dict[int, FakeState] = {}
    results, kept, newest = [], [], None

    def call(key, batch, wm, timed_out):
        s = states.setdefault(key, FakeState())
        s.watermark, s.hasTimedOut = wm, timed_out
        frames = [pd.DataFrame(batch, columns=["event_id", "order_id", "event_type", "epoch_s"])] if batch else []
        for out in step((key,), iter(frames), s):
            results.append(out)

    for batch in triggers + [[(-1, -1, "end", END)]]:
        wm = 0 if newest is None else newest * 1000 - 1
        kept += [e for e in batch if e[3] * 1000 >= wm and e[1] >= 0]
        keys = {e[1] for e in batch}
        for key in keys:
            call(key, [e for e in batch if e[1] == key], wm, False)
        for key, s in list(states.items()):
            if key not in keys and s.exists and s.timeout is not None and wm > s.timeout:
                call(key, [], wm, True)
        newest = max([newest or 0] + [e[3] for e in batch])
    wm = newest * 1000 - 1
    for key, s in list(states.items()):
        if s.exists and s.timeout is not None and wm > s.timeout:
            call(key, [], wm, True)

    got = pd.concat(results, ignore_index=True) if results else pd.DataFrame(columns=stf.OUTCOME_COLUMNS)
    found = {int(r.create_event_id): (int(r.order_id), int(r.create_time),
                                      None if pd.isna(r.pay_event_id) else int(r.pay_event_id), r.result_msg)
             for r in got.itertuples()}
    assert len(found) == len(got)
    unique = list({e[0]: e for e in kept}.values())
    assert found == brute(unique)


fails = st.lists(st.tuples(st.integers(0, 2), st.sampled_from(["fail", "fail", "success"]), st.integers(0, 40)),
                 max_size=25)


def brute_bursts(rows, within=2, min_count=2):
    out = set()
    for user in {u for u, _, _ in rows}:
        times = sorted(t for u, k, t in rows if u == user and k == "fail")
        i = 0
        while i < len(times):
            j = i
            while j < len(times) and times[j] <= times[i] + within:
                j += 1
            if j - i >= min_count:
                out.add((user, times[i], times[j - 1], j - i))
            i = j
    return out


@settings(max_examples=300, deadline=None)
@given(rows=fails, cuts=st.lists(st.integers(0, 25), max_size=4), shards=st.integers(1, 3))
def test_bursts_over_random_triggers(rows, cuts, shards):
    bounds = sorted({0, len(rows), *[c for c in cuts if c <= len(rows)]})
    triggers = [rows[a:b] for a, b in zip(bounds, bounds[1:])]
    step = stf.failure_bursts(2, 2, "fail")
    states: dict[int, FakeState] = {}
    results, kept, newest = [], [], None

    def call(key, batch, wm, timed_out):
        s = states.setdefault(key, FakeState())
        s.watermark, s.hasTimedOut = wm, timed_out
        frames = [pd.DataFrame(batch, columns=["user_id", "event_type", "epoch_s"])] if batch else []
        for out in step((key,), iter(frames), s):
            results.append(out)

    for batch in triggers + [[(-1, "end", END)]]:
        wm = 0 if newest is None else newest * 1000 - 1
        kept += [e for e in batch if e[2] * 1000 >= wm and e[0] >= 0]
        keys = {e[0] % shards for e in batch}
        for key in keys:
            call(key, [e for e in batch if e[0] % shards == key], wm, False)
        for key, s in list(states.items()):
            if key not in keys and s.exists and s.timeout is not None and wm > s.timeout:
                call(key, [], wm, True)
        newest = max([newest or 0] + [e[2] for e in batch])
    wm = newest * 1000 - 1
    for key, s in list(states.items()):
        if s.exists and s.timeout is not None and wm > s.timeout:
            call(key, [], wm, True)

    got = pd.concat(results, ignore_index=True) if results else pd.DataFrame(columns=stf.BURST_COLUMNS)
    found = {(int(r.user_id), int(r.first_fail_time), int(r.last_fail_time), int(r.fail_count))
             for r in got.itertuples()}
    assert len(found) == len(got)
    assert found == brute_bursts(kept)


logins = st.lists(st.tuples(st.integers(0, 2), st.sampled_from(["fail", "fail", "success"]), st.integers(0, 30)),
                  max_size=25)


def brute_pattern(rows, within=2):
    ordered = sorted(rows, key=lambda r: (r[3], r[0]))
    return {(p[0], c[0]) for p, c in zip(ordered, ordered[1:])
            if p[2] == "fail" and c[2] == "fail" and c[3] - p[3] < within}


@settings(max_examples=300, deadline=None)
@given(rows=logins, cuts=st.lists(st.integers(0, 25), max_size=4), width=st.integers(2, 7), shards=st.integers(1, 3))
def test_pattern_over_random_triggers(rows, cuts, width, shards):
    evs = [(i + 1, u, k, t) for i, (u, k, t) in enumerate(rows)]
    bounds = sorted({0, len(evs), *[c for c in cuts if c <= len(evs)]})
    triggers = [evs[a:b] for a, b in zip(bounds, bounds[1:])]
    step = stf.adjacent_failures_per_bucket(2, width)
    states: dict[int, FakeState] = {}
    results, kept, newest = [], [], None

    def expand(batch):
        out = []
        for eid, user, kind, t in batch:
            b = t // width
            for bucket, own in ((b, True), (b + 1, False)):
                out.append((bucket % shards, bucket, eid, user, kind == "fail", t, own))
        return out

    def call(key, batch, wm, timed_out):
        s = states.setdefault(key, FakeState())
        s.watermark, s.hasTimedOut = wm, timed_out
        cols = ["shard", "bucket", "event_id", "user_id", "is_fail", "epoch_s", "own"]
        frames = [pd.DataFrame(batch, columns=cols)] if batch else []
        for out in step((key,), iter(frames), s):
            results.append(out)

    for batch in triggers + [[(-1, -1, "end", END)]]:
        wm = 0 if newest is None else newest * 1000 - 1
        kept += [e for e in batch if e[3] * 1000 >= wm and e[0] >= 0]
        rows_in = expand(batch)
        keys = {r[0] for r in rows_in}
        for key in keys:
            call(key, [r for r in rows_in if r[0] == key], wm, False)
        for key, s in list(states.items()):
            if key not in keys and s.exists and s.timeout is not None and wm > s.timeout:
                call(key, [], wm, True)
        newest = max([newest or 0] + [e[3] for e in batch])
    wm = newest * 1000 - 1
    for key, s in list(states.items()):
        if s.exists and s.timeout is not None and wm > s.timeout:
            call(key, [], wm, True)

    got = pd.concat(results, ignore_index=True) if results else pd.DataFrame(columns=stf.PATTERN_COLUMNS)
    found = {(int(r.first_event_id), int(r.last_event_id)) for r in got.itertuples()}
    assert len(found) == len(got)
    assert found == brute_pattern(kept)
