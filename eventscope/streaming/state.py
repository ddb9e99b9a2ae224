"""Keyed-state functions for ``applyInPandasWithState``.

Each function receives one key's new rows (in no particular order) and its saved state, and must
handle event time itself: rows older than the watermark at the start of the trigger are dropped,
and rows at or after it are held until the watermark passes them, because an earlier row may still
arrive. Once the watermark passes a row, no row before it in time can come any more, so matching
in time order is then final.

State holds only rows that are not final yet and the little that the next row needs, so it stays
bounded by the rows within the watermark delay, not by history.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

ALERT_COLUMNS = ["event_id", "user_id", "first_fail_time", "last_fail_time", "warning_msg"]
PATTERN_COLUMNS = ["first_event_id", "last_event_id", "user_id", "first_fail_time", "last_fail_time", "warning_msg"]
BURST_COLUMNS = ["user_id", "first_fail_time", "last_fail_time", "fail_count", "warning_msg"]
OUTCOME_COLUMNS = ["create_event_id", "order_id", "create_time", "pay_event_id", "pay_time", "result_msg", "output"]

CREATE, PAY = 1, 2


def _rows(pdfs: Iterator[pd.DataFrame]) -> pd.DataFrame | None:
    frames = [p for p in pdfs if len(p)]
    return pd.concat(frames, ignore_index=True) if frames else None


def consecutive_failures(within: int, message: str = "login fail"):
    """Arrival-order alerts per user: a failure whose previous row (by event id) is a failure less
    than ``within`` seconds before it.

    The state key is a shard of users: one call judges all users of the shard that have new rows. State is
    the time of each user's last row while that row is a failure; any other could not complete an alert.
    """

    def step(key, pdfs, state):
        new = _rows(pdfs)
        if new is None:
            return
        users, times = (np.array(held, dtype="int64") for held in (state.get if state.exists else ([], [])))
        held = len(users)
        users = np.concatenate([users, new["user_id"].to_numpy(dtype="int64")])
        times = np.concatenate([times, new["epoch_s"].to_numpy(dtype="int64")])
        ids = np.concatenate([np.zeros(held, dtype="int64"), new["event_id"].to_numpy(dtype="int64")])
        fails = np.concatenate([np.ones(held, dtype=bool), new["is_fail"].to_numpy(dtype=bool)])
        arrived = np.arange(len(users)) >= held
        order = np.lexsort((ids, arrived, users))
        users, times, ids, fails, arrived = (column[order] for column in (users, times, ids, fails, arrived))
        follows = users[1:] == users[:-1]
        last = np.append(~follows, True) & fails
        if last.any():
            state.update((users[last].tolist(), times[last].tolist()))
        elif state.exists:
            state.remove()
        hit = np.flatnonzero(follows & arrived[1:] & fails[1:] & fails[:-1] & (times[1:] - times[:-1] < within))
        if len(hit):
            yield pd.DataFrame({
                "event_id": ids[hit + 1], "user_id": users[hit + 1], "first_fail_time": times[hit],
                "last_fail_time": times[hit + 1], "warning_msg": message,
            })

    return step


PATTERN_FIELDS = ["bucket", "event_id", "user_id", "is_fail", "epoch_s", "own"]


def adjacent_failures_per_bucket(within: int, bucket_s: int, message: str = "login fail warning"):
    """Unkeyed adjacency in event-time order over time buckets. Each bucket holds its own rows plus
    copies of the previous bucket's rows; when the watermark passes a bucket's end all of them are
    final, so the adjacent pairs ending in an own row are judged and the bucket is dropped.

    The state key is a shard of buckets: one call settles every closed bucket of the shard at once.
    """

    def step(key, pdfs, state):
        wm = state.getCurrentWatermarkMs()
        parts = []
        if state.exists:
            parts.append(pd.DataFrame({f: list(v) for f, v in zip(PATTERN_FIELDS, state.get)}))
        if not state.hasTimedOut:
            new = _rows(pdfs)
            if new is not None:
                parts.append(new.loc[new["epoch_s"] * 1000 >= wm, PATTERN_FIELDS])
        rows = pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=PATTERN_FIELDS)
        if rows.empty:
            state.remove()
            return
        closes = (rows["bucket"].astype("int64") + 1) * bucket_s * 1000
        done = (closes <= wm).to_numpy()
        open_rows = rows.loc[~done]
        if open_rows.empty:
            state.remove()
        else:
            state.update(tuple(open_rows[f].tolist() for f in PATTERN_FIELDS))
            state.setTimeoutTimestamp(int(closes[~done].min()) - 1)
        closed = rows.loc[done]
        if closed.empty:
            return
        buckets, ids, users, fails, times, own = (closed[f].to_numpy() for f in PATTERN_FIELDS)
        in_time = np.lexsort((ids, times, buckets))
        buckets, ids, users, times = (v[in_time] for v in (buckets, ids, users, times))
        fails, own = (v[in_time].astype(bool) for v in (fails, own))
        hit = np.flatnonzero((buckets[1:] == buckets[:-1]) & own[1:] & fails[1:] & fails[:-1] & (times[1:] - times[:-1] < within))
        if len(hit):
            yield pd.DataFrame({
                "first_event_id": ids[hit], "last_event_id": ids[hit + 1], "user_id": users[hit], "first_fail_time": times[hit],
                "last_fail_time": times[hit + 1], "warning_msg": message,
            })

    return step


def failure_bursts(within: int, min_count: int = 2, fail: str = "fail"):
    """Per user, a burst runs from its first failure t0 to t0 + ``within`` inclusive. Failures are
    folded in time order once the watermark passes them; a burst is reported when the watermark
    passes its end.

    The state key is a shard of users: one call handles every user of the shard that has new rows
    or a due deadline. State: failure times not yet final, and each user's open burst.
    """

    def step(key, pdfs, state):
        wm = state.getCurrentWatermarkMs()
        users: list[int] = []
        times: list[int] = []
        open_bursts: dict[int, list[int]] = {}
        if state.exists:
            p_users, p_times, o_users, o_t0, o_last, o_cnt = state.get
            users, times = list(p_users), list(p_times)
            open_bursts = {u: [a, b, c] for u, a, b, c in zip(o_users, o_t0, o_last, o_cnt)}
        if not state.hasTimedOut:
            new = _rows(pdfs)
            if new is not None:
                keep = (new["event_type"] == fail).to_numpy() & (new["epoch_s"].to_numpy() * 1000 >= wm)
                users.extend(new["user_id"].to_numpy()[keep].tolist())
                times.extend(new["epoch_s"].to_numpy()[keep].tolist())
        rows = pd.DataFrame({"u": np.array(users, dtype="int64"), "t": np.array(times, dtype="int64")})
        final = rows.loc[rows["t"] * 1000 < wm].sort_values(["u", "t"], kind="stable")
        rest = rows.loc[rows["t"] * 1000 >= wm]
        found = []
        for u, t in zip(final["u"].tolist(), final["t"].tolist()):
            b = open_bursts.get(u)
            if b is not None and t <= b[0] + within:
                b[1], b[2] = t, b[2] + 1
                continue
            if b is not None and b[2] >= min_count:
                found.append((u, *b))
            open_bursts[u] = [t, t, 1]
        for u in [u for u, b in open_bursts.items() if wm > (b[0] + within) * 1000]:
            b = open_bursts.pop(u)
            if b[2] >= min_count:
                found.append((u, *b))
        if rest.empty and not open_bursts:
            state.remove()
        else:
            o = list(open_bursts.items())
            state.update((rest["u"].tolist(), rest["t"].tolist(), [u for u, _ in o], [b[0] for _, b in o],
                          [b[1] for _, b in o], [b[2] for _, b in o]))
            wake = [int(rest["t"].min()) * 1000] if not rest.empty else []
            wake += [min(b[0] for _, b in o) * 1000 + within * 1000] if o else []
            state.setTimeoutTimestamp(max(min(wake), wm))
        if found:
            yield pd.DataFrame({
                "user_id": np.array([f[0] for f in found], dtype="int64"),
                "first_fail_time": np.array([f[1] for f in found], dtype="int64"),
                "last_fail_time": np.array([f[2] for f in found], dtype="int64"),
                "fail_count": np.array([f[3] for f in found], dtype="int64"),
                "warning_msg": [f"login fail in {within} seconds for{f[3]} items." for f in found],
            })

    return step


def order_outcomes(within: int, paid_msg: str, timeout_msg: str, create: str = "create", pay: str = "pay"):
    """Per order, each creation takes the first later payment (by epoch_s, then event_id).

    A creation is settled as soon as the answer cannot change: paid or not once the watermark has
    passed its first later payment, timed out once the watermark reaches creation time plus the
    limit. Redelivered events are counted once by event id.

    The state key is a shard of orders, and one call settles all orders of the shard with
    vectorised steps. State: pending creations and the payments that may still settle one.
    """

    def step(key, pdfs, state):
        wm = state.getCurrentWatermarkMs()
        parts = []
        if state.exists:
            orders_, ids, kinds, times = state.get
            parts.append(pd.DataFrame({"order_id": list(orders_), "event_id": list(ids), "kind": list(kinds),
                                       "epoch_s": list(times)}))
        if not state.hasTimedOut:
            new = _rows(pdfs)
            if new is not None:
                new = new.loc[new["epoch_s"] * 1000 >= wm]
                kind = np.where(new["event_type"] == create, CREATE, np.where(new["event_type"] == pay, PAY, 0))
                new = pd.DataFrame({"order_id": new["order_id"].to_numpy(), "event_id": new["event_id"].to_numpy(),
                                    "kind": kind, "epoch_s": new["epoch_s"].to_numpy()})
                parts.append(new.loc[new["kind"] > 0])
        ev = pd.concat(parts, ignore_index=True) if parts else pd.DataFrame()
        if ev.empty:
            state.remove()
            return
        ev = ev.drop_duplicates("event_id")
        ev = ev.iloc[np.lexsort((ev["event_id"], ev["epoch_s"], ev["order_id"]))].reset_index(drop=True)
        n = len(ev)
        order = ev["order_id"].to_numpy(dtype="int64")
        kinds = ev["kind"].to_numpy()
        times = ev["epoch_s"].to_numpy(dtype="int64")
        ids = ev["event_id"].to_numpy(dtype="int64")
        pos = np.arange(n)
        pay_pos = pd.Series(np.where(kinds == PAY, pos, n)[::-1])
        nearest = pay_pos.groupby(order[::-1]).cummin().to_numpy()[::-1]
        same_next = np.append(order[1:] == order[:-1], False)
        next_pay = np.where(same_next, np.append(nearest[1:], n), n)
        has_pay = next_pay < n
        j = np.where(has_pay, next_pay, 0)
        pay_time = np.where(has_pay, times[j], 0)
        is_create = kinds == CREATE
        certain = has_pay & (pay_time * 1000 < wm)
        paid = is_create & certain & (pay_time - times < within)
        timed_out = is_create & ~paid & (certain | (wm >= (times + within) * 1000))
        settled = paid | timed_out
        pending = is_create & ~settled
        first_pending = pd.Series(np.where(pending, pos, n)).groupby(order).transform("min").to_numpy()
        keep = pending | ((kinds == PAY) & ((pos > first_pending) | (times * 1000 >= wm - 1000)))
        if not keep.any():
            state.remove()
        else:
            state.update((order[keep].tolist(), ids[keep].tolist(), kinds[keep].tolist(), times[keep].tolist()))
            if pending.any():
                deadline = (times[pending] + within) * 1000 - 1
                wake = int(np.minimum(deadline, np.where(has_pay[pending], pay_time[pending] * 1000, deadline)).min())
            else:
                wake = int(times[keep].max()) * 1000
            state.setTimeoutTimestamp(max(wake, wm))
        if settled.any():
            yield pd.DataFrame({
                "create_event_id": ids[settled],
                "order_id": order[settled],
                "create_time": times[settled],
                "pay_event_id": pd.Series(np.where(paid, ids[j], 0)[settled], dtype="Int64").mask(~paid[settled]),
                "pay_time": pd.Series(pay_time[settled], dtype="Int64").mask(~paid[settled]),
                "result_msg": np.where(paid[settled], paid_msg, timeout_msg),
                "output": np.where(paid[settled], "main", "side"),
            })

    return step
