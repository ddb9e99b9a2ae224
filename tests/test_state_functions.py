"""The stream state functions driven call by call, as Spark would across triggers."""

import pandas as pd

from eventscope.streaming import state as st


class FakeState:
    """The parts of Spark's GroupState that the functions use."""

    def __init__(self):
        self.value = None
        self.timeout = None
        self.watermark = 0
        self.hasTimedOut = False

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    def remove(self):
        self.value = None
        self.timeout = None

    def getCurrentWatermarkMs(self):
        return self.watermark

    def setTimeoutTimestamp(self, ms):
        assert ms >= self.watermark
        self.timeout = ms


def orders(rows):
    return [pd.DataFrame(rows, columns=["order_id", "event_id", "event_type", "epoch_s"])]


def run(fn, state, key, batches, watermark, timed_out=False):
    state.watermark = watermark
    state.hasTimedOut = timed_out
    out = list(fn(key, iter(batches), state))
    return pd.concat(out, ignore_index=True) if out else pd.DataFrame()


STEP = st.order_outcomes(900, "paid", "late")


def test_payment_settles_once_the_watermark_passes_it():
    s = FakeState()
    assert run(STEP, s, (0,), orders([(7, 1, "create", 100)]), 0).empty
    assert run(STEP, s, (0,), orders([(7, 2, "pay", 150)]), 100_000 - 1).empty
    assert s.timeout == 150_000
    got = run(STEP, s, (0,), [], 200_000, timed_out=True)
    assert list(got["result_msg"]) == ["paid"] and list(got["pay_event_id"]) == [2]


def test_redelivered_creation_counts_once():
    s = FakeState()
    run(STEP, s, (0,), orders([(7, 1, "create", 100)]), 0)
    run(STEP, s, (0,), orders([(7, 1, "create", 100), (7, 3, "pay", 120)]), 100_000 - 1)
    got = run(STEP, s, (0,), [], 130_000, timed_out=True)
    assert len(got) == 1 and got["create_event_id"].tolist() == [1]


def test_same_second_payment_before_the_creation_does_not_count():
    s = FakeState()
    got = run(STEP, s, (0,), orders([(7, 5, "create", 100), (7, 4, "pay", 100)]), 0)
    assert got.empty
    got = run(STEP, s, (0,), [], (100 + 900) * 1000, timed_out=True)
    assert got["result_msg"].tolist() == ["late"] and got["pay_event_id"].isna().all()
    assert not s.exists or s.timeout is not None


def test_late_rows_are_dropped_before_matching():
    s = FakeState()
    run(STEP, s, (0,), orders([(7, 1, "create", 100)]), 0)
    # A payment older than the watermark when its trigger starts is late and ignored.
    assert run(STEP, s, (0,), orders([(7, 2, "pay", 150)]), 200_000).empty
    got = run(STEP, s, (0,), [], 1_000_000, timed_out=True)
    assert got["result_msg"].tolist() == ["late"]


def test_bursts_close_when_the_watermark_passes_their_end():
    step = st.failure_bursts(2, 2, "fail")
    s = FakeState()
    rows = pd.DataFrame({"user_id": [1, 1, 1, 1], "event_type": ["fail", "fail", "success", "fail"],
                         "epoch_s": [10, 12, 11, 13]})
    assert run(step, s, (0,), [rows], 0).empty
    # Once the watermark passes 12 s no later failure can join the burst opened at 10 s.
    got = run(step, s, (0,), [], 12_500, timed_out=True)
    assert got[["first_fail_time", "last_fail_time", "fail_count"]].values.tolist() == [[10, 12, 2]]
    assert run(step, s, (0,), [], 20_000, timed_out=True).empty
    assert not s.exists


def test_pattern_bucket_settles_after_its_end():
    step = st.adjacent_failures_per_bucket(2, 60)
    s = FakeState()
    rows = pd.DataFrame({"bucket": [0, 0, 1], "event_id": [1, 2, 1], "user_id": [5, 6, 5],
                         "is_fail": [True, True, True], "epoch_s": [58, 59, 58], "own": [True, True, False]})
    assert run(step, s, (0,), [rows], 0).empty
    got = run(step, s, (0,), [], 60_000, timed_out=True)
    assert got[["first_event_id", "last_event_id", "user_id"]].values.tolist() == [[1, 2, 5]]
    assert s.exists and s.timeout == 120_000 - 1


def logins(rows):
    return [pd.DataFrame(rows, columns=["user_id", "event_id", "is_fail", "epoch_s"])]


def test_one_call_judges_the_logins_of_many_users():
    step = st.consecutive_failures(2)
    s = FakeState()
    got = run(step, s, (0,), logins([(8, 4, True, 101), (7, 1, True, 100), (8, 2, True, 100), (7, 3, False, 100), (9, 5, True, 100)]), 0)
    assert got[["event_id", "user_id", "first_fail_time", "last_fail_time"]].values.tolist() == [[4, 8, 100, 101]]
    # User 9 has no new rows and stays; a failure that arrives later with an earlier time still counts.
    got = run(step, s, (0,), logins([(7, 6, True, 101), (8, 7, True, 90), (8, 8, False, 91)]), 0)
    assert got[["event_id", "user_id", "first_fail_time", "last_fail_time"]].values.tolist() == [[7, 8, 101, 90]]
    assert s.value == ([7, 9], [101, 100])


def test_pattern_keeps_large_event_ids_whole():
    first, s = 2**60 + 1, FakeState()
    rows = pd.DataFrame({"bucket": [0, 0], "event_id": [first, first + 1], "user_id": [first, 6], "is_fail": [True, True],
                         "epoch_s": [10, 11], "own": [True, True]})
    assert run(st.adjacent_failures_per_bucket(2, 60), s, (0,), [rows], 0).empty
    got = run(st.adjacent_failures_per_bucket(2, 60), s, (0,), [], 60_000, timed_out=True)
    assert got[["first_event_id", "last_event_id", "user_id"]].values.tolist() == [[first, first + 1, first]]
