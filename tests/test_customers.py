"""Visits, shared purchases, account takeovers and the daily load against answers written out by hand,
each also with one very heavy user."""

import os
import uuid
from itertools import combinations

from pyspark.sql import functions as F

from eventscope.plans.customers import bought_together, sessions, suspect_logins, takeovers
from eventscope.plans.daily_load import load_day, load_new_days, read_actions, read_quarantine
from eventscope.sources.sinks import work_root
from eventscope.sources.tables import LINES_SCHEMA, LOGIN_EVENTS_SCHEMA, SEQ_PER_DAY, USER_ACTIONS_SCHEMA

DAY = 86_400


def _actions(spark, rows):
    """Made-up rows of user, item, behavior and second."""
    return spark.createDataFrame([(u, i, 1, b, t) for u, i, b, t in rows], USER_ACTIONS_SCHEMA)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_sessions_end_after_half_an_hour_and_may_cross_midnight(spark):
    rows = [(1, 5, "pv", DAY - 100), (1, 5, " buy ", DAY + 1699), (1, None, None, DAY + 1699), (1, 6, "PV", DAY + 3499),
            (1, 7, "cart", DAY + 3498), (2, 5, "fav", 10), (2, 5, "fav", 10), (2, 5, "pv", None)]
    assert _rows(sessions(_actions(spark, rows))) == [
        (1, DAY - 100, DAY + 3499, 5, 1, 1, 0, 1, 3),
        (2, 10, 10, 2, 0, 0, 2, 0, 1)]
    apart = [(1, 5, "pv", 0), (1, 5, "pv", 1799), (1, 5, "pv", 1799 + 1800)]
    assert [r[1:4] for r in _rows(sessions(_actions(spark, apart)))] == [(0, 1799, 2), (3599, 3599, 1)]


def test_a_user_who_is_never_idle_has_one_long_session(spark):
    busy = spark.range(0, 20 * DAY, 600).select(
        F.lit(9).cast("long").alias("user_id"), (F.col("id") % 7).alias("item_id"), F.lit(1).alias("category_id"),
        F.lit("pv").alias("behavior"), F.col("id").alias("epoch_s"))
    assert _rows(sessions(busy)) == [(9, 0, 20 * DAY - 600, 20 * 144, 20 * 144, 0, 0, 0, 7)]


def test_partners_are_the_same_with_and_without_heavy_buyers(spark):
    baskets = {1: [1, 2, 3], 2: [1, 2], 3: [1, 4], 4: [2, 4, 5], 5: [9], 100: list(range(1, 40)), 101: list(range(20, 60))}
    rows = [(u, i, "buy", None) for u, items in baskets.items() for i in items] + [(1, 1, "buy", 5), (1, 8, "pv", 5)]
    buyers = {}
    for items in baskets.values():
        for pair in combinations(items, 2):
            for a, b in (pair, pair[::-1]):
                buyers[a, b] = buyers.get((a, b), 0) + 1
    expected = []
    for item in {a for a, _ in buyers}:
        best = sorted((-n, b) for (a, b), n in buyers.items() if a == item)[:3]
        total = sum(item in items for items in baskets.values())
        expected += [(item, rank + 1, b, -n, -n / total) for rank, (n, b) in enumerate(best)]
    for most_items in (1, 3, 10, 1000):
        assert _rows(bought_together(_actions(spark, rows), most_items=most_items)) == sorted(expected), most_items


def test_a_customer_who_bought_everything_gives_no_flood_of_pairs(spark):
    everything = spark.range(20_000).selectExpr("7L AS user_id", "id AS item_id", "1 AS category_id", "'buy' AS behavior", "id AS epoch_s")
    found = bought_together(everything)
    assert found.count() == 60_000
    assert _rows(found.where("item_id in (0, 5)").select("item_id", "also_item_id")) == [(0, 1), (0, 2), (0, 3), (5, 0), (5, 1), (5, 2)]


def test_takeovers_count_the_whole_run_over_days(spark):
    # User 1 fails once a day for a week, then twice within a second just before midnight, and gets in after it.
    fails = [(i, 1, "a", "fail", i * DAY + 50) for i in range(7)]
    late = [(10, 1, "a", "fail", 7 * DAY - 2), (11, 1, "a", "fail", 7 * DAY - 1), (12, 1, None, "success", 7 * DAY + 58)]
    # Too slow, too late, interrupted, or of another user.
    others = [(20, 2, "a", "fail", 100), (21, 2, "a", "fail", 102), (22, 2, "a", "success", 103),
              (30, 3, "a", "fail", 100), (31, 3, "a", "fail", 101), (32, 3, "a", "success", 161),
              (40, 4, "a", "fail", 100), (41, 4, "a", "FAIL", 100), (42, 4, "a", "fail", 101), (43, 4, "a", "success", 101),
              (50, 5, "a", "success", 1), (51, 5, "a", "fail", 100), (52, 5, "a", "fail", 100), (53, 5, "a", "success", 100)]
    events = spark.createDataFrame(fails + late + others, LOGIN_EVENTS_SCHEMA)
    start = 7 * DAY + 58
    shop = _actions(spark, [(1, 1, "buy", start), (1, 1, "buy\t", start + 3599), (1, 1, "pv", start + 3599), (1, 1, "buy", start + 3600),
                            (1, 1, "buy", start - 1), (5, 1, "pv", 99)])
    assert _rows(takeovers(events, shop).select("event_id", "login_time", "fail_count", "actions", "buys")) == [
        (12, start, 9, 3, 2), (53, 100, 2, 0, 0)]


def test_an_account_under_constant_attack(spark):
    # One failure a second for ten days, with a success at the very end.
    attack = spark.range(0, 10 * DAY, 1, 4).selectExpr("id AS event_id", "1L AS user_id", "'x' AS ip", "'fail' AS event_type", "id AS epoch_s")
    got_in = spark.createDataFrame([(10 * DAY, 1, "y", "success", 10 * DAY)], LOGIN_EVENTS_SCHEMA)
    assert [r.fail_count for r in suspect_logins(attack.union(got_in)).collect()] == [10 * DAY]


def test_loading_a_day_twice_changes_nothing(spark):
    table = os.path.join(work_root(spark), "eventscope-tests", uuid.uuid4().hex)
    # Made-up lines: the second day brings one that belongs to the first, and one that cannot be parsed.
    lines = spark.createDataFrame([
        (5, "1,1,1,pv,10"), (6, "1,1,1,pv,10"), (SEQ_PER_DAY, f"2,1,1,pv,{DAY + 5}"), (SEQ_PER_DAY + 1, "3,1,1,buy,86399"),
        (SEQ_PER_DAY + 2, "no line")], LINES_SCHEMA)
    load_new_days(lines, table)
    first = _rows(read_actions(spark, table))
    load_day(lines, 1, table)
    load_new_days(lines, table)
    assert _rows(read_actions(spark, table)) == first
    assert [(r.seq, str(r.event_date), str(r.loaded_on)) for r in read_actions(spark, table).orderBy("seq").collect()] == [
        (5, "1970-01-01", "1970-01-01"), (6, "1970-01-01", "1970-01-01"), (SEQ_PER_DAY, "1970-01-02", "1970-01-02"),
        (SEQ_PER_DAY + 1, "1970-01-01", "1970-01-02")]
    assert [(r.seq, r.line, r.reason) for r in read_quarantine(spark, table).collect()] == [(SEQ_PER_DAY + 2, "no line", "fields")]
    plan = read_actions(spark, table).where("event_date = date'1970-01-02'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "event_date" in plan.split("PartitionFilters")[1].split("]")[0]


def test_visits_are_found_without_grouping_rows_where_they_are_read(spark, capsys):
    # Made up for the test: a repeated action, and a visit that goes on into the next hour.
    rows = [(1, 5, 1, "pv", 3000), (1, 5, 1, "pv", 3000), (1, 6, 1, "buy", 4000), (1, 5, 1, "cart", 5800)]
    found = sessions(spark.createDataFrame(rows, "user_id long, item_id long, category_id int, behavior string, epoch_s long"))
    found.explain()
    plan = capsys.readouterr().out
    assert plan.rindex("Exchange") > plan.rindex("Aggregate")
    assert sorted(map(tuple, found.collect())) == [(1, 3000, 4000, 3, 2, 0, 0, 1, 2), (1, 5800, 5800, 1, 0, 1, 0, 0, 1)]
