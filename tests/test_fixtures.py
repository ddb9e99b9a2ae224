"""Golden tests: small sample inputs with known results, and the boundary cases of each rule.

All rows here are made up for the tests: user ids, addresses, times and lines are invented.
"""

from pyspark.sql import functions as F

from eventscope.operators.reports import item_leaderboard, url_leaderboard
from eventscope.plans.clickstream_lines import hot_items_from_lines
from eventscope.plans.logins import failure_bursts, login_failure_alerts, login_failure_pattern
from eventscope.plans.orders import order_outcomes
from eventscope.plans.weblog import hot_urls_from_lines
from eventscope.sources.access_log import parse_access_log_lines
from eventscope.sources.clickstream import parse_clickstream_lines
from eventscope.sources.tables import LINES_SCHEMA, LOGIN_EVENTS_SCHEMA, ORDER_EVENTS_SCHEMA


def logins(spark, rows):
    """rows: (user_id, ip, event_type, epoch_s); event ids follow row order."""
    return spark.createDataFrame([(i + 1, *r) for i, r in enumerate(rows)], LOGIN_EVENTS_SCHEMA)


def order_events(spark, rows):
    """rows: (order_id, event_type, epoch_s); event ids follow row order."""
    return spark.createDataFrame([(i + 1, *r) for i, r in enumerate(rows)], ORDER_EVENTS_SCHEMA)


def lines(spark, texts):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], LINES_SCHEMA)


def test_alerts_follow_each_users_own_rows_in_arrival_order(spark):
    rows = [(7, "a", "fail", 500), (8, "a", "fail", 500), (7, "b", "fail", 501), (8, "b", "logout", 501), (8, "b", "fail", 501),
            (7, "c", "fail", 503), (7, "c", "fail", 499)]
    got = login_failure_alerts(logins(spark, rows)).select("event_id", "user_id", "first_fail_time", "last_fail_time",
                                                           "warning_msg").collect()
    # User 8 logs out in between; 501 to 503 takes too long; the last row arrives late and still follows its neighbour.
    assert sorted(map(tuple, got)) == [(3, 7, 500, 501, "login fail"), (7, 7, 503, 499, "login fail")]


def test_burst_ends_two_seconds_after_its_first_failure(spark):
    rows = [(7, None, "fail", t) for t in (900, 901, 902, 902, 903, 904, 950)] + [(7, None, "locked", 951)]
    got = failure_bursts(logins(spark, rows)).collect()
    assert sorted(map(tuple, got)) == [(7, 900, 902, 4, "login fail in 2 seconds for4 items."),
                                       (7, 903, 904, 2, "login fail in 2 seconds for2 items.")]


def test_pattern_pairs_any_two_users_unless_keyed(spark):
    rows = [(7, None, "fail", 60), (8, None, "fail", 59), (9, None, "success", 60), (7, None, "fail", 61)]
    found = {per_user: login_failure_pattern(logins(spark, rows), per_user=per_user).select(
        "first_event_id", "last_event_id", "user_id", "warning_msg").collect() for per_user in (False, True)}
    # By time: user 8 at 59, user 7 at 60, a success at 60, user 7 at 61.
    assert [tuple(r) for r in found[False]] == [(2, 1, 8, "login fail warning")]
    assert [tuple(r) for r in found[True]] == [(1, 4, 7, "login fail warning")]


def test_an_order_takes_its_first_later_payment(spark):
    rows = [(70, "pay", 10), (70, "create", 20), (71, "create", 20), (71, "cancel", 30), (70, "pay", 919), (70, "pay", 925),
            (72, "create", 50), (72, "pay", 950)]
    got = order_outcomes(order_events(spark, rows)).select("order_id", "pay_time", "result_msg").collect()
    assert sorted(map(tuple, got)) == [(70, 919, "order payed successfully"), (71, None, "order time out"),
                                       (72, None, "order time out")]


def test_log_line_fields(spark):
    line = "2001:db8::7 ident mara 03/02/2024:23:59:58 -0500 PUT /cart/öl?n=2 HTTP/1.1 204"
    r = parse_access_log_lines(lines(spark, [line])).withColumn("ms", F.unix_millis("ts")).first()
    assert (r.ip, r.user_name, r.ms, r.method, r.url, r.reason) == (
        "2001:db8::7", "mara", 1_707_004_798_000, "PUT", "/cart/öl?n=2", None)


H1 = ["1,10,7,pv,1511658000", "2,10,7,pv,1511658010", "3,10,7,pv,1511658020", "1,20,7,pv,1511658030",
      "2,20,7,pv,1511658040", "3,30,8,pv,1511658050", "3,30,8,buy,1511658060", "4,40,8,pv,1511658299",
      "4,40,8,pv,1511658300"]


def _windows(df, key):
    out = {}
    for r in df.orderBy("window_end_ms", "rank").collect():
        out.setdefault(r.window_end_ms, []).append((r[key], r.view_count))
    return out


def test_hot_items_filter_tie_and_window_edge(spark):
    got = _windows(hot_items_from_lines(lines(spark, H1)), "item_id")
    first, last = 1511658300000, 1511661900000
    assert got[first] == [(10, 3), (20, 2), (30, 1)]
    middle = [e for e in got if first < e < last]
    assert len(middle) == 11 and all(got[e] == [(10, 3), (20, 2), (40, 2)] for e in middle)
    assert got[last] == [(40, 1)]
    assert len(got) == 13


N2 = ["192.0.2.1 - - 17/05/2015:10:05:03 +0000 GET /a", "192.0.2.2 - - 17/05/2015:10:05:04 +0000 POST /a",
      "192.0.2.1 - - 17/05/2015:10:05:05 +0000 GET /b", "192.0.2.3 - - 17/05/2015:10:05:01 +0000 GET /b"]


def test_hot_urls_disorder_and_window_edge(spark):
    ranked = hot_urls_from_lines(lines(spark, N2))
    got = _windows(ranked, "url")
    assert got[1431857105000] == [("/a", 2), ("/b", 1)]
    middle = [e for e in got if 1431857105000 < e < 1431857165000]
    assert len(middle) == 11 and all(got[e] == [("/a", 2), ("/b", 2)] for e in middle)
    assert got[1431857165000] == [("/b", 1)]
    report = url_leaderboard(ranked).where(F.col("window_end_ms") == 1431857105000).first().report
    assert report == "时间:2015-05-17 10:05:05.0\nNo1: url=/a 流量=2\nNo2: url=/b 流量=1\n"


def test_item_leaderboard_text(spark):
    ranked = hot_items_from_lines(lines(spark, H1))
    report = item_leaderboard(ranked).where(F.col("window_end_ms") == 1511658300000).first().report
    assert report == "时间：1511658300000\n1:商品ID=10浏览量=3\n2:商品ID=20浏览量=2\n3:商品ID=30浏览量=1\n"


BASE = 1_780_000_000


def _alerts(spark, rows, **kw):
    df = logins(spark, [(u, "10.0.0.1", t, BASE + s) for u, t, s in rows])
    return [(r.first_fail_time - BASE, r.last_fail_time - BASE) for r in login_failure_alerts(df, **kw).collect()]


def test_time_limit_is_strict(spark):
    assert _alerts(spark, [(1, "fail", 0), (1, "fail", 2)]) == []
    assert _alerts(spark, [(1, "fail", 0), (1, "fail", 0)]) == [(0, 0)]


def test_any_other_type_resets(spark):
    assert _alerts(spark, [(1, "fail", 0), (1, "locked", 0), (1, "fail", 1)]) == []
    assert _alerts(spark, [(1, "fail", 0), (1, "FAIL", 0), (1, " fail", 1)]) == []
    assert _alerts(spark, [(1, "fail", 0), (1, None, 0), (1, "fail", 1)]) == []


def test_overlapping_pairs(spark):
    assert _alerts(spark, [(1, "fail", 0), (1, "fail", 5), (1, "fail", 6)]) == [(5, 6)]


def test_arrival_order_against_event_order(spark):
    rows = [(1, "fail", 100), (1, "fail", 0)]
    assert _alerts(spark, rows) == [(100, 0)]
    assert _alerts(spark, rows, arrival_order=False) == []


def _pattern(spark, rows, per_user):
    df = logins(spark, [(u, "10.0.0.1", t, BASE + s) for u, t, s in rows])
    return [(r.user_id, r.first_fail_time - BASE) for r in login_failure_pattern(df, per_user=per_user).collect()]


def test_missing_key(spark):
    rows = [(1, "fail", 0), (2, "fail", 1)]
    assert _pattern(spark, rows, False) == [(1, 0)]
    assert _pattern(spark, rows, True) == []
    rows = [(1, "fail", 0), (2, "success", 0), (1, "fail", 1)]
    assert _pattern(spark, rows, False) == []
    assert _pattern(spark, rows, True) == [(1, 0)]


def _orders(spark, rows, within=900):
    df = order_events(spark, [(7, t, BASE + s) for t, s in rows])
    return sorted((r.create_time - BASE, r.result_msg) for r in order_outcomes(df, within).collect())


PAID, LATE = "order payed successfully", "order time out"


def test_payment_limit_is_strict(spark):
    assert _orders(spark, [("create", 0), ("pay", 899)]) == [(0, PAID)]
    assert _orders(spark, [("create", 0), ("pay", 900)]) == [(0, LATE)]


def test_every_create_has_one_outcome(spark):
    assert _orders(spark, [("create", 0)]) == [(0, LATE)]
    assert _orders(spark, [("pay", 0)]) == []
    assert _orders(spark, [("pay", 0), ("create", 1)]) == [(1, LATE)]
    assert _orders(spark, [("create", 0), ("pay", 1), ("pay", 2)]) == [(0, PAID)]
    assert _orders(spark, [("create", 0), ("create", 1), ("pay", 2)]) == [(0, PAID), (1, PAID)]
    assert _orders(spark, [("create", 0), ("create", 600), ("pay", 1000)]) == [(0, LATE), (600, PAID)]


def test_redelivered_event_counts_once(spark):
    df = spark.createDataFrame([(1, 7, "create", BASE), (1, 7, "create", BASE), (2, 7, "pay", BASE + 5)],
                               ORDER_EVENTS_SCHEMA)
    assert order_outcomes(df).count() == 1


def test_bursts_open_from_first_failure(spark):
    rows = [(1, "fail", 0), (1, "success", 1), (1, "fail", 2), (1, "fail", 3), (1, "fail", 4)]
    df = logins(spark, [(u, "10.0.0.1", t, BASE + s) for u, t, s in rows])
    got = sorted((r.first_fail_time - BASE, r.last_fail_time - BASE, r.fail_count)
                 for r in failure_bursts(df).collect())
    assert got == [(0, 2, 2), (3, 4, 2)]


def test_clickstream_good_and_bad_lines(spark):
    # Made-up lines covering each parse rule.
    texts = ["1,2,3,pv,1511658000,extra", " 1 ,\t2, 3 ,pv\r, 1511658000 \r", "user,item,category,behavior,ts", "",
             "1,2,3,pv", "1.5,2,3,pv,1511658000", "1,2,4294967296,pv,1511658000", "1;2;3;pv;1511658000",
             "+1,-2,3,PV,1511658000"]
    got = {r.seq: (r.reason, r.behavior) for r in parse_clickstream_lines(lines(spark, texts)).collect()}
    assert got[1] == (None, "pv") and got[2] == (None, "pv") and got[9] == (None, "PV")
    assert got[3][0] == "user_id" and got[4][0] == "fields" and got[5][0] == "fields"
    assert got[6][0] == "user_id" and got[7][0] == "category_id" and got[8][0] == "fields"


def test_log_time_rules(spark):
    base = "192.0.2.1 - - {} +0800 GET /a"
    texts = [base.format("17/05/2015:10:05:03"), base.format("17/May/2015:10:05:03"),
             base.format("32/05/2015:10:05:03"), base.format("7/05/2015:10:05:03"),
             base.format("29/02/2015:10:05:03"), base.format("17/05/2015:24:00:00"),
             base.format("17/05/2015:10:05:60"), "192.0.2.1 - - 17/05/2015:10:05:03 +0000 GET",
             "192.0.2.1 -  - 17/05/2015:10:05:03 +0000 GET /a", "192.0.2.1 - - 17/05/2015:10:05:03 +0000 GET  /a"]
    got = {r.seq: (r.reason, r.ts, r.url) for r in
           parse_access_log_lines(lines(spark, texts)).withColumn("ts", F.unix_millis("ts")).collect()}
    assert got[1] == (None, 1431857103000, "/a")
    assert [got[i][0] for i in range(2, 8)] == ["time"] * 6
    assert got[8][0] == "fields" and got[9][0] == "time"
    assert got[10] == (None, 1431857103000, "")
