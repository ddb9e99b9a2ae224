"""Physical-plan checks: filters and column pruning reach the scan, batch operators stay in the
JVM, rankings limit per task before the shuffle, and no window runs over one whole key."""

import re

from eventscope.plans import clickstream, logins, orders


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    mode = df.sparkSession.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_hot_items_pushes_filters_and_prunes_columns(spark, sf001):
    text = formatted(clickstream.hot_items(spark, sf001))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", text).group(1)
    assert "IsNotNull(item_id)" in pushed and "IsNotNull(epoch_s)" in pushed
    read = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert "user_id" not in read and "category_id" not in read


def test_batch_operators_use_no_python(spark, sf001):
    for df in (clickstream.hot_items(spark, sf001), logins.login_failure_pattern(logins.read_login_events(spark, sf001)),
               orders.order_outcomes(orders.read_order_events(spark, sf001)), logins.login_fail_bursts(spark, sf001)):
        text = plan(df)
        assert "Python" not in text and "ArrowEval" not in text


def test_sequences_under_a_time_limit_scan_once_and_join_nothing(spark, sf001):
    for df in (logins.login_failure_pattern(logins.read_login_events(spark, sf001)),
               orders.order_outcomes(orders.read_order_events(spark, sf001))):
        text = plan(df)
        assert text.count("FileScan") == 1 and "Join" not in text


def test_alerts_in_arrival_order_scan_once_and_join_nothing(spark, sf001):
    for rows_per_bucket in (50, 1_000_000):
        text = plan(logins.login_failure_alerts(logins.read_login_events(spark, sf001), rows_per_bucket=rows_per_bucket))
        assert text.count("FileScan") == 1 and "Join" not in text


def test_orphan_payments_join_only_first_creations(spark, sf001):
    text = plan(orders.orphan_payments(spark, sf001))
    assert text.count("FileScan") == 2 and len(re.findall(r"Join ", text)) == 1


def test_approximate_rankings_limit_before_the_shuffle(spark, sf001):
    assert "row_number(), 1000, Partial" in plan(clickstream.approx_hot_items(spark, sf001))


def test_sequence_windows_are_split_by_bucket(spark, sf001):
    text = formatted(logins.login_failure_pattern(logins.read_login_events(spark, sf001)))
    windows = re.findall(r"\(\d+\) Window\nInput.*\nArguments: \[.*?\], \[(.*?)\]", text)
    assert windows and all("__bucket" in w for w in windows)
    text = formatted(orders.order_outcomes(orders.read_order_events(spark, sf001)))
    windows = re.findall(r"\(\d+\) Window\nInput.*\nArguments: \[.*?\], \[(.*?)\]", text)
    assert windows and all("__bucket" in w for w in windows)
