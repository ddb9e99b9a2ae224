import os
import uuid

from eventscope.cli import main
from eventscope.plans.logins import login_failure_alerts, login_failure_pattern
from eventscope.sources.sinks import read_output, work_root
from eventscope.sources.tables import read_login_events
from eventscope.streaming.jobs import live_results


def test_jobs_from_the_command_line(spark, odd):
    out = os.path.join(work_root(spark), "eventscope-tests", uuid.uuid4().hex)
    paths = main(["hot-items", "--lines", os.path.join(odd, "behavior_csv.parquet"), "--out", out + "/items",
                  "--n", "2"])
    ranked = spark.read.parquet(paths["ranked"])
    assert ranked.count() > 0 and ranked.agg({"rank": "max"}).first()[0] == 2
    paths = main(["login-pattern", "--events", os.path.join(odd, "login_events.parquet"), "--out", out + "/p",
                  "--within", "60", "--per-user"])
    assert spark.read.parquet(paths["matches"]).count() > 0
    paths = main(["order-timeout", "--events", os.path.join(odd, "order_events.parquet"), "--out", out + "/o"])
    assert read_output(spark, paths["outcomes"], "side").count() > 0


def test_streams_from_the_command_line(spark, data_dir, tmp_path):
    events = os.path.join(data_dir, "sf0.001", "login_events.parquet")
    out = str(tmp_path / "streams")
    for _ in range(2):
        main(["stream", "--login-fail", events, "--login-fail-pattern", events, "--out", out, "--set", "login_fail.within=60"])
    found = live_results(spark, out, ["login_fail", "login_fail_pattern"]).groupBy("job").count().collect()
    rows = read_login_events(spark, os.path.join(data_dir, "sf0.001"))
    assert {r.job: r["count"] for r in found} == {
        "login_fail": login_failure_alerts(rows, 60).count(), "login_fail_pattern": login_failure_pattern(rows).count()}
