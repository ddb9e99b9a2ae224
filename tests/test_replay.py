"""A stored table replayed in steps of arrival against answers written out by hand."""

import os
import uuid

from pyspark.sql import functions as F

from eventscope.sources.sinks import work_root
from eventscope.sources.tables import LINES_SCHEMA, SEQ_PER_DAY
from eventscope.streaming import replay as replays
from eventscope.streaming.late import late_rows, stream_replay_hot_items
from eventscope.streaming.replay import replay

QUARTER = SEQ_PER_DAY // 4
T0 = 1_000_000_200  # a multiple of five minutes

# Made-up clickstream lines by arrival step. Event time reaches T0 + 2 h in the first; the second brings a view
# that is too late for every window, one that is late for some, and one in time.
LINES = [
    (0, f"1,10,7,pv,{T0}"), (1, f"1,20,7,pv,{T0 + 60}"), (2, "not,a,line"), (3, f"2,10,7,cart,{T0 + 7200}"),
    (QUARTER, f"3,10,7,pv,{T0 + 120}"), (QUARTER + 1, f"3,30,7,pv,{T0 + 5400}"), (QUARTER + 2, f"3,30,7,pv,{T0 + 7200}"),
]


def test_replay_shows_rankings_and_the_views_they_missed(spark):
    folder = os.path.join(work_root(spark), "eventscope-tests", uuid.uuid4().hex)
    spark.createDataFrame(LINES, LINES_SCHEMA).write.parquet(os.path.join(folder, "behavior_csv.parquet"))
    found = {(r.window_end_ms // 1000 - T0, r.rank): (r.item_id, r.view_count, r.missed_views)
             for r in stream_replay_hot_items(spark, folder).collect()}
    expected = {}
    for end in range(300, 3900, 300):
        if end <= 3600:
            # Both views of the first step; the second view of item 10 comes after these windows have closed.
            expected |= {(end, 1): (10, 1, 1), (end, 2): (20, 1, 0)}
    for end in range(7200, 7200 + 3900, 300):
        # Item 30: its view at T0 + 5400 counts in windows that end from T0 + 7200 on, that at T0 + 7200 in later ones.
        views = (5400 < end <= 9000) + (7200 < end <= 10800)
        if views:
            expected[end, 1] = (30, views, 0)
    assert found == expected


def test_late_rows_name_the_windows_they_miss(spark):
    rows = spark.createDataFrame([(1, 100), (2, 130), (3, 190)], "seq long, t long").select("seq", F.timestamp_seconds("t").alias("ts"))
    found = late_rows(rows, 180_000, 60, 30).orderBy("seq").collect()
    # Windows of 60 s ending every 30 s, closed up to 180 s.
    assert [(r.seq, r.missed, r.dropped_from_all) for r in found] == [(1, [120_000, 150_000], True), (2, [150_000, 180_000], True)]


def test_replay_runs_one_stream_whose_triggers_read_only_their_own_rows(spark):
    folder = os.path.join(work_root(spark), "eventscope-tests", uuid.uuid4().hex)
    rows = spark.createDataFrame([(25, "c"), (1, "a"), (12, "b"), (3, "a")], LINES_SCHEMA)
    seen, started = {}, []

    def start(pace, arrived):
        def keep(batch, batch_id):
            found = arrived(batch_id)
            seen[batch_id] = (sorted(r.seq for r in found.collect()), spark.read.parquet(*found.inputFiles()).count())

        started.append(pace)
        return pace.writeStream.foreachBatch(keep).option("checkpointLocation", os.path.join(folder, "checkpoint")).trigger(
            availableNow=True).start()

    replay(rows, 10, os.path.join(folder, "pace"), start)
    assert seen == {0: ([1, 3], 2), 1: ([12], 1), 2: ([25], 1)}
    assert len(started) == 1


def test_many_tasks_can_share_the_rows_of_a_step(spark, monkeypatch):
    folder, files = os.path.join(work_root(spark), "eventscope-tests", uuid.uuid4().hex), []
    monkeypatch.setattr(replays, "ROWS_PER_FILE", 10)
    rows = spark.range(40).selectExpr("id as seq", "'a' as line").coalesce(1)

    def start(pace, arrived):
        return pace.writeStream.foreachBatch(lambda batch, batch_id: files.append(len(arrived(batch_id).inputFiles()))).option(
            "checkpointLocation", os.path.join(folder, "checkpoint")).trigger(availableNow=True).start()

    replay(rows, 30, os.path.join(folder, "pace"), start)
    assert files == [3, 1]
