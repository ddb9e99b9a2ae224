"""Window counts made from runs equal those of rows that are fanned out to every window."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventscope.operators.topn import best_of, top_n_by_count, top_n_of_spans
from eventscope.operators.windows import sliding_spans, spans_of_runs, window_runs, windowed_counts
from eventscope.plans.common import ranked_windows


@pytest.mark.parametrize("size,slide", [("60 seconds", "5 seconds"), ("60 seconds", "25 seconds")])
def test_counts_from_runs_equal_those_of_fanned_out_rows(spark, size, slide):
    rows = [(k, t) for k, t in zip(["a", "b", None, "a", "a", "b"] * 20, range(-300, 900, 10))] + [("a", 7), ("a", 7), ("c", None)]
    df = spark.createDataFrame(rows, "key string, t long").select("key", F.timestamp_seconds("t").alias("ts"))
    expected = df.groupBy(F.window("ts", size, slide).alias("w"), "key").count().select(F.unix_millis("w.end"), "key", "count")
    found = windowed_counts(df, ["key"], "ts", size, slide, "n")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    assert window_runs(df, ["key"], "ts", size, slide).count() <= len(rows)


@pytest.mark.parametrize("groups", [[], ["g"]])
def test_rankings_from_spans_equal_those_of_all_counts(spark, groups):
    # Rows made up for the test: keys that stay over many periods, ties, a null key and a null group.
    rows = [(g, k, t * 7 + len(k or "")) for t in range(-100, 400) for g, k in [("x", "a"), ("y", "é"), ("x", "b"), (None, None), ("x", "c")]
            if t % (2 + len(k or "abc") + (k == "c")) == 0]
    df = spark.createDataFrame(rows, "g string, key string, t long").select("g", "key", F.timestamp_seconds("t").alias("ts"))
    counts = df.groupBy(F.unix_millis(F.window("ts", "60 seconds", "5 seconds")["end"]).alias("window_end_ms"), *groups, "key").agg(
        F.count("*").alias("n"))
    expected = top_n_by_count(counts, ["window_end_ms", *groups], "key", "n", 2).select("window_end_ms", *groups, "rank", "key", "n")
    spans = sliding_spans(df, [*groups, "key"], "ts", "60 seconds", "5 seconds", "n")
    for found in (ranked_windows(df, "key", "n", "60 seconds", "5 seconds", 2, groups), top_n_of_spans(spans, groups, "key", "n", 2)):
        assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_ranking_drops_rows_before_they_are_sorted_by_window(spark):
    df = spark.range(3000).select(F.col("id").alias("key"), F.timestamp_seconds(F.lit(0)).alias("ts"))
    spans = sliding_spans(df, ["key"], "ts", "60 seconds", "5 seconds", "n")
    tasks = spans.rdd.getNumPartitions()
    ranked = top_n_of_spans(spans, [], "key", "n", 3)
    assert ranked.count() == 36
    assert tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = pa.Table.from_pandas(spans.toPandas(), preserve_index=False)
    assert len(best_of(table, [], "key", "n", 3)) == 36


def test_rows_are_dealt_out_before_they_are_grouped(spark, capsys):
    df = spark.range(10).select(F.col("id").alias("key"), F.timestamp_seconds("id").alias("ts"))
    window_runs(df, ["key"], "ts", "60 seconds", "5 seconds").explain()
    plan = capsys.readouterr().out
    # The task that reads a file must not hold its rows in a table of groups.
    assert plan.count("Exchange") == 1 and plan.rindex("Exchange") > plan.rindex("HashAggregate")


def test_runs_are_shuffled_before_they_become_two_edges(spark, capsys):
    runs = spark.createDataFrame([("a", 60_000, 90_000, 2)], "key string, first_ms long, last_ms long, n long")
    spans = spans_of_runs(runs, ["key"], F.lit(5000).cast("long"), "n")
    spans.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Expand" not in plan
    assert [(r.first_ms, r.last_ms, r.n) for r in spans.collect()] == [(60_000, 90_000, 2)]
