"""Plain text files read as line tables feed the same parsers."""

import os
import re
import uuid

from pyspark.sql import functions as F

from eventscope.functions.text import strict_int, strict_long
from eventscope.functions.time import parse_log_time_utc
from eventscope.plans.clickstream_lines import hot_items_from_lines
from eventscope.sources.access_log import access_log_good, parse_access_log_lines
from eventscope.sources.sinks import work_root
from eventscope.sources.tables import LINES_SCHEMA
from eventscope.sources.text import read_text_lines
from eventscope.streaming.landing import read_landed, start_landing


def test_text_files_to_ranked_items(spark):
    folder = os.path.join(work_root(spark), "eventscope-tests", uuid.uuid4().hex)
    # Made-up clickstream lines: three views of item 10 and one of item 20, one header line.
    text = "user,item,category,behavior,ts\n1,10,7,pv,1511658000\n2,10,7,pv,1511658010\n3,10,7,pv,1511658020\n" \
           "1,20,7,pv,1511658030\n"
    spark.createDataFrame([(text.rstrip("\n"),)], "value string").coalesce(1).write.text(folder)
    lines = read_text_lines(spark, folder)
    assert lines.count() == 5 and lines.select("seq").distinct().count() == 5
    top = hot_items_from_lines(lines).where("window_end_ms = 1511658300000").orderBy("rank").collect()
    assert [(r.item_id, r.view_count) for r in top] == [(10, 3), (20, 1)]


def test_landing_keeps_every_line_in_order_over_pieces_triggers_and_restarts(spark):
    root = os.path.join(work_root(spark), "eventscope-tests", uuid.uuid4().hex)
    folder, table, state = (os.path.join(root, d) for d in ("in", "lines", "state"))
    before, expected = spark.conf.get("spark.sql.files.maxPartitionBytes"), []
    # Small pieces, so that several tasks read one file.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        for arrival in ("day-1", "day-2"):
            for name in ("b", "a", "c"):
                # Made-up lines: repeated and empty ones, with carriage returns, tabs and spaces at their ends.
                lines = [f"{arrival} {name} {i // 2}" + ("\r", "\t ", "")[i % 3] for i in range(7_000)] + ["", "\r", ""]
                spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(
                    os.path.join(folder, arrival, name))
            expected += [f"{arrival} {name} {i // 2}" + ("\r", "\t ", "")[i % 3] if i < 7_000 else ("", "\r", "")[i - 7_000]
                         for name in ("a", "b", "c") for i in range(7_003)]
            for _ in range(2):
                start_landing(spark, folder, table, state).awaitTermination()
            found = read_landed(spark, table).orderBy("seq").collect()
            assert [r.line for r in found] == expected
            assert len({r.seq for r in found}) == len(expected)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_numbers_have_only_control_characters_and_spaces_around_them(spark):
    # Made-up fields: every character of the first code pages before, after and within a number.
    texts = [t for c in map(chr, range(0x2100)) for t in (c, f"{c}5", f"5{c}", f"5{c}5")]
    texts += ["", "+", "+-5", "1.0", "0x5", "5L", "1e3", f" {2**31 - 1}", f"{2**31}", f"-{2**63}\r", f"{2**63}", "00000000000000000000005"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", strict_long("t").alias("long"), strict_int("t").alias("int"))

    def number(text, bits):
        inner = text.strip("".join(map(chr, range(0x21))))
        value = int(inner) if re.fullmatch("[+-]?[0-9]+", inner) else None
        return value if value is not None and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None

    assert [r for r in found.collect() if (r.long, r.int) != (number(r.t, 64), number(r.t, 32))] == []


def test_log_times_are_real_instants(spark):
    good = {"31/12/9999:23:59:59": 253402300799, "29/02/2028:00:00:00": 1835395200, "01/01/1970:00:00:01": 1, "19/01/2038:03:14:08": 2**31}
    bad = ["29/02/2026:00:00:00", "32/01/2026:00:00:00", "01/13/2026:00:00:00", "00/01/2026:00:00:00", "01/01/2026:24:00:00",
           "01/01/2026:00:60:00", "01/01/2026:00:00:60", "1/01/2026:00:00:00", "01/01/2026:00:00:00 ", "01/01/2026:00:00:00\n", ""]
    texts = spark.createDataFrame([(t,) for t in [*good, *bad]], "t string")
    found = {r.t: r.s for r in texts.select("t", F.unix_seconds(parse_log_time_utc("t")).alias("s")).collect()}
    assert found == good | dict.fromkeys(bad)


def test_the_time_of_a_log_line_is_worked_out_once(spark):
    lines = spark.createDataFrame([(1, "1.2.3.4 - - 02/06/2026:00:00:01 +0000 GET /a")], LINES_SCHEMA)
    requests = access_log_good(parse_access_log_lines(lines)).where("ts is not null")
    plan = requests._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 1
