"""Clickstream CSV ingest: ``user,item,category,behavior,epoch_seconds`` with no header or quoting.

Each line is split at every comma; the first five fields are trimmed of characters at or below
U+0020 and later fields are ignored. A line is good when it has five fields, the user, item and
seconds are signed 64-bit decimal integers and the category a signed 32-bit one. Bad lines keep
the first reason found so that they can be quarantined instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventscope.functions.text import field, strict_int, strict_long, strip_ascii_controls, with_fields
from eventscope.functions.time import epoch_seconds_to_ts

CLICKSTREAM_FIELDS = 5


def parse_clickstream_lines(lines: DataFrame, line: str = "line", seq: str = "seq") -> DataFrame:
    """Parse every line; returns seq, line, the typed fields, ts and ``reason`` (null when good)."""
    lines = with_fields(lines, line, ",", CLICKSTREAM_FIELDS, F.col(seq).alias("seq"), F.col(line).alias("line"))
    parts = F.col("parts")
    raw = [field(parts, i) for i in range(CLICKSTREAM_FIELDS)]
    user_id = strict_long(raw[0])
    item_id = strict_long(raw[1])
    category_id = strict_int(raw[2])
    epoch_s = strict_long(raw[4])
    reason: Column = (
        F.when(F.coalesce(F.size(parts), F.lit(-1)) < CLICKSTREAM_FIELDS, F.lit("fields"))
        .when(user_id.isNull(), F.lit("user_id"))
        .when(item_id.isNull(), F.lit("item_id"))
        .when(category_id.isNull(), F.lit("category_id"))
        .when(epoch_s.isNull(), F.lit("epoch_s"))
    )
    return lines.select(
        "seq",
        "line",
        user_id.alias("user_id"),
        item_id.alias("item_id"),
        category_id.alias("category_id"),
        strip_ascii_controls(raw[3]).alias("behavior"),
        epoch_s.alias("epoch_s"),
        epoch_seconds_to_ts(epoch_s).alias("ts"),
        reason.alias("reason"),
    )


def clickstream_good(parsed: DataFrame) -> DataFrame:
    """Typed user actions from parsed lines: seq, user_id, item_id, category_id, behavior, ts."""
    return parsed.where(F.col("reason").isNull()).select(
        "seq", "user_id", "item_id", "category_id", "behavior", "ts"
    )


def clickstream_bad(parsed: DataFrame) -> DataFrame:
    """Quarantine rows from parsed lines: seq, line, reason."""
    return parsed.where(F.col("reason").isNotNull()).select("seq", "line", "reason")


def require_all_good(parsed: DataFrame) -> DataFrame:
    """Strict mode: fail the query on the first bad line instead of quarantining it."""
    return parsed.withColumn(
        "reason",
        F.when(
            F.col("reason").isNotNull(),
            F.raise_error(F.concat(F.lit("bad clickstream line at seq "), F.col("seq").cast("string"),
                                   F.lit(": "), F.col("reason"))),
        ).cast("string"),
    )
