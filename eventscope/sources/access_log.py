"""Web access-log ingest: ``ip - user dd/MM/yyyy:HH:mm:ss offset method url [extra fields]``.

Lines are split at every single space, so a doubled space makes an empty field and shifts the
rest. Fields 1, 3, 4, 6 and 7 (counting from 1) are ip, user name, time, method and URL; the zone
offset and trailing fields are ignored and the time is read as UTC. Texts are kept exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventscope.functions.text import field, once, with_fields
from eventscope.functions.time import parse_log_time_utc

ACCESS_LOG_FIELDS = 7


def parse_access_log_lines(lines: DataFrame, line: str = "line", seq: str = "seq") -> DataFrame:
    """Parse every line; returns seq, line, ip, user_name, ts, method, url and ``reason``."""
    lines = with_fields(lines, line, " ", ACCESS_LOG_FIELDS, F.col(seq).alias("seq"), F.col(line).alias("line"))
    parts, ts = F.col("parts"), F.col("ts")
    lines = lines.select("*", once(parse_log_time_utc(field(parts, 3))).alias("ts"))
    reason = F.when(F.coalesce(F.size(parts), F.lit(-1)) < ACCESS_LOG_FIELDS, F.lit("fields")).when(
        ts.isNull(), F.lit("time")
    )
    return lines.select(
        "seq",
        "line",
        field(parts, 0).alias("ip"),
        field(parts, 2).alias("user_name"),
        "ts",
        field(parts, 5).alias("method"),
        field(parts, 6).alias("url"),
        reason.alias("reason"),
    )


def access_log_good(parsed: DataFrame) -> DataFrame:
    """Typed requests: seq, ip, user_name, ts, method, url."""
    return parsed.where(F.col("reason").isNull()).select("seq", "ip", "user_name", "ts", "method", "url")


def access_log_bad(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: seq, line, reason ('fields' or 'time')."""
    return parsed.where(F.col("reason").isNotNull()).select("seq", "line", "reason")


def require_all_good(parsed: DataFrame) -> DataFrame:
    """Strict mode: fail the query on the first bad line instead of quarantining it."""
    return parsed.withColumn(
        "reason",
        F.when(
            F.col("reason").isNotNull(),
            F.raise_error(F.concat(F.lit("bad access-log line at seq "), F.col("seq").cast("string"),
                                   F.lit(": "), F.col("reason"))),
        ).cast("string"),
    )
