"""Column expressions shared by the sources and operators; all run inside the JVM."""

from eventscope.functions.text import strip_ascii_controls, strict_int, strict_long, field
from eventscope.functions.time import (
    epoch_seconds_to_ts,
    ts_to_epoch_ms,
    window_end_ms,
    epoch_ms_to_utc_text,
    parse_log_time_utc,
    hour_start,
)

__all__ = [
    "strip_ascii_controls",
    "strict_int",
    "strict_long",
    "field",
    "epoch_seconds_to_ts",
    "ts_to_epoch_ms",
    "window_end_ms",
    "epoch_ms_to_utc_text",
    "parse_log_time_utc",
    "hour_start",
]
