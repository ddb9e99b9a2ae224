"""Time column helpers. None of them depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest magnitude of epoch seconds that a Spark timestamp (microseconds in a long) can hold.
_MAX_TIMESTAMP_SECONDS = 9_223_372_036_854

# dd/MM/yyyy:HH:mm:ss with two-digit day, month, hour, minute, second and a four-digit year.
LOG_TIME_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds_to_ts(c: Column | str) -> Column:
    """Epoch seconds (bigint) to a timestamp; null when out of the timestamp range."""
    c = _col(c)
    return F.when(c.between(-_MAX_TIMESTAMP_SECONDS, _MAX_TIMESTAMP_SECONDS), F.timestamp_seconds(c))


def ts_to_epoch_ms(c: Column | str) -> Column:
    """Timestamp to epoch milliseconds (bigint)."""
    return F.unix_millis(_col(c))


def window_end_ms(window: Column | str = "window") -> Column:
    """The end of a ``F.window`` struct in epoch milliseconds: the label of a window."""
    w = _col(window)
    return F.unix_millis(w.getField("end"))


def hour_start(epoch_s: Column | str) -> Column:
    """Start of the UTC hour holding ``epoch_s``, as a timestamp."""
    c = _col(epoch_s)
    return epoch_seconds_to_ts(F.floor(c / 3600) * 3600)


def parse_log_time_utc(text: Column | str) -> Column:
    """Strictly parse ``dd/MM/yyyy:HH:mm:ss`` as a UTC timestamp; null unless it names a real instant.

    The shape is checked by a pattern first, so month names, one-digit days, brackets, hour 24 and
    second 60 are rejected; the calendar check (day 32, 30 February) is done by casting the date.
    """
    t = _col(text)
    day = F.concat_ws("-", F.substring(t, 7, 4), F.substring(t, 4, 2), F.substring(t, 1, 2)).try_cast("date")
    hour, minute, second = (F.substring(t, pos, 2).try_cast("int") for pos in (12, 15, 18))
    seconds = F.unix_date(day).cast("bigint") * 86400 + hour * 3600 + minute * 60 + second
    return F.when(t.rlike(LOG_TIME_PATTERN), F.timestamp_seconds(seconds))


def epoch_ms_to_utc_text(ms: Column | str) -> Column:
    """Format whole-second epoch milliseconds as ``yyyy-MM-dd HH:mm:ss.0`` in UTC.

    This is how a JVM timestamp prints a whole second. Built from date arithmetic so that the
    session time zone plays no part.
    """
    c = _col(ms)
    secs = F.floor(c / 1000)
    day = F.floor(secs / 86400)
    sod = secs - day * 86400
    hh = F.lpad(F.floor(sod / 3600).cast("string"), 2, "0")
    mi = F.lpad(F.floor((sod % 3600) / 60).cast("string"), 2, "0")
    ss = F.lpad((sod % 60).cast("string"), 2, "0")
    date = F.date_from_unix_date(day.cast("int")).cast("string")
    return F.concat(date, F.lit(" "), hh, F.lit(":"), mi, F.lit(":"), ss, F.lit(".0"))
