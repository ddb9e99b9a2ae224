"""Text column helpers: trimming, field access and strict integer parsing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020: the set that Java's String.trim removes
# (space, tab, carriage return, line feed and the other ASCII control characters).
ASCII_CONTROLS_AND_SPACE = "".join(chr(c) for c in range(0x21))

# Spark's casts also pass over this character, DEL, around a number.
DELETE = "\x7f"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ascii_controls(c: Column | str) -> Column:
    """Remove leading and trailing characters at or below U+0020 (tabs, CR, LF, spaces...)."""
    return F.btrim(_col(c), F.lit(ASCII_CONTROLS_AND_SPACE))


def field(parts: Column, index: int) -> Column:
    """The 0-based ``index``-th element of a split result, or null when the line is short."""
    return F.get(parts, index)


def once(value: Column) -> Column:
    """``value`` as a generated column, which is worked out once for each row and not again wherever it is used."""
    return F.explode(F.array(value))


def with_fields(lines: DataFrame, line: str, separator: str, fields: int, *others: Column) -> DataFrame:
    """``others`` and ``parts``: the first ``fields`` fields of every line, then the rest of it as one."""
    return lines.select(*others, once(F.split(F.col(line), separator, fields + 1)).alias("parts"))


def _strict(c: Column | str, kind: str) -> Column:
    c = _col(c)
    return F.when(~F.contains(c, F.lit(DELETE)), c.try_cast(kind))


def strict_long(c: Column | str) -> Column:
    """Parse a signed 64-bit decimal integer with nothing but characters at or below U+0020 around it; null for
    anything else (no inner spaces, dots or overflow)."""
    return _strict(c, "bigint")


def strict_int(c: Column | str) -> Column:
    """Like :func:`strict_long` for a signed 32-bit integer."""
    return _strict(c, "int")
