"""Pieces shared by the plans: the page-view rule and the sliding-window ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventscope.functions.text import strip_ascii_controls
from eventscope.operators.topn import top_n_by_count
from eventscope.operators.windows import windowed_counts

PAGE_VIEW = "pv"

# Trim of characters at or below U+0020 in DuckDB's regular-expression dialect, for the oracles.
SQL_TRIM = r"regexp_replace({c}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def is_page_view(behavior: str = "behavior") -> Column:
    """True when the behavior, trimmed of characters at or below U+0020, is exactly ``pv`` (case matters)."""
    return strip_ascii_controls(F.col(behavior)) == F.lit(PAGE_VIEW)


def ranked_windows(
    df: DataFrame,
    key: str,
    count_name: str,
    size: str,
    slide: str | None,
    n: int,
    groups: list[str] | None = None,
    ts: str = "ts",
) -> DataFrame:
    """Count rows per window, ``groups`` and ``key``; keep the top ``n`` keys of each window and group.

    Returns ``window_end_ms, *groups, rank, key, count_name``.
    """
    groups = groups or []
    counts = windowed_counts(df, [*groups, key], ts, size, slide, count_name)
    ranked = top_n_by_count(counts, ["window_end_ms", *groups], key, count_name, n)
    return ranked.select("window_end_ms", *groups, "rank", key, count_name)
