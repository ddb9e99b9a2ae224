"""DataFrame -> DataFrame building blocks shared by the batch and streaming jobs."""

from eventscope.operators.bursts import bursts
from eventscope.operators.heavy_hitters import approx_top_n_per_window
from eventscope.operators.ordering import with_prior_max
from eventscope.operators.reports import item_leaderboard, url_leaderboard
from eventscope.operators.sequences import (
    attach_next_target,
    heavy_key_ranges,
    match_adjacent,
    match_followed_by,
    range_buckets,
    time_buckets,
)
from eventscope.operators.topn import top_n, top_n_by_count
from eventscope.operators.windows import windowed_counts

__all__ = [
    "bursts",
    "approx_top_n_per_window",
    "with_prior_max",
    "item_leaderboard",
    "url_leaderboard",
    "attach_next_target",
    "heavy_key_ranges",
    "match_adjacent",
    "match_followed_by",
    "range_buckets",
    "time_buckets",
    "top_n",
    "top_n_by_count",
    "windowed_counts",
]
