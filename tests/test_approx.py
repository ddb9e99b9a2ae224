"""Approximate rankings keep exactly the windows of the exact ones and stay within their error
bounds; with a tiny summary size the estimates are inexact and the bounds must still hold."""

import pandas as pd
import pytest

from eventscope.operators.heavy_hitters import approx_top_n_per_window
from eventscope.operators.windows import windowed_counts
from eventscope.plans import clickstream, weblog


def check(approx: pd.DataFrame, exact: pd.DataFrame, key: str, n: int, eps_per_view: float):
    views = exact.groupby("window_end_ms")["c"].sum().rename("V").reset_index()
    distinct = exact.groupby("window_end_ms")[key].nunique().rename("d").reset_index()
    ordered = exact.sort_values(["window_end_ms", "c"], ascending=[True, False]).copy()
    ordered["rank"] = ordered.groupby("window_end_ms").cumcount() + 1
    rth = ordered[["window_end_ms", "rank", "c"]].rename(columns={"c": "rth"})
    assert set(approx["window_end_ms"]) == set(exact["window_end_ms"])
    a = approx.merge(exact.rename(columns={"c": "true"}), on=["window_end_ms", key], how="left")
    a = a.merge(views, on="window_end_ms").merge(distinct, on="window_end_ms")
    a = a.merge(rth, on=["window_end_ms", "rank"], how="left")
    assert a["true"].notna().all()
    eps = a["V"] * eps_per_view
    assert (a["view_count"] <= a["true"]).all() and ((a["true"] - a["view_count"]) <= eps).all()
    assert (a["true"] >= a["rth"] - eps).all()
    per = a.groupby("window_end_ms").agg(rows=("rank", "size"), top=("rank", "max"), d=("d", "first"),
                                         keys=(key, "nunique"))
    assert ((per["rows"] == per["top"]) & (per["rows"] == per["d"].clip(upper=n)) & (per["keys"] == per["rows"])).all()
    a = a.sort_values(["window_end_ms", "rank"])
    assert (a.groupby("window_end_ms")["view_count"].diff().dropna() <= 0).all()


@pytest.mark.parametrize("k", [1000, 4])
def test_approx_hot_items(spark, odd, k):
    views = clickstream.timed_views(clickstream.read_user_actions(spark, odd), "item_id")
    approx = approx_top_n_per_window(views, "item_id", "ts", "60 minutes", "5 minutes", 3, "view_count", k)
    exact = windowed_counts(views, ["item_id"], "ts", "60 minutes", "5 minutes", "c").toPandas()
    check(approx.toPandas(), exact, "item_id", 3, 1 / (k + 1))


def test_approx_hot_urls(spark, odd):
    reqs = weblog.requests(spark, odd)
    approx = weblog.approx_hot_urls(spark, odd).toPandas()
    exact = windowed_counts(reqs, ["url"], "ts", "1 minute", "5 seconds", "c").toPandas()
    check(approx, exact, "url", 5, 1 / 1001)
