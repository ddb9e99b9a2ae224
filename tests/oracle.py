"""Helpers to compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["user_actions", "behavior_csv", "access_log", "login_events", "order_events"]


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is not None else v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    cols = df.columns
    pdf = pd.DataFrame([list(r) for r in rows], columns=cols) if rows else pd.DataFrame(columns=cols)
    for c in cols:
        if pdf[c].dtype == object:
            pdf[c] = pdf[c].map(lambda x: pd.Timestamp(x) if hasattr(x, "tzinfo") and hasattr(x, "hour") else x)
    return cols, rows_of(pdf, cols)


def assert_same(df, sql: str, tables_dir: str) -> int:
    cols, got = spark_rows(df)
    con = duckdb_over(tables_dir)
    exp_pdf = con.execute(sql).df()
    assert list(exp_pdf.columns) == cols, (list(exp_pdf.columns), cols)
    exp = rows_of(exp_pdf, cols)
    if got != exp:
        sg, se = set(got), set(exp)
        only_spark = list(sg - se)[:5]
        only_duck = list(se - sg)[:5]
        raise AssertionError(
            f"{len(got)} spark rows vs {len(exp)} oracle rows; only in spark: {only_spark}; only in oracle: {only_duck}"
        )
    return len(got)
