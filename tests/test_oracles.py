"""Every batch query equals its DuckDB statement, column names and values, on data with nulls,
repeated rows and repeated keys, and on the smallest generated scale."""

import pytest

from oracle import assert_same
from registry import oracle_pairs

PAIRS = oracle_pairs()


def test_every_module_query_has_an_oracle():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_oracle_on_odd_rows(spark, odd, name, fn, sql):
    assert_same(fn(spark, odd), sql, odd)


@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_oracle_smallest_scale(spark, data_dir, name, fn, sql):
    import os

    tables = os.path.join(data_dir, "sf0.001")
    assert_same(fn(spark, tables), sql, tables)
