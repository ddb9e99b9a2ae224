"""Data-quality building blocks: problem arrays per row and repeat detection without windows.

Repeats are found by grouping on the compared columns (nulls group together) and comparing each
row with its group's smallest id. Grouping is a partial aggregate, so a group of copies holding a
large share of the rows is collapsed map-side; the join back to the rows is an equi-join on the
group key that adaptive execution can split when one key is heavy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventscope.functions.text import strip_ascii_controls


def problems_array(checks: list[tuple[str, Column]]) -> Column:
    """Names of the checks that hold, in the given order; an empty array when none does."""
    tagged = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return F.filter(tagged, lambda x: x.isNotNull())


def odd_text(c: str) -> Column:
    """True when a non-null text differs from itself lower-cased with leading and trailing white
    space (characters at or below U+0020) removed."""
    return F.col(c) != F.lower(strip_ascii_controls(F.col(c)))


def flag_repeats(df: DataFrame, compare: list[str], order: str, out: str = "repeated") -> DataFrame:
    """Add boolean ``out``: some row with a smaller ``order`` has equal ``compare`` columns (nulls equal)."""
    keys = [f"__k{i}" for i in range(len(compare))]
    groups = df.groupBy(*[F.col(c).alias(k) for c, k in zip(compare, keys)])
    firsts = groups.agg(F.min(order).alias("__first"), F.count(F.lit(1)).alias("__n")).where("__n > 1")
    cond = [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(compare, keys)]
    joined = df.join(firsts, cond, "left")
    return joined.select(*df.columns, F.coalesce(F.col(order) > F.col("__first"), F.lit(False)).alias(out))
