"""Running maxima over a global arrival order, for lateness: the greatest event time among all rows
that arrived before each row.

A global ``Window.orderBy(seq)`` would run in a single task. Instead arrival positions are cut into
equal-width ranges of about ``rows_per_bucket`` rows; the running maximum is computed within each
range in parallel, and the maximum of all earlier ranges comes from a table with one row per range,
small enough for a single ordered window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventscope.operators.sequences import range_buckets

_BUCKET = "__range"


def with_prior_max(
    df: DataFrame,
    order: str,
    value: str,
    out: str,
    rows_per_bucket: int = 1_000_000,
    sized_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``out`` = max of ``value`` over rows with a smaller ``order`` (null for the first row).

    ``order`` must be unique and non-null. Ranges are sized from ``sized_from`` (default ``df``): pass
    the raw table when ``df`` is derived from it by costly steps, so sizing reads one column only.
    """
    base = df.withColumn(_BUCKET, range_buckets(sized_from if sized_from is not None else df, order, rows_per_bucket))
    before = Window.partitionBy(_BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = base.withColumn("__local", F.max(value).over(before))

    per_range = base.groupBy(_BUCKET).agg(F.max(value).alias("__range_max"))
    earlier = per_range.select(
        _BUCKET,
        F.max("__range_max").over(Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)).alias("__earlier"),
    )
    joined = local.join(earlier, on=[_BUCKET], how="left")
    return joined.withColumn(out, F.greatest("__local", "__earlier")).drop("__local", "__earlier", _BUCKET)
