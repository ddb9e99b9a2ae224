"""Clickstream analytics over the typed ``user_actions`` table: page views, windowed counts and the
hot-item, hot-category, hot-user and per-behavior rankings.

All windowed queries use epoch-aligned sliding windows ``[end - size, end)``; the default is one
hour sliding by five minutes, so every action counts in 12 windows. Rankings order by count
descending, then key ascending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventscope.functions.text import strip_ascii_controls
from eventscope.functions.time import epoch_seconds_to_ts, hour_start
from eventscope.operators.heavy_hitters import approx_top_n_per_window
from eventscope.operators.reports import item_leaderboard
from eventscope.operators.windows import windowed_counts
from eventscope.plans.common import SQL_TRIM, is_page_view, ranked_windows
from eventscope.sources.tables import read_user_actions

HOUR, FIVE_MIN = "60 minutes", "5 minutes"


def with_ts(actions: DataFrame) -> DataFrame:
    return actions.withColumn("ts", epoch_seconds_to_ts("epoch_s"))


def page_views_of(actions: DataFrame) -> DataFrame:
    """Page-view rows of a typed clickstream, behavior normalised to ``pv``; other columns as stored."""
    return actions.where(is_page_view("behavior")).select(
        "user_id", "item_id", "category_id", F.lit("pv").alias("behavior"), "epoch_s"
    )


def timed_views(actions: DataFrame, *required: str) -> DataFrame:
    """Page views with an event time and the ``required`` columns present."""
    cond = is_page_view("behavior") & F.col("epoch_s").isNotNull()
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return with_ts(actions.where(cond))


def hot_items_of(actions: DataFrame, size: str = HOUR, slide: str | None = FIVE_MIN, n: int = 3) -> DataFrame:
    """Top ``n`` items by page views per window: window_end_ms, rank, item_id, view_count."""
    return ranked_windows(timed_views(actions, "item_id"), "item_id", "view_count", size, slide, n)


# ---------------------------------------------------------------------------------------------
# Queries over user_actions


def page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page-view actions only; repeated rows stay repeated and nulls are kept."""
    return page_views_of(read_user_actions(spark, tables_dir))


PAGE_VIEWS_SQL = f"""
SELECT user_id, item_id, category_id, 'pv' AS behavior, epoch_s
FROM user_actions WHERE {SQL_TRIM.format(c='behavior')} = 'pv'
"""


def top_items_overall(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most viewed items over the whole clickstream; time plays no part.

    ``orderBy().limit()`` is planned as a per-task top-n followed by a merge of those few rows, so
    no task ever sorts all items.
    """
    views = read_user_actions(spark, tables_dir).where(is_page_view("behavior") & F.col("item_id").isNotNull())
    counts = views.groupBy("item_id").agg(F.count(F.lit(1)).alias("view_count"))
    top = counts.orderBy(F.col("view_count").desc(), F.col("item_id").asc()).limit(n)
    spec = Window.orderBy(F.col("view_count").desc(), F.col("item_id").asc())
    return top.select(F.row_number().over(spec).alias("rank"), "item_id", "view_count")


TOP_ITEMS_OVERALL_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY view_count DESC, item_id) AS INTEGER) AS rank, item_id, view_count
FROM (SELECT item_id, count(*) AS view_count FROM user_actions
      WHERE {SQL_TRIM.format(c='behavior')} = 'pv' AND item_id IS NOT NULL GROUP BY item_id)
QUALIFY rank <= 10
"""


def item_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views per item in every hour-long window sliding by five minutes."""
    views = timed_views(read_user_actions(spark, tables_dir), "item_id")
    return windowed_counts(views, ["item_id"], "ts", HOUR, FIVE_MIN, "view_count")


def _sliding_sql(key_cols: str, where: str, count_name: str, slide_s: int = 300, n_windows: int = 12,
                 table: str = "user_actions", time: str = "epoch_s") -> str:
    return f"""
SELECT ({time} // {slide_s} + i) * {slide_s * 1000} AS window_end_ms, {key_cols}, count(*) AS {count_name}
FROM {table}, range(1, {n_windows + 1}) t(i)
WHERE {where}
GROUP BY ALL
"""


def _ranked_sql(counts_sql: str, partition: str, key: str, count_name: str, n: int, cols: str) -> str:
    return f"""
SELECT {cols} FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY {partition} ORDER BY {count_name} DESC, {key}) AS INTEGER) AS rank
  FROM ({counts_sql}) c) r
WHERE rank <= {n}
"""


_PV = f"{SQL_TRIM.format(c='behavior')} = 'pv' AND epoch_s IS NOT NULL"

ITEM_WINDOW_COUNTS_SQL = _sliding_sql("item_id", f"{_PV} AND item_id IS NOT NULL", "view_count")


def hot_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three items by page views per hour-long window sliding by five minutes."""
    return hot_items_of(read_user_actions(spark, tables_dir))


HOT_ITEMS_SQL = _ranked_sql(
    ITEM_WINDOW_COUNTS_SQL, "window_end_ms", "item_id", "view_count", 3, "window_end_ms, rank, item_id, view_count"
)


def hot_items_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three items per day-long window sliding by six hours (each view in four windows)."""
    return hot_items_of(read_user_actions(spark, tables_dir), "1 day", "6 hours", 3)


HOT_ITEMS_DAILY_SQL = _ranked_sql(
    _sliding_sql("item_id", f"{_PV} AND item_id IS NOT NULL", "view_count", 21600, 4),
    "window_end_ms", "item_id", "view_count", 3, "window_end_ms, rank, item_id, view_count",
)


def hot_items_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three items per calendar hour (tumbling windows)."""
    return hot_items_of(read_user_actions(spark, tables_dir), "1 hour", None, 3)


HOT_ITEMS_HOURLY_SQL = _ranked_sql(
    _sliding_sql("item_id", f"{_PV} AND item_id IS NOT NULL", "view_count", 3600, 1),
    "window_end_ms", "item_id", "view_count", 3, "window_end_ms, rank, item_id, view_count",
)


def hot_items_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One leaderboard text per window of :func:`hot_items`."""
    return item_leaderboard(hot_items(spark, tables_dir))


HOT_ITEMS_REPORT_SQL = f"""
SELECT window_end_ms,
       '时间：' || window_end_ms || chr(10) ||
       string_agg(rank || ':商品ID=' || item_id || '浏览量=' || view_count || chr(10), '' ORDER BY rank) AS report
FROM ({HOT_ITEMS_SQL}) h GROUP BY window_end_ms
"""


def hot_items_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three items within each category per hour-long window sliding by five minutes."""
    views = timed_views(read_user_actions(spark, tables_dir), "item_id", "category_id")
    return ranked_windows(views, "item_id", "view_count", HOUR, FIVE_MIN, 3, groups=["category_id"])


HOT_ITEMS_PER_CATEGORY_SQL = _ranked_sql(
    _sliding_sql("category_id, item_id", f"{_PV} AND item_id IS NOT NULL AND category_id IS NOT NULL", "view_count"),
    "window_end_ms, category_id", "item_id", "view_count", 3,
    "window_end_ms, category_id, rank, item_id, view_count",
)


def category_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views per category in every hour-long window sliding by five minutes."""
    views = timed_views(read_user_actions(spark, tables_dir), "category_id")
    return windowed_counts(views, ["category_id"], "ts", HOUR, FIVE_MIN, "view_count")


CATEGORY_WINDOW_COUNTS_SQL = _sliding_sql("category_id", f"{_PV} AND category_id IS NOT NULL", "view_count")


def hot_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three categories by page views per hour-long window sliding by five minutes."""
    views = timed_views(read_user_actions(spark, tables_dir), "category_id")
    return ranked_windows(views, "category_id", "view_count", HOUR, FIVE_MIN, 3)


HOT_CATEGORIES_SQL = _ranked_sql(
    CATEGORY_WINDOW_COUNTS_SQL, "window_end_ms", "category_id", "view_count", 3,
    "window_end_ms, rank, category_id, view_count",
)


def _trimmed_behavior(actions: DataFrame, *required: str) -> DataFrame:
    cond = F.col("behavior").isNotNull() & F.col("epoch_s").isNotNull()
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return with_ts(actions.where(cond).withColumn("behavior", strip_ascii_controls("behavior")))


def behavior_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actions per trimmed behavior (case kept) in every hour-long window sliding by five minutes."""
    rows = _trimmed_behavior(read_user_actions(spark, tables_dir))
    return windowed_counts(rows, ["behavior"], "ts", HOUR, FIVE_MIN, "event_count")


_TB = SQL_TRIM.format(c="behavior")

BEHAVIOR_WINDOW_COUNTS_SQL = _sliding_sql(
    f"{_TB} AS behavior", "behavior IS NOT NULL AND epoch_s IS NOT NULL", "event_count"
)


def hot_items_by_behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three items per behavior type per hour-long window sliding by five minutes."""
    rows = _trimmed_behavior(read_user_actions(spark, tables_dir), "item_id")
    return ranked_windows(rows, "item_id", "event_count", HOUR, FIVE_MIN, 3, groups=["behavior"])


HOT_ITEMS_BY_BEHAVIOR_SQL = _ranked_sql(
    _sliding_sql(f"{_TB} AS behavior, item_id",
                 "behavior IS NOT NULL AND epoch_s IS NOT NULL AND item_id IS NOT NULL", "event_count"),
    "window_end_ms, behavior", "item_id", "event_count", 3, "window_end_ms, behavior, rank, item_id, event_count",
)


def hot_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most active users per hour-long window sliding by five minutes, any behavior."""
    rows = with_ts(read_user_actions(spark, tables_dir).where(F.col("epoch_s").isNotNull()))
    return ranked_windows(rows, "user_id", "event_count", HOUR, FIVE_MIN, 5)


HOT_USERS_SQL = _ranked_sql(
    _sliding_sql("user_id", "epoch_s IS NOT NULL", "event_count"), "window_end_ms", "user_id", "event_count", 5,
    "window_end_ms, rank, user_id, event_count",
)


def approx_hot_items(spark: SparkSession, tables_dir: str, k: int = 999) -> DataFrame:
    """Approximate top three items per hour-long window sliding by five minutes.

    Counts are Misra-Gries estimates within ``V / (k + 1)`` of the truth for a window of ``V`` views;
    the windows are exactly those of :func:`hot_items`.
    """
    views = timed_views(read_user_actions(spark, tables_dir), "item_id")
    return approx_top_n_per_window(views, "item_id", "ts", HOUR, FIVE_MIN, 3, "view_count", k)


def page_views_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views and distinct visitors per UTC hour: hour_start, page_views, visitors.

    The distinct count is planned in two aggregation phases, so one busy visitor collapses map-side.
    """
    views = read_user_actions(spark, tables_dir).where(is_page_view("behavior") & F.col("epoch_s").isNotNull())
    return views.groupBy(hour_start("epoch_s").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("page_views"), F.countDistinct("user_id").alias("visitors")
    )


PAGE_VIEWS_HOURLY_SQL = f"""
SELECT to_timestamp((epoch_s // 3600) * 3600)::TIMESTAMP AS hour_start, count(*) AS page_views,
       count(DISTINCT user_id) AS visitors
FROM user_actions WHERE {SQL_TRIM.format(c='behavior')} = 'pv' AND epoch_s IS NOT NULL GROUP BY 1
"""


def conversion_funnel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, distinct users who viewed, carted, favoured and bought, users who both viewed and
    bought, and that number over the viewers.

    Users are first reduced to one row per day and user (a partial aggregate), then counted per day.
    """
    ua = read_user_actions(spark, tables_dir).where(F.col("epoch_s").isNotNull())
    b = strip_ascii_controls(F.col("behavior"))
    per_user = ua.groupBy(F.floor(F.col("epoch_s") / 86400).alias("day"), "user_id").agg(
        *[F.max(F.coalesce(b == kind, F.lit(False))).alias(kind) for kind in ("pv", "cart", "fav", "buy")]
    )
    counts = per_user.groupBy("day").agg(
        F.sum(F.col("pv").cast("bigint")).alias("viewers"),
        F.sum(F.col("cart").cast("bigint")).alias("carters"),
        F.sum(F.col("fav").cast("bigint")).alias("favourers"),
        F.sum(F.col("buy").cast("bigint")).alias("buyers"),
        F.sum((F.col("pv") & F.col("buy")).cast("bigint")).alias("viewers_who_bought"),
    )
    return counts.select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "viewers", "carters", "favourers", "buyers",
        "viewers_who_bought",
        F.when(F.col("viewers") > 0, F.col("viewers_who_bought") / F.col("viewers")).alias("view_to_buy_rate"),
    )


CONVERSION_FUNNEL_DAILY_SQL = f"""
WITH u AS (
  SELECT epoch_s // 86400 AS d, user_id,
         bool_or({_TB} = 'pv') AS pv, bool_or({_TB} = 'cart') AS cart,
         bool_or({_TB} = 'fav') AS fav, bool_or({_TB} = 'buy') AS buy
  FROM user_actions WHERE epoch_s IS NOT NULL GROUP BY 1, 2)
SELECT CAST(to_timestamp(d * 86400) AS DATE) AS day,
       count(*) FILTER (WHERE pv) AS viewers, count(*) FILTER (WHERE cart) AS carters,
       count(*) FILTER (WHERE fav) AS favourers, count(*) FILTER (WHERE buy) AS buyers,
       count(*) FILTER (WHERE pv AND buy) AS viewers_who_bought,
       CASE WHEN count(*) FILTER (WHERE pv) > 0
            THEN (count(*) FILTER (WHERE pv AND buy)) / (count(*) FILTER (WHERE pv)) END AS view_to_buy_rate
FROM u GROUP BY d
"""
