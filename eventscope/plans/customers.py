"""What customers do over time: visits, purchases made by the same people, and accounts taken over.

No plan here holds the whole history of a user, or all pairs of what one user bought, in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventscope.functions.text import strip_ascii_controls
from eventscope.operators.topn import top_n_by_count
from eventscope.operators.windows import deal
from eventscope.plans.common import SQL_TRIM
from eventscope.plans.logins import is_fail
from eventscope.sources.tables import read_login_events, read_user_actions

HOUR, DAY = 3600, 86_400


def _is_behavior(kind: str) -> Column:
    return F.coalesce(strip_ascii_controls("behavior") == kind, F.lit(False))


# ---------------------------------------------------------------------------------------------
# Visits


def sessions(actions: DataFrame, idle: int = 1800) -> DataFrame:
    """One row per visit: a user's actions with less than ``idle`` seconds between neighbours.

    Visits are first found within each hour of a user, then joined across hours, of which a user has at
    most one or few rows each. So a user who is never idle fills no task, however long the visit.
    """
    kinds = {"views": "pv", "carts": "cart", "favs": "fav", "buys": "buy"}
    counts = ("actions", *kinds)
    rows = actions.where("epoch_s is not null").select(
        "user_id", F.floor(F.col("epoch_s") / HOUR).alias("hour"), "epoch_s", "item_id", F.lit(1).alias("actions"),
        *(_is_behavior(k).cast("int").alias(c) for c, k in kinds.items()))
    in_hour = Window.partitionBy("user_id", "hour").orderBy("epoch_s")
    rows = deal(rows, "user_id", "hour")
    rows = rows.withColumn("before", F.lag("epoch_s").over(in_hour))
    opens = F.col("before").isNull() | (F.col("epoch_s") - F.col("before") >= idle)
    rows = rows.withColumn("part", F.max(F.when(opens, F.col("epoch_s"))).over(in_hour))
    parts = rows.groupBy("user_id", "part").agg(F.max("epoch_s").alias("last"), *(F.sum(c).alias(c) for c in counts))
    by_user = Window.partitionBy("user_id").orderBy("part")
    parts = parts.withColumn("before", F.lag("last").over(by_user))
    opens = F.col("before").isNull() | (F.col("part") - F.col("before") >= idle)
    parts = parts.withColumn("session_start", F.max(F.when(opens, F.col("part"))).over(by_user))
    items = rows.where("item_id is not null").select("user_id", "part", "item_id").distinct().join(
        parts.select("user_id", "part", "session_start"), ["user_id", "part"])
    items = items.groupBy("user_id", "session_start").agg(F.count_distinct("item_id").alias("items"))
    found = parts.groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"), *(F.sum(c).alias(c) for c in counts))
    return found.join(items, ["user_id", "session_start"], "left").select(
        "user_id", "session_start", "session_end", *counts, F.coalesce("items", F.lit(0)).alias("items"))


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's visits, ended by thirty idle minutes, with what they held."""
    return sessions(read_user_actions(spark, tables_dir))


USER_SESSIONS_SQL = f"""
WITH g AS (SELECT *, {SQL_TRIM.format(c='behavior')} AS b,
             epoch_s - lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s) AS gap
           FROM user_actions WHERE epoch_s IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN gap < 1800 THEN 0 ELSE 1 END) OVER (
        PARTITION BY user_id ORDER BY epoch_s) AS n FROM g)
SELECT user_id, min(epoch_s) AS session_start, max(epoch_s) AS session_end, count(*) AS actions,
       count(*) FILTER (b = 'pv') AS views, count(*) FILTER (b = 'cart') AS carts, count(*) FILTER (b = 'fav') AS favs,
       count(*) FILTER (b = 'buy') AS buys, count(DISTINCT item_id) AS items
FROM s GROUP BY user_id, n
"""


# ---------------------------------------------------------------------------------------------
# Purchases by the same customers


def bought_together(actions: DataFrame, n: int = 3, most_items: int = 200) -> DataFrame:
    """For each item the ``n`` others with most shared buyers: item_id, rank, also_item_id, buyers, share.

    Customers with up to ``most_items`` items are counted pair by pair. One with more would give millions of
    pairs, but shares each of them equally. So items are grouped by which such customers bought them: the
    best partners that these customers alone account for are found group by group, and only then counted.
    """
    bought = actions.where(_is_behavior("buy") & F.col("item_id").isNotNull()).select("user_id", "item_id").distinct()
    many = bought.groupBy("user_id").agg(F.count(F.lit(1)).alias("items")).where(F.col("items") > most_items).select("user_id")
    few, much = bought.join(many, "user_id", "left_anti"), bought.join(many, "user_id")
    pairs = few.join(few.withColumnRenamed("item_id", "also_item_id"), "user_id").where("item_id != also_item_id").groupBy(
        "item_id", "also_item_id").agg(F.count(F.lit(1)).alias("pair_buyers"))

    kinds = much.groupBy("item_id").agg(F.array_sort(F.collect_list("user_id")).alias("who"))
    # The first items of a group stand for it: no item needs more than n of them besides itself.
    first = kinds.withColumn("place", F.row_number().over(Window.partitionBy("who").orderBy("item_id"))).where(
        F.col("place") <= n + 1)
    groups = kinds.select("who").distinct().select("who", F.explode("who").alias("user_id"))
    near = groups.join(groups.withColumnRenamed("who", "also_who"), "user_id").groupBy("who", "also_who").agg(
        F.count(F.lit(1)).alias("both"))
    best = near.join(first.select(F.col("who").alias("also_who"), F.col("item_id").alias("also_item_id")), "also_who")
    best = top_n_by_count(best, ["who"], "also_item_id", "both", n + 1).select("who", "also_item_id")
    extra = kinds.join(best, "who").where("item_id != also_item_id").select(
        "item_id", "also_item_id", F.lit(0).cast("long").alias("pair_buyers"))

    found = pairs.unionByName(extra).groupBy("item_id", "also_item_id").agg(F.sum("pair_buyers").alias("pair_buyers"))
    other = kinds.select(F.col("item_id").alias("also_item_id"), F.col("who").alias("also_who"))
    found = found.join(kinds, "item_id", "left").join(other, "also_item_id", "left")
    shared = F.coalesce(F.size(F.array_intersect("who", "also_who")), F.lit(0))
    found = found.select("item_id", "also_item_id", (F.col("pair_buyers") + F.greatest(shared, F.lit(0))).alias("buyers"))
    ranked = top_n_by_count(found, ["item_id"], "also_item_id", "buyers", n)
    buyers = bought.groupBy("item_id").agg(F.count(F.lit(1)).alias("all_buyers"))
    return ranked.join(buyers, "item_id").select(
        "item_id", "rank", "also_item_id", "buyers", (F.col("buyers") / F.col("all_buyers")).alias("share"))


def also_bought_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each item the three others most often bought by the same customers."""
    return bought_together(read_user_actions(spark, tables_dir))


ALSO_BOUGHT_ITEMS_SQL = f"""
WITH b AS (SELECT DISTINCT user_id, item_id FROM user_actions
           WHERE {SQL_TRIM.format(c='behavior')} = 'buy' AND item_id IS NOT NULL),
p AS (SELECT x.item_id, y.item_id AS also_item_id, count(*) AS buyers FROM b x JOIN b y USING (user_id)
      WHERE x.item_id <> y.item_id GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY buyers DESC, also_item_id) AS rank FROM p)
SELECT item_id, CAST(rank AS INTEGER) AS rank, also_item_id, buyers, buyers / n AS share
FROM k JOIN (SELECT item_id, count(*) AS n FROM b GROUP BY item_id) USING (item_id) WHERE rank <= 3
"""


# ---------------------------------------------------------------------------------------------
# Accounts taken over


def suspect_logins(events: DataFrame, burst: int = 2, within: int = 60) -> DataFrame:
    """Successes right after two failures of the account less than ``burst`` seconds apart, the second less
    than ``within`` seconds before: event_id, user_id, ip, login_time, fail_count (the unbroken run of failures).

    A user's rows are handled day by day. Each day also sees the last rows of the one before, and the length
    of a run that began on earlier days comes from one row per user and day.
    """
    day = F.floor(F.col("epoch_s") / DAY)
    rows = events.where("user_id is not null and epoch_s is not null").select(
        "event_id", "user_id", "ip", "epoch_s", (F.col("event_type") == "success").alias("success"),
        F.coalesce(is_fail(), F.lit(False)).alias("fail"),
        F.explode(F.when(F.pmod("epoch_s", F.lit(DAY)) >= DAY - within - burst, F.array(day, day + 1)).otherwise(F.array(day))).alias("day"))
    own = F.floor(F.col("epoch_s") / DAY) == F.col("day")
    by_day = Window.partitionBy("user_id", "day").orderBy("epoch_s", "event_id")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("own", own).withColumn("place", F.sum(F.col("own").cast("long")).over(by_day))
    broken_at = F.max(F.when(F.col("own") & ~F.col("fail"), F.col("place")))
    last, second = (F.lag(F.struct("fail", "epoch_s"), i).over(by_day) for i in (1, 2))
    seen = rows.withColumns({"last": last, "second": second, "broken_at": broken_at.over(earlier)})
    suspects = seen.where(
        F.col("own") & F.col("success") & F.col("last.fail") & F.col("second.fail")
        & (F.col("last.epoch_s") - F.col("second.epoch_s") < burst) & (F.col("epoch_s") - F.col("last.epoch_s") < within))
    days = rows.where("own").groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("n"), broken_at.alias("broken_at"))
    by_user = Window.partitionBy("user_id").orderBy("day")
    # A run goes on over days that hold nothing but failures.
    days = days.withColumn("run", F.sum(F.when(F.col("broken_at").isNotNull(), 1).otherwise(0)).over(by_user))
    tail = F.sum(F.col("n") - F.coalesce("broken_at", F.lit(0))).over(Window.partitionBy("user_id", "run").orderBy("day"))
    days = days.withColumn("tail", tail).select("user_id", "day", F.lag("tail").over(by_user).alias("carried"))
    run = F.when(F.col("broken_at").isNotNull(), F.col("place") - 1 - F.col("broken_at")).otherwise(
        F.col("place") - 1 + F.coalesce("carried", F.lit(0)))
    return suspects.join(days, ["user_id", "day"], "left").select(
        "event_id", "user_id", "ip", F.col("epoch_s").alias("login_time"), run.alias("fail_count"))


def takeovers(events: DataFrame, actions: DataFrame, watch: int = HOUR) -> DataFrame:
    """Suspect logins with what the account did in the shop in the ``watch`` seconds from then on."""
    suspects = suspect_logins(events)
    # One row per user and second, so that many logins of a busy account meet few rows each.
    seconds = actions.where("epoch_s is not null").groupBy("user_id", "epoch_s").agg(
        F.count(F.lit(1)).alias("actions"), F.count_if(_is_behavior("buy")).alias("buys"))
    span = F.sequence(F.floor(F.col("login_time") / watch), F.floor(F.col("login_time") / watch) + 1)
    after = suspects.select("event_id", "user_id", "login_time", F.explode(span).alias("part")).join(
        seconds.withColumn("part", F.floor(F.col("epoch_s") / watch)), ["user_id", "part"])
    after = after.where((F.col("epoch_s") >= F.col("login_time")) & (F.col("epoch_s") < F.col("login_time") + watch))
    sums = after.groupBy("event_id").agg(F.sum("actions").alias("actions"), F.sum("buys").alias("buys"))
    return suspects.join(sums, "event_id", "left").select(
        "event_id", "user_id", "ip", "login_time", "fail_count", F.coalesce("actions", F.lit(0)).alias("actions"),
        F.coalesce("buys", F.lit(0)).alias("buys"))


def account_takeovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins that succeed right after a burst of failures, with what followed in the shop."""
    return takeovers(read_login_events(spark, tables_dir), read_user_actions(spark, tables_dir))


ACCOUNT_TAKEOVERS_SQL = f"""
WITH e AS (SELECT *, row_number() OVER w AS place, lag(event_type) OVER w AS t1, lag(epoch_s) OVER w AS s1,
                  lag(event_type, 2) OVER w AS t2, lag(epoch_s, 2) OVER w AS s2
           FROM login_events WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
           WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, event_id)),
r AS (SELECT *, place - 1 - coalesce(max(CASE WHEN event_type IS DISTINCT FROM 'fail' THEN place END) OVER (
        PARTITION BY user_id ORDER BY epoch_s, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS fail_count FROM e),
s AS (SELECT * FROM r WHERE event_type = 'success' AND t1 = 'fail' AND t2 = 'fail' AND s1 - s2 < 2 AND epoch_s - s1 < 60)
SELECT s.event_id, s.user_id, s.ip, s.epoch_s AS login_time, s.fail_count, count(a.user_id) AS actions,
       count(*) FILTER ({SQL_TRIM.format(c='a.behavior')} = 'buy') AS buys
FROM s LEFT JOIN user_actions a ON a.user_id = s.user_id AND a.epoch_s >= s.epoch_s AND a.epoch_s < s.epoch_s + 3600
GROUP BY ALL
"""
