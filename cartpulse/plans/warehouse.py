"""Warehouse jobs: the day-partitioned detail layer, the daily user and category
summaries, their consistency check, the export to the serving store, and the
creation of the warehouse and serving tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.functions.metrics import behavior_type
from cartpulse.functions.text import strip_ws, utc_text
from cartpulse.operators import audience
from cartpulse.operators import warehouse as ops
from cartpulse.plans.catalog import AnalyticsCatalog
from cartpulse.plans.sqlparts import KIND, strip
from cartpulse.schema import ERASED_USERS_SCHEMA, EVENT_COLUMNS
from cartpulse.session import lasting_folder, read_table, run_folder

RELOAD_DAY = "2025-03-05"


class Warehouse:
    """The detail layer, both daily summaries and the serving copy of the category summary.

    Every load replaces the landing days it covers in all tables at once and leaves the
    files of other days alone.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.catalog = spark, AnalyticsCatalog(spark, root)

    def _clean(self, raw: DataFrame) -> DataFrame:
        rows, held = ops.clean_detail(raw), self.catalog.current().get("erased_users")
        return rows.join(self.catalog.read("erased_users", held), "user_id", "left_anti") if held else rows

    def _covered(self, name: str, days: list[str] | None) -> dict[str, str | None]:
        """The days a load replaces, each as gone until new rows are found for it."""
        return dict.fromkeys(self.catalog.current().get(name, {}) if days is None else days)

    def load_detail(self, raw: DataFrame, days: list[str] | None = None) -> None:
        """Clean ``raw`` into the detail layer.

        Without ``days``, ``raw`` is the whole input and a stored day it no longer has goes.
        With ``days``, only rows landed on those days are read (the filter reaches the
        scan); a day without usable rows goes, every other day stays.
        """
        raw = raw if days is None else raw.filter(F.col("land_dt").isin(days))
        rows = self.catalog.write("dwd_user_behavior", self._clean(raw))
        self.catalog.publish({"dwd_user_behavior": self._covered("dwd_user_behavior", days) | rows})

    def load(self, raw: DataFrame, days: list[str] | None = None) -> None:
        """``load_detail``, with the summaries and the serving copy of the same days."""
        raw = raw if days is None else raw.filter(F.col("land_dt").isin(days))
        self._publish_with_summaries(self.catalog.write("dwd_user_behavior", self._clean(raw)), days)

    def _publish_with_summaries(self, detail: dict[str, str], days: list[str] | None, also: dict | None = None) -> None:
        """Build the summaries of new detail days and switch all four tables together."""
        rows = self.catalog.read("dwd_user_behavior", detail)
        written = {"dwd_user_behavior": detail}
        # Each summary has one row per key and day, so bringing a day's rows together is cheap
        # and keeps its files few; adaptive execution splits a large day.
        written["dws_user_daily"] = self.catalog.write("dws_user_daily", ops.user_daily(rows).hint("rebalance", "dt"))
        written["ads_category_daily"] = self.catalog.write("ads_category_daily", ops.category_daily(rows).hint("rebalance", "dt"))
        served = self.catalog.read("ads_category_daily", written["ads_category_daily"])
        written["category_daily_stats"] = self.catalog.write("category_daily_stats", served)
        self.catalog.publish({name: self._covered(name, days) | new for name, new in written.items()} | (also or {}))

    def erase_users(self, users: list[str]) -> None:
        """Remove users from the stored days and keep them out of every later load.

        Ids are compared exactly with the cleaned ``user_id``.  Only days that hold rows of
        these users are written anew, with their summaries.
        """
        asked = self.spark.createDataFrame([(u,) for u in users], ERASED_USERS_SCHEMA)
        erased = self.catalog.read("erased_users").union(asked).distinct()
        listed = {"erased_users": self.catalog.write("erased_users", erased)}
        # Read back, so that Spark knows its size and shuffles the detail only for a long list.
        erased = self.catalog.read("erased_users", listed["erased_users"])
        held = self.catalog.current().get("dwd_user_behavior", {})
        detail = self.catalog.read("dwd_user_behavior", held)
        days = [r.dt for r in detail.join(erased, "user_id", "left_semi").select("dt").distinct().collect()]
        if not days:
            self.catalog.publish(listed)
            return
        kept = self.catalog.read("dwd_user_behavior", {d: held[d] for d in days}).join(erased, "user_id", "left_anti")
        self._publish_with_summaries(self.catalog.write("dwd_user_behavior", kept), days, listed)

    def load_daily_users(self, raw: DataFrame, days: list[str] | None = None) -> None:
        """Store the sketch of each day's users, replacing days as ``load_detail`` does."""
        raw = raw if days is None else raw.filter(F.col("land_dt").isin(days))
        sketches = self.catalog.write("daily_users", audience.daily_user_sketches(self._clean(raw)))
        self.catalog.publish({"daily_users": self._covered("daily_users", days) | sketches})

    def detail(self) -> DataFrame:
        """The detail layer; ``dt`` stays a yyyy-MM-dd string."""
        return self.catalog.read("dwd_user_behavior")

    def user_daily(self) -> DataFrame:
        return self.catalog.read("dws_user_daily")

    def category_daily(self) -> DataFrame:
        return self.catalog.read("ads_category_daily")

    def rows_per_day(self) -> DataFrame:
        """Per stored day, the rows of the detail, both summaries and the serving copy, read by table name."""
        counts = {
            "detail_rows": "dwd_user_behavior",
            "user_rows": "dws_user_daily",
            "category_rows": "ads_category_daily",
            "served_rows": "category_daily_stats",
        }
        parts = [
            self.spark.table(self.catalog.table(name)).groupBy("dt").agg(F.count("*").alias("n")).select("dt", F.lit(col).alias("col"), "n")
            for col, name in counts.items()
        ]
        per_day = reduce(DataFrame.union, parts).groupBy("dt")
        return per_day.agg(*[F.coalesce(F.sum(F.when(F.col("col") == c, F.col("n"))), F.lit(0)).alias(c) for c in counts])


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "behavior_log")


def _blank(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} = '' THEN '未知' ELSE {c} END"


_DETAIL_COLS = ", ".join(
    f"{strip(c)} AS {c}" if c in ("user_id", "item_id") else (f"{c}" if c != "category" else f"{_blank(strip('category'))} AS category")
    for c in EVENT_COLUMNS
)
_DETAIL_SQL = f"""(SELECT {_DETAIL_COLS}, land_dt AS dt FROM behavior_log
  WHERE coalesce({strip('user_id')}, '') <> '' AND coalesce({strip('item_id')}, '') <> '')"""

CLEAN_DETAIL_SQL = f"SELECT * FROM {_DETAIL_SQL}"
RELOAD_DETAIL_DAY_SQL = f"SELECT * FROM {_DETAIL_SQL} WHERE dt = '{RELOAD_DAY}'"

_USER_DAILY_SQL = f"""(SELECT user_id, dt,
  CAST(sum(pv_count) AS BIGINT) AS total_views, CAST(sum(like_num) AS BIGINT) AS total_likes,
  CAST(sum(comment_num) AS BIGINT) AS total_comments, CAST(sum(share_num) AS BIGINT) AS total_shares,
  CAST(sum(collect_num) AS BIGINT) AS total_collects, CAST(sum(add2cart) AS BIGINT) AS total_cart,
  count(*) FILTER (WHERE label = 1) AS total_purchase,
  CAST(CASE WHEN count(*) FILTER (WHERE label = 1) = 0 THEN 0
       ELSE sum(CASE WHEN label = 1 THEN CAST(CAST(price AS DOUBLE) AS DECIMAL(18,2)) END) END AS DECIMAL(18,2)) AS total_spend
FROM {_DETAIL_SQL} GROUP BY user_id, dt)"""

_CATEGORY_DAILY_SQL = f"""(SELECT dt, category, CAST(sum(pv_count) AS BIGINT) AS total_pv,
  CAST(sum(like_num) AS BIGINT) AS total_likes, count(*) FILTER (WHERE label = 1) AS total_purchase
FROM {_DETAIL_SQL} GROUP BY dt, category)"""

USER_DAILY_SUMMARY_SQL = f"SELECT * FROM {_USER_DAILY_SQL}"
CATEGORY_DAILY_SUMMARY_SQL = f"SELECT * FROM {_CATEGORY_DAILY_SQL}"
DAILY_WAREHOUSE_LOAD_SQL = CATEGORY_DAILY_SUMMARY_SQL
EXPORT_CATEGORY_DAILY_SQL = CATEGORY_DAILY_SUMMARY_SQL

WAREHOUSE_CONSISTENCY_CHECK_SQL = f"""
WITH u AS (SELECT dt, CAST(sum(total_views) AS BIGINT) AS views_user, CAST(sum(total_likes) AS BIGINT) AS likes_user,
                  CAST(sum(total_purchase) AS BIGINT) AS purchases_user FROM {_USER_DAILY_SQL} GROUP BY dt),
     c AS (SELECT dt, CAST(sum(total_pv) AS BIGINT) AS views_category, CAST(sum(total_likes) AS BIGINT) AS likes_category,
                  CAST(sum(total_purchase) AS BIGINT) AS purchases_category FROM {_CATEGORY_DAILY_SQL} GROUP BY dt)
SELECT coalesce(u.dt, c.dt) AS dt, views_user, views_category, likes_user, likes_category, purchases_user, purchases_category,
       (views_user IS NOT DISTINCT FROM views_category AND likes_user IS NOT DISTINCT FROM likes_category
        AND purchases_user IS NOT DISTINCT FROM purchases_category) AS agree
FROM u FULL OUTER JOIN c ON u.dt = c.dt"""


_DROPPED_SQL = f"(coalesce({strip('user_id')}, '') = '' OR coalesce({strip('item_id')}, '') = '')"

DETAIL_LOAD_AUDIT_SQL = f"""
SELECT land_dt AS dt, count(*) AS raw_rows,
       count(*) FILTER (WHERE {_DROPPED_SQL}) AS dropped_rows,
       count(*) FILTER (WHERE NOT {_DROPPED_SQL}) AS detail_rows,
       count(*) FILTER (WHERE CAST(land_dt AS DATE) > CAST(recv_ts AT TIME ZONE 'UTC' AS DATE)) AS late_rows
FROM behavior_log GROUP BY land_dt"""


def detail_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day: raw rows, rows cleaning drops, detail rows written, late rows."""
    return ops.load_audit(_log(spark, data_dir))


def clean_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw layer into the day-partitioned detail layer and return what was stored."""
    wh = Warehouse(spark, lasting_folder(spark, data_dir))
    wh.load_detail(_log(spark, data_dir))
    return wh.detail()


def reload_detail_day(spark: SparkSession, data_dir: str, day: str = RELOAD_DAY) -> DataFrame:
    """Rerun the detail load for one landing day; only that day's partition is rewritten."""
    wh = Warehouse(spark, lasting_folder(spark, data_dir))
    wh.load_detail(_log(spark, data_dir), days=[day])
    return wh.detail().filter(F.col("dt") == day)


def user_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and load day: views, likes, comments, shares, saves, cart adds, purchases,
    spend.  Stored as a columnar table (replaced on each run) and returned as stored."""
    summary = ops.user_daily(ops.clean_detail(_log(spark, data_dir)))
    return AnalyticsCatalog(spark, lasting_folder(spark, data_dir)).replace("dws_user_daily", summary)


def category_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day and category: page views, likes and purchases from the cleaned detail.
    Stored as a columnar table (replaced on each run) and returned as stored."""
    summary = ops.category_daily(ops.clean_detail(_log(spark, data_dir)))
    return AnalyticsCatalog(spark, lasting_folder(spark, data_dir)).replace("ads_category_daily", summary)


def warehouse_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day, whether the user and category summaries agree on views, likes, purchases."""
    detail = ops.clean_detail(_log(spark, data_dir))
    return ops.consistency_check(ops.user_daily(detail), ops.category_daily(detail))


def daily_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole warehouse load and return the stored category daily summary."""
    wh = Warehouse(spark, lasting_folder(spark, data_dir))
    wh.load(_log(spark, data_dir))
    return wh.category_daily()


NIGHTLY_WAREHOUSE_UPDATE_SQL = f"""
WITH d AS (SELECT dt, count(*) AS detail_rows FROM {_DETAIL_SQL} GROUP BY dt),
     u AS (SELECT dt, count(*) AS user_rows FROM {_USER_DAILY_SQL} GROUP BY dt),
     c AS (SELECT dt, count(*) AS category_rows FROM {_CATEGORY_DAILY_SQL} GROUP BY dt)
SELECT dt, detail_rows, user_rows, category_rows, category_rows AS served_rows FROM d JOIN u USING (dt) JOIN c USING (dt)"""


def nightly_warehouse_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a new warehouse as a team would: once with the past, then night by night.

    The newest landing day is loaded twice, as after a failed night.  Returns the rows per
    day of every table.
    """
    raw, wh = _log(spark, data_dir), Warehouse(spark, run_folder(spark, "nightly_warehouse"))
    days = sorted(r.land_dt for r in raw.select("land_dt").distinct().collect())
    for run in (days[:-1], days[-1:], days[-1:]):
        wh.load(raw, run)
    return wh.rows_per_day()


ERASED_USERS = ["U300000003", "U300000010"]

ERASE_USERS_SQL = f"""
SELECT dt, category, CAST(sum(pv_count) AS BIGINT) AS total_pv, CAST(sum(like_num) AS BIGINT) AS total_likes,
  count(*) FILTER (WHERE label = 1) AS total_purchase
FROM {_DETAIL_SQL} WHERE user_id NOT IN ({', '.join(repr(u) for u in ERASED_USERS)}) GROUP BY dt, category"""


def erase_users(spark: SparkSession, data_dir: str, users: list[str] | None = None) -> DataFrame:
    """Load a new warehouse, erase ``users`` from it and return the category daily summary."""
    wh = Warehouse(spark, run_folder(spark, "erasure"))
    wh.load(_log(spark, data_dir))
    wh.erase_users(ERASED_USERS if users is None else users)
    return wh.category_daily()


def export_category_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the category daily summary into the serving store's table, replacing its content."""
    summary = ops.category_daily(ops.clean_detail(_log(spark, data_dir)))
    return AnalyticsCatalog(spark, lasting_folder(spark, data_dir)).replace("category_daily_stats", summary)


def create_analytics_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the warehouse and serving databases and their eight tables if absent, and list
    every table with its row count.

    Serving tables that have never held anything start with the stored results found in
    ``data_dir``; existing content is never changed.
    """
    catalog = AnalyticsCatalog(spark, lasting_folder(spark, data_dir))
    empty = catalog.create_all()
    day = utc_text("window_start", "yyyy-MM-dd")
    starts = {
        "hot_products": lambda rows: rows.withColumns({"n_records": F.lit(0), "dt": day}),
        "behavior_stats": lambda rows: rows.withColumns({"n_records": F.lit(0), "dt": day}),
        "item_categories": lambda rows: rows,
    }
    first = {n: catalog.write(n, fill(read_table(spark, data_dir, n))) for n, fill in starts.items() if n in empty}
    if first:
        catalog.publish(first)
    return catalog.inventory()


DAILY_CONVERSION_FUNNEL_SQL = f"""
SELECT dt, category, count(DISTINCT user_id) AS users,
  count(DISTINCT user_id) FILTER (WHERE pv_count > 0) AS clicked,
  count(DISTINCT user_id) FILTER (WHERE collect_num > 0) AS collected,
  count(DISTINCT user_id) FILTER (WHERE add2cart > 0) AS carted,
  count(DISTINCT user_id) FILTER (WHERE label = 1) AS bought
FROM {_DETAIL_SQL} GROUP BY GROUPING SETS ((dt, category), (dt))"""


def daily_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day and category, how many users clicked, collected, added to cart and bought."""
    return audience.conversion_funnel(ops.clean_detail(_log(spark, data_dir)))


USER_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, dt FROM {_DETAIL_SQL}),
     c AS (SELECT user_id, min(dt) AS cohort_dt FROM a GROUP BY user_id),
     n AS (SELECT cohort_dt, count(*) AS cohort_users FROM c GROUP BY cohort_dt)
SELECT cohort_dt, CAST(date_diff('day', CAST(cohort_dt AS DATE), CAST(dt AS DATE)) AS INTEGER) AS day_no,
       count(*) AS active_users, max(cohort_users) AS cohort_users
FROM a JOIN c USING (user_id) JOIN n USING (cohort_dt) GROUP BY cohort_dt, dt"""


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort of users by first day, how many are active again on each later day."""
    return audience.retention(ops.clean_detail(_log(spark, data_dir)))


def users_of_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many different users were active between any two landing days, from stored sketches."""
    wh = Warehouse(spark, lasting_folder(spark, data_dir))
    wh.load_daily_users(_log(spark, data_dir))
    return audience.users_of_periods(wh.catalog.read("daily_users"))


USER_SESSIONS_SQL = f"""
WITH r AS (
  SELECT DISTINCT src_file, line_no, {strip('user_id')} AS user_id, NULLIF({strip('item_id')}, '') AS item_id, recv_ts, {KIND} AS kind
  FROM behavior_log WHERE coalesce({strip('user_id')}, '') <> ''),
o AS (
  SELECT *, CASE WHEN recv_ts - lag(recv_ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
  FROM r WINDOW w AS (PARTITION BY user_id ORDER BY recv_ts, src_file, line_no)),
s AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY recv_ts, src_file, line_no) AS n FROM o)
SELECT user_id, min(recv_ts) AS session_start, max(recv_ts) AS session_end,
  count(*) FILTER (WHERE kind = 'view') AS views, count(*) FILTER (WHERE kind = 'interaction') AS interactions,
  count(*) FILTER (WHERE kind = 'purchase') AS purchases, count(DISTINCT item_id) AS items,
  min(recv_ts) FILTER (WHERE kind = 'purchase') AS first_purchase
FROM s GROUP BY user_id, n"""


def user_sessions(spark: SparkSession, data_dir: str, gap: str = "30 minutes") -> DataFrame:
    """Every user's visits, with what each led to and when its first purchase came."""
    raw = _log(spark, data_dir)
    item = strip_ws("item_id")
    records = raw.select(
        "src_file", "line_no", "recv_ts", strip_ws("user_id").alias("user_id"), F.when(item != "", item).alias("item_id"), behavior_type().alias("behavior_type")
    )
    used = records.where("user_id <> ''").dropDuplicates(["src_file", "line_no"])
    return audience.user_sessions(used, gap)
