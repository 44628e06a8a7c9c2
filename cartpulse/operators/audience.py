"""Distinct-user measures over the cleaned detail: the daily funnel and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A user reaches a stage with at least one row for which the condition holds.
FUNNEL_STAGES = {"clicked": "pv_count > 0", "collected": "collect_num > 0", "carted": "add2cart > 0", "bought": "label = 1"}


def conversion_funnel(detail: DataFrame) -> DataFrame:
    """Per day and category, and per day over all (category NULL), how many users reached each stage.

    Rows shrink to one per user and category first, then to one per user and day, so
    no distinct count has to hold a whole category's users in one task.
    """
    stages = list(FUNNEL_STAGES)
    reached = [F.coalesce(F.max(F.expr(f"int({rule})")), F.lit(0)).alias(name) for name, rule in FUNNEL_STAGES.items()]
    users = detail.groupBy("dt", "category", "user_id").agg(*reached)
    whole = users.groupBy("dt", "user_id").agg(*[F.max(name).alias(name) for name in stages])
    totals = [F.count("*").alias("users"), *[F.sum(name).alias(name) for name in stages]]
    by_category = users.groupBy("dt", "category").agg(*totals)
    by_day = whole.groupBy("dt").agg(*totals).withColumn("category", F.lit(None).cast("string"))
    return by_category.unionByName(by_day)


def retention(detail: DataFrame) -> DataFrame:
    """Per first day of its users and number of days since, how many of them were active again."""
    users = detail.groupBy("user_id").agg(F.collect_set("dt").alias("days"))
    active = users.select(F.array_min("days").alias("cohort_dt"), F.explode("days").alias("dt"))
    day_no = F.datediff(F.col("dt").cast("date"), F.col("cohort_dt").cast("date"))
    counts = active.groupBy("cohort_dt", day_no.alias("day_no")).agg(F.count("*").alias("active_users"))
    first = F.max(F.when(F.col("day_no") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_dt"))
    return counts.withColumn("cohort_users", first)


def user_sessions(records: DataFrame, gap: str = "30 minutes", time_col: str = "recv_ts") -> DataFrame:
    """Visits of each user: a record more than ``gap`` after the user's last one opens a new visit.

    ``records`` has user_id, item_id, behavior_type and the time.  Records of one user within the
    same span of ``gap`` always belong to one visit, so they are first summed up per span, user
    and item.  Only one row per user and span is then put in order, which keeps a user with a
    large share of all records from filling one task.
    """
    length = F.expr(f"unix_micros(timestamp_seconds(0) + INTERVAL {gap})")
    micros = F.unix_micros(time_col)
    kinds = {"views": "view", "interactions": "interaction", "purchases": "purchase"}
    spans = records.groupBy("user_id", F.floor((micros - F.pmod(micros, length)) / length).alias("span"), "item_id").agg(
        F.min(time_col).alias("first"),
        F.max(time_col).alias("last"),
        *[F.count_if(F.col("behavior_type") == kind).alias(name) for name, kind in kinds.items()],
        F.min(F.when(F.col("behavior_type") == "purchase", F.col(time_col))).alias("first_purchase"),
    )
    user = Window.partitionBy("user_id").orderBy("span")
    bounds = spans.groupBy("user_id", "span").agg(F.min("first").alias("begins"), F.max("last").alias("ends"))
    pause = F.unix_micros("begins") - F.unix_micros(F.lag("ends").over(user))
    opened = bounds.withColumn("opens", F.when(pause.isNull() | (pause > length), F.col("begins")))
    visits = opened.select("user_id", "span", F.last("opens", ignorenulls=True).over(user).alias("session_start"))
    return spans.join(visits, ["user_id", "span"]).groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"),
        *[F.sum(name).alias(name) for name in kinds],
        F.count_distinct("item_id").alias("items"),
        F.min("first_purchase").alias("first_purchase"),
    )


SKETCH_SIZE = 13  # 8 KB a day; the standard error is about 1.1 %


def daily_user_sketches(detail: DataFrame) -> DataFrame:
    """Per day, a HyperLogLog sketch of its users: of one size however many there are."""
    return detail.groupBy("dt").agg(F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("users"))


def users_of_periods(sketches: DataFrame) -> DataFrame:
    """Estimated number of different users for every pair of days, from the daily sketches alone.

    The periods that begin on one day are answered in one go: each adds a day to the one before.
    """
    # One row per day, so the list is short.
    days = F.array(*[F.lit(r.dt) for r in sketches.select("dt").distinct().collect()]).cast("array<string>")
    starts = sketches.select(F.explode(F.filter(days, lambda d: d <= F.col("dt"))).alias("from_dt"), F.col("dt").alias("to_dt"), "users")
    so_far = F.hll_union_agg("users").over(Window.partitionBy("from_dt").orderBy("to_dt"))
    return starts.select("from_dt", "to_dt", F.hll_sketch_estimate(so_far).cast("double").alias("users"))
