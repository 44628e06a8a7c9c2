"""The daily warehouse: cleaned detail records and the two daily summaries.

Cleaning strips Unicode white space from the ids and the category, drops records
without a user or an item, gives a blank category the 'unknown' value, and assigns
the load day.  Records have no key, so repeated rows are kept.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartpulse.functions.metrics import UNKNOWN_CATEGORY
from cartpulse.functions.text import blank_to, strip_ws
from cartpulse.schema import EVENT_COLUMNS

SPEND_TYPE = "decimal(18,2)"
MOST_SPEND = Decimal("9999999999999999.99")


def clean_detail(raw: DataFrame, dt: str = "land_dt") -> DataFrame:
    """Raw records -> detail rows: the 32 fields plus ``dt`` (the load day, yyyy-MM-dd).

    ``dt`` names a column of ``raw`` holding the day; late records keep their landing
    day.  No range checks and no de-duplication.
    """
    stripped = raw.select(
        *[strip_ws(c).alias(c) if c in ("user_id", "item_id", "category") else F.col(c) for c in EVENT_COLUMNS],
        F.col(dt).cast("string").alias("dt"),
    )
    kept = stripped.filter(
        F.col("user_id").isNotNull() & (F.col("user_id") != "") & F.col("item_id").isNotNull() & (F.col("item_id") != "")
    )
    return kept.withColumn("category", blank_to("category", UNKNOWN_CATEGORY))


def _sum(c: str):
    return F.sum(F.col(c).cast("bigint"))


def _spend(price: Column) -> Column:
    """A price rounded to the cent; one beyond what the spend type holds counts as the nearest it holds."""
    fits = price.try_cast(SPEND_TYPE)
    beyond = F.when(price > 0, F.lit(MOST_SPEND)).when(price < 0, F.lit(-MOST_SPEND))
    return F.when(~F.isnan(price), F.coalesce(fits, beyond))


def user_daily(detail: DataFrame) -> DataFrame:
    """Per user and day: views, likes, comments, shares, saves, cart adds, purchases, spend.

    Sums skip NULLs (NULL when all are NULL).  Purchases are records with label = 1;
    spend is the sum of their prices rounded to the cent, 0 without purchases.  A price or
    a sum beyond the spend type counts as the largest it holds, so one bad price cannot
    stop the load or hide a user's total; a price that is not a number counts as NULL.
    """
    bought = F.col("label") == 1
    cents = F.when(bought, _spend(F.col("price")))
    total = F.sum(cents)
    spent = F.when(total.isNotNull(), F.greatest(F.least(total, F.lit(MOST_SPEND)), F.lit(-MOST_SPEND)))
    return detail.groupBy("user_id", "dt").agg(
        _sum("pv_count").alias("total_views"),
        _sum("like_num").alias("total_likes"),
        _sum("comment_num").alias("total_comments"),
        _sum("share_num").alias("total_shares"),
        _sum("collect_num").alias("total_collects"),
        _sum("add2cart").alias("total_cart"),
        F.count_if(bought).alias("total_purchase"),
        F.when(F.count_if(bought) == 0, F.lit(0).cast(SPEND_TYPE))
        .otherwise(spent)
        .cast(SPEND_TYPE)
        .alias("total_spend"),
    )


def category_daily(detail: DataFrame) -> DataFrame:
    """Per day and category: page views, likes and purchases."""
    return detail.groupBy("dt", "category").agg(
        _sum("pv_count").alias("total_pv"),
        _sum("like_num").alias("total_likes"),
        F.count_if(F.col("label") == 1).alias("total_purchase"),
    )


def consistency_check(user_daily_df: DataFrame, category_daily_df: DataFrame) -> DataFrame:
    """Per day, the user and category summaries' views, likes and purchases, and whether they agree.

    Both inputs shrink to one row per day before they meet, so the join is tiny.
    """
    users = user_daily_df.groupBy("dt").agg(
        F.sum("total_views").alias("views_user"),
        F.sum("total_likes").alias("likes_user"),
        F.sum("total_purchase").alias("purchases_user"),
    )
    cats = category_daily_df.groupBy("dt").agg(
        F.sum("total_pv").alias("views_category"),
        F.sum("total_likes").alias("likes_category"),
        F.sum("total_purchase").alias("purchases_category"),
    )
    both = users.join(cats, "dt", "full_outer")
    agree = (
        F.col("views_user").eqNullSafe(F.col("views_category"))
        & F.col("likes_user").eqNullSafe(F.col("likes_category"))
        & F.col("purchases_user").eqNullSafe(F.col("purchases_category"))
    )
    return both.select(
        "dt",
        "views_user",
        "views_category",
        "likes_user",
        "likes_category",
        "purchases_user",
        "purchases_category",
        agree.alias("agree"),
    )


def load_audit(raw: DataFrame, dt: str = "land_dt", time_col: str = "recv_ts") -> DataFrame:
    """Per load day: raw rows, rows cleaning drops (no user or item), detail rows, and late
    rows (landed after the UTC day they were received).  One aggregate pass, no join.
    """
    user, item = strip_ws("user_id"), strip_ws("item_id")
    dropped = user.isNull() | (user == "") | item.isNull() | (item == "")
    seconds = F.unix_seconds(F.col(time_col))
    received_day = F.date_from_unix_date(((seconds - F.pmod(seconds, F.lit(86400))) / 86400).cast("int"))
    return raw.groupBy(F.col(dt).cast("string").alias("dt")).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(dropped).alias("dropped_rows"),
        F.count_if(~dropped).alias("detail_rows"),
        F.count_if(F.col(dt).cast("date") > received_day).alias("late_rows"),
    )
