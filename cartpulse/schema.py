"""Schemas of the behavior record and of the tables built from it."""

from __future__ import annotations

from pyspark.sql import types as T

# The 32 positional fields of one behavior record, in file and message order.
EVENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("user_id", T.StringType()),
    ("item_id", T.StringType()),
    ("age", T.IntegerType()),
    ("gender", T.IntegerType()),
    ("user_level", T.IntegerType()),
    ("purchase_freq", T.IntegerType()),
    ("total_spend", T.FloatType()),
    ("register_days", T.IntegerType()),
    ("follow_num", T.IntegerType()),
    ("fans_num", T.IntegerType()),
    ("price", T.FloatType()),
    ("discount_rate", T.FloatType()),
    ("category", T.StringType()),
    ("title_length", T.IntegerType()),
    ("title_emo_score", T.FloatType()),
    ("img_count", T.IntegerType()),
    ("has_video", T.IntegerType()),
    ("like_num", T.IntegerType()),
    ("comment_num", T.IntegerType()),
    ("share_num", T.IntegerType()),
    ("collect_num", T.IntegerType()),
    ("is_follow_author", T.IntegerType()),
    ("add2cart", T.IntegerType()),
    ("coupon_received", T.IntegerType()),
    ("coupon_used", T.IntegerType()),
    ("pv_count", T.IntegerType()),
    ("last_click_gap", T.FloatType()),
    ("interaction_rate", T.FloatType()),
    ("purchase_intent", T.FloatType()),
    ("freshness_score", T.FloatType()),
    ("social_influence", T.FloatType()),
    ("label", T.IntegerType()),
]

EVENT_COLUMNS: list[str] = [name for name, _ in EVENT_FIELDS]

EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])

# Positions (from 0) of the two fields the item dimension reads from a CSV line.
ITEM_FIELD = 1
CATEGORY_FIELD = 12
MIN_DIMENSION_FIELDS = CATEGORY_FIELD + 1

DETAIL_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField("dt", T.StringType(), True)])

USER_DAILY_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("dt", T.StringType()),
        T.StructField("total_views", T.LongType()),
        T.StructField("total_likes", T.LongType()),
        T.StructField("total_comments", T.LongType()),
        T.StructField("total_shares", T.LongType()),
        T.StructField("total_collects", T.LongType()),
        T.StructField("total_cart", T.LongType()),
        T.StructField("total_purchase", T.LongType()),
        T.StructField("total_spend", T.DecimalType(18, 2)),
    ]
)

CATEGORY_DAILY_SCHEMA = T.StructType(
    [
        T.StructField("dt", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("total_pv", T.LongType()),
        T.StructField("total_likes", T.LongType()),
        T.StructField("total_purchase", T.LongType()),
    ]
)

# Stored streaming totals.  ``n_records`` is the number of messages a total has counted so
# far; ``dt`` is the UTC day of the window.
HOT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("total_hot_score", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("n_records", T.LongType()),
        T.StructField("dt", T.StringType()),
    ]
)

BEHAVIOR_STATS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("behavior_type", T.StringType()),
        T.StructField("total_count", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("n_records", T.LongType()),
        T.StructField("dt", T.StringType()),
    ]
)

ITEM_CATEGORY_SCHEMA = T.StructType(
    [T.StructField("item_id", T.StringType()), T.StructField("category", T.StringType())]
)

ERASED_USERS_SCHEMA = T.StructType([T.StructField("user_id", T.StringType())])

DAILY_USERS_SCHEMA = T.StructType([T.StructField("dt", T.StringType()), T.StructField("users", T.BinaryType())])

# The last micro-batch of each stream that the serving tables hold.
STREAM_PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("reading", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kpartition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)


def event_ddl() -> str:
    """The record as a DDL column list, for CREATE TABLE statements."""
    return ", ".join(f"{n} {t.simpleString().upper()}" for n, t in EVENT_FIELDS)
