"""Streaming jobs over the event topic, run to the end of the available messages.

Each job starts the real Structured Streaming query (decode, window, update-mode
changelog sink, checkpoint) on a topic dump in ``data_dir`` with an available-now
trigger, waits for it, and returns the stored changelog reduced to the latest row per
key: the query's final result.  A deployed service runs the same queries against the
broker with a 10-second trigger (``cartpulse.streaming.jobs.start_realtime_job``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.operators.changelog import compact
from cartpulse.plans.metrics import (
    STREAM_FINAL_BEHAVIOR_10M_SQL,
    STREAM_FINAL_BEHAVIOR_SQL,
    STREAM_FINAL_HOT_SQL,
)
from cartpulse.session import run_folder
from cartpulse.sources.topic import topic_stream
from cartpulse.streaming.jobs import (
    BEHAVIOR_CHANGELOG_SCHEMA,
    HOT_CHANGELOG_SCHEMA,
    behavior_stats_stream,
    decoded_stream,
    hot_products_stream,
    read_changelog,
    start_changelog,
    start_realtime_job,
)

TOPIC_FILE = "topic_messages.parquet"
WATERMARK = "1 minute"


def topic_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic dump in ``data_dir`` as a stream of messages."""
    # A one-character class turns the table name into a glob that matches only itself,
    # so the stream accepts the table stored as a single file or as a folder of files.
    name = f"{TOPIC_FILE[:-1]}[{TOPIC_FILE[-1]}]"
    return topic_stream(spark, path=f"{data_dir.rstrip('/')}/{name}")


def _run(spark: SparkSession, aggregate: DataFrame, job: str) -> str:
    root = run_folder(spark, job)
    query = start_changelog(aggregate, f"{root}/changelog", f"{root}/checkpoint", available_now=True)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return f"{root}/changelog"


def _current(spark: SparkSession, path: str, schema: str, key: str, total: str) -> DataFrame:
    changelog = read_changelog(spark, path, schema)
    latest = compact(changelog.select("batch_id", "window_start", "window_end", key, total), ["window_start", key], "batch_id")
    return latest.select("window_start", "window_end", key, total)


STREAM_HOT_PRODUCTS_SQL = STREAM_FINAL_HOT_SQL
STREAM_BEHAVIOR_STATS_SQL = STREAM_FINAL_BEHAVIOR_SQL
STREAM_BEHAVIOR_STATS_10M_SQL = STREAM_FINAL_BEHAVIOR_10M_SQL


def stream_hot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot-score running totals per 5-minute window of broker time and item, from the stream."""
    records = decoded_stream(topic_of(spark, data_dir))
    path = _run(spark, hot_products_stream(records), "stream_hot_products")
    return _current(spark, path, HOT_CHANGELOG_SCHEMA, "item_id", "total_hot_score")


def stream_behavior_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record counts per 5-minute window and behavior type, from the stream."""
    records = decoded_stream(topic_of(spark, data_dir))
    path = _run(spark, behavior_stats_stream(records), "stream_behavior_stats")
    return _current(spark, path, BEHAVIOR_CHANGELOG_SCHEMA, "behavior_type", "total_count")


def stream_behavior_stats_10m(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documented 10-minute variant of the behavior-count stream, with its own checkpoint."""
    records = decoded_stream(topic_of(spark, data_dir))
    path = _run(spark, behavior_stats_stream(records, "10 minutes"), "stream_behavior_stats_10m")
    return _current(spark, path, BEHAVIOR_CHANGELOG_SCHEMA, "behavior_type", "total_count")


def stream_hot_products_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hot-item stream with a one-minute event-time watermark: state of closed windows
    is dropped and records arriving after their window closed are ignored."""
    records = decoded_stream(topic_of(spark, data_dir))
    path = _run(spark, hot_products_stream(records, watermark=WATERMARK), "stream_hot_products_watermarked")
    return _current(spark, path, HOT_CHANGELOG_SCHEMA, "item_id", "total_hot_score")


def stream_hot_products_processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hot-item stream as the original service ran it: each record is stamped with
    the time its micro-batch runs, not its broker time, so a backlog lands in the
    windows in which it is processed.  Window bounds depend on the clock; totals per
    item summed over all windows equal those of the broker-time stream."""
    records = decoded_stream(topic_of(spark, data_dir), time_col=None)
    path = _run(spark, hot_products_stream(records), "stream_hot_products_processing_time")
    return _current(spark, path, HOT_CHANGELOG_SCHEMA, "item_id", "total_hot_score")


def realtime_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both aggregations started from one topic definition as one service.

    The service returns when either query stops; here both run to the end of the
    available messages.  The result lists each query's current totals side by side:
    metric ('hot_score' or 'behavior_count'), window bounds, key and total.
    """
    root = run_folder(spark, "realtime_metrics_job")
    job = start_realtime_job(topic_of(spark, data_dir), root, available_now=True)
    try:
        job.await_all()
    finally:
        job.stop()
    hot = _current(spark, job.hot_path, HOT_CHANGELOG_SCHEMA, "item_id", "total_hot_score")
    beh = _current(spark, job.behavior_path, BEHAVIOR_CHANGELOG_SCHEMA, "behavior_type", "total_count")
    return hot.select(
        F.lit("hot_score").alias("metric"), "window_start", "window_end",
        F.col("item_id").alias("key"), F.col("total_hot_score").alias("total"),
    ).unionByName(
        beh.select(
            F.lit("behavior_count").alias("metric"), "window_start", "window_end",
            F.col("behavior_type").alias("key"), F.col("total_count").alias("total"),
        )
    )
