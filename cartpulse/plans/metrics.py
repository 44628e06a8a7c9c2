"""Batch metrics over the raw layer and the topic: backfills of the streaming
aggregates, batch models of their changelogs, and all-time totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartpulse.functions.metrics import hot_score
from cartpulse.operators import metrics, serving
from cartpulse.operators.changelog import as_changelog
from cartpulse.plans.sqlparts import KIND, SCORE, decoded_topic, window_start
from cartpulse.session import read_table
from cartpulse.sources.topic import decode_events

FIVE_MINUTES = "5 minutes"
TEN_MINUTES = "10 minutes"
TRIGGER_SECONDS = 10


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "behavior_log")


def _hot_items_sql(source: str, ts: str) -> str:
    return f"""
SELECT {window_start(ts, 300)} AS window_start, {window_start(ts, 300)} + INTERVAL 5 MINUTE AS window_end,
       item_id, CAST(sum({SCORE}) AS BIGINT) AS total_hot_score
FROM {source} GROUP BY ALL"""


def _behavior_sql(source: str, ts: str, seconds: int) -> str:
    return f"""
SELECT {window_start(ts, seconds)} AS window_start,
       {window_start(ts, seconds)} + INTERVAL {seconds} SECOND AS window_end,
       {KIND} AS behavior_type, count(*) AS total_count
FROM {source} GROUP BY ALL"""


HOT_ITEMS_BATCH_SQL = _hot_items_sql("behavior_log", "recv_ts")
BEHAVIOR_COUNTS_BATCH_SQL = _behavior_sql("behavior_log", "recv_ts", 300)
BEHAVIOR_COUNTS_10M_BATCH_SQL = _behavior_sql("behavior_log", "recv_ts", 600)


def hot_items_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill of hot items: hot-score sums per 5-minute window of receive time and item."""
    return metrics.hot_items(_log(spark, data_dir), "recv_ts", FIVE_MINUTES)


def behavior_counts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill of behavior counts per 5-minute window of receive time and type."""
    return metrics.behavior_counts(_log(spark, data_dir), "recv_ts", FIVE_MINUTES)


def behavior_counts_10m_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill of behavior counts over the documented 10-minute windows."""
    return metrics.behavior_counts(_log(spark, data_dir), "recv_ts", TEN_MINUTES)


KPI_TOTALS_FROM_LOG_SQL = f"""
SELECT count(*) FILTER (WHERE {KIND} = 'interaction') AS interaction,
       count(*) FILTER (WHERE {KIND} = 'purchase') AS purchase,
       count(*) FILTER (WHERE {KIND} = 'view') AS view
FROM behavior_log"""


def kpi_totals_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time interaction, purchase and view record counts straight from the raw layer."""
    return metrics.kpi_from_records(_log(spark, data_dir))


CATEGORY_HEAT_FROM_LOG_SQL = f"""
SELECT CASE WHEN d.category IS NULL OR d.category = '' THEN '未知' ELSE d.category END AS category,
       CAST(coalesce(sum({SCORE}), 0) AS BIGINT) AS total_heat
FROM behavior_log b JOIN item_categories d ON b.item_id = d.item_id
GROUP BY 1 ORDER BY total_heat DESC, category ASC LIMIT 20"""


def category_heat_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total hot score per dimension category over the whole raw layer; hottest 20."""
    dim = read_table(spark, data_dir, "item_categories")
    return serving.category_heat_from_records(_log(spark, data_dir), dim, 20)


SCORE_AND_CLASSIFY_RECORDS_SQL = f"""
SELECT src_file, line_no, recv_ts, item_id, {SCORE} AS hot_score, {KIND} AS behavior_type FROM behavior_log"""


def score_and_classify_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw record's hot score and behavior type."""
    return metrics.score_records(_log(spark, data_dir), keep=("src_file", "line_no", "recv_ts", "item_id"))


def _topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_events(read_table(spark, data_dir, "topic_messages"), keep=("broker_ts",))


def _changelog_sql(key: str, part: str, total: str) -> str:
    src = decoded_topic("broker_ts")
    return f"""
WITH b AS (
  SELECT epoch_us(broker_ts) // {TRIGGER_SECONDS * 1_000_000} AS batch_id, {window_start('broker_ts', 300)} AS window_start,
         {key}, {part} AS part
  FROM {src} GROUP BY ALL)
SELECT batch_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end, {key.split(' AS ')[-1]},
       CAST(sum(part) OVER (PARTITION BY window_start, {key.split(' AS ')[-1]} ORDER BY batch_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS {total}
FROM b"""


HOT_PRODUCTS_CHANGELOG_MODEL_SQL = _changelog_sql("item_id", f"sum({SCORE})", "total_hot_score")
BEHAVIOR_STATS_CHANGELOG_MODEL_SQL = _changelog_sql(f"{KIND} AS behavior_type", "count(*)", "total_count")


def hot_products_changelog_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the hot-item stream appends, batch by batch, for 10-second micro-batches of broker time."""
    records = _topic_records(spark, data_dir).withColumn("_score", hot_score())
    return as_changelog(records, "broker_ts", "item_id", "_score", FIVE_MINUTES, TRIGGER_SECONDS, "total_hot_score")


def behavior_stats_changelog_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the behavior-count stream appends, batch by batch."""
    records = _topic_records(spark, data_dir)
    typed = metrics.score_records(records, keep=("broker_ts",))
    return as_changelog(typed, "broker_ts", "behavior_type", None, FIVE_MINUTES, TRIGGER_SECONDS, "total_count")


STREAM_FINAL_HOT_SQL = _hot_items_sql(decoded_topic("broker_ts"), "broker_ts")
STREAM_FINAL_BEHAVIOR_SQL = _behavior_sql(decoded_topic("broker_ts"), "broker_ts", 300)
STREAM_FINAL_BEHAVIOR_10M_SQL = _behavior_sql(decoded_topic("broker_ts"), "broker_ts", 600)


def topic_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final state of the hot-item stream, computed in one batch over the topic."""
    return metrics.hot_items(_topic_records(spark, data_dir), "broker_ts", FIVE_MINUTES)


def topic_behavior_counts(spark: SparkSession, data_dir: str, duration: str = FIVE_MINUTES) -> DataFrame:
    """The final state of the behavior-count stream, computed in one batch over the topic."""
    return metrics.behavior_counts(_topic_records(spark, data_dir), "broker_ts", duration)

