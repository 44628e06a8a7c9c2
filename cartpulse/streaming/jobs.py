"""The real-time metrics service: hot items and behavior counts per window.

Both queries read the event topic from its earliest offset, decode each CSV payload,
group by an epoch-aligned tumbling window of the event time and a key, and emit in
update mode: every micro-batch appends the running total of each key it touched, with
its batch id and insert time (a changelog).  A checkpoint per query restores offsets
and totals after a stop; the batch-id folders of the sink make a replayed batch
replace its first attempt.

Without a watermark the state keeps every window forever, as the original service
did; pass ``watermark`` to close windows and drop records that arrive after them.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartpulse.operators.metrics import behavior_counts, hot_items
from cartpulse.sinks.writers import append_batch
from cartpulse.sources.topic import decode_events

TRIGGER = "10 seconds"


def decoded_stream(messages: DataFrame, time_col: str | None = "broker_ts") -> DataFrame:
    """Decode a topic stream into records, keeping the event time as ``event_time``.

    ``time_col=None`` stamps each record with the time its micro-batch runs
    (processing time), so a backlog lands in the window in which it is processed.
    """
    clock = F.current_timestamp() if time_col is None else F.col(time_col).cast("timestamp")
    stamped = messages.withColumn("event_time", clock)
    return decode_events(stamped, keep=("event_time",))


def hot_products_stream(
    records: DataFrame, duration: str = "5 minutes", watermark: str | None = None, counted: bool = False
) -> DataFrame:
    """Running hot-score totals per window and item, with ``counted`` also the records in each."""
    if watermark:
        records = records.withWatermark("event_time", watermark)
    return hot_items(records, "event_time", duration, counted=counted)


def behavior_stats_stream(records: DataFrame, duration: str = "5 minutes", watermark: str | None = None) -> DataFrame:
    """Running record counts per window and behavior type."""
    if watermark:
        records = records.withWatermark("event_time", watermark)
    return behavior_counts(records, "event_time", duration)


def _prepare_changelog(spark: SparkSession, path: str, checkpoint: str) -> None:
    """Create ``path`` so it can be read before a batch has landed, and refuse a new
    ``checkpoint`` on a changelog that already holds batches: its batch numbers would start
    again at 0 and older, higher-numbered totals would win."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    folder, state = jvm.org.apache.hadoop.fs.Path(path), jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/offsets")
    fs = folder.getFileSystem(conf)
    fs.mkdirs(folder)
    if len(fs.listStatus(folder)) and not state.getFileSystem(conf).exists(state):
        raise ValueError(f"{path} holds batches of another checkpoint; start the new one on an empty changelog")


def start_changelog(
    aggregate: DataFrame,
    out_path: str,
    checkpoint: str,
    *,
    name: str | None = None,
    trigger: str | None = TRIGGER,
    available_now: bool = False,
    sink: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start ``aggregate`` in update mode, appending each batch to the changelog at ``out_path``.

    ``available_now`` processes what is there and stops (backfills and tests);
    otherwise a micro-batch runs every ``trigger``.  ``sink`` replaces the file
    changelog with another ``foreachBatch`` function, e.g. ``append_batch_jdbc``.
    """
    if sink is None:
        _prepare_changelog(aggregate.sparkSession, out_path, checkpoint)
        sink = append_batch(out_path)
    writer = (
        aggregate.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def read_changelog(spark: SparkSession, out_path: str, value_schema: str) -> DataFrame:
    """Read a changelog written by ``start_changelog``: its rows plus ``batch_id``.

    ``id`` rises with the batch and is unique, as the dashboard functions expect.
    """
    schema = f"id bigint, {value_schema}, created_at timestamp, batch_id bigint"
    return spark.read.schema(schema).parquet(out_path)


HOT_CHANGELOG_SCHEMA = "window_start timestamp, window_end timestamp, item_id string, total_hot_score bigint"
BEHAVIOR_CHANGELOG_SCHEMA = "window_start timestamp, window_end timestamp, behavior_type string, total_count bigint"


@dataclass
class RealtimeJob:
    """The two running queries of the service and where they write."""

    spark: SparkSession
    hot: StreamingQuery
    behavior: StreamingQuery
    hot_path: str
    behavior_path: str

    def await_any(self, timeout: float | None = None) -> None:
        """Block until either of the two queries stops, or for ``timeout`` seconds.

        Other streams of the session do not count.  Raises the error of a query that failed.
        """
        end = None if timeout is None else time.monotonic() + timeout
        while self.hot.isActive and self.behavior.isActive:
            left = 1.0 if end is None else min(1.0, end - time.monotonic())
            if left <= 0:
                return
            self.hot.awaitTermination(left)
        for q in (self.hot, self.behavior):
            if q.exception():
                raise q.exception()

    def await_all(self) -> None:
        """Block until both queries end (available-now runs drain the topic and stop)."""
        for q in (self.hot, self.behavior):
            q.awaitTermination()
            if q.exception():
                raise q.exception()

    def stop(self) -> None:
        for q in (self.hot, self.behavior):
            if q.isActive:
                q.stop()


def start_realtime_job(
    messages: DataFrame,
    root: str,
    *,
    behavior_window: str = "5 minutes",
    watermark: str | None = None,
    trigger: str | None = TRIGGER,
    available_now: bool = False,
) -> RealtimeJob:
    """Start both aggregations from one topic definition, each with its own checkpoint.

    Output goes to ``<root>/hot_products`` and ``<root>/behavior_stats``; checkpoints to
    ``<root>/_checkpoints/<query>``.
    """
    records = decoded_stream(messages)
    hot_path, beh_path = f"{root}/hot_products", f"{root}/behavior_stats"
    hot = start_changelog(
        hot_products_stream(records, watermark=watermark),
        hot_path,
        f"{root}/_checkpoints/hot_products",
        trigger=trigger,
        available_now=available_now,
    )
    beh = start_changelog(
        behavior_stats_stream(records, behavior_window, watermark=watermark),
        beh_path,
        f"{root}/_checkpoints/behavior_stats",
        trigger=trigger,
        available_now=available_now,
    )
    return RealtimeJob(messages.sparkSession, hot, beh, hot_path, beh_path)
