"""The streaming jobs: per-batch changelog, restart from a checkpoint, retried batch,
watermark.  Each golden micro-batch is one topic file; the file stream reads one file
per trigger."""

import os
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartpulse.operators.changelog import compact
from cartpulse.sinks.writers import append_batch
from cartpulse.sources.topic import encode_lines, topic_stream
from cartpulse.streaming.jobs import (
    HOT_CHANGELOG_SCHEMA,
    decoded_stream,
    hot_products_stream,
    read_changelog,
    start_changelog,
)

from tests.golden import W, records

R3 = {
    0: [("I1", 10)],
    1: [("I1", 15), ("I2", 8)],
    2: [("I2", 8)],
    3: [("I2", 6), ("I3", 6)],
    4: [("I1", 1)],
    5: [("I1", 3), ("I4", None)],
}


def _write_batches(spark, folder, batches, shift=None):
    recs = records(spark)
    if shift:
        recs = shift(recs)
    lines = encode_lines(recs, keep=("seq", "batch", "event_ts"))
    for b in batches:
        part = lines.filter(F.col("batch") == b).select(
            F.lit("behavior").alias("topic"),
            F.lit(0).alias("kpartition"),
            F.col("seq").cast("bigint").alias("msg_offset"),
            F.col("event_ts").alias("broker_ts"),
            F.col("value").cast("binary").alias("value"),
        )
        target = f"{folder}/part_{b:02d}"
        part.coalesce(1).write.parquet(target)
        stamp = time.time() + b
        for root, _, files in os.walk(target):
            for f in files:
                os.utime(os.path.join(root, f), (stamp, stamp))


def _run(spark, topic_dir, out, ckpt, watermark=None):
    messages = topic_stream(spark, path=f"{topic_dir}/*", file_name="*.parquet", max_per_trigger=1)
    agg = hot_products_stream(decoded_stream(messages), watermark=watermark)
    q = start_changelog(agg, out, ckpt, available_now=True)
    q.awaitTermination()
    assert q.exception() is None


def _by_batch(spark, out):
    log = read_changelog(spark, out, HOT_CHANGELOG_SCHEMA).collect()
    got = {}
    for r in log:
        got.setdefault(r.batch_id, []).append((r.item_id, r.total_hot_score))
    return {k: sorted(v, key=str) for k, v in got.items()}


def test_changelog_across_restart(spark, scratch):
    topic = f"{scratch}/topic"
    _write_batches(spark, topic, [0, 1, 2, 3])
    _run(spark, topic, f"{scratch}/out", f"{scratch}/ckpt")
    _write_batches(spark, topic, [4, 5])
    _run(spark, topic, f"{scratch}/out", f"{scratch}/ckpt")
    assert _by_batch(spark, f"{scratch}/out") == {k: sorted(v, key=str) for k, v in R3.items()}
    current = compact(read_changelog(spark, f"{scratch}/out", HOT_CHANGELOG_SCHEMA), ["window_start", "item_id"], "batch_id")
    assert sorted((r.window_start, r.item_id, r.total_hot_score) for r in current.collect()) == sorted([
        (W("2024-01-04 23:55:00"), "I1", 15), (W("2024-01-04 23:55:00"), "I2", 8),
        (W("2024-01-05 00:00:00"), "I1", 3), (W("2024-01-05 00:00:00"), "I2", 6),
        (W("2024-01-05 00:00:00"), "I3", 6), (W("2024-01-05 00:00:00"), "I4", None),
    ], key=str)


def test_retried_batch_is_stored_once(spark, scratch):
    out = f"{scratch}/out"
    write = append_batch(out)
    batch = spark.createDataFrame([("I1", 5)], "item_id string, total_hot_score bigint")
    write(batch, 7)
    write(batch, 7)
    assert spark.read.parquet(out).filter("batch_id = 7").count() == 1


def _late_w1(recs):
    # Two records dated 00:10 arrive first, then one record of W1 (23:55).
    late = F.when(F.col("seq") == 1, F.lit(2)).when(F.col("seq") == 2, F.lit(0)).when(F.col("seq") == 3, F.lit(1))
    when = (
        F.when(F.col("seq") == 2, F.lit("2024-01-05 00:10:00").cast("timestamp"))
        .when(F.col("seq") == 3, F.lit("2024-01-05 00:10:30").cast("timestamp"))
        .otherwise(F.col("event_ts"))
    )
    return recs.filter("seq IN (1, 2, 3)").withColumn("batch", late).withColumn("event_ts", when)


def test_watermark_drops_records_of_closed_windows(spark, scratch):
    topic = f"{scratch}/topic"
    _write_batches(spark, topic, [0, 1, 2], shift=_late_w1)
    _run(spark, topic, f"{scratch}/wm", f"{scratch}/wm_ckpt", watermark="1 minute")
    w1 = read_changelog(spark, f"{scratch}/wm", HOT_CHANGELOG_SCHEMA).filter(
        F.col("window_start") == F.lit("2024-01-04 23:55:00").cast("timestamp")
    )
    assert w1.count() == 0


def test_without_watermark_late_window_updates(spark, scratch):
    topic = f"{scratch}/topic"
    _write_batches(spark, topic, [0, 1, 2], shift=_late_w1)
    _run(spark, topic, f"{scratch}/nowm", f"{scratch}/nowm_ckpt")
    w1 = read_changelog(spark, f"{scratch}/nowm", HOT_CHANGELOG_SCHEMA).filter(
        F.col("window_start") == F.lit("2024-01-04 23:55:00").cast("timestamp")
    )
    assert [(r.item_id, r.total_hot_score) for r in w1.collect()] == [("I1", 10)]


def test_processing_time_windows_hold_every_record(spark, scratch):
    from cartpulse.streaming.jobs import BEHAVIOR_CHANGELOG_SCHEMA, behavior_stats_stream

    topic = f"{scratch}/topic"
    _write_batches(spark, topic, [0, 1, 2, 3, 4, 5])
    messages = topic_stream(spark, path=f"{topic}/*", file_name="*.parquet")
    agg = behavior_stats_stream(decoded_stream(messages, time_col=None))
    q = start_changelog(agg, f"{scratch}/pt", f"{scratch}/pt_ckpt", available_now=True)
    q.awaitTermination()
    log = read_changelog(spark, f"{scratch}/pt", BEHAVIOR_CHANGELOG_SCHEMA)
    current = compact(log, ["window_start", "behavior_type"], "batch_id")
    assert current.agg(F.sum("total_count")).first()[0] == 10
    assert current.filter(F.col("window_start") < F.lit("2026-01-01").cast("timestamp")).count() == 0


def test_realtime_service_equals_batch(spark, sf001):
    from cartpulse.plans import metrics, streams

    got = streams.realtime_metrics_job(spark, sf001)
    hot = metrics.topic_hot_items(spark, sf001)
    beh = metrics.topic_behavior_counts(spark, sf001)
    want = sorted(
        [("hot_score", r.window_start, r.item_id, r.total_hot_score) for r in hot.collect()]
        + [("behavior_count", r.window_start, r.behavior_type, r.total_count) for r in beh.collect()],
        key=str,
    )
    assert sorted(((r.metric, r.window_start, r.key, r.total) for r in got.collect()), key=str) == want


def test_watermarked_stream_keeps_on_time_totals(spark, sf001):
    from cartpulse.plans import metrics, streams

    # The whole topic arrives in one micro-batch, so no record is late for the watermark.
    got = streams.stream_hot_products_watermarked(spark, sf001)
    want = metrics.topic_hot_items(spark, sf001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_replayed_files_stream_back_in_order(spark, sf001, scratch):
    from cartpulse.sources.landed import replay_lines
    from cartpulse.sources.topic import decode_events, publish_lines
    from cartpulse.session import read_table

    messages = replay_lines(read_table(spark, sf001, "landed_lines"))
    publish_lines(messages, topic="behavior", path=f"{scratch}/topic")
    stream = topic_stream(spark, path=f"{scratch}/topic")
    q = stream.writeStream.format("parquet").option("path", f"{scratch}/seen").option(
        "checkpointLocation", f"{scratch}/seen_ckpt").trigger(availableNow=True).start()
    q.awaitTermination()
    seen = spark.read.parquet(f"{scratch}/seen")
    assert sorted(r.msg_offset for r in seen.collect()) == list(range(messages.count()))
    want = decode_events(messages.withColumnRenamed("seq", "msg_offset"), keep=("msg_offset",))
    got = decode_events(seen, keep=("msg_offset",))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("kind", ["hot", "behavior"])
def test_many_batches_of_real_messages_with_a_restart(spark, sf001, scratch, kind):
    from cartpulse.plans import metrics
    from cartpulse.session import read_table
    from cartpulse.streaming.jobs import BEHAVIOR_CHANGELOG_SCHEMA, behavior_stats_stream

    if kind == "hot":
        build, schema, key, total = hot_products_stream, HOT_CHANGELOG_SCHEMA, "item_id", "total_hot_score"
    else:
        build, schema, key, total = behavior_stats_stream, BEHAVIOR_CHANGELOG_SCHEMA, "behavior_type", "total_count"

    topic = read_table(spark, sf001, "topic_messages")
    # Cut the topic into 12 files in broker-time order; one file per micro-batch.
    in_order = Window.orderBy("broker_ts", "kpartition", "msg_offset")
    cuts = topic.withColumn("part", F.ntile(12).over(in_order)).checkpoint()

    def land(parts):
        for p in parts:
            target = f"{scratch}/topic/part_{p:02d}"
            cuts.filter(F.col("part") == p).drop("part").coalesce(1).write.parquet(target)
            stamp = time.time() + p
            for root, _, files in os.walk(target):
                for f in files:
                    os.utime(os.path.join(root, f), (stamp, stamp))

    def run():
        messages = topic_stream(spark, path=f"{scratch}/topic/*", file_name="*.parquet", max_per_trigger=1)
        q = start_changelog(build(decoded_stream(messages)), f"{scratch}/out", f"{scratch}/ckpt", available_now=True)
        q.awaitTermination()
        assert q.exception() is None

    land(range(1, 7))
    run()
    land(range(7, 13))
    run()
    log = read_changelog(spark, f"{scratch}/out", schema)
    assert log.select("batch_id").distinct().count() == 12
    current = compact(log, ["window_start", key], "batch_id").select("window_start", "window_end", key, total)
    want = metrics.topic_hot_items(spark, sf001) if kind == "hot" else metrics.topic_behavior_counts(spark, sf001)
    assert current.exceptAll(want).count() == 0 and want.exceptAll(current).count() == 0


def test_processing_time_stream_keeps_every_score(spark, sf001):
    from cartpulse.plans import metrics, streams

    got = streams.stream_hot_products_processing_time(spark, sf001)
    per_item = got.groupBy("item_id").agg(F.sum("total_hot_score").alias("s"))
    want = metrics.topic_hot_items(spark, sf001).groupBy("item_id").agg(F.sum("total_hot_score").alias("s"))
    assert per_item.exceptAll(want).count() == 0 and want.exceptAll(per_item).count() == 0
    assert got.filter(F.col("window_start") < F.lit("2026-01-01").cast("timestamp")).count() == 0
