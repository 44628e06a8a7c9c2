"""The command-line entries, run in-process on the test session."""

from pyspark.sql import functions as F

from cartpulse.__main__ import main as run_job
from cartpulse.plans import metrics
from cartpulse.streaming.__main__ import main as run_service


def test_job_cli_writes_the_result(spark, sf001, scratch):
    run_job(["cartpulse.plans.metrics:hot_items_batch", sf001, f"{scratch}/hot"])
    got = spark.read.parquet(f"{scratch}/hot")
    want = metrics.hot_items_batch(spark, sf001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_service_cli_drains_the_topic(spark, sf001, scratch):
    run_service([f"{scratch}/svc", "--path", f"{sf001}/topic_messages.parque[t]", "--available-now"])
    counts = spark.read.parquet(f"{scratch}/svc/behavior_stats").agg(F.sum("total_count")).first()[0]
    assert counts == spark.read.parquet(f"{sf001}/topic_messages.parquet").count()
