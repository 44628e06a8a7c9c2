"""Jobs that write, rerun or restart keep right results; expected values are written by hand."""

import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartpulse.functions.text import csv_fields
from cartpulse.operators import serving
from cartpulse.operators import warehouse as ops
from cartpulse.plans import dimension as dimension_jobs
from cartpulse.plans import warehouse
from cartpulse.plans.catalog import AnalyticsCatalog
from cartpulse.schema import EVENT_SCHEMA
from cartpulse.session import lasting_folder
from cartpulse.sources.topic import topic_stream
from cartpulse.streaming.jobs import (
    HOT_CHANGELOG_SCHEMA,
    decoded_stream,
    hot_products_stream,
    read_changelog,
    start_changelog,
    start_realtime_job,
)
from tests.test_streaming import _write_batches


# Lines made up for the test; some are deliberately malformed.
@pytest.mark.parametrize(
    "line,fields",
    [
        ('"ab"c,d', ['"ab"c', "d"]),
        ('"a" ,b', ['"a" ', "b"]),
        ('"a,b"c,d', ['"a,b"c', "d"]),
        ('"a,b",c', ["a,b", "c"]),
        ('"say ""hi""",x', ['say "hi"', "x"]),
        ('a,,"', ["a", "", '"']),
    ],
)
def test_text_after_a_closing_quote_stays(spark, line, fields):
    assert spark.createDataFrame([(line,)], "line string").select(csv_fields("line")).first()[0] == fields


def _raw(spark, rows):
    """Records made up for the test: (user, item, price, label, day), other fields NULL."""
    given = spark.createDataFrame(rows, "user_id string, item_id string, price float, label int, land_dt string")
    return given.select(
        *[F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in EVENT_SCHEMA],
        "land_dt",
    )


def test_one_price_cannot_stop_the_summary(spark):
    inf, nan = float("inf"), float("nan")
    rows = [("a", "i", 1e17, 1, "d"), ("a", "i", 1.0, 1, "d"), ("b", "i", 2.5, 1, "d"), ("c", "i", inf, 1, "d"), ("e", "i", nan, 1, "d")]
    got = {r.user_id: r.total_spend for r in ops.user_daily(ops.clean_detail(_raw(spark, rows))).collect()}
    most = Decimal("9999999999999999.99")
    assert got == {"a": most, "b": Decimal("2.50"), "c": most, "e": None}


def test_reload_clears_a_day_without_usable_rows(spark, scratch):
    rows = [("a", "i", 1.0, 1, "2025-03-01"), ("b", "i", 1.0, 1, "2025-03-02")]
    wh = warehouse.Warehouse(spark, scratch)
    wh.load(_raw(spark, rows))
    table = AnalyticsCatalog(spark, scratch).table("dwd_user_behavior")
    assert spark.table(table).count() == 2
    kept = {r.f for r in wh.detail().where("dt = '2025-03-02'").select(F.col("_metadata.file_path").alias("f")).collect()}
    wh.load(_raw(spark, [(None, "i", 1.0, 1, "2025-03-01")]), days=["2025-03-01"])
    assert [(r.user_id, r.dt) for r in spark.table(table).collect()] == [("b", "2025-03-02")]
    assert {r.f for r in wh.detail().select(F.col("_metadata.file_path").alias("f")).collect()} == kept


def test_warehouse_and_serving_tables_last(spark, sf001):
    catalog = AnalyticsCatalog(spark, lasting_folder(spark, sf001))
    built = dimension_jobs.build_item_dimension(spark, sf001).count()
    before = {d.name for d in spark.catalog.listDatabases()}
    assert dimension_jobs.build_item_dimension(spark, sf001).count() == built
    warehouse.daily_warehouse_load(spark, sf001)
    assert {d.name for d in spark.catalog.listDatabases()} == before
    assert spark.table(catalog.table("item_categories")).count() == built
    assert spark.table(catalog.table("dwd_user_behavior")).count() == warehouse.clean_detail(spark, sf001).count()


def _stream(spark, topic, out, checkpoint):
    records = decoded_stream(topic_stream(spark, path=f"{topic}/*", max_per_trigger=1))
    start_changelog(hot_products_stream(records), out, checkpoint, available_now=True).awaitTermination()


def test_new_checkpoint_on_an_old_changelog_is_refused(spark, scratch):
    _write_batches(spark, f"{scratch}/topic", [0, 1])
    _stream(spark, f"{scratch}/topic", f"{scratch}/out", f"{scratch}/first")
    _stream(spark, f"{scratch}/topic", f"{scratch}/out", f"{scratch}/first")
    with pytest.raises(ValueError, match="another checkpoint"):
        _stream(spark, f"{scratch}/topic", f"{scratch}/out", f"{scratch}/second")


def test_dashboard_reads_the_stream_output(spark, scratch):
    _write_batches(spark, f"{scratch}/topic", [0, 1])
    _stream(spark, f"{scratch}/topic", f"{scratch}/out", f"{scratch}/state")
    rows = read_changelog(spark, f"{scratch}/out", HOT_CHANGELOG_SCHEMA)
    assert rows.select("id").distinct().count() == rows.count()
    assert serving.top_hot_products(rows).first().total_hot_score == 15


def test_service_waits_for_its_own_queries(spark, scratch):
    _write_batches(spark, f"{scratch}/topic", [0])
    _stream(spark, f"{scratch}/topic", f"{scratch}/out", f"{scratch}/state")  # a stream that has ended
    job = start_realtime_job(topic_stream(spark, path=f"{scratch}/topic/*"), f"{scratch}/service", trigger="1 second")
    try:
        started = time.monotonic()
        job.await_any(3)
        assert time.monotonic() - started >= 3 and job.hot.isActive
        job.behavior.stop()
        job.await_any()
        assert job.hot.isActive
    finally:
        job.stop()
