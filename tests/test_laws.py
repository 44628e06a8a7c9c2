"""Laws the jobs promise: idempotent reloads, order independence, counts that add up."""

import os

from pyspark.sql import functions as F

from cartpulse.operators import dimension, metrics
from cartpulse.operators.changelog import compact
from cartpulse.plans import dashboard, dimension as dimension_jobs, ingest, metrics as metric_jobs
from cartpulse.plans import streams, warehouse
from cartpulse.plans.catalog import AnalyticsCatalog
from cartpulse.session import read_table
from cartpulse.sources.landed import parsed_lines


def _files(path):
    out = {}
    for root, _, files in os.walk(path):
        for f in files:
            p = os.path.join(root, f)
            out[p] = os.stat(p).st_mtime_ns
    return out


def _sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_reload_day_is_idempotent_and_local(spark, sf001, scratch):
    raw = read_table(spark, sf001, "behavior_log")
    full = warehouse.Warehouse(spark, f"{scratch}/full")
    full.load_detail(raw)
    expected = _sorted_rows(full.detail())

    wh = warehouse.Warehouse(spark, f"{scratch}/wh")
    wh.load_detail(raw)

    def other_days():
        folders = wh.catalog.current()["dwd_user_behavior"]
        return {p: m for day, folder in folders.items() if day != "2025-03-05" for p, m in _files(folder).items()}

    before = other_days()
    wh.load_detail(raw, days=["2025-03-05"])
    wh.load_detail(raw, days=["2025-03-05"])
    assert before == other_days() and before
    assert _sorted_rows(wh.detail()) == expected


def test_summaries_agree_per_day(spark, sf001):
    check = warehouse.warehouse_consistency_check(spark, sf001)
    assert check.filter(~F.col("agree")).count() == 0
    assert check.count() == read_table(spark, sf001, "behavior_log").select("land_dt").distinct().count()


def test_dimension_does_not_depend_on_partitioning(spark, sf001):
    lines = read_table(spark, sf001, "landed_lines")
    a = dimension.item_dimension(dimension.accepted_pairs(parsed_lines(lines)), ["file_path", "line_no"])
    shuffled = lines.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    b = dimension.item_dimension(dimension.accepted_pairs(parsed_lines(shuffled)), ["file_path", "line_no"])
    assert _sorted_rows(a) == _sorted_rows(b)


def test_audit_matches_the_other_dimension_jobs(spark, sf001):
    audit = dimension_jobs.dimension_load_audit(spark, sf001).first()
    assert audit.rows_rejected == dimension_jobs.rejected_short_lines(spark, sf001).count()
    assert audit.items == audit.rows_written == dimension_jobs.build_item_dimension(spark, sf001).count()


def test_replay_sequence_is_dense_and_in_file_order(spark, sf001):
    replay = ingest.replay_landed_files(spark, sf001)
    rows = replay.select("seq", "file_path", "line_no").collect()
    assert sorted(r.seq for r in rows) == list(range(len(rows)))
    by_seq = [(r.file_path, r.line_no) for r in sorted(rows, key=lambda r: r.seq)]
    assert by_seq == sorted(by_seq)


def test_encode_decode_law_on_the_raw_layer(spark, sf001):
    from cartpulse.sources.topic import decode_events
    from cartpulse.schema import EVENT_COLUMNS

    raw = read_table(spark, sf001, "behavior_log").withColumn("k", F.monotonically_increasing_id())
    raw = raw.checkpoint()
    # An empty string field reads back as NULL.
    expected = raw.select("k", *[F.when(F.col(c) != "", F.col(c)).alias(c) if c in ("user_id", "item_id", "category") else F.col(c)
                                 for c in EVENT_COLUMNS])
    back = decode_events(ingest.encode_lines(raw, keep=("k",)), keep=("k",))
    assert expected.exceptAll(back).count() == 0 and back.exceptAll(expected).count() == 0


def test_counts_add_up(spark, sf001):
    n = read_table(spark, sf001, "behavior_log").count()
    assert metric_jobs.behavior_counts_batch(spark, sf001).agg(F.sum("total_count")).first()[0] == n
    assert sum(metric_jobs.kpi_totals_from_log(spark, sf001).first()) == n
    five = metric_jobs.behavior_counts_batch(spark, sf001)
    ten = metric_jobs.behavior_counts_10m_batch(spark, sf001)
    folded = five.groupBy(
        F.window("window_start", "10 minutes").start.alias("window_start"), "behavior_type"
    ).agg(F.sum("total_count").alias("total_count"))
    assert _sorted_rows(folded) == _sorted_rows(ten.select("window_start", "behavior_type", "total_count"))


def test_changelog_model_ends_at_the_final_result(spark, sf001):
    model = metric_jobs.hot_products_changelog_model(spark, sf001)
    latest = compact(model, ["window_start", "item_id"], "batch_id").drop("batch_id")
    assert _sorted_rows(latest) == _sorted_rows(metric_jobs.topic_hot_items(spark, sf001))
    beh = metric_jobs.behavior_stats_changelog_model(spark, sf001)
    from pyspark.sql import Window

    prev = F.lag("total_count").over(Window.partitionBy("window_start", "behavior_type").orderBy("batch_id"))
    assert beh.withColumn("p", prev).filter("p IS NOT NULL AND total_count <= p").count() == 0


def test_stream_equals_batch(spark, sf001):
    assert _sorted_rows(streams.stream_hot_products(spark, sf001)) == _sorted_rows(metric_jobs.topic_hot_items(spark, sf001))


def test_approx_summary_is_close(spark, sf001):
    exact = dashboard.dashboard_summary(spark, sf001).first()
    approx = dashboard.approx_dashboard_summary(spark, sf001).first()
    assert abs(approx.total_items_approx - exact.total_items) <= 0.1 * exact.total_items
    assert (approx.total_categories, approx.latest_window) == (exact.total_categories, exact.latest_window)


def test_export_replaces_the_serving_table(spark, sf001, scratch):
    from cartpulse.operators import warehouse as ops

    catalog = AnalyticsCatalog(spark, f"{scratch}/analytics")
    summary = ops.category_daily(ops.clean_detail(read_table(spark, sf001, "behavior_log")))
    first = catalog.replace("category_daily_stats", summary)
    second = catalog.replace("category_daily_stats", summary.limit(3))
    assert _sorted_rows(first) == _sorted_rows(summary) and second.count() == 3
    assert _sorted_rows(spark.table(catalog.table("category_daily_stats")).select(*second.columns)) == _sorted_rows(second)


def test_created_tables_are_listed_and_keep_their_content(spark, sf001):
    built = dimension_jobs.build_item_dimension(spark, sf001).count()
    listing = {r.table_name: r for r in warehouse.create_analytics_tables(spark, sf001).collect()}
    assert len(listing) == 8
    assert listing["item_categories"].rows == built != read_table(spark, sf001, "item_categories").count()
    assert listing["hot_products"].rows == read_table(spark, sf001, "hot_products").count()
    assert listing["dwd_user_behavior"].partitioned_by == "dt"


def test_hot_items_group_exact_ids(spark, sf001):
    got = metric_jobs.hot_items_batch(spark, sf001)
    raw = read_table(spark, sf001, "behavior_log")
    assert got.select("item_id").distinct().count() == raw.select("item_id").distinct().count()
    assert got.agg(F.sum("total_hot_score")).first()[0] == raw.agg(F.sum(metrics.hot_score())).first()[0]


def test_warehouse_rerun_gives_the_same_tables(spark, sf001, scratch):
    raw, wh = read_table(spark, sf001, "behavior_log"), warehouse.Warehouse(spark, f"{scratch}/analytics")
    wh.load(raw)
    tables = [_sorted_rows(wh.detail()), _sorted_rows(wh.user_daily()), _sorted_rows(wh.category_daily())]
    wh.load(raw)
    assert [_sorted_rows(wh.detail()), _sorted_rows(wh.user_daily()), _sorted_rows(wh.category_daily())] == tables
    assert spark.table(wh.catalog.table("dwd_user_behavior")).count() == len(tables[0])
    assert spark.table(wh.catalog.table("ads_category_daily")).count() == len(tables[2])


def test_dimension_load_writes_its_reports(spark, sf001, scratch):
    parsed = parsed_lines(read_table(spark, sf001, "landed_lines"))
    counts = dimension_jobs.load_dimension(parsed, f"{scratch}/dim", report_dir=f"{scratch}/reports")
    assert counts["rejected_reported"] == counts["rows_rejected"] == dimension_jobs.rejected_short_lines(spark, sf001).count()
    assert counts["conflicts_reported"] == dimension_jobs.item_category_conflicts(spark, sf001).count()
    assert spark.read.parquet(f"{scratch}/reports/category_conflicts").count() == counts["conflicts_reported"]


def test_load_audit_matches_the_detail(spark, sf001):
    audit = {r.dt: r for r in warehouse.detail_load_audit(spark, sf001).collect()}
    from cartpulse.operators import warehouse as ops

    detail = ops.clean_detail(read_table(spark, sf001, "behavior_log")).groupBy("dt").count().collect()
    assert {r.dt: r["count"] for r in detail} == {d: r.detail_rows for d, r in audit.items() if r.detail_rows}
    assert all(r.raw_rows == r.dropped_rows + r.detail_rows for r in audit.values())
