"""Plan shape: filters reach the scan, columns are pruned, no Python runs per row,
top-k lists avoid a global sort, and compaction combines map-side."""

import pytest

from cartpulse.plans import dashboard, dimension, ingest, metrics, warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PLANS = [
    dashboard.top_hot_products, dashboard.category_heat, dashboard.kpi_latest_window, dashboard.dashboard_summary,
    dashboard.behavior_trend, metrics.hot_items_batch, metrics.hot_products_changelog_model,
    metrics.category_heat_from_log, ingest.decode_topic_payloads, ingest.raw_layer_scan, ingest.encode_event_lines,
    dimension.item_category_conflicts, dimension.item_dimension_from_raw_layer, warehouse.user_daily_summary,
    warehouse.warehouse_consistency_check,
]


@pytest.mark.parametrize("job", PLANS, ids=lambda j: j.__name__)
def test_no_python_in_the_plan(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_type_filter_reaches_the_scan(spark, sf001):
    plan = _plan(dashboard.behavior_type_filter(spark, sf001))
    assert "EqualTo(behavior_type,purchase)" in plan


def test_day_reload_reads_one_day(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/behavior_log.parquet").filter("land_dt IN ('2025-03-05')")
    from cartpulse.operators.warehouse import clean_detail

    plan = _plan(clean_detail(raw))
    assert "In(land_dt, [2025-03-05])" in plan or "EqualTo(land_dt,2025-03-05)" in plan


def test_scores_read_only_needed_columns(spark, sf001):
    plan = _plan(metrics.hot_items_batch(spark, sf001))
    read_schema = plan.split("ReadSchema: ")[1].split(">")[0]
    assert "price" not in read_schema and "user_id" not in read_schema
    assert "like_num" in read_schema


@pytest.mark.parametrize("job", [dashboard.top_hot_products, dashboard.recent_behavior_stats, dashboard.category_heat])
def test_top_lists_use_per_partition_top_k(spark, sf001, job):
    assert "TakeOrderedAndProject" in _plan(job(spark, sf001))


def test_compaction_is_a_partial_hash_aggregate(spark, sf001):
    plan = _plan(dashboard.compact_hot_products(spark, sf001))
    assert "HashAggregate" in plan and "Window" not in plan and "SortAggregate" not in plan


def test_heat_from_log_aggregates_before_the_join(spark, sf001):
    plan = _plan(metrics.category_heat_from_log(spark, sf001))
    # The per-item partial aggregate sits below the join with the dimension.
    assert plan.index("Join") < plan.rindex("HashAggregate")


def _all_jobs():
    import inspect

    from cartpulse.plans import dimension as dimension_jobs
    from cartpulse.plans import warehouse as warehouse_jobs

    jobs = []
    for mod in (dashboard, metrics, ingest, dimension_jobs, warehouse_jobs):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                jobs.append(pytest.param(fn, id=name))
    return jobs


@pytest.mark.parametrize("job", _all_jobs())
def test_no_cross_joins_or_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for marker in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert marker not in plan, marker


def test_reading_one_day_prunes_partitions(spark, sf001, scratch):
    from pyspark.sql import functions as F

    wh = warehouse.Warehouse(spark, f"{scratch}/wh")
    wh.load_detail(spark.read.parquet(f"{sf001}/behavior_log.parquet"))
    day = wh.detail().filter(F.col("dt") == "2025-03-05")
    plan = _plan(day)
    assert "PartitionFilters: [isnotnull(dt" in plan and "(dt#" in plan and "= 2025-03-05)" in plan
    from cartpulse.operators.warehouse import clean_detail

    raw_day = spark.read.parquet(f"{sf001}/behavior_log.parquet").filter("land_dt = '2025-03-05'")
    assert day.count() == clean_detail(raw_day).count() > 0
