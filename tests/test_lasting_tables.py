"""Lasting tables: loads replace their own days, earlier results stay readable, erased users stay out."""

import pytest
from pyspark.sql import functions as F

from cartpulse.operators import warehouse as ops
from cartpulse.plans import dimension, warehouse
from cartpulse.plans.catalog import AnalyticsCatalog
from tests.test_reruns import _raw

DAYS = ["2025-03-01", "2025-03-02", "2025-03-03"]
# Records made up for the test: user, item, price, label, landing day.
ROWS = [(u, "i", 1.0, n % 2, d) for n, d in enumerate(DAYS) for u in ("a", "b", f"only{n}")]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _tables(wh):
    return [_rows(t()) for t in (wh.detail, wh.user_daily, wh.category_daily)]


def _files(wh, name="dwd_user_behavior"):
    return wh.catalog.current()[name]


@pytest.fixture
def wh(spark, scratch):
    loaded = warehouse.Warehouse(spark, scratch)
    loaded.load(_raw(spark, ROWS))
    return loaded


def test_results_stay_readable_after_later_jobs(spark, sf001):
    jobs = (warehouse.clean_detail, warehouse.user_daily_summary, warehouse.category_daily_summary, dimension.build_item_dimension)
    results = [job(spark, sf001) for job in jobs]
    counts = [r.count() for r in results]
    warehouse.reload_detail_day(spark, sf001)
    warehouse.daily_warehouse_load(spark, sf001)
    for job in jobs:
        job(spark, sf001)
    assert [r.groupBy().count().first()[0] for r in results] == counts


def test_full_load_clears_a_day_without_rows(spark, wh):
    wh.load(_raw(spark, [(None if r[4] == DAYS[1] else r[0], *r[1:]) for r in ROWS]))
    assert {r.dt for r in wh.detail().collect()} == {DAYS[0], DAYS[2]} == {r.dt for r in wh.rows_per_day().collect()}


def test_any_split_into_runs_gives_the_same_warehouse(spark, wh, scratch):
    other = warehouse.Warehouse(spark, f"{scratch}/other")
    for days in (DAYS[2:], DAYS[:1], DAYS[:2], DAYS[2:]):
        other.load(_raw(spark, ROWS), days)
    assert _tables(other) == _tables(wh) and _rows(other.rows_per_day()) == _rows(wh.rows_per_day())
    before = _files(other)
    other.load(_raw(spark, []), DAYS[2:])
    left = {r.dt: tuple(r)[1:] for r in other.rows_per_day().collect()}
    assert left == {d: (3, 3, 1, 1) for d in DAYS[:2]}
    assert _files(other) == {d: before[d] for d in DAYS[:2]}


def test_a_failed_load_changes_nothing(spark, wh):
    tables = _tables(wh)
    broken = _raw(spark, ROWS).withColumn("pv_count", F.raise_error(F.lit("broken input")).cast("int"))
    with pytest.raises(Exception, match="broken input"):
        wh.load(broken)
    assert _tables(wh) == tables and _rows(spark.table(wh.catalog.table("dwd_user_behavior"))) == tables[0]


def test_a_new_catalog_finds_the_stored_tables(spark, wh):
    counts = _rows(wh.rows_per_day())
    for name in ("dwd_user_behavior", "dws_user_daily", "ads_category_daily", "category_daily_stats"):
        spark.sql(f"DROP TABLE {wh.catalog.table(name)}")
    again = warehouse.Warehouse(spark, wh.catalog.root)
    again.catalog.create_all()
    assert _rows(again.rows_per_day()) == counts


def test_erased_users_are_gone_and_stay_out(spark, wh, scratch):
    raw, before, files = _raw(spark, ROWS), _tables(wh), _files(wh)
    wh.erase_users([])
    wh.erase_users(["nobody", "A", "only"])
    assert _tables(wh) == before and _files(wh) == files
    without = warehouse.Warehouse(spark, f"{scratch}/without")
    without.load(raw.where("user_id <> 'only1'"))
    for _ in range(2):
        wh.erase_users(["only1"])
        assert _tables(wh) == _tables(without)
    assert {d: f for d, f in _files(wh).items() if d != DAYS[1]} == {d: f for d, f in files.items() if d != DAYS[1]}
    assert files[DAYS[1]] in {r.folder for r in wh.catalog.superseded().collect()}
    wh.load(raw, [DAYS[1]])
    assert _tables(wh) == _tables(without)
    wh.load(raw)
    assert _tables(wh) == _tables(without)


def test_erasing_everyone_empties_the_tables(spark, wh):
    wh.erase_users([r[0] for r in ROWS])
    assert _tables(wh) == [[], [], []] and wh.rows_per_day().count() == 0


def test_empty_input(spark, scratch):
    wh = warehouse.Warehouse(spark, scratch)
    wh.load(_raw(spark, []))
    assert _tables(wh) == [[], [], []]
    wh.erase_users(["a"])
    wh.load(_raw(spark, ROWS))
    assert "a" not in {r.user_id for r in wh.detail().collect()}


def test_catalog_names_differ_by_root(spark, scratch):
    assert AnalyticsCatalog(spark, f"{scratch}/a").databases != AnalyticsCatalog(spark, f"{scratch}/b").databases


def test_summaries_of_stored_detail(spark, wh):
    assert _rows(wh.user_daily()) == _rows(ops.user_daily(wh.detail()))
