"""Golden results on ten hand-made records, row order included."""

from decimal import Decimal

from pyspark.sql import functions as F

from cartpulse.functions.metrics import behavior_type, hot_score
from cartpulse.operators import dimension, metrics, serving, warehouse
from cartpulse.operators.changelog import as_changelog, compact

from tests.golden import W, records


def _rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_hot_score_and_type(spark):
    df = records(spark).orderBy("seq").select(hot_score().alias("s"), behavior_type().alias("k"))
    got = df.collect()
    assert [r.s for r in got] == [10, 0, 5, 8, None, 6, 6, 1, None, 2]
    kinds = {k: [i + 1 for i, r in enumerate(got) if r.k == k] for k in ("purchase", "interaction", "view")}
    assert kinds == {"purchase": [3, 7, 9], "interaction": [1, 4, 6, 8, 10], "view": [2, 5]}


def test_hot_items(spark):
    got = metrics.hot_items(records(spark), "event_ts").orderBy("window_start", "item_id")
    assert _rows(got, "window_start", "item_id", "total_hot_score") == [
        (W("2024-01-04 23:55:00"), "I1", 15),
        (W("2024-01-04 23:55:00"), "I2", 8),
        (W("2024-01-05 00:00:00"), "I1", 3),
        (W("2024-01-05 00:00:00"), "I2", 6),
        (W("2024-01-05 00:00:00"), "I3", 6),
        (W("2024-01-05 00:00:00"), "I4", None),
    ]
    assert all(r.window_end - r.window_start == W("2024-01-01 00:05:00") - W("2024-01-01 00:00:00") for r in got.collect())


def test_behavior_counts_add_up(spark):
    got = metrics.behavior_counts(records(spark), "event_ts").orderBy("window_start", "behavior_type")
    assert _rows(got, "behavior_type", "total_count") == [
        ("interaction", 2), ("purchase", 1), ("view", 2), ("interaction", 3), ("purchase", 2),
    ]
    ten = metrics.behavior_counts_10m(records(spark), "event_ts")
    assert ten.agg(F.sum("total_count")).first()[0] == 10


def test_changelog_model_per_micro_batch(spark):
    # Ten-second batches of event time reproduce the per-batch emission of the stream.
    recs = records(spark).withColumn("_s", hot_score())
    log = as_changelog(recs, "event_ts", "item_id", "_s", total_col="total_hot_score")
    latest = compact(log.withColumnRenamed("batch_id", "id"), ["window_start", "item_id"])
    assert sorted(_rows(latest, "item_id", "total_hot_score"), key=str) == sorted(
        [("I1", 15), ("I2", 8), ("I1", 3), ("I2", 6), ("I3", 6), ("I4", None)], key=str
    )


def _detail(spark):
    return warehouse.clean_detail(records(spark), dt="dt")


def test_user_daily(spark):
    got = warehouse.user_daily(_detail(spark)).orderBy("dt", "user_id")
    assert _rows(got, "dt", "user_id", "total_views", "total_likes", "total_cart", "total_purchase", "total_spend") == [
        ("2024-01-04", "U1", 5, 6, 1, 1, Decimal("100.00")),
        ("2024-01-04", "U2", 5, 7, 1, 0, Decimal("0.00")),
        ("2024-01-04", "U3", 1, None, 0, 0, Decimal("0.00")),
        ("2024-01-05", "U1", 5, 2, 0, 0, Decimal("0.00")),
        ("2024-01-05", "U2", 2, 0, 0, 1, Decimal("35.00")),
        ("2024-01-05", "U3", 3, 4, 1, 1, Decimal("20.00")),
    ]


def test_category_daily_and_consistency(spark):
    detail = _detail(spark)
    got = warehouse.category_daily(detail).orderBy("dt", "category")
    assert sorted(_rows(got, "dt", "category", "total_pv", "total_likes", "total_purchase"), key=str) == sorted([
        ("2024-01-04", "服饰", 6, 6, 1), ("2024-01-04", "数码", 4, 7, 0), ("2024-01-04", "美妆", 1, None, 0),
        ("2024-01-05", "服饰", 3, 1, 0), ("2024-01-05", "数码", 5, 2, 0), ("2024-01-05", "美妆", 1, None, 1),
        ("2024-01-05", "未知", 1, 3, 1),
    ], key=str)
    check = warehouse.consistency_check(warehouse.user_daily(detail), warehouse.category_daily(detail))
    assert [r.agree for r in check.collect()] == [True, True]


def _pairs(spark):
    recs = records(spark).select(
        F.lit("f").alias("src_file"), F.col("seq").cast("bigint").alias("line_no"), "item_id", "category"
    )
    return dimension.raw_layer_pairs(recs)


def test_dimension_and_conflicts(spark):
    pairs = _pairs(spark)
    dim = dimension.item_dimension(pairs, ["src_file", "line_no"]).orderBy("item_id")
    assert _rows(dim, "item_id", "category") == [("I1", "服饰"), ("I2", "数码"), ("I3", ""), ("I4", "美妆")]
    conflicts = dimension.category_conflicts(pairs, dim, ["line_no"])
    assert _rows(conflicts, "line_no", "item_id", "kept_category", "seen_category") == [(5, "I2", "数码", "美妆")]


def _stored(spark):
    """Compacted hot and behavior tables, with ids in insert order."""
    recs = records(spark)
    hot = metrics.hot_items(recs, "event_ts")
    beh = metrics.behavior_counts(recs, "event_ts")
    hot = hot.withColumn("id", F.monotonically_increasing_id()).select(*serving.HOT_COLUMNS)
    beh = beh.withColumn("id", F.monotonically_increasing_id()).select(*serving.BEHAVIOR_COLUMNS)
    dim = dimension.item_dimension(_pairs(spark), ["src_file", "line_no"])
    return hot, beh, dim


def test_kpis_trend_and_pie(spark):
    hot, beh, dim = _stored(spark)
    assert tuple(serving.kpi_totals(beh).first()) == (5, 3, 2)
    assert tuple(serving.kpi_latest(beh).first()) == (3, 2, 0)
    trend = serving.behavior_trend(serving.recent_behavior(beh))
    assert [tuple(r) for r in trend.collect()] == [("2024-01-04 23:55:00", 2, 1, 2), ("2024-01-05 00:00:00", 3, 2, 0)]
    pie = serving.behavior_distribution(serving.recent_behavior(beh))
    assert sorted((r.name, r.value) for r in pie.collect()) == [("互动", 3), ("购买", 2)]


def test_heat_summary_and_lists(spark):
    hot, beh, dim = _stored(spark)
    heat = serving.category_heat(hot, dim)
    assert [tuple(r) for r in heat.collect()] == [("服饰", 18), ("数码", 14), ("未知", 6), ("美妆", 0)]
    assert tuple(serving.dashboard_summary(hot, dim).first()) == (4, 4, "2024-01-05 00:05:00")
    top = serving.top_hot_products(hot)
    assert _rows(top, "position", "item_id") == [(1, "I2"), (2, "I3"), (3, "I1"), (4, "I4"), (5, "I1"), (6, "I2")]
    every = serving.hot_leaderboard(top, dim, selected=None)
    assert [r.item_id for r in every.collect()] == ["I2", "I1", "I4", "I1", "I2"]
    nothing = serving.hot_leaderboard(top, dim, selected=[])
    assert [(r.item_id, r.category) for r in nothing.collect()][:2] == [("I2", "数码"), ("I3", "未知")]
    search = serving.hot_leaderboard(top, dim, selected=[], text="i1")
    assert _rows(search, "position", "item_id", "window_start") == [
        (1, "I1", W("2024-01-05 00:00:00")), (2, "I1", W("2024-01-04 23:55:00"))
    ]


def test_empty_inputs(spark):
    hot, beh, dim = _stored(spark)
    assert tuple(serving.kpi_totals(beh.limit(0)).first()) == (0, 0, 0)
    assert tuple(serving.dashboard_summary(hot.limit(0), dim.limit(0)).first()) == (0, 0, "暂无")
    assert serving.top_hot_products(hot.limit(0)).count() == 0
    assert serving.category_heat(hot.limit(0), dim).count() == 0


def test_rows_as_json(spark):
    import json

    hot, beh, dim = _stored(spark)
    rows = [json.loads(r.json) for r in serving.as_json_rows(serving.kpi_totals(beh)).collect()]
    assert rows == [{"interaction": 5, "purchase": 3, "view": 2}]
