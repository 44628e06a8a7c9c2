"""The live dashboard and the recount of its stored totals."""

from datetime import datetime

from pyspark.sql import functions as F

from cartpulse.operators import serving
from cartpulse.plans.live import LiveDashboard, differing_totals
from cartpulse.sources.topic import topic_stream
from tests.test_streaming import _write_batches


def _read(live, spark, topic, reading="first"):
    messages = topic_stream(spark, path=f"{topic}/*", file_name="*.parquet", max_per_trigger=1)
    live.start(messages, reading, available_now=True).await_all()
    live.refresh()
    return sorted((tuple(r) for r in live.hot_items().collect()), key=repr)


def test_restart_and_second_reading_change_no_row(spark, scratch):
    topic, live = f"{scratch}/topic", LiveDashboard(spark, f"{scratch}/live")
    # Export lines made up for the test: 13 fields with the item second and its category last.
    lines = [("f", 1, "header"), ("f", 2, ",I1" + "," * 11 + "美妆"), ("f", 3, ",I2" + "," * 11)]
    live.load_dimension(spark.createDataFrame(lines, "file_path string, line_no long, line string"))
    _write_batches(spark, topic, [0, 1, 2])
    _read(live, spark, topic)
    _write_batches(spark, topic, [3, 4, 5])
    rows = _read(live, spark, topic)
    totals = {(r[2], r[4]) for r in rows}
    assert {("I1", 15), ("I2", 6), ("I4", None)} <= totals
    assert {r[2]: r[3] for r in rows}["I1"] == "美妆" and {r[3] for r in rows if r[2] != "I1"} == {"未知"}
    kpi = live.answers()["kpi"].first()
    assert _read(live, spark, topic) == rows
    # A second reading that has only come as far as the first files, then all of them.
    _write_batches(spark, f"{scratch}/start", [0, 1])
    assert _read(live, spark, f"{scratch}/start", "behind") == rows
    assert _read(live, spark, topic, "second") == rows
    assert live.answers()["kpi"].first() == kpi


def test_answers_come_from_the_stored_tables(spark, scratch):
    live = LiveDashboard(spark, f"{scratch}/live")
    live.load_dimension(spark.createDataFrame([], "file_path string, line_no long, line string"))
    _write_batches(spark, f"{scratch}/topic", [0, 1, 2, 3, 4, 5])
    _read(live, spark, f"{scratch}/topic")
    answers = live.answers()
    assert answers["top_items"].count() == live.hot_items().count()
    assert answers["kpi"].first() == serving.kpi_totals(live.catalog.read("behavior_stats")).first()
    assert sum(r.view + r.purchase + r.interaction for r in answers["trend"].collect()) == sum(answers["kpi"].first())
    assert answers["category_heat"].count() == 0 and answers["summary"].first().total_categories == 0
    page = live.write_page()
    assert {q: spark.read.text(f"{page}/{q}").count() for q in answers} == {q: a.count() for q, a in answers.items()}


def test_recount_reports_each_kind_of_fault(spark):
    at = datetime(2025, 3, 1)
    schema = "metric string, window_start timestamp, name string, total long"
    same = [("hot_score", at, None, 5), ("hot_score", at, "null", None), ("behavior_count", at, "view", 2)]
    stored = [*same, ("hot_score", at, "changed", 4), ("hot_score", at, "lost", None), ("hot_score", at, "extra", None), ("hot_score", at, "Case", 1)]
    topic = [*same, ("hot_score", at, "changed", 3), ("hot_score", at, "lost", 7), ("hot_score", at, "missing", None), ("hot_score", at, "case", 1)]
    sides = [spark.createDataFrame(rows, schema).withColumn("found_in", F.lit(side)) for rows, side in ((stored, "stored"), (topic, "topic"))]
    found = {r.name: tuple(r)[3:] for r in differing_totals(*sides).collect()}
    assert found == {
        "changed": (4, 3, "both"),
        "lost": (None, 7, "both"),
        "extra": (None, None, "stored"),
        "missing": (None, None, "topic"),
        "Case": (1, None, "stored"),
        "case": (None, 1, "topic"),
    }
    assert differing_totals(sides[0], sides[0].withColumn("found_in", F.lit("topic"))).count() == 0
