"""Purchase likelihood: ranks purchases higher, never looks at the newest day's labels."""

from pyspark.sql import functions as F

from cartpulse.plans.purchases import score_newest_day
from cartpulse.session import read_table


def _scores(df):
    return {(r.src_file, r.line_no): r.likelihood for r in df.collect()}


def test_ranking_and_independence_of_the_newest_labels(spark, sf001):
    raw = read_table(spark, sf001, "behavior_log")
    newest = raw.agg(F.max("land_dt")).first()[0]
    scored = score_newest_day(raw)
    rows = scored.collect()
    assert len(rows) == raw.where(F.col("land_dt") == newest).select("src_file", "line_no").distinct().count()
    assert all(0 <= r.likelihood <= 1 for r in rows)
    bought = [r.likelihood for r in rows if r.label == 1]
    other = [r.likelihood for r in rows if r.label is not None and r.label != 1]
    wins = sum((b > o) + (b == o) / 2 for b in bought for o in other)
    assert wins / (len(bought) * len(other)) >= 0.6
    flipped = raw.withColumn("label", F.when(F.col("land_dt") == newest, 1 - F.col("label")).otherwise(F.col("label")))
    assert _scores(score_newest_day(flipped.withColumn("label", F.col("label").cast("int")))) == _scores(scored)


def test_copies_count_once_and_a_first_day_has_scores(spark, sf001):
    raw = read_table(spark, sf001, "behavior_log")
    assert _scores(score_newest_day(raw.union(raw))) == _scores(score_newest_day(raw))
    first = raw.where(F.col("land_dt") == "2025-03-01")
    assert set(_scores(score_newest_day(first)).values()) == {0.5}
