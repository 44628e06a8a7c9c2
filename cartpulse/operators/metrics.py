"""Windowed item popularity and behavior counts.

Windows are epoch-aligned tumbling intervals ``[window_start, window_end)`` over a time
column chosen by the caller (receive time, broker time or processing time).  Both
aggregates are algebraic, so Spark combines them map-side before the shuffle: a hot
item that holds a large share of the rows still sends one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartpulse.functions.metrics import behavior_type, hot_score


def score_records(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each record's hot score and behavior type, next to the ``keep`` columns."""
    return events.select(*keep, hot_score().alias("hot_score"), "label").select(
        *keep, "hot_score", behavior_type(F.col("hot_score")).alias("behavior_type")
    )


def stamp_arrival(events: DataFrame, col: str = "processing_time", clock: Column | None = None) -> DataFrame:
    """Stamp records with the time they are processed (the micro-batch time in a stream)."""
    return events.withColumn(col, clock if clock is not None else F.current_timestamp())


def _windowed(time_col: str, duration: str) -> Column:
    return F.window(time_col, duration).alias("_w")


def hot_items(
    events: DataFrame, time_col: str, duration: str = "5 minutes", item_col: str = "item_id", counted: bool = False
) -> DataFrame:
    """Sum of hot scores per window and item; NULL when every score in the group is NULL.

    Zero scores and purchases count; nothing is ranked.  The item id is grouped exactly
    as given (NULL is a group of its own).  ``counted`` adds ``n_records``, the number of
    records in the group.
    """
    scored = events.select(time_col, item_col, hot_score().alias("_score"))
    agg = scored.groupBy(_windowed(time_col, duration), item_col).agg(
        F.sum("_score").alias("total_hot_score"), *([F.count(F.lit(1)).alias("n_records")] if counted else [])
    )
    return agg.select(
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        F.col(item_col).alias("item_id"),
        "total_hot_score",
        *(["n_records"] if counted else []),
    )


def behavior_counts(events: DataFrame, time_col: str, duration: str = "5 minutes") -> DataFrame:
    """Number of records per window and behavior type; absent types have no row."""
    typed = events.select(time_col, behavior_type().alias("behavior_type"))
    agg = typed.groupBy(_windowed(time_col, duration), "behavior_type").agg(
        F.count(F.lit(1)).alias("total_count")
    )
    return agg.select(
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        "behavior_type",
        "total_count",
    )


def behavior_counts_10m(events: DataFrame, time_col: str) -> DataFrame:
    """Behavior counts over the documented 10-minute windows."""
    return behavior_counts(events, time_col, "10 minutes")


def kpi_from_records(events: DataFrame) -> DataFrame:
    """All-time interaction, purchase and view record counts; always one row."""
    kind = behavior_type()
    return events.agg(
        *[F.count_if(kind == k).alias(k) for k in ("interaction", "purchase", "view")]
    )
