"""The streaming result tables are changelogs: every micro-batch appends the running
total of each key it touched.  These helpers reduce a changelog to current rows and
model a stream's changelog in batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def compact(changelog: DataFrame, keys: Sequence[str], order_col: str = "id") -> DataFrame:
    """One row per key: the row with the greatest ``order_col`` (the last written).

    Not the largest value, since a later total can be lower.  ``max_by`` is combined
    map-side, so a key with many rows never lands whole in one task.  One ``max_by``
    per column (rather than one over a struct) keeps fixed-width columns in a hash
    aggregate; ``order_col`` must be unique for the columns to come from one row.
    NULL keys form their own groups.
    """
    rest = [c for c in changelog.columns if c not in keys and c != order_col]
    latest = changelog.groupBy(*keys).agg(
        F.max(order_col).alias(order_col), *[F.max_by(c, order_col).alias(c) for c in rest]
    )
    return latest.select(*changelog.columns)


def batch_of(time_col: str, trigger_seconds: int = 10):
    """Micro-batch number of a timestamp: floor(epoch seconds / trigger length)."""
    micros = F.unix_micros(F.col(time_col))
    step = F.lit(trigger_seconds * 1_000_000)
    return F.floor((micros - F.pmod(micros, step)) / step).cast("bigint")


def as_changelog(
    events: DataFrame,
    time_col: str,
    key_col: str,
    value_col: str | None,
    duration: str = "5 minutes",
    trigger_seconds: int = 10,
    total_col: str = "total",
) -> DataFrame:
    """Batch model of a streaming aggregate in update mode.

    Each record falls in micro-batch ``floor(epoch seconds / trigger_seconds)``.  For every
    batch and every (window, key) touched in it, one row carries the running total over
    this and earlier batches: a sum of ``value_col`` (NULL while every value is NULL),
    or a record count when ``value_col`` is None.  Per-batch partial aggregates are taken
    first, so the running-total window sees one row per batch and key only.
    """
    agg = F.count(F.lit(1)) if value_col is None else F.sum(value_col)
    per_batch = events.groupBy(
        batch_of(time_col, trigger_seconds).alias("batch_id"),
        F.window(time_col, duration).alias("_w"),
        F.col(key_col),
    ).agg(agg.alias("_part"))
    running = Window.partitionBy("_w", key_col).orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_batch.select(
        "batch_id",
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        key_col,
        F.sum("_part").over(running).alias(total_col),
    )
