"""Ordering helpers: global sequence numbers and numbered top-k lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_sequence(df: DataFrame, order: Sequence[Column | str], seq_col: str = "seq") -> DataFrame:
    """Number rows 0, 1, 2, ... in the order of ``order`` without one-partition sorting.

    Rows are range-partitioned on the order keys and sorted inside each partition;
    each partition's row count then gives its offset.  Only the per-partition counts
    (one row per partition) meet in a single task.  The tagged rows are checkpointed
    so the partition assignment cannot change between the two passes, which also cuts
    the lineage.  ``order`` should be a unique key for the numbering to be stable.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    tagged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_seq_part", F.spark_partition_id())
        .withColumn("_seq_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    before = Window.orderBy("_seq_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_seq_part")
        .agg(F.count(F.lit(1)).alias("_seq_n"), F.min("_seq_row").alias("_seq_first"))
        .withColumn("_seq_offset", F.coalesce(F.sum("_seq_n").over(before), F.lit(0)))
        .drop("_seq_n")
    )
    # One row per partition: a bounded table, safe to broadcast.
    return (
        tagged.join(F.broadcast(offsets), "_seq_part")
        .withColumn(seq_col, F.col("_seq_offset") + F.col("_seq_row") - F.col("_seq_first"))
        .drop("_seq_part", "_seq_row", "_seq_first", "_seq_offset")
    )


def top_n(df: DataFrame, order: Sequence[Column], n: int | None, position_col: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered from 1 (all rows when ``n`` is None).

    With a limit Spark plans a per-partition top-k (TakeOrderedAndProject), so only
    ``n`` rows per partition move; the numbering window then sees at most ``n`` rows.
    """
    if n is None:
        numbered = with_sequence(df, order, "_position")
        numbered = numbered.withColumn(position_col, (F.col("_position") + 1).cast("int"))
    else:
        ranked = df.orderBy(*order).limit(n)
        numbered = ranked.withColumn(position_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(position_col, *df.columns)
