"""The item-to-category dimension: the first category seen for each item wins.

"First" needs an order, which a DataFrame does not have, so every function takes the
order columns explicitly (file path then line number for landed files).  The winner is
found with ``min_by`` over the order key, an aggregate Spark combines map-side, so the
result does not depend on how the input is split or shuffled, and a hot item never
sends all its rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartpulse.functions.text import strip_ws
from cartpulse.schema import CATEGORY_FIELD, ITEM_FIELD, MIN_DIMENSION_FIELDS


def accepted_pairs(parsed: DataFrame) -> DataFrame:
    """(file_path, line_no, item_id, category) of lines with at least 13 CSV fields.

    Takes fields 1 and 12 (from 0), stripped of Unicode white space; an empty 13th
    field is kept as the empty string.
    """
    return parsed.filter(F.col("n_fields") >= MIN_DIMENSION_FIELDS).select(
        "file_path",
        "line_no",
        strip_ws(F.get("fields", ITEM_FIELD)).alias("item_id"),
        strip_ws(F.get("fields", CATEGORY_FIELD)).alias("category"),
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Data lines with fewer than 13 CSV fields (blank lines have 0), unchanged."""
    return parsed.filter(F.col("n_fields") < MIN_DIMENSION_FIELDS).select(
        "file_path", "line_no", "line", F.col("n_fields").cast("int").alias("n_fields")
    )


def raw_layer_pairs(raw: DataFrame) -> DataFrame:
    """(src_file, line_no, item_id, category) from typed raw records.

    Rows without an item id are skipped; a NULL category counts as the empty string.
    """
    return raw.filter(F.col("item_id").isNotNull()).select(
        "src_file",
        "line_no",
        strip_ws("item_id").alias("item_id"),
        F.coalesce(strip_ws("category"), F.lit("")).alias("category"),
    )


def item_dimension(pairs: DataFrame, order: Sequence[str]) -> DataFrame:
    """One row per distinct item id (exact comparison): the category of its first row."""
    first = F.min_by(F.col("category"), F.struct(*order))
    return pairs.groupBy("item_id").agg(first.alias("category"))


def category_conflicts(pairs: DataFrame, dimension: DataFrame, key: Sequence[str]) -> DataFrame:
    """Every row whose category differs from the one its item kept (repeats kept).

    The item's first row always agrees with itself, so it never appears.  Spark picks
    the join: a broadcast when the dimension's measured size is small, otherwise a
    sort-merge join whose skewed partitions adaptive execution splits.
    """
    kept = dimension.select("item_id", F.col("category").alias("kept_category"))
    joined = pairs.join(kept, "item_id")
    return joined.filter(F.col("category") != F.col("kept_category")).select(
        *key, "item_id", "kept_category", F.col("category").alias("seen_category")
    )


def key_collisions(dimension: DataFrame) -> DataFrame:
    """Dimension rows whose ids differ from another row's only in letter case.

    The dimension holds one row per id, so a folded-id group is just the case variants
    of one id; counting over that small window reads the dimension once.
    """
    folded = dimension.withColumn("folded_id", F.lower("item_id"))
    sharing = F.count(F.lit(1)).over(Window.partitionBy("folded_id"))
    return folded.withColumn("_n", sharing).filter("_n > 1").select("item_id", "category", "folded_id")


def load_audit(parsed: DataFrame) -> DataFrame:
    """One row: data lines read, lines rejected as short, and distinct accepted items.

    A single pass: the item count is a distinct aggregate over accepted lines only.
    """
    accepted = F.col("n_fields") >= MIN_DIMENSION_FIELDS
    item = F.when(accepted, strip_ws(F.get("fields", ITEM_FIELD)))
    return parsed.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(~accepted).alias("rows_rejected"),
        F.count_distinct(item).alias("items"),
    )
