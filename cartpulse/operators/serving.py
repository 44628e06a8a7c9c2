"""Dashboard queries over the stored results: top items, KPIs, trends, category heat.

Each takes the hot-item table (window_start, window_end, item_id, total_hot_score, id),
the behavior table (window_start, window_end, behavior_type, total_count, id) and the
item dimension (item_id, category).  Pass the raw changelog for the dashboard's own
numbers, or the ``compact``-ed table for current values.

Lists are top-k cuts with full tie-breakers, so Spark plans them as per-partition
top-k (no global sort).  Lookups against the dimension for a bounded list (at most the
list's length in keys) broadcast the list, never the dimension.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartpulse.functions.metrics import NO_WINDOW_YET, UNKNOWN_CATEGORY, behavior_label, hot_score
from cartpulse.functions.text import blank_to, utc_text
from cartpulse.operators.ordering import top_n

HOT_COLUMNS = ["id", "window_start", "window_end", "item_id", "total_hot_score"]
BEHAVIOR_COLUMNS = ["id", "window_start", "window_end", "behavior_type", "total_count"]


def hot_order() -> list[Column]:
    """Newest window first, then highest score (NULLs last), then item id, then newest row."""
    return [
        F.col("window_start").desc(),
        F.col("total_hot_score").desc_nulls_last(),
        F.col("item_id").asc_nulls_last(),
        F.col("id").desc(),
    ]


def behavior_order() -> list[Column]:
    """Newest window first, then behavior type, then newest row."""
    return [F.col("window_start").desc(), F.col("behavior_type").asc(), F.col("id").desc()]


def top_hot_products(hot: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` newest and hottest rows, numbered from 1; one global cut, so the list can
    reach into older windows."""
    return top_n(hot.select(*HOT_COLUMNS), hot_order(), n)


def recent_behavior(beh: DataFrame, n: int = 200) -> DataFrame:
    """The ``n`` newest behavior rows, numbered from 1."""
    return top_n(beh.select(*BEHAVIOR_COLUMNS), behavior_order(), n)


def _per_type(kind: str, value: str, how) -> Column:
    return F.coalesce(how(F.when(F.col("behavior_type") == kind, F.col(value))), F.lit(0)).cast("bigint")


def behavior_trend(rows: DataFrame) -> DataFrame:
    """Per window: the largest interaction, purchase and view counts (0 if absent),
    oldest window first.  The window is written 'yyyy-MM-dd HH:mm:ss' in UTC."""
    per_window = rows.groupBy("window_start").agg(
        *[_per_type(k, "total_count", F.max).alias(k) for k in ("interaction", "purchase", "view")]
    )
    return per_window.orderBy("window_start").select(
        utc_text("window_start").alias("window"), "interaction", "purchase", "view"
    )


def kpi_totals(beh: DataFrame) -> DataFrame:
    """All-time sums of total_count per behavior type, 0 when absent; always one row."""
    return beh.agg(*[_per_type(k, "total_count", F.sum).alias(k) for k in ("interaction", "purchase", "view")])


def latest_window(beh: DataFrame) -> DataFrame:
    """The rows of the newest window (greatest window_start, compared as time)."""
    newest = beh.agg(F.max("window_start").alias("window_start"))
    # A one-row aggregate: a proven size bound for the broadcast.
    return beh.join(F.broadcast(newest), "window_start", "left_semi").select(*beh.columns)


def kpi_latest(beh: DataFrame) -> DataFrame:
    """The newest window's count of each behavior type, 0 if absent; always one row."""
    return kpi_totals(latest_window(beh))


def behavior_type_filter(beh: DataFrame, kind: str) -> DataFrame:
    """Rows of one behavior type (exact, case-sensitive); the filter reaches the scan."""
    return beh.filter(F.col("behavior_type") == F.lit(kind))


def recent_windows(rows: DataFrame, n: int = 20) -> DataFrame:
    """Every row of the ``n`` newest distinct windows, changelog rows included.

    Also the exact pre-filter for a top-``n`` list of compacted rows: each window keeps
    at least one current row, so the ``n`` newest current rows lie in the ``n`` newest
    windows, and compaction then touches only those windows' rows.
    """
    newest = rows.select("window_start").distinct().orderBy(F.col("window_start").desc()).limit(n)
    # At most n rows: safe to broadcast.
    return rows.join(F.broadcast(newest), "window_start", "left_semi").select(*rows.columns)


def behavior_distribution(recent: DataFrame) -> DataFrame:
    """Pie slices: every row of the newest window among ``recent`` (one slice per row),
    labelled with the display name of its type.

    ``recent`` is a bounded top-k list, so the single-partition window holds at most
    its rows; a join with its own maximum would recompute the list instead.
    """
    newest = F.max("window_start").over(Window.partitionBy(F.lit(1)))
    return (
        recent.withColumn("_newest", newest)
        .filter(F.col("window_start") == F.col("_newest"))
        .select("id", behavior_label().alias("name"), F.col("total_count").alias("value"))
    )


def join_categories(hot: DataFrame, dim: DataFrame) -> DataFrame:
    """Inner join on the exact item id; items the dimension lacks vanish."""
    return hot.join(dim.select("item_id", "category"), "item_id").select("category", *HOT_COLUMNS)


def lookup_categories(hot: DataFrame, dim: DataFrame, default: str = UNKNOWN_CATEGORY) -> DataFrame:
    """Left lookup on the exact item id; a missing, NULL or empty category becomes ``default``."""
    joined = hot.join(dim.select("item_id", "category"), "item_id", "left")
    return joined.select(blank_to("category", default).alias("category"), *HOT_COLUMNS)


def _allowed_items(dim: DataFrame, selected: Sequence[str] | None) -> DataFrame:
    allowed = dim.filter(F.col("category").isNotNull() & (F.col("category") != ""))
    if selected is not None:
        allowed = allowed.filter(F.col("category").isin(list(selected)))
    return allowed.select("item_id")


def filter_categories(hot: DataFrame, dim: DataFrame, selected: Sequence[str] | None) -> DataFrame:
    """Rows whose item has a non-empty category among ``selected`` (exact match).

    ``selected=None`` means every category (uncategorized items drop out); an empty
    list means no filter.
    """
    if selected is not None and len(selected) == 0:
        return hot
    return hot.join(_allowed_items(dim, selected), "item_id", "left_semi").select(*hot.columns)


def search_items(hot: DataFrame, text: str) -> DataFrame:
    """Rows whose item id contains ``text`` ignoring case, as a literal substring.

    Empty text keeps every row; otherwise a NULL item id is dropped.
    """
    if text == "":
        return hot
    return hot.filter(F.lower(F.col("item_id")).contains(F.lower(F.lit(text))))


def hot_list(
    top: DataFrame,
    dim: DataFrame,
    selected: Sequence[str] | None,
    text: str,
    n: int,
    columns: Sequence[str],
) -> DataFrame:
    """Narrow a numbered top list by category and search, keep its first ``n`` rows in
    list order, renumber them and attach each item's category ('unknown' if none).

    ``top`` must be bounded (a top-k list).  Only the dimension rows of its items are
    read, found with a broadcast of those few keys.
    """
    keys = top.select("item_id").distinct()
    dim_rows = dim.select("item_id", "category").join(F.broadcast(keys), "item_id")
    kept = top
    if not (selected is not None and len(selected) == 0):
        kept = kept.join(F.broadcast(_allowed_items(dim_rows, selected)), "item_id", "left_semi")
    kept = search_items(kept, text)
    # dim_rows holds at most one row per listed item.
    labelled = kept.join(F.broadcast(dim_rows), "item_id", "left").withColumn(
        "category", blank_to("category", UNKNOWN_CATEGORY)
    )
    ranked = labelled.orderBy("position").limit(n)
    renumbered = ranked.withColumn("position", F.row_number().over(Window.orderBy("position")).cast("int"))
    return renumbered.select("position", *columns).orderBy("position")


def hot_chart(top: DataFrame, dim: DataFrame, selected: Sequence[str] | None = None, text: str = "", n: int = 20) -> DataFrame:
    """The chart: first ``n`` filtered rows with item, score and category."""
    return hot_list(top, dim, selected, text, n, ["item_id", "total_hot_score", "category"])


def hot_leaderboard(top: DataFrame, dim: DataFrame, selected: Sequence[str] | None = None, text: str = "", n: int = 30) -> DataFrame:
    """The leaderboard: first ``n`` filtered rows with category and window bounds."""
    return hot_list(
        top, dim, selected, text, n, ["item_id", "category", "total_hot_score", "window_start", "window_end"]
    )


def _heat(rows: DataFrame, k: int) -> DataFrame:
    per_category = rows.groupBy(blank_to("category", UNKNOWN_CATEGORY).alias("category")).agg(
        F.coalesce(F.sum("_score"), F.lit(0)).cast("bigint").alias("total_heat")
    )
    return per_category.orderBy(F.col("total_heat").desc(), F.col("category").asc()).limit(k)


def category_heat(hot: DataFrame, dim: DataFrame, recent: int | None = 1000, k: int = 20) -> DataFrame:
    """Hot scores of the newest ``recent`` categorized rows summed per category; the ``k`` hottest.

    Rows join the dimension on the exact item id first; the cut then keeps the newest
    rows (window_start desc, item_id, id desc).  NULL scores count as 0.
    """
    joined = hot.select("id", "window_start", "item_id", "total_hot_score").join(
        dim.select("item_id", "category"), "item_id"
    )
    if recent is not None:
        joined = joined.orderBy(
            F.col("window_start").desc(), F.col("item_id").asc(), F.col("id").desc()
        ).limit(recent)
    return _heat(joined.withColumnRenamed("total_hot_score", "_score"), k)


def category_heat_from_records(events: DataFrame, dim: DataFrame, k: int = 20) -> DataFrame:
    """Total hot score per category over raw records, via the dimension; the ``k`` hottest.

    Records are first summed per item (combined map-side, so a hot item costs one row
    per task); only the per-item sums meet the dimension.
    """
    per_item = events.groupBy("item_id").agg(F.sum(hot_score()).alias("_score"))
    joined = per_item.join(dim.select("item_id", "category"), "item_id")
    return _heat(joined, k)


def as_json_rows(df: DataFrame, col: str = "json") -> DataFrame:
    """Each row as one JSON object text, the shape an HTTP endpoint returns."""
    return df.select(F.to_json(F.struct(*df.columns)).alias(col))


def category_list(dim: DataFrame) -> DataFrame:
    """Distinct non-NULL categories in ascending code-point order."""
    return dim.select("category").filter(F.col("category").isNotNull()).distinct().orderBy("category")


def dashboard_summary(hot: DataFrame, dim: DataFrame, approx_rsd: float | None = None) -> DataFrame:
    """One row: distinct hot items, distinct categories, and the newest window's end as text.

    Both tables feed one aggregate (a union with side-specific columns), so no join of
    the two one-row results is needed.  With ``approx_rsd`` the item count is a
    HyperLogLog estimate with that relative standard deviation.
    """
    h = hot.select(
        F.col("item_id").alias("_item"), F.lit(None).cast("string").alias("_cat"), F.col("window_end").alias("_end")
    )
    d = dim.select(
        F.lit(None).cast("string").alias("_item"), F.col("category").alias("_cat"), F.lit(None).cast("timestamp").alias("_end")
    )
    both = h.unionByName(d)
    if approx_rsd is None:
        items = F.count_distinct("_item").alias("total_items")
    else:
        items = F.approx_count_distinct("_item", approx_rsd).cast("double").alias("total_items_approx")
    agg = both.agg(items, F.count_distinct("_cat").alias("total_categories"), F.max("_end").alias("_latest"))
    return agg.select(
        agg.columns[0],
        "total_categories",
        F.coalesce(utc_text("_latest"), F.lit(NO_WINDOW_YET)).alias("latest_window"),
    )
