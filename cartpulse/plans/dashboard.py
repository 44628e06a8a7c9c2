"""Dashboard jobs over the stored streaming results and the item dimension.

The stored ``hot_products`` and ``behavior_stats`` tables are changelogs (one row per
micro-batch that touched a key).  The plain jobs read them as stored, for parity with
the dashboard's own numbers; the ``*_compacted`` jobs first reduce them to the current
row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartpulse.functions.metrics import NO_WINDOW_YET, UNKNOWN_CATEGORY
from cartpulse.operators import serving
from cartpulse.operators.changelog import compact
from cartpulse.plans.sqlparts import utc_text
from cartpulse.session import read_table

HOT_KEY = ["window_start", "item_id"]
BEHAVIOR_KEY = ["window_start", "behavior_type"]

# Parameters the dashboard passes by default.
TOP_HOT_ROWS = 50
RECENT_BEHAVIOR_ROWS = 200
CHART_ROWS = 20
LEADERBOARD_ROWS = 30
HEAT_RECENT_ROWS = 1000
HEAT_CATEGORIES = 20
TREND_WINDOWS = 20
FILTER_CATEGORIES = ["美妆", "数码"]
LEADERBOARD_SEARCH = "Sku00"
SEARCH_TEXT = "sKu1000"
TYPE_FILTER = "purchase"


def _hot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hot_products")


def _beh(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "behavior_stats")


def _dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "item_categories")


def _compact_hot(spark: SparkSession, data_dir: str, newest: int | None = None) -> DataFrame:
    """Compacted hot rows; with ``newest``, only those of the newest windows (exact for a
    top-``newest`` list, as window_start is a compaction key)."""
    hot = _hot(spark, data_dir).select(*serving.HOT_COLUMNS)
    if newest is not None:
        hot = serving.recent_windows(hot, newest)
    return compact(hot, HOT_KEY)


def _compact_beh(spark: SparkSession, data_dir: str, newest: int | None = None) -> DataFrame:
    beh = _beh(spark, data_dir).select(*serving.BEHAVIOR_COLUMNS)
    if newest is not None:
        beh = serving.recent_windows(beh, newest)
    return compact(beh, BEHAVIOR_KEY)


HOT_ORDER_SQL = "window_start DESC, total_hot_score DESC NULLS LAST, item_id ASC NULLS LAST, id DESC"
BEHAVIOR_ORDER_SQL = "window_start DESC, behavior_type ASC, id DESC"

COMPACT_HOT_PRODUCTS_SQL = """
SELECT id, window_start, window_end, item_id, total_hot_score FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start, item_id ORDER BY id DESC) AS rn
  FROM hot_products) WHERE rn = 1"""

COMPACT_BEHAVIOR_STATS_SQL = """
SELECT id, window_start, window_end, behavior_type, total_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start, behavior_type ORDER BY id DESC) AS rn
  FROM behavior_stats) WHERE rn = 1"""


def compact_hot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hot-item changelog reduced to its last written row per window and item."""
    return _compact_hot(spark, data_dir)


def compact_behavior_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The behavior changelog reduced to its last written row per window and type."""
    return _compact_beh(spark, data_dir)


def _top_hot_sql(source: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {HOT_ORDER_SQL}) AS INTEGER) AS position,
       id, window_start, window_end, item_id, total_hot_score
FROM {source} ORDER BY {HOT_ORDER_SQL} LIMIT {TOP_HOT_ROWS}"""


TOP_HOT_PRODUCTS_SQL = _top_hot_sql("hot_products")
TOP_HOT_PRODUCTS_COMPACTED_SQL = _top_hot_sql(f"({COMPACT_HOT_PRODUCTS_SQL})")


def top_hot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 newest and hottest stored rows, as the hot-products list shows them."""
    return serving.top_hot_products(_hot(spark, data_dir), TOP_HOT_ROWS)


def top_hot_products_compacted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 newest and hottest current rows: one per window and item."""
    return serving.top_hot_products(_compact_hot(spark, data_dir, TOP_HOT_ROWS), TOP_HOT_ROWS)


def _recent_sql(source: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {BEHAVIOR_ORDER_SQL}) AS INTEGER) AS position,
       id, window_start, window_end, behavior_type, total_count
FROM {source} ORDER BY {BEHAVIOR_ORDER_SQL} LIMIT {RECENT_BEHAVIOR_ROWS}"""


RECENT_BEHAVIOR_STATS_SQL = _recent_sql("behavior_stats")


def recent_behavior_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 200 newest stored behavior rows."""
    return serving.recent_behavior(_beh(spark, data_dir), RECENT_BEHAVIOR_ROWS)


def _trend_sql(rows: str) -> str:
    per = ",\n  ".join(
        f"CAST(coalesce(max(CASE WHEN behavior_type = '{k}' THEN total_count END), 0) AS BIGINT) AS {k}"
        for k in ("interaction", "purchase", "view")
    )
    return f"""
SELECT {utc_text('window_start')} AS "window",
  {per}
FROM {rows} GROUP BY window_start ORDER BY window_start"""


BEHAVIOR_TREND_SQL = _trend_sql(f"({_recent_sql('behavior_stats')})")
BEHAVIOR_TREND_COMPACTED_SQL = _trend_sql(f"({_recent_sql(f'({COMPACT_BEHAVIOR_STATS_SQL})')})")

RECENT_WINDOWS_SQL = f"""
SELECT id, window_start, window_end, behavior_type, total_count FROM behavior_stats
WHERE window_start IN (SELECT DISTINCT window_start FROM behavior_stats ORDER BY window_start DESC LIMIT {TREND_WINDOWS})"""

BEHAVIOR_TREND_WHOLE_WINDOWS_SQL = _trend_sql(f"({RECENT_WINDOWS_SQL})")


def behavior_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend of the 200 newest rows: per window the largest count of each type."""
    return serving.behavior_trend(serving.recent_behavior(_beh(spark, data_dir), RECENT_BEHAVIOR_ROWS))


def behavior_trend_compacted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend of the 200 newest current rows."""
    return serving.behavior_trend(
        serving.recent_behavior(_compact_beh(spark, data_dir, RECENT_BEHAVIOR_ROWS), RECENT_BEHAVIOR_ROWS)
    )


def recent_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row of the 20 newest whole windows."""
    return serving.recent_windows(_beh(spark, data_dir).select(*serving.BEHAVIOR_COLUMNS), TREND_WINDOWS)


def behavior_trend_whole_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend over the 20 newest whole windows, so no window is cut in half."""
    return serving.behavior_trend(
        serving.recent_windows(_beh(spark, data_dir).select(*serving.BEHAVIOR_COLUMNS), TREND_WINDOWS)
    )


def _kpi_sql(source: str) -> str:
    per = ",\n  ".join(
        f"CAST(coalesce(sum(CASE WHEN behavior_type = '{k}' THEN total_count END), 0) AS BIGINT) AS {k}"
        for k in ("interaction", "purchase", "view")
    )
    return f"SELECT {per} FROM {source}"


KPI_TOTALS_SQL = _kpi_sql("behavior_stats")
KPI_TOTALS_COMPACTED_SQL = _kpi_sql(f"({COMPACT_BEHAVIOR_STATS_SQL})")
KPI_LATEST_WINDOW_SQL = _kpi_sql(
    f"({COMPACT_BEHAVIOR_STATS_SQL}) c WHERE window_start = (SELECT max(window_start) FROM behavior_stats)"
)


def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time totals over the stored rows (the dashboard's overcounting kept)."""
    return serving.kpi_totals(_beh(spark, data_dir))


def kpi_totals_compacted(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time totals over the current row of each window and type."""
    return serving.kpi_totals(_compact_beh(spark, data_dir))


def kpi_latest_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current counts of the newest window.  The window filter runs before compaction,
    on a grouping key, so only that window's rows are compacted."""
    return serving.kpi_totals(compact(serving.latest_window(_beh(spark, data_dir).select(*serving.BEHAVIOR_COLUMNS)), BEHAVIOR_KEY))


LATEST_BEHAVIOR_WINDOW_SQL = """
SELECT id, window_start, window_end, behavior_type, total_count FROM behavior_stats
WHERE window_start = (SELECT max(window_start) FROM behavior_stats)"""


def latest_behavior_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored rows of the newest window."""
    return serving.latest_window(_beh(spark, data_dir).select(*serving.BEHAVIOR_COLUMNS))


BEHAVIOR_TYPE_FILTER_SQL = f"""
SELECT id, window_start, window_end, behavior_type, total_count FROM behavior_stats
WHERE behavior_type = '{TYPE_FILTER}'"""


def behavior_type_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored purchase rows."""
    return serving.behavior_type_filter(_beh(spark, data_dir).select(*serving.BEHAVIOR_COLUMNS), TYPE_FILTER)


BEHAVIOR_DISTRIBUTION_SQL = f"""
WITH recent AS ({_recent_sql('behavior_stats')})
SELECT id,
  CASE WHEN behavior_type = 'interaction' THEN '互动' WHEN behavior_type = 'purchase' THEN '购买' ELSE '浏览' END AS name,
  total_count AS value
FROM recent WHERE window_start = (SELECT max(window_start) FROM recent)"""


def behavior_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pie slices of the newest window among the 200 newest rows."""
    return serving.behavior_distribution(serving.recent_behavior(_beh(spark, data_dir), RECENT_BEHAVIOR_ROWS))


ITEM_CATEGORY_MAP_SQL = "SELECT item_id, category FROM item_categories"


def item_category_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole item dimension as stored."""
    return _dim(spark, data_dir).select("item_id", "category")


CATEGORY_LIST_SQL = "SELECT DISTINCT category FROM item_categories WHERE category IS NOT NULL ORDER BY category"


def category_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct categories of the dimension in ascending order."""
    return serving.category_list(_dim(spark, data_dir))


def _blank_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} = '' THEN '{UNKNOWN_CATEGORY}' ELSE {c} END"


def _heat_sql(source: str) -> str:
    return f"""
WITH joined AS (
  SELECT h.id, h.window_start, h.item_id, h.total_hot_score, d.category
  FROM {source} h JOIN item_categories d ON h.item_id = d.item_id),
recent AS (SELECT * FROM joined ORDER BY window_start DESC, item_id ASC, id DESC LIMIT {HEAT_RECENT_ROWS})
SELECT {_blank_sql('category')} AS category, CAST(coalesce(sum(total_hot_score), 0) AS BIGINT) AS total_heat
FROM recent GROUP BY 1 ORDER BY total_heat DESC, category ASC LIMIT {HEAT_CATEGORIES}"""


CATEGORY_HEAT_SQL = _heat_sql("hot_products")
CATEGORY_HEAT_COMPACTED_SQL = _heat_sql(f"({COMPACT_HOT_PRODUCTS_SQL})")


def category_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot scores of the newest 1,000 categorized stored rows per category; hottest 20."""
    return serving.category_heat(_hot(spark, data_dir), _dim(spark, data_dir), HEAT_RECENT_ROWS, HEAT_CATEGORIES)


def category_heat_compacted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category heat over current rows only, without changelog overcounting.

    Rows of items the dimension lacks never reach the result, and item and window are
    compaction keys, so both cuts run before compaction: keep known items, then the
    1,000 newest of their windows (each holds at least one current, categorized row).
    """
    dim = _dim(spark, data_dir)
    known = _hot(spark, data_dir).select(*serving.HOT_COLUMNS).join(dim.select("item_id"), "item_id", "left_semi")
    recent = serving.recent_windows(known.select(*serving.HOT_COLUMNS), HEAT_RECENT_ROWS)
    return serving.category_heat(compact(recent, HOT_KEY), dim, HEAT_RECENT_ROWS, HEAT_CATEGORIES)


DASHBOARD_SUMMARY_SQL = f"""
SELECT (SELECT count(DISTINCT item_id) FROM hot_products) AS total_items,
       (SELECT count(DISTINCT category) FROM item_categories) AS total_categories,
       coalesce((SELECT {utc_text('max(window_end)')} FROM hot_products), '{NO_WINDOW_YET}') AS latest_window"""


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hot items, distinct categories and the newest window's end."""
    return serving.dashboard_summary(_hot(spark, data_dir), _dim(spark, data_dir))


def approx_dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary with a HyperLogLog estimate of distinct hot items (2% standard error)."""
    return serving.dashboard_summary(_hot(spark, data_dir), _dim(spark, data_dir), approx_rsd=0.02)


JOIN_HOT_CATEGORIES_SQL = """
SELECT d.category, h.id, h.window_start, h.window_end, h.item_id, h.total_hot_score
FROM hot_products h JOIN item_categories d ON h.item_id = d.item_id"""

LOOKUP_HOT_CATEGORIES_SQL = f"""
SELECT {_blank_sql('d.category')} AS category, h.id, h.window_start, h.window_end, h.item_id, h.total_hot_score
FROM hot_products h LEFT JOIN item_categories d ON h.item_id = d.item_id"""

FILTER_HOT_BY_CATEGORIES_SQL = f"""
SELECT id, window_start, window_end, item_id, total_hot_score FROM hot_products h
WHERE EXISTS (SELECT 1 FROM item_categories d WHERE d.item_id = h.item_id AND d.category <> ''
              AND d.category IN ({', '.join(repr(c) for c in FILTER_CATEGORIES)}))"""

SEARCH_HOT_ITEMS_SQL = f"""
SELECT id, window_start, window_end, item_id, total_hot_score FROM hot_products
WHERE contains(lower(item_id), lower('{SEARCH_TEXT}'))"""


def join_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored hot rows with their category; unknown items dropped."""
    return serving.join_categories(_hot(spark, data_dir), _dim(spark, data_dir))


def lookup_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored hot rows with their category, unknown items shown as 'unknown'."""
    return serving.lookup_categories(_hot(spark, data_dir), _dim(spark, data_dir))


def filter_hot_by_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored hot rows whose item is in one of the selected categories."""
    hot = _hot(spark, data_dir).select(*serving.HOT_COLUMNS)
    return serving.filter_categories(hot, _dim(spark, data_dir), FILTER_CATEGORIES)


def search_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored hot rows whose item id contains the search text, ignoring case."""
    return serving.search_items(_hot(spark, data_dir).select(*serving.HOT_COLUMNS), SEARCH_TEXT)


def _list_sql(source: str, where: str, n: int, cols: str) -> str:
    return f"""
WITH top AS ({_top_hot_sql(source)}),
kept AS (SELECT * FROM top t WHERE {where})
SELECT CAST(row_number() OVER (ORDER BY k.position) AS INTEGER) AS position, {cols}
FROM kept k LEFT JOIN item_categories d ON d.item_id = k.item_id
ORDER BY k.position LIMIT {n}"""


_ALL_CATEGORIES = (
    "EXISTS (SELECT 1 FROM item_categories d WHERE d.item_id = t.item_id AND d.category <> '' "
    "AND d.category IN (SELECT category FROM item_categories WHERE category IS NOT NULL))"
)
_SEARCH = f"contains(lower(t.item_id), lower('{LEADERBOARD_SEARCH}'))"

HOT_CHART_SQL = _list_sql(
    "hot_products", _ALL_CATEGORIES, CHART_ROWS, f"k.item_id, k.total_hot_score, {_blank_sql('d.category')} AS category"
)
_BOARD_COLS = f"k.item_id, {_blank_sql('d.category')} AS category, k.total_hot_score, k.window_start, k.window_end"
HOT_LEADERBOARD_SQL = _list_sql("hot_products", _SEARCH, LEADERBOARD_ROWS, _BOARD_COLS)
HOT_LEADERBOARD_COMPACTED_SQL = _list_sql(f"({COMPACT_HOT_PRODUCTS_SQL})", _SEARCH, LEADERBOARD_ROWS, _BOARD_COLS)


def _top_checkpointed(hot: DataFrame) -> DataFrame:
    # The 50-row list feeds several small joins; materializing it once keeps the
    # scan of the hot table to a single pass.
    return serving.top_hot_products(hot, TOP_HOT_ROWS).checkpoint(eager=True)


def hot_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hot-items chart with every category selected and no search text."""
    top = _top_checkpointed(_hot(spark, data_dir))
    return serving.hot_chart(top, _dim(spark, data_dir), selected=None, text="", n=CHART_ROWS)


def hot_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaderboard with no category filter and the search text 'Sku00'."""
    top = _top_checkpointed(_hot(spark, data_dir))
    return serving.hot_leaderboard(top, _dim(spark, data_dir), selected=[], text=LEADERBOARD_SEARCH, n=LEADERBOARD_ROWS)


def hot_leaderboard_compacted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaderboard built on the compacted top 50, so no item repeats in a window."""
    top = _top_checkpointed(_compact_hot(spark, data_dir, TOP_HOT_ROWS))
    return serving.hot_leaderboard(top, _dim(spark, data_dir), selected=[], text=LEADERBOARD_SEARCH, n=LEADERBOARD_ROWS)
