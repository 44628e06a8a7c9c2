"""The dashboard fed by the event topic: one service from the landed files and the stream to
the page.

The streams append running totals to a changelog.  ``refresh`` merges what is new in it into
the lasting serving tables, which the dashboard reads.  A stored total carries the number of
messages it has counted, and the total that has counted the most is the current one.  So
neither a restart nor a second reading of the topic from its start changes a stored row, and
a reading that is still catching up never replaces a better total.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.functions.metrics import UNKNOWN_CATEGORY
from cartpulse.functions.text import utc_text
from cartpulse.operators import dimension, serving
from cartpulse.operators.changelog import compact
from cartpulse.plans.catalog import AnalyticsCatalog
from cartpulse.plans.dashboard import (
    BEHAVIOR_KEY,
    COMPACT_BEHAVIOR_STATS_SQL,
    COMPACT_HOT_PRODUCTS_SQL,
    HEAT_CATEGORIES,
    HEAT_RECENT_ROWS,
    HOT_KEY,
    RECENT_BEHAVIOR_ROWS,
    TOP_HOT_ROWS,
)
from cartpulse.plans.dimension import BUILD_ITEM_DIMENSION_SQL, FILE_ORDER
from cartpulse.plans.metrics import STREAM_FINAL_BEHAVIOR_SQL, STREAM_FINAL_HOT_SQL, topic_behavior_counts, topic_hot_items
from cartpulse.plans.streams import topic_of
from cartpulse.schema import STREAM_PROGRESS_SCHEMA
from cartpulse.session import read_table, run_folder
from cartpulse.sources.landed import parsed_lines
from cartpulse.streaming.jobs import (
    BEHAVIOR_CHANGELOG_SCHEMA,
    HOT_CHANGELOG_SCHEMA,
    TRIGGER,
    RealtimeJob,
    behavior_stats_stream,
    decoded_stream,
    hot_products_stream,
    read_changelog,
    start_changelog,
)

# Serving table -> its key and the columns its stream appends.
STREAMED = {
    "hot_products": (HOT_KEY, HOT_CHANGELOG_SCHEMA),
    "behavior_stats": (BEHAVIOR_KEY, BEHAVIOR_CHANGELOG_SCHEMA),
}


class LiveDashboard:
    """The serving tables under ``root``, the streams that feed them and the answers they give."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.catalog = spark, AnalyticsCatalog(spark, root)

    def load_dimension(self, lines: DataFrame) -> None:
        """Replace the item dimension by the one built from landed lines."""
        pairs = dimension.accepted_pairs(parsed_lines(lines))
        self.catalog.replace("item_categories", dimension.item_dimension(pairs, FILE_ORDER))

    def start(
        self, messages: DataFrame, reading: str = "first", *, trigger: str | None = TRIGGER, available_now: bool = False
    ) -> RealtimeJob:
        """Start both streams on the topic.

        Starting again with the same ``reading`` goes on where it stopped; a new name reads
        the topic from its start, for example after its checkpoint was lost.
        """
        records, root = decoded_stream(messages), self.catalog.root
        counted = behavior_stats_stream(records).withColumn("n_records", F.col("total_count"))
        streams = {"hot_products": hot_products_stream(records, counted=True), "behavior_stats": counted}
        paths = {name: f"{root}/changelog/{name}/reading={reading}" for name in streams}
        hot, behavior = (
            start_changelog(rows, paths[name], f"{root}/checkpoints/{name}/{reading}", trigger=trigger, available_now=available_now)
            for name, rows in streams.items()
        )
        return RealtimeJob(self.spark, hot, behavior, paths["hot_products"], paths["behavior_stats"])

    def refresh(self) -> None:
        """Bring the serving tables up to date with the changelogs.

        Reads only batches not merged yet and rewrites only the days of their windows.
        """
        held = self.catalog.current()
        merged = {(r.table_name, r.reading): r.batch_id for r in self.catalog.read("stream_progress").collect()}
        changes = {}
        for name, (key, schema) in STREAMED.items():
            log = read_changelog(self.spark, f"{self.catalog.root}/changelog/{name}", f"{schema}, n_records bigint, reading string")
            old = [(F.col("reading") == r) & (F.col("batch_id") <= b) for (n, r), b in merged.items() if n == name]
            new = log.where(~reduce(lambda a, b: a | b, old, F.lit(False))).withColumn("dt", utc_text("window_start", "yyyy-MM-dd"))
            touched = new.groupBy("reading", "dt").agg(F.max("batch_id").alias("batch_id")).collect()
            for r in touched:
                merged[name, r.reading] = max(merged.get((name, r.reading), -1), r.batch_id)
            if touched:
                days = held.get(name, {})
                stored = self.catalog.read(name, {r.dt: days[r.dt] for r in touched if r.dt in days})
                rows = compact(stored.unionByName(new.select(*stored.columns)), key, "n_records")
                changes[name] = self.catalog.write(name, rows.hint("rebalance", "dt"))
        if changes:
            progress = self.spark.createDataFrame([(*k, b) for k, b in merged.items()], STREAM_PROGRESS_SCHEMA)
            self.catalog.publish(changes | {"stream_progress": self.catalog.write("stream_progress", progress.coalesce(1))})

    def _table(self, name: str) -> DataFrame:
        return self.spark.table(self.catalog.table(name))

    def answers(self) -> dict[str, DataFrame]:
        """What the dashboard's page shows, each from the stored tables alone."""
        hot, behavior, items = (self._table(n) for n in ("hot_products", "behavior_stats", "item_categories"))
        return {
            "top_items": serving.top_hot_products(hot, TOP_HOT_ROWS),
            "kpi": serving.kpi_totals(behavior),
            "trend": serving.behavior_trend(serving.recent_behavior(behavior, RECENT_BEHAVIOR_ROWS)),
            "category_heat": serving.category_heat(hot, items, HEAT_RECENT_ROWS, HEAT_CATEGORIES),
            "summary": serving.dashboard_summary(hot, items),
        }

    def write_page(self) -> str:
        """Write every answer as JSON rows for the page to fetch; returns their folder."""
        folder = f"{run_folder(self.spark, 'dashboard_page')}"
        for question, rows in self.answers().items():
            serving.as_json_rows(rows, "value").coalesce(1).write.text(f"{folder}/{question}")
        return folder

    def hot_items(self) -> DataFrame:
        """The current total of every window and item with the item's category."""
        rows = serving.lookup_categories(self._table("hot_products"), self._table("item_categories"))
        return rows.select("window_start", "window_end", "item_id", "category", "total_hot_score")


LIVE_DASHBOARD_SQL = f"""
SELECT h.window_start, h.window_end, h.item_id, coalesce(nullif(d.category, ''), '{UNKNOWN_CATEGORY}') AS category, h.total_hot_score
FROM ({STREAM_FINAL_HOT_SQL}) h LEFT JOIN ({BUILD_ITEM_DIMENSION_SQL}) d ON h.item_id = d.item_id"""


def live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole service once over what the topic and the landed files hold, and return
    every stored hot-item total with its category."""
    live = LiveDashboard(spark, run_folder(spark, "live_dashboard"))
    live.load_dimension(read_table(spark, data_dir, "landed_lines"))
    live.start(topic_of(spark, data_dir), available_now=True).await_all()
    live.refresh()
    live.write_page()
    return live.hot_items()


def _totals(metric: str, rows: DataFrame, name: str, total: str, found_in: str) -> DataFrame:
    return rows.select(
        F.lit(metric).alias("metric"),
        "window_start",
        F.col(name).alias("name"),
        F.col(total).cast("bigint").alias("total"),
        F.lit(found_in).alias("found_in"),
    )


def differing_totals(stored: DataFrame, recounted: DataFrame) -> DataFrame:
    """Totals that one side lacks or that differ between the sides.

    Both sides have metric, window_start, name, total and found_in, and one row per metric,
    window and name.  NULL names and NULL totals equal each other.  One aggregate over both
    sides compares them, so no join has to bring equal names together.
    """

    def one(side: str):
        return F.max(F.when(F.col("found_in") == side, F.col("total")))

    both = stored.unionByName(recounted).groupBy("metric", "window_start", "name").agg(
        one("stored").alias("stored_total"),
        one("topic").alias("recounted_total"),
        F.when(F.count("*") == 2, F.lit("both")).otherwise(F.max("found_in")).alias("found_in"),
    )
    return both.where((F.col("found_in") != "both") | ~F.col("stored_total").eqNullSafe(F.col("recounted_total"))).select(
        "metric", "window_start", "name", "stored_total", "recounted_total", "found_in"
    )


STORED_METRICS_RECOUNT_SQL = f"""
WITH s AS (
  SELECT 'hot_score' AS metric, window_start, item_id AS name, CAST(total_hot_score AS BIGINT) AS total FROM ({COMPACT_HOT_PRODUCTS_SQL})
  UNION ALL
  SELECT 'behavior_count', window_start, behavior_type, CAST(total_count AS BIGINT) FROM ({COMPACT_BEHAVIOR_STATS_SQL})),
t AS (
  SELECT 'hot_score' AS metric, window_start, item_id AS name, CAST(total_hot_score AS BIGINT) AS total FROM ({STREAM_FINAL_HOT_SQL})
  UNION ALL
  SELECT 'behavior_count', window_start, behavior_type, CAST(total_count AS BIGINT) FROM ({STREAM_FINAL_BEHAVIOR_SQL}))
SELECT coalesce(s.metric, t.metric) AS metric, coalesce(s.window_start, t.window_start) AS window_start, coalesce(s.name, t.name) AS name,
       s.total AS stored_total, t.total AS recounted_total,
       CASE WHEN s.metric IS NULL THEN 'topic' WHEN t.metric IS NULL THEN 'stored' ELSE 'both' END AS found_in
FROM s FULL OUTER JOIN t ON s.metric = t.metric AND s.window_start = t.window_start AND s.name IS NOT DISTINCT FROM t.name
WHERE s.metric IS NULL OR t.metric IS NULL OR s.total IS DISTINCT FROM t.total"""


def stored_metrics_recount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored streaming total that differs from a recount of the whole event topic."""
    hot = compact(read_table(spark, data_dir, "hot_products").select("id", *HOT_KEY, "total_hot_score"), HOT_KEY)
    behavior = compact(read_table(spark, data_dir, "behavior_stats").select("id", *BEHAVIOR_KEY, "total_count"), BEHAVIOR_KEY)
    stored = _totals("hot_score", hot, "item_id", "total_hot_score", "stored").unionByName(
        _totals("behavior_count", behavior, "behavior_type", "total_count", "stored")
    )
    recounted = _totals("hot_score", topic_hot_items(spark, data_dir), "item_id", "total_hot_score", "topic").unionByName(
        _totals("behavior_count", topic_behavior_counts(spark, data_dir), "behavior_type", "total_count", "topic")
    )
    return differing_totals(stored, recounted)
