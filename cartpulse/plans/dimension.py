"""Item dimension jobs: build it from landed files or from the raw layer, report
conflicts, rejected lines, load counts and case collisions, and replace the serving
table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cartpulse.operators import dimension
from cartpulse.plans.catalog import AnalyticsCatalog
from cartpulse.plans.sqlparts import csv_list, strip
from cartpulse.session import lasting_folder, read_table, run_folder
from cartpulse.schema import MIN_DIMENSION_FIELDS
from cartpulse.sinks.writers import write_counted, write_table
from cartpulse.sources.landed import parsed_lines

log = logging.getLogger(__name__)

FILE_ORDER = ["file_path", "line_no"]
RAW_ORDER = ["src_file", "line_no"]


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_lines(read_table(spark, data_dir, "landed_lines"))


def landed_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dimension from landed files: first accepted line per item in file order."""
    return dimension.item_dimension(dimension.accepted_pairs(_parsed(spark, data_dir)), FILE_ORDER)


_PARSED_SQL = f"""(SELECT file_path, line_no, line, f, len(f) AS n FROM
  (SELECT file_path, line_no, line, {csv_list('line')} AS f FROM landed_lines WHERE line_no > 1))"""

_PAIRS_SQL = f"""(SELECT file_path, line_no, {strip('f[2]')} AS item_id, {strip('f[13]')} AS category
  FROM {_PARSED_SQL} WHERE n >= 13)"""

_FIRST_SQL = f"""(SELECT item_id, category, file_path, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY file_path, line_no) AS rn FROM {_PAIRS_SQL})
  WHERE rn = 1)"""

BUILD_ITEM_DIMENSION_SQL = f"SELECT item_id, category FROM {_FIRST_SQL}"


def load_dimension(parsed: DataFrame, path: str, report_dir: str | None = None) -> dict:
    """Build the dimension from parsed landed lines, replace the table at ``path`` with it,
    and count the load in the same pass: lines read, lines rejected as short, rows written.

    The counts are observed while the rows flow through the job, so the audit costs
    no second scan; rows written equal the distinct accepted items.  With
    ``report_dir``, the rejected lines and the later lines whose category disagrees with
    the stored dimension are written there as reports, and counted.
    """
    lines_seen = Observation("dimension_lines")
    watched = parsed.observe(
        lines_seen,
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("n_fields") < MIN_DIMENSION_FIELDS).alias("rows_rejected"),
    )
    written = write_counted(dimension.item_dimension(dimension.accepted_pairs(watched), FILE_ORDER), path, fmt="parquet")
    seen = lines_seen.get
    counts = {
        "rows_read": int(seen["rows_read"]),
        "rows_rejected": int(seen["rows_rejected"]),
        "items": written,
        "rows_written": written,
    }
    if report_dir is not None:
        stored = parsed.sparkSession.read.parquet(path)
        counts["rejected_reported"] = write_counted(
            dimension.rejected_lines(parsed), f"{report_dir}/rejected_lines", fmt="parquet"
        )
        counts["conflicts_reported"] = write_counted(
            dimension.category_conflicts(dimension.accepted_pairs(parsed), stored, FILE_ORDER),
            f"{report_dir}/category_conflicts",
            fmt="parquet",
        )
    log.info("dimension load into %s: %s", path, counts)
    return counts


def build_item_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension from landed files and replace the serving table with it.

    The new dimension and its rejected-line and conflict reports are written to a folder of
    this run first; the serving table's whole content is then replaced in one commit.
    """
    run = run_folder(spark, "item_dimension")
    load_dimension(_parsed(spark, data_dir), f"{run}/item_categories", report_dir=f"{run}/reports")
    catalog = AnalyticsCatalog(spark, lasting_folder(spark, data_dir))
    return catalog.replace("item_categories", spark.read.parquet(f"{run}/item_categories"))


def _stored_dimension(spark: SparkSession, pairs: DataFrame, order: list[str]) -> DataFrame:
    """The dimension of ``pairs``, written and read back.

    A join with a stored table lets adaptive execution split the rows of a hot item; a
    dimension aggregated in the same plan would hold them together.
    """
    path = f"{run_folder(spark, 'kept_categories')}/item_categories"
    write_table(dimension.item_dimension(pairs, order), path, "parquet")
    return spark.read.parquet(path)


ITEM_CATEGORY_CONFLICTS_SQL = f"""
SELECT p.file_path, p.line_no, p.item_id, k.category AS kept_category, p.category AS seen_category
FROM {_PAIRS_SQL} p JOIN {_FIRST_SQL} k ON p.item_id = k.item_id
WHERE p.category <> k.category"""


def item_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every later landed line whose category differs from the one its item kept."""
    pairs = dimension.accepted_pairs(_parsed(spark, data_dir))
    return dimension.category_conflicts(pairs, _stored_dimension(spark, pairs, FILE_ORDER), FILE_ORDER)


REJECTED_SHORT_LINES_SQL = f"""
SELECT file_path, line_no, line, CAST(n AS INTEGER) AS n_fields FROM {_PARSED_SQL} WHERE n < 13"""


def rejected_short_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed data lines with fewer than 13 CSV fields, quarantined with their field count."""
    return dimension.rejected_lines(_parsed(spark, data_dir))


DIMENSION_LOAD_AUDIT_SQL = f"""
SELECT count(*) AS rows_read, count(*) FILTER (WHERE n < 13) AS rows_rejected,
       count(DISTINCT CASE WHEN n >= 13 THEN {strip('f[2]')} END) AS items,
       count(DISTINCT CASE WHEN n >= 13 THEN {strip('f[2]')} END) AS rows_written
FROM {_PARSED_SQL}"""


AUDIT_SCHEMA = "rows_read bigint, rows_rejected bigint, items bigint, rows_written bigint"


def dimension_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of one dimension load: lines read, rejected, distinct items and rows written.

    The dimension is built and written once; the four counts are observed during that
    job and returned as one row.
    """
    path = f"{run_folder(spark, 'dimension_load_audit')}/item_categories"
    counts = load_dimension(_parsed(spark, data_dir), path)
    return spark.createDataFrame([tuple(counts[k] for k in ("rows_read", "rows_rejected", "items", "rows_written"))], AUDIT_SCHEMA)


DIMENSION_KEY_COLLISIONS_SQL = f"""
SELECT item_id, category, lower(item_id) AS folded_id FROM {_FIRST_SQL}
WHERE lower(item_id) IN (SELECT lower(item_id) FROM {_FIRST_SQL} GROUP BY 1 HAVING count(*) > 1)"""


def dimension_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension items whose ids differ only in letter case."""
    return dimension.key_collisions(landed_dimension(spark, data_dir))


def _raw_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimension.raw_layer_pairs(read_table(spark, data_dir, "behavior_log"))


_RAW_PAIRS_SQL = f"""(SELECT DISTINCT src_file, line_no, {strip('item_id')} AS item_id,
  coalesce({strip('category')}, '') AS category FROM behavior_log WHERE item_id IS NOT NULL)"""

_RAW_FIRST_SQL = f"""(SELECT item_id, category FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY src_file, line_no) AS rn FROM {_RAW_PAIRS_SQL})
  WHERE rn = 1)"""

ITEM_DIMENSION_FROM_RAW_LAYER_SQL = f"SELECT item_id, category FROM {_RAW_FIRST_SQL}"


def item_dimension_from_raw_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dimension from the typed raw layer, first category per item in file order."""
    return dimension.item_dimension(_raw_pairs(spark, data_dir), RAW_ORDER)


CATEGORY_CONFLICTS_FROM_RAW_LAYER_SQL = f"""
SELECT p.src_file, p.line_no, p.item_id, k.category AS kept_category, p.category AS seen_category
FROM {_RAW_PAIRS_SQL} p JOIN {_RAW_FIRST_SQL} k ON p.item_id = k.item_id
WHERE p.category <> k.category"""


def category_conflicts_from_raw_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose category differs from their item's first category.

    Repeated rows are the same line: conflicts are de-duplicated on (src_file, line_no)
    after the filter, so only the few conflicting rows are shuffled for it.
    """
    pairs = _raw_pairs(spark, data_dir)
    return dimension.category_conflicts(pairs, _stored_dimension(spark, pairs, RAW_ORDER), RAW_ORDER).dropDuplicates(RAW_ORDER)
