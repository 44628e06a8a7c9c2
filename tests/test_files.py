"""Landed CSV files on disk: line numbering, the quote-blind raw table, the catalog."""

import os

from pyspark.sql import functions as F

from cartpulse.plans.catalog import AnalyticsCatalog
from cartpulse.schema import EVENT_COLUMNS
from cartpulse.session import read_table
from cartpulse.sources.landed import raw_layer, read_landed_files, read_raw_files


def _land(spark, data_dir, folder):
    """Write the landed lines back out as one text file per landed file."""
    os.makedirs(folder, exist_ok=True)
    names = {}
    rows = read_table(spark, data_dir, "landed_lines").orderBy("file_path", "line_no").collect()
    handles = {}
    for r in rows:
        if r.file_path not in handles:
            name = f"f{len(handles):03d}.csv"
            names[name] = r.file_path
            handles[r.file_path] = open(os.path.join(folder, name), "w", encoding="utf-8")
        handles[r.file_path].write(r.line + "\n")
    for h in handles.values():
        h.close()
    return names


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_read_landed_files_numbers_lines_per_file(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    folder = f"{scratch}/landed"
    names = _land(spark, data_dir, folder)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    thresholds = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_landed_files(spark, folder).withColumn("name", F.element_at(F.split("file_path", "/"), -1))
        mapped = [(names[r.name], r.line_no, r.line) for r in got.collect()]
        for name in thresholds:  # as if there were too many splits to broadcast
            spark.conf.set(name, "-1")
        shuffled = read_landed_files(spark, folder).withColumn("name", F.element_at(F.split("file_path", "/"), -1))
        assert sorted((names[r.name], r.line_no, r.line) for r in shuffled.collect()) == sorted(mapped)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
        for name in thresholds:
            spark.conf.unset(name)
    # The text reader drops a byte-order mark at the start of a file; it is encoding, not content.
    want = [(r.file_path, r.line_no, r.line.lstrip("\ufeff") if r.line_no == 1 else r.line)
            for r in read_table(spark, data_dir, "landed_lines").collect()]
    assert sorted(mapped) == sorted(want)


def test_raw_files_equal_raw_layer(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    folder = f"{scratch}/landed"
    _land(spark, data_dir, folder)
    from_files = read_raw_files(spark, folder).select(*EVENT_COLUMNS)
    from_lines = raw_layer(read_table(spark, data_dir, "landed_lines")).select(*EVENT_COLUMNS)
    assert _multiset(from_files) == _multiset(from_lines)


def test_catalog_raw_table_reads_landed_files(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    catalog = AnalyticsCatalog(spark, f"{scratch}/analytics")
    catalog.create_all()
    _land(spark, data_dir, catalog.location("ods_social_behavior"))
    spark.catalog.refreshTable(catalog.table("ods_social_behavior"))
    table = spark.table(catalog.table("ods_social_behavior"))
    # Spark's CSV reader reads an empty field as NULL; otherwise the rows are the raw layer's.
    lines = raw_layer(read_table(spark, data_dir, "landed_lines")).select(
        *[F.when(F.col(c) != "", F.col(c)).alias(c) if c in ("user_id", "item_id", "category") else F.col(c)
          for c in EVENT_COLUMNS]
    )
    assert _multiset(table) == _multiset(lines)
