"""Writers for result tables.

* ``append_batch`` stores one micro-batch of a changelog under its own ``batch_id``
  folder, replacing that folder, so a retried batch is stored once;
  ``append_batch_jdbc`` appends it to a database table instead.
* ``write_partitions`` replaces only the day partitions present in the data.
* ``refresh_jdbc`` empties a database table, keeps its definition and reloads it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Room for the row numbers of one batch: 33 bits in each of up to 64 files.
BATCH_ID_SHIFT = 39


def with_audit_columns(df: DataFrame, batch_id: int) -> DataFrame:
    """Add the micro-batch id and the insert time to every stored result row."""
    return df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).withColumn("created_at", F.current_timestamp())


def append_batch(path: str, fmt: str = "parquet", files: int = 4):
    """A ``foreachBatch`` function that writes each batch to ``<path>/batch_id=<n>``.

    The folder of a batch is overwritten as a whole, so a batch replayed after a
    failure replaces its earlier attempt instead of adding to it.  The batch is
    written in a single action, so the stateful plan behind it runs once.  A batch
    becomes at most ``files`` files however many state partitions there are.  ``id``
    numbers the rows uniquely, rising from batch to batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        row = F.monotonically_increasing_id() + F.lit(batch_id << BATCH_ID_SHIFT)
        out = batch.repartition(files).select(row.alias("id"), "*", F.current_timestamp().alias("created_at"))
        out.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")

    return write


def append_batch_jdbc(url: str, table: str, properties: dict | None = None, batch_size: int = 1000):
    """A ``foreachBatch`` function that appends each batch to a JDBC table with its batch
    id and insert time.

    A database table cannot drop a batch's earlier attempt through Spark, so a replayed
    batch is appended again; readers take the latest row per key and batch with
    ``compact(..., order_col="batch_id")``, which makes the duplicates harmless.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            with_audit_columns(batch, batch_id)
            .write.format("jdbc")
            .mode("append")
            .option("url", url)
            .option("dbtable", table)
            .option("batchsize", batch_size)
            .options(**(properties or {}))
            .save()
        )

    return write


def write_partitions(df: DataFrame, path: str, partition_col: str = "dt", fmt: str = "orc") -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only the partitions it holds.

    Rows are clustered by the partition value inside each task so every task keeps one
    file open at a time.
    """
    (
        df.sortWithinPartitions(partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .format(fmt)
        .save(path)
    )


def write_table(df: DataFrame, path: str, fmt: str = "orc") -> None:
    """Replace an unpartitioned columnar table at ``path``."""
    df.write.mode("overwrite").format(fmt).save(path)


def write_counted(df: DataFrame, path: str, fmt: str = "orc") -> int:
    """Replace the table at ``path`` and return the number of rows written, counted as
    the rows flow into the writer (no second pass)."""
    observed = Observation("written")
    df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format(fmt).save(path)
    return int(observed.get["rows"])


def refresh_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 1000) -> dict:
    """Reload a JDBC table in place: TRUNCATE keeps its definition, then batched inserts.

    Not atomic: a failure after the truncate leaves the table partly loaded, and
    readers can see the empty table during the load.
    """
    observed = Observation("jdbc_refresh")
    counted = df.observe(observed, F.count(F.lit(1)).alias("rows"))
    (
        counted.write.format("jdbc")
        .mode("overwrite")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true")
        .option("batchsize", batch_size)
        .options(**(properties or {}))
        .save()
    )
    rows = observed.get["rows"]
    log.info("refreshed %s over JDBC: %d rows", table, rows)
    return {"rows_read": rows, "rows_written": rows}
