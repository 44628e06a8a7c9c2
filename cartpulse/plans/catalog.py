"""The warehouse and serving databases, and what their tables hold.

Table definitions come from the schemas in ``cartpulse.schema``.  New content is always
written to a folder of its own; ``publish`` then switches any number of tables, or single
days of them, to their new folders in one step.  A load that fails half-way therefore
changes nothing, and results read earlier stay readable because no file is overwritten.

The list of current folders lies beside the data, so a new session finds the tables as the
last one left them.  The serving tables stand in for the relational serving store;
``refresh_jdbc`` in ``cartpulse.sinks.writers`` loads a real one.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartpulse.schema import (
    BEHAVIOR_STATS_SCHEMA,
    CATEGORY_DAILY_SCHEMA,
    DAILY_USERS_SCHEMA,
    DETAIL_SCHEMA,
    ERASED_USERS_SCHEMA,
    EVENT_SCHEMA,
    HOT_SCHEMA,
    ITEM_CATEGORY_SCHEMA,
    STREAM_PROGRESS_SCHEMA,
    USER_DAILY_SCHEMA,
)
from cartpulse.sinks.writers import write_partitions, write_table

DAY = "dt"
WHOLE = ""  # stands for the day of a table that is not kept by day
PUBLISHED = "table_name string, day string, folder string"


@dataclass(frozen=True)
class Table:
    """One table: its layer, columns and file format, and whether it is kept by day."""

    layer: str
    schema: T.StructType
    fmt: str
    by_day: bool = False


TABLES = {
    "dwd_user_behavior": Table("warehouse", DETAIL_SCHEMA, "orc", by_day=True),
    "dws_user_daily": Table("warehouse", USER_DAILY_SCHEMA, "orc", by_day=True),
    "ads_category_daily": Table("warehouse", CATEGORY_DAILY_SCHEMA, "orc", by_day=True),
    "hot_products": Table("serving", HOT_SCHEMA, "parquet", by_day=True),
    "behavior_stats": Table("serving", BEHAVIOR_STATS_SCHEMA, "parquet", by_day=True),
    "item_categories": Table("serving", ITEM_CATEGORY_SCHEMA, "parquet"),
    "category_daily_stats": Table("serving", CATEGORY_DAILY_SCHEMA, "parquet", by_day=True),
}
# What single jobs keep for themselves; these become tables when first filled.
LISTS = {
    "daily_users": Table("warehouse", DAILY_USERS_SCHEMA, "parquet", by_day=True),
    "erased_users": Table("warehouse", ERASED_USERS_SCHEMA, "parquet"),
    "stream_progress": Table("serving", STREAM_PROGRESS_SCHEMA, "parquet"),
}
RAW_TABLE = "ods_social_behavior"
_RAW_FORMAT = "csv OPTIONS (header 'true', quote '', nullValue '\\\\N', mode 'PERMISSIVE')"


def _columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class AnalyticsCatalog:
    """The tables under ``root``: created if absent, read by name, replaced whole or by day.

    Database names get a suffix derived from the whole ``root`` path unless given, so
    several roots can live in one session.
    """

    def __init__(self, spark: SparkSession, root: str, warehouse_db: str | None = None, serving_db: str | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        tag = hashlib.sha1(self.root.encode("utf-8")).hexdigest()[:12]
        self.databases = {
            "warehouse": warehouse_db or f"social_dw_{tag}",
            "serving": serving_db or f"social_serving_{tag}",
        }
        self._held: tuple[str | None, dict[str, dict[str, str]]] = (None, {})  # the list read last

    def table(self, name: str) -> str:
        """Qualified name of a table."""
        layer = "warehouse" if name == RAW_TABLE else (TABLES | LISTS)[name].layer
        return f"{self.databases[layer]}.{name}"

    def location(self, name: str) -> str:
        """The folder a table is created on; the raw table reads the files landed there."""
        return f"{self.root}/{'warehouse' if name == RAW_TABLE else (TABLES | LISTS)[name].layer}/{name}"

    def _content(self, name: str) -> str:
        return f"{self.root}/content/{name}"

    def _names(self, folder: str) -> list[str]:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []

    def create_all(self) -> list[str]:
        """Create both databases and all eight tables if they do not exist yet.

        Existing tables keep their content.  Returns the tables that have never held any.
        """
        for layer, db in self.databases.items():
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{self.root}/{layer}'")
        held = self.current()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table(RAW_TABLE)} ({_columns(EVENT_SCHEMA)}) "
            f"USING {_RAW_FORMAT} LOCATION '{self.location(RAW_TABLE)}'"
        )
        for name in (*TABLES, *(n for n in LISTS if n in held)):
            self._create(name, held.get(name, {}))
        return [name for name in TABLES if name not in held]

    def _create(self, name: str, held: Mapping[str, str]) -> None:
        """Create one table if absent and point it to the content it held in earlier sessions."""
        if self.spark.catalog.tableExists(self.table(name)):
            return
        spec = (TABLES | LISTS)[name]
        partition = f" PARTITIONED BY ({DAY})" if spec.by_day else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table(name)} ({_columns(spec.schema)}) USING {spec.fmt}{partition} "
            f"LOCATION '{self.location(name)}'"
        )
        self._point(name, {}, held)

    def _lists(self) -> list[str]:
        """Every list of current folders ever started, newest first."""
        return sorted(self._names(f"{self.root}/published"), reverse=True)

    def current(self) -> dict[str, dict[str, str]]:
        """Where the content of each table lies: table -> day -> folder."""
        newest = next((n for n in self._lists() if "_SUCCESS" in self._names(f"{self.root}/published/{n}")), None)
        if newest != self._held[0]:
            held: dict[str, dict[str, str]] = {}
            # One row per table and day, so a few thousand rows for years of data.
            for r in self.spark.read.schema(PUBLISHED).parquet(f"{self.root}/published/{newest}").collect():
                held.setdefault(r.table_name, {}).update({r.day: r.folder} if r.folder else {})
            self._held = newest, held
        return {name: dict(days) for name, days in self._held[1].items()}

    def write(self, name: str, rows: DataFrame) -> dict[str, str]:
        """Write new content for a table and return its folders by day, ready for ``publish``."""
        spec, folder = (TABLES | LISTS)[name], f"{self._content(name)}/load={uuid.uuid4().hex}"
        rows = rows.select(*spec.schema.names)
        if not spec.by_day:
            write_table(rows, folder, spec.fmt)
            return {WHOLE: folder}
        write_partitions(rows, folder, DAY, spec.fmt)
        days = [n for n in self._names(folder) if n.startswith(f"{DAY}=")]
        return {unquote(n[len(DAY) + 1 :]): f"{folder}/{n}" for n in days}

    def read(self, name: str, folders: Mapping[str, str] | None = None) -> DataFrame:
        """A table as it stands now, or the given folders of it.

        The result keeps reading these files whatever is published later.
        """
        spec = (TABLES | LISTS)[name]
        folders = self.current().get(name, {}) if folders is None else folders
        if not folders:
            return self.spark.createDataFrame([], spec.schema)
        reader = self.spark.read.schema(spec.schema).format(spec.fmt).option("basePath", self._content(name))
        return reader.load(sorted(folders.values())).select(*spec.schema.names)

    def publish(self, changes: Mapping[str, Mapping[str, str | None]]) -> None:
        """Switch tables to new folders, all at once: table -> day -> folder, None for a day that goes.

        Days not mentioned stay as they are.  Only one load at a time may write to a root.
        """
        before, lists = self.current(), self._lists()
        after = {n: {d: f for d, f in (before.get(n, {}) | dict(changes.get(n, {}))).items() if f} for n in before | changes}
        rows = [(n, d, f) for n, days in after.items() for d, f in (days or {WHOLE: None}).items()]
        version = 1 + (int(lists[0].partition("=")[2]) if lists else 0)
        self.spark.createDataFrame(rows, PUBLISHED).coalesce(1).write.parquet(f"{self.root}/published/version={version:012d}")
        self.create_all()
        for name, days in changes.items():
            self._point(name, before.get(name, {}), days)

    def _point(self, name: str, held: Mapping[str, str], days: Mapping[str, str | None]) -> None:
        """Let the table's name in the session's catalog follow its content."""
        table, by_day = self.table(name), (TABLES | LISTS)[name].by_day
        moved = {d: f for d, f in days.items() if f}
        if by_day and (new := moved.keys() - held.keys()):
            parts = " ".join(f"PARTITION ({DAY}={_text(d)}) LOCATION {_text(moved[d])}" for d in sorted(new))
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {parts}")
        for day in sorted(moved.keys() & held.keys() if by_day else moved):
            part = f" PARTITION ({DAY}={_text(day)})" if by_day else ""
            self.spark.sql(f"ALTER TABLE {table}{part} SET LOCATION {_text(moved[day])}")
        if gone := (days.keys() & held.keys()) - moved.keys():
            self.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS " + ", ".join(f"PARTITION ({DAY}={_text(d)})" for d in sorted(gone)))
        self.spark.catalog.refreshTable(table)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace a table's whole content and return it as stored."""
        folders = self.write(name, rows)
        self.publish({name: dict.fromkeys(self.current().get(name, {})) | folders})
        return self.read(name, folders)

    def superseded(self) -> DataFrame:
        """Folders that no table refers to any more, with the last list that named them.

        The jobs delete nothing.  Remove these folders once no running query reads them; after
        an erasure they still hold the erased users' rows.
        """
        lists = self.spark.read.schema(f"{PUBLISHED}, version bigint").parquet(f"{self.root}/published")
        last = lists.where("folder IS NOT NULL").groupBy("folder").agg(F.max("version").alias("last_version"))
        kept = [f for days in self.current().values() for f in days.values()]
        held = self.spark.createDataFrame([(f,) for f in kept], "folder string")
        return last.join(held, "folder", "left_anti")

    def inventory(self) -> DataFrame:
        """One row per table: database, table, storage format, partition column, row count."""
        parts = []
        for name in (RAW_TABLE, *TABLES):
            spec = TABLES.get(name, Table("warehouse", EVENT_SCHEMA, "csv"))
            parts.append(
                self.spark.table(self.table(name)).agg(F.count(F.lit(1)).alias("rows")).select(
                    F.lit(self.databases[spec.layer]).alias("database"),
                    F.lit(name).alias("table_name"),
                    F.lit(spec.fmt).alias("format"),
                    F.lit(DAY if spec.by_day else None).cast("string").alias("partitioned_by"),
                    "rows",
                )
            )
        return reduce(DataFrame.unionByName, parts)
