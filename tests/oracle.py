"""Compare a Spark result with the same question answered by DuckDB SQL."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ("behavior_log", "topic_messages", "landed_lines", "hot_products", "behavior_stats", "item_categories")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.6g}")
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(x) if not (isinstance(x, float) and math.isnan(x)) else None for x in rec))
    return out


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    rows = sdf.collect()
    cols = sdf.columns
    conv = []
    for r in rows:
        conv.append(tuple(_norm(pd.Timestamp(x) if hasattr(x, "year") and hasattr(x, "hour") else x) for x in r))
    return cols, conv


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    conv = [tuple(_norm(pd.Timestamp(x) if hasattr(x, "year") and hasattr(x, "hour") else x) for x in r) for r in rel.fetchall()]
    return cols, conv


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def compare(sdf, con, sql: str, ordered: bool = False) -> None:
    scols, srows = spark_rows(sdf)
    dcols, drows = duck_rows(con, sql)
    assert [c.lower() for c in scols] == [c.lower() for c in dcols], (scols, dcols)
    if not ordered:
        srows, drows = sorted(srows, key=_key), sorted(drows, key=_key)
    assert len(srows) == len(drows), f"{len(srows)} spark rows vs {len(drows)} duckdb rows"
    for a, b in zip(srows, drows):
        assert a == b, f"spark {a} != duckdb {b}"
