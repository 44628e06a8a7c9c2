"""Ten hand-made behavior records (made up for the tests) and helpers to shape them.

W1 is [2024-01-04 23:55, 2024-01-05 00:00) and W2 the next five minutes; they cross
midnight from a Thursday to a Friday.  ``batch`` is the micro-batch each record
arrives in when streamed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.schema import EVENT_FIELDS

UTC = dt.timezone.utc


def _ts(s: str) -> dt.datetime:
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)


# seq, event_ts, batch, user, item, category, price, like, comment, share, collect, cart, pv, label
RECORDS = [
    (1, "2024-01-04 23:55:00", 0, "U1", "I1", "服饰", 100.0, 1, 2, 3, 4, 0, 3, 0),
    (2, "2024-01-04 23:55:05", 0, "U2", "I1", "服饰", 100.0, 0, 0, 0, 0, 0, 1, 0),
    (3, "2024-01-04 23:55:12", 1, "U1", "I1", "服饰", 100.0, 5, 0, 0, 0, 1, 2, 1),
    (4, "2024-01-04 23:55:15", 1, "U2", "I2", "数码", 250.5, 7, 0, 0, 1, 1, 4, 0),
    (5, "2024-01-04 23:59:59", 2, "U3", "I2", "美妆", 250.5, None, 9, 0, 0, 0, 1, 0),
    (6, "2024-01-05 00:00:00", 3, "U1", "I2", "数码", 250.5, 2, 2, 2, 0, 0, 5, 0),
    (7, "2024-01-05 00:00:03", 3, "U3", "I3", None, 20.0, 3, 3, 0, 0, 1, 1, 1),
    (8, "2024-01-05 00:00:14", 4, "U3", "I1", "服饰", 100.0, 1, 0, 0, 0, 0, 2, None),
    (9, "2024-01-05 00:00:21", 5, "U2", "I4", "美妆", 35.0, None, 0, 0, 0, 0, 1, 1),
    (10, "2024-01-05 00:00:25", 5, "U2", "I1", "服饰", 100.0, 0, 0, 2, 0, 0, 1, 0),
]

GIVEN = ("user_id", "item_id", "category", "price", "like_num", "comment_num", "share_num",
         "collect_num", "add2cart", "pv_count", "label")


def records(spark: SparkSession) -> DataFrame:
    """The ten records with every record field (unlisted ones 0), plus seq, event_ts, batch and dt."""
    rows = []
    for r in RECORDS:
        seq, ts, batch, *given = r
        values = dict(zip(GIVEN, given))
        full = []
        for name, dtype in EVENT_FIELDS:
            if name in values:
                full.append(values[name])
            else:
                full.append(0.0 if dtype.simpleString() == "float" else (None if dtype.simpleString() == "string" else 0))
        rows.append((seq, _ts(ts), batch, *full))
    schema = "seq int, event_ts timestamp, batch int, " + ", ".join(f"{n} {t.simpleString()}" for n, t in EVENT_FIELDS)
    df = spark.createDataFrame(rows, schema)
    return df.withColumn("dt", F.date_format("event_ts", "yyyy-MM-dd"))


def W(s: str) -> dt.datetime:
    return _ts(s).replace(tzinfo=None)
