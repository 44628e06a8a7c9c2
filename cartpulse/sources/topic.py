"""The event topic: subscribe, decode CSV payloads, encode records, replay files.

A message's value is one header-less CSV line of the 32 record fields.  Decoding keeps
every message: bad fields become NULL, nothing is dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartpulse.functions.text import csv_fields, parse_float, parse_int
from cartpulse.schema import EVENT_FIELDS, TOPIC_SCHEMA

TOPIC_COLUMNS = ("topic", "kpartition", "msg_offset", "broker_ts", "value")

# A backlog is worked off in micro-batches of at most this size; nothing is skipped.
OFFSETS_PER_TRIGGER = 5_000_000
FILES_PER_TRIGGER = 1_000


def topic_stream(
    spark: SparkSession,
    *,
    servers: str | None = None,
    topic: str | None = None,
    path: str | None = None,
    file_name: str | None = None,
    starting_offsets: str = "earliest",
    max_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to the event topic as a stream of (topic, kpartition, msg_offset, broker_ts, value).

    With ``servers`` and ``topic`` this reads Kafka from ``starting_offsets``;
    ``max_per_trigger`` caps the offsets per micro-batch.  With ``path`` it reads topic
    dumps (Parquet files with the same five columns) as a file stream, a stand-in for
    the broker in tests and backfills: ``path`` is a folder or a glob (Spark's file
    stream cannot take a single file's plain path), ``file_name`` an optional file-name
    pattern, and ``max_per_trigger`` caps the files per micro-batch.  Without
    ``max_per_trigger``, ``OFFSETS_PER_TRIGGER`` or ``FILES_PER_TRIGGER`` holds.
    """
    if servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
        )
        reader = reader.option("maxOffsetsPerTrigger", max_per_trigger or OFFSETS_PER_TRIGGER)
        return reader.load().select(
            "topic",
            F.col("partition").alias("kpartition"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("broker_ts"),
            "value",
        )
    if not path:
        raise ValueError("give either servers and topic, or a path of topic files")
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    return reader.option("maxFilesPerTrigger", max_per_trigger or FILES_PER_TRIGGER).parquet(path)


def payload_text(value: Column | str = "value") -> Column:
    """A payload as UTF-8 text with one carriage return at its very end removed."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.when(text.endswith("\r"), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)


def typed_fields(fields: Column, empty_is_null: bool = True, null_token: str | None = None) -> list[Column]:
    """The 32 record columns from an array of field texts, by position.

    Missing fields are NULL; fields past the 32nd are ignored.  Strings are kept
    verbatim; numbers use the strict parsers in ``cartpulse.functions.text``.
    """
    out = []
    for i, (name, dtype) in enumerate(EVENT_FIELDS):
        raw = F.get(fields, i)
        if isinstance(dtype, T.StringType):
            # Numbers need no such guard: neither '' nor the NULL token parses.
            if empty_is_null:
                raw = F.when(raw != "", raw)
            if null_token is not None:
                raw = F.when(raw != null_token, raw)
            value = raw
        elif isinstance(dtype, T.IntegerType):
            value = parse_int(raw)
        else:
            value = parse_float(raw)
        out.append(value.alias(name))
    return out


def decode_events(df: DataFrame, value_col: str = "value", keep: Sequence[str] = ("topic", "kpartition", "msg_offset")) -> DataFrame:
    """Decode CSV payloads into the 32 typed record fields, one row per message.

    A field wholly in double quotes is unquoted and may hold commas.  An empty field,
    an empty payload and a NULL payload give NULLs.  ``keep`` columns pass through.
    """
    split = df.select(*keep, csv_fields(payload_text(value_col)).alias("_fields"))
    return split.select(*keep, *typed_fields(F.col("_fields")))


def _csv_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        needs_quotes = c.rlike('[,"\r\n]')
        quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
        text = F.when(needs_quotes, quoted).otherwise(c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def encode_lines(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Turn each record into one header-less CSV line in column ``value``.

    NULL is an empty field; a string with a comma, double quote or line break is
    quoted with inner quotes doubled.  Decoding the line gives the record back.
    """
    parts = [_csv_text(F.col(name), dtype) for name, dtype in EVENT_FIELDS]
    return df.select(*keep, F.concat_ws(",", *parts).alias("value"))


def publish_lines(
    df: DataFrame,
    *,
    servers: str | None = None,
    topic: str | None = None,
    path: str | None = None,
    key_col: str | None = None,
) -> None:
    """Publish the ``value`` column to the topic with leader-only acknowledgement.

    Rows are sent in the order each task holds them; with ``key_col`` (for example
    the source file), all messages of one key go to one topic partition, so their order
    survives a many-partition topic.  Without servers, the messages are appended as
    Parquet topic files under ``path`` (a stand-in for the broker that
    ``topic_stream(path=...)`` reads), with ``seq`` as the offset when present.
    """
    value = F.col("value").cast("binary").alias("value")
    if servers:
        cols = [value] + ([F.col(key_col).cast("string").alias("key")] if key_col else [])
        (
            df.select(*cols)
            .write.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .option("kafka.acks", "1")
            .save()
        )
        return
    offset = F.col("seq") if "seq" in df.columns else F.monotonically_increasing_id()
    (
        df.select(
            F.lit(topic).alias("topic"),
            F.lit(0).alias("kpartition"),
            offset.cast("bigint").alias("msg_offset"),
            F.current_timestamp().alias("broker_ts"),
            value,
        )
        .write.mode("append")
        .parquet(path)
    )


def repeated_payloads(messages: DataFrame) -> DataFrame:
    """Every message whose payload its topic already held, with the place of the first copy.

    Values without a record (NULL, empty, or a header line) are left out.  The first copy is
    each partition's lowest offset; of these the earliest by broker time, then the lowest
    partition.
    """
    holds_record = (F.length("value") > 0) & (F.substring("value", 1, 8) != F.lit(b"user_id,"))
    records = messages.where(holds_record)
    copies = records.groupBy("topic", "value", "kpartition").agg(
        F.min("msg_offset").alias("offset"), F.min_by("broker_ts", "msg_offset").alias("at"), F.count("*").alias("held")
    )
    first = copies.groupBy("topic", "value").agg(
        F.min(F.struct("at", "kpartition", "offset")).alias("first"), F.sum("held").alias("held")
    )
    again = records.join(first.where("held > 1").drop("held"), ["topic", "value"])
    own = (F.col("kpartition") == F.col("first.kpartition")) & (F.col("msg_offset") == F.col("first.offset"))
    return again.where(~own).select(
        "topic",
        "kpartition",
        "msg_offset",
        "broker_ts",
        "value",
        F.col("first.kpartition").alias("first_kpartition"),
        F.col("first.offset").alias("first_offset"),
    )
