"""Ingest jobs: decode topic payloads, encode records as lines, replay landed files,
and read landed files as the raw external table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartpulse.plans.sqlparts import decoded_topic, typed
from cartpulse.session import read_table, run_folder
from cartpulse.sources.landed import raw_layer, replay_lines
from cartpulse.sources.topic import decode_events, encode_lines, publish_lines, repeated_payloads

DECODE_TOPIC_PAYLOADS_SQL = f"SELECT * EXCLUDE (broker_ts) FROM {decoded_topic()}"


def decode_topic_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic message decoded into the 32 typed record fields, bad fields NULL."""
    return decode_events(read_table(spark, data_dir, "topic_messages"))


def encode_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw record as one header-less CSV line, ready to publish to the topic."""
    return encode_lines(read_table(spark, data_dir, "behavior_log"), keep=("src_file", "line_no"))


REPLAY_LANDED_FILES_SQL = """
WITH fields AS (
  SELECT file_path, line_no, regexp_extract_all(',' || line, ',("[^"]*(?:""[^"]*)*(?:"[^,]*|$)|[^",][^,]*|)', 1) AS f
  FROM landed_lines WHERE line_no > 1)
SELECT row_number() OVER (ORDER BY file_path, line_no) - 1 AS seq, file_path, line_no,
       encode(array_to_string(list_transform(f, lambda x: CASE WHEN starts_with(x, '"')
         THEN replace(regexp_extract(x, '^"([^"]*(?:""[^"]*)*)', 1), '""', '"') || regexp_extract(x, '^"[^"]*(?:""[^"]*)*"(.*)$', 1)
         ELSE x END), ',')) AS value
FROM fields"""


REPLAY_TOPIC = "shop-behavior"


def replay_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay landed data lines onto the event topic in file order and return them.

    The messages are published to a topic folder of this run (one partition, offset =
    position in file order); the numbered messages are checkpointed by the numbering,
    so publishing and returning them does not parse the files twice.
    """
    messages = replay_lines(read_table(spark, data_dir, "landed_lines"))
    publish_lines(messages, topic=REPLAY_TOPIC, path=f"{run_folder(spark, 'replay')}/topic")
    return messages


RAW_LAYER_SCAN_SQL = f"""
SELECT file_path, line_no, {typed("string_split(line, ',')", empty_is_null=False, null_token=chr(92) + 'N')}
FROM landed_lines WHERE line_no > 1 AND line <> ''"""


def raw_layer_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files read as the raw external table: split at every comma, quotes plain."""
    return raw_layer(read_table(spark, data_dir, "landed_lines"))


TOPIC_RETRY_REPORT_SQL = """
WITH r AS (SELECT * FROM topic_messages WHERE octet_length(value) > 0 AND hex(value) NOT LIKE hex('user_id,') || '%'),
     p AS (SELECT *, row_number() OVER (PARTITION BY topic, value, kpartition ORDER BY msg_offset) AS n FROM r),
     f AS (SELECT *, row_number() OVER (PARTITION BY topic, value ORDER BY broker_ts, kpartition) AS k FROM p WHERE n = 1)
SELECT r.topic, r.kpartition, r.msg_offset, r.broker_ts, r.value, f.kpartition AS first_kpartition, f.msg_offset AS first_offset
FROM r JOIN f ON r.topic = f.topic AND r.value = f.value AND f.k = 1
WHERE NOT (r.kpartition = f.kpartition AND r.msg_offset = f.msg_offset)"""


def topic_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message that repeats an earlier payload, as producer retries leave them."""
    return repeated_payloads(read_table(spark, data_dir, "topic_messages"))
