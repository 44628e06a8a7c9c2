"""SQL fragments shared by the check queries (DuckDB dialect)."""

from __future__ import annotations

from cartpulse.functions.text import UNICODE_WHITE_SPACE
from cartpulse.schema import EVENT_FIELDS

WS = UNICODE_WHITE_SPACE.replace("'", "''")

INT_RE = "[+-]?[0-9]+"
FLOAT_RE = r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"

CSV_FIELD_RE = ',("[^"]*(?:""[^"]*)*"[^,]*|[^,]*)'
QUOTED_RE = '"[^"]*(?:""[^"]*)*"'


def strip(expr: str) -> str:
    return f"trim({expr}, '{WS}')"


def csv_list(line: str) -> str:
    """Quote-aware fields of a line as a DuckDB list; empty for a blank line."""
    raw = f"regexp_extract_all(',' || {line}, '{CSV_FIELD_RE}', 1)"
    unq = (
        f"list_transform({raw}, lambda x: CASE WHEN regexp_full_match(x, '{QUOTED_RE}') "
        f"THEN replace(x[2:length(x)-1], '\"\"', '\"') ELSE x END)"
    )
    return f"CASE WHEN {line} = '' THEN []::VARCHAR[] ELSE {unq} END"


def typed(list_expr: str, empty_is_null: bool = True, null_token: str | None = None) -> str:
    """The 32 record columns from a list of field texts."""
    cols = []
    for i, (name, dtype) in enumerate(EVENT_FIELDS):
        f = f"{list_expr}[{i + 1}]"
        if empty_is_null:
            f = f"NULLIF({f}, '')"
        if null_token is not None:
            f = f"NULLIF({f}, '{null_token}')"
        t = dtype.simpleString()
        if t == "string":
            e = f
        elif t == "int":
            e = f"CASE WHEN regexp_full_match({f}, '{INT_RE}') THEN TRY_CAST({f} AS INTEGER) END"
        else:
            e = f"CASE WHEN regexp_full_match({f}, '{FLOAT_RE}') THEN TRY_CAST(trim({f}, ' \t\n\r\f') AS FLOAT) END"
        cols.append(f"{e} AS {name}")
    return ",\n  ".join(cols)


def payload(value: str = "value") -> str:
    text = f"decode({value})"
    return f"CASE WHEN ends_with({text}, chr(13)) THEN {text}[1:length({text})-1] ELSE {text} END"


def decoded_topic(keep: str = "topic, kpartition, msg_offset, broker_ts") -> str:
    """The topic's messages decoded into records (a FROM-able subquery)."""
    return (
        f"(SELECT {keep}, {typed('f')} FROM "
        f"(SELECT {keep}, {csv_list(payload())} AS f FROM topic_messages))"
    )


SCORE = "(CAST(like_num AS BIGINT) + comment_num + share_num + collect_num)"
KIND = f"CASE WHEN label = 1 THEN 'purchase' WHEN {SCORE} > 0 THEN 'interaction' ELSE 'view' END"


def window_start(ts: str, seconds: int) -> str:
    return f"to_timestamp((epoch_us({ts}) // {seconds * 1_000_000}) * {seconds})"


def utc_text(ts: str) -> str:
    return f"strftime({ts} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')"
