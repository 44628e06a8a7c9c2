"""Column expressions shared by every job.  All are built-in Spark expressions, so
they run inside whole-stage code generation with no Python in the row path."""

from cartpulse.functions.metrics import (
    BEHAVIOR_TYPES,
    UNKNOWN_CATEGORY,
    behavior_label,
    behavior_type,
    hot_score,
)
from cartpulse.functions.text import (
    blank_to,
    csv_field_count,
    csv_fields,
    parse_float,
    parse_int,
    plain_fields,
    strip_ws,
    utc_text,
)

__all__ = [
    "BEHAVIOR_TYPES",
    "UNKNOWN_CATEGORY",
    "behavior_label",
    "behavior_type",
    "blank_to",
    "csv_field_count",
    "csv_fields",
    "hot_score",
    "parse_float",
    "parse_int",
    "plain_fields",
    "strip_ws",
    "utc_text",
]
