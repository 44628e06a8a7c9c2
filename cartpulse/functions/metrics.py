"""The two derived values every metric uses: a record's hot score and its behavior type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Behavior types, in the order the KPI and trend outputs list them.
BEHAVIOR_TYPES = ("interaction", "purchase", "view")

# Dashboard display values: the default for a missing or blank category ("unknown"),
# the summary's text when no window exists yet ("none yet"), and the pie-chart names
# of the behavior types: interaction, purchase, and view for anything else.
UNKNOWN_CATEGORY = "未知"
NO_WINDOW_YET = "暂无"
BEHAVIOR_NAMES = {"interaction": "互动", "purchase": "购买"}
OTHER_BEHAVIOR_NAME = "浏览"

SCORE_TERMS = ("like_num", "comment_num", "share_num", "collect_num")


def hot_score(prefix: str = "") -> Column:
    """likes + comments + shares + saves as a 64-bit sum; NULL when any term is NULL."""
    terms = [F.col(prefix + t).cast("bigint") for t in SCORE_TERMS]
    return terms[0] + terms[1] + terms[2] + terms[3]


def behavior_type(score: Column | None = None, label: Column | str = "label") -> Column:
    """'purchase' if label = 1, else 'interaction' if the score is above 0, else 'view'.

    A NULL label or score is neither 1 nor above 0, so such a record is a view.
    """
    score = hot_score() if score is None else score
    label = F.col(label) if isinstance(label, str) else label
    return (
        F.when(label == 1, F.lit("purchase"))
        .when(score > 0, F.lit("interaction"))
        .otherwise(F.lit("view"))
    )


def behavior_label(kind: Column | str = "behavior_type") -> Column:
    """Display name of a behavior type for the pie chart."""
    kind = F.col(kind) if isinstance(kind, str) else kind
    expr = F.when(kind == "interaction", F.lit(BEHAVIOR_NAMES["interaction"]))
    expr = expr.when(kind == "purchase", F.lit(BEHAVIOR_NAMES["purchase"]))
    return expr.otherwise(F.lit(OTHER_BEHAVIOR_NAME))
