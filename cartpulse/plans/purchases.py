"""Which of the newest records will end in a purchase, learned from earlier landing days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartpulse.operators.scorecard import learn_scorecard
from cartpulse.schema import EVENT_FIELDS
from cartpulse.session import read_table

ROW_KEY = ["src_file", "line_no"]
FIELDS = [name for name, kind in EVENT_FIELDS if name != "label" and not isinstance(kind, T.StringType)]


def score_newest_day(raw: DataFrame) -> DataFrame:
    """Every record of the newest landing day with its purchase likelihood.

    All labelled records of earlier days teach the scorecard; labels of the newest day play
    no part.  Copies of a row count once.
    """
    newest = raw.agg(F.max("land_dt")).first()[0]
    past = raw.where((F.col("land_dt") < newest) & F.col("label").isNotNull())
    card = learn_scorecard(past.select(*ROW_KEY, *FIELDS, "label").dropDuplicates(ROW_KEY), F.col("label") == 1, FIELDS)
    today = raw.where(F.col("land_dt") == newest)
    scored = today.select(*ROW_KEY, "user_id", "item_id", "label", card.likelihood().alias("likelihood"))
    return scored.dropDuplicates(ROW_KEY)


def purchase_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the newest landing day of the behavior log."""
    return score_newest_day(read_table(spark, data_dir, "behavior_log"))
