"""Landed CSV export files, one row per line, and the raw layer read from them.

Line 1 of every file is its header.  Two readings exist: the raw external table splits
at every comma (quotes are ordinary characters), while the dimension loader and the
replayer honor CSV quoting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartpulse.functions.text import csv_fields, plain_fields, unquoted_line
from cartpulse.operators.ordering import with_sequence
from cartpulse.sources.topic import typed_fields

LINE_KEY = ("file_path", "line_no")


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read landed text files as (file_path, line_no, line), numbering lines from 1.

    A large file is read in several splits.  Each split's lines are counted, the
    counts of earlier splits of the same file give its first line number, and a line's
    number is that plus its position in the split.  Only the per-split counts (one row
    per split) meet per file, so no file is gathered into one task however big it is.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        lines.groupBy("file_path", "_block")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .drop("_n")
    )
    # One row per input split, so the table grows with the input: Spark broadcasts it while its
    # measured size is small, which saves shuffling the lines, and joins by shuffle beyond that.
    numbered = lines.join(splits, ["file_path", "_block"])
    return numbered.select(
        "file_path",
        (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        "line",
    )


RAW_TABLE_OPTIONS = {"header": "true", "quote": "", "nullValue": "\\N", "mode": "PERMISSIVE"}


def read_raw_files(spark: SparkSession, path: str) -> DataFrame:
    """Read landed files as the raw layer: ``raw_layer`` over ``read_landed_files``.

    Spark's CSV reader (``RAW_TABLE_OPTIONS``, used by the catalog's raw table) gives
    the same rows except that it reads every empty field as NULL; this reader keeps
    empty strings, as the raw layer defines them.
    """
    return raw_layer(read_landed_files(spark, path))


def data_lines(lines: DataFrame) -> DataFrame:
    """Every line but each file's header (line 1)."""
    return lines.filter(F.col("line_no") > 1)


def raw_layer(lines: DataFrame) -> DataFrame:
    """The raw external table: header skipped, blank lines dropped, split at every comma.

    Quotes are not special, so a quoted comma shifts later fields.  A field ``\\N`` is
    NULL; an empty string field stays empty; bad numbers are NULL.
    """
    kept = data_lines(lines).filter(F.col("line") != "")
    split = kept.select(*LINE_KEY, plain_fields("line").alias("_fields"))
    return split.select(*LINE_KEY, *typed_fields(F.col("_fields"), empty_is_null=False, null_token="\\N"))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their quote-aware CSV fields and field count."""
    split = data_lines(lines).select(*LINE_KEY, "line", csv_fields("line").alias("fields"))
    return split.withColumn("n_fields", F.size("fields"))


def replay_lines(lines: DataFrame) -> DataFrame:
    """Data lines as topic messages, in file order, as the collector relay sends them.

    Each line is read as CSV and its fields joined again with commas and no quoting
    (a quoted comma becomes a separator); a blank line is an empty message.  ``seq`` is
    the 0-based position in order of file_path, then line_no.
    """
    messages = data_lines(lines).select(
        *LINE_KEY, F.encode(unquoted_line("line"), "UTF-8").alias("value")
    )
    return with_sequence(messages, list(LINE_KEY), "seq").select("seq", *LINE_KEY, "value")
