"""From raw documents to training tokens in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on what the stage before it kept;
all but the last return the columns of ``documents``.  ``run`` writes every stage's result
to the shared checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.llm import decontamination, mixing, quality, simhash_groups, token_files
from cartpulse.llm.common import stored
from cartpulse.llm.queries import vocabulary_text
from cartpulse.llm.url_filter import in_filter, key_filter
from cartpulse.session import read_table, run_folder

FEW_ROWS = 200_000


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the classifier, learned from the labelled ones, rejects."""
    return quality.drop_low_quality(docs, quality.fit_quality_model(docs, read_table(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep exactly one row of each near-duplicate group: the one with the smallest id.

    Rows without an id come last; among equal ids the smallest hash of the text decides,
    then the order of the rows.

    Most documents stay, so the dropped rows are sought, not the kept ones.  Up to ``FEW_ROWS``
    of them are sent to every task, and the others keep their order.  Beyond that a Bloom filter
    tells them apart where they are: only texts of possibly dropped rows are shuffled.
    """
    rows = stored(docs.withColumn("dedup_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash_groups.near_duplicates(rows.select(F.col("dedup_row").alias("doc_id"), "text"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), "dedup_row")
    ranked = rows.select("dedup_row", order.alias("place")).join(groups.select(F.col("doc_id").alias("dedup_row"), "component_id"), "dedup_row")
    ranked = stored(ranked, "ranked-documents")
    first = ranked.groupBy("component_id").agg(F.min("place").alias("first")).select("first.dedup_row")
    dropped = stored(ranked.select("dedup_row").join(first, "dedup_row", "left_anti"), "dropped-documents")
    if dropped.count() <= FEW_ROWS:
        return rows.join(F.broadcast(dropped), "dedup_row", "left_anti").select(*docs.columns)
    possible = in_filter(key_filter(dropped, ["dedup_row"]), [rows["dedup_row"]])
    kept = rows.where(~possible).union(rows.where(possible).join(dropped, "dedup_row", "left_anti").select(*rows.columns))
    return kept.select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_leaked(docs, read_table(spark, data_dir, "benchmark"))


def sample_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents to the target shares of source, language and topic."""
    return mixing.mix(docs).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files and return their rows."""
    path = run_folder(spark, "tokens")
    token_files.write_token_files(docs, vocabulary_text(), path)
    return token_files.read_token_files(spark, path)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing to target weights", sample_mixture),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
