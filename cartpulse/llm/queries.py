"""The text operators applied to the stored tables, each as ``query(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.llm import decontamination, license_scan, mixing, neighbours, quality, shards, simhash_groups, token_files, url_filter
from cartpulse.session import read_table, run_folder

VOCABULARY = "byte_bpe_50k.json"
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def id_remainder(divisor: int):
    """CRC-32 of the id written as text, modulo ``divisor``: a fixed split of documents into folds."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor))


def vocabulary_text(folder: str | None = None) -> str:
    """The tokenizer file's JSON text, from ``folder`` or the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids and read them back: offset, length and checksum per document."""
    path = run_folder(spark, "tokens")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), vocabulary_text(), path)
    return token_files.with_checksums(token_files.read_token_files(spark, path))


def sample_to_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents sampled to tempered shares of source, language and topic, with their rates."""
    mixed = mixing.mix(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "source", "lang", "mix_topic", "mix_tokens", "mix_rate")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the evidence."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out from learning."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = quality.fit_quality_model(docs, labels.where(id_remainder(5) != 0))
    scores = quality.score_quality(docs, model)
    held_out = F.coalesce(id_remainder(5) == 0, F.lit(False))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_groups.near_duplicates(read_table(spark, data_dir, "documents"))


def documents_in_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into eight shards of nearly equal bytes, equal texts together."""
    placed = shards.assign_shards(read_table(spark, data_dir, "documents"), 8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of every embedding whose id is a multiple of 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's verdict under the standing URL rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), rules)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document names a license family, and all licenses detected in it."""
    found = license_scan.scan_licenses(read_table(spark, data_dir, "documents"))
    named = F.filter("detections", lambda d: d.kind == "phrase")
    standing = F.filter("detections", lambda d: d.stands)

    def labels(*detections):
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.transform(d, lambda x: x.label) for d in detections]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda d: d.first)).alias("first_word"),
        F.array_max(F.transform(named, lambda d: d.first)).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(named, standing).alias("labels"),
        F.coalesce(F.array_max(F.transform(standing, lambda d: d.confidence)), F.lit(0.0)).alias("score"),
    )
