"""Mixing sources to target weights by iterative proportional fitting.

Documents fall into cells of source, language and topic.  The cells' token totals are
raked until the shares of every source, language and topic match their targets; a
document is then sampled with its cell's calibrated rate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from cartpulse.llm.common import stored

MARGINS = ("source", "lang", "topic")
TOPICS = 8
SLOTS = 32
TEMPER = 0.7
ROUNDS = 10
KEEP = 0.5
TOLERANCE = 0.01
READ = ("doc_id", "text", "source", "lang")
RESULTS = ("mix_topic", "mix_tokens", "mix_rate")


def _letter_profile(text: bytes) -> np.ndarray:
    """Unit vector of hashed letter triples, a cheap signature of a text's vocabulary."""
    x = np.frombuffer(text.lower(), np.uint8).astype(np.int32)
    counts = np.bincount((x[:-2] * 961 + x[1:-1] * 31 + x[2:]) % 8191 % SLOTS, minlength=SLOTS) if len(x) > 2 else np.zeros(SLOTS)
    return counts / max(1.0, np.linalg.norm(counts))


def describe(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with two more columns: ``mix_tokens`` (words plus one end mark) and ``mix_profile``."""
    text = docs.columns.index("text")
    names = [*docs.columns, "mix_tokens", "mix_profile"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x.as_py() or b"" for x in batch.column(text).cast(pa.binary())]
            tokens = pa.array([len(x.split()) + 1 for x in texts], pa.int64())
            profiles = pa.array([_letter_profile(x) for x in texts], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, tokens, profiles], names)

    schema = StructType([*docs.schema.fields]).add("mix_tokens", "long").add("mix_profile", ArrayType(DoubleType()))
    return docs.mapInArrow(run, schema)


def tempered_targets(cells: DataFrame, power: float = TEMPER) -> dict[str, DataFrame]:
    """Target shares per margin: observed token shares raised to ``power``, so small groups gain."""
    targets = {}
    for name in MARGINS:
        sums = cells.groupBy(name).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("part"))
        whole = sums.agg(F.sum("part")).first()[0] or 1.0
        targets[name] = sums.select(name, (F.col("part") / whole).alias("share"))
    return targets


def rake(cells: DataFrame, targets: dict[str, DataFrame], keep: float = KEEP, rounds: int = ROUNDS) -> DataFrame:
    """``cells`` (margin columns, ``tokens``) with the ``rate`` at which to sample each.

    Rates are fitted in turn to every margin's target shares of ``keep`` times all tokens.
    No cell can give more than it has: rates stop at 1 after each round, and the next
    round makes up for it elsewhere.  Each target table has the margin's column and
    ``share``; a value it lacks gets rate 0.  Null is a value like any other.  Ends when a
    round changes no factor by more than ``TOLERANCE``, or after ``rounds`` rounds if
    the targets contradict each other.
    """
    for name, target in targets.items():
        target = stored(target.select(F.col(name).alias("value"), F.col("share").alias(f"share_{name}")), "mixing")
        cells = cells.join(target, cells[name].eqNullSafe(target["value"]), "left").drop("value")
    cells = stored(cells.fillna(0.0, [f"share_{name}" for name in targets]).withColumn("rate", F.lit(keep)), "mixing")
    budget = keep * (cells.agg(F.sum("tokens")).first()[0] or 0)
    for _ in range(rounds):
        cells = cells.withColumn("move", F.lit(0.0))
        for name in targets:
            now = F.sum(F.col("rate") * F.col("tokens")).over(Window.partitionBy(name))
            cells = cells.withColumn("factor", F.coalesce(F.lit(budget) * F.col(f"share_{name}") / F.nullif(now, F.lit(0.0)), F.lit(0.0)))
            cells = cells.withColumn("rate", F.col("rate") * F.col("factor"))
            cells = cells.withColumn("move", F.greatest("move", F.abs(F.col("factor") - 1)))
        cells = stored(cells.withColumn("rate", F.least("rate", F.lit(1.0))).drop("factor"), "mixing")
        moved = cells.where("rate > 0").agg(F.max("move")).first()[0] or 0.0
        cells = cells.drop("move")
        if moved <= TOLERANCE:
            break
    return cells.drop(*[f"share_{name}" for name in targets])


def _against_language(rows: DataFrame, means: DataFrame) -> DataFrame:
    """Add ``mix_features``: each profile less the mean profile of its language, so topics differ within languages."""
    joined = rows.join(means, rows["lang"].eqNullSafe(means["mean_lang"]))
    return joined.withColumn("mix_features", array_to_vector(F.zip_with("mix_profile", "mean_profile", lambda x, y: x - y)))


def mix(
    docs: DataFrame, targets: dict[str, DataFrame] | None = None, keep: float = KEEP, topics: int = TOPICS, seed: int = 1
) -> DataFrame:
    """Sample about ``keep`` of the tokens of ``docs`` to the target shares of source, language and topic.

    Returns the sampled rows with all their columns and ``mix_topic``, ``mix_tokens`` and
    ``mix_rate``, the probability with which the row was kept; they replace columns of ``docs``
    with these names.  The choice depends on ``doc_id`` (on the text where that is null)
    and ``seed`` alone, so a repeated run keeps the same documents, and rows that share an id
    share their draw.  Topics are k-means clusters of letter-triple profiles over all documents.
    Without ``targets``, tempered shares hold.  Null and empty texts count one token; an
    empty table gives an empty result.
    """
    inner = [name if name in READ else f"given_{i}" for i, name in enumerate(docs.columns)]  # names that no step uses
    given = [F.col(own).alias(name) for own, name in zip(inner, docs.columns) if name.lower() not in RESULTS]
    rows = describe(docs.toDF(*inner))
    profiles = stored(rows.select("source", "lang", "mix_tokens", "mix_profile"), "mixing")
    if profiles.isEmpty():
        return rows.select(*given, F.lit(0).alias("mix_topic"), "mix_tokens", F.lit(1.0).alias("mix_rate"))
    average = F.array(*[F.avg(F.col("mix_profile")[i]) for i in range(SLOTS)])
    means = stored(profiles.groupBy(F.col("lang").alias("mean_lang")).agg(average.alias("mean_profile")), "mixing")
    features = _against_language(profiles, means)
    topic = KMeans(k=topics, seed=seed, maxIter=8, initSteps=1, featuresCol="mix_features", predictionCol="mix_topic").fit(features)
    placed = topic.transform(features).withColumnRenamed("mix_topic", "topic")
    cells = stored(placed.groupBy(*MARGINS).agg(F.sum("mix_tokens").alias("tokens")), "mixing")
    raked = rake(cells, targets or tempered_targets(cells), keep)
    rates = raked.select(*[F.col(name).alias(f"rate_{name}") for name in MARGINS], F.col("rate").alias("mix_rate"))
    rates = stored(rates, "mixing")
    placed = topic.transform(_against_language(rows, means))
    same = placed["source"].eqNullSafe(rates["rate_source"]) & placed["lang"].eqNullSafe(rates["rate_lang"])
    placed = placed.join(rates, same & (placed["mix_topic"] == rates["rate_topic"]))
    unnamed = F.when(F.col("doc_id").isNull(), F.col("text"))
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", unnamed, F.lit(seed)), 11) / F.lit(float(1 << 53))
    return placed.where(chance < F.col("mix_rate")).select(*given, *RESULTS)
