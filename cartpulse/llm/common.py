"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartpulse.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage and keeps the rows where every executor finds them, so the loss of
    an executor costs only its running tasks.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node: columns ``node``, ``component``.

    ``edges`` has two columns of one type; direction, repeats and loops do not matter.
    Alternates large-star and small-star steps (each node's neighbours move to the
    smallest one known) until nothing moves, which takes a logarithmic number of steps
    and never gathers the neighbours of a node in one place.
    """
    a, b = edges.columns
    links = stored(
        edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(),
        "components",
    )
    state = None
    while (now := links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()) != state:
        state = now
        ends = links.select(F.col("high").alias("node"), F.col("low").alias("near")).union(links.select("low", "high"))
        least = ends.groupBy("node").agg(F.min("near").alias("least"))
        least = least.select(F.col("node").alias("low"), F.least("node", "least").alias("least"))
        large = links.join(least, "low").select("high", F.col("least").alias("low")).distinct()
        roots = large.groupBy("high").agg(F.min("low").alias("root"))
        moved = large.join(roots, "high").where("low <> root").select(F.col("low").alias("high"), F.col("root").alias("low"))
        links = stored(roots.select("high", F.col("root").alias("low")).union(moved).distinct(), "components")
    nodes = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.union(links.select("low", "low").distinct())
