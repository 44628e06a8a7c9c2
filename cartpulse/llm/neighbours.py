"""Approximate nearest neighbours by inner product with an adaptive dimension scan.

Vectors get one more component that makes all lengths equal, which turns the largest inner
product into the smallest distance, and are dealt to lists around k-means centres.  A
query probes its nearest lists.  Within a list the vectors are rotated at random and read
in blocks of columns; after each block a hypothesis test on the partial distance
abandons the candidates that are very unlikely to reach the best found so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartpulse.llm.common import stored

SAMPLE_ROWS = 20_000
LISTS_PER_ROOT = 0.1  # lists for each square root of the number of vectors
PROBE_SHARE = 0.65
MIN_PROBES = 12
PIECE_ROWS = 4_000
COLUMN_BLOCK = 16
QUERIES_AT_ONCE = 128
CERTAINTY = 2.1


def usable(vectors: DataFrame, length: int | None = None) -> DataFrame:
    """``vec_id`` and ``vector`` of rows that can be compared.

    Left out are rows without an id, vectors that are null, empty, all zero or hold a
    null or non-finite component, and vectors of another ``length`` (by default: than most).
    """
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & good & F.exists("embedding", lambda x: x != 0))
    if length is None:
        usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
        length = usual.n if usual else 0
    return rows.where(F.size("embedding") == length).select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _centres(x: np.ndarray, count: int, rng: np.random.Generator) -> np.ndarray:
    centres = x[rng.choice(len(x), count, replace=False)]
    for _ in range(12):
        nearest = np.argmin((centres**2).sum(axis=1) - 2 * x @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        held = np.bincount(nearest, minlength=count)[:, None]
        centres = np.where(held > 0, sums / np.maximum(held, 1), centres)
    return centres


def scan(queries: np.ndarray, points: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """For each of ``queries``, the rows of ``points``, all different, that may be among its ``k`` nearest.

    After each block of columns the most promising rows are measured in full; the k-th best of
    them is the distance to beat.  After d of D rotated dimensions, a candidate goes if its
    partial distance, scaled by D / d, exceeds that distance by more than the allowance
    ``CERTAINTY / sqrt(d)``.  Many queries are measured at once; a row that all of them have
    abandoned is not read further.
    """
    width = points.shape[1]
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        some = queries[at : at + QUERIES_AT_ONCE]
        rows, measured = np.arange(len(points)), []
        partial, stays = np.zeros((len(some), len(rows))), np.ones((len(some), len(rows)), bool)
        bar = np.full(len(some), np.inf)
        for start in range(0, width, COLUMN_BLOCK):
            if len(rows) <= 2 * k:
                break
            end = min(width, start + COLUMN_BLOCK)
            block, heads = points[rows, start:end], some[:, start:end]
            partial += (block**2).sum(axis=1) - 2 * heads @ block.T + (heads**2).sum(axis=1)[:, None]
            lead = rows[np.argpartition(np.where(stays, partial, np.inf), 2 * k - 1, axis=1)[:, : 2 * k]]
            measured.append(lead)
            whole = ((points[lead] - some[:, None]) ** 2).sum(axis=2)
            bar = np.minimum(bar, np.partition(whole, k - 1, axis=1)[:, k - 1])
            allowance = (1 + CERTAINTY / math.sqrt(end)) ** 2 if end < width else 1 + 1e-6
            stays &= partial <= (bar * end / width * allowance)[:, None]
            wanted = stays.any(axis=0)
            rows, partial, stays = rows[wanted], partial[:, wanted], stays[:, wanted]
        yield from (np.unique(np.concatenate([*[lead[i] for lead in measured], rows[stays[i]]])) for i in range(len(some)))


def merged_copies(ids: np.ndarray, points: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different ``points``, and the ids of each: ``ids[starts[i]:starts[i + 1]]``, the ``most`` smallest ones."""
    different, place = np.unique(points, axis=0, return_inverse=True)
    place = place.ravel()
    order = np.lexsort((ids, place))
    ids, place = ids[order], place[order]
    nth = np.arange(len(ids)) - np.searchsorted(place, place)
    ids, place = ids[nth < most], place[nth < most]
    return different, ids, np.searchsorted(place, np.arange(len(different) + 1))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, seed: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, the query's own row excluded.

    Both tables have ``vec_id`` and ``embedding``; see ``usable`` for rows that take no part.
    Queries of another length than the vectors have no neighbours.  Rows that share an id count
    as one row wherever a query leaves out its own.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, computed in double
    precision on the given vectors; ties go to the smaller id.  The centres are fitted on at
    most ``SAMPLE_ROWS`` vectors, every vector is indexed.  Large lists and their queries
    are split into pieces that meet pairwise, so neither has to fit one task.
    """
    spark = vectors.sparkSession
    schema = "query_id long, vec_id long, score double"
    rows = stored(usable(vectors), "neighbours")
    total, longest = rows.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length = len(rows.first().vector)
    sample = rows.orderBy(F.xxhash64("vec_id", F.lit(seed))).limit(SAMPLE_ROWS).toArrow()

    def lifted(x: np.ndarray) -> np.ndarray:
        return np.column_stack([x, np.sqrt(np.maximum(longest - (x**2).sum(axis=1), 0))])

    rng = np.random.default_rng(seed)
    known = np.unique(lifted(_matrix(sample["vector"])), axis=0)
    lists = int(min(len(known), max(1, round(LISTS_PER_ROOT * math.sqrt(total))), 4096))
    centres = _centres(known, lists, rng)
    rotation = np.linalg.qr(rng.normal(size=(known.shape[1],) * 2))[0]
    lengths = (centres**2).sum(axis=1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = np.argmin(lengths - 2 * lifted(_matrix(batch.column(1))) @ centres.T, axis=1) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([pa.array(near, pa.int32()), *batch.columns], ["list", "vec_id", "vector"])

    indexed = stored(rows.mapInArrow(place, "list int, vec_id long, vector array<double>"), "neighbours")
    held = np.zeros(lists, np.int64)
    for r in indexed.groupBy("list").count().collect():
        held[r["list"]] = r["count"]
    probes = min(lists, max(MIN_PROBES, round(PROBE_SHARE * lists)))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1))
            if not batch.num_rows:
                continue
            order = np.argsort(lengths - 2 * np.column_stack([x, np.zeros(len(x))]) @ centres.T, axis=1)
            enough = np.cumsum(held[order], axis=1) - held[order] <= k  # go on while there are too few candidates
            row, at = np.nonzero((np.arange(lists) < probes) | enough)
            taken = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(order[row, at], pa.int32()), *taken.columns], ["list", "vec_id", "vector"])

    probing = usable(queries, length).mapInArrow(probe, "list int, vec_id long, vector array<double>")
    probing = stored(probing, "neighbours")
    asked = probing.groupBy("list").agg(F.count("*").alias("asked"))
    pieces = indexed.groupBy("list").agg(F.count("*").alias("held")).join(asked, "list").select(
        "list", F.ceil(F.col("held") / PIECE_ROWS).cast("int").alias("held_pieces"), F.ceil(F.col("asked") / PIECE_ROWS).cast("int").alias("asked_pieces")
    )
    pieces = stored(pieces, "neighbours")

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        piece = F.pmod(F.xxhash64("vec_id"), F.col(f"{own}_pieces")).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.col(f"{other}_pieces") - 1)).alias(other)
        return table.join(pieces, "list").select("list", piece, every, "vec_id", "vector")

    keys = ["list", "held", "asked"]

    def search(key, asking: pa.Table, found: pa.Table) -> pa.Table:
        out = []
        if len(asking) and len(found):
            points, ids, starts = merged_copies(found["vec_id"].to_numpy(), _matrix(found["vector"]), k + 1)
            wanted = _matrix(asking["vector"])
            turned = lifted(points) @ rotation
            turned_queries = np.column_stack([wanted, np.zeros(len(wanted))]) @ rotation
            for query_id, query, left in zip(asking["vec_id"].to_numpy(), wanted, scan(turned_queries, turned, k + 1)):
                copies = starts[left + 1] - starts[left]
                scores = np.repeat((points[left] * query).sum(axis=1), copies)  # row by row: equal vectors score the same
                held = ids[np.repeat(starts[left] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())]
                best = np.lexsort((held, -scores))
                best = best[held[best] != query_id][:k]
                out.append((np.full(len(best), query_id), held[best], scores[best]))
        columns = [np.concatenate(x) for x in zip(*out)] if out else [[], [], []]
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], ["query_id", "vec_id", "score"])

    pairs = dealt(probing, "asked", "held").groupBy(*keys).cogroup(dealt(indexed, "held", "asked").groupBy(*keys)).applyInArrow(search, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
