"""Near-duplicate documents by SimHash.

Fingerprint: lower-cased (A-Z) words, shingles of consecutive words, one 64-bit XXH64 per
shingle; a bit of the fingerprint is set if it is set in over half the hashes.

Search: the fingerprint's 32 two-bit segments are mapped to their bit counts.  The
Manhattan distance of two such vectors never exceeds the number of differing bits, so
fingerprints within ``max_bits`` = 4 lie within distance 2 in at least one half of the
vector, and two points at distance 2 share a grid cell at distance 1 from both.  Each
fingerprint therefore enters its own cell and the adjacent ones, cells are joined, and
the exact bit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartpulse.llm.common import connected_components, stored

SEED = 42
MAX_BITS = 4
EVEN_BITS = 0x55555555


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """Signed 64-bit SimHash of one text; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_digest
    if len(words) <= shingle_words:
        hashes = digest(joined, SEED)
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = [0, *(ends[: -shingle_words] + 1).tolist()]
        hashes = b"".join([digest(joined[i:j], SEED) for i, j in zip(starts, ends[shingle_words - 1 :].tolist())])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and its signed 64-bit ``bits`` for every row of ``docs``; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [text_fingerprint(text.as_py() or b"", shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], ["doc_id", "bits"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, "doc_id long, bits long")


def _cells(bits: Column) -> Column:
    """The grid cells of both halves: the packed segment counts, and those one step away."""
    cells = []
    for half in (0, 1):
        own = sum(F.shiftrightunsigned(bits, 32 * half + odd).bitwiseAND(F.lit(EVEN_BITS)) for odd in (0, 1))
        tag = F.lit(half << 32)
        cells.append(own + tag)
        for segment in range(16):
            count, step = F.shiftrightunsigned(own, 2 * segment).bitwiseAND(F.lit(3)), F.lit(1 << (2 * segment))
            cells += [F.when(count < 2, own + step + tag), F.when(count > 0, own - step + tag)]
    return F.array_compact(F.array(*cells))


def near_duplicates(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Every row's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in at most four bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links, the row's own
    included.  Null and empty texts have fingerprint 0 and are linked like any other; a
    row without an id takes its group's smallest id; an empty table gives an empty result.

    Equal fingerprints are joined once.  Fingerprints that are equal outside one four-bit
    segment are linked to the smallest of them without pairing, so a large group of near
    copies is one component before the search, which then reports links between
    different components only.  Each fingerprint enters dozens of cells, far more rows than
    Spark expects from the stored fingerprints, so their join is asked to sort and merge
    instead of sending one side through the driver.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.select("bits").distinct()

    rests = [F.struct(F.lit(i).alias("segment"), _without(F.col("bits"), 15 << 4 * i).alias("rest")) for i in range(16)]
    masked = distinct.select("bits", F.explode(F.array(*rests)).alias("cell"))
    smallest = masked.groupBy("cell").agg(F.collect_set("bits").alias("members")).where("size(members) > 1")
    certain = smallest.select(F.explode("members").alias("a"), F.array_min("members").alias("b"))
    early = connected_components(certain)
    placed = stored(
        distinct.join(early, distinct["bits"] == early["node"], "left").select("bits", F.coalesce("component", "bits").alias("component")),
        "fingerprints",
    )

    spread = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # few bytes, but much work for each row
    cells = placed.repartition(spread, "bits").select("bits", "component", F.explode(_cells(F.col("bits"))).alias("cell")).hint("merge")
    a, b = cells.alias("a"), cells.alias("b")
    close = (
        (F.col("a.cell") == F.col("b.cell"))
        & (F.col("a.component") < F.col("b.component"))
        & (F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= MAX_BITS)
    )
    late = connected_components(a.join(b, close).select(F.col("a.component").alias("a"), F.col("b.component").alias("b")))
    groups = placed.join(late, placed["component"] == late["node"], "left").select(
        "bits", F.coalesce(late["component"], placed["component"]).alias("label")
    )
    first = prints.groupBy("bits").agg(F.min("doc_id").alias("first"))
    named = stored(first.join(groups, "bits"), "fingerprints")
    ids = named.join(named.groupBy("label").agg(F.min("first").alias("component_id")), "label").select("bits", "component_id")
    return prints.join(ids, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def _without(bits: Column, mask: int) -> Column:
    """``bits`` with the bits of ``mask`` cleared."""
    return bits.bitwiseXOR(bits.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)))
