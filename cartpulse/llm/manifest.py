"""A Merkle manifest of a document table: one root digest, and for every document the proof
that it belongs to it.

Documents of one source form a tree of 16-way nodes in ascending ``doc_id`` order, and the
roots of all sources form one more tree.  Work runs forward in time: nodes are numbered so
that parents come after their children, and a queue ordered by these numbers hands every
digest to its parent when the parent's turn comes.  Within a block of 4,096 nodes the queue is
a heap; between blocks it is Spark's shuffle.  A reversed sweep then hands the siblings met
on the way up, from the root's down to the leaf's, to every document.  So each task holds one
block however many documents a source has.
"""

from __future__ import annotations

import heapq
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartpulse.llm.common import stored

FANOUT = 16
LEVELS = 3
BLOCK = FANOUT**LEVELS
ALL_SOURCES = ""

Proof = list[dict[str, str]]  # per level, the siblings' digests before and after a node


def _digest(text: str) -> str:
    return sha256(text.encode("ascii")).hexdigest()


def leaf_digest(text: Column) -> Column:
    """SHA-256 of a document's fields, each written as its length in bytes and its value."""
    fields = [*(F.col(c).cast("string") for c in ("doc_id", "source", "lang", "n_chars")), text]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(f), F.lit(":"), f), F.lit("-")) for f in fields]), 256)


def climb(leaves: list[str], width: int) -> list[list[str]]:
    """The digests of every level of a block, its leaves first.

    ``width`` is the number of nodes that the block's level has in the whole tree: a tree
    stops growing when one node is left, a block after ``LEVELS`` levels.
    """
    levels, queue = [leaves], [((0, n), d) for n, d in enumerate(leaves)]
    top = 0
    while width > 1 and top < LEVELS:
        width, top = -(-width // FANOUT), top + 1
    while queue[0][0][0] < top:
        level, parent = queue[0][0][0], queue[0][0][1] // FANOUT
        children = []
        while queue and queue[0][0][0] == level and queue[0][0][1] // FANOUT == parent:
            children.append(heapq.heappop(queue)[1])
        digest = _digest("".join(children))
        if len(levels) == level + 1:
            levels.append([])
        levels[-1].append(digest)
        heapq.heappush(queue, ((level + 1, parent), digest))
    return levels


def descend(levels: list[list[str]], above: Proof) -> list[Proof]:
    """The proof of every leaf of a block, given the proof of the block's own node."""
    proofs = [above]
    for nodes in reversed(levels[:-1]):
        below = []
        for n in range(len(nodes)):
            first = n - n % FANOUT
            siblings = {"before": "".join(nodes[first:n]), "after": "".join(nodes[n + 1 : first + FANOUT])}
            below.append([siblings, *proofs[n // FANOUT]])
        proofs = below
    return proofs


def fold(digest: str, proof: Proof) -> str:
    """The root that a leaf's digest leads to."""
    for level in proof:
        digest = _digest(level["before"] + digest + level["after"])
    return digest


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``place`` in its ``tree`` and the tree's ``width``.

    Rows are range-partitioned, so a large tree spreads over many tasks; only the number of
    rows per tree and partition is summed up.
    """
    sorted_rows = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    tagged = stored(sorted_rows.withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}), "manifest-rows")
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("held").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = tagged.groupBy("tree", "part").agg(F.count("*").alias("held"), F.min("row").alias("first"))
    starts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("held").over(tree).alias("width"))
    placed = tagged.join(starts, ["tree", "part"])
    return placed.withColumn("place", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK))


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """Nodes of a forest round by round, until every tree has one node left."""

    def run(key, block):
        block = block.sort_by("place")
        width = block["width"][0].as_py()
        top = climb(block["digest"].to_pylist(), width)[-1][0]
        row = {"tree": key[0].as_py(), "place": key[1].as_py(), "width": -(-width // BLOCK), "digest": top}
        return pa.Table.from_pylist([row], pa.schema([("tree", pa.string()), ("place", pa.int64()), ("width", pa.int64()), ("digest", pa.string())]))

    rounds = [nodes]
    while True:
        narrow = _blocks(rounds[-1].select("tree", "place", "width", "digest"))
        rounds.append(stored(narrow.groupBy("tree", "block").applyInArrow(run, "tree string, place long, width long, digest string"), "manifest-nodes"))
        if not rounds[-1].where("width > 1").limit(1).count():
            return rounds


_PROOF = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def _hand_down(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Proof, subroot and root of every node, from those of the blocks above.

    The answer names each node as the block it stands for one round below.  The root of a
    source stands for block 0 of the source's tree, named in its column ``under``.
    """
    tops = "under" in nodes.columns
    schema = pa.schema([("tree", pa.string()), ("block", pa.int64()), ("proof", _PROOF), ("subroot", pa.string()), ("root", pa.string())])

    def run(block, top):
        block, top = block.sort_by("place"), top.to_pylist()[0]
        digests = block["digest"].to_pylist()
        proofs = descend(climb(digests, block["width"][0].as_py()), top["proof"])
        return pa.Table.from_pydict(
            {
                "tree": block["under" if tops else "tree"].to_pylist(),
                "block": [0] * len(digests) if tops else block["place"].to_pylist(),
                "proof": proofs,
                "subroot": digests if tops else [top["subroot"]] * len(digests),
                "root": [top["root"]] * len(digests),
            },
            schema,
        )

    pairs = _blocks(nodes).groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))
    ddl = "tree string, block long, proof array<struct<before: string, after: string>>, subroot string, root string"
    return stored(pairs.applyInArrow(run, ddl), "manifest-proofs")


def _prove(leaves: DataFrame, above: DataFrame) -> DataFrame:
    """The finished answer for every leaf, from the proofs of the blocks above."""
    names = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"]
    schema = pa.schema([(n, pa.int64() if n == "doc_id" else pa.string()) for n in names])

    def run(block, top):
        block, top = block.sort_by("place"), top.to_pylist()[0]
        digests = block["digest"].to_pylist()
        proofs = descend(climb(digests, block["width"][0].as_py()), top["proof"])
        hashes = [_digest("".join(level["before"] + level["after"] for level in proof)) for proof in proofs]
        folded = [fold(d, proof) for d, proof in zip(block["shown"].to_pylist(), proofs)]
        same = [[top[c]] * len(digests) for c in ("subroot", "root")]
        return pa.Table.from_pydict(dict(zip(names, (block["doc_id"].to_pylist(), digests, *same, hashes, folded))), schema)

    pairs = _blocks(leaves).groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))
    rows = pairs.applyInArrow(run, ", ".join(f"{n} {'long' if n == 'doc_id' else 'string'}" for n in names))
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))


def merkle_manifest(docs: DataFrame, shown_text: Column | None = None) -> DataFrame:
    """Leaf, subroot, root and proof of every document, and whether the text shown passes.

    ``docs`` has the columns of ``documents``; others are ignored.  ``shown_text`` is the text
    to be verified, for example from a copy of the table joined on ``doc_id``; by default the
    document's own.  ``folded_root`` is the root that the shown text leads to, and ``verified``
    tells whether it is the manifest's.

    Nulls are part of a digest and differ from empty texts.  Documents without a source form a
    tree of their own, ahead of the others; those without an id stand first in theirs, and
    rows that share an id are ordered by digest.  An empty table gives no rows.
    """
    text = F.col("text")
    tree = F.coalesce(F.concat(F.lit("s"), F.col("source")), F.lit("n"))  # a missing source sorts first
    leaves = docs.select(
        tree.alias("tree"), "doc_id", leaf_digest(text).alias("digest"), leaf_digest(text if shown_text is None else shown_text).alias("shown")
    )
    leaves = stored(_numbered(leaves, ["doc_id", "digest"]), "manifest-leaves")
    if leaves.isEmpty():
        return leaves.selectExpr("doc_id", *[f"digest AS {c}" for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root")], "true AS verified")
    rounds = _grow(leaves)
    tops = rounds[-1].select(F.lit(ALL_SOURCES).alias("tree"), F.col("tree").alias("under"), "digest")
    subroots = stored(_numbered(tops, ["under"]), "manifest-subroots")
    upper = _grow(subroots)
    root = upper[-1].first()["digest"]
    above = upper[-1].select("tree", F.col("place").alias("block"), F.array().cast("array<struct<before: string, after: string>>").alias("proof"))
    above = above.withColumns({"subroot": F.lit(None).cast("string"), "root": F.lit(root)})
    for nodes in (*upper[-2:0:-1], subroots, *rounds[-2:0:-1]):
        above = _hand_down(nodes, above)
    return _prove(leaves, above)
