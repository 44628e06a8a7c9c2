"""The trie of conversation openings: which turns many conversations share, and what storing
them once would save.

Each task inserts its conversations, batch by batch, into a z-fast trie.  Such a trie is
compacted: one node covers a run of turns without a branch, and is found under the hash of one
of its prefixes, the one whose length is divisible by the highest power of two.  A binary
search over prefix lengths therefore finds where a conversation leaves the trie.  The tries are
then expanded to one row per opening and merged by opening, so that a beginning shared by any
number of conversations costs each task one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartpulse.llm.common import stored

ROOT = bytes(16)
IDS_PER_PIECE = 100_000


def gather_turns(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``turns``, each turn as a key and the bytes of its text.

    Turns are ordered by ``turn`` (null first), then role and text.  A null role or text is
    empty.  Rows without a ``conv_id`` belong to no conversation and are left out.  Texts stay
    where they are: only their keys move.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    key = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct("turn", role.alias("role"), key.alias("key"), F.octet_length(text).cast("long").alias("size"))
    rows = conversations.where("conv_id IS NOT NULL").select("conv_id", turn.alias("t"))
    turns = F.transform(F.array_sort(F.collect_list("t")), lambda t: F.struct(t.key.alias("key"), t.size.alias("size")))
    return rows.groupBy("conv_id").agg(turns.alias("turns"))


def fattest(low: int, high: int) -> int:
    """The number in (low, high] that is divisible by the highest power of two."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


@dataclass(eq=False)
class Node:
    """A run of openings without a branch: those longer than ``above``, up to ``extent`` turns of ``path``."""

    above: int
    extent: int
    path: list[bytes]  # by length, the hash of each opening of a conversation that passes here
    sizes: list[int]
    n_convs: int = 0
    conv_id: int | None = None
    children: dict[bytes, Node] = field(default_factory=dict)

    def handle(self) -> bytes:
        return self.path[fattest(self.above, self.extent)]

    def add(self, n_convs: int, conv_id: int | None) -> None:
        self.n_convs += n_convs
        self.conv_id = min((c for c in (self.conv_id, conv_id) if c is not None), default=None)


class ZFastTrie:
    """Conversations by their openings; nodes are found by the hash of their handle."""

    def __init__(self) -> None:
        self.root = Node(-1, 0, [ROOT], [0])
        self.handles: dict[bytes, Node] = {}

    def last_passed(self, path: list[bytes]) -> Node:
        """The deepest node whose whole run ``path`` contains, by fat binary search."""
        node, low, high = self.root, 0, len(path) - 1
        while low < high:
            middle = fattest(low, high)
            found = self.handles.get(path[middle])
            if found and found.extent < len(path) and found.path[found.extent] == path[found.extent]:
                node, low = found, found.extent
            else:
                high = middle - 1
        return node

    def insert(self, path: list[bytes], sizes: list[int], conv_id: int) -> None:
        node = self.last_passed(path)
        if node.extent < len(path) - 1:
            start = path[node.extent + 1]
            if child := node.children.get(start):
                node = self._split(node, child, path)
            if node.extent < len(path) - 1:
                leaf = Node(node.extent, len(path) - 1, path, sizes)
                node.children[path[node.extent + 1]] = leaf
                self.handles[leaf.handle()] = leaf
                node = leaf
        node.add(1, conv_id)

    def _split(self, node: Node, child: Node, path: list[bytes]) -> Node:
        """Cut ``child`` where ``path`` leaves it and return the upper part."""
        low, high = node.extent + 1, min(child.extent, len(path) - 1)
        while low < high:  # openings are equal up to one length and differ beyond it
            middle = (low + high + 1) // 2
            low, high = (middle, high) if child.path[middle] == path[middle] else (low, middle - 1)
        del self.handles[child.handle()]
        upper = Node(node.extent, low, child.path, child.sizes)
        node.children[path[node.extent + 1]] = upper
        upper.children[child.path[low + 1]] = child
        child.above = low
        self.handles[upper.handle()], self.handles[child.handle()] = upper, child
        return upper

    def expand(self) -> Iterator[tuple[bytes, bytes | None, int, int, int, int]]:
        """Every opening: its hash, the one before it, depth, bytes of its last text, members and the smallest of them."""
        order = [self.root]
        for node in order:
            order += node.children.values()
        for node in reversed(order):
            for child in node.children.values():
                node.add(child.n_convs, child.conv_id)
            for depth in range(node.above + 1, node.extent + 1):
                yield node.path[depth], node.path[depth - 1] if depth else None, depth, node.sizes[depth], node.n_convs, node.conv_id


_OPENINGS = "node binary, parent binary, depth long, size long, n_convs long, conv_id long"
_OPENING_TYPES = [pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]


def _with_paths(turns: DataFrame) -> DataFrame:
    """Add ``path``, the hash of every opening from the empty one on, and ``sizes``, the bytes of its last text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, sizes = [], []
            for turns in batch.column(1).to_pylist():
                path = [ROOT]
                for turn in turns or ():
                    path.append(blake2b(path[-1] + turn["key"], digest_size=16).digest())
                paths.append(path)
                sizes.append([0, *(turn["size"] for turn in turns or ())])
            arrays = [batch.column(0), pa.array(paths, pa.list_(pa.binary())), pa.array(sizes, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, ["conv_id", "path", "sizes"])

    return turns.select("conv_id", "turns").mapInArrow(run, "conv_id long, path array<binary>, sizes array<long>")


def _local_tries(paths: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, empty = ZFastTrie(), True
        for batch in batches:
            for conv_id, path, sizes in zip(*(c.to_pylist() for c in batch.columns)):
                trie.insert(path, sizes, conv_id)
                empty = False
        if not empty:
            columns = list(zip(*trie.expand()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _OPENING_TYPES)], [c.split()[0] for c in _OPENINGS.split(", ")])

    return paths.mapInArrow(run, _OPENINGS)


def _subtree_sums(paths: DataFrame, openings: DataFrame) -> DataFrame:
    """Per opening, the childless openings and saved bytes of its subtree.

    An opening's own figures are credited to its smallest member.  A conversation that is
    the smallest member of one opening is so of all its longer ones, so a subtree's sum is
    that of its members' figures from there on, and no opening is sent to all before it.
    """
    own = F.array_sort(F.collect_list(F.struct("depth", "leaf", "saved"))).alias("own")
    credited = paths.select("conv_id", "path").join(openings.groupBy("conv_id").agg(own), "conv_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, leaves, saved = [], [], []
            for path, own in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                sums = np.zeros((len(path), 2), np.int64)
                for o in own:
                    sums[o["depth"]] = o["leaf"], o["saved"]
                sums = sums[::-1].cumsum(0)[::-1]
                nodes += path
                leaves += sums[:, 0].tolist()
                saved += sums[:, 1].tolist()
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(leaves, pa.int64()), pa.array(saved, pa.int64())], ["node", "n_leaves", "saved_tokens"])

    sums = credited.select("conv_id", "path", "own").mapInArrow(run, "node binary, n_leaves long, saved_tokens long")
    return sums.groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def _end_hashes(paths: DataFrame) -> DataFrame:
    """Per opening at which conversations end, SHA-256 of their ids in ascending order.

    The ids of one opening are sorted in many tasks and joined to pieces of text there; only
    these pieces run through the one hash.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids, made = None, [], []
        for batch in batches:
            for end, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
                if ids and (end != node or len(ids) == IDS_PER_PIECE):
                    made.append((node, ids[0], ",".join(map(str, ids))))
                    ids = []
                node = end
                ids.append(conv_id)
            yield _table(made, ["node", "first", "ids"], [pa.binary(), pa.int64(), pa.string()])
            made = []
        if ids:
            yield _table([(node, ids[0], ",".join(map(str, ids)))], ["node", "first", "ids"], [pa.binary(), pa.int64(), pa.string()])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running, made = None, None, []
        for batch in batches:
            for end, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if end == node:
                    running.update(b"," + ids.encode())
                    continue
                if running:
                    made.append((node, running.hexdigest()))
                node, running = end, sha256(ids.encode())
            yield _table(made, ["node", "ends_sha256"], [pa.binary(), pa.string()])
            made = []
        if running:
            yield _table([(node, running.hexdigest())], ["node", "ends_sha256"], [pa.binary(), pa.string()])

    ends = paths.select(F.element_at("path", -1).alias("node"), "conv_id")
    joined = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(pieces, "node binary, first long, ids string")
    return joined.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digests, "node binary, ends_sha256 string")


def _table(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row per distinct opening of the given conversations, the empty one included.

    ``turns`` has one row per conversation, as ``gather_turns`` returns them.  An opening is
    named by its smallest member and its depth.  Columns: ``conv_id``, ``depth``,
    ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves`` (openings without a
    longer one in its subtree), ``saved_tokens`` (bytes saved in its subtree by storing each
    text once) and ``ends_sha256`` (the ids of conversations that end here).

    Conversations without turns are members of the empty opening.  No conversations give no
    rows.
    """
    paths = stored(_with_paths(turns), "conversation-paths")
    merged = _local_tries(paths).groupBy("node", "parent", "depth", "size").agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    merged = stored(merged, "conversation-openings")
    children = merged.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    counted = merged.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    figures = counted.withColumns({"leaf": (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("size")})
    figures = stored(figures, "conversation-figures")
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    named = figures.join(parents, "parent", "left")
    nobody = sha256(b"").hexdigest()
    return (
        stored(named, "conversation-parents")
        .join(_subtree_sums(paths, figures), "node")
        .join(_end_hashes(paths), "node", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(nobody)).alias("ends_sha256"),
        )
    )
