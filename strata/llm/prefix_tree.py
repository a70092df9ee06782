"""The tree of conversation beginnings: who shares which first turns, and what
encoding each shared beginning once would save.

Each conversation becomes a path of turn digests. Paths are dealt by ranges, so
that all conversations that start alike lie side by side. The paths at which
ranges are split form a skeleton, a small tree that every executor gets. A node
outside the skeleton has all its conversations in one shard, whose sorted paths
are walked once to finish it. Nodes of the skeleton lie in several
shards: each adds a part of their sums, and the parts are reduced.

Splits lie between conversations, not only between different paths, so copies
of one conversation are spread as well.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.scratch import Scratch

#: Bytes of a turn on a path: a digest of role and text, and the text's size.
DIGEST, STEP = 16, 20
#: Conversations that a shard should hold, and how many of each shard's are looked at to split evenly.
SHARD, SAMPLE = 200_000, 20
#: Turns of a splitter that go into the skeleton. Copies of longer conversations stay in one shard.
SKELETON_TURNS = 250
#: Ids that are hashed as one piece, and finished nodes that are handed on together.
PIECE, ROWS = 1000, 10_000

PARTS = ("part string, skeleton int, conv_id long, depth long, parent int, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, ends string")
NAMES = [x.split()[0] for x in PARTS.split(", ")]
TYPES = [{"string": pa.string(), "int": pa.int32(), "long": pa.int64()}[x.split()[1]] for x in PARTS.split(", ")]


def paths(turns: DataFrame, conversations: DataFrame | None = None, size: Column | None = None) -> DataFrame:
    """(conv_id, path) of each conversation in ``turns`` and ``conversations``."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    name = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256), 1, 2 * DIGEST)
    size = F.octet_length(text) if size is None else size
    step = F.concat(name, F.lpad(F.hex(size.cast("long")), 2 * (STEP - DIGEST), "0"))
    steps = turns.select(F.col("conv_id").cast("long"), F.struct("turn", step.alias("step")).alias("turn"))
    if conversations is not None:
        steps = steps.union(conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast(steps.schema["turn"].dataType)))
    path = F.array_join(F.transform(F.sort_array(F.collect_list("turn")), lambda x: x["step"]), "")
    return steps.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.unhex(path).alias("path"))


@dataclass
class Skeleton:
    """The tree of all splitter paths. Node 0 is the root; children come after their parent."""

    splitters: list[tuple[bytes, int]]
    parent: list[int] = field(default_factory=lambda: [-1])
    depth: list[int] = field(default_factory=lambda: [0])
    size: list[int] = field(default_factory=lambda: [0])
    child: dict[tuple[int, bytes], int] = field(default_factory=dict)

    def __post_init__(self):
        for path, _ in self.splitters:
            node = 0
            for at in range(0, len(path), STEP):
                step = path[at : at + STEP]
                if (node, step) not in self.child:
                    self.child[node, step] = len(self.parent)
                    self.parent.append(node)
                    self.depth.append(at // STEP + 1)
                    self.size.append(int.from_bytes(step[DIGEST:], "big"))
                node = self.child[node, step]


def splitters(stored: DataFrame, shard: int) -> list[tuple[bytes, int]]:
    """Paths and ids that cut the stored conversations into shards of about equal size."""
    spark, total = stored.sparkSession, stored.count()
    shards = max(-(-total // shard), min(spark.sparkContext.defaultParallelism, total))
    sample = stored.sample(min(1.0, SAMPLE * shards / max(total, 1)), seed=7)
    seen = sorted((bytes(p), c) for p, c in sample.select(F.substring("path", 1, SKELETON_TURNS * STEP), "conv_id").collect())
    return sorted({seen[len(seen) * k // shards] for k in range(1, shards)}) if seen else []


@dataclass(slots=True)
class Node:
    """A node whose conversations are being met: ``skeleton`` is its number there,
    ``row`` its place among the rows of the shard."""

    skeleton: int | None
    row: int
    size: int
    conv_id: int = 2**63 - 1
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: list[int] = field(default_factory=list)
    digest: object = None

    def end(self, conv_id: int) -> None:
        """Count a conversation that has no further turns."""
        self.conv_id = min(self.conv_id, conv_id)
        self.n_convs += 1
        self.ends.append(conv_id)


class Walk:
    """Turns sorted paths into rows: finished nodes, and parts of the skeleton's."""

    def __init__(self, skeleton: Skeleton):
        self.skeleton, self.rows = skeleton, []
        self.open = [Node(0, -1, 0)]

    def _hash_ends(self, node: Node) -> None:
        """Hash the ids that ended here; a skeleton node's are passed on, as other shards may hold more."""
        if not node.ends:
            return
        text = ",".join(map(str, node.ends))
        if node.skeleton is not None:
            self.rows.append(["ends", node.skeleton, node.ends[0], *[None] * 7, text])
        elif node.digest is None:
            node.digest = hashlib.sha256(text.encode())
        else:
            node.digest.update(b"," + text.encode())
        node.ends = []

    def _close(self) -> None:
        node = self.open.pop()
        above = self.open[-1] if self.open else None
        self._hash_ends(node)
        if node.skeleton is None:
            node.n_leaves = node.n_leaves or 1
            node.saved += (node.n_convs - 1) * node.size
            digest = node.digest or hashlib.sha256()
            self.rows[node.row][2:] = [node.conv_id, len(self.open), above.skeleton, above.row, node.n_convs,
                                       node.n_children, node.n_leaves, node.saved, digest.hexdigest()]
            above.n_children += 1
        elif node.n_convs:  # the size of the one conversation that saves nothing is taken off once all parts are known
            node.saved += node.n_convs * node.size
            self.rows.append(["sums", node.skeleton, node.conv_id, len(self.open), None, None, node.n_convs,
                              node.n_children, node.n_leaves, node.saved, None])
        if above:
            above.conv_id = min(above.conv_id, node.conv_id)
            above.n_convs += node.n_convs
            above.n_leaves += node.n_leaves
            above.saved += node.saved

    def _finished(self) -> list[list]:
        """Rows so far, with the ids of their parents, which are all finished too."""
        for row in self.rows:
            if row[0] == "node":
                row[5] = self.rows[row[5]][2] if row[5] >= 0 else None
        rows, self.rows = self.rows, []
        return rows

    def run(self, conversations: Iterator[tuple[bytes, int]]) -> Iterator[list[list]]:
        before = b""
        for path, conv_id in conversations:
            shared = 0
            if path != before:
                while path[shared : shared + STEP] == before[shared : shared + STEP] != b"":
                    shared += STEP
                while len(self.open) > shared // STEP + 1:
                    self._close()
                if len(self.rows) >= ROWS and self.open[-1].skeleton is not None:
                    yield self._finished()
                for at in range(shared, len(path), STEP):
                    step, above = path[at : at + STEP], self.open[-1]
                    known = self.skeleton.child.get((above.skeleton, step)) if above.skeleton is not None else None
                    self.open.append(Node(known, -1 if known is not None else len(self.rows), int.from_bytes(step[DIGEST:], "big")))
                    if known is None:
                        self.rows.append(["node", None])
                before = path
            self.open[-1].end(conv_id)
            if len(self.open[-1].ends) >= PIECE:
                self._hash_ends(self.open[-1])
        while self.open:
            self._close()
        yield self._finished()


def _record_batch(rows: list[list]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(NAMES)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, TYPES)], names=NAMES)


def _hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash for the sorted pieces (node, text) of each node."""
    node, digest = None, None
    for batch in batches:
        for now, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if now == node:
                digest.update(b"," + text.encode())
                continue
            if digest:
                yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.int32()), "ends": [digest.hexdigest()]})
            node, digest = now, hashlib.sha256(text.encode())
    if digest:
        yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.int32()), "ends": [digest.hexdigest()]})


def _reduced_skeleton(parts: DataFrame, skeleton: Skeleton) -> DataFrame:
    """The finished nodes of the skeleton. Their parts are summed by Spark; only
    the sums (a row for each node of the skeleton) are put together here."""
    sums = [F.sum(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    found = {r[0]: r[1:] for r in parts.filter("part = 'sums'").groupBy("skeleton").agg(F.min("conv_id"), *sums).collect()}
    size = len(skeleton.parent) + 1  # the last place takes what goes above the root
    children, leaves, sizes, rows = [0] * size, [0] * size, [0] * size, []
    for node in sorted(found, reverse=True):
        conv_id, n_convs, n_children, n_leaves, saved = found[node]
        above, n_children = skeleton.parent[node], n_children + children[node]
        leaves[node] += not n_children
        sizes[node] += skeleton.size[node]
        children[above] += 1
        leaves[above] += leaves[node]
        sizes[above] += sizes[node]
        rows.append((node, conv_id, skeleton.depth[node], found[above][0] if node else None, n_convs, n_children,
                     n_leaves + leaves[node], saved - sizes[node]))
    return parts.sparkSession.createDataFrame(rows, "node int, conv_id long, depth long, parent_conv_id long, n_convs long, "
                                                    "n_children long, n_leaves long, saved_tokens long")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, size: Column | None = None, shard: int = SHARD) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``.

    ``turns`` has conv_id, turn, role and text. A node is a sequence of first
    turns, equal in role and text; the root is the empty one. Columns: conv_id,
    the smallest conversation that begins so; depth, its number of turns;
    parent_conv_id, that of the node a turn shorter; n_convs, conversations that
    begin so; n_children, nodes a turn longer; n_leaves, nodes without children
    from here down; saved_tokens, what is saved from here down if shared turns
    are encoded once, by ``size`` of the text (default: its UTF-8 bytes); and
    ends_sha256, a hash of the ascending, comma-joined ids that end here.

    ``conversations`` (conv_id) may list further ones, which have no turns. Null roles and
    texts count as empty, null turns come first, and turns with the same number
    are put in order of their content. Rows without conv_id are ignored, repeated
    rows are turns of their own, and without conversations the result is empty.
    A conversation's turns, 20 bytes each, must fit in a task; texts are never gathered.
    """
    spark = turns.sparkSession
    scratch = Scratch(spark, "prefix-tree")
    stored = scratch.save(paths(turns, conversations, size))
    skeleton = Skeleton(splitters(stored, shard))
    shared = spark.sparkContext.broadcast(skeleton)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts = shared.value.splitters
        for batch in batches:
            places = [bisect_right(cuts, x) for x in zip(batch.column(1).to_pylist(), batch.column(0).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.int32())], names=["conv_id", "path", "shard"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (x for batch in batches for x in zip(batch.column(1).to_pylist(), batch.column(0).to_pylist()))
        yield from map(_record_batch, Walk(shared.value).run(rows))

    dealt = stored.mapInArrow(deal, "conv_id long, path binary, shard int").repartition("shard").sortWithinPartitions("path", "conv_id")
    parts = scratch.save(dealt.drop("shard").mapInArrow(walk, PARTS))
    top = scratch.save(_reduced_skeleton(parts, skeleton))
    pieces = parts.filter("part = 'ends'").repartition("skeleton").sortWithinPartitions("skeleton", "conv_id")
    ends = pieces.select("skeleton", "ends").mapInArrow(_hash_pieces, "node int, ends string")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    above = top.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    below = (parts.filter("part = 'node'").join(F.broadcast(above), "parent", "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).select(*columns, "ends"))
    none = hashlib.sha256().hexdigest()
    return top.join(ends, "node", "left").select(*columns, F.coalesce("ends", F.lit(none)).alias("ends")).union(below).withColumnRenamed("ends", "ends_sha256")
