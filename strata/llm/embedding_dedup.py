"""Near-duplicate embeddings: every pair of vectors at or above a cosine.

On unit vectors a cosine is a distance, so a cover tree finds the pairs: nested
levels of balls, each level's radii half of those above. Two trees are walked
together. A pair of balls too far apart is left out whole, one that lies
wholly within the threshold is counted whole, and any other is opened. Vectors
without clusters have no small balls; there opening ends early, and what is left
of the two trees is compared by matrix products.

The top of the tree is spread over the cluster. Bounded cells around sampled
centres hold the vectors nearest to each; a vector also visits the later cells
across whose border a partner may lie, so two cells meet once. A cell is cut into
blocks, each two of which meet in one task, so neither a dense region nor a
repeated vector ends up in a single task.

Vectors without clusters visit every later cell. Comparing them takes time that
grows with the square of their number; blocks grow with the table up to a fixed
size in bytes, so that a task's memory is bounded and vectors are sent seldom.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.scratch import Scratch

#: Vectors of a block at least, its bytes at most, and blocks that a table is cut into before they grow.
BLOCK, BLOCK_BYTES, BLOCKS = 4096, 16 << 20, 8
#: The most centres that the top level has.
CENTRES = 2048
#: A ball of fewer vectors is compared directly; a ball opens into at most so many.
LEAF, FANOUT = 128, 32
#: Opening a ball pays if its vectors then lie in balls of this part of its radius, on average.
SMALLER = 0.75
#: Vectors that are compared with those of a ball at a time.
ROWS = 256
#: Pairs near the threshold that are settled in double precision at a time.
PAIRS = 1 << 16
#: Distances within this of a bound are settled by comparing the vectors.
EXACT = 1e-9


class Ball:
    """A node of the cover tree: some vectors, a centre, and the covering radius."""

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        self.rows = rows
        own = points[rows]
        self.centre = own[0]
        away = np.linalg.norm(own - self.centre, axis=1)
        self.radius = float(away.max())
        self.points, self.parts, self.away = points, None, away

    def open(self) -> list[Ball]:
        """Balls of half the radius, centred on vectors as far apart as can be.
        Where the fan-out is too small for that, they are the best cover it allows."""
        if self.parts is None:
            own, near, home = self.points[self.rows], self.away.copy(), np.zeros(len(self.rows), int)
            for k in range(1, FANOUT):
                far = int(near.argmax())
                if near[far] <= self.radius / 2:
                    break
                away = np.linalg.norm(own - own[far], axis=1)
                closer = away < near
                near[closer], home[closer] = away[closer], k
            self.parts = [Ball(self.points, self.rows[home == k]) for k in np.unique(home)]
        return self.parts


    def opens(self) -> bool:
        """Whether opening this ball gives clearly smaller ones."""
        return len(self.rows) > LEAF and sum(len(x.rows) * x.radius for x in self.open()) <= SMALLER * self.radius * len(self.rows)


class Links:
    """Counts links per vector and joins linked vectors into groups."""

    def __init__(self, queries: int, targets: int):
        self.count, self.back = np.zeros(queries, np.int64), np.zeros(targets, np.int64)
        self.group = np.arange(queries + targets)
        self.shift = queries

    def find(self, x: int) -> int:
        while self.group[x] != x:
            self.group[x] = self.group[self.group[x]]
            x = self.group[x]
        return x

    def join(self, query: int, targets: np.ndarray) -> None:
        top = self.find(query)
        for root in np.unique(self.group[targets + self.shift]):
            root = self.find(root)
            if root != top:
                self.group[root] = top
        self.group[targets + self.shift] = top


def walk(queries: np.ndarray, targets: np.ndarray, copies: np.ndarray, cosine: float, back: np.ndarray | None = None) -> Links:
    """Dual traversal of the trees of two sets of unit vectors. ``copies`` is what a
    target adds to its queries' links, ``back`` what a query adds to its targets'."""
    found, reach = Links(len(queries), len(targets)), np.sqrt(2 - 2 * cosine)
    back = np.zeros(len(queries), np.int64) if back is None else back
    # Single precision finds the candidates; its error is below this for unit vectors.
    short, slack = (queries.astype(np.float32), targets.astype(np.float32)), 2.0 ** -22 * (queries.shape[1] + 8)
    stack = [(Ball(queries, np.arange(len(queries))), Ball(targets, np.arange(len(targets))))]
    while stack:
        a, b = stack.pop()
        apart, spread = np.linalg.norm(a.centre - b.centre), a.radius + b.radius
        if apart - spread > reach + EXACT:
            continue
        if apart + spread < reach - EXACT:
            found.count[a.rows] += copies[b.rows].sum()
            found.back[b.rows] += back[a.rows].sum()
            found.join(a.rows[0], b.rows)
            for row in a.rows[1:]:
                found.join(row, b.rows[:1])
        elif a.opens() and (a.radius >= b.radius or not b.opens()):
            stack.extend((x, b) for x in a.open())
        elif b.opens():
            stack.extend((a, x) for x in b.open())
        else:
            others = short[1][b.rows].T
            for at in range(0, len(a.rows), ROWS):
                rows = a.rows[at : at + ROWS]
                product = (short[0][rows] @ others).ravel()
                near = np.flatnonzero(product >= cosine - slack)
                unsure = np.flatnonzero(product[near] <= cosine + slack)
                linked = np.ones(len(near), bool)
                for some in np.split(unsure, range(PAIRS, len(unsure), PAIRS)):
                    row, target = np.divmod(near[some], len(b.rows))
                    linked[some] = np.einsum("ij,ij->i", queries[rows[row]], targets[b.rows[target]]) >= cosine
                row, target = np.divmod(near[linked], len(b.rows))
                found.count[rows] += np.bincount(row, copies[b.rows[target]], len(rows)).astype(np.int64)
                found.back[b.rows] += np.bincount(target, back[rows[row]], len(b.rows)).astype(np.int64)
                starts = np.flatnonzero(np.diff(row, prepend=-1))
                for k, some in zip(row[starts], np.split(b.rows[target], starts[1:])):
                    found.join(rows[k], some)
    return found


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors in double precision; null for those that link with nothing."""
    for batch in batches:
        out = []
        for vector in batch.column(1).to_pylist():
            x = np.array([np.nan] if not vector else vector, float)
            with np.errstate(all="ignore"):
                x = x / np.abs(x).max()
                x = x / np.linalg.norm(x)
            out.append(x.tobytes() if np.isfinite(x).all() else None)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], names=["id", "vector"])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), float).reshape(len(column), -1)


def _visits(centres: dict[int, np.ndarray], cosine: float):
    """For each vector its own cell, and the later ones across whose border a partner may lie."""
    reach = np.sqrt(2 - 2 * cosine) + EXACT

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gaps = {size: np.linalg.norm(c[:, None] - c[None], axis=2) if len(c) <= 512 else None for size, c in centres.items()}
        for batch in batches:
            homes, visited = [], []
            for vector in batch.column("vector"):
                vector = vector.as_py()
                size = len(vector)
                x, middle = np.frombuffer(vector, float), centres[size]
                square = 2 - 2 * (middle @ x)
                home = int(square.argmin())
                gap = gaps[size][home] if gaps[size] is not None else np.linalg.norm(middle - middle[home], axis=1)
                # A partner at home in cell c lies beyond the plane between both centres.
                near = np.flatnonzero(square - square[home] <= 2 * gap * reach + EXACT)
                homes.append(home)
                visited.append(near[near >= home])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(homes, pa.int32()), pa.array(visited, pa.list_(pa.int32()))],
                                             names=["id", "vector", "copies", "home", "cells"])
    return run


def _pairs(cosine: float):
    """Links between the asking and the answering vectors of two blocks."""
    def run(rows: pa.Table) -> pa.Table:
        asks = rows.column("asks")
        queries, targets = rows.filter(asks), rows.filter(pc.invert(asks))
        if not len(queries) or not len(targets):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
        # Vectors at home in the cell ask each other both ways, so their links are counted one way.
        back = np.where(queries.column("at_home").to_numpy(), 0, queries.column("copies").to_numpy())
        found = walk(_matrix(queries.column("vector")), _matrix(targets.column("vector")), targets.column("copies").to_numpy(), cosine, back)
        ids = np.concatenate([queries.column("id").to_numpy(), targets.column("id").to_numpy()])
        roots = ids[[found.find(x) for x in range(len(ids))]]
        count = np.concatenate([found.count, found.back])
        keep = (count > 0) | (roots != ids)
        return pa.table({"a": ids[keep], "b": roots[keep], "links": count[keep]})
    return run


def near_embeddings(vectors: DataFrame, cosine: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row per vector: id, n_links, component_id, kept.

    ``n_links`` counts the other vectors at or above ``cosine``, ``component_id``
    is the smallest id reachable through them, and ``kept`` marks the vector
    whose id that is. Vectors that are null, empty or zero, or hold null or
    non-finite numbers, link with nothing, and so do vectors of different
    lengths. Other columns are ignored; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "embedding-dedup")
    unit = scratch.save(vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column))
                        .mapInArrow(_unit_vectors, "id long, vector binary"))
    # Equal vectors are one from here on.
    classes = scratch.save(unit.filter("vector IS NOT NULL").withColumn("name", F.sha2("vector", 256))
                           .groupBy("name").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")))
    lengths = classes.groupBy(F.octet_length("vector").alias("size")).count().collect()
    centres, block = {}, F.lit(BLOCK)
    for size, n in lengths:
        rows = max(1, min(max(BLOCK, -(-n // BLOCKS)), BLOCK_BYTES // size))
        block = F.when(F.col("size") == size, rows).otherwise(block)
        some = classes.filter(F.octet_length("vector") == size).orderBy("name").limit(min(CENTRES, -(-n // rows))).select("vector").collect()
        centres[size] = np.array([np.frombuffer(x[0], float) for x in some])
    visits = scratch.save(classes.select("id", "vector", "copies").mapInArrow(
        _visits(centres, cosine), "id long, vector binary, copies long, home int, cells array<int>"))
    visits = visits.select(F.octet_length("vector").alias("size"), F.explode("cells").alias("cell"), "home", "id", "copies", "vector").withColumn(
        "at_home", F.col("home") == F.col("cell"))
    blocks = visits.groupBy("size", "cell").agg(F.count("*").alias("asking"), F.count_if("at_home").alias("answering")).select(
        "size", "cell", F.ceil(F.col("asking") / block).alias("askers"), F.ceil(F.col("answering") / block).alias("targets"))
    dealt = visits.join(F.broadcast(blocks), ["size", "cell"]).filter("targets > 0")
    ask, answer = F.pmod(F.xxhash64("id"), "askers"), F.pmod(F.xxhash64("id"), "targets")
    row = ["id", "vector", "copies", "at_home"]
    asking = dealt.select("size", "cell", ask.alias("q"), F.explode(F.expr("sequence(0L, targets - 1)")).alias("t"), *row, F.lit(True).alias("asks"))
    answering = dealt.filter("at_home").select(
        "size", "cell", F.explode(F.expr("sequence(0L, askers - 1)")).alias("q"), answer.alias("t"), *row, F.lit(False).alias("asks"))
    found = scratch.save(asking.unionByName(answering).groupBy("size", "cell", "q", "t").applyInArrow(_pairs(cosine), "a long, b long, links long"))
    components = connected_components(found.select("a", "b"), scratch)
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    result = scratch.save(classes.select("name", "id", "copies").join(counts, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
                          .select("name", (F.coalesce("links", "copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")))
    component = F.coalesce("component", "id")
    return (unit.withColumn("name", F.sha2("vector", 256)).join(result, "name", "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))


def near_embedding_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the embeddings in ``folder``."""
    return near_embeddings(spark.read.parquet(f"{folder}/embeddings.parquet"))
