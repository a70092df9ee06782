"""Near-duplicate documents by MinHash banding, verified on full shingle sets.

1. Every text becomes a set of word shingles and a signature of many universal
   hash minima. Documents with equal sets are handled as one from here on.
2. Sets whose signatures agree in a whole band of minima are candidates. Their
   signatures are compared, and the alike ones are joined into loose clusters.
3. Inside a loose cluster, full sets are intersected. Only links at or above
   the similarity remain; their connected components are the result.

Neither step writes out all pairs of a group: each compares the items of a
bounded cell and returns a spanning set of links. A band or cluster too large
for a cell is cut into blocks, and each two blocks meet in a cell of their own,
so that no pair is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.scratch import Scratch, broadcast_up_to
from strata.llm.shingles import MinHash, rolling, spanning_links, word_hashes

#: 32 bands of 6 minima: a pair at 0.85 is missed less than once in a million.
BANDS, ROWS = 32, 6
#: Signatures may fall short of the similarity by this many standard deviations.
SLACK = 5
#: Items of a cell whose signatures are compared, and shingles of a cell whose sets are.
CELL_ITEMS, CELL_SHINGLES = 1024, 1 << 17
#: Identifier tables (16 bytes a row) up to this many rows are sent to all executors.
BROADCAST_ROWS = 1_000_000

SKETCH = "id long, n_shingles long, set_id binary, bands array<long>, low binary"


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    return np.unique(rolling(word_hashes(text or b""), width))


def _sketches(width: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = MinHash(bands, rows)
        for batch in batches:
            sizes, names, low = [], [], []
            for text in batch.column(1).cast(pa.binary()):
                shingles = shingle_set(text.as_py(), width)
                sizes.append(len(shingles))
                names.append(xxhash.xxh3_128_digest(shingles) if len(shingles) else None)
                low.append(minhash.signature(shingles))
            low = np.array(low).reshape(-1, bands * rows)
            keys = pa.ListArray.from_arrays(np.arange(0, len(low) * bands + 1, bands, dtype=np.int32), minhash.keys(low).ravel())
            short = [row.tobytes() for row in low.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), keys, pa.array(short, pa.binary())],
                names=["id", "n_shingles", "set_id", "bands", "low"])
    return run


def _links(batch: pa.RecordBatch, linked) -> pa.RecordBatch:
    """Spanning links of each cell in ``batch`` (column ``members``: structs of id and data)."""
    a, b = [], []
    for members in batch.column(0):
        ids, data = members.values.field(0).to_numpy(zero_copy_only=False), members.values.field(1).to_pylist()
        for i, j in spanning_links(len(ids), linked(data)):
            a.append(ids[i])
            b.append(ids[j])
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _alike_signatures(least: float):
    def linked(data: list[bytes]):
        low = np.frombuffer(b"".join(data), np.uint8).reshape(len(data), -1)
        return lambda i, rest: (low[rest] == low[i]).sum(axis=1) >= least

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _links(batch, linked)
    return run


def alike_sets(percent: int):
    def linked(data: list[bytes]):
        sizes = np.array([len(x) // 8 for x in data])
        starts = np.concatenate([[0], sizes.cumsum()[:-1]])
        distinct, place = np.unique(np.frombuffer(b"".join(data), np.uint64), return_inverse=True)
        has = np.zeros(len(distinct), bool)

        def near(i: int, rest: np.ndarray) -> np.ndarray:
            own = place[starts[i] : starts[i] + sizes[i]]
            has[own] = True
            shared = np.add.reduceat(has[place], starts, dtype=np.int64)[rest]
            has[own] = False
            return 100 * shared >= percent * (sizes[i] + sizes[rest] - shared)
        return near

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _links(batch, linked)
    return run


def into_cells(members: DataFrame, group: str, parts: str) -> DataFrame:
    """Cut each group into ``parts`` blocks and give each two blocks a cell
    (columns low, high); a group of one part has the cell (0, 0)."""
    own = members.withColumn("block", F.pmod(F.xxhash64("id"), F.col(parts)))
    other = own.withColumn("other", F.explode(F.expr(
        f"IF({parts} = 1, array(0L), filter(sequence(0L, {parts} - 1), x -> x <> block))")))
    return other.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("block", "other", parts)


def candidate_clusters(sketches: DataFrame, percent: int, n_minima: int, scratch: Scratch) -> DataFrame:
    """(node, component): loose clusters of sets (id, bands, low) whose signatures are alike."""
    entries = sketches.select("id", F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    parts = shared.select("band", F.ceil(F.col("n") / CELL_ITEMS).alias("parts"))
    cells = (into_cells(entries.join(parts, "band"), "band", "parts")
             .groupBy("band", "low", "high").agg(F.sort_array(F.collect_list("id")).alias("ids"))
             # Bands of one group of copies mostly hold the same documents: compare them once.
             .select("ids").distinct()
             .select(F.xxhash64("ids").alias("cell"), F.explode("ids").alias("id")))
    least = n_minima * percent / 100 - SLACK * (n_minima * percent / 100 * (1 - percent / 100)) ** 0.5
    links = (scratch.save(cells).join(sketches.select("id", F.col("low")), "id")
             .groupBy("cell").agg(F.collect_list(F.struct("id", "low")).alias("members")).select("members")
             .mapInArrow(_alike_signatures(least), "a long, b long"))
    return connected_components(links, scratch)


def verified_links(clusters: DataFrame, sizes: DataFrame, sets_of, percent: int, scratch: Scratch) -> DataFrame:
    """Links (a, b) within loose clusters that hold on full sets. ``sets_of``
    takes a table with the column id and adds the column shingles (binary)."""
    members = scratch.save(clusters.select(F.col("node").alias("id"), "component").join(sizes.select("id", "n_shingles"), "id"))
    parts = members.groupBy("component").agg(F.ceil(F.sum(F.col("n_shingles") + 64) / CELL_SHINGLES).alias("parts"))
    wanted = scratch.save(members.join(parts, "component").select("id", "component", "parts"))
    return (into_cells(sets_of(broadcast_up_to(wanted, BROADCAST_ROWS)), "component", "parts")
            .groupBy("component", "low", "high").agg(F.collect_list(F.struct("id", "shingles")).alias("members"))
            .select("members").mapInArrow(alike_sets(percent), "a long, b long"))


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), width).tobytes() for text in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("component"), batch.column("parts"), pa.array(sets, pa.binary())],
                names=["id", "component", "parts", "shingles"])
    return run


def near_duplicates(docs: DataFrame, percent: int = 85, width: int = 5,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, n_shingles, component_id, kept.

    Texts are alike when the Jaccard similarity of their sets of ``width``-word
    shingles is at least ``percent`` hundredths; shorter texts count as one
    shingle. ``component_id`` is the smallest id reachable through alike texts,
    and ``kept`` marks the document whose id that is. Texts that are null or
    have no words link with nothing. Repeated rows get the same result; a row
    without an id is kept only if it is like no other document. An empty table
    gives an empty result, and other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "near-dedup")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = scratch.save(texts.mapInArrow(_sketches(width, BANDS, ROWS), SKETCH))
    # One document stands for all that have the same set.
    groups = scratch.save(sketches.filter("set_id IS NOT NULL").groupBy("set_id")
                          .agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    first = sketches.join(groups.select("set_id", "id"), ["set_id", "id"], "left_semi").dropDuplicates(["set_id"])
    clusters = scratch.save(candidate_clusters(first, percent, BANDS * ROWS, scratch))

    def sets_of(wanted: DataFrame) -> DataFrame:
        return texts.join(wanted, "id").mapInArrow(
            _sets(width), "id long, component long, parts long, shingles binary")

    links = verified_links(clusters, first, sets_of, percent, scratch)
    components = connected_components(links, scratch).withColumnRenamed("node", "id")
    by_set = scratch.save(groups.join(components, "id", "left").filter("copies > 1 OR component IS NOT NULL")
                          .select("set_id", F.coalesce("component", "id").alias("component")))
    component = F.coalesce("component", "id")
    return (sketches.select("id", "n_shingles", "set_id").join(by_set, "set_id", "left")
            .select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("id") == component, component.isNull()).alias("kept")))


def near_duplicate_report(spark, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents in ``folder``."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
