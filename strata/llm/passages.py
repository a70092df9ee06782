"""Passages that repeat across documents, word for word or nearly.

Two kinds of text are compared, and what they find is merged:

* Pieces of twenty words. Where they begin depends on the words alone: in every
  stretch of text the shingle with the smallest hash begins one, so a passage has
  the same pieces wherever it stands. Any repeated passage of fifty words holds a
  piece whole. Around repeated pieces the texts are sorted by the words that
  follow (or precede), which puts those that agree longest side by side, and the
  passage grows as far as neighbours agree. It grows across a changed word if
  more words agree behind it than the change costs shingles.
* Paragraphs, the lines of a text. They are banded by MinHash, with short bands
  for high recall; those that collide are verified by the exact Jaccard
  similarity of their shingles, and connected components of alike paragraphs
  form groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.near_dedup import alike_sets, into_cells
from strata.llm.scratch import Scratch, broadcast_up_to
from strata.llm.shingles import MinHash, mix, rolling, word_hashes
from strata.llm.tables import text_slices

#: Words of a piece, and of a shingle.
LENGTH, SHINGLE = 20, 5
#: Places in a row of which at least one is a beginning: a passage of
#: STRETCH + LENGTH - 1 = 50 words holds a piece whole.
STRETCH = 31
#: Words compared on each side of a piece.
AROUND = 40
#: Words of the shortest passage that is reported, and of the shortest paragraph.
LEAST = 40
#: Longer lines count as several paragraphs of equal length.
LONGEST = 200
#: Bands, and minima of each: of paragraphs alike at 0.8, one pair in 70 is missed.
BANDS, ROWS = 6, 3
#: Different paragraphs whose shingles are compared at once.
CELL_ITEMS = 512
#: Identifier tables (tens of bytes a row) up to this many rows are sent to all executors.
BROADCAST_ROWS = 1_000_000
#: Bytes of text handled at once.
SLICE = 4 << 20

NEAR = "doc_id long, start int, after boolean, name long, near binary"


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def beginnings(shingles: np.ndarray) -> np.ndarray:
    """Places whose hash is the smallest of some stretch around them."""
    width = min(STRETCH, len(shingles))
    if not width:
        return np.zeros(0, int)
    edge = np.zeros(width - 1, np.uint64)
    stretches = np.concatenate([edge, lowest(shingles, width), edge])
    # A place is smallest somewhere if the greatest minimum around it is its own.
    return np.flatnonzero(shingles == ~lowest(~stretches, width))


def paragraphs(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end, in words, of the paragraphs of a text that are long enough."""
    begins, ends, at = [], [], 0
    for line in text.split(b"\n"):
        n = len(line.split())
        if n >= LEAST:
            cuts = np.linspace(at, at + n, -(-n // LONGEST) + 1).astype(int)
            begins.append(cuts[:-1])
            ends.append(cuts[1:])
        at += n
    return (np.concatenate(begins), np.concatenate(ends)) if begins else (np.zeros(0, int), np.zeros(0, int))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place (in words) and name (hash of the words) of the pieces and paragraphs
    of each text; paragraphs have bands."""
    minhash = MinHash(BANDS, ROWS)
    for batch in text_slices(batches, 1, SLICE):
        found = {False: [], True: []}
        bands = []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            words = word_hashes(text or b"")
            if doc is None or len(words) < LENGTH:
                continue
            shingles, whole = rolling(words, SHINGLE), rolling(words, LENGTH)
            begin = beginnings(shingles[: len(whole)])
            found[False].append((np.full(len(begin), doc), begin, begin + LENGTH, whole[begin]))
            begin, end = paragraphs(text)
            if len(begin):
                # Ends of the shingles of each paragraph lie between it and the next one.
                cuts = np.stack([begin, end - SHINGLE + 1], axis=1).ravel()
                cuts = cuts[:-1] if cuts[-1] == len(shingles) else cuts
                low = np.stack([np.minimum.reduceat(shingles * a + b, cuts)[::2] for a, b in zip(minhash.scale, minhash.shift)], axis=1)
                bands.append(minhash.keys(low).ravel())
                found[True].append((np.full(len(begin), doc), begin, end, np.add.reduceat(mix(shingles), cuts)[::2]))
        for banded, rows in found.items():
            if rows:
                doc, begin, end, name = map(np.concatenate, zip(*rows))
                keys = (pa.ListArray.from_arrays(np.arange(0, len(doc) * BANDS + 1, BANDS, dtype=np.int32), np.concatenate(bands))
                        if banded else pa.nulls(len(doc), pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc, pa.int64()), pa.array(begin.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(name.view(np.int64)), keys],
                    names=["doc_id", "start", "end", "name", "bands"])


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """id and shingle set of the paragraphs listed for each text."""
    for batch in text_slices(batches, 0, SLICE):
        ids, sets = [], []
        for text, wanted in zip(batch.column(0).cast(pa.binary()), batch.column(1).to_pylist()):
            shingles = rolling(word_hashes(text.as_py()), SHINGLE)
            ids.extend(w["name"] for w in wanted)
            sets.extend(np.unique(shingles[w["start"] : w["end"] - SHINGLE + 1]).tobytes() for w in wanted)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sets, pa.binary())], names=["id", "shingles"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words after (or, from the last to the first, before) the pieces listed for each text."""
    for batch in text_slices(batches, 0, SLICE):
        rows = []
        for text, doc, wanted in zip(batch.column(0).cast(pa.binary()), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            words = word_hashes(text.as_py()).astype(np.uint32)
            for w in wanted:
                at = w["start"]
                near = words[at + LENGTH : at + LENGTH + AROUND] if w["after"] else words[max(0, at - AROUND) : at][::-1]
                rows.append((doc, at, w["after"], w["name"], near.tobytes().ljust(4 * AROUND, b"\0")))
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int64(), pa.int32(), pa.bool_(), pa.int64(), pa.binary()])],
            names=["doc_id", "start", "after", "name", "near"])


def _agreement(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``more``: over how many words each row agrees with the one before or after it.
    The first and last row are given with their words, to be compared across partitions."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        edge = np.zeros(batch.num_rows + (last is not None), bool)
        edge[0] = last is None
        if last is not None:
            batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
        name, after = batch.column(3).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)
        words = np.frombuffer(b"".join(batch.column(4).to_pylist()), np.uint32).reshape(-1, AROUND)
        same = (name[1:] == name[:-1]) & (after[1:] == after[:-1])
        equal = (words[1:] == words[:-1]) & (words[1:] != 0) & same[:, None]
        # A changed word costs as many shingles as a shingle has words.
        score = np.where(equal, 1, -SHINGLE).cumsum(axis=1)
        agree = np.where(score.max(axis=1, initial=0) > 0, score.argmax(axis=1) + 1, 0)
        more = np.maximum(np.append(agree, 0), np.append(0, agree)).astype(np.int32)
        yield _with_more(batch, more, edge)
        last = batch.slice(batch.num_rows - 1)
    if last is not None:
        yield _with_more(last, np.zeros(1, np.int32), np.ones(1, bool))


def _with_more(batch: pa.RecordBatch, more: np.ndarray, edge: np.ndarray) -> pa.RecordBatch:
    near = pa.array([x if e else None for x, e in zip(batch.column(4), edge)], pa.binary()) if edge.any() else pa.nulls(len(edge), pa.binary())
    return pa.RecordBatch.from_arrays([*batch.columns[:4], near, pa.array(more)], names=["doc_id", "start", "after", "name", "near", "more"])


def alike_paragraphs(docs: DataFrame, lines: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """(node, component): groups of different paragraphs whose shingles are alike."""
    entries = lines.select(F.col("name").alias("id"), F.explode("bands").alias("band"))
    shared = scratch.save(entries.groupBy("band").agg(F.min("id").alias("a"), F.max("id").alias("b")).filter("a <> b").select("band"))
    met = scratch.save(entries.join(broadcast_up_to(shared, BROADCAST_ROWS), "band").distinct())
    parts = met.groupBy("band").agg(F.ceil(F.count("*") / CELL_ITEMS).alias("parts"))
    cells = (into_cells(met.join(parts, "band"), "band", "parts").groupBy("band", "low", "high").agg(F.sort_array(F.collect_list("id")).alias("ids"))
             # Several bands mostly bring the same paragraphs together: compare them once.
             .filter("size(ids) > 1").select("ids").distinct().select(F.xxhash64("ids").alias("cell"), F.explode("ids").alias("id")))
    first = (lines.join(broadcast_up_to(scratch.save(met.select(F.col("id").alias("name")).distinct()), BROADCAST_ROWS), "name")
             .groupBy("name").agg(F.min(F.struct("doc_id", "start", "end")).alias("at")))
    wanted = first.groupBy("at.doc_id").agg(F.collect_list(F.struct("name", "at.start", "at.end")).alias("wanted"))
    sets = docs.join(wanted, "doc_id").select("text", "wanted").mapInArrow(_shingles, "id long, shingles binary").dropDuplicates(["id"])
    links = (cells.join(sets, "id").groupBy("cell").agg(F.collect_list(F.struct("id", "shingles")).alias("members"))
             .select("members").mapInArrow(alike_sets(percent), "a long, b long"))
    return connected_components(links, scratch)


def repeated_paragraphs(docs: DataFrame, lines: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Paragraphs with alike ones in other documents: doc_id, start, end, component, first."""
    alike = broadcast_up_to(scratch.save(alike_paragraphs(docs, lines, percent, scratch)), BROADCAST_ROWS)
    members = scratch.save(lines.drop("bands").join(alike, F.col("name") == F.col("node")).select("doc_id", "start", "end", "component"))
    groups = members.groupBy("component").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first <> last").drop("last")
    return members.join(groups, "component").select("doc_id", "start", "end", "component", "first")


def grown(docs: DataFrame, found: DataFrame, scratch: Scratch) -> DataFrame:
    """(doc_id, start, end): repeated pieces with the words around them that repeat as well."""
    order = Window.partitionBy("doc_id").orderBy("start")
    alone = found.select("name", F.coalesce(F.col("start") > F.lag("end").over(order), F.lit(True)).alias("before"),
                         F.coalesce(F.lead("start").over(order) > F.col("end"), F.lit(True)).alias("after"))
    # Only passages' outer pieces grow, but wherever such a piece stands, its words are compared.
    outer = scratch.save(alone.filter("before OR after").groupBy("name").agg(F.max("before").alias("before"), F.max("after").alias("after")))
    sides = F.expr("filter(array(IF(before, false, null), IF(after, true, null)), x -> x IS NOT NULL)")
    wanted = (found.join(broadcast_up_to(outer, BROADCAST_ROWS), "name").select("doc_id", "start", "name", F.explode(sides).alias("after"))
              .groupBy("doc_id").agg(F.collect_list(F.struct("start", "after", "name")).alias("wanted")))
    near = scratch.save(docs.join(wanted, "doc_id").select("text", "doc_id", "wanted")
                        .mapInArrow(_surroundings, NEAR))
    columns = ["name", "after", "near", "doc_id", "start"]
    agreed = scratch.save(near.repartitionByRange(*columns).sortWithinPartitions(*columns).mapInArrow(_agreement, f"{NEAR}, more int"))
    # Two rows of each partition: where one ends, its last row meets the first of the next.
    edges = (agreed.filter("near IS NOT NULL").drop("more").repartition(1).sortWithinPartitions(*columns)
             .mapInArrow(_agreement, f"{NEAR}, more int"))
    return agreed.drop("near").union(edges.drop("near")).filter("more > 0").select(
        "doc_id", F.expr("IF(after, start, start - more)").alias("start"), F.expr(f"start + {LENGTH} + IF(after, more, 0)").alias("end"))


def repeated_passages(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row per repeated passage of each document: doc_id, start, end, component_id, kept.

    ``start`` and ``end`` count words, the end exclusive. Passages have at least
    forty words; all those of fifty that stand word for word in another document
    are found, with all of their words. ``component_id`` names the group of alike
    paragraphs (the smallest of them, where a passage touches several) or else
    the smallest piece, and ``kept`` marks passages no part of which stands in a
    document with a smaller id. Documents that share nothing have no rows; nor do null
    texts, shorter texts, and rows without an id. Repetition within one
    document alone doesn't count, but a shared passage may include words around it
    that only its own document repeats. Rows repeated under one id count as one
    document. Texts may be of any length. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "passages")
    docs = docs.select("doc_id", "text")
    parts = scratch.save(docs.mapInArrow(_parts, "doc_id long, start int, end int, name long, bands array<long>"))
    pieces = parts.filter("bands IS NULL").drop("bands")
    repeated = scratch.save(pieces.groupBy("name").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                            .filter("first <> last").select("name", "first"))
    found = scratch.save(pieces.join(broadcast_up_to(repeated, BROADCAST_ROWS), "name"))
    lines = repeated_paragraphs(docs, parts.filter("bands IS NOT NULL"), percent, scratch)
    spans = (found.unionByName(grown(docs, found, scratch), allowMissingColumns=True)
             .unionByName(lines, allowMissingColumns=True))
    order = Window.partitionBy("doc_id").orderBy("start", "end")
    # A single changed word doesn't part a passage.
    apart = F.coalesce(F.col("start") > F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)) + 1, F.lit(True))
    return (spans.withColumn("new", apart.cast("int")).withColumn("passage", F.sum("new").over(order))
            .groupBy("doc_id", "passage")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 F.coalesce(F.min("component"), F.min("name")).alias("component_id"),
                 F.min(F.col("first") == F.col("doc_id")).alias("kept"))
            .filter(f"end - start >= {LEAST}").drop("passage"))


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents of ``folder`` share."""
    return repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
