"""Lines that many documents repeat, kept in one document only.

Only hashes of lines are shuffled, never text. They are dealt by ranges of
(hash, document), so a line that very many documents hold is spread over
several tasks, and sorted so that a task meets the document that keeps a line
before the others. It passes over them once and gives back the places to drop.
Where a line's documents may go on in a neighbouring batch, the first few of
them are settled by a small aggregation. Each document's places end up in
a compressed bitmap, which is then laid over its text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.scratch import Scratch

#: Lines count from so many characters, and are dropped from so many documents.
LENGTH, DOCUMENTS = 20, 3
#: Bitmaps of up to so many bytes in all are sent to all executors.
BROADCAST_BYTES = 64 << 20

PLACES = "a long, b long, doc_id long, places array<int>"


def line_keys(text: bytes, length: int = LENGTH) -> dict[bytes, list[int]]:
    """The places of each line of a UTF-8 text that has ``length`` characters or
    more, without white space around it and with A-Z in lower case."""
    found: dict[bytes, list[int]] = {}
    for at, line in enumerate(text.lower().split(b"\n")):
        key = line.strip()
        if len(key) >= length and (len(key) >= 4 * length or len(key.decode()) >= length):
            found.setdefault(key, []).append(at)
    return found


def _hashed_lines(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, docs, places = [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                keys = line_keys(text.as_py() or b"", length)
                digests.extend(map(xxhash.xxh3_128_digest, keys))
                docs.extend([doc] * len(keys))
                places.extend(keys.values())
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(docs, pa.int64()),
                                              pa.array(places, pa.list_(pa.int32()))], names=["a", "b", "doc_id", "places"])
    return run


def _later_documents(documents: int):
    """Passes over lines in order of hash and falling document. Places to drop come
    back without their hash. The first and last line of a batch may have more
    documents in the batches around it: their first ``documents`` keep their hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b, doc = (batch.column(k).to_numpy() for k in range(3))
            new_line = np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
            line, starts = new_line.cumsum() - 1, np.flatnonzero(new_line)
            nth = (new_line | np.concatenate([[True], doc[1:] != doc[:-1]])).cumsum()
            nth -= nth[starts][line]  # documents of the line before this one
            known = (line > 0) & (line < line[-1])
            held = np.maximum.reduceat(nth, starts)[line] + 1
            dropped = np.where(known, (nth > 0) & (held >= documents), nth >= documents)
            open_ = ~known & (nth < documents)
            out = batch.filter(pa.array(dropped | open_))
            hashes = [pa.array(x[dropped | open_], mask=dropped[dropped | open_]) for x in (a, b)]
            yield pa.RecordBatch.from_arrays([*hashes, out.column(2), out.column(3)], names=["a", "b", "doc_id", "places"])
    return run


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bitmaps = []
        for places in batch.column(1):
            places = places.values.to_numpy()
            keep = np.ones(places.max() // 8 * 8 + 8, bool)
            keep[places] = False
            bitmaps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bitmaps, pa.binary())], names=["doc_id", "keep"])


def keep_bitmaps(docs: DataFrame, length: int = LENGTH, documents: int = DOCUMENTS) -> DataFrame:
    """(doc_id, keep) of the documents that lose lines.

    ``keep`` has a bit for each line, 0 for those that go, packed eight to a byte
    and compressed with zlib; lines past its end stay. A line goes if ``documents`` documents or more
    hold it, except from the largest doc_id. Repeated rows are one document;
    rows without doc_id and null or empty texts lose nothing.
    """
    scratch = Scratch(docs.sparkSession, "lines")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("doc_id IS NOT NULL AND text IS NOT NULL")
    lines = scratch.save(texts.mapInArrow(_hashed_lines(length), PLACES))
    order = ["a", "b", F.desc("doc_id")]
    found = scratch.save(lines.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_later_documents(documents), PLACES))
    open_ = found.filter("a IS NOT NULL")
    shared = (open_.groupBy("a", "b").agg(F.count_distinct("doc_id").alias("held"), F.max("doc_id").alias("keeper"))
              .filter(F.col("held") >= documents).select("a", "b", "keeper"))
    settled = open_.join(shared, ["a", "b"]).filter("doc_id < keeper").select("doc_id", "places")
    places = found.filter("a IS NULL").select("doc_id", "places").union(settled).groupBy("doc_id").agg(F.flatten(F.collect_list("places")).alias("places"))
    return scratch.save(places.mapInArrow(_packed, "doc_id long, keep binary"))


def kept_text(text: str, keep: bytes | None) -> tuple[str, int, int]:
    """A text without the lines that ``keep`` marks 0, its lines before, and how many went."""
    if keep is None:
        return text, text.count("\n") + 1, 0
    lines = text.split("\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[: len(lines)].astype(bool)
    kept = [line for line, bit in zip(lines, bits) if bit] + lines[len(bits) :]
    return "\n".join(kept), len(lines), len(lines) - len(kept)


def _kept_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [kept_text(text or "", keep) for text, keep in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
        texts, before, gone = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(before, pa.int64()), pa.array(gone, pa.int64())],
                                         names=["doc_id", "text", "n_lines", "n_dropped"])


def without_repeated_lines(docs: DataFrame, length: int = LENGTH, documents: int = DOCUMENTS) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped) of every row of ``docs`` (doc_id, text;
    other columns are ignored): the text without the lines that other documents
    keep, its number of lines before, and how many went.

    Lines are compared without white space around them and regardless of the
    case of A-Z, and stay as they were written. A null or empty text is one
    empty line, texts of any length are compared whole, and an empty table gives
    an empty result.
    """
    bitmaps = keep_bitmaps(docs, length, documents)
    size = bitmaps.agg(F.sum(F.octet_length("keep") + 64)).first()[0] or 0
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    marked = texts.join(F.broadcast(bitmaps) if size <= BROADCAST_BYTES else bitmaps, "doc_id", "left")
    return marked.mapInArrow(_kept_texts, "doc_id long, text string, n_lines long, n_dropped long")


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """What the documents in ``folder`` lose as lines of other documents, with a digest of the text that stays."""
    kept = without_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
