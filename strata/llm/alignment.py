"""How the tokens of two tokenizers line up over a corpus.

Tokenizer A is a byte-level BPE file of the ``tokenizers`` library, B a
``sentencepiece`` model. Where tokens of both end at the same byte, a text is
cut; the tokens between two cuts form a group, and its last two tokens are
linked. Most groups hold one token of each side with the same bytes. A map
from each A id to the B id with its bytes recognises them, and a vector as
long as A's vocabulary counts them. Only the links of other groups are shuffled
as pairs of ids.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.bpe import byte_letters, read_definition
from strata.llm.scratch import Scratch
from strata.llm.tables import text_slices

#: The pattern by which byte-level BPE cuts a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes of text that are aligned at a time.
SLICE = 1 << 18
#: Pairs that make up more than one in so many rows are looked up in a table sent to all executors.
FREQUENT = 100_000

ALIGNED = ("doc_id long, n_a long, n_b long, groups string, "
           "same binary, pairs array<struct<pair:long,times:int>>, vector array<struct<a:int,times:long>>")


class Aligner:
    """Both tokenizers, the bytes of their tokens and the map between equal ones."""

    def __init__(self, definition: str, model: bytes):
        spec = json.loads(definition)["model"]
        byte_of = {letter: byte for byte, letter in byte_letters().items()}
        spelled = {token: bytes(map(byte_of.__getitem__, token)) for token in spec["vocab"]}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["merges"]]
        order = [*(t for t in spec["vocab"] if len(t) == 1), *dict.fromkeys(a + b for a, b in merges)]
        self.a = tiktoken.Encoding("a", pat_str=WORDS, special_tokens={}, mergeable_ranks={spelled[t]: k for k, t in enumerate(order)})
        self.a_ids = np.array([spec["vocab"][t] for t in order])
        self.a_bytes = [b""] * (1 + max(spec["vocab"].values()))
        for token, number in spec["vocab"].items():
            self.a_bytes[number] = spelled[token]
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(k) else piece.replace("▁", " ").encode()
                        for k, piece in enumerate(pieces)]
        b_of = {spelled: k for k, spelled in reversed(list(enumerate(self.b_bytes))) if not self.b.is_control(k) and not self.b.is_unknown(k)}
        #: The B id with the bytes of each A id, or -1.
        self.same = np.array([b_of.get(spelled, -1) if spelled else -1 for spelled in self.a_bytes])
        self.a_sizes, self.b_sizes = (np.array(list(map(len, x))) for x in (self.a_bytes, self.b_bytes))

    @cached_property
    def written(self) -> list[str]:
        """Every id as text with the mark after it: A ids inside and at the end of a group, then B ids."""
        return [f"{k}{mark}" for size, marks in ((len(self.a_bytes), ",|"), (len(self.b_bytes), ",;")) for mark in marks for k in range(size)]

    def tokens(self, texts: list[str | None]) -> tuple[list, list]:
        """Ids of each text on both sides; none where a side doesn't give back the text after a space."""
        a, b = [], []
        for text, pieces in zip(texts, self.b.encode([x or "" for x in texts], num_threads=1)):
            whole = bool(text) and b"".join(map(self.b_bytes.__getitem__, pieces)) == b" " + text.encode()
            a.append(self.a.encode_ordinary(" " + text) if whole else [])
            b.append(pieces if whole else [])
        return a, b

    def align(self, texts: list[str | None]) -> dict[str, list | np.ndarray]:
        """Of each text: numbers of tokens and the written groups. Of all texts
        one after the other: the text, A id and B id of each link."""
        a, b = self.tokens(texts)
        n_a, n_b = np.array(list(map(len, a)), int), np.array(list(map(len, b)), int)
        a_ids = self.a_ids[np.fromiter(chain.from_iterable(a), np.int64, n_a.sum())]
        b_ids = np.fromiter(chain.from_iterable(b), np.int64, n_b.sum())
        a_ends, b_ends = self.a_sizes[a_ids].cumsum(), self.b_sizes[b_ids].cumsum()
        ends = np.zeros((a_ends[-1] if len(a_ends) else 0) + 1, np.int8)
        ends[a_ends] = 1
        ends[b_ends] += 1
        a_last, b_last = ends[a_ends] == 2, ends[b_ends] == 2
        # A token follows those of its own side, and those of the other side's earlier groups (for B its own group's too).
        a_group, b_group = a_last.cumsum() - a_last, b_last.cumsum() - b_last
        a_cuts, b_cuts = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1
        codes = np.empty(len(a_ids) + len(b_ids), np.int64)
        codes[np.arange(len(a_ids)) + np.concatenate([[0], b_cuts])[a_group]] = a_ids + a_last * len(self.a_bytes)
        codes[np.arange(len(b_ids)) + a_cuts[b_group]] = 2 * len(self.a_bytes) + b_ids + b_last * len(self.b_bytes)
        marks, groups, at = list(map(self.written.__getitem__, codes.tolist())), [], 0
        for size in (n_a + n_b).tolist():
            groups.append("".join(marks[at : at + size])[:-1])
            at += size
        return {"n_a": n_a, "n_b": n_b, "groups": groups, "text": np.repeat(np.arange(len(texts)), n_a)[a_last],
                "a": a_ids[a_last], "b": b_ids[b_last]}


def align(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Both tokenizations of each document, side by side.

    ``docs`` has doc_id and text; other columns are ignored. Per document:
    n_a, n_b (numbers of tokens), groups (ids of both sides, such as
    ``a1,a2|b1;a3|b2,b3``), same (A ids of the links between tokens with the
    same bytes) and pairs (other links, as ``a * size of B + b``, with how often
    they occur). Each task adds rows without groups that hold in ``vector`` how
    often it met each A id in ``same``. Null and empty texts have no tokens, nor have texts
    that a tokenizer alters, such as by dropping a character. Texts are
    encoded whole, whatever their length; repeated rows are documents of their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)  # for this task only: an idle process should hold no memory
        size_b, counts = len(aligner.b_bytes), np.zeros(len(aligner.a_bytes), np.int64)
        pair_type, vector_type = (pa.struct([(x, t), ("times", u)]) for x, t, u in (("pair", pa.int64(), pa.int32()), ("a", pa.int32(), pa.int64())))
        names = ["doc_id", "n_a", "n_b", "groups", "same", "pairs", "vector"]
        for batch in text_slices(batches, 1, SLICE):
            found, n = aligner.align(batch.column(1).to_pylist()), batch.num_rows
            same = aligner.same[found["a"]] == found["b"]
            counts += np.bincount(found["a"][same], minlength=len(counts))
            ids = found["a"][same].astype("<u4")
            cuts = np.searchsorted(found["text"][same], np.arange(n + 1))
            keys, times = np.unique(found["text"][~same] * (len(counts) * size_b) + found["a"][~same] * size_b + found["b"][~same], return_counts=True)
            pairs = pa.StructArray.from_arrays([pa.array(keys % (len(counts) * size_b)), pa.array(times.astype(np.int32))], fields=list(pair_type))
            starts = np.searchsorted(keys // (len(counts) * size_b), np.arange(n + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found["n_a"]), pa.array(found["n_b"]), pa.array(found["groups"]),
                 pa.array([ids[x:y].tobytes() for x, y in zip(cuts, cuts[1:])], pa.binary()),
                 pa.ListArray.from_arrays(starts, pairs), pa.nulls(n, pa.list_(vector_type))], names=names)
        met = np.flatnonzero(counts)
        vector = [[{"a": int(k), "times": int(counts[k])} for k in met]]
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(1, t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.list_(pair_type))]
            + [pa.array(vector, pa.list_(vector_type))], names=names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, ALIGNED)


def link_statistics(aligned: DataFrame, size_b: int, same: np.ndarray, scratch: Scratch) -> DataFrame:
    """The documents of an alignment with the corpus-wide counts of their links.

    Adds n_links; count_sum, the sum over a document's links of how often the
    corpus holds their two ids linked; and n_best, the links whose count is the
    highest of their B id. ``aligned`` is a saved result of ``align``, whose
    columns ``same``, ``pairs`` and ``vector`` this uses up.
    """
    docs = scratch.save(aligned.filter("vector IS NULL").withColumn("row", F.monotonically_increasing_id()))
    counted = (aligned.select(F.explode("vector").alias("x")).groupBy("x.a").agg(F.sum("x.times").alias("links")).collect())
    counts = np.zeros(len(same), np.int64)  # as long as A's vocabulary
    for a, links in counted:
        counts[a] = links
    links = docs.select("row", F.explode("pairs").alias("x")).select("row", "x.pair", "x.times")
    pairs = scratch.save(links.groupBy("pair").agg(F.sum("times").alias("links"), F.count("*").alias("rows")))
    best = np.zeros(size_b, np.int64)  # as long as B's vocabulary
    for b, most in pairs.groupBy((F.col("pair") % size_b).alias("b")).agg(F.max("links")).collect():
        best[b] = most
    np.maximum.at(best, same[same >= 0], counts[same >= 0])
    is_best = (same >= 0) & (counts == best[same])

    kept = [f for f in docs.schema.fields if f.name not in ("same", "pairs", "vector")]
    shared = docs.sparkSession.sparkContext.broadcast((counts, is_best))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, is_best = shared.value
        for batch in batches:
            ids = [np.frombuffer(x, "<u4") for x in batch.column("same").to_pylist()]
            sums = [[int(f(x)) for x in ids] for f in (len, lambda x: counts[x].sum(), lambda x: is_best[x].sum())]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *(pa.array(x, pa.int64()) for x in sums)],
                                             names=[*(f.name for f in kept), "n_same", "same_sum", "same_best"])

    regular = docs.drop("pairs", "vector").mapInArrow(
        look_up, docs.select(*(f.name for f in kept), *(F.lit(0).cast("long").alias(x) for x in ("n_same", "same_sum", "same_best"))).schema)
    tops = docs.sparkSession.createDataFrame(list(enumerate(best.tolist())), "b long, most long")
    judged = pairs.join(F.broadcast(tops), F.col("pair") % size_b == F.col("b")).select("pair", "links", "rows", (F.col("links") == F.col("most")).alias("best"))
    judged = scratch.save(judged)
    # No more than FREQUENT pairs have more than that share of the rows; few rows are left to shuffle.
    often = (pairs.agg(F.sum("rows")).first()[0] or 0) / FREQUENT
    head = links.join(F.broadcast(judged.filter(F.col("rows") > often)), "pair", "left")
    tail = head.filter("links IS NULL").select("row", "pair", "times").join(judged.filter(F.col("rows") <= often), "pair")
    sums = [F.sum(F.col("times")).alias("n_other"), F.sum(F.col("times") * F.col("links")).alias("other_sum"),
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("other_best")]
    columns = ["row", "times", "links", "best"]
    irregular = head.filter("links IS NOT NULL").select(columns).union(tail.select(columns)).groupBy("row").agg(*sums)
    total = [(F.col(a) + F.coalesce(b, F.lit(0))).alias(name) for a, b, name in
             (("n_same", "n_other", "n_links"), ("same_best", "other_best", "n_best"), ("same_sum", "other_sum", "count_sum"))]
    return regular.join(irregular, "row", "left").select(*(f.name for f in kept if f.name != "row"), *total)


def read_model(spark: SparkSession, path: str) -> bytes:
    """A sentencepiece model (under a few MB), read on the driver: a local path, or one with a scheme that Spark knows."""
    if "://" not in path:
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def alignment_report(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of byte_bpe_50k.json and piece_bpe_32k.model line up in the
    documents of ``folder``: sizes, a digest of the groups, and how usual their links are.
    ``tokenizers`` is the folder of both files, by default the one that TOKENIZER_DIR names."""
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    definition, model = read_definition(spark, f"{files}/byte_bpe_50k.json"), read_model(spark, f"{files}/piece_bpe_32k.model")
    scratch, aligner = Scratch(spark, "alignment"), Aligner(definition, model)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    n_groups = F.when(F.col("groups") == "", 0).otherwise(F.length("groups") - F.length(F.translate("groups", ";", "")) + 1).cast("long")
    digests = align(docs, definition, model).withColumns(
        {"n_groups": n_groups, "groups_sha256": F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))}).drop("groups")
    return link_statistics(scratch.save(digests), len(aligner.b_bytes), aligner.same, scratch).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
