"""Toxic spans by a linear-chain conditional random field.

Documents labelled toxic or not tell which words and word beginnings occur
mostly in toxic texts; that labels the tokens of a training sample. The field
has two states, toxic and neutral, and scores every token by how telling it
is, and every step from one token to the next. Forward and backward passes give
the marginal probability of each token. A document's score comes from the
expected number of its toxic tokens; its offending tokens are those that are
more likely toxic than not.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import text_slices

#: Word beginnings whose counts are learned, in letters, besides whole words.
BEGINNINGS = (4, 5, 6, 7)
#: Terms kept for scoring, at most.
TERMS = 20_000
#: Labelled documents of each class that terms are learned from, and that train the field, at most.
TERM_SAMPLE, FIELD_SAMPLE = 5_000, 500
#: Rounds of gradient ascent, and how strongly weights are held near zero.
ROUNDS, RIDGE = 30, 0.01
#: Toxic documents that a term must occur in, and log-odds from which it labels a token.
SUPPORT, TELLING = 5, 2.0
#: Levels of evidence of a token.
LEVELS = np.array([-0.5, 0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 4.0])
WORD = re.compile(r"\w+")
#: Words whose evidence a task remembers before it starts afresh, and bytes of text that are tagged at a time.
KNOWN_WORDS, SLICE = 200_000, 1 << 20


@dataclass
class Field:
    """Log-odds of terms, the field's weights (evidence level by state, state by
    next state), and those that turn a document's toxic tokens into its score."""

    terms: dict[str, float]
    emit: np.ndarray
    step: np.ndarray
    score: np.ndarray


def evidence(word: str, terms: dict[str, float]) -> float:
    """The log-odds of the longest known beginning of a word, or of the word; 0 if none is known."""
    known = terms.get(word + "$")
    for size in BEGINNINGS[::-1]:
        if known is not None:
            break
        if len(word) >= size:
            known = terms.get(word[:size])
    return known or 0.0


def telling_terms(labelled: DataFrame) -> dict[str, float]:
    """Log-odds of words (ending in $) and word beginnings, toxic against other
    documents (text, toxic), counting each document once per term."""
    word = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}_]+"), F.lit(0)))).alias("word")
    forms = [F.concat("word", F.lit("$")), *[F.when(F.length("word") >= n, F.substring("word", 1, n)) for n in BEGINNINGS]]
    seen = (labelled.select(F.monotonically_increasing_id().alias("doc"), "toxic", word)
            .select("doc", "toxic", F.explode(F.array(*forms)).alias("term")).filter("term IS NOT NULL").distinct()
            .groupBy("term").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")))
    bad, good = labelled.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum(1 - F.col("toxic")), F.lit(0))).first()
    odds = F.log((F.col("bad") + 0.5) / (bad + 1) / ((F.col("good") + 0.5) / (good + 1)))
    # Weighed down by how much the rarest terms vary by chance.
    sure = odds - 1.0 / F.sqrt(F.col("bad") + 0.5)
    rows = seen.filter(F.col("bad") >= SUPPORT).select("term", sure.alias("odds")).filter("odds >= 0.5").orderBy(F.desc("odds"), "term").limit(TERMS).collect()
    return {r.term: r.odds for r in rows}


def marginals(levels: list[np.ndarray], emit: np.ndarray, step: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Probability that each token is toxic, for texts given by their tokens'
    levels, and the expected number of each step from state to state.

    Forward and backward passes run over all texts side by side, longest
    first, so that each step is one operation on the texts still going on.
    """
    order = sorted(range(len(levels)), key=lambda k: -len(levels[k]))
    sizes = np.array([len(levels[k]) for k in order])
    out, steps = [np.zeros(0)] * len(levels), np.zeros((2, 2))
    if not len(sizes) or not sizes[0]:
        return out, steps
    going = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
    emit, step = np.exp(emit), np.exp(step)
    # Tokens lie position by position, so each step reads and writes one slice.
    place = np.concatenate([[0], going.cumsum()])
    seen = np.empty((place[-1], 2))
    starts = [place[: size] for size in sizes]
    for k, (row, at) in enumerate(zip(order, starts)):
        seen[at + k] = emit[levels[row]]
    forward, backward = np.empty_like(seen), np.ones_like(seen)
    for t in range(sizes[0]):
        a, b = place[t], place[t + 1]
        now = seen[a:b] if not t else (forward[place[t - 1] : place[t - 1] + going[t]] @ step) * seen[a:b]
        forward[a:b] = now / now.sum(axis=1, keepdims=True)
    for t in range(sizes[0] - 1, 0, -1):
        a, b = place[t], place[t + 1]
        ahead = backward[a:b] * seen[a:b]
        ahead /= ahead.sum(axis=1, keepdims=True)
        before = slice(place[t - 1], place[t - 1] + going[t])
        backward[before] = ahead @ step.T
        pair = forward[before, :, None] * step * ahead[:, None, :]
        steps += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    both = forward * backward
    toxic = both[:, 1] / both.sum(axis=1)
    for k, (row, at) in enumerate(zip(order, starts)):
        out[row] = toxic[at + k]
    return out, steps


def features(toxic: np.ndarray) -> list[float]:
    """Of a document: how many toxic tokens to expect, in all and for its length."""
    expected = float(toxic.sum())
    return [1.0, math.log1p(expected), math.log1p(100 * expected / max(len(toxic), 1))]


def train_field(texts: list[str], labels: list[int], terms: dict[str, float], toxic_share: float) -> Field:
    """Fits the field to the labelled tokens of a sample by conditional maximum
    likelihood: each round moves the weights by how far the counts in the
    labelled tokens exceed those that the field expects."""
    levels, states = [], []
    for text, label in zip(texts, labels):
        odds = np.array([max((evidence(w, terms) for w in WORD.findall(piece)), default=0.0) for piece in text.lower().split()])
        levels.append(np.searchsorted(LEVELS, odds))
        states.append(((odds >= TELLING) & (label == 1)).astype(int))
    emit, step = np.zeros((len(LEVELS) + 1, 2)), np.zeros((2, 2))
    has_emit, has_step = np.zeros_like(emit), np.zeros_like(step)
    for level, state in zip(levels, states):
        np.add.at(has_emit, (level, state), 1)
        np.add.at(has_step, (state[:-1], state[1:]), 1)
    # Start from the shares, which are the best weights if evidence were independent.
    emit = np.log((has_emit + 1) / (has_emit + 1).sum(axis=0))
    step = np.log((has_step + 1) / (has_step + 1).sum(axis=1, keepdims=True))
    for _ in range(ROUNDS):
        found, steps = marginals(levels, emit, step)
        expected = np.zeros_like(emit)
        for level, toxic in zip(levels, found):
            np.add.at(expected, (level, 1), toxic)
            np.add.at(expected, (level, 0), 1 - toxic)
        emit += (has_emit - expected - RIDGE * emit) / (has_emit.sum(axis=1, keepdims=True) + 10)
        step += (has_step - steps - RIDGE * step) / (has_step.sum(axis=1, keepdims=True) + 10)
    x = np.array([features(toxic) for toxic in marginals(levels, emit, step)[0]]).reshape(-1, 3)
    y = np.array(labels, float)
    # Classes weigh as in the labelled documents, not as in the sample.
    weight = np.where(y == 1, toxic_share / max(y.mean(), 1e-9), (1 - toxic_share) / max(1 - y.mean(), 1e-9)) if len(y) else y
    score = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ score))
        slope = x.T @ (weight * (y - p)) - 0.01 * score
        score += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(3), slope)
    return Field(terms, emit, step, score)


def train(docs: DataFrame, labels: DataFrame) -> Field:
    """Learns from labelled documents (doc_id, toxic): a bounded sample of each class."""
    known = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", "toxic")
    counts = {r[0]: r[1] for r in known.groupBy("toxic").count().collect()}
    chosen = [known.filter(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TERM_SAMPLE) for y in (0, 1)]
    sample = docs.select("doc_id", "text").filter("text IS NOT NULL").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    terms = telling_terms(sample)
    rows = [r for y in (0, 1) for r in sample.filter(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIELD_SAMPLE).collect()]
    return train_field([r.text for r in rows], [r.toxic for r in rows], terms, counts.get(1, 0) / max(1, sum(counts.values())))


def tag(docs: DataFrame, field: Field) -> DataFrame:
    """doc_id, score (0 to 1) and offending (start and end of each toxic token, in
    code points) of each document. Null and empty texts get the score of a text without toxic tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field, known = shared.value, {}
        for batch in text_slices(batches, 1, SLICE, by_length=True):
            texts = [x or "" for x in batch.column(1).to_pylist()]
            levels = []
            for text in texts:
                pieces = text.lower().split()
                for piece in set(pieces):
                    if piece not in known:
                        known[piece] = int(np.searchsorted(LEVELS, max((evidence(w, field.terms) for w in WORD.findall(piece)), default=0.0)))
                levels.append(np.fromiter(map(known.__getitem__, pieces), np.int64, len(pieces)))
                if len(known) > KNOWN_WORDS:
                    known.clear()
            found, _ = marginals(levels, field.emit, field.step)
            x = np.array([features(toxic) for toxic in found]).reshape(-1, 3)
            offending = []
            for text, toxic in zip(texts, found):
                wanted = set(np.flatnonzero(toxic > 0.5).tolist())
                offending.append([{"start": m.start(), "end": m.end()} for k, m in enumerate(re.finditer(r"\S+", text)) if k in wanted] if wanted else [])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-x @ field.score))), pa.array(offending, kind)],
                                             names=["doc_id", "score", "offending"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, offending array<struct<start:int,end:int>>")


def toxicity_report(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document in ``folder``. A third of the documents, by a
    checksum of their ids, is held out: their labels are never learned from."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3) == 1
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    field = train(docs, spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out))
    return tag(docs, field).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "offending")
