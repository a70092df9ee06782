"""Text quality by hierarchical empirical Bayes.

A classifier judges each document by the traits of its text. Documents of one
site tend to be alike, so its judgement is combined with the share of good
documents on the document's host and, below it, on its section (the host's
documents in one language). Each share is shrunk towards the level above, the
more the fewer documents there are: a host towards the corpus, a section
towards its host. The strength of shrinking is estimated from how much hosts
differ by more than chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.scratch import Scratch, broadcast_up_to
from strata.llm.tables import text_slices

#: Labelled documents of each class that train the classifier, at most.
SAMPLE = 5_000
#: Documents below this probability of being good are rejected.
GOOD = 0.5
#: Tables of identifiers or sites (under 100 bytes a row) up to this many rows are sent to all executors.
BROADCAST_ROWS = 1_000_000
#: Bytes of text that are judged at a time.
SLICE = 1 << 20

_SYMBOL = np.array([33 <= b < 127 and not chr(b).isalnum() and chr(b) not in ".,;:'\"()-?!" for b in range(256)])
_UPPER = np.array([65 <= b < 91 for b in range(256)])
_LETTER = np.array([65 <= b < 91 or 97 <= b < 123 or b >= 128 for b in range(256)])
_SHOUT = np.array([b == 33 for b in range(256)])


def traits(text: bytes) -> list[float]:
    """Shares and counts that tell prose from junk; all zero for an empty text."""
    words = text.split()
    if not words:
        return [0.0] * 9
    bytes_of = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    letters, n, lines = max(1, bytes_of[_LETTER].sum()), len(words), text.splitlines()
    return [
        np.log1p(n), 1.0, bytes_of[_UPPER].sum() / letters, bytes_of[_SYMBOL].sum() / n, bytes_of[_SHOUT].sum() / n,
        len(set(words)) / n ** 0.9, sum(map(eq, words, words[1:])) / n, 1 - len(set(lines)) / len(lines), letters / len(text),
    ]


@dataclass
class Judge:
    """Logistic regression on standardised traits."""

    middle: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.middle) / self.spread, -8, 8)
        return np.column_stack([np.ones(len(x)), z]) @ self.weights


def train(docs: DataFrame, labels: DataFrame) -> Judge:
    """Fits the classifier to a bounded sample of labelled documents of each class."""
    known = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", "quality")
    counts = {r[0]: r[1] for r in known.groupBy("quality").count().collect()}
    chosen = [known.filter(F.col("quality") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE) for y in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1, SLICE):
            x = [traits(t or b"") for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(x, pa.list_(pa.float64()))], names=["quality", "traits"])

    rows = sample.mapInArrow(run, "quality int, traits array<double>").collect()
    x, y = np.array([r.traits for r in rows]).reshape(-1, 9), np.array([r.quality for r in rows], float)
    if len(set(y)) < 2:  # nothing to tell apart: every document is as good as the labels say
        share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 1.5)
        return Judge(np.zeros(9), np.ones(9), np.array([np.log(share / (1 - share)), *[0.0] * 9]))
    middle, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    z = np.column_stack([np.ones(len(x)), np.clip((x - middle) / spread, -8, 8)])
    total, weights = sum(counts.values()), np.zeros(10)
    weight = np.where(y == 1, counts[1] / total / y.mean(), counts[0] / total / (1 - y.mean()))
    for _ in range(30):
        p = 1 / (1 + np.exp(-z @ weights))
        slope = z.T @ (weight * (y - p)) - 0.1 * weights
        weights += np.linalg.solve((z * (weight * p * (1 - p))[:, None]).T @ z + 0.1 * np.eye(10), slope)
    return Judge(middle, spread, weights)


def judged(docs: DataFrame, judge: Judge) -> DataFrame:
    """doc_id, host, section and own (log-odds of being good by the text alone)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 3, SLICE):
            x = np.array([traits(t or b"") for t in batch.column(3).cast(pa.binary()).to_pylist()]).reshape(-1, 9)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(judge.log_odds(x))], names=["doc_id", "host", "section", "own"])

    named = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("host"),
                        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("section"), F.coalesce(F.col("text"), F.lit("")))
    return named.mapInArrow(run, "doc_id long, host string, section string, own double")


def shares(own: DataFrame) -> tuple[DataFrame, float]:
    """Share of good documents per host and section, shrunk level by level, and in the whole corpus."""
    chance = 1 / (1 + F.exp(-F.col("own")))
    sections = own.groupBy("host", "section").agg(F.count("*").alias("n"), F.sum(chance).alias("good"))
    hosts = sections.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    n, good, squares, between, k = hosts.agg(
        F.sum("host_n"), F.sum("host_good"), F.sum(F.col("host_n") ** 2),
        F.sum(F.col("host_good") ** 2 / F.col("host_n")), F.count("*")).first()
    if not n:
        return sections.select("host", "section", F.lit(0.5).alias("share")), 0.5
    corpus = min(max(good / n, 1e-6), 1 - 1e-6)
    # Method of moments: what hosts differ by, beyond what chance explains.
    noise = corpus * (1 - corpus)
    varies = (between - n * corpus**2 - (k - 1) * noise) / max(n - squares / n, 1.0)
    strength = noise / varies if varies > noise / 1e6 else 1e6
    host = (F.col("host_good") + strength * corpus) / (F.col("host_n") + strength)
    section = (F.col("good") + strength * host) / (F.col("n") + strength)
    return sections.join(hosts, "host").select("host", "section", section.alias("share")), corpus


def quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, own_score, site_share, score, kept.

    ``docs`` has doc_id, text, source and lang; ``labels`` has doc_id and
    quality (0 or 1; other values are ignored). ``score`` is the probability
    that the document is good, and documents below one half aren't kept. Null
    texts count as empty, null sources and languages as sites of their own.
    Without labels of both classes texts aren't told apart.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    own = scratch.save(judged(docs, train(docs, labels)))
    sites, corpus = shares(own)
    sites = broadcast_up_to(scratch.save(sites), BROADCAST_ROWS // 10)
    prior = F.log(F.col("share") / (1 - F.col("share"))) - float(np.log(corpus / (1 - corpus)))
    score = 1 / (1 + F.exp(-(F.col("own") + prior)))
    return (own.join(sites, ["host", "section"])
            .select("doc_id", (1 / (1 + F.exp(-F.col("own")))).alias("own_score"), F.col("share").alias("site_share"), score.alias("score"),
                    (score >= GOOD).alias("kept")))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the documents in ``folder``."""
    return quality(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
