"""Prepares a corpus for training: quality, duplicates, benchmarks, secrets, tokens.

Each stage takes what the one before it kept, and returns a table of documents;
the last returns token ids. ``run`` writes every stage's result to the shared
checkpoint folder before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, decontaminate, near_dedup, quality, secrets
from strata.llm.scratch import Scratch, broadcast_up_to
from strata.llm.tables import column

#: Identifier tables up to this many rows are sent to all executors.
BROADCAST_ROWS = 1_000_000
#: Documents whose shingles are alike by so many hundredths count as near duplicates.
ALIKE = 80


def _without(docs: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """``docs`` without the documents listed in ``dropped``."""
    dropped = Scratch(docs.sparkSession, name).save(dropped.select("doc_id"))
    return docs.join(broadcast_up_to(dropped, BROADCAST_ROWS), "doc_id", "left_anti").select(*map(column, docs.columns))


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Rejects documents that are more likely junk than prose."""
    judged = quality.quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _without(docs, judged.filter("NOT kept"), "rejected")


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return _without(docs, near_dedup.near_duplicates(docs, percent=ALIKE).filter("NOT kept"), "duplicates")


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    found = decontaminate.contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _without(docs, found.filter("contaminated"), "contaminated")


def safe_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces secrets in the texts, and counts their characters again."""
    count = F.length("text").cast("long").alias("n_chars")
    return secrets.without_secrets(docs).select(*[count if c == "n_chars" else column(c) for c in docs.columns])


def token_table(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document and the text that they decode to, with its other columns."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode(docs, bpe.read_definition(spark, path), decoded=True)


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("secret scan", safe_documents),
    ("byte-pair encoding", token_table),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in ``folder``.

    Further columns of ``documents`` are carried along, whatever their names,
    but for ``token_ids`` and ``decoded``, which the last stage writes. Documents
    without id or text are kept unless a stage has a reason to drop them.
    """
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, folder))
    return docs
