"""Benchmark decontamination: which words of a corpus lie in benchmark passages.

A prefix-filtered set join. The tokens are shingles of three words; every
benchmark window (ten consecutive words of an item, or the whole of a shorter
item) is a set of them. To contain a window a text must contain its rarest
shingle, so only that one is joined. Its place in the window then fixes where
the window would begin, the text's length bounds it, and the words there are
compared with those of the window. All of it runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from strata.llm.scratch import Scratch, broadcast_up_to

#: Words of a benchmark window, and of the shingles that are joined.
WINDOW, SHINGLE = 10, 3
#: Benchmark tables (tens of bytes a row) up to this many rows are sent to all executors.
BROADCAST_ROWS = 200_000
#: Document ids (16 bytes a row) up to this many are, too.
BROADCAST_IDS = 1_000_000

#: Runs of digits, letters and characters beyond ASCII; A-Z are lower-cased later.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. Texts without other letters take the fast way."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def words(text: Column) -> Column:
    return F.regexp_extract_all(lower_ascii(text), F.lit(WORD), F.lit(0))


def shingle_hashes(tokens: str, width: int) -> Column:
    """Hashes of all runs of ``width`` words of the array column ``tokens``."""
    run = ", ".join(f"{tokens}[i + {k}]" for k in range(width))
    return F.expr(f"IF(size({tokens}) < {width}, array(), transform(sequence(0, size({tokens}) - {width}), i -> xxhash64({run})))")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(item, n, window_words): every window of every item with words."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("w")).filter("size(w) > 0")
    return (items.withColumn("n", F.least(F.size("w"), F.lit(window)))
            .select("item", "n", F.explode(F.expr("transform(sequence(0, size(w) - n), i -> concat_ws(' ', slice(w, i + 1, n)))")).alias("window_words"))
            .distinct())


def occurrences(docs: DataFrame, benchmark: DataFrame, scratch: Scratch) -> DataFrame:
    """(doc_id, start, n, window_words): where windows occur, counted in words from 0."""
    windows = scratch.save(benchmark_windows(benchmark))
    distinct = windows.select("n", "window_words").distinct().withColumn("v", F.split("window_words", " "))
    widths = [r[0] for r in distinct.select(F.least("n", F.lit(SHINGLE))).distinct().collect()]
    places = scratch.save(_union([
        distinct.filter(F.least("n", F.lit(SHINGLE)) == width)
        .select("n", "window_words", F.posexplode(shingle_hashes("v", width)).alias("offset", "shingle")) for width in widths
    ], "n int, window_words string, offset int, shingle long", scratch.spark))
    tokens = docs.select("doc_id", words(F.col("text")).alias("w"))
    wanted = broadcast_up_to(places.select("shingle").distinct(), BROADCAST_ROWS)
    # Items of one or two words need shingles of that width too.
    each = F.array(*[shingle_hashes("w", width) for width in widths]) if widths else F.array(F.array().cast("array<bigint>"))
    hits = (tokens.select("doc_id", F.explode(each).alias("hashes"))
            .select("doc_id", F.posexplode("hashes").alias("at", "shingle")))
    hits = scratch.save(hits.join(wanted, "shingle"))
    # Shingles in order of rarity in the corpus: the first of each window is its prefix.
    counted = places.join(hits.groupBy("shingle").agg(F.count("*").alias("seen")), "shingle")
    complete = Window.partitionBy("window_words")
    prefix = (counted.withColumn("found", F.count("*").over(complete))
              .filter(F.col("found") == F.col("n") - F.least("n", F.lit(SHINGLE)) + 1)
              .groupBy("n", "window_words").agg(F.min(F.struct("seen", "shingle", "offset")).alias("rarest"))
              .select("n", "window_words", "rarest.shingle", "rarest.offset"))
    prefix = broadcast_up_to(scratch.save(prefix), BROADCAST_ROWS)
    return (hits.join(prefix, "shingle").withColumn("start", F.col("at") - F.col("offset"))
              .filter("start >= 0").select("doc_id", "start", "n", "window_words"))


def _union(parts: list[DataFrame], schema: str, spark: SparkSession) -> DataFrame:
    out = spark.createDataFrame([], schema)
    for part in parts:
        out = out.union(part)
    return out


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated.

    ``n_hit`` counts the words that lie in any occurrence of a window, and
    ``n_items`` the items with occurring windows; ``items_sha256`` is the digest
    of their ids, sorted as strings and joined by commas. Null texts have no
    words, items without words match nothing, and an empty benchmark leaves
    every document clean. Repeated items count once by id; other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "decontaminate")
    starts = occurrences(docs, benchmark, scratch)
    candidates = scratch.save(starts.groupBy("doc_id").agg(F.collect_set(F.struct("start", "n", "window_words")).alias("starts")))
    # Only the texts of candidates go on; the others stay where they are read.
    listed = broadcast_up_to(candidates.select("doc_id", F.lit(True).alias("listed")), BROADCAST_IDS)
    tokens = scratch.save(docs.select("doc_id", "text").join(listed, "doc_id", "left").select(
        "doc_id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"),
        F.when(F.col("listed"), words(F.col("text"))).alias("w")))
    checked = scratch.save(tokens.filter("w IS NOT NULL").join(candidates, "doc_id").select("doc_id", F.expr(
        "filter(starts, s -> s.start + s.n <= size(w) AND concat_ws(' ', slice(w, s.start + 1, s.n)) = s.window_words)").alias("found")))
    found = checked.select("doc_id", F.explode("found").alias("s")).select("doc_id", "s.*").distinct()
    windows = scratch.save(benchmark_windows(benchmark).select("item", "window_words"))
    items = (found.select("doc_id", "window_words").distinct().join(broadcast_up_to(windows, BROADCAST_ROWS), "window_words")
             .groupBy("doc_id").agg(F.array_sort(F.collect_set("item")).alias("items")))
    # Words of overlapping windows count once: each adds what lies beyond the ends before it.
    order = Window.partitionBy("doc_id").orderBy("start", "n").rowsBetween(Window.unboundedPreceding, -1)
    ends = found.select("doc_id", "start", (F.col("start") + F.col("n")).alias("end"), "n").distinct()
    covered = (ends.withColumn("before", F.coalesce(F.max("end").over(order), F.lit(0)))
               .groupBy("doc_id").agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("start", "before"))).alias("n_hit")))
    hit = scratch.save(covered.join(items, "doc_id"))
    ids = F.coalesce("items", F.array().cast("array<string>"))
    return (tokens.select("doc_id", "n_words").join(hit, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.size(ids).cast("long").alias("n_items"), F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"),
                    F.col("n_hit").isNotNull().alias("contaminated")))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words in the documents of ``folder``."""
    return contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
