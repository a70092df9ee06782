"""Global ranks without a single-partition window.

A window with no PARTITION BY sends every row to one task. ``rows_below``
instead ranks the distinct values: it cuts them into buckets at approximate
quantiles (a small list computed by a distributed sketch), takes running
counts inside each bucket, and adds each bucket's offset, which comes from a
table with one row per bucket. The result is exact; only the bucket sizes
depend on the sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.joins import sized_broadcast

DEFAULT_BUCKETS = 64
# Distinct values one bucket should hold at most; more values, more buckets.
VALUES_PER_BUCKET = 2_000_000


def rows_below(
    df: DataFrame, col: str, out: str = "rows_below", buckets: int = DEFAULT_BUCKETS,
    weight: str | None = None,
) -> DataFrame:
    """Add ``out``: the number of rows of ``df`` whose numeric ``col`` is
    strictly smaller (NULLs are neither counted nor ranked); with ``weight``,
    the sum of that column over those rows instead."""
    w = F.col(weight) if weight else F.lit(1)
    hist = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.sum(w).alias("_n"))
    buckets = max(buckets, -(-hist.count() // VALUES_PER_BUCKET))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(hist.approxQuantile(col, probs, 1.0 / (4 * buckets)))) if buckets > 1 else []
    value = F.col(col).cast("double")
    if cuts:
        cut_array = F.array(*[F.lit(float(c)) for c in cuts])
        bucket = F.size(F.filter(cut_array, lambda b: b < value))
    else:
        bucket = F.lit(0)
    bucketed = hist.withColumn("_b", bucket)
    local = bucketed.withColumn(
        "_local",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy("_b").orderBy(col).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    offsets = (
        bucketed.groupBy("_b")
        .agg(F.sum("_n").alias("_bn"))
        .withColumn(
            "_off",
            F.coalesce(
                F.sum("_bn").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_b", "_off")
    )
    total = F.col("_off") + F.col("_local")
    ranks = local.join(F.broadcast(offsets), "_b").select(
        col, (total if weight else total.cast("bigint")).alias(out)
    )
    return df.join(sized_broadcast(ranks), col, "left")


def rank_descending(df: DataFrame, col: str, out: str = "rank", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``out`` = 1 + number of rows with a strictly larger ``col``
    (ties share a rank, gaps follow), computed without a global window."""
    neg = f"_neg_{col}"
    ranked = rows_below(df.withColumn(neg, -F.col(col)), neg, "_above", buckets)
    return ranked.withColumn(out, (F.col("_above") + 1).cast("int")).drop(neg, "_above")
