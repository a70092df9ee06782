"""Column-level frame operators: renames, swaps, prefixes and filters."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Bulk rename; names absent from ``df`` are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def swap_columns(df: DataFrame, a: str, b: str) -> DataFrame:
    """Exchange the names of columns ``a`` and ``b`` in one projection."""
    out = []
    for c in df.columns:
        if c == a:
            out.append(F.col(a).alias(b))
        elif c == b:
            out.append(F.col(b).alias(a))
        else:
            out.append(F.col(c))
    return df.select(out)


def prefix_columns(df: DataFrame, prefix: str, keep: Iterable[str] = ()) -> DataFrame:
    """Rename every column ``c`` outside ``keep`` to ``prefix_c``."""
    keep = set(keep)
    return df.withColumnsRenamed({c: f"{prefix}_{c}" for c in df.columns if c not in keep})


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select([F.col(c) for c in columns])


def distinct_rows(df: DataFrame) -> DataFrame:
    """Keep each distinct whole row once (never de-duplicates on a key). On a
    stream this is stateful: a row is emitted the first time it is seen."""
    return df.dropDuplicates()


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows holding NULL (or NaN) in any column."""
    return df.dropna(how="any")


def spread(df: DataFrame) -> DataFrame:
    """Spread ``df`` over all cores when it has fewer partitions than the
    cluster can run at once (a few large input files, or one); with as many
    partitions as cores or more, as large inputs always have, it is returned
    unchanged, so the round-robin shuffle is paid only when it is cheap."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def slice_filter(df: DataFrame, column: str, values: Sequence | None = None) -> DataFrame:
    """Keep rows whose ``column`` is one of ``values``; no values keeps every
    row, NULLs included."""
    if values is None:
        return df
    return df.filter(F.col(column).isin(list(values)))
