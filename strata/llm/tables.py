"""Helpers for tables with columns of any name and texts of any length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """The column of exactly this name, whatever signs it has."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_slices(batches: Iterator[pa.RecordBatch], place: int, size: int, by_length: bool = False) -> Iterator[pa.RecordBatch]:
    """Batches cut so that each holds about ``size`` bytes in the string column at
    ``place``, or one text; with ``by_length`` the longest texts of a batch come first."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(place)), 0)
        if by_length:
            order = pc.sort_indices(sizes, sort_keys=[("", "descending")])
            batch, sizes = batch.take(order), sizes.take(order)
        ends = sizes.to_numpy(zero_copy_only=False).astype(np.int64).cumsum() // size
        cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)
