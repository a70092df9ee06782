"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a side may hold and still be broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000


def has_at_most(df: DataFrame, rows: int) -> bool:
    """True if ``df`` holds at most ``rows`` rows. Reads at most rows + 1
    rows, so the check stays cheap whatever the size of ``df``."""
    return df.limit(rows + 1).count() <= rows


def sized_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it is proven small; otherwise leave the
    join strategy to the planner (shuffle join, with adaptive skew splitting)."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df
