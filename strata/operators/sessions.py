"""Gap-based sessions without putting a hot key into one task.

A session of a key is a maximal run of events, in time order, in which no
gap exceeds ``gap``. A window partitioned by the key alone would hold all of
a key's events in one task; here the events are split by key *and* time
slice (an hour by default), and the only information crossing slices (the
latest event and the latest session start of earlier slices) comes from a
per-(key, slice) summary table, whose windows hold at most one row per slice
of the key's history. The result does not depend on the slice length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _micros_between(earlier: Column, later: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", earlier, later)


def assign_sessions(
    events: DataFrame, key: str, time: str, gap_seconds: int, slice_unit: str = "hour"
) -> DataFrame:
    """Add ``session_start`` (time of the session's first event) to every
    event. A gap of exactly ``gap_seconds`` continues the session.
    ``slice_unit`` (a ``date_trunc`` unit) bounds the events one task
    orders for one key."""
    gap_us = gap_seconds * 1_000_000
    day = "_slice"
    ev = events.withColumn(day, F.date_trunc(slice_unit, F.col(time)))

    in_day = Window.partitionBy(key, day).orderBy(time)
    per_day = ev.groupBy(key, day).agg(F.max(time).alias("_day_last"))
    by_key = Window.partitionBy(key).orderBy(day)
    per_day = per_day.withColumn("_prev_day_last", F.lag("_day_last").over(by_key))

    ev = ev.join(per_day.select(key, day, "_prev_day_last"), [key, day])
    prev = F.coalesce(F.lag(time).over(in_day), F.col("_prev_day_last"))
    ev = ev.withColumn(
        "_starts", prev.isNull() | (_micros_between(prev, F.col(time)) > gap_us)
    )
    start_time = F.when(F.col("_starts"), F.col(time))
    ev = ev.withColumn(
        "_start_in_day",
        F.last(start_time, ignorenulls=True).over(in_day.rowsBetween(Window.unboundedPreceding, 0)),
    )

    # Latest session start of earlier days, for events before the day's first start.
    day_starts = ev.groupBy(key, day).agg(F.max(start_time).alias("_day_start"))
    day_starts = day_starts.withColumn(
        "_carried",
        F.last("_day_start", ignorenulls=True).over(by_key.rowsBetween(Window.unboundedPreceding, -1)),
    )
    ev = ev.join(day_starts.select(key, day, "_carried"), [key, day])
    return ev.withColumn(
        "session_start", F.coalesce(F.col("_start_in_day"), F.col("_carried"))
    ).drop(day, "_prev_day_last", "_starts", "_start_in_day", "_carried")
