"""Unbroken runs of equal states without putting a hot key into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def run_starts(rows: DataFrame, key: str, time: str, state: list[str]) -> DataFrame:
    """The rows of each ``key``, in order of ``time``, whose ``state`` columns
    differ from those of the row before, with ``valid_to``, the time of the
    key's next such row. Times are distinct per key.

    Rows are first compared within each month of a key. What is left, the changes
    and one row per month, is then compared across months.
    """
    now = F.struct(*state)
    within = Window.partitionBy(key, "_month").orderBy(time)
    over_all = Window.partitionBy(key).orderBy(time)
    changes = (rows.withColumn("_month", F.trunc(F.to_date(time), "month"))
               .withColumn("_before", F.lag(now).over(within)).filter(~F.col("_before").eqNullSafe(now))
               .withColumn("_before", F.lag(now).over(over_all)).filter(~F.col("_before").eqNullSafe(now)))
    return changes.withColumn("valid_to", F.lead(time).over(over_all)).drop("_month", "_before")
