"""Intermediate tables in the shared checkpoint folder.

Writing a step's result and reading it back cuts the lineage: a lost executor
never forces the steps before it to run again, and every executor can read the
files. The tables of one run lie in a folder of their own, which the run made.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import checkpoint_root


class Scratch:
    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
        self._saved = 0

    def save(self, df: DataFrame) -> DataFrame:
        """``df`` written as Parquet and read back."""
        self._saved += 1
        path = f"{self.root}/{self._saved:03d}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def broadcast_up_to(df: DataFrame, rows: int) -> DataFrame:
    """``df``, sent to all executors if it has at most ``rows`` rows; otherwise
    the join is left to the planner. For saved tables whose rows have a known width."""
    return F.broadcast(df) if df.count() <= rows else df
