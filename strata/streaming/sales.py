"""Streams over coffee-shop sales in arrival order.

Arrival order is the order files arrive in (modification time, then path)
and rows within a file (row index). Three jobs:

* ``dedup_stream``: the first-arriving row of each transaction id, once.
* ``first_seen_stream``: each customer id once, from its first sale.
* ``hourly_revenue_stream``: clean sales per franchise and hour of event
  time, late rows included.

The first two keep "ids already emitted" in their own output: each
micro-batch picks, per key, the earliest row of the batch with a
combinable ``min_by`` aggregate (so a hot key is reduced map-side), removes
keys emitted by earlier batches with an anti join on the key column, and
writes its rows as partition ``batch=<id>``. A batch already committed is
skipped when the stream replays it after a failure, so no key is emitted
twice and nothing is lost.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.plans import coffee
from strata.sources.landing import arrivals
from strata.sources.store import Warehouse

ARRIVAL = ["_arrival_mtime", "_arrival_path", "_arrival_row"]
DEFAULT_PATTERN = "shop_transactions*.parquet"
DEDUP_TABLE = "sales.sales_first_rows"
FIRST_SEEN_TABLE = "sales.new_customers"
HOURLY_TABLE = "sales.franchise_hourly_revenue_changes"
CLEAN_TABLE = "sales.clean_sales_by_day"


def sales_stream(spark: SparkSession, input_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Sales files of ``input_dir``, and those in its sales folders, as a stream,
    ids traded back, with the arrival position of every row."""
    inputs = arrivals(input_dir, pattern)
    files = spark.readStream.schema(spark.read.parquet(inputs).schema).parquet(inputs)
    return coffee.trade_sale_ids(files).select(
        *coffee.SALES_COLUMNS,
        F.col("_metadata.file_modification_time").alias(ARRIVAL[0]),
        F.col("_metadata.file_path").alias(ARRIVAL[1]),
        F.col("_metadata.row_index").alias(ARRIVAL[2]),
    )


def _committed(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(f"{path}/_SUCCESS")
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def _emitted_keys(spark: SparkSession, path: str, key: str, before_batch: int) -> DataFrame | None:
    try:
        out = spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    return out.filter(F.col("batch") < before_batch).select(key)


def first_per_key(warehouse: Warehouse, stream: DataFrame, key: str, columns: list[str], table: str, source: str) -> None:
    """Emit, once per non-NULL ``key``, the earliest arriving row's
    ``columns``, across runs."""
    spark = warehouse.spark
    path = warehouse.path(table)

    def process(batch: DataFrame, batch_id: int) -> None:
        target = f"{path}/batch={batch_id}"
        if _committed(spark, target):
            return
        firsts = (
            batch.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.min_by(F.struct(*columns), F.struct(*ARRIVAL)).alias("_row"))
            .select("_row.*")
        )
        emitted = _emitted_keys(spark, path, key, batch_id)
        if emitted is not None:
            firsts = firsts.join(emitted, key, "left_anti")
        # A write that broke off halfway is replaced, so its rows don't repeat.
        firsts.write.mode("overwrite").parquet(target)

    warehouse.run_stream(stream, table, source, foreach_batch=process)


def read_first_rows(warehouse: Warehouse, table: str) -> DataFrame:
    return warehouse.spark.read.parquet(warehouse.path(table)).drop("batch")


def dedup_stream(warehouse: Warehouse, input_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Drop resent sales: the first-arriving row of each transaction id."""
    stream = sales_stream(warehouse.spark, input_dir, pattern)
    first_per_key(warehouse, stream, "transactionID", coffee.SALES_COLUMNS, DEDUP_TABLE, "sales")
    return read_first_rows(warehouse, DEDUP_TABLE)


def first_seen_stream(warehouse: Warehouse, input_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """First-time buyers: each customer id once, with its first sale's time
    and franchise."""
    stream = sales_stream(warehouse.spark, input_dir, pattern).select(
        "customerID",
        F.col("dateTime").alias("first_seen"),
        F.col("franchiseID").alias("first_franchiseID"),
        *ARRIVAL,
    )
    first_per_key(
        warehouse, stream, "customerID", ["customerID", "first_seen", "first_franchiseID"],
        FIRST_SEEN_TABLE, "sales",
    )
    return read_first_rows(warehouse, FIRST_SEEN_TABLE)


def _within(days: list[date]) -> Column:
    """Whether ``event_day`` is one of ``days``, as ranges of consecutive days:
    such a filter lets a scan skip sorted files by their statistics."""
    ranges: list[list[date]] = []
    for day in sorted(days):
        if ranges and day - ranges[-1][1] <= timedelta(days=1):
            ranges[-1][1] = day
        else:
            ranges.append([day, day])
    return reduce(or_, [F.col("event_day").between(F.lit(a), F.lit(b)) for a, b in ranges], F.lit(False))


def hourly_revenue_stream(warehouse: Warehouse, input_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Clean sales and revenue per franchise and one-hour event-time window.

    However late a sale arrives, it updates its window, and exact repeats
    count once. Each micro-batch stores its clean sales in order of event day and
    recomputes the windows that they fall in. Of earlier batches it reads only
    the parts of files that hold their days.
    The new values go into a changelog (one partition per micro-batch, replaced
    on replay); the current value of a window is its latest change.
    """
    spark = warehouse.spark
    changes, store = warehouse.path(HOURLY_TABLE), warehouse.path(CLEAN_TABLE)
    clean = (
        sales_stream(spark, input_dir, pattern).drop(*ARRIVAL)
        .filter(
            F.col("transactionID").isNotNull() & (F.col("quantity") > 0) & (F.col("unitPrice") > 0)
            & (F.col("totalPrice") > 0) & F.col("franchiseID").isNotNull()
        )
        .withColumn("window_start", F.date_trunc("HOUR", "dateTime").cast("timestamp_ntz"))
        .withColumn("event_day", F.to_date("dateTime"))
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        target = f"{changes}/batch={batch_id}"
        if _committed(spark, target):
            return
        (batch.distinct().repartitionByRange("event_day", "franchiseID", "dateTime").sortWithinPartitions("event_day")
         .write.mode("overwrite").parquet(f"{store}/batch={batch_id}"))
        schema = T.StructType(batch.schema.fields).add("batch", "long")
        stored = spark.read.schema(schema).parquet(store).filter(F.col("batch") <= batch_id)
        touched = stored.filter(F.col("batch") == batch_id).select("event_day", "franchiseID", "window_start").distinct()
        stored = stored.filter(_within([r[0] for r in touched.select("event_day").distinct().collect()]))
        windows = (
            stored.join(touched, ["event_day", "franchiseID", "window_start"], "left_semi")
            .drop("batch", "event_day").distinct()
            .groupBy("franchiseID", "window_start")
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("totalPrice").alias("revenue"))
        )
        windows.select(
            "franchiseID", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "sales", "revenue",
        ).write.mode("overwrite").parquet(target)

    warehouse.run_stream(clean, HOURLY_TABLE, "sales", foreach_batch=process)
    return current_windows(warehouse)


def current_windows(warehouse: Warehouse) -> DataFrame:
    """The latest value of every (franchise, window) in the changelog."""
    changes = warehouse.spark.read.parquet(warehouse.path(HOURLY_TABLE))
    latest = changes.groupBy("franchiseID", "window_start").agg(
        F.max_by(F.struct("window_end", "sales", "revenue"), F.col("batch")).alias("v")
    )
    return latest.select("franchiseID", "window_start", "v.window_end", "v.sales", "v.revenue")


# -- jobs over an input folder ------------------------------------------------------
def dedup_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    return dedup_stream(Warehouse.fresh(spark, "sales-stream"), folder)


def first_seen_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    return first_seen_stream(Warehouse.fresh(spark, "sales-stream"), folder)


def hourly_revenue_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_revenue_stream(Warehouse.fresh(spark, "sales-stream"), folder)
