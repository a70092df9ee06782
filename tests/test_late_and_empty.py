"""Sales that arrive very late, batches that are tried again, and empty reference tables."""

import datetime
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from strata.functions.parsing import number
from strata.plans import coffee
from strata.sources.store import Warehouse
from strata.streaming import sales as ss


def sale(number, when):
    """A made-up sale; the source holds the transaction id under customerID."""
    return {"transactionID": 1, "customerID": number, "franchiseID": 5, "dateTime": when, "product": "tea", "quantity": 2,
            "unitPrice": 1.5, "totalPrice": 3.0, "paymentMethod": "cash", "cardNumber": None}


def land(folder, name, rows, schema):
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), f"{folder}/shop_transactions-{name}.parquet")


def test_a_sale_a_year_late_updates_its_hour(spark, sf001, tmp_path):
    schema = pq.read_schema(f"{sf001}/shop_transactions.parquet").remove_metadata()
    old, new = datetime.datetime(2024, 1, 5, 9, 30), datetime.datetime(2025, 6, 1, 12, 10)
    wh = Warehouse.fresh(spark, "test-late")
    land(tmp_path, "1", [sale(1, old), sale(2, new)], schema)
    ss.hourly_revenue_stream(wh, str(tmp_path))
    land(tmp_path, "2", [sale(3, old), sale(3, old), sale(1, old)], schema)
    got = {r.window_start: (r.window_end, r.sales, r.revenue) for r in ss.hourly_revenue_stream(wh, str(tmp_path)).collect()}
    hour = datetime.timedelta(hours=1)
    first, second = old.replace(minute=0), new.replace(minute=0)
    assert got == {first: (first + hour, 2, 6.0), second: (second + hour, 1, 3.0)}


def test_a_batch_tried_again_replaces_what_it_left(spark, sf001, tmp_path):
    schema = pq.read_schema(f"{sf001}/shop_transactions.parquet").remove_metadata()
    land(tmp_path, "1", [sale(1, datetime.datetime(2024, 1, 5)), sale(2, datetime.datetime(2024, 1, 6))], schema)
    wh = Warehouse.fresh(spark, "test-retry")
    # Left over from a write that broke off: a data file without the marker of success.
    left = f"{wh.path(ss.DEDUP_TABLE)}/batch=0"
    spark.read.parquet(str(tmp_path)).select(*coffee.SALES_COLUMNS).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(left)
    assert not os.path.exists(f"{left.removeprefix('file:')}/_SUCCESS")
    assert sorted(r.transactionID for r in ss.dedup_stream(wh, str(tmp_path)).collect()) == [1, 2]


def test_numbers_with_type_letters_are_not_numbers(spark):
    texts = ["12d", "3f", "1.5", " -2. ", ".5", "1e3", "NaN", "", None, "12 3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(number(F.col("t")))
    assert [r[0] for r in df.collect()] == [None, None, 1.5, -2.0, 0.5, 1000.0, None, None, None, None]


def test_dimensions_from_partners_equal_those_from_flattened_sales(spark, sf001):
    stored = coffee.CoffeeBatch.from_folder(spark, sf001)
    planned = coffee.CoffeeBatch.from_folder(spark, sf001, materialize=False)
    for name in ("dim_customers", "dim_suppliers", "dim_franchises"):
        a, b = stored.table(name), planned.table(name)
        assert a.columns == b.columns and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
