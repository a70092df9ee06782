"""Streams fed in increments with stops between runs must equal batch results."""

import os

import pyarrow.parquet as pq
import pytest
from strata.sources.store import Warehouse
from strata.streaming import sales as ss
from tests.comparison import assert_same_rows


def split_into_files(source: str, target_dir: str, stem: str, parts: int) -> list[str]:
    """Write the rows of ``source`` in stored order as ``parts`` files."""
    table = pq.read_table(source)
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        path = os.path.join(target_dir, f"{stem}-{i:04d}.parquet")
        paths.append((path, table.slice(bounds[i], bounds[i + 1] - bounds[i])))
    return paths


def feed(paths, run):
    """Land each file, run the job; then run once more with nothing new."""
    results = []
    for path, part in paths:
        pq.write_table(part, path)
        results.append(run())
    results.append(run())
    return results


@pytest.fixture(scope="module")
def sales_runs(spark, sf001, tmp_path_factory):
    input_dir = str(tmp_path_factory.mktemp("sales-input"))
    paths = split_into_files(f"{sf001}/shop_transactions.parquet", input_dir, "shop_transactions", 3)
    wh = Warehouse.fresh(spark, "test-sales-streams")
    counts = feed(paths, lambda: (
        ss.dedup_stream(wh, input_dir).count(),
        ss.first_seen_stream(wh, input_dir).count(),
        ss.hourly_revenue_stream(wh, input_dir).count(),
    ))
    return wh, counts


FIRST_ROWS_SQL = """
WITH r AS (SELECT customerID AS transactionID, transactionID AS customerID, franchiseID, dateTime,
                  product, quantity, unitPrice, totalPrice, paymentMethod, cardNumber,
                  file_row_number AS rn
           FROM read_parquet(getvariable('sales_path'), file_row_number = true))
SELECT * EXCLUDE (rn) FROM r WHERE transactionID IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transactionID ORDER BY rn) = 1
"""

FIRST_SEEN_SQL = """
WITH r AS (SELECT transactionID AS customerID, dateTime AS first_seen,
                  franchiseID AS first_franchiseID, file_row_number AS rn
           FROM read_parquet(getvariable('sales_path'), file_row_number = true))
SELECT * EXCLUDE (rn) FROM r WHERE customerID IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY rn) = 1
"""

HOURLY_SQL = """
WITH c AS (SELECT DISTINCT * FROM shop_transactions
           WHERE customerID IS NOT NULL AND quantity > 0 AND unitPrice > 0 AND totalPrice > 0
             AND franchiseID IS NOT NULL)
SELECT franchiseID, date_trunc('hour', dateTime) AS window_start,
       date_trunc('hour', dateTime) + INTERVAL 1 HOUR AS window_end,
       count(*) AS sales, sum(totalPrice) AS revenue
FROM c GROUP BY ALL
"""


def test_streams_equal_batch(sales_runs, duck001, sf001):
    wh, counts = sales_runs
    assert counts[-1] == counts[-2]
    duck001.execute(f"SET VARIABLE sales_path = '{sf001}/shop_transactions.parquet'")
    assert_same_rows(ss.read_first_rows(wh, ss.DEDUP_TABLE), duck001, FIRST_ROWS_SQL)
    assert_same_rows(ss.read_first_rows(wh, ss.FIRST_SEEN_TABLE), duck001, FIRST_SEEN_SQL)
    assert_same_rows(ss.current_windows(wh), duck001, HOURLY_SQL)


def test_no_key_emitted_twice(sales_runs):
    wh, _ = sales_runs
    rows = ss.read_first_rows(wh, ss.DEDUP_TABLE)
    assert rows.count() == rows.select("transactionID").distinct().count()


def test_first_seen_stream_with_hot_customer(spark, sf001, tmp_path_factory, duck001):
    import pyarrow as pa
    import pyarrow.compute as pc

    # Every third sale is reassigned to customer 42 for the test (the source
    # holds the customer id under transactionID).
    table = pq.read_table(f"{sf001}/shop_transactions.parquet")
    third = pc.equal(pc.subtract(table["customerID"], pc.multiply(pc.divide(table["customerID"], 3), 3)), 0)
    hot = pc.if_else(pc.fill_null(third, False), pa.scalar(42, pa.int64()), table["transactionID"])
    table = table.set_column(table.schema.get_field_index("transactionID"), "transactionID", hot)
    assert pc.sum(pc.equal(hot, 42)).as_py() > 0.3 * table.num_rows
    source_dir = str(tmp_path_factory.mktemp("hot-source"))
    pq.write_table(table, f"{source_dir}/shop_transactions.parquet")

    input_dir = str(tmp_path_factory.mktemp("hot-input"))
    paths = split_into_files(f"{source_dir}/shop_transactions.parquet", input_dir, "shop_transactions", 3)
    wh = Warehouse.fresh(spark, "test-hot-stream")
    feed(paths, lambda: ss.first_seen_stream(wh, input_dir).count())
    duck001.execute(f"SET VARIABLE sales_path = '{source_dir}/shop_transactions.parquet'")
    got = ss.read_first_rows(wh, ss.FIRST_SEEN_TABLE)
    assert_same_rows(got, duck001, FIRST_SEEN_SQL)
