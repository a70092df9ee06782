"""Inputs that are folders of part files, as distributed jobs write them."""

import os

import pyarrow.parquet as pq
import pytest
from strata.streaming import sales
from tests.comparison import rows_of_spark
from tests.test_streams import split_into_files


@pytest.fixture(scope="module")
def folder(odd, tmp_path_factory):
    """The odd sales and loan records, each cut into part files in stored order."""
    path = str(tmp_path_factory.mktemp("part-files"))
    for name in ("shop_transactions", "loan_records"):
        os.mkdir(f"{path}/{name}.parquet")
        for part, rows in split_into_files(f"{odd}/{name}.parquet", f"{path}/{name}.parquet", "part", 3):
            pq.write_table(rows, part)
    return path


def test_hourly_revenue(spark, odd, folder):
    assert rows_of_spark(sales.hourly_revenue_stream_job(spark, folder)) == rows_of_spark(sales.hourly_revenue_stream_job(spark, odd))


def test_new_customers(spark, odd, folder):
    assert rows_of_spark(sales.first_seen_stream_job(spark, folder)) == rows_of_spark(sales.first_seen_stream_job(spark, odd))


def test_resent_sales(spark, odd, folder):
    assert rows_of_spark(sales.dedup_stream_job(spark, folder)) == rows_of_spark(sales.dedup_stream_job(spark, odd))
