"""Reports keyed by customer stay exact when one customer holds a third of all
sales (every third sale is reassigned to customer 42 for the test)."""

import duckdb
import pytest
from pyspark.sql import functions as F

from strata.plans import coffee
from strata.plans import sales_reports as sr
from tests.comparison import assert_same_rows

HOT = 42


@pytest.fixture(scope="module")
def hot_clean(spark, sf001):
    # The source holds the customer id under transactionID (see trade_sale_ids).
    raw = spark.read.parquet(f"{sf001}/shop_transactions.parquet")
    hot = raw.withColumn(
        "transactionID", F.when(F.col("customerID") % 3 == 0, F.lit(HOT)).otherwise(F.col("transactionID"))
    )
    return coffee.clean_sales(hot)


@pytest.fixture(scope="module")
def hot_duck(sf001):
    con = duckdb.connect()
    con.execute(f"""CREATE VIEW shop_transactions AS
        SELECT CASE WHEN customerID % 3 = 0 THEN {HOT} ELSE transactionID END AS transactionID,
               * EXCLUDE (transactionID)
        FROM read_parquet('{sf001}/shop_transactions.parquet')""")
    return con


@pytest.mark.parametrize(
    "build, sql",
    [
        (sr.customer_spend_summary, sr.SPEND_SUMMARY_SQL),
        (sr.customer_rfm_scores, sr.RFM_SQL),
        (sr.customer_purchase_sessions, sr.SESSIONS_SQL),
        (sr.product_pair_affinity, sr.PAIR_AFFINITY_SQL),
        (sr.customer_repeat_rate_by_franchise, sr.REPEAT_RATE_SQL),
        (sr.customer_cohort_retention, sr.COHORT_RETENTION_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_hot_customer_reports_stay_exact(hot_clean, hot_duck, build, sql):
    share = hot_clean.filter(F.col("customerID") == HOT).count() / hot_clean.count()
    assert share > 0.3
    assert_same_rows(build(hot_clean), hot_duck, sql)
