import pytest
from pyspark.sql import functions as F

from strata.plans import coffee
from strata.plans import sales_reports as sr
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def clean(spark, sf001):
    return coffee.clean_sales(spark.read.parquet(f"{sf001}/shop_transactions.parquet"))


@pytest.mark.parametrize(
    "build, sql",
    [
        (sr.franchise_daily_revenue, sr.DAILY_REVENUE_SQL),
        (sr.product_rank_by_franchise, sr.PRODUCT_RANK_SQL),
        (sr.top_franchises_by_month, sr.TOP_FRANCHISES_SQL),
        (sr.franchise_monthly_growth, sr.MONTHLY_GROWTH_SQL),
        (sr.customer_repeat_rate_by_franchise, sr.REPEAT_RATE_SQL),
        (sr.customer_spend_summary, sr.SPEND_SUMMARY_SQL),
        (sr.customer_rfm_scores, sr.RFM_SQL),
        (sr.customer_cohort_retention, sr.COHORT_RETENTION_SQL),
        (sr.customer_purchase_sessions, sr.SESSIONS_SQL),
        (sr.product_pair_affinity, sr.PAIR_AFFINITY_SQL),
        (sr.payment_method_mix, sr.PAYMENT_MIX_SQL),
        (sr.hourly_sales_profile, sr.HOURLY_PROFILE_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_report_matches_reference_sql(clean, duck001, build, sql):
    assert_same_rows(build(clean), duck001, sql)


def test_rollup(spark, sf001, clean, duck001):
    df = sr.sales_rollup_geo(clean, spark.read.parquet(f"{sf001}/shop_franchises.parquet"))
    assert_same_rows(df, duck001, sr.ROLLUP_GEO_SQL)


def test_late_sales(spark, sf001, duck001):
    duck001.execute(f"SET VARIABLE sales_path = '{sf001}/shop_transactions.parquet'")
    assert_same_rows(sr.late_sales_job(spark, sf001), duck001, sr.LATE_SALES_SQL)


def test_late_sales_across_blocks(spark, sf001, duck001, monkeypatch):
    monkeypatch.setattr(sr, "ROW_BLOCK", 1000)
    duck001.execute(f"SET VARIABLE sales_path = '{sf001}/shop_transactions.parquet'")
    assert_same_rows(sr.late_sales_job(spark, sf001), duck001, sr.LATE_SALES_SQL)


def test_proximity_reports(spark, sf001, duck001):
    prox = coffee.CoffeeBatch.from_folder(spark, sf001).table("supplier_franchise_proximity")
    assert_same_rows(sr.franchise_nut_exposure(prox), duck001, sr.NUT_EXPOSURE_SQL)
    assert_same_rows(sr.supplier_distance_bands(prox), duck001, sr.DISTANCE_BANDS_SQL, digits=3)


def test_approx_distinct_within_tolerance(clean):
    approx = sr.approx_distinct_customers(clean)
    exact = clean.filter(F.col("franchiseID").isNotNull()).groupBy("franchiseID").agg(
        F.count_distinct("customerID").alias("exact"), F.count(F.lit(1)).alias("sales_exact"))
    rows = approx.join(exact, "franchiseID").collect()
    assert rows
    for r in rows:
        assert abs(r.approx_customers - r.exact) <= max(2, 0.05 * r.exact)
        assert r.sales == r.sales_exact


def test_approx_quantiles_rank_error(clean):
    q = sr.approx_ticket_quantiles(clean).collect()
    values = {}
    for r in clean.filter(F.col("franchiseID").isNotNull()).select("franchiseID", "totalPrice").collect():
        values.setdefault(r.franchiseID, []).append(r.totalPrice)
    for r in q:
        v = values[r.franchiseID]
        assert r.n == len(v)
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert got in v
            below = sum(1 for x in v if x < got)
            at_or_below = sum(1 for x in v if x <= got)
            assert below <= (p + 0.01) * len(v) and at_or_below >= (p - 0.01) * len(v)


@pytest.mark.parametrize("unit", ["minute", "day", "month"])
def test_sessions_do_not_depend_on_slices(clean, duck001, unit):
    from strata.operators.sessions import assign_sessions
    sales = clean.filter(F.col("customerID").isNotNull()).select(
        "customerID", "dateTime", "totalPrice", "franchiseID")
    tagged = assign_sessions(sales, "customerID", "dateTime", sr.SESSION_GAP_SECONDS, unit)
    df = tagged.groupBy("customerID", "session_start").agg(
        F.max("dateTime").alias("session_end"), F.count(F.lit(1)).alias("sales"),
        F.sum("totalPrice").alias("revenue"), F.count_distinct("franchiseID").alias("franchises"))
    assert_same_rows(df, duck001, sr.SESSIONS_SQL)


def test_sessions_gap_boundary(spark):
    import datetime
    t0 = datetime.datetime(2024, 1, 1, 23, 50)
    minutes = [0, 30, 60, 91, 91, 121]  # 30 min apart continues, 31 min starts anew
    rows = [(1, t0 + datetime.timedelta(minutes=m), 1.0, 7) for m in minutes]
    rows.append((2, t0, 5.0, None))
    df = spark.createDataFrame(rows, "customerID long, dateTime timestamp_ntz, totalPrice double, franchiseID long")
    got = sorted((r.customerID, r.session_start, r.sales) for r in sr.customer_purchase_sessions(
        df.withColumn("transactionID", F.lit(1))).collect())
    assert got == [(1, t0, 3), (1, t0 + datetime.timedelta(minutes=91), 3), (2, t0, 1)]
