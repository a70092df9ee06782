"""Loan status reports, application drift and revenue reconciliation."""

import pytest
from pyspark.sql import functions as F

from strata.plans import coffee, drift, reconciliation, servicing
from strata.sources.store import read_input
from tests.comparison import assert_same_rows, rows_of_spark

JOBS = [
    (servicing.vintage_curves_job, servicing.VINTAGE_CURVES_SQL), (servicing.roll_rates_job, servicing.ROLL_RATES_SQL),
    (drift.application_drift_job, drift.APPLICATION_DRIFT_SQL),
    (reconciliation.revenue_reconciliation_job, reconciliation.REVENUE_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=["vintage", "roll", "drift", "reconciliation"])
def test_reports_match_sql(spark, sf001, odd, duck001, duck_odd, job, sql):
    assert_same_rows(job(spark, sf001), duck001, sql)
    assert_same_rows(job(spark, odd), duck_odd, sql)


@pytest.mark.parametrize("report", [servicing.vintage_curves, servicing.roll_rates])
def test_reports_ignore_order_and_repeats(spark, odd, report):
    rows = read_input(spark, odd, "loan_status_reports")
    mixed = rows.union(rows.limit(500)).orderBy(F.rand(4)).repartition(6)
    assert rows_of_spark(report(mixed)) == rows_of_spark(report(rows))
    assert report(rows.limit(0)).count() == 0


def test_a_missing_month_and_a_correction(spark):
    # Made-up reports: March is missing, and February was corrected later.
    rows = [(1, "Jan-2015", "Jan-2015", "Current", "2015-02-01"), (1, "Jan-2015", "Feb-2015", "Default", "2015-03-01"),
            (1, None, "Feb-2015", "Current", "2015-03-09"), (1, "Jan-2015", "Apr-2015", "Charged Off", "2015-05-01"), (2, "Jan-2015", "unknown", "Default", "2015-05-01")]
    reports = spark.createDataFrame(rows, "loan_number long, issue_d string, report_month string, loan_status string, received_at string").withColumn("out_prncp", F.lit(5.0))
    moves = servicing.roll_rates(reports).collect()
    assert [(str(r.from_month), r.from_status, r.to_status, r.loans, r.balance, r.roll_rate) for r in moves] == [("2015-01-01", "Current", "Current", 1, 5.0, 1.0)]
    curve = sorted((r.months_on_book, r.loans, r.defaults) for r in servicing.vintage_curves(reports).collect())
    assert curve == [(0, 2, 0), (1, 2, 0), (2, 2, 0), (3, 2, 1)]


def test_revenue_adds_up(spark, odd):
    for r in reconciliation.revenue_reconciliation_job(spark, odd).collect():
        assert r.source_revenue == pytest.approx(r.rejected_revenue + r.clean_revenue + r.resent_revenue)
        assert r.fact_revenue == pytest.approx(r.clean_revenue + r.resent_revenue + r.fanout_revenue)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_failure_counts_equal_those_of_the_flattened_sales(spark, request, folder):
    duck = request.getfixturevalue("duck001" if folder == "sf001" else "duck_odd")
    src = coffee.CoffeeSources.from_folder(spark, request.getfixturevalue(folder))
    assert_same_rows(coffee.fact_failures(src), duck, f"SELECT * FROM ({coffee.EXPECTATION_REPORT_SQL}) WHERE table_name = 'fact_sales_transactions'")


def test_drift_without_a_baseline_is_unknown(spark, odd):
    late = read_input(spark, odd, "loan_records").filter(F.col("issue_d").like("%2018"))
    rows = drift.application_drift(late).collect()
    assert rows and all(r.stability_index is None for r in rows)
