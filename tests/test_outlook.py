"""Chance of default of open loans."""

import pytest
from pyspark.sql import functions as F

from strata.plans import outlook
from strata.sources.store import read_input
from tests.comparison import rows_of_spark
from tests.conftest import data_dir

SCHEMA = "loan_number long, issue_d string, report_month string, loan_status string, out_prncp double, received_at string"


def test_outlook_holds_a_year_back(spark):
    seen = outlook.default_outlook_job(spark, data_dir("sf0.1")).toPandas()
    assert not seen.duplicated(["as_of", "loan_number"]).any() and seen.default_probability.between(0, 1).all()
    past = seen[seen.defaulted.notna()]
    failed = past.defaulted.astype(bool)
    assert past.as_of.nunique() == 1 and seen.as_of.nunique() == 2
    assert past.default_probability.sum() == pytest.approx(failed.sum(), rel=0.2)
    ranks = past.default_probability.rank()
    area = (ranks[failed].sum() - failed.sum() * (failed.sum() + 1) / 2) / (failed.sum() * (~failed).sum())
    assert area >= 0.6


def test_outlook_uses_only_what_was_known(spark):
    # Made-up reports of 40 loans over four years; every fourth defaults in the month after it was late.
    def status(loan, month):
        late = 6 + loan % 36
        return "Current" if loan % 4 or month < late else "Late (31-120 days)" if month == late else "Default"

    rows = [(loan, None, f"{['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'][m % 12]}-{2014 + m // 12}",
             status(loan, m), 10.0, "2019-01-01") for loan in range(40) for m in range(48)]
    reports = spark.createDataFrame(rows, SCHEMA)
    seen = outlook.default_outlook(reports)
    past = {r.loan_number: r for r in seen.collect() if str(r.as_of) == "2016-12-01"}
    open_then = [loan for loan in range(40) if status(loan, 35) != "Default"]
    assert sorted(past) == open_then
    assert all(past[loan].defaulted == any(status(loan, m) == "Default" for m in range(36, 48)) for loan in open_then)
    later = F.to_date("report_month", "MMM-yyyy") > "2016-12-01"
    changed = outlook.default_outlook(reports.withColumn("loan_status", F.when(later, "Default").otherwise(F.col("loan_status"))))
    chances = {r.loan_number: r.default_probability for r in changed.collect() if str(r.as_of) == "2016-12-01"}
    assert chances == {loan: pytest.approx(r.default_probability) for loan, r in past.items()}


def test_outlook_ignores_order_and_repeats(spark, odd):
    reports = read_input(spark, odd, "loan_status_reports")
    mixed = reports.union(reports.limit(300)).orderBy(F.rand(3)).repartition(5)
    assert rows_of_spark(outlook.default_outlook(mixed)) == rows_of_spark(outlook.default_outlook(reports))
    assert outlook.default_outlook(reports.limit(0)).count() == 0
