"""Purchases too far apart, and the return on finished loans."""

import datetime

import pytest
from pyspark.sql import functions as F

from strata.plans import returns, travel
from tests.comparison import assert_same_rows


def test_impossible_travel_matches_sql(spark, sf001, odd, duck001, duck_odd):
    assert_same_rows(travel.impossible_travel_job(spark, sf001), duck001, travel.IMPOSSIBLE_TRAVEL_SQL)
    assert_same_rows(travel.impossible_travel_job(spark, odd), duck_odd, travel.IMPOSSIBLE_TRAVEL_SQL)


def test_travel_over_midnight_and_to_the_nearest_place(spark):
    # Made-up sales: 1 is at home, 2 is 69 miles north or across the ocean, 3 has no coordinates.
    franchises = spark.createDataFrame([(1, 0.0, 0.0), (2, 1.0, 0.0), (2, 0.0, 90.0), (4, 0.0, 90.0), (3, None, 0.0)],
                                       "franchiseID long, latitude double, longitude double")
    at = lambda day, hour, minute=0: datetime.datetime(2024, 5, day, hour, minute)
    sales = [(7, 1, 1, at(1, 23, 50)), (7, 2, 2, at(2, 0, 10)), (7, 3, 3, at(2, 0, 20)), (7, 4, 4, at(2, 3)), (7, 5, 4, at(2, 3)),
             (8, 6, 1, at(1, 9)), (None, 7, 4, at(1, 9)), (9, 8, 1, at(1, 9)), (9, 9, 4, at(1, 9))]
    clean = spark.createDataFrame(sales, "customerID long, transactionID long, franchiseID long, dateTime timestamp_ntz")
    customers = spark.createDataFrame([(7,), (8,), (None,)], "customerID long")
    alerts = travel.impossible_travel(clean, customers, franchises).collect()
    assert [(r.customerID, r.previous_transactionID, r.transactionID) for r in alerts] == []
    slow = travel.impossible_travel(clean, customers, franchises, max_mph=100).collect()
    assert [(r.previous_transactionID, r.transactionID, round(r.miles), round(r.hours, 3)) for r in slow] == [(1, 2, 69, 0.333)]


def test_repayments_are_worth_the_investment(spark, sf001):
    loans = spark.read.parquet(f"{sf001}/loan_records.parquet").filter(F.col("loan_status").isin(returns.FINISHED)).toPandas()
    month = {m: i for i, m in enumerate("Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split())}

    def months(text):
        name, _, year = (text or "").partition("-")
        return 12 * int(year) + month[name] if name in month and len(year) == 4 and year.isdigit() else None

    got = {r.grade: r for r in returns.realised_return_job(spark, sf001).collect()}
    assert set(got) == set(loans.grade)
    for grade, rows in loans.groupby("grade"):
        n, invested, worth, rate = 0, 0.0, 0.0, (1 + got[grade].annual_return) ** (1 / 12)
        for paid, back, start, end in zip(rows.funded_amnt_inv, rows.total_pymnt_inv, map(months, rows.issue_d), map(months, rows.last_pymnt_d)):
            if paid > 0 and start is not None and (back == 0 or back > 0 and end is not None and end > start):
                n, invested = n + 1, invested + paid
                worth += sum(back / (end - start) / rate**k for k in range(1, end - start + 1)) if back else 0
        assert (got[grade].loans, got[grade].unusable_loans) == (n, len(rows) - n)
        assert got[grade].invested == pytest.approx(invested) and worth == pytest.approx(invested)


def test_losses_and_unusable_loans(spark):
    rows = [("A", "Default", 100.0, 0.0, "Jan-2015", None), ("B", "Fully Paid", 100.0, 110.0, "Jan-2015", "Feb-2015"),
            ("B", "Current", 100.0, 9.0, "Jan-2015", "Feb-2015"), ("C", "Charged Off", 100.0, 50.0, "Jan-2015", "Jan-2015"),
            ("C", "Fully Paid", None, 50.0, "Jan-2015", "Mar-2015")]
    loans = spark.createDataFrame(rows, "grade string, loan_status string, funded_amnt_inv double, total_pymnt_inv double, issue_d string, last_pymnt_d string")
    got = {r.grade: tuple(r)[1:] for r in returns.realised_return(loans).collect()}
    assert got["A"] == (1, 0, 100.0, 0.0, -1.0) and got["C"] == (0, 2, 0.0, 0.0, None)
    assert got["B"][:4] == (1, 0, 100.0, 110.0) and got["B"][4] == pytest.approx(1.1**12 - 1)
    assert returns.realised_return(loans.limit(0)).count() == 0
