"""History, merged persons, retention and lifetime value of customers."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from strata.operators.runs import run_starts
from strata.plans import coffee, customers
from strata.plans.identity import identity_clusters
from strata.sources.store import read_input
from tests.comparison import assert_same_rows, rows_of_spark


@pytest.mark.parametrize("folder, tables", [("sf001", "duck001"), ("odd", "duck_odd")])
def test_history_and_purge_match_sql(spark, request, folder, tables):
    path, duck = request.getfixturevalue(folder), request.getfixturevalue(tables)
    assert_same_rows(customers.customer_history_table(spark, path), duck, customers.CUSTOMER_HISTORY_SQL)
    assert_same_rows(customers.purge_job(spark, path), duck, customers.PURGE_SQL)


def test_runs_that_return_and_cross_months(spark):
    # Made-up states of two keys; key 1 stays in A over several months and comes back to it.
    days = [(1, "2024-01-05", "A"), (1, "2024-02-01", "A"), (1, "2024-03-09", "A"), (1, "2024-03-10", "B"), (1, "2024-05-01", "B"),
            (1, "2024-06-01", "A"), (2, "2024-01-01", "A")]
    rows = spark.createDataFrame([(k, dt.date.fromisoformat(d), s) for k, d, s in days], "k int, day date, state string")
    got = sorted((r.k, str(r.day), r.state, str(r.valid_to)) for r in run_starts(rows, "k", "day", ["state"]).collect())
    assert got == [(1, "2024-01-05", "A", "2024-03-10"), (1, "2024-03-10", "B", "2024-06-01"), (1, "2024-06-01", "A", "None"), (2, "2024-01-01", "A", "None")]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_merged_persons_against_plain_python(spark, request, folder):
    path = request.getfixturevalue(folder)
    records, clean = read_input(spark, path, "shop_customers"), coffee.clean_sales(read_input(spark, path, "shop_transactions"))
    persons, sales, by_id = defaultdict(set), defaultdict(lambda: [None, 0, 0.0]), defaultdict(set)
    for r in identity_clusters(records).collect():
        persons[r.cluster_id].add(r.customerID)
    for r in clean.select("customerID", "dateTime", "totalPrice").collect():
        s = sales[r.customerID]
        s[:] = [max(s[0] or r.dateTime, r.dateTime), s[1] + 1, s[2] + r.totalPrice]
    for r in records.collect():
        by_id[r.customerID].add(tuple(r)[1:])
    low = lambda x: (x is not None, x if x is not None else 0)
    want = {}
    for person, ids in persons.items():
        best = max(((low(sales[i][0] if i in sales else None), -row.count(None), i, tuple((v is not None, (v or "").encode()) for v in row), row)
                    for i in ids for row in by_id[i]), key=lambda x: x[:4])
        want[person] = (sorted(ids), best[4], sum(sales[i][1] for i in ids if i in sales), round(sum(sales[i][2] for i in ids if i in sales), 2))
    merged = customers.merged_customers(records.union(records.limit(50)).orderBy(F.rand(1)), clean)
    assert {r[0]: (r[1], tuple(r)[2:13], r[13], round(r[14], 2)) for r in merged.collect()} == want


def test_second_purge_changes_nothing(spark, odd):
    records, sales = read_input(spark, odd, "shop_customers"), coffee.trade_sale_ids(read_input(spark, odd, "shop_transactions"))
    once = customers.purge_personal_data(records, sales)
    twice = customers.purge_personal_data(*once)
    for before, after in zip(once, twice):
        assert before.columns == after.columns and rows_of_spark(before) == rows_of_spark(after)
    kept = [c for c in sales.columns if c != "cardNumber"]
    assert rows_of_spark(once[1].select(kept)) == rows_of_spark(sales.select(kept))
    blanked = once[1].filter("cardNumber IS NULL").count() - sales.filter("cardNumber IS NULL").count()
    expired = once[0].filter("purged").select("customerID").distinct()
    assert blanked >= sales.filter("cardNumber IS NOT NULL").join(expired, "customerID").count() > 0
    assert customers.purge_personal_data(records, sales.limit(0))[0].filter("NOT purged").count() == 0


def test_lifetime_value_beats_the_average_a_year_back(spark, sf001):
    rows = customers.lifetime_value_job(spark, sf001).collect()
    assert all(r.projected_spend >= 0 for r in rows)
    tested = [r for r in rows if r.backtest_actual is not None]
    assert len(tested) > 1000 and all(r.backtest_projection >= 0 for r in tested)
    mean = sum(r.backtest_actual for r in tested) / len(tested)
    error = sum(abs(r.backtest_projection - r.backtest_actual) for r in tested)
    assert error < 0.85 * sum(abs(mean - r.backtest_actual) for r in tested)
    assert 0.85 < sum(r.backtest_projection for r in tested) / (mean * len(tested)) < 1.15


def test_lifetime_value_of_no_sales(spark, odd):
    none = coffee.clean_sales(read_input(spark, odd, "shop_transactions")).limit(0)
    assert customers.lifetime_value(none).count() == 0
