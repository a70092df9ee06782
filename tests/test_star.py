"""The star schema whose keys hold."""

import datetime

from strata.plans import coffee, star
from strata.sources.store import Warehouse
from tests.comparison import assert_same_rows


def test_star_matches_sql(spark, sf001, odd, duck001, duck_odd):
    assert_same_rows(star.star_job(spark, sf001), duck001, star.STAR_SQL)
    assert_same_rows(star.star_job(spark, odd), duck_odd, star.STAR_SQL)


def test_resent_and_clashing_sales_and_unknown_partners(spark):
    def sale(number, franchise, customer, hour, product):
        return (number, franchise, customer, datetime.datetime(2024, 5, 1, hour), product, 2, 1.5, 3.0, "visa", 1, "SmallPurchase")

    # Made-up sales: 1 was sent twice, 2 names two different sales, 3 has no customer.
    rows = [sale(1, 10, 20, 9, "tea")] * 2 + [sale(2, 10, 21, 9, "tea"), sale(2, 10, 20, 8, "pie"), sale(2, 10, 20, 8, None), sale(3, 11, None, 9, "tea")]
    fact = spark.createDataFrame(rows, "transactionID long, franchiseID long, customerID long, dateTime timestamp_ntz, product string, "
                                       "quantity int, unitPrice double, totalPrice double, paymentMethod string, cardNumber long, QuantityClass string")
    customers = spark.createDataFrame([(20, "Ohio"), (20, "Utah")], "customerID long, customer_state string")
    franchises = spark.createDataFrame([(10, 30, "North")], "franchiseID long, supplierID long, franchise_name string")
    suppliers = spark.createDataFrame([], "supplierID long, supplier_name string, approved string")
    warehouse = Warehouse.fresh(spark, "star-test")
    got = {r.transactionID: r for r in star.build_star(warehouse, fact, customers, franchises, suppliers).collect()}
    assert sorted(got) == [1, 2, 3]
    assert (got[2].product, got[2].customer_state, got[2].supplierID, got[2].supplier_name) == ("pie", "Utah", 30, None)
    assert (got[3].customerID, got[3].franchise_name) == (None, None)

    def keys(table, key):
        return sorted(r[key] for r in warehouse.read(f"{star.SCHEMA}.{table}").collect())

    assert keys("sales_set_aside", "transactionID") == [2, 2]
    assert (keys("dim_customers", "customerID"), keys("dim_franchises", "franchiseID"), keys("dim_suppliers", "supplierID")) == ([20], [10, 11], [30])
    assert list(fact.columns) == coffee.FACT_COLUMNS


def test_only_other_sales_are_searched_for_repeats(spark, odd, monkeypatch):
    plans, replace = {}, Warehouse.replace
    def noted(self, df, table):
        plans[table] = df._jdf.queryExecution().optimizedPlan().toString()
        return replace(self, df, table)
    monkeypatch.setattr(Warehouse, "replace", noted)
    star.star_job(spark, odd)
    above, _, below = plans["coffee_star.sales_set_aside"].partition("Join Inner")
    assert "Aggregate" in above and "Aggregate" not in below
