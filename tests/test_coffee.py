import pytest

from strata.plans import coffee
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def batch(spark, sf001):
    return coffee.CoffeeBatch.from_folder(spark, sf001)


@pytest.mark.parametrize(
    "table, sql",
    [
        ("raw_data_mv", coffee.FLATTEN_SQL),
        ("dim_customers", coffee.DIM_CUSTOMERS_SQL),
        ("dim_suppliers", coffee.DIM_SUPPLIERS_SQL),
        ("dim_franchises", coffee.DIM_FRANCHISES_SQL),
        ("fact_sales_transactions", coffee.FACT_SQL),
        ("supplier_franchise_proximity", coffee.PROXIMITY_SQL),
        ("customer_class", coffee.CUSTOMER_CLASS_SQL),
    ],
)
def test_tables_match_reference_sql(batch, duck001, table, sql):
    assert_same_rows(batch.table(table), duck001, sql, digits=4)


def test_columns_in_published_order(batch):
    assert batch.table("raw_data_mv").columns == coffee.FLAT_COLUMNS
    assert batch.table("fact_sales_transactions").columns == coffee.FACT_COLUMNS
    assert batch.table("dim_customers").columns == coffee.CUSTOMER_COLUMNS
    assert batch.table("dim_suppliers").columns == coffee.SUPPLIER_COLUMNS + ["ingredient_type"]


def test_fact_failure_counts(batch, duck001):
    counts = batch.fact_failure_counts()
    report = {
        r[1]: r[3]
        for r in duck001.sql(coffee.EXPECTATION_REPORT_SQL).fetchall()
        if r[0] == "fact_sales_transactions"
    }
    assert counts == report


def test_expectation_report(spark, sf001, duck001):
    bronze = coffee.flatten_sales(coffee.CoffeeSources.from_folder(spark, sf001))
    assert_same_rows(coffee.expectation_report(bronze), duck001, coffee.EXPECTATION_REPORT_SQL)


def test_quarantine_and_fact_partition_bronze(batch, duck001):
    q = coffee.fact_quarantine(batch.table("raw_data_mv"))
    assert_same_rows(q, duck001, coffee.QUARANTINE_SQL)
    assert q.count() + batch.table("fact_sales_transactions").count() == batch.table("raw_data_mv").count()


def test_sales_with_customers(batch, duck001):
    df = coffee.sales_with_customers(batch.table("fact_sales_transactions"), batch.table("dim_customers"))
    assert_same_rows(df, duck001, coffee.SALES_WITH_CUSTOMERS_SQL)


def test_clean_sales(spark, sf001, duck001):
    df = coffee.clean_sales(spark.read.parquet(f"{sf001}/shop_transactions.parquet"))
    assert_same_rows(df, duck001, coffee.CLEAN_SALES_SQL)


def test_customer_class_gathers_only_distinct_values(spark):
    """Made-up sales: a class takes one row per product, customer and name, not one per sale or a set per customer."""
    rows = [(k, 1, k % 3, None, ["tea", "cake", None][k % 3], [5, 30, None][k % 2], 1.0, 2.5, "card", 7) for k in range(12)]
    types = "transactionID long, franchiseID long, customerID long, dateTime timestamp_ntz, product string, quantity int, unitPrice double, totalPrice double, paymentMethod string, cardNumber long"
    fact = coffee.with_quantity_class(spark.createDataFrame(rows, types))
    names = ["first_name", "last_name", *[c for c in coffee.CUSTOMER_COLUMNS if c not in ("customerID", "first_name", "last_name")]]
    people = [(0, "A", "B"), (0, "A", "B"), (1, "A", "B"), (2, "C", "D")]
    customers = spark.createDataFrame([(k, a, b, *["x"] * (len(names) - 2)) for k, a, b in people], f"customerID long, {', '.join(f'{c} string' for c in names)}")
    classes = coffee.customer_class(fact, customers)
    found = {r.QuantityClass: tuple(r)[1:] for r in classes.collect()}
    assert found == {c: (20.0, 8, 3, ["A B", "C D"], "tea") for c in ("SmallPurchase", "MediumPurchase")}
    plan = classes._jdf.queryExecution().sparkPlan().toString()
    assert "collect_set" not in plan and "distinct" not in plan
