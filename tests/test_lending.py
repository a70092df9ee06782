import pytest
from pyspark.sql import functions as F

from strata.plans import lending
from tests.comparison import assert_same_rows, rows_of_spark


@pytest.fixture(scope="module")
def batch(spark, sf001):
    return lending.LendingBatch.from_folder(spark, sf001)


@pytest.mark.parametrize(
    "table, key",
    [
        ("silver_dim_loans", "loan_id"),
        ("silver_dim_employees", "emp_id"),
        ("silver_dim_credit", "credit_id"),
        ("silver_dim_time", "date_id"),
    ],
)
def test_dimension_attributes(batch, duck001, table, key):
    df = batch.table(table)
    attrs = [c for c in df.columns if c != key]
    assert_same_rows(df.select(attrs), duck001, lending.attributes_sql(attrs))


def test_fact_measures(batch, duck001):
    df = batch.table("silver_fact_loan_activity")
    assert df.columns == lending.FACT_COLUMNS
    assert_same_rows(df.select(lending.MEASURES), duck001, lending.attributes_sql(lending.MEASURES))


def test_keys_distinct_per_record_and_name(batch, sf001, spark):
    keyed = batch.table("silver_unique_ids")
    n = spark.read.parquet(f"{sf001}/loan_records.parquet").count()
    assert keyed.count() == n
    for k in lending.KEY_NAMES:
        assert keyed.select(k).distinct().count() == n
        assert keyed.filter(F.col(k).isNull()).count() == 0
    fact = batch.table("silver_fact_loan_activity")
    assert fact.select("loan_activity_id").distinct().count() == n
    assert keyed.select(F.explode(F.array(*lending.KEY_NAMES))).distinct().count() == 4 * n


def test_marts_by_projection_equal_marts_by_join(batch):
    loans, emps = batch.table("silver_dim_loans"), batch.table("silver_dim_employees")
    credit, time = batch.table("silver_dim_credit"), batch.table("silver_dim_time")
    fact = batch.table("silver_fact_loan_activity")
    joined = {
        "gold_employee_loans": lending.employee_loans(emps, fact, loans),
        "gold_employee_credit_info": lending.employee_credit(emps, fact, credit),
        "gold_loans_and_activity_info": lending.loan_activity(loans, fact),
        "gold_employee_loan_activity": lending.employee_activity(emps, fact),
        "gold_employee_employee_time_and_loan_activity": lending.employee_time_activity(time, fact, emps),
    }
    for name, df in joined.items():
        stored = batch.table(name)
        assert stored.columns == df.columns == lending.MART_TABLES[name]
        assert rows_of_spark(stored) == rows_of_spark(df), name
