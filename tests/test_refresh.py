"""Lending marts from separate streams, and refreshing a warehouse in use."""

from pyspark.sql import functions as F

from strata.plans import lending
from strata.sources.store import Warehouse
from strata.streaming import marts
from tests.comparison import rows_of_spark

MART = "gold_employee_employee_time_and_loan_activity"


def test_marts_wait_for_partners_and_take_each_row_once(spark, odd):
    batch = lending.LendingBatch(lending.read_loan_records(spark, odd).limit(60), Warehouse.fresh(spark, "marts-source"), materialize=False)
    tables = {name: batch.table(name) for name in marts.ARRIVING}
    names = [MART, "gold_employee_loans"]
    stored = lambda wh: {m: rows_of_spark(wh.read(f"lending.{m}")) for m in names}
    # Partners of a row come in different runs: first facts and loans, then half of the employees, then the rest.
    half = F.pmod(F.xxhash64("emp_id"), F.lit(2)) == 0
    employees, time = tables["silver_dim_employees"], tables["silver_dim_time"]
    runs = [{"silver_fact_loan_activity": tables["silver_fact_loan_activity"], "silver_dim_loans": tables["silver_dim_loans"]},
            {"silver_dim_employees": employees.filter(half)}, {"silver_dim_time": time}, {}, {"silver_dim_employees": employees.filter(~half)}]
    wh, counts = Warehouse.fresh(spark, "marts"), []
    for arrived in runs:
        for name, rows in arrived.items():
            marts.receive(wh, name, rows)
        marts.update_marts(Warehouse(spark, wh.root), names)  # opened anew, as after a stop
        counts.append(tuple(wh.read(f"lending.{m}").count() for m in names))
    some = employees.filter(half).count()
    assert 0 < some < 60 and counts == [(0, 0), (0, some), (some, some), (some, some), (60, 60)]
    expected = marts.joined_marts(*tables.values())
    assert stored(wh) == {m: rows_of_spark(expected[m]) for m in names}
