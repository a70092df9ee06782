"""Lending marts from dimensions and facts that arrive as separate streams.

``strata.streaming.lending`` projects all its marts from one stored table. Here
the four dimensions and the fact are streams of their own, fed by different jobs.
Partners may arrive in different runs, in any order and however far apart, so the
marts are stream-stream joins. A row without its partner waits in the join's
state, and leaves it as a mart row in the run that brings the partner.

No watermark can bound a wait without end, so the state grows with the
tables. It lies in RocksDB, spread over the shuffle partitions of the first run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from strata.plans import lending
from strata.sources.store import Warehouse

_TEXT, _DATE, _NUMBER = T.StringType(), T.DateType(), T.DoubleType()


def _schema(keys: list[str], columns: list[str], kind: T.DataType) -> T.StructType:
    return T.StructType([*(T.StructField(c, _TEXT) for c in keys), *(T.StructField(c, kind) for c in columns)])


#: The tables that arrive as streams.
ARRIVING = {
    "silver_dim_loans": _schema(["loan_id"], lending.LOAN_ATTRIBUTES, _TEXT),
    "silver_dim_employees": _schema(["emp_id"], lending.EMPLOYEE_ATTRIBUTES, _TEXT),
    "silver_dim_credit": _schema(["credit_id"], lending.CREDIT_ATTRIBUTES, _TEXT),
    "silver_dim_time": _schema(["date_id"], lending.TIME_ATTRIBUTES, _DATE),
    "silver_fact_loan_activity": _schema(["loan_activity_id", *lending.KEY_NAMES], lending.MEASURES, _NUMBER),
}


def receive(warehouse: Warehouse, table: str, rows: DataFrame) -> None:
    """Append newly arrived ``rows`` to one of the arriving tables, by column name."""
    warehouse.append(rows.select(*[rows[f.name].cast(f.dataType) for f in ARRIVING[table].fields]), f"{lending.SCHEMA}.{table}")


def joined_marts(loans: DataFrame, employees: DataFrame, credit: DataFrame, time: DataFrame, fact: DataFrame) -> dict[str, DataFrame]:
    """The five marts as joins through the fact, on tables or streams."""
    return {
        "gold_employee_loans": lending.employee_loans(employees, fact, loans),
        "gold_employee_credit_info": lending.employee_credit(employees, fact, credit),
        "gold_loans_and_activity_info": lending.loan_activity(loans, fact),
        "gold_employee_loan_activity": lending.employee_activity(employees, fact),
        "gold_employee_employee_time_and_loan_activity": lending.employee_time_activity(time, fact, employees),
    }


def update_marts(warehouse: Warehouse, marts: list[str] | None = None) -> None:
    """One run over what has arrived since the last one: each of ``marts`` (all
    five by default) gains the rows whose last partner is new, each once.

    Rows are never changed or repeated, and a stopped run goes on where it stopped. Tables of
    which nothing has arrived yet count as empty.
    """
    for table, schema in ARRIVING.items():
        warehouse.create_empty(f"{lending.SCHEMA}.{table}", schema)
    streams = [warehouse.stream(f"{lending.SCHEMA}.{table}", schema) for table, schema in ARRIVING.items()]
    wanted = joined_marts(*streams)
    warehouse.run_streams([(wanted[m], f"{lending.SCHEMA}.{m}", "arrivals") for m in marts or wanted])
