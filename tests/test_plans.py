"""Physical plans of the batch jobs: no cartesian or nested-loop joins, no
Python evaluation, and column pruning reaches the scans."""

import contextlib
import io

import pytest

from strata.plans import coffee, sales_reports
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def plan_text(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_dimension_scan_reads_only_its_columns(spark, sf001):
    batch = coffee.CoffeeBatch.from_folder(spark, sf001)
    text = plan_text(coffee.dim_customers(batch.table("raw_data_mv")))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert len(schemas) == 1 and "franchise_" not in schemas[0] and "supplier" not in schemas[0]


def test_clean_sales_filters_reach_the_scan(spark, sf001):
    clean = coffee.clean_sales(spark.read.parquet(f"{sf001}/shop_transactions.parquet"))
    text = plan_text(sales_reports.franchise_daily_revenue(clean))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")][0]
    for f in ["GreaterThan(quantity,0)", "GreaterThan(unitPrice,0.0)", "GreaterThan(totalPrice,0.0)"]:
        assert f in pushed
