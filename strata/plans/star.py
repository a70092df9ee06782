"""The coffee star schema with keys that hold.

The dimensions have a row for every state of a customer, franchise or supplier,
and the fact a row for every copy that its joins made. Here each table has one row
per key and every key that is referred to exists, so joins neither lose nor
multiply sales.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.joins import sized_broadcast
from strata.operators.quality import foreign_key_audit, primary_key_audit
from strata.plans import coffee
from strata.sources.store import Warehouse

SCHEMA = "coffee_star"
EPOCH = datetime.datetime(1970, 1, 1)


def greatest_row(rows: DataFrame, key: str, first: Sequence[Column] = ()) -> DataFrame:
    """One whole row per ``key``: the greatest by ``first``, then column by column, NULL lowest."""
    best = F.max(F.struct(*[c.alias(f"_{i}") for i, c in enumerate(first)], *rows.columns))
    return rows.groupBy(F.col(key).alias("_key")).agg(best.alias("row")).select(*[f"row.{c}" for c in rows.columns])


def with_keys(dimension: DataFrame, key: str, used: DataFrame) -> DataFrame:
    """``dimension`` and a row with the key alone for each one in ``used`` that it lacks."""
    unknown = used.select(key).filter(F.col(key).isNotNull()).distinct().join(dimension.select(key), key, "left_anti")
    return dimension.unionByName(unknown, allowMissingColumns=True)


def build_star(warehouse: Warehouse, fact: DataFrame, customers: DataFrame, franchises: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Write dim_customers, dim_franchises, dim_suppliers, fact_sales and
    sales_set_aside in the schema coffee_star; return the sales with their partners.

    Of different sales with one transaction id the earliest stays (then the greatest),
    the others are set aside. Customers, franchises and suppliers that are referred to
    but unknown get a row that holds only the key. The written tables' keys are
    verified, and a broken one fails the job.
    """
    def write(name: str, rows: DataFrame) -> DataFrame:
        return warehouse.replace(rows, f"{SCHEMA}.{name}")

    until_epoch = F.timestamp_diff("MICROSECOND", F.col("dateTime"), F.lit(EPOCH).cast("timestamp_ntz"))
    sales = write("fact_sales", greatest_row(fact, "transactionID", [until_epoch]))
    stays = F.struct(*[F.col(f"kept.{c}") for c in fact.columns])
    # Most sales are the one that stays, so repeats are only sought among the others.
    write("sales_set_aside", fact.alias("sale").join(sales.alias("kept"), F.expr("sale.transactionID = kept.transactionID"))
          .filter(~F.struct(*[F.col(f"sale.{c}") for c in fact.columns]).eqNullSafe(stays)).select("sale.*").distinct())
    dim_customers = write("dim_customers", with_keys(greatest_row(customers, "customerID"), "customerID", sales))
    dim_franchises = write("dim_franchises", with_keys(greatest_row(franchises, "franchiseID"), "franchiseID", sales))
    dim_suppliers = write("dim_suppliers", with_keys(greatest_row(suppliers, "supplierID"), "supplierID", dim_franchises))

    tables = [(sales, "transactionID"), (dim_customers, "customerID"), (dim_franchises, "franchiseID"), (dim_suppliers, "supplierID")]
    broken = [primary_key_audit(table, key, key).select("table_name", "key_value") for table, key in tables]
    broken += [foreign_key_audit(child, parent, key, key).select("relation", "key_value")
               for (child, _), (parent, key) in [(tables[0], tables[1]), (tables[0], tables[2]), (tables[2], tables[3])]]
    for keys in broken:
        if example := keys.first():
            raise ValueError(f"Key {example[0]} doesn't hold, for example for {example[1]}")

    places = dim_franchises.select("franchiseID", "franchise_name", "supplierID").join(
        sized_broadcast(dim_suppliers.select("supplierID", "supplier_name", "approved")), "supplierID", "left")
    return (sales.join(dim_customers.select("customerID", "customer_state"), "customerID", "left")
            .join(sized_broadcast(places), "franchiseID", "left")
            .select(*fact.columns, "customer_state", "franchise_name", "supplierID", "supplier_name", "approved"))


def star_job(spark: SparkSession, folder: str) -> DataFrame:
    batch = coffee.CoffeeBatch.from_folder(spark, folder, label="star", materialize=False)
    # Joins only repeat sales, and repeats count once, so the fact is taken before them.
    fact = coffee.fact_sales(coffee.trade_sale_ids(batch.src.transactions))
    return build_star(batch.wh, fact, *[batch.table(f"dim_{name}") for name in ("customers", "franchises", "suppliers")])


# -- reference SQL (DuckDB dialect) ----------------------------------------------
def _greatest(sql: str, key: str, columns: Sequence[str], first: str = "") -> str:
    order = first + ", ".join(f"{c} DESC NULLS LAST" for c in columns)
    return f"(SELECT * FROM ({sql}) QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1)"


STAR_SQL = f"""
SELECT s.*, customer_state, franchise_name, f.supplierID, supplier_name, approved
FROM {_greatest(coffee.FACT_SQL, "transactionID", coffee.FACT_COLUMNS, "dateTime, ")} s
LEFT JOIN {_greatest(coffee.DIM_CUSTOMERS_SQL, "customerID", coffee.CUSTOMER_COLUMNS)} c ON c.customerID = s.customerID
LEFT JOIN {_greatest(coffee.DIM_FRANCHISES_SQL, "franchiseID", coffee.FRANCHISE_COLUMNS)} f ON f.franchiseID = s.franchiseID
LEFT JOIN {_greatest(coffee.DIM_SUPPLIERS_SQL, "supplierID", [*coffee.SUPPLIER_COLUMNS, "ingredient_type"])} p ON p.supplierID = f.supplierID
"""
