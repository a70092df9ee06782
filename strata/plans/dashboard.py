"""Coffee-shop dashboard: three datasets over the published silver tables and
the widgets that aggregate them.

Datasets are plain inner joins that keep the join key once. Widgets take an
optional slice (products, customer states); with no slice every row counts,
NULLs included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.frames import slice_filter
from strata.plans import coffee
from strata.plans.coffee import CUSTOMER_COLUMNS, FACT_COLUMNS, FRANCHISE_COLUMNS, SUPPLIER_COLUMNS


def customer_sales(customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Every sale with every matching customer row, on customerID."""
    return customers.join(fact, "customerID").select(
        *CUSTOMER_COLUMNS, *[c for c in FACT_COLUMNS if c != "customerID"]
    )


def franchise_suppliers(franchises: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Franchise rows with their supplier rows, on supplierID."""
    return franchises.join(suppliers, "supplierID").select(
        "supplierID", *[c for c in FRANCHISE_COLUMNS if c != "supplierID"],
        *SUPPLIER_COLUMNS[1:], "ingredient_type",
    )


def franchise_sales(franchises: DataFrame, fact: DataFrame) -> DataFrame:
    """Every sale with every matching franchise row, on franchiseID. The
    planner broadcasts the franchises by their size in bytes."""
    return fact.join(franchises, "franchiseID").select(
        *FRANCHISE_COLUMNS, *[c for c in FACT_COLUMNS if c != "franchiseID"]
    )


def transactions_by_franchise(dataset: DataFrame, products: Sequence[str] | None = None) -> DataFrame:
    """Distinct transactions per franchise name (shared names merge)."""
    rows = slice_filter(dataset, "product", products)
    return rows.groupBy("franchise_name").agg(
        F.count_distinct("transactionID").alias("distinct_transactions")
    )


def transactions_by_quantity(dataset: DataFrame) -> DataFrame:
    return dataset.groupBy("quantity").agg(
        F.count_distinct("transactionID").alias("distinct_transactions")
    )


def suppliers_by_franchise(dataset: DataFrame) -> DataFrame:
    return dataset.groupBy("franchise_name").agg(
        F.count_distinct("supplierID").alias("distinct_suppliers")
    )


def ingredients_by_country(dataset: DataFrame) -> DataFrame:
    return dataset.groupBy("franchise_country").agg(
        F.count_distinct("ingredient").alias("distinct_ingredients")
    )


def quantity_by_class(dataset: DataFrame, states: Sequence[str] | None = None) -> DataFrame:
    """Units per purchase class; a sale joined to two customer versions
    counts twice."""
    rows = slice_filter(dataset, "customer_state", states)
    return rows.groupBy("QuantityClass").agg(F.sum("quantity").cast("bigint").alias("sum_quantity"))


def supplier_points(dataset: DataFrame) -> DataFrame:
    """Map layer: approval and supplier coordinates, one per dataset row."""
    return dataset.select("approved", "supplier_latitude", "supplier_longitude")


# -- jobs over an input folder -------------------------------------------------
def _batch(spark: SparkSession, folder: str) -> coffee.CoffeeBatch:
    return coffee.CoffeeBatch.from_folder(spark, folder, label="dashboard", materialize=False)


def customer_sales_dataset(spark: SparkSession, folder: str) -> DataFrame:
    b = _batch(spark, folder)
    return customer_sales(b.table("dim_customers"), b.table("fact_sales_transactions"))


def franchise_suppliers_dataset(spark: SparkSession, folder: str) -> DataFrame:
    b = _batch(spark, folder)
    return franchise_suppliers(b.table("dim_franchises"), b.table("dim_suppliers"))


def franchise_sales_dataset(spark: SparkSession, folder: str) -> DataFrame:
    b = _batch(spark, folder)
    return franchise_sales(b.table("dim_franchises"), b.table("fact_sales_transactions"))


def transactions_by_franchise_widget(spark: SparkSession, folder: str) -> DataFrame:
    return transactions_by_franchise(franchise_sales_dataset(spark, folder))


def transactions_by_quantity_widget(spark: SparkSession, folder: str) -> DataFrame:
    return transactions_by_quantity(customer_sales_dataset(spark, folder))


def suppliers_by_franchise_widget(spark: SparkSession, folder: str) -> DataFrame:
    return suppliers_by_franchise(franchise_suppliers_dataset(spark, folder))


def ingredients_by_country_widget(spark: SparkSession, folder: str) -> DataFrame:
    return ingredients_by_country(franchise_suppliers_dataset(spark, folder))


def quantity_by_class_widget(spark: SparkSession, folder: str) -> DataFrame:
    return quantity_by_class(customer_sales_dataset(spark, folder))


def supplier_points_layer(spark: SparkSession, folder: str) -> DataFrame:
    return supplier_points(franchise_suppliers_dataset(spark, folder))


# -- reference SQL (DuckDB dialect) -----------------------------------------
CUSTOMER_SALES_SQL = f"""
WITH c AS ({coffee.DIM_CUSTOMERS_SQL}), f AS ({coffee.FACT_SQL})
SELECT c.*, f.transactionID, f.franchiseID, f.dateTime, f.product, f.quantity, f.unitPrice,
       f.totalPrice, f.paymentMethod, f.cardNumber, f.QuantityClass
FROM c JOIN f ON c.customerID = f.customerID
"""

FRANCHISE_SUPPLIERS_SQL = f"""
WITH f AS ({coffee.DIM_FRANCHISES_SQL}), s AS ({coffee.DIM_SUPPLIERS_SQL})
SELECT f.supplierID, f.franchiseID, f.franchise_name, f.franchise_city, f.franchise_size,
       f.franchise_district, f.franchise_zipcode, f.franchise_country, f.franchise_longitude,
       f.franchise_latitude, s.supplier_name, s.ingredient, s.approved, s.supplier_city,
       s.supplier_district, s.supplier_size, s.supplier_continent, s.supplier_longitude,
       s.supplier_latitude, s.ingredient_type
FROM f JOIN s ON f.supplierID = s.supplierID
"""

FRANCHISE_SALES_SQL = f"""
WITH f AS ({coffee.DIM_FRANCHISES_SQL}), t AS ({coffee.FACT_SQL})
SELECT f.*, t.transactionID, t.customerID, t.dateTime, t.product, t.quantity, t.unitPrice,
       t.totalPrice, t.paymentMethod, t.cardNumber, t.QuantityClass
FROM f JOIN t ON f.franchiseID = t.franchiseID
"""

TRANSACTIONS_BY_FRANCHISE_SQL = f"""
SELECT franchise_name, count(DISTINCT transactionID) AS distinct_transactions
FROM ({FRANCHISE_SALES_SQL}) GROUP BY franchise_name
"""

TRANSACTIONS_BY_QUANTITY_SQL = f"""
SELECT quantity, count(DISTINCT transactionID) AS distinct_transactions
FROM ({CUSTOMER_SALES_SQL}) GROUP BY quantity
"""

SUPPLIERS_BY_FRANCHISE_SQL = f"""
SELECT franchise_name, count(DISTINCT supplierID) AS distinct_suppliers
FROM ({FRANCHISE_SUPPLIERS_SQL}) GROUP BY franchise_name
"""

INGREDIENTS_BY_COUNTRY_SQL = f"""
SELECT franchise_country, count(DISTINCT ingredient) AS distinct_ingredients
FROM ({FRANCHISE_SUPPLIERS_SQL}) GROUP BY franchise_country
"""

QUANTITY_BY_CLASS_SQL = f"""
SELECT QuantityClass, CAST(sum(quantity) AS BIGINT) AS sum_quantity
FROM ({CUSTOMER_SALES_SQL}) GROUP BY QuantityClass
"""

SUPPLIER_POINTS_SQL = f"""
SELECT approved, supplier_latitude, supplier_longitude FROM ({FRANCHISE_SUPPLIERS_SQL})
"""
