"""Coffee-shop domain: raw sources → flattened sales → star schema → marts.

Sources: sales lines (transactions), customer master records, franchise shops
and ingredient suppliers. The sales source carries the transaction id and the
customer id under each other's names; flattening trades them back.

Every builder here is a pure function from DataFrames to a DataFrame, so the
same definition serves a batch run and a stream (the streaming jobs in
``strata.streaming.coffee`` call them on streaming frames).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.functions.geo import great_circle_miles
from strata.functions.keys import full_name
from strata.functions.labels import Band, band, equality_flag, pattern_label, recode
from strata.operators.frames import (
    distinct_rows, drop_incomplete, prefix_columns, rename_columns, spread, swap_columns,
)
from strata.operators.joins import sized_broadcast
from strata.operators.quality import Expectation, expect_or_drop, expectation_counts, quarantine
from strata.sources.store import Warehouse, read_input

SCHEMA = "coffee"

SALES_COLUMNS = [
    "transactionID", "customerID", "franchiseID", "dateTime", "product", "quantity",
    "unitPrice", "totalPrice", "paymentMethod", "cardNumber",
]
CUSTOMER_RENAMES = {
    "city": "customer_city", "state": "customer_state", "country": "customer_country",
    "continent": "customer_continent", "postal_zip_code": "customer_zipcode",
}
SUPPLIER_PREFIXED = ["name", "continent", "city", "district", "size", "longitude", "latitude"]

FLAT_COLUMNS = SALES_COLUMNS + [
    "first_name", "last_name", "email_address", "phone_number", "address", "customer_city",
    "customer_state", "customer_country", "customer_continent", "customer_zipcode", "gender",
    "supplierID", "franchise_name", "franchise_city", "franchise_district", "franchise_zipcode",
    "franchise_country", "franchise_size", "franchise_longitude", "franchise_latitude",
    "supplier_name", "ingredient", "supplier_continent", "supplier_city", "supplier_district",
    "supplier_size", "supplier_longitude", "supplier_latitude", "approved",
]
CUSTOMER_COLUMNS = [
    "customerID", "first_name", "last_name", "email_address", "address", "phone_number",
    "customer_city", "customer_state", "customer_country", "customer_continent",
    "customer_zipcode", "gender",
]
SUPPLIER_COLUMNS = [
    "supplierID", "supplier_name", "ingredient", "approved", "supplier_city", "supplier_district",
    "supplier_size", "supplier_continent", "supplier_longitude", "supplier_latitude",
]
FRANCHISE_COLUMNS = [
    "franchiseID", "supplierID", "franchise_name", "franchise_city", "franchise_size",
    "franchise_district", "franchise_zipcode", "franchise_country", "franchise_longitude",
    "franchise_latitude",
]
FACT_COLUMNS = [
    "transactionID", "franchiseID", "customerID", "dateTime", "product", "quantity", "unitPrice",
    "totalPrice", "paymentMethod", "cardNumber", "QuantityClass",
]

# Labelling rules of the silver tables.
# gender: exactly these spellings mean male, everything else (NULL too) is F.
GENDER_CODES = {"male": "M", "Male": "M"}
# supplier_size: exact codes, anything else is the largest class.
SUPPLIER_SIZES = {"L": "Large", "M": "Medium", "S": "Small", "XL": "Extra Large"}
SUPPLIER_SIZE_DEFAULT = "ExtraExtraLarge"
# approved: exact codes, anything else passes unchanged.
APPROVAL_CODES = {"No": "N", "Yes": "Y"}
# quantity → purchase class, ranges inclusive; anything else (NULL too) is big.
QUANTITY_CLASSES = [Band("SmallPurchase", 1, 25), Band("MediumPurchase", 26, 45)]
QUANTITY_CLASS_DEFAULT = "BigPurchase"

# Silver expectations, named as the pipeline reports them.
CUSTOMER_RULES = [Expectation("customer id cannot not be null", "customerID IS NOT NULL")]
SUPPLIER_RULES = [Expectation("supplier id cannot be null", "supplierID IS NOT NULL")]
FRANCHISE_RULES = [
    Expectation("franchise id cannot be null", "franchiseID IS NOT NULL"),
    Expectation("supplier id cannot be null", "supplierID IS NOT NULL"),
]
FACT_RULES = [
    Expectation("transaction id cannot be null", "transactionID IS NOT NULL"),
    Expectation("quanity should be >0", "quantity > 0"),
    Expectation("total price should be >0", "totalPrice > 0"),
    Expectation("unit price should be >0", "unitPrice > 0"),
]

# Reference tables (franchises, suppliers) describe a fixed chain; they are
# broadcast only after this bound is checked.
REFERENCE_BROADCAST_ROWS = 1_000_000


@dataclass
class CoffeeSources:
    transactions: DataFrame
    customers: DataFrame
    franchises: DataFrame
    suppliers: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "CoffeeSources":
        return cls(
            read_input(spark, folder, "shop_transactions"),
            read_input(spark, folder, "shop_customers"),
            read_input(spark, folder, "shop_franchises"),
            read_input(spark, folder, "shop_suppliers"),
        )


# -- bronze ---------------------------------------------------------------
def trade_sale_ids(transactions: DataFrame) -> DataFrame:
    """The sales source holds the customer id under transactionID and the
    transaction id under customerID; trade the names back. Other columns
    follow in source order."""
    traded = swap_columns(transactions, "transactionID", "customerID")
    return traded.select(*SALES_COLUMNS, *[c for c in traded.columns if c not in SALES_COLUMNS])


def flatten_sales(src: CoffeeSources, trade_ids: bool = True) -> DataFrame:
    """raw_data_mv: every sale line with its customer, franchise and supplier
    attributes (39 columns). Left joins keep sales without partners; every
    matching version of a partner multiplies the sale row.

    Franchises and suppliers are small reference tables: they are joined to
    each other first and the result is broadcast after a size check, so the
    large sales table is shuffled at most once (for the customer join, where
    adaptive execution splits a hot customer key).
    """
    sales = spread(trade_sale_ids(src.transactions) if trade_ids else src.transactions)
    customers = rename_columns(src.customers, CUSTOMER_RENAMES)
    franchises = prefix_columns(src.franchises, "franchise", keep=["franchiseID", "supplierID"])
    suppliers = rename_columns(src.suppliers, {c: f"supplier_{c}" for c in SUPPLIER_PREFIXED})
    shops = franchises.join(
        sized_broadcast(suppliers, REFERENCE_BROADCAST_ROWS), "supplierID", "left"
    )
    flat = sales.join(customers, "customerID", "left").join(
        sized_broadcast(shops, REFERENCE_BROADCAST_ROWS), "franchiseID", "left"
    )
    return flat.select(*FLAT_COLUMNS)


def partner_rows(src: CoffeeSources) -> dict[str, DataFrame]:
    """The customer, franchise and supplier rows that sales refer to, under the
    names they have in the flattened sales. A dimension built from them has the same rows as one built
    from the flattened sales, but only distinct ids of the sales move, so a
    customer with very many sales weighs no more than any other."""
    sales = trade_sale_ids(src.transactions)
    customers = src.customers.join(sales.select("customerID").distinct(), "customerID", "left_semi")
    franchises = src.franchises.join(sales.select("franchiseID").distinct(), "franchiseID", "left_semi")
    suppliers = src.suppliers.join(franchises.select("supplierID").distinct(), "supplierID", "left_semi")
    return {
        "customers": rename_columns(customers, CUSTOMER_RENAMES),
        "franchises": prefix_columns(franchises, "franchise", keep=["franchiseID", "supplierID"]),
        "suppliers": rename_columns(suppliers, {c: f"supplier_{c}" for c in SUPPLIER_PREFIXED}),
    }


def with_copies(sales: DataFrame, src: CoffeeSources) -> DataFrame:
    """``sales`` (with customerID and franchiseID) and how many rows the
    flattened sales hold for each: one for every combination of matching
    customer, franchise and supplier rows, one if there are none. Only ids with
    several rows are joined."""
    customers = src.customers.groupBy("customerID").agg(F.count("*").alias("customer_rows")).filter("customer_rows > 1")
    suppliers = src.suppliers.filter(F.col("supplierID").isNotNull()).groupBy("supplierID").agg(F.count("*").alias("n"))
    shops = (src.franchises.join(suppliers, "supplierID", "left").groupBy("franchiseID")
             .agg(F.sum(F.coalesce("n", F.lit(1))).alias("shop_rows")).filter("shop_rows > 1"))
    joined = sales.join(sized_broadcast(customers), "customerID", "left").join(sized_broadcast(shops, REFERENCE_BROADCAST_ROWS), "franchiseID", "left")
    copies = F.coalesce("customer_rows", F.lit(1)) * F.coalesce("shop_rows", F.lit(1))
    return joined.withColumn("copies", copies).select(*sales.columns, "copies")


# -- silver ---------------------------------------------------------------
def dim_customers(bronze: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Distinct complete customer rows with gender recoded to M or F. Recoding
    follows deduplication, so 'male' and 'Male' rows both stay."""
    rows = drop_incomplete(distinct_rows(bronze.select(*CUSTOMER_COLUMNS)))
    rows = rows.withColumn("gender", recode(F.col("gender"), GENDER_CODES, default="F"))
    return expect_or_drop(rows, CUSTOMER_RULES, observation)


def dim_suppliers(bronze: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Distinct complete supplier rows with ingredient type and recoded size
    and approval."""
    rows = drop_incomplete(distinct_rows(bronze.select(*SUPPLIER_COLUMNS)))
    rows = rows.select(
        *[c for c in SUPPLIER_COLUMNS if c not in ("approved", "supplier_size")],
        recode(F.col("approved"), APPROVAL_CODES, keep_unmatched=True).alias("approved"),
        recode(F.col("supplier_size"), SUPPLIER_SIZES, default=SUPPLIER_SIZE_DEFAULT).alias("supplier_size"),
        pattern_label(F.col("ingredient"), "%nuts%", "nuts", "other").alias("ingredient_type"),
    ).select(*SUPPLIER_COLUMNS, "ingredient_type")
    return expect_or_drop(rows, SUPPLIER_RULES, observation)


def dim_franchises(bronze: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Distinct complete franchise rows; size is not recoded."""
    rows = drop_incomplete(distinct_rows(bronze.select(*FRANCHISE_COLUMNS)))
    return expect_or_drop(rows, FRANCHISE_RULES, observation)


def with_quantity_class(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "QuantityClass", band(F.col("quantity"), QUANTITY_CLASSES, QUANTITY_CLASS_DEFAULT)
    )


#: Table of the rows that each expectation of the fact dropped.
FACT_FAILURES = "fact_sales_transactions_failures"


def fact_rows(bronze: DataFrame) -> DataFrame:
    """Bronze sale columns with the purchase class, before expectations."""
    return with_quantity_class(bronze.select(*FACT_COLUMNS[:-1]))


def fact_sales(bronze: DataFrame, observation: Observation | None = None) -> DataFrame:
    """fact_sales_transactions: one row per bronze row passing the id and
    positive-amount expectations; no deduplication."""
    return expect_or_drop(fact_rows(bronze), FACT_RULES, observation)


def fact_failures(src: CoffeeSources) -> DataFrame:
    """Rows checked and dropped by each expectation of the fact, counted on the
    sales before they are flattened and weighed by how often flattening repeats them."""
    sales = trade_sale_ids(src.transactions)
    failed = [F.sum(F.when(rule.failed, 1).otherwise(0)).alias(f"failed{k}") for k, rule in enumerate(FACT_RULES)]
    counts = with_copies(sales.groupBy("customerID", "franchiseID").agg(F.count("*").alias("checked"), *failed), src)
    entries = [F.struct(F.lit("fact_sales_transactions").alias("table_name"), F.lit(rule.name).alias("rule_name"),
                        *[F.coalesce(F.sum(F.col(c) * F.col("copies")), F.lit(0)).alias(name) for c, name in (("checked", "rows_checked"), (f"failed{k}", "rows_failed"))])
               for k, rule in enumerate(FACT_RULES)]
    return counts.agg(F.array(*entries).alias("rules")).select(F.inline("rules"))


def fact_quarantine(bronze: DataFrame) -> DataFrame:
    """Bronze sale rows failing a fact expectation, with the failed rules."""
    return quarantine(fact_rows(bronze), FACT_RULES)


def expectation_report(bronze: DataFrame) -> DataFrame:
    """Rows checked and dropped by each of the eight silver expectations."""
    pre_customers = drop_incomplete(distinct_rows(bronze.select(*CUSTOMER_COLUMNS)))
    pre_suppliers = drop_incomplete(distinct_rows(bronze.select(*SUPPLIER_COLUMNS)))
    pre_franchises = drop_incomplete(distinct_rows(bronze.select(*FRANCHISE_COLUMNS)))
    return (
        expectation_counts(pre_customers, CUSTOMER_RULES, "dim_customers")
        .unionByName(expectation_counts(pre_suppliers, SUPPLIER_RULES, "dim_suppliers"))
        .unionByName(expectation_counts(pre_franchises, FRANCHISE_RULES, "dim_franchises"))
        .unionByName(expectation_counts(fact_rows(bronze), FACT_RULES, "fact_sales_transactions"))
    )


# -- gold -----------------------------------------------------------------
def supplier_proximity(franchises: DataFrame, suppliers: DataFrame) -> DataFrame:
    """supplier_franchise_proximity: each franchise row with each supplier row
    of its supplierID, the great-circle distance in miles and same-city and
    same-district flags. (InSameCountry compares cities: suppliers carry no
    country.)"""
    pairs = franchises.join(suppliers, "supplierID", "inner")
    return pairs.select(
        "supplierID",
        *FRANCHISE_COLUMNS[:1], *FRANCHISE_COLUMNS[2:],
        *SUPPLIER_COLUMNS[1:], "ingredient_type",
        great_circle_miles(
            F.col("franchise_latitude"), F.col("franchise_longitude"),
            F.col("supplier_latitude"), F.col("supplier_longitude"),
        ).alias("DistanceMiles"),
        equality_flag(F.col("supplier_city"), F.col("franchise_city")).alias("InSameCountry"),
        equality_flag(F.col("supplier_district"), F.col("franchise_district")).alias("InSameDistrict"),
    )


def sales_with_customers(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Each fact row with every matching customer row and its FullName."""
    joined = fact.join(customers, "customerID", "inner")
    return joined.select(
        "customerID",
        *[c for c in FACT_COLUMNS if c != "customerID"],
        *CUSTOMER_COLUMNS[1:],
        full_name(F.col("first_name"), F.col("last_name")).alias("FullName"),
    )


def customer_class(fact: DataFrame, customers: DataFrame, include_names: bool = True) -> DataFrame:
    """Spend, row count, distinct customers, their names and the most frequent
    product per purchase class, in one pass.

    totalQuantity counts rows with a quantity (it is not a unit sum).
    BestSellingProducts is the product on most rows; ties go to the smallest.
    CustomerNames holds every distinct full name of the class, sorted; callers
    that do not need it can leave it out (``include_names=False``).

    Each product, customer and name of a class is first brought down to one row,
    spread over all tasks, so the few classes only gather what is distinct.
    """
    joined = sales_with_customers(fact, customers)
    parts = {"product": F.col("product"), "customer": F.col("customerID").cast("string")} | ({"name": F.col("FullName")} if include_names else {})
    # Amounts and quantities are counted with the product, once per row.
    amounts = {"price": F.col("totalPrice"), "counted": F.when(F.col("quantity").isNotNull(), 1)}
    entries = [F.struct(F.lit(part).alias("part"), value.alias("value"),
                        *[(amount if part == "product" else F.lit(None)).cast("double" if name == "price" else "int").alias(name) for name, amount in amounts.items()])
               for part, value in parts.items()]
    distinct = joined.select("QuantityClass", F.inline(F.array(*entries))).groupBy("QuantityClass", "part", "value").agg(
        F.count("*").alias("rows"), F.sum("price").alias("price"), F.count("counted").alias("counted"))
    of = lambda part, value: F.when((F.col("part") == part) & F.col("value").isNotNull(), value)
    aggs = [
        F.sum("price").alias("totalPurchases"),
        F.sum("counted").alias("totalQuantity"),
        F.count(of("customer", 1)).cast("int").alias("NumberofCustomers"),
    ]
    if include_names:
        aggs.append(F.sort_array(F.collect_list(of("name", F.col("value")))).alias("CustomerNames"))
    aggs.append(F.min(of("product", F.struct(-F.col("rows"), "value")))["value"].alias("BestSellingProducts"))
    return distinct.groupBy("QuantityClass").agg(*aggs)


# -- clean sales, the input of the sales reports -----------------------------
def clean_sales(transactions: DataFrame) -> DataFrame:
    """Sales with the id names traded back, exact repeated rows counted once,
    keeping rows with a transaction id and positive quantity and prices.
    The filter is pushed below the de-duplication into the scan."""
    sales = distinct_rows(trade_sale_ids(transactions))
    return sales.filter(
        F.col("transactionID").isNotNull()
        & (F.col("quantity") > 0)
        & (F.col("unitPrice") > 0)
        & (F.col("totalPrice") > 0)
    )


# -- batch job ---------------------------------------------------------------
TABLES = [
    "raw_data_mv", "dim_customers", "dim_suppliers", "dim_franchises",
    "fact_sales_transactions", "supplier_franchise_proximity", "customer_class",
]


class CoffeeBatch:
    """Builds the coffee tables in dependency order into a warehouse.

    With ``materialize`` (the pipeline run) every table is written once and
    the tables that depend on it read it back with only the columns they
    need. Without it, tables are plans and only the tables a job asks for
    with ``write`` are stored: a job that needs one silver table reads it
    straight from the flattening plan, where Catalyst prunes the columns (and
    for a dimension the outer joins) it does not need, instead of writing and
    re-reading all 39 columns of the flattened sales.
    """

    def __init__(self, src: CoffeeSources, warehouse: Warehouse, materialize: bool = True):
        self.src = src
        self.wh = warehouse
        self.materialize = materialize
        self._built: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, label: str = "coffee", materialize: bool = True
    ) -> "CoffeeBatch":
        return cls(CoffeeSources.from_folder(spark, folder), Warehouse.fresh(spark, label), materialize)

    def plan(self, name: str) -> DataFrame:
        """The table's computation over its inputs (stored or planned)."""
        builders = {
            "raw_data_mv": lambda: flatten_sales(self.src),
            "dim_customers": lambda: dim_customers(self._partners("customers")),
            "dim_suppliers": lambda: dim_suppliers(self._partners("suppliers")),
            "dim_franchises": lambda: dim_franchises(self._partners("franchises")),
            "fact_sales_transactions": lambda: fact_sales(self.table("raw_data_mv")),
            "supplier_franchise_proximity": lambda: supplier_proximity(
                self.table("dim_franchises"), self.table("dim_suppliers")
            ),
            "customer_class": lambda: customer_class(
                self.table("fact_sales_transactions"), self.table("dim_customers")
            ),
        }
        return builders[name]()

    def _partners(self, kind: str) -> DataFrame:
        """Rows that a dimension is built from: the stored flattened sales, or without them the sources."""
        return self.table("raw_data_mv") if self.materialize else partner_rows(self.src)[kind]

    def write(self, name: str) -> DataFrame:
        """Store the table (a new snapshot) and return the stored result."""
        self._built[name] = self.wh.replace(self.plan(name), f"{SCHEMA}.{name}")
        return self._built[name]

    def table(self, name: str) -> DataFrame:
        if name not in self._built:
            if self.materialize:
                return self.write(name)
            self._built[name] = self.plan(name)
        return self._built[name]

    def write_fact_failures(self) -> DataFrame:
        """Store how many bronze rows each fact expectation dropped, beside the fact."""
        return self.wh.replace(fact_failures(self.src), f"{SCHEMA}.{FACT_FAILURES}")

    def fact_failure_counts(self) -> dict[str, int]:
        return {r.rule_name: r.rows_failed for r in self.write_fact_failures().collect()}

    def build_all(self) -> dict[str, DataFrame]:
        return {name: self.write(name) if name not in self._built else self._built[name] for name in TABLES}


# -- jobs over an input folder -------------------------------------------------
def _single(spark: SparkSession, folder: str, label: str = "coffee") -> CoffeeBatch:
    return CoffeeBatch.from_folder(spark, folder, label, materialize=False)


def raw_flatten_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replace raw_data_mv with the flattened sources; returns the table."""
    return _single(spark, folder).write("raw_data_mv")


def dim_customers_table(spark: SparkSession, folder: str) -> DataFrame:
    return _single(spark, folder).write("dim_customers")


def dim_suppliers_table(spark: SparkSession, folder: str) -> DataFrame:
    return _single(spark, folder).write("dim_suppliers")


def dim_franchises_table(spark: SparkSession, folder: str) -> DataFrame:
    return _single(spark, folder).write("dim_franchises")


def fact_sales_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write fact_sales_transactions and, beside it, the number of rows that
    each expectation dropped; returns the fact."""
    batch = _single(spark, folder)
    batch.write_fact_failures()
    return batch.write("fact_sales_transactions")


def proximity_table(spark: SparkSession, folder: str) -> DataFrame:
    return _single(spark, folder).write("supplier_franchise_proximity")


def customer_class_table(spark: SparkSession, folder: str) -> DataFrame:
    return _single(spark, folder).write("customer_class")


def sales_with_customers_report(spark: SparkSession, folder: str) -> DataFrame:
    batch = _single(spark, folder)
    return sales_with_customers(batch.table("fact_sales_transactions"), batch.table("dim_customers"))


def expectation_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return expectation_report(flatten_sales(CoffeeSources.from_folder(spark, folder)))


def fact_quarantine_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine table beside the fact and return it."""
    batch = _single(spark, folder)
    return batch.wh.replace(
        fact_quarantine(batch.table("raw_data_mv")), f"{SCHEMA}.fact_sales_quarantine"
    )


# -- reference SQL (DuckDB dialect) over the raw source tables ----------------
# Independent statements of what the jobs above compute, used by the tests.
FLATTEN_SQL = """
SELECT t.customerID AS transactionID, t.transactionID AS customerID, t.franchiseID, t.dateTime,
       t.product, t.quantity, t.unitPrice, t.totalPrice, t.paymentMethod, t.cardNumber,
       c.first_name, c.last_name, c.email_address, c.phone_number, c.address,
       c.city AS customer_city, c.state AS customer_state, c.country AS customer_country,
       c.continent AS customer_continent, c.postal_zip_code AS customer_zipcode, c.gender,
       f.supplierID, f.name AS franchise_name, f.city AS franchise_city,
       f.district AS franchise_district, f.zipcode AS franchise_zipcode,
       f.country AS franchise_country, f.size AS franchise_size,
       f.longitude AS franchise_longitude, f.latitude AS franchise_latitude,
       s.name AS supplier_name, s.ingredient, s.continent AS supplier_continent,
       s.city AS supplier_city, s.district AS supplier_district, s.size AS supplier_size,
       s.longitude AS supplier_longitude, s.latitude AS supplier_latitude, s.approved
FROM shop_transactions t
LEFT JOIN shop_customers c ON c.customerID = t.transactionID
LEFT JOIN shop_franchises f ON f.franchiseID = t.franchiseID
LEFT JOIN shop_suppliers s ON s.supplierID = f.supplierID
"""

DIM_CUSTOMERS_SQL = f"""
WITH flat AS ({FLATTEN_SQL}),
d AS (SELECT DISTINCT customerID, first_name, last_name, email_address, address, phone_number,
             customer_city, customer_state, customer_country, customer_continent,
             customer_zipcode, gender FROM flat)
SELECT customerID, first_name, last_name, email_address, address, phone_number, customer_city,
       customer_state, customer_country, customer_continent, customer_zipcode,
       CASE WHEN gender IN ('male', 'Male') THEN 'M' ELSE 'F' END AS gender
FROM d
WHERE customerID IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
  AND email_address IS NOT NULL AND address IS NOT NULL AND phone_number IS NOT NULL
  AND customer_city IS NOT NULL AND customer_state IS NOT NULL AND customer_country IS NOT NULL
  AND customer_continent IS NOT NULL AND customer_zipcode IS NOT NULL AND gender IS NOT NULL
"""

DIM_SUPPLIERS_SQL = f"""
WITH flat AS ({FLATTEN_SQL}),
d AS (SELECT DISTINCT supplierID, supplier_name, ingredient, approved, supplier_city,
             supplier_district, supplier_size, supplier_continent, supplier_longitude,
             supplier_latitude FROM flat)
SELECT supplierID, supplier_name, ingredient,
       CASE approved WHEN 'No' THEN 'N' WHEN 'Yes' THEN 'Y' ELSE approved END AS approved,
       supplier_city, supplier_district,
       CASE supplier_size WHEN 'L' THEN 'Large' WHEN 'M' THEN 'Medium' WHEN 'S' THEN 'Small'
            WHEN 'XL' THEN 'Extra Large' ELSE 'ExtraExtraLarge' END AS supplier_size,
       supplier_continent, supplier_longitude, supplier_latitude,
       CASE WHEN ingredient LIKE '%nuts%' THEN 'nuts' ELSE 'other' END AS ingredient_type
FROM d
WHERE supplierID IS NOT NULL AND supplier_name IS NOT NULL AND ingredient IS NOT NULL
  AND approved IS NOT NULL AND supplier_city IS NOT NULL AND supplier_district IS NOT NULL
  AND supplier_size IS NOT NULL AND supplier_continent IS NOT NULL
  AND supplier_longitude IS NOT NULL AND NOT isnan(supplier_longitude)
  AND supplier_latitude IS NOT NULL AND NOT isnan(supplier_latitude)
"""

DIM_FRANCHISES_SQL = f"""
WITH flat AS ({FLATTEN_SQL})
SELECT DISTINCT franchiseID, supplierID, franchise_name, franchise_city, franchise_size,
       franchise_district, franchise_zipcode, franchise_country, franchise_longitude,
       franchise_latitude
FROM flat
WHERE franchiseID IS NOT NULL AND supplierID IS NOT NULL AND franchise_name IS NOT NULL
  AND franchise_city IS NOT NULL AND franchise_size IS NOT NULL
  AND franchise_district IS NOT NULL AND franchise_zipcode IS NOT NULL
  AND franchise_country IS NOT NULL
  AND franchise_longitude IS NOT NULL AND NOT isnan(franchise_longitude)
  AND franchise_latitude IS NOT NULL AND NOT isnan(franchise_latitude)
"""

FACT_ROWS_SQL = f"""
WITH flat AS ({FLATTEN_SQL})
SELECT transactionID, franchiseID, customerID, dateTime, product, quantity, unitPrice,
       totalPrice, paymentMethod, cardNumber,
       CASE WHEN quantity BETWEEN 1 AND 25 THEN 'SmallPurchase'
            WHEN quantity BETWEEN 26 AND 45 THEN 'MediumPurchase'
            ELSE 'BigPurchase' END AS QuantityClass
FROM flat
"""

FACT_SQL = f"""
SELECT * FROM ({FACT_ROWS_SQL})
WHERE transactionID IS NOT NULL AND quantity > 0 AND totalPrice > 0 AND unitPrice > 0
"""

QUARANTINE_SQL = f"""
WITH r AS ({FACT_ROWS_SQL}),
f AS (
  SELECT *, list_filter([
      CASE WHEN transactionID IS NULL THEN 'transaction id cannot be null' END,
      CASE WHEN coalesce(quantity > 0, false) = false THEN 'quanity should be >0' END,
      CASE WHEN coalesce(totalPrice > 0, false) = false THEN 'total price should be >0' END,
      CASE WHEN coalesce(unitPrice > 0, false) = false THEN 'unit price should be >0' END
    ], lambda x: x IS NOT NULL) AS failed_rules
  FROM r)
SELECT * FROM f WHERE len(failed_rules) > 0
"""

PROXIMITY_SQL = f"""
WITH f AS ({DIM_FRANCHISES_SQL}), s AS ({DIM_SUPPLIERS_SQL}),
p AS (
  SELECT s.supplierID, f.franchiseID, f.franchise_name, f.franchise_city, f.franchise_size,
         f.franchise_district, f.franchise_zipcode, f.franchise_country, f.franchise_longitude,
         f.franchise_latitude, s.supplier_name, s.ingredient, s.approved, s.supplier_city,
         s.supplier_district, s.supplier_size, s.supplier_continent, s.supplier_longitude,
         s.supplier_latitude, s.ingredient_type,
         sin(radians(f.franchise_latitude)) * sin(radians(s.supplier_latitude))
           + cos(radians(f.franchise_latitude)) * cos(radians(s.supplier_latitude))
             * cos(radians(f.franchise_longitude) - radians(s.supplier_longitude)) AS x
  FROM f JOIN s ON f.supplierID = s.supplierID)
SELECT * EXCLUDE (x),
       round(6371 * acos(CASE WHEN x > 1 THEN 1 WHEN x < -1 THEN -1 ELSE x END), 4) * 0.621371
         AS DistanceMiles,
       coalesce(supplier_city = franchise_city, false) AS InSameCountry,
       coalesce(supplier_district = franchise_district, false) AS InSameDistrict
FROM p
"""

SALES_WITH_CUSTOMERS_SQL = f"""
WITH fact AS ({FACT_SQL}), c AS ({DIM_CUSTOMERS_SQL})
SELECT c.customerID, fact.transactionID, fact.franchiseID, fact.dateTime, fact.product,
       fact.quantity, fact.unitPrice, fact.totalPrice, fact.paymentMethod, fact.cardNumber,
       fact.QuantityClass, c.first_name, c.last_name, c.email_address, c.address, c.phone_number,
       c.customer_city, c.customer_state, c.customer_country, c.customer_continent,
       c.customer_zipcode, c.gender,
       CASE WHEN c.first_name IS NULL OR c.last_name IS NULL THEN NULL
            ELSE c.first_name || ' ' || c.last_name END AS FullName
FROM fact JOIN c ON fact.customerID = c.customerID
"""

CUSTOMER_CLASS_SQL = f"""
WITH j AS ({SALES_WITH_CUSTOMERS_SQL}),
pc AS (SELECT QuantityClass, product, count(*) AS n FROM j WHERE product IS NOT NULL
       GROUP BY ALL),
best AS (SELECT QuantityClass, product FROM (
           SELECT *, row_number() OVER (PARTITION BY QuantityClass ORDER BY n DESC, product) AS r
           FROM pc) WHERE r = 1)
SELECT j.QuantityClass, sum(totalPrice) AS totalPurchases, count(quantity) AS totalQuantity,
       CAST(count(DISTINCT customerID) AS INTEGER) AS NumberofCustomers,
       list_sort(list_distinct(list(FullName) FILTER (WHERE FullName IS NOT NULL)))
         AS CustomerNames,
       any_value(best.product) AS BestSellingProducts
FROM j LEFT JOIN best ON best.QuantityClass = j.QuantityClass
GROUP BY j.QuantityClass
"""

EXPECTATION_REPORT_SQL = f"""
WITH c AS (SELECT DISTINCT customerID, first_name, last_name, email_address, address,
                  phone_number, customer_city, customer_state, customer_country,
                  customer_continent, customer_zipcode, gender FROM ({FLATTEN_SQL})),
c2 AS (SELECT * FROM c WHERE customerID IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
         AND email_address IS NOT NULL AND address IS NOT NULL AND phone_number IS NOT NULL
         AND customer_city IS NOT NULL AND customer_state IS NOT NULL
         AND customer_country IS NOT NULL AND customer_continent IS NOT NULL
         AND customer_zipcode IS NOT NULL AND gender IS NOT NULL),
s2 AS (SELECT * FROM ({DIM_SUPPLIERS_SQL})),
f2 AS (SELECT * FROM ({DIM_FRANCHISES_SQL})),
r AS ({FACT_ROWS_SQL})
SELECT 'dim_customers' AS table_name, 'customer id cannot not be null' AS rule_name,
       count(*) AS rows_checked, count(*) FILTER (WHERE customerID IS NULL) AS rows_failed FROM c2
UNION ALL
SELECT 'dim_suppliers', 'supplier id cannot be null', count(*),
       count(*) FILTER (WHERE supplierID IS NULL) FROM s2
UNION ALL
SELECT 'dim_franchises', 'franchise id cannot be null', count(*),
       count(*) FILTER (WHERE franchiseID IS NULL) FROM f2
UNION ALL
SELECT 'dim_franchises', 'supplier id cannot be null', count(*),
       count(*) FILTER (WHERE supplierID IS NULL) FROM f2
UNION ALL
SELECT 'fact_sales_transactions', 'transaction id cannot be null', count(*),
       count(*) FILTER (WHERE transactionID IS NULL) FROM r
UNION ALL
SELECT 'fact_sales_transactions', 'quanity should be >0', count(*),
       count(*) FILTER (WHERE coalesce(quantity > 0, false) = false) FROM r
UNION ALL
SELECT 'fact_sales_transactions', 'total price should be >0', count(*),
       count(*) FILTER (WHERE coalesce(totalPrice > 0, false) = false) FROM r
UNION ALL
SELECT 'fact_sales_transactions', 'unit price should be >0', count(*),
       count(*) FILTER (WHERE coalesce(unitPrice > 0, false) = false) FROM r
"""

CLEAN_SALES_SQL = """
SELECT DISTINCT customerID AS transactionID, transactionID AS customerID, franchiseID, dateTime,
       product, quantity, unitPrice, totalPrice, paymentMethod, cardNumber
FROM shop_transactions
WHERE customerID IS NOT NULL AND quantity > 0 AND unitPrice > 0 AND totalPrice > 0
"""
