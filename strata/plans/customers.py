"""Customer master data: its history, merged persons, retention and lifetime value."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.labels import recode
from strata.operators.frames import drop_incomplete
from strata.operators.joins import sized_broadcast
from strata.operators.runs import run_starts
from strata.plans import coffee
from strata.plans.audits import LANDING_APPEND_SQL
from strata.plans.identity import identity_clusters
from strata.sources.landing import LANDING_SCHEMA, conform
from strata.sources.store import Warehouse, read_input

RECORD_COLUMNS = [
    "first_name", "last_name", "email_address", "phone_number", "address", "city", "state",
    "country", "continent", "postal_zip_code", "gender",
]
#: What identifies a person; places down to the city stay for the figures.
PERSONAL_COLUMNS = ["first_name", "last_name", "email_address", "phone_number", "address", "postal_zip_code", "gender"]
RETENTION_DAYS = 365

# Lifetime value: the year that is projected, how many sales the average ticket of all
# customers counts for, and the chance of having left at the last purchase.
YEAR_DAYS, TICKET_WEIGHT, LEFT_CHANCE = 365.25, 5.0, 0.02


# -- history ---------------------------------------------------------------------------
def customer_history(landing: DataFrame) -> DataFrame:
    """Each state of a customer's data with the period in which it held.

    Landed sales carry the customer's data at their time. Rows that lack a time
    or any of the data say nothing; of several at one time the one with the
    greatest transaction id counts. ``valid_to`` is the start of the next state,
    NULL for the current one. A state that returns gets a new row.
    """
    state = coffee.CUSTOMER_COLUMNS[1:]
    rows = drop_incomplete(landing.select("dateTime", *coffee.CUSTOMER_COLUMNS, F.coalesce("transactionID", F.lit(-(2**63))).alias("sale")))
    rows = rows.withColumn("gender", recode(F.col("gender"), coffee.GENDER_CODES, default="F"))
    latest = rows.groupBy("customerID", F.col("dateTime").alias("valid_from")).agg(F.max(F.struct("sale", *state)).alias("row"))
    starts = run_starts(latest.select("customerID", "valid_from", *[F.col("row")[c].alias(c) for c in state]), "customerID", "valid_from", state)
    return starts.select("customerID", *state, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


# -- persons -----------------------------------------------------------------------------
def merged_customers(customers: DataFrame, clean: DataFrame) -> DataFrame:
    """One row per person: all ids linked by contact data, one surviving record, all sales.

    The record of the id that bought last survives, then the most complete one,
    then that of the greatest id. Its values stay together.
    """
    sales = (clean.filter(F.col("customerID").isNotNull()).groupBy("customerID")
             .agg(F.max("dateTime").alias("last_sale"), F.count("*").alias("purchases"), F.sum("totalPrice").alias("spend")))
    missing = sum((F.col(c).isNull().cast("int") for c in RECORD_COLUMNS), F.lit(0))
    best = customers.groupBy("customerID").agg(F.max(F.struct((-missing).alias("filled"), *RECORD_COLUMNS)).alias("record"))
    ids = (identity_clusters(customers).select("customerID", F.col("cluster_id").alias("person_id"))
           .join(best, "customerID").join(sales, "customerID", "left"))
    order = F.struct("last_sale", "record.filled", "customerID", "record")
    merged = ids.groupBy("person_id").agg(
        F.sort_array(F.collect_set("customerID")).alias("customer_ids"), F.max(order).alias("survivor"),
        F.coalesce(F.sum("purchases"), F.lit(0)).alias("purchases"), F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend"))
    return merged.select("person_id", "customer_ids", *[f"survivor.record.{c}" for c in RECORD_COLUMNS], "purchases", "spend")


# -- retention ---------------------------------------------------------------------------
def purge_personal_data(customers: DataFrame, sales: DataFrame, retention_days: int = RETENTION_DAYS) -> tuple[DataFrame, DataFrame]:
    """Customer records and sales without the personal data of customers who
    haven't bought for ``retention_days``.

    ``sales`` has the id names traded back. The period ends with the latest sale.
    Customers who never bought and records without an id are expired too. Only
    personal columns and the card number are blanked, so all figures stay, and
    purging the result again changes nothing.
    """
    last = sales.agg(F.max("dateTime")).first()[0]
    since = F.lit(last - timedelta(days=retention_days) if last else None).cast("timestamp_ntz")
    active = sized_broadcast(sales.filter(F.col("dateTime") >= since).select("customerID").distinct().filter("customerID IS NOT NULL")
                             .withColumn("active", F.lit(True)))

    def blanked(rows: DataFrame, columns: list[str], flag: str | None = None) -> DataFrame:
        keep = F.coalesce("active", F.lit(False))
        kept = rows.drop(*[flag] * bool(flag))
        out = [F.when(keep, F.col(c)).alias(c) if c in columns else F.col(c) for c in kept.columns]
        return kept.join(active, "customerID", "left").select(*out, *([(~keep).alias(flag)] if flag else []))

    return blanked(customers, PERSONAL_COLUMNS, "purged"), blanked(sales, ["cardNumber"])


def write_purged(warehouse: Warehouse, customers: DataFrame, sales: DataFrame, retention_days: int = RETENTION_DAYS) -> DataFrame:
    """Store both purged tables and return the customer records. Snapshots from
    before the purge still hold the data until their folders are cleared."""
    purged, blank_sales = purge_personal_data(customers, sales, retention_days)
    warehouse.replace(blank_sales, "coffee.sales_purged")
    return warehouse.replace(purged, "coffee.customers_purged")


# -- lifetime value -----------------------------------------------------------------------
def _projected(measures: DataFrame, end: Column, start: Column, name: str) -> DataFrame:
    """(customerID, ``name``): spend expected in the year after ``end`` from
    recency_days, frequency and monetary.

    Purchases follow each customer's own rate, and rates vary between customers
    (a gamma distribution, fitted by its moments), so few purchases are drawn towards
    the average. So is the average ticket of customers with few sales. Silence that is long
    for a customer's rate makes it likelier that they have left.
    """
    days = F.greatest(F.datediff(end, start), F.lit(1))
    mean, spread = F.avg("frequency"), F.var_pop("frequency")
    whole = measures.agg(mean.alias("mean"), F.greatest(spread - mean, mean / 1000).alias("extra"), (F.sum("monetary") / F.sum("frequency")).alias("ticket"))
    prior = whole.first()
    if prior["mean"] is None:
        return measures.select("customerID", F.lit(0.0).alias(name))
    pull = prior["mean"] / prior["extra"]  # how many observed periods the average counts for
    rate = (F.col("frequency") + prior["mean"] * pull) / (1 + pull) / days
    ticket = (F.col("monetary") + TICKET_WEIGHT * prior["ticket"]) / (F.col("frequency") + TICKET_WEIGHT)
    silent = F.exp(-rate * F.col("recency_days"))
    stays = silent * (1 - LEFT_CHANCE) / (silent * (1 - LEFT_CHANCE) + LEFT_CHANCE)
    return measures.select("customerID", (YEAR_DAYS * rate * ticket * stays).alias(name))


def lifetime_value(clean: DataFrame) -> DataFrame:
    """Spend expected from each customer in the year after the latest sale, and
    the same projection made a year earlier beside what was then spent."""
    first, last = clean.agg(F.min("dateTime"), F.max("dateTime")).first()
    start, end = (F.lit(x).cast("timestamp_ntz") for x in (first, last))
    cut = end - F.expr("INTERVAL '12' MONTH")
    before, sales = F.col("dateTime") <= cut, clean.filter(F.col("customerID").isNotNull())
    per_customer = sales.groupBy("customerID").agg(
        F.max("dateTime").alias("last"), F.count("*").alias("frequency"), F.sum("totalPrice").alias("monetary"),
        F.max(F.when(before, F.col("dateTime"))).alias("past_last"), F.count(F.when(before, 1)).alias("past_frequency"),
        F.sum(F.when(before, F.col("totalPrice"))).alias("past_monetary"),
        F.coalesce(F.sum(F.when(~before, F.col("totalPrice"))), F.lit(0.0)).alias("after")).checkpoint()
    now = per_customer.select("customerID", F.datediff(end, "last").alias("recency_days"), "frequency", "monetary")
    past = per_customer.filter("past_frequency > 0").select(
        "customerID", F.datediff(cut, "past_last").alias("recency_days"), F.col("past_frequency").alias("frequency"), F.col("past_monetary").alias("monetary"))
    actual = per_customer.select("customerID", F.when(F.col("past_frequency") > 0, F.col("after")).alias("backtest_actual"))
    return (now.join(_projected(now, end, start, "projected_spend"), "customerID")
            .join(_projected(past, cut, start, "backtest_projection"), "customerID", "left").join(actual, "customerID")
            .select("customerID", "recency_days", "frequency", "monetary", "projected_spend", "backtest_projection", "backtest_actual"))


# -- jobs over an input folder ---------------------------------------------------------------
def customer_history_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write dim_customers_history from the received landing rows and return it."""
    landing = conform(read_input(spark, folder, "shop_inserts"), LANDING_SCHEMA)
    return Warehouse.fresh(spark, "history").replace(customer_history(landing), "coffee.dim_customers_history")


def merged_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    return merged_customers(read_input(spark, folder, "shop_customers"), coffee.clean_sales(read_input(spark, folder, "shop_transactions")))


def purge_job(spark: SparkSession, folder: str) -> DataFrame:
    sales = coffee.trade_sale_ids(read_input(spark, folder, "shop_transactions"))
    return write_purged(Warehouse.fresh(spark, "purge"), read_input(spark, folder, "shop_customers"), sales)


def lifetime_value_job(spark: SparkSession, folder: str) -> DataFrame:
    return lifetime_value(coffee.clean_sales(read_input(spark, folder, "shop_transactions")))


# -- reference SQL (DuckDB dialect) -------------------------------------------------------------
_STATE = ", ".join(coffee.CUSTOMER_COLUMNS[1:])
CUSTOMER_HISTORY_SQL = f"""
WITH r AS (
  SELECT customerID, dateTime, transactionID, {_STATE.replace("gender", "CASE WHEN gender IN ('male', 'Male') THEN 'M' ELSE 'F' END AS gender")}
  FROM ({LANDING_APPEND_SQL}) WHERE dateTime IS NOT NULL AND {" AND ".join(f"{c} IS NOT NULL" for c in coffee.CUSTOMER_COLUMNS)}),
o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customerID, dateTime
        ORDER BY transactionID DESC NULLS LAST, {", ".join(f"{c} DESC" for c in coffee.CUSTOMER_COLUMNS[1:])}) AS place FROM r) WHERE place = 1),
s AS (SELECT *, lag(({_STATE})) OVER (PARTITION BY customerID ORDER BY dateTime) AS before FROM o),
f AS (SELECT * FROM s WHERE before IS NULL OR before <> ({_STATE}))
SELECT customerID, {_STATE}, dateTime AS valid_from, lead(dateTime) OVER w AS valid_to, lead(dateTime) OVER w IS NULL AS is_current
FROM f WINDOW w AS (PARTITION BY customerID ORDER BY dateTime)
"""

PURGE_SQL = f"""
WITH active AS (
  SELECT DISTINCT transactionID AS customerID FROM shop_transactions
  WHERE dateTime >= (SELECT max(dateTime) FROM shop_transactions) - INTERVAL {RETENTION_DAYS} DAY AND transactionID IS NOT NULL)
SELECT c.customerID, {", ".join(f"CASE WHEN a.customerID IS NOT NULL THEN {c} END AS {c}" if c in PERSONAL_COLUMNS else c for c in RECORD_COLUMNS)},
       a.customerID IS NULL AS purged
FROM shop_customers c LEFT JOIN active a ON a.customerID = c.customerID
"""
