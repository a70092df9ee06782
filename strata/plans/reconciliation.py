"""Why revenue in the fact table differs from revenue in the sales source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.frames import spread
from strata.operators.quality import all_pass
from strata.plans import coffee
from strata.plans.coffee import CoffeeSources


def revenue_reconciliation(src: CoffeeSources) -> DataFrame:
    """Per month of sale: revenue of the source, split into rejected, clean and
    resent rows, and of the fact, which also holds a sale once for each matching
    customer, franchise and supplier row.

    source_revenue = rejected + clean + resent, and fact_revenue = clean + resent
    + fanout. How often a sale is multiplied follows from its ids alone, so the
    wide join isn't needed: sales are summed per customer and franchise first.
    """
    sales = spread(coffee.trade_sale_ids(src.transactions)).withColumn("accepted", all_pass(coffee.FACT_RULES))
    distinct = sales.groupBy(*sales.columns).agg(F.count("*").alias("n"))
    price, n, good = F.coalesce("totalPrice", F.lit(0.0)), F.col("n"), F.col("accepted")
    sums = distinct.groupBy(F.trunc(F.to_date("dateTime"), "month").alias("sale_month"), "customerID", "franchiseID").agg(
        F.sum("n").alias("source_rows"), F.sum(price * n).alias("source_revenue"),
        F.sum(F.when(~good, price * n).otherwise(0.0)).alias("rejected_revenue"),
        F.sum(F.when(good, price).otherwise(0.0)).alias("clean_revenue"),
        F.sum(F.when(good, price * (n - 1)).otherwise(0.0)).alias("resent_revenue"),
        F.sum(F.when(good, n).otherwise(0)).alias("accepted_rows"),
        F.sum(F.when(good, price * n).otherwise(0.0)).alias("accepted_revenue"))
    copies = F.col("copies")
    return coffee.with_copies(sums, src).groupBy("sale_month").agg(
        F.sum("source_rows").alias("source_rows"),
        *[F.sum(c).alias(c) for c in ("source_revenue", "rejected_revenue", "clean_revenue", "resent_revenue")],
        F.sum(F.col("accepted_revenue") * (copies - 1)).alias("fanout_revenue"),
        F.sum(F.col("accepted_rows") * copies).alias("fact_rows"),
        F.sum(F.col("accepted_revenue") * copies).alias("fact_revenue"))


def revenue_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_reconciliation(CoffeeSources.from_folder(spark, folder))


# -- reference SQL (DuckDB dialect) ----------------------------------------------------
REVENUE_RECONCILIATION_SQL = f"""
WITH s AS (SELECT *, date_trunc('month', dateTime)::DATE AS m, coalesce(totalPrice, 0) AS p,
             coalesce(customerID IS NOT NULL AND quantity > 0 AND totalPrice > 0 AND unitPrice > 0, false) AS ok FROM shop_transactions),
a AS (SELECT m, count(*) AS source_rows, sum(p) AS source_revenue, coalesce(sum(p) FILTER (NOT ok), 0) AS rejected FROM s GROUP BY m),
c AS (SELECT m, sum(p) AS clean FROM (SELECT DISTINCT * FROM s WHERE ok) GROUP BY m),
g AS (SELECT m, sum(p) AS good FROM s WHERE ok GROUP BY m),
f AS (SELECT date_trunc('month', dateTime)::DATE AS m, count(*) AS n, sum(totalPrice) AS r FROM ({coffee.FACT_SQL}) GROUP BY 1)
SELECT a.m AS sale_month, source_rows, source_revenue, rejected AS rejected_revenue, coalesce(clean, 0) AS clean_revenue,
       coalesce(good - clean, 0) AS resent_revenue, coalesce(r - good, 0) AS fanout_revenue, coalesce(n, 0) AS fact_rows, coalesce(r, 0) AS fact_revenue
FROM a LEFT JOIN c ON c.m = a.m LEFT JOIN g ON g.m = a.m LEFT JOIN f ON f.m = a.m
"""
