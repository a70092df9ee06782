"""Reports over clean coffee-shop sales.

Clean sales (``coffee.clean_sales``): the id names traded back, exact
repeated rows counted once, and only rows with a transaction id and positive
quantity and prices. Every report here is a chain of combinable aggregations
(partial aggregation before each shuffle), so a hot franchise or customer is
pre-aggregated on the map side; windows only run over already-aggregated
groups whose size is bounded (products per franchise, franchises per month,
days per customer).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.joins import sized_broadcast
from strata.operators.ranking import rows_below
from strata.operators.sessions import assign_sessions
from strata.plans import coffee
from strata.session import checkpoint_root
from strata.sources.store import read_input

SESSION_GAP_SECONDS = 30 * 60
# Late-arrival buckets: (label, upper bound in seconds, inclusive).
LATENESS_BUCKETS = [("up_to_1h", 3600), ("1h_to_1d", 86400), ("1d_to_7d", 7 * 86400)]
ON_TIME, OVER_LAST = "on_time", "over_7d"
# Distance bands of supplier_distance_bands: (label, exclusive upper bound in miles).
DISTANCE_BANDS = [("<100", 100), ("100-500", 500), ("500-2000", 2000)]
DISTANCE_TOP, DISTANCE_UNKNOWN = ">=2000", "unknown"
ROW_BLOCK = 1 << 20


def month_of(ts: str) -> F.Column:
    return F.trunc(F.to_date(F.col(ts)), "month")


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return coffee.clean_sales(read_input(spark, folder, "shop_transactions"))


# -- franchise reports ------------------------------------------------------------
def franchise_daily_revenue(clean: DataFrame) -> DataFrame:
    return (
        clean.filter(F.col("franchiseID").isNotNull())
        .groupBy("franchiseID", F.to_date("dateTime").alias("sale_date"))
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum("totalPrice").alias("revenue"),
        )
    )


def product_rank_by_franchise(clean: DataFrame) -> DataFrame:
    per_product = (
        clean.filter(F.col("franchiseID").isNotNull() & F.col("product").isNotNull())
        .groupBy("franchiseID", "product")
        .agg(F.sum("totalPrice").alias("revenue"), F.sum("quantity").cast("bigint").alias("units"))
    )
    w = Window.partitionBy("franchiseID").orderBy(F.desc("revenue"))
    return per_product.withColumn("revenue_rank", F.rank().over(w).cast("int"))


def top_franchises_by_month(clean: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` highest-revenue franchises per month; ties at the boundary
    are kept. Spark limits each month's window group before the shuffle."""
    monthly = (
        clean.filter(F.col("franchiseID").isNotNull())
        .groupBy(month_of("dateTime").alias("sale_month"), "franchiseID")
        .agg(F.sum("totalPrice").alias("revenue"), F.count(F.lit(1)).alias("sales"))
    )
    w = Window.partitionBy("sale_month").orderBy(F.desc("revenue"))
    ranked = monthly.withColumn("revenue_rank", F.rank().over(w).cast("int"))
    return ranked.filter(F.col("revenue_rank") <= top).select(
        "sale_month", "franchiseID", "revenue", "sales", "revenue_rank"
    )


def franchise_monthly_growth(clean: DataFrame) -> DataFrame:
    """Monthly revenue with the immediately preceding calendar month's (NULL
    after a gap month) and the growth rate, by a join on the shifted month."""
    monthly = (
        clean.filter(F.col("franchiseID").isNotNull())
        .groupBy("franchiseID", month_of("dateTime").alias("sale_month"))
        .agg(F.sum("totalPrice").alias("revenue"))
    )
    prev = monthly.select(
        "franchiseID",
        F.add_months("sale_month", 1).alias("sale_month"),
        F.col("revenue").alias("prev_revenue"),
    )
    out = monthly.join(prev, ["franchiseID", "sale_month"], "left")
    growth = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
        (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue"),
    )
    return out.select("franchiseID", "sale_month", "revenue", "prev_revenue", growth.alias("growth"))


def customer_repeat_rate_by_franchise(clean: DataFrame) -> DataFrame:
    per_pair = (
        clean.filter(F.col("franchiseID").isNotNull() & F.col("customerID").isNotNull())
        .groupBy("franchiseID", "customerID")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_pair.groupBy("franchiseID").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.when(F.col("n") >= 2, 1).otherwise(0)).cast("bigint").alias("repeat_customers"),
    ).withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))


def approx_distinct_customers(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per franchise: fixed-size
    sketches merged across partitions, exact row counts."""
    return clean.filter(F.col("franchiseID").isNotNull()).groupBy("franchiseID").agg(
        F.approx_count_distinct("customerID", rsd).cast("bigint").alias("approx_customers"),
        F.count(F.lit(1)).alias("sales"),
    )


def approx_ticket_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile ticket per franchise from mergeable
    quantile sketches (rank error about 1/accuracy); values are data values."""
    q = F.percentile_approx("totalPrice", [0.5, 0.9, 0.99], accuracy)
    return (
        clean.filter(F.col("franchiseID").isNotNull())
        .groupBy("franchiseID")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("franchiseID", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )


def sales_rollup_geo(clean: DataFrame, franchises: DataFrame) -> DataFrame:
    """Revenue rolled up franchise → city → country → total; a franchise
    with two (country, city) rows counts under both."""
    places = franchises.select("franchiseID", "country", "city").distinct()
    joined = clean.join(sized_broadcast(places, coffee.REFERENCE_BROADCAST_ROWS), "franchiseID")
    rolled = joined.rollup("country", "city", "franchiseID").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("totalPrice").alias("revenue"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "franchise")
        .when(F.col("_gid") == 1, "city")
        .when(F.col("_gid") == 3, "country")
        .otherwise("total")
    )
    return rolled.select(level.alias("level"), "country", "city", "franchiseID", "sales", "revenue")


# -- customer reports ---------------------------------------------------------------
def customer_spend_summary(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("customerID").isNotNull()).groupBy("customerID").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("totalPrice").alias("spend"),
        F.min("dateTime").alias("first_purchase"),
        F.max("dateTime").alias("last_purchase"),
        F.count_distinct("franchiseID").alias("franchises"),
        F.mode("product", deterministic=True).alias("favourite_product"),
    )


def _score(col: str, n: F.Column) -> F.Column:
    return (F.lit(1) + F.floor(F.lit(5) * F.col(col) / n)).cast("int")


def customer_rfm_scores(clean: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores 1-5: score = 1 + floor(5·L/N),
    L the customers with a strictly smaller measure (recency reversed).
    L comes from a distributed rank (``rows_below``), not a global window;
    the reference day and N are single values fetched once."""
    sales = clean.filter(F.col("customerID").isNotNull())
    per_customer = sales.groupBy("customerID").agg(
        F.max(F.to_date("dateTime")).alias("last_day"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("totalPrice").alias("monetary"),
    )
    # Stored once in the shared checkpoint folder: the three ranks below read
    # it instead of recomputing the de-duplicated sales.
    checkpoint_root(clean.sparkSession)
    per_customer = per_customer.checkpoint()
    ref_day, n = per_customer.agg(F.max("last_day"), F.count(F.lit(1))).first()
    measures = per_customer.select(
        "customerID",
        F.datediff(F.lit(ref_day), "last_day").alias("recency_days"),
        "frequency",
        "monetary",
    )
    ranked = rows_below(measures, "recency_days", "_lr")
    ranked = rows_below(ranked, "frequency", "_lf")
    ranked = rows_below(ranked, "monetary", "_lm")
    total = F.lit(max(n, 1))
    return ranked.select(
        "customerID",
        F.col("recency_days").cast("int"),
        "frequency",
        "monetary",
        (F.lit(6) - _score("_lr", total)).cast("int").alias("r_score"),
        _score("_lf", total).alias("f_score"),
        _score("_lm", total).alias("m_score"),
    )


def customer_cohort_retention(clean: DataFrame) -> DataFrame:
    active = (
        clean.filter(F.col("customerID").isNotNull())
        .select("customerID", month_of("dateTime").alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("customerID").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_since = (
        (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    ).cast("int")
    counts = (
        active.join(cohorts, "customerID")
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active_customers", "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def customer_purchase_sessions(clean: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Visits: runs of a customer's sales no more than ``gap_seconds`` apart."""
    sales = clean.filter(F.col("customerID").isNotNull()).select(
        "customerID", "dateTime", "totalPrice", "franchiseID"
    )
    tagged = assign_sessions(sales, "customerID", "dateTime", gap_seconds)
    return tagged.groupBy("customerID", "session_start").agg(
        F.max("dateTime").alias("session_end"),
        F.count(F.lit(1)).alias("sales"),
        F.sum("totalPrice").alias("revenue"),
        F.count_distinct("franchiseID").alias("franchises"),
    ).select("customerID", "session_start", "session_end", "sales", "revenue", "franchises")


def product_pair_affinity(clean: DataFrame) -> DataFrame:
    """Products bought by the same customers. Each customer's basket is its
    set of distinct products (bounded by the catalogue); identical baskets are
    counted once with a weight, and pairs are generated per distinct basket,
    never as a self-join of all sales of a customer."""
    bought = (
        clean.filter(F.col("customerID").isNotNull() & F.col("product").isNotNull())
        .select("customerID", "product")
        .distinct()
    )
    per_product = bought.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    baskets = bought.groupBy("customerID").agg(F.sort_array(F.collect_list("product")).alias("basket"))
    weighted = baskets.groupBy("basket").agg(F.count(F.lit(1)).alias("w"))
    customers = baskets.count()
    pairs = weighted.select(
        "w",
        F.explode(
            F.flatten(
                F.transform(
                    "basket",
                    lambda x, i: F.transform(
                        F.slice("basket", i + 2, F.greatest(F.size("basket") - i - 1, F.lit(0))),
                        lambda y: F.struct(x.alias("product_a"), y.alias("product_b")),
                    ),
                )
            )
        ).alias("pair"),
    )
    both = pairs.groupBy(F.col("pair.product_a").alias("product_a"), F.col("pair.product_b").alias("product_b")).agg(
        F.sum("w").alias("customers_both")
    )
    a = per_product.select(F.col("product").alias("product_a"), F.col("n").alias("customers_a"))
    b = per_product.select(F.col("product").alias("product_b"), F.col("n").alias("customers_b"))
    out = both.join(sized_broadcast(a), "product_a").join(sized_broadcast(b), "product_b")
    c = F.lit(float(max(customers, 1)))
    support = F.col("customers_both") / c
    return out.select(
        "product_a", "product_b", "customers_both", "customers_a", "customers_b",
        support.alias("support"),
        (support / ((F.col("customers_a") / c) * (F.col("customers_b") / c))).alias("lift"),
    )


# -- mix and profile reports ------------------------------------------------------------
def payment_method_mix(clean: DataFrame) -> DataFrame:
    method = F.lower(F.trim(F.col("paymentMethod")))
    method = F.when(method.isNull() | (method == ""), F.lit("unknown")).otherwise(method)
    per_method = clean.groupBy(month_of("dateTime").alias("sale_month"), method.alias("payment_method")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("totalPrice").alias("revenue")
    )
    month_total = F.sum("sales").over(Window.partitionBy("sale_month"))
    return per_method.withColumn("share", F.col("sales") / month_total)


def hourly_sales_profile(clean: DataFrame) -> DataFrame:
    return clean.groupBy(
        (F.weekday("dateTime") + 1).cast("int").alias("weekday"),
        F.hour("dateTime").cast("int").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("sales"),
        F.avg("totalPrice").alias("avg_ticket"),
        F.sum("quantity").cast("bigint").alias("units"),
    )


def late_sales_report(sales_with_order: DataFrame, order: list[str], time: str = "dateTime") -> DataFrame:
    """How late rows arrive: lateness = the latest ``time`` among all earlier
    rows (in ``order``, the arrival order) minus the row's own.

    The running maximum is computed in blocks of consecutive rows: a window
    per block for the rows inside it, plus the maximum of all earlier blocks
    from a table with one row per block, so no task holds more than a block.
    ``order`` ends with a row index; the columns before it name the file.
    """
    *file_cols, row_col = order
    rows = sales_with_order.withColumn("_block", F.floor(F.col(row_col) / ROW_BLOCK))
    block_key = [*file_cols, "_block"]
    blocks = rows.groupBy(*block_key).agg(F.max(time).alias("_bmax"))
    blocks = blocks.withColumn(
        "_before",
        F.max("_bmax").over(Window.orderBy(*block_key).rowsBetween(Window.unboundedPreceding, -1)),
    )
    within = Window.partitionBy(*block_key).orderBy(row_col).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.join(blocks.select(*block_key, "_before"), block_key).withColumn(
        "_prior", F.greatest(F.max(time).over(within), F.col("_before"))
    )
    late_us = F.timestamp_diff("MICROSECOND", F.col(time), F.col("_prior"))
    bucket = F.when(late_us.isNull() | (late_us <= 0), F.lit(ON_TIME))
    for label, bound in LATENESS_BUCKETS:
        bucket = bucket.when(late_us <= bound * 1_000_000, F.lit(label))
    bucket = bucket.otherwise(F.lit(OVER_LAST))
    counted = rows.select(bucket.alias("bucket"), late_us.alias("_late")).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("rows"), F.max("_late").alias("_max_late")
    )
    labels = [ON_TIME] + [b for b, _ in LATENESS_BUCKETS] + [OVER_LAST]
    all_buckets = sales_with_order.sparkSession.createDataFrame([(b,) for b in labels], "bucket string")
    total = F.sum("rows").over(Window.partitionBy(F.lit(0)))
    out = all_buckets.join(counted, "bucket", "left").select(
        "bucket",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.col("_max_late"),
    )
    max_seconds = F.when(F.col("rows") == 0, F.lit(None)).when(
        F.col("bucket") == ON_TIME, F.lit(0)
    ).otherwise(F.floor(F.col("_max_late") / 1_000_000))
    return out.select(
        "bucket", "rows",
        (F.col("rows") / total).alias("share"),
        max_seconds.cast("bigint").alias("max_lateness_seconds"),
    )


# -- proximity reports ----------------------------------------------------------------
def franchise_nut_exposure(proximity: DataFrame) -> DataFrame:
    nuts = F.when(F.col("ingredient_type") == "nuts", F.col("franchiseID"))
    return proximity.groupBy("franchise_country").agg(
        F.count_distinct("franchiseID").alias("franchises"),
        F.count_distinct(nuts).alias("nut_franchises"),
    ).withColumn("nut_share", F.col("nut_franchises") / F.col("franchises"))


def supplier_distance_bands(proximity: DataFrame) -> DataFrame:
    d = F.col("DistanceMiles")
    band = F.when(d.isNull(), F.lit(DISTANCE_UNKNOWN))
    for label, bound in DISTANCE_BANDS:
        band = band.when(d < bound, F.lit(label))
    band = band.otherwise(F.lit(DISTANCE_TOP))
    return proximity.groupBy(band.alias("distance_band"), "approved").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum(F.col("InSameCountry").cast("int")).cast("bigint").alias("same_city"),
        F.avg("DistanceMiles").alias("avg_miles"),
    )


# -- jobs over an input folder -----------------------------------------------------------
def daily_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    return franchise_daily_revenue(_clean(spark, folder))


def product_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    return product_rank_by_franchise(_clean(spark, folder))


def top_franchises_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_franchises_by_month(_clean(spark, folder))


def monthly_growth_job(spark: SparkSession, folder: str) -> DataFrame:
    return franchise_monthly_growth(_clean(spark, folder))


def repeat_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_repeat_rate_by_franchise(_clean(spark, folder))


def approx_distinct_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_customers(_clean(spark, folder))


def approx_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_ticket_quantiles(_clean(spark, folder))


def rollup_geo_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_rollup_geo(_clean(spark, folder), read_input(spark, folder, "shop_franchises"))


def spend_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_spend_summary(_clean(spark, folder))


def rfm_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_rfm_scores(_clean(spark, folder))


def cohort_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_cohort_retention(_clean(spark, folder))


def purchase_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_purchase_sessions(_clean(spark, folder))


def pair_affinity_job(spark: SparkSession, folder: str) -> DataFrame:
    return product_pair_affinity(_clean(spark, folder))


def payment_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    return payment_method_mix(_clean(spark, folder))


def hourly_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_sales_profile(_clean(spark, folder))


def late_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lateness of shop_transactions rows in stored order (file, row index)."""
    sales = read_input(spark, folder, "shop_transactions").select(
        "dateTime",
        F.col("_metadata.file_modification_time").alias("_mtime"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.row_index").alias("_row"),
    )
    return late_sales_report(sales, ["_mtime", "_path", "_row"])


def nut_exposure_job(spark: SparkSession, folder: str) -> DataFrame:
    return franchise_nut_exposure(coffee.CoffeeBatch.from_folder(spark, folder, materialize=False).table("supplier_franchise_proximity"))


def distance_bands_job(spark: SparkSession, folder: str) -> DataFrame:
    return supplier_distance_bands(coffee.CoffeeBatch.from_folder(spark, folder, materialize=False).table("supplier_franchise_proximity"))


# -- reference SQL (DuckDB dialect) -----------------------------------------------
_CLEAN = f"clean AS ({coffee.CLEAN_SALES_SQL})"

DAILY_REVENUE_SQL = f"""
WITH {_CLEAN}
SELECT franchiseID, CAST(dateTime AS DATE) AS sale_date, count(*) AS sales,
       CAST(sum(quantity) AS BIGINT) AS units, sum(totalPrice) AS revenue
FROM clean WHERE franchiseID IS NOT NULL GROUP BY ALL
"""

PRODUCT_RANK_SQL = f"""
WITH {_CLEAN},
p AS (SELECT franchiseID, product, sum(totalPrice) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
      FROM clean WHERE franchiseID IS NOT NULL AND product IS NOT NULL GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY franchiseID ORDER BY revenue DESC) AS INTEGER)
  AS revenue_rank FROM p
"""

TOP_FRANCHISES_SQL = f"""
WITH {_CLEAN},
m AS (SELECT CAST(date_trunc('month', dateTime) AS DATE) AS sale_month, franchiseID,
             sum(totalPrice) AS revenue, count(*) AS sales
      FROM clean WHERE franchiseID IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY sale_month ORDER BY revenue DESC) AS INTEGER)
        AS revenue_rank FROM m)
SELECT sale_month, franchiseID, revenue, sales, revenue_rank FROM r WHERE revenue_rank <= 10
"""

MONTHLY_GROWTH_SQL = f"""
WITH {_CLEAN},
m AS (SELECT franchiseID, CAST(date_trunc('month', dateTime) AS DATE) AS sale_month,
             sum(totalPrice) AS revenue
      FROM clean WHERE franchiseID IS NOT NULL GROUP BY ALL)
SELECT a.franchiseID, a.sale_month, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue IS NOT NULL AND b.revenue <> 0
            THEN (a.revenue - b.revenue) / b.revenue END AS growth
FROM m a LEFT JOIN m b
  ON a.franchiseID = b.franchiseID AND b.sale_month = CAST(a.sale_month - INTERVAL 1 MONTH AS DATE)
"""

REPEAT_RATE_SQL = f"""
WITH {_CLEAN},
p AS (SELECT franchiseID, customerID, count(*) AS n FROM clean
      WHERE franchiseID IS NOT NULL AND customerID IS NOT NULL GROUP BY ALL)
SELECT franchiseID, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_rate
FROM p GROUP BY franchiseID
"""

SPEND_SUMMARY_SQL = f"""
WITH {_CLEAN},
c AS (SELECT * FROM clean WHERE customerID IS NOT NULL),
pc AS (SELECT customerID, product, count(*) AS n FROM c WHERE product IS NOT NULL GROUP BY ALL),
fav AS (SELECT customerID, product FROM (
          SELECT *, row_number() OVER (PARTITION BY customerID ORDER BY n DESC, product) AS r
          FROM pc) WHERE r = 1)
SELECT c.customerID, count(*) AS purchases, sum(totalPrice) AS spend,
       min(dateTime) AS first_purchase, max(dateTime) AS last_purchase,
       count(DISTINCT franchiseID) AS franchises, any_value(fav.product) AS favourite_product
FROM c LEFT JOIN fav ON fav.customerID = c.customerID GROUP BY c.customerID
"""

RFM_SQL = f"""
WITH {_CLEAN},
c AS (SELECT customerID, max(CAST(dateTime AS DATE)) AS last_day, count(*) AS frequency,
             sum(totalPrice) AS monetary
      FROM clean WHERE customerID IS NOT NULL GROUP BY customerID),
m AS (SELECT customerID, CAST(datediff('day', last_day, (SELECT max(last_day) FROM c)) AS INTEGER)
             AS recency_days, frequency, monetary FROM c),
n AS (SELECT count(*) AS n FROM m)
SELECT customerID, recency_days, frequency, monetary,
  CAST(6 - (1 + floor(5 * (rank() OVER (ORDER BY recency_days) - 1) / n)) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / n) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / n) AS INTEGER) AS m_score
FROM m, n
"""

COHORT_RETENTION_SQL = f"""
WITH {_CLEAN},
a AS (SELECT DISTINCT customerID, CAST(date_trunc('month', dateTime) AS DATE) AS month
      FROM clean WHERE customerID IS NOT NULL),
c AS (SELECT customerID, min(month) AS cohort_month FROM a GROUP BY customerID),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month),
g AS (SELECT c.cohort_month,
             CAST((year(a.month) - year(c.cohort_month)) * 12 + month(a.month)
                  - month(c.cohort_month) AS INTEGER) AS months_since,
             count(*) AS active_customers
      FROM a JOIN c USING (customerID) GROUP BY ALL)
SELECT g.cohort_month, g.months_since, g.active_customers, s.cohort_size,
       g.active_customers / s.cohort_size AS retention
FROM g JOIN s USING (cohort_month)
"""

SESSIONS_SQL = f"""
WITH {_CLEAN},
c AS (SELECT customerID, dateTime, totalPrice, franchiseID FROM clean WHERE customerID IS NOT NULL),
l AS (SELECT *, lag(dateTime) OVER (PARTITION BY customerID ORDER BY dateTime) AS prev FROM c),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR dateTime - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
               OVER (PARTITION BY customerID ORDER BY dateTime
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn FROM l)
SELECT customerID, min(dateTime) AS session_start, max(dateTime) AS session_end, count(*) AS sales,
       sum(totalPrice) AS revenue, count(DISTINCT franchiseID) AS franchises
FROM s GROUP BY customerID, sn
"""

PAIR_AFFINITY_SQL = f"""
WITH {_CLEAN},
b AS (SELECT DISTINCT customerID, product FROM clean
      WHERE customerID IS NOT NULL AND product IS NOT NULL),
n AS (SELECT product, count(*) AS n FROM b GROUP BY product),
t AS (SELECT count(DISTINCT customerID) AS c FROM b),
p AS (SELECT x.product AS product_a, y.product AS product_b, count(*) AS customers_both
      FROM b x JOIN b y ON x.customerID = y.customerID AND x.product < y.product GROUP BY ALL)
SELECT p.product_a, p.product_b, p.customers_both, na.n AS customers_a, nb.n AS customers_b,
       p.customers_both / t.c AS support,
       (p.customers_both / t.c) / ((na.n / t.c) * (nb.n / t.c)) AS lift
FROM p JOIN n na ON na.product = p.product_a JOIN n nb ON nb.product = p.product_b, t
"""

PAYMENT_MIX_SQL = f"""
WITH {_CLEAN},
m AS (SELECT CAST(date_trunc('month', dateTime) AS DATE) AS sale_month,
             CASE WHEN paymentMethod IS NULL OR trim(paymentMethod) = '' THEN 'unknown'
                  ELSE lower(trim(paymentMethod)) END AS payment_method, totalPrice FROM clean),
g AS (SELECT sale_month, payment_method, count(*) AS sales, sum(totalPrice) AS revenue
      FROM m GROUP BY ALL)
SELECT *, sales / sum(sales) OVER (PARTITION BY sale_month) AS share FROM g
"""

HOURLY_PROFILE_SQL = f"""
WITH {_CLEAN}
SELECT CAST(isodow(dateTime) AS INTEGER) AS weekday, CAST(hour(dateTime) AS INTEGER) AS hour,
       count(*) AS sales, avg(totalPrice) AS avg_ticket, CAST(sum(quantity) AS BIGINT) AS units
FROM clean GROUP BY ALL
"""

ROLLUP_GEO_SQL = f"""
WITH {_CLEAN},
f AS (SELECT DISTINCT franchiseID, country, city FROM shop_franchises),
j AS (SELECT f.country, f.city, clean.franchiseID, clean.totalPrice FROM clean
      JOIN f ON f.franchiseID = clean.franchiseID)
SELECT CASE grouping(country, city, franchiseID) WHEN 0 THEN 'franchise' WHEN 1 THEN 'city'
            WHEN 3 THEN 'country' ELSE 'total' END AS level,
       country, city, franchiseID, count(*) AS sales, sum(totalPrice) AS revenue
FROM j GROUP BY ROLLUP (country, city, franchiseID)
"""

LATE_SALES_SQL = """
WITH r AS (SELECT dateTime, file_row_number AS rn
           FROM read_parquet(getvariable('sales_path'), file_row_number = true)),
p AS (SELECT *, max(dateTime) OVER (ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             AS prior FROM r),
l AS (SELECT epoch_us(prior) - epoch_us(dateTime) AS late FROM p),
b AS (SELECT CASE WHEN late IS NULL OR late <= 0 THEN 'on_time'
                  WHEN late <= 3600000000 THEN 'up_to_1h'
                  WHEN late <= 86400000000 THEN '1h_to_1d'
                  WHEN late <= 604800000000 THEN '1d_to_7d' ELSE 'over_7d' END AS bucket, late
      FROM l),
g AS (SELECT bucket, count(*) AS rows, max(late) AS ml FROM b GROUP BY bucket),
k AS (SELECT * FROM (VALUES ('on_time'), ('up_to_1h'), ('1h_to_1d'), ('1d_to_7d'), ('over_7d'))
      AS v(bucket))
SELECT k.bucket, coalesce(g.rows, 0) AS rows, coalesce(g.rows, 0) / (SELECT count(*) FROM r) AS share,
       CASE WHEN g.rows IS NULL THEN NULL WHEN k.bucket = 'on_time' THEN 0
            ELSE CAST(floor(g.ml / 1000000) AS BIGINT) END AS max_lateness_seconds
FROM k LEFT JOIN g USING (bucket)
"""

NUT_EXPOSURE_SQL = f"""
SELECT franchise_country, count(DISTINCT franchiseID) AS franchises,
       count(DISTINCT CASE WHEN ingredient_type = 'nuts' THEN franchiseID END) AS nut_franchises,
       count(DISTINCT CASE WHEN ingredient_type = 'nuts' THEN franchiseID END)
         / count(DISTINCT franchiseID) AS nut_share
FROM ({coffee.PROXIMITY_SQL}) GROUP BY franchise_country
"""

DISTANCE_BANDS_SQL = f"""
SELECT CASE WHEN DistanceMiles IS NULL THEN 'unknown' WHEN DistanceMiles < 100 THEN '<100'
            WHEN DistanceMiles < 500 THEN '100-500' WHEN DistanceMiles < 2000 THEN '500-2000'
            ELSE '>=2000' END AS distance_band, approved, count(*) AS pairs,
       CAST(count(*) FILTER (WHERE InSameCountry) AS BIGINT) AS same_city,
       avg(DistanceMiles) AS avg_miles
FROM ({coffee.PROXIMITY_SQL}) GROUP BY ALL
"""
