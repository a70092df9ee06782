"""Reports on the monthly loan status reports of a servicer.

A loan has one report per month that counts: the latest received, ties going to the
greatest status and then the greatest principal. Reports of a loan are reduced
to these before anything orders them, so a loan that was reported very often
weighs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.parsing import month_start
from strata.plans.lending import is_default, month_sql
from strata.sources.store import read_input


def counting_reports(reports: DataFrame) -> DataFrame:
    """(loan_number, month, loan_status, out_prncp): the report that counts for
    each loan and month. Reports without a readable month are left out."""
    latest = F.max(F.struct("received_at", "loan_status", "out_prncp"))
    return (reports.withColumn("month", month_start(F.col("report_month"))).filter(F.col("month").isNotNull())
            .groupBy("loan_number", "month").agg(latest.alias("report"))
            .select("loan_number", "month", "report.loan_status", "report.out_prncp"))


def months_between(earlier: Column, later: Column) -> Column:
    return (12 * (F.year(later) - F.year(earlier)) + F.month(later) - F.month(earlier)).cast("int")


def vintage_curves(reports: DataFrame) -> DataFrame:
    """Cumulative default rate of the loans issued in each month, by months on book.

    A loan belongs to its earliest readable issue month, and has defaulted from
    the first month since then whose report says so. Every curve runs from month
    0 to the latest reported month of all loans, months without new defaults included.
    """
    months = counting_reports(reports)
    issued = (reports.groupBy("loan_number").agg(F.min(month_start(F.col("issue_d"))).alias("issue_month"))
              .filter(F.col("issue_month").isNotNull()))
    failing = months.filter(is_default(F.col("loan_status"))).groupBy("loan_number").agg(F.collect_set("month").alias("months"))
    first = F.array_min(F.filter("months", lambda m: m >= F.col("issue_month")))
    loans = issued.join(failing, "loan_number", "left").select("issue_month", months_between(F.col("issue_month"), first).alias("months_on_book"))
    counts = loans.groupBy("issue_month", "months_on_book").agg(F.count("*").alias("n"))
    # From here on there is one row per issue month and month on book.
    last = reports.agg(F.max(month_start(F.col("report_month"))).alias("last"))
    sizes = counts.groupBy("issue_month").agg(F.sum("n").alias("loans"))
    age = months_between(F.col("issue_month"), F.lit(last.first()[0]))
    curve = sizes.withColumn("months_on_book", F.explode(F.when(age >= 0, F.sequence(F.lit(0), age))))
    so_far = F.sum(F.coalesce("n", F.lit(0))).over(Window.partitionBy("issue_month").orderBy("months_on_book"))
    return (curve.join(counts, ["issue_month", "months_on_book"], "left").withColumn("defaults", so_far)
            .select("issue_month", "months_on_book", "loans", "defaults", (F.col("defaults") / F.col("loans")).alias("default_rate")))


def roll_rates(reports: DataFrame) -> DataFrame:
    """How many loans, and how much principal, move from each status to each other
    between two consecutive months. A month without a report starts no move."""
    then = Window.partitionBy("loan_number").orderBy("month")
    moves = (counting_reports(reports)
             .withColumns({"next_month": F.lead("month").over(then), "to_status": F.lead("loan_status").over(then)})
             .filter(F.col("next_month") == F.add_months("month", 1)))
    counts = (moves.groupBy(F.col("month").alias("from_month"), F.col("loan_status").alias("from_status"), "to_status")
              .agg(F.count("*").alias("loans"), F.sum("out_prncp").alias("balance")))
    starting = F.sum("loans").over(Window.partitionBy("from_month", "from_status"))
    return counts.withColumn("roll_rate", F.col("loans") / starting)


# -- jobs over an input folder -------------------------------------------------------
def vintage_curves_job(spark: SparkSession, folder: str) -> DataFrame:
    return vintage_curves(read_input(spark, folder, "loan_status_reports"))


def roll_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    return roll_rates(read_input(spark, folder, "loan_status_reports"))


# -- reference SQL (DuckDB dialect) ---------------------------------------------------
COUNTING_SQL = f"""
SELECT loan_number, m AS month, loan_status, out_prncp FROM (
  SELECT *, {month_sql("report_month")} AS m, row_number() OVER (
    PARTITION BY loan_number, {month_sql("report_month")}
    ORDER BY received_at DESC, loan_status DESC NULLS LAST, out_prncp DESC NULLS LAST) AS place
  FROM loan_status_reports)
WHERE m IS NOT NULL AND place = 1
"""

VINTAGE_CURVES_SQL = f"""
WITH c AS ({COUNTING_SQL}),
i AS (SELECT loan_number, min({month_sql("issue_d")}) AS issue_month FROM loan_status_reports GROUP BY 1),
l AS (SELECT i.loan_number, i.issue_month, min(c.month) AS failed FROM i
      LEFT JOIN c ON c.loan_number = i.loan_number AND c.month >= i.issue_month AND c.loan_status IN ('Charged Off', 'Default')
      WHERE i.issue_month IS NOT NULL GROUP BY 1, 2),
last AS (SELECT max({month_sql("report_month")}) AS m FROM loan_status_reports),
grid AS (SELECT issue_month, unnest(range(0, 1 + datediff('month', issue_month, (SELECT m FROM last)))) AS k
         FROM (SELECT DISTINCT issue_month FROM l))
SELECT g.issue_month, CAST(g.k AS INTEGER) AS months_on_book, count(*) AS loans,
       count(*) FILTER (WHERE datediff('month', l.issue_month, l.failed) <= g.k) AS defaults,
       count(*) FILTER (WHERE datediff('month', l.issue_month, l.failed) <= g.k) / count(*) AS default_rate
FROM grid g JOIN l ON l.issue_month = g.issue_month GROUP BY 1, 2
"""

ROLL_RATES_SQL = f"""
WITH c AS ({COUNTING_SQL}),
m AS (SELECT a.month AS from_month, a.loan_status AS from_status, b.loan_status AS to_status, a.out_prncp
      FROM c a JOIN c b ON a.loan_number = b.loan_number AND b.month = a.month + INTERVAL 1 MONTH),
n AS (SELECT from_month, from_status, to_status, count(*) AS loans, sum(out_prncp) AS balance FROM m GROUP BY 1, 2, 3)
SELECT *, loans / sum(loans) OVER (PARTITION BY from_month, from_status) AS roll_rate FROM n
"""
