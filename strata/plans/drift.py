"""How far new loans have drifted from those that the default model learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.parsing import month_start
from strata.plans import lending
from strata.sources.store import read_input

ATTRIBUTES = ["loan_grade", "loan_term", "loan_purpose", "emp_length", "emp_home_ownership", "emp_annual_inc",
              "emp_dti", "emp_addr_state", "credit_open_acc", "credit_revol_bal", "credit_revol_util"]
#: The last year of issue that the default model is trained on, and the share that stands for none.
BASELINE_YEAR, NO_SHARE = 2016, 0.0001


def application_drift(records: DataFrame) -> DataFrame:
    """Population stability index of each attribute and quarter against the loans
    issued up to ``BASELINE_YEAR``: the sum over values of (q - b) * ln(q / b),
    with q and b a value's shares. NULL counts as a value.

    All attributes are counted in one pass. What follows works on one row
    per quarter, attribute and value.
    """
    exprs = lending.LOAN_EXPRS | lending.EMPLOYEE_EXPRS | lending.CREDIT_EXPRS
    issued = month_start(F.col("issue_d"))
    quarter = F.when(F.year("issued") > BASELINE_YEAR, F.trunc("issued", "quarter"))
    values = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), exprs[a]().cast("string").alias("value")) for a in ATTRIBUTES])).alias("x")
    counts = (records.select(issued.alias("issued"), values).filter("issued IS NOT NULL")
              .groupBy(quarter.alias("issue_quarter"), "x.attribute", "x.value").agg(F.count("*").alias("n")))
    # One row per value, with its count in every period that has it.
    spread = counts.groupBy("attribute", "value").agg(
        F.coalesce(F.sum(F.when(F.col("issue_quarter").isNull(), F.col("n"))), F.lit(0)).alias("b"),
        F.map_from_entries(F.collect_list(F.when(F.col("issue_quarter").isNotNull(), F.struct("issue_quarter", "n")))).alias("by_quarter"))
    baseline = counts.filter("issue_quarter IS NULL").groupBy("attribute").agg(F.sum("n").alias("baseline"))
    quarters = counts.filter("issue_quarter IS NOT NULL").groupBy("attribute", "issue_quarter").agg(F.sum("n").alias("loans"))
    q = F.greatest(F.coalesce(F.col("by_quarter")[F.col("issue_quarter")], F.lit(0)) / F.col("loans"), F.lit(0.0))
    b = F.col("b") / F.col("baseline")
    q, b = (F.when(x == 0, NO_SHARE).otherwise(x) for x in (q, b))
    found = (F.col("b") > 0) | F.map_contains_key("by_quarter", F.col("issue_quarter"))
    return (quarters.join(spread, "attribute").join(baseline, "attribute", "left").filter(found)
            .groupBy("issue_quarter", "attribute").agg(F.first("loans").alias("loans"), F.sum((q - b) * F.log(q / b)).alias("stability_index")))


def application_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    return application_drift(read_input(spark, folder, "loan_records"))


# -- reference SQL (DuckDB dialect) ---------------------------------------------------
APPLICATION_DRIFT_SQL = f"""
WITH r AS (SELECT {lending.month_sql("issue_d")} AS m, a.* FROM (
    SELECT *, row_number() OVER () AS k FROM loan_records) l JOIN (
    SELECT {", ".join(ATTRIBUTES)}, row_number() OVER () AS k FROM ({lending.RECORD_ATTRIBUTES_SQL})) a ON a.k = l.k),
v AS ({" UNION ALL ".join(f"SELECT m, '{a}' AS attribute, coalesce({a}, '(none)') AS v FROM r WHERE m IS NOT NULL" for a in ATTRIBUTES)}),
b AS (SELECT attribute, v, count(*) / sum(count(*)) OVER (PARTITION BY attribute) AS b FROM v WHERE year(m) <= {BASELINE_YEAR} GROUP BY 1, 2),
q AS (SELECT date_trunc('quarter', m)::DATE AS t, attribute, v, count(*) AS n FROM v WHERE year(m) > {BASELINE_YEAR} GROUP BY 1, 2, 3),
t AS (SELECT t, attribute, sum(n) AS loans FROM q GROUP BY 1, 2),
g AS (SELECT t.t, t.attribute, t.loans, b.v FROM t JOIN b ON b.attribute = t.attribute
      UNION SELECT q.t, q.attribute, t.loans, q.v FROM q JOIN t ON t.t = q.t AND t.attribute = q.attribute),
s AS (SELECT g.t, g.attribute, g.loans, coalesce(q.n / g.loans, {NO_SHARE}) AS q, coalesce(b.b, {NO_SHARE}) AS b
      FROM g LEFT JOIN q ON q.t = g.t AND q.attribute = g.attribute AND q.v = g.v LEFT JOIN b ON b.attribute = g.attribute AND b.v = g.v)
SELECT t AS issue_quarter, attribute, CAST(any_value(loans) AS BIGINT) AS loans,
       CASE WHEN (SELECT count(*) FROM b) > 0 THEN sum((q - b) * ln(q / b)) END AS stability_index
FROM s GROUP BY 1, 2
"""
