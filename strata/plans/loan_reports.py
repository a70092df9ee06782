"""Portfolio reports over loan records.

Each record counts as one loan (exact repeats included). Text fields are
parsed and banded with the same expressions as the lending silver tables
(``strata.plans.lending``), so a report and the tables always agree.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.parsing import month_start, percent_points, scrub_number
from strata.operators.ranking import rank_descending
from strata.plans import lending
from strata.sources.store import read_input

# Status columns of the income-band cross-table: (column, loan_status value).
STATUS_COLUMNS = [
    ("current", "Current"), ("fully_paid", "Fully Paid"), ("charged_off", "Charged Off"),
    ("defaulted", "Default"), ("late_16_30", "Late (16-30 days)"),
    ("late_31_120", "Late (31-120 days)"), ("in_grace", "In Grace Period"),
]
ACTIVE_STATUSES = ["Current", "In Grace Period", "Late (16-30 days)", "Late (31-120 days)"]
HARDSHIP_FLAG = "Y"
TOP_TITLES = 20
CREDIT_AGE_BUCKET_YEARS = 5
DEFAULT_SAMPLE_FRACTION = 0.1


def _defaults() -> Column:
    return F.sum(lending.is_default(F.col("loan_status")).cast("int")).cast("bigint")


def _rate_columns() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("loans"),
        _defaults().alias("defaults"),
    ]


def _with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("default_rate", F.col("defaults") / F.col("loans"))


def default_rate_by_grade(records: DataFrame) -> DataFrame:
    rate = percent_points(F.col("int_rate"))
    return _with_rate(records.groupBy("grade").agg(*_rate_columns(), F.avg(rate).alias("avg_int_rate"))).select(
        "grade", "loans", "defaults", "default_rate", "avg_int_rate"
    )


def employment_length_risk(records: DataFrame) -> DataFrame:
    return _with_rate(records.groupBy("emp_length").agg(*_rate_columns(), F.avg("dti").alias("avg_dti"))).select(
        "emp_length", "loans", "defaults", "default_rate", "avg_dti"
    )


def credit_health_profile(records: DataFrame) -> DataFrame:
    labels = [
        lending.CREDIT_EXPRS["credit_revol_util"]().alias("credit_revol_util"),
        lending.CREDIT_EXPRS["credit_revol_bal"]().alias("credit_revol_bal"),
        lending.CREDIT_EXPRS["credit_inq_last_12m"]().alias("credit_inq_last_12m"),
    ]
    return _with_rate(records.groupBy(*labels).agg(*_rate_columns()))


def credit_line_age_profile(records: DataFrame) -> DataFrame:
    """Default rate by age of the oldest credit line at issue, in five-year
    buckets; unreadable months or negative ages form the NULL bucket."""
    issue, first = month_start(F.col("issue_d")), month_start(F.col("earliest_cr_line"))
    age = (F.year(issue) - F.year(first)) * 12 + F.month(issue) - F.month(first)
    bucket = F.when(age >= 0, (F.floor(age / (12 * CREDIT_AGE_BUCKET_YEARS)) * CREDIT_AGE_BUCKET_YEARS).cast("int"))
    return _with_rate(records.groupBy(bucket.alias("age_bucket")).agg(*_rate_columns()))


def loan_portfolio_cube(records: DataFrame) -> DataFrame:
    """Counts and funded amounts for every (state, purpose), per state, per
    purpose and overall; the flags tell a rolled-up NULL from a real one."""
    cube = records.cube("addr_state", "purpose").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("funded_amnt").alias("funded_total"),
        F.grouping("addr_state").alias("_gs"),
        F.grouping("purpose").alias("_gp"),
    )
    return cube.select(
        "addr_state", "purpose",
        (F.col("_gs") == 1).alias("is_all_state"),
        (F.col("_gp") == 1).alias("is_all_purpose"),
        "loans", "funded_total",
    )


def income_band_status_matrix(records: DataFrame) -> DataFrame:
    """One row per income band, one count column per loan status (a fixed
    list, so no pivot pass is needed to discover the columns)."""
    status = F.col("loan_status")
    known = [s for _, s in STATUS_COLUMNS]
    counts = [F.sum((status == value).cast("int")).cast("bigint").alias(name) for name, value in STATUS_COLUMNS]
    other = F.sum(F.when(status.isNull() | ~status.isin(known), 1).otherwise(0)).cast("bigint").alias("other_status")
    band = lending.EMPLOYEE_EXPRS["emp_annual_inc"]().alias("income_band")
    out = records.groupBy(band).agg(*counts, other)
    return out.select("income_band", *[F.coalesce(F.col(n), F.lit(0)).alias(n) for n, _ in STATUS_COLUMNS], "other_status")


def next_payment_schedule(records: DataFrame) -> DataFrame:
    amount = scrub_number(F.col("out_prncp").cast("string"))
    active = records.filter(F.col("loan_status").isin(ACTIVE_STATUSES))
    return active.groupBy(month_start(F.col("next_pymnt_d")).alias("next_month")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum(amount).alias("outstanding"),
        F.sum(amount.isNull().cast("int")).cast("bigint").alias("unreadable_amounts"),
    )


def hardship_exposure(records: DataFrame) -> DataFrame:
    flagged = F.col("hardship_flag") == HARDSHIP_FLAG
    out = records.groupBy("addr_state").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum(F.coalesce(flagged, F.lit(False)).cast("int")).cast("bigint").alias("hardship_loans"),
        F.coalesce(F.sum(F.when(flagged, F.col("funded_amnt"))), F.lit(0.0)).alias("hardship_funded"),
    )
    return out.withColumn("hardship_share", F.col("hardship_loans") / F.col("loans"))


def title_key(col: Column) -> Column:
    """Job title normalised: Unicode white space trimmed and collapsed to one
    blank, lower-cased."""
    collapsed = F.regexp_replace(col, r"(?U)\s+", " ")
    trimmed = F.regexp_replace(collapsed, r"^ | $", "")
    return F.lower(trimmed)


def top_job_titles(records: DataFrame, top: int = TOP_TITLES) -> DataFrame:
    """Most common normalised titles with average income; ties at the
    boundary are kept. The rank over all titles is computed distributed."""
    keyed = records.select(title_key(F.col("emp_title")).alias("title_key"), "annual_inc").filter(
        F.col("title_key").isNotNull() & (F.col("title_key") != "")
    )
    per_title = keyed.groupBy("title_key").agg(
        F.count(F.lit(1)).alias("loans"), F.avg("annual_inc").alias("avg_income")
    )
    ranked = rank_descending(per_title, "loans", "title_rank")
    return ranked.filter(F.col("title_rank") <= top).select("title_key", "loans", "avg_income", "title_rank")


def interest_rate_by_subgrade(records: DataFrame) -> DataFrame:
    rate = percent_points(F.col("int_rate"))
    return records.groupBy("sub_grade").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count(rate).alias("rated"),
        F.min(rate).alias("min_rate"),
        F.avg(rate).alias("avg_rate"),
        F.max(rate).alias("max_rate"),
        F.stddev_samp(rate).alias("std_rate"),
    )


def repayment_progress_by_term(records: DataFrame) -> DataFrame:
    paid = scrub_number(F.col("total_pymnt").cast("string"))
    out = records.groupBy(F.trim(F.col("term")).alias("term"), "loan_status").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("funded_amnt").alias("funded"),
        F.coalesce(F.sum(paid), F.lit(0.0)).alias("paid"),
    )
    ratio = F.when(F.col("funded") != 0, F.col("paid") / F.col("funded"))
    return out.withColumn("paid_ratio", ratio)


def loan_amount_quantiles_by_grade(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx("loan_amnt", [0.25, 0.5, 0.75, 0.95], accuracy)
    return records.groupBy("grade").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "grade", "n", *[F.col("q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p95"])]
    )


def stratified_sample(
    records: DataFrame,
    fractions: Mapping[str | None, float] | None = None,
    default_fraction: float = DEFAULT_SAMPLE_FRACTION,
    seed: int = 42,
) -> DataFrame:
    """Each record chosen independently with its grade's fraction (grades
    not listed, NULL included unless given under ``None``, use
    ``default_fraction``). Deterministic for a seed and a fixed input layout."""
    fractions = dict(fractions or {})
    grade = F.col("grade")
    fraction = F.when(grade.isNull(), F.lit(float(fractions.pop(None, default_fraction))))
    for value, f in fractions.items():
        fraction = fraction.when(grade == F.lit(value), F.lit(float(f)))
    fraction = fraction.otherwise(F.lit(float(default_fraction)))
    return records.filter(F.rand(seed) < fraction)


# -- jobs over an input folder -------------------------------------------------------
def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "loan_records")


def default_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    return default_rate_by_grade(_records(spark, folder))


def employment_risk_job(spark: SparkSession, folder: str) -> DataFrame:
    return employment_length_risk(_records(spark, folder))


def credit_health_job(spark: SparkSession, folder: str) -> DataFrame:
    return credit_health_profile(_records(spark, folder))


def credit_age_job(spark: SparkSession, folder: str) -> DataFrame:
    return credit_line_age_profile(_records(spark, folder))


def portfolio_cube_job(spark: SparkSession, folder: str) -> DataFrame:
    return loan_portfolio_cube(_records(spark, folder))


def income_status_job(spark: SparkSession, folder: str) -> DataFrame:
    return income_band_status_matrix(_records(spark, folder))


def payment_schedule_job(spark: SparkSession, folder: str) -> DataFrame:
    return next_payment_schedule(_records(spark, folder))


def hardship_job(spark: SparkSession, folder: str) -> DataFrame:
    return hardship_exposure(_records(spark, folder))


def job_titles_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_job_titles(_records(spark, folder))


def subgrade_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    return interest_rate_by_subgrade(_records(spark, folder))


def repayment_job(spark: SparkSession, folder: str) -> DataFrame:
    return repayment_progress_by_term(_records(spark, folder))


def amount_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return loan_amount_quantiles_by_grade(_records(spark, folder))


def stratified_sample_job(spark: SparkSession, folder: str) -> DataFrame:
    return stratified_sample(_records(spark, folder))


# -- reference SQL (DuckDB dialect) ---------------------------------------------------
_DEF = "count(*) FILTER (WHERE loan_status IN ('Charged Off', 'Default'))"

DEFAULT_RATE_SQL = f"""
SELECT grade, count(*) AS loans, {_DEF} AS defaults, {_DEF} / count(*) AS default_rate,
       avg({lending.INT_RATE_SQL}) AS avg_int_rate
FROM loan_records GROUP BY grade
"""

EMPLOYMENT_RISK_SQL = f"""
SELECT emp_length, count(*) AS loans, {_DEF} AS defaults, {_DEF} / count(*) AS default_rate,
       avg(dti) AS avg_dti
FROM loan_records GROUP BY emp_length
"""

CREDIT_HEALTH_SQL = f"""
SELECT credit_revol_util, credit_revol_bal, credit_inq_last_12m, count(*) AS loans,
       count(*) FILTER (WHERE loan_status IN ('Charged Off', 'Default')) AS defaults,
       count(*) FILTER (WHERE loan_status IN ('Charged Off', 'Default')) / count(*) AS default_rate
FROM ({lending.RECORD_ATTRIBUTES_SQL})
GROUP BY ALL
"""

CREDIT_AGE_SQL = f"""
WITH a AS (SELECT loan_status,
  (year({lending.month_sql("issue_d")}) - year({lending.month_sql("earliest_cr_line")})) * 12
  + month({lending.month_sql("issue_d")}) - month({lending.month_sql("earliest_cr_line")}) AS age
  FROM loan_records)
SELECT CAST(CASE WHEN age >= 0 THEN floor(age / 60) * 5 END AS INTEGER) AS age_bucket,
       count(*) AS loans, {_DEF} AS defaults, {_DEF} / count(*) AS default_rate
FROM a GROUP BY ALL
"""

PORTFOLIO_CUBE_SQL = """
SELECT addr_state, purpose, grouping(addr_state) = 1 AS is_all_state,
       grouping(purpose) = 1 AS is_all_purpose, count(*) AS loans, sum(funded_amnt) AS funded_total
FROM loan_records GROUP BY CUBE (addr_state, purpose)
"""

INCOME_STATUS_SQL = f"""
SELECT emp_annual_inc AS income_band,
  count(*) FILTER (WHERE loan_status = 'Current') AS current,
  count(*) FILTER (WHERE loan_status = 'Fully Paid') AS fully_paid,
  count(*) FILTER (WHERE loan_status = 'Charged Off') AS charged_off,
  count(*) FILTER (WHERE loan_status = 'Default') AS defaulted,
  count(*) FILTER (WHERE loan_status = 'Late (16-30 days)') AS late_16_30,
  count(*) FILTER (WHERE loan_status = 'Late (31-120 days)') AS late_31_120,
  count(*) FILTER (WHERE loan_status = 'In Grace Period') AS in_grace,
  count(*) FILTER (WHERE loan_status IS NULL OR loan_status NOT IN ('Current', 'Fully Paid',
    'Charged Off', 'Default', 'Late (16-30 days)', 'Late (31-120 days)', 'In Grace Period'))
    AS other_status
FROM ({lending.RECORD_ATTRIBUTES_SQL}) GROUP BY emp_annual_inc
"""

PAYMENT_SCHEDULE_SQL = f"""
SELECT {lending.month_sql("next_pymnt_d")} AS next_month, count(*) AS loans,
       sum({lending.scrub_sql("out_prncp")}) AS outstanding,
       count(*) FILTER (WHERE {lending.scrub_sql("out_prncp")} IS NULL) AS unreadable_amounts
FROM loan_records
WHERE loan_status IN ('Current', 'In Grace Period', 'Late (16-30 days)', 'Late (31-120 days)')
GROUP BY ALL
"""

HARDSHIP_SQL = """
SELECT addr_state, count(*) AS loans, count(*) FILTER (WHERE hardship_flag = 'Y') AS hardship_loans,
       coalesce(sum(funded_amnt) FILTER (WHERE hardship_flag = 'Y'), 0) AS hardship_funded,
       count(*) FILTER (WHERE hardship_flag = 'Y') / count(*) AS hardship_share
FROM loan_records GROUP BY addr_state
"""

JOB_TITLES_SQL = """
WITH k AS (SELECT lower(trim(regexp_replace(emp_title, '\\s+', ' ', 'g'))) AS title_key, annual_inc
           FROM loan_records),
g AS (SELECT title_key, count(*) AS loans, avg(annual_inc) AS avg_income FROM k
      WHERE title_key IS NOT NULL AND title_key <> '' GROUP BY title_key),
r AS (SELECT *, CAST(rank() OVER (ORDER BY loans DESC) AS INTEGER) AS title_rank FROM g)
SELECT * FROM r WHERE title_rank <= 20
"""

SUBGRADE_RATES_SQL = f"""
SELECT sub_grade, count(*) AS loans, count({lending.INT_RATE_SQL}) AS rated,
       min({lending.INT_RATE_SQL}) AS min_rate, avg({lending.INT_RATE_SQL}) AS avg_rate,
       max({lending.INT_RATE_SQL}) AS max_rate, stddev_samp({lending.INT_RATE_SQL}) AS std_rate
FROM loan_records GROUP BY sub_grade
"""

REPAYMENT_SQL = f"""
SELECT trim(term) AS term, loan_status, count(*) AS loans, sum(funded_amnt) AS funded,
       coalesce(sum({lending.scrub_sql("total_pymnt")}), 0) AS paid,
       CASE WHEN sum(funded_amnt) <> 0
            THEN coalesce(sum({lending.scrub_sql("total_pymnt")}), 0) / sum(funded_amnt) END
         AS paid_ratio
FROM loan_records GROUP BY ALL
"""
