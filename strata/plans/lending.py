"""Lending domain: loan records → keyed silver rows → four dimensions, an
activity fact and five marts.

Loan records carry no natural key and identical records stand for separate
loans. Each record gets four surrogate keys (loan_id, emp_id, credit_id,
date_id) from its identity in the input (file path and row index); the keyed
rows are stored once, and every dimension and the fact are projections of
that stored table. All of them are therefore one row per record, and each
mart (the dimensions joined to the fact on their keys) equals a projection
of the keyed rows; ``marts_from_keyed`` builds the marts that way, with no
shuffle or join state, and ``employee_loans`` and its siblings are the
general joins for dimensions and facts from elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.keys import surrogate_key
from strata.functions.labels import Band, band, recode, top_code
from strata.functions.parsing import (
    month_start,
    percent_points,
    scrub_number,
    truncate_whole,
    utilisation_points,
)
from strata.sources.store import Warehouse

SCHEMA = "lending"
KEY_NAMES = ["loan_id", "emp_id", "credit_id", "date_id"]
IDENTITY = ["_record_file", "_record_row"]

# -- labelling rules (first match wins, ranges include both ends) -------------
# loan_delinq_2yrs on delinq_2yrs truncated toward zero.
DELINQUENCY_BANDS = [Band("Yes", high=2)]
DELINQUENCY_DEFAULT = "No"
# emp_pymnt_plan: exactly 'y' is Yes.
PAYMENT_PLAN_CODES = {"y": "Yes"}
PAYMENT_PLAN_DEFAULT = "No"
# emp_dti on the raw ratio.
DTI_BANDS = [Band("Good", high=20), Band("Fair", 21, 40)]
DTI_DEFAULT = "Bad"
# emp_annual_inc on income truncated toward zero.
INCOME_BANDS = [
    Band("Very Low Income", high=30000),
    Band("Low Income", 30001, 50000),
    Band("Fair Income", 50001, 70000),
    Band("High Income", 70001, 100000),
]
INCOME_DEFAULT = "Very High Income"
# Account counts: credit_open_acc and credit_acc_open_past_24mths on the raw
# value, credit_total_acc on total_acc truncated toward zero.
ACCOUNT_BANDS = [Band("Healthy", high=5), Band("Unhealthy", 6, 12), Band("Very Unhealthy", 12, 20)]
ACCOUNT_DEFAULT = "Excessive & Concerning"
# credit_inq_last_12m on the raw value.
INQUIRY_BANDS = [Band("Healthy", high=4)]
INQUIRY_DEFAULT = "Unhealthy"
# credit_revol_bal on the raw balance.
BALANCE_BANDS = [
    Band("Healthy", high=15000, high_inclusive=False),
    Band("Okay", 15000, 30000),
    Band("Very Unhealthy", 30001, 45000),
]
BALANCE_DEFAULT = "Excessive & Concerning"
# credit_revol_util on the utilisation points truncated toward zero.
UTILISATION_BANDS = [Band("Good", high=30), Band("Fair", 31, 45)]
UTILISATION_DEFAULT = "Bad"
# Top codes: the value as text up to the cap, else '>cap'.
INQUIRY_6M_CAP = 4
PUBLIC_RECORD_CAP = 4
OPEN_ACC_6M_CAP = 3

DEFAULT_STATUSES = ["Charged Off", "Default"]

LOAN_ATTRIBUTES = [
    "loan_grade", "loan_sub_grade", "loan_term", "loan_status", "loan_purpose", "loan_title",
    "loan_delinq_2yrs", "loan_application_type",
]
EMPLOYEE_ATTRIBUTES = [
    "emp_title", "emp_length", "emp_home_ownership", "emp_annual_inc", "emp_verification_status",
    "emp_pymnt_plan", "emp_zip_code", "emp_addr_state", "emp_dti",
]
CREDIT_ATTRIBUTES = [
    "credit_inq_last_6mths", "credit_open_acc", "credit_pub_rec", "credit_inq_last_12m",
    "credit_acc_open_past_24mths", "credit_revol_bal", "credit_revol_util", "credit_total_acc",
    "credit_open_acc_6m",
]
TIME_ATTRIBUTES = [
    "date_last_pymnt_d", "date_next_pymnt_d", "date_last_credit_pull_d", "date_earliest_cr_line",
]
MEASURES = [
    "loan_amnt", "funded_amnt", "funded_amnt_inv", "int_rate", "out_prncp", "out_prncp_inv",
    "total_pymnt", "total_pymnt_inv", "last_pymnt_amnt", "emp_annual_inc_amnt",
]
FACT_COLUMNS = ["loan_activity_id", "loan_id", "emp_id", "credit_id", "date_id"] + MEASURES


# -- labels as expressions over a keyed record ----------------------------------
def delinquency_flag(c: Column) -> Column:
    return band(truncate_whole(c), DELINQUENCY_BANDS, DELINQUENCY_DEFAULT)


def payment_plan_flag(c: Column) -> Column:
    return recode(c, PAYMENT_PLAN_CODES, default=PAYMENT_PLAN_DEFAULT)


def dti_band(c: Column) -> Column:
    return band(c, DTI_BANDS, DTI_DEFAULT)


def income_band(c: Column) -> Column:
    return band(truncate_whole(c), INCOME_BANDS, INCOME_DEFAULT)


def account_band(c: Column) -> Column:
    return band(c, ACCOUNT_BANDS, ACCOUNT_DEFAULT)


def inquiry_band(c: Column) -> Column:
    return band(c, INQUIRY_BANDS, INQUIRY_DEFAULT)


def balance_band(c: Column) -> Column:
    return band(c, BALANCE_BANDS, BALANCE_DEFAULT)


def utilisation_band(c: Column) -> Column:
    return band(truncate_whole(utilisation_points(c)), UTILISATION_BANDS, UTILISATION_DEFAULT)


def is_default(status: Column) -> Column:
    return F.coalesce(status.isin(DEFAULT_STATUSES), F.lit(False))


LOAN_EXPRS = {
    "loan_grade": lambda: F.col("grade"),
    "loan_sub_grade": lambda: F.col("sub_grade"),
    "loan_term": lambda: F.col("term"),
    "loan_status": lambda: F.col("loan_status"),
    "loan_purpose": lambda: F.col("purpose"),
    "loan_title": lambda: F.col("title"),
    "loan_delinq_2yrs": lambda: delinquency_flag(F.col("delinq_2yrs")),
    "loan_application_type": lambda: F.col("application_type"),
}
EMPLOYEE_EXPRS = {
    "emp_title": lambda: F.col("emp_title"),
    "emp_length": lambda: F.col("emp_length"),
    "emp_home_ownership": lambda: F.col("home_ownership"),
    "emp_annual_inc": lambda: income_band(F.col("annual_inc")),
    "emp_verification_status": lambda: F.col("verification_status"),
    "emp_pymnt_plan": lambda: payment_plan_flag(F.col("pymnt_plan")),
    "emp_zip_code": lambda: F.col("zip_code"),
    "emp_addr_state": lambda: F.col("addr_state"),
    "emp_dti": lambda: dti_band(F.col("dti")),
}
CREDIT_EXPRS = {
    "credit_inq_last_6mths": lambda: top_code(F.col("inq_last_6mths"), INQUIRY_6M_CAP),
    "credit_open_acc": lambda: account_band(F.col("open_acc")),
    "credit_pub_rec": lambda: top_code(F.col("pub_rec"), PUBLIC_RECORD_CAP),
    "credit_inq_last_12m": lambda: inquiry_band(F.col("inq_last_12m")),
    "credit_acc_open_past_24mths": lambda: account_band(F.col("acc_open_past_24mths")),
    "credit_revol_bal": lambda: balance_band(F.col("revol_bal")),
    "credit_revol_util": lambda: utilisation_band(F.col("revol_util")),
    "credit_total_acc": lambda: account_band(truncate_whole(F.col("total_acc"))),
    "credit_open_acc_6m": lambda: top_code(F.col("open_acc_6m"), OPEN_ACC_6M_CAP),
}
TIME_EXPRS = {
    "date_last_pymnt_d": lambda: month_start(F.col("last_pymnt_d")),
    "date_next_pymnt_d": lambda: month_start(F.col("next_pymnt_d")),
    "date_last_credit_pull_d": lambda: month_start(F.col("last_credit_pull_d")),
    "date_earliest_cr_line": lambda: month_start(F.col("earliest_cr_line")),
}
MEASURE_EXPRS = {
    "loan_amnt": lambda: F.col("loan_amnt").cast("double"),
    "funded_amnt": lambda: F.col("funded_amnt").cast("double"),
    "funded_amnt_inv": lambda: F.col("funded_amnt_inv").cast("double"),
    "int_rate": lambda: percent_points(F.col("int_rate").cast("string")),
    "out_prncp": lambda: scrub_number(F.col("out_prncp").cast("string")),
    "out_prncp_inv": lambda: F.col("out_prncp_inv").cast("double"),
    "total_pymnt": lambda: scrub_number(F.col("total_pymnt").cast("string")),
    "total_pymnt_inv": lambda: F.col("total_pymnt_inv").cast("double"),
    "last_pymnt_amnt": lambda: scrub_number(F.col("last_pymnt_amnt").cast("string")),
    "emp_annual_inc_amnt": lambda: F.col("annual_inc").cast("double"),
}


def _exprs(spec: dict) -> list[Column]:
    return [make().alias(name) for name, make in spec.items()]


# -- bronze and keys -------------------------------------------------------------
def with_record_identity(records: DataFrame) -> DataFrame:
    """Add the identity of each record in its input files (path, row index).
    Works on batch and streaming file reads."""
    return records.select(
        "*",
        F.col("_metadata.file_path").alias(IDENTITY[0]),
        F.col("_metadata.row_index").alias(IDENTITY[1]),
    )


def with_unique_ids(records: DataFrame, identity: list[str] = IDENTITY) -> DataFrame:
    """silver_unique_ids: the records unchanged plus four surrogate keys,
    distinct per record and per key name (identical records differ by their
    identity). The identity columns are dropped."""
    ident = [F.col(c) for c in identity]
    keyed = records.select(
        *[F.col(c) for c in records.columns if c not in identity],
        *[surrogate_key(name, *ident).alias(name) for name in KEY_NAMES],
    )
    return keyed


# -- silver -----------------------------------------------------------------------
def dim_loans(keyed: DataFrame) -> DataFrame:
    return keyed.select(F.col("loan_id"), *_exprs(LOAN_EXPRS))


def dim_employees(keyed: DataFrame) -> DataFrame:
    return keyed.select(F.col("emp_id"), *_exprs(EMPLOYEE_EXPRS))


def dim_credit(keyed: DataFrame) -> DataFrame:
    return keyed.select(F.col("credit_id"), *_exprs(CREDIT_EXPRS))


def dim_time(keyed: DataFrame) -> DataFrame:
    return keyed.select(F.col("date_id"), *_exprs(TIME_EXPRS))


def fact_loan_activity(keyed: DataFrame) -> DataFrame:
    """One row per record: a new activity key, the four dimension keys, the
    cleaned amounts and the unbanded income."""
    return keyed.select(
        surrogate_key("loan_activity_id", F.col("loan_id")).alias("loan_activity_id"),
        *[F.col(k) for k in KEY_NAMES],
        *_exprs(MEASURE_EXPRS),
    )


# -- gold: marts as joins ------------------------------------------------------------
def employee_loans(employees: DataFrame, fact: DataFrame, loans: DataFrame) -> DataFrame:
    bridged = employees.join(fact.select("emp_id", "loan_id"), "emp_id").join(loans, "loan_id")
    return bridged.select("loan_id", *EMPLOYEE_ATTRIBUTES, *LOAN_ATTRIBUTES)


def employee_credit(employees: DataFrame, fact: DataFrame, credit: DataFrame) -> DataFrame:
    bridged = employees.join(fact.select("emp_id", "credit_id"), "emp_id").join(credit, "credit_id")
    return bridged.select("credit_id", "emp_id", *EMPLOYEE_ATTRIBUTES, *CREDIT_ATTRIBUTES)


def loan_activity(loans: DataFrame, fact: DataFrame) -> DataFrame:
    joined = loans.join(fact.drop("emp_id", "credit_id", "date_id"), "loan_id")
    return joined.select("loan_id", *LOAN_ATTRIBUTES, "loan_activity_id", *MEASURES)


def employee_activity(employees: DataFrame, fact: DataFrame) -> DataFrame:
    joined = employees.join(fact.drop("credit_id", "date_id", "loan_id"), "emp_id")
    return joined.select("emp_id", *EMPLOYEE_ATTRIBUTES, "loan_activity_id", *MEASURES)


def employee_time_activity(time: DataFrame, fact: DataFrame, employees: DataFrame) -> DataFrame:
    joined = time.join(fact.drop("credit_id", "loan_id"), "date_id").join(employees, "emp_id")
    return joined.select(
        "emp_id", "date_id", *TIME_ATTRIBUTES, "loan_activity_id", *MEASURES, *EMPLOYEE_ATTRIBUTES
    )


MART_TABLES = {
    "gold_employee_loans": ["loan_id", *EMPLOYEE_ATTRIBUTES, *LOAN_ATTRIBUTES],
    "gold_employee_credit_info": ["credit_id", "emp_id", *EMPLOYEE_ATTRIBUTES, *CREDIT_ATTRIBUTES],
    "gold_loans_and_activity_info": ["loan_id", *LOAN_ATTRIBUTES, "loan_activity_id", *MEASURES],
    "gold_employee_loan_activity": ["emp_id", *EMPLOYEE_ATTRIBUTES, "loan_activity_id", *MEASURES],
    "gold_employee_employee_time_and_loan_activity": [
        "emp_id", "date_id", *TIME_ATTRIBUTES, "loan_activity_id", *MEASURES, *EMPLOYEE_ATTRIBUTES,
    ],
}


def silver_wide(keyed: DataFrame) -> DataFrame:
    """Every dimension attribute and fact column of each keyed record in one
    row: the common projection behind the marts."""
    return keyed.select(
        *[F.col(k) for k in KEY_NAMES],
        surrogate_key("loan_activity_id", F.col("loan_id")).alias("loan_activity_id"),
        *_exprs(MEASURE_EXPRS), *_exprs(LOAN_EXPRS), *_exprs(EMPLOYEE_EXPRS),
        *_exprs(CREDIT_EXPRS), *_exprs(TIME_EXPRS),
    )


def marts_from_keyed(keyed: DataFrame) -> dict[str, DataFrame]:
    """The five marts as projections of the keyed rows. Equal to the joins of
    the stored dimensions and fact, because each is one row per record keyed
    by the same stored keys; costs one narrow scan per mart and no shuffle."""
    wide = silver_wide(keyed)
    return {name: wide.select(*cols) for name, cols in MART_TABLES.items()}


# -- batch job ----------------------------------------------------------------------
DIMENSIONS = {
    "silver_dim_loans": dim_loans,
    "silver_dim_employees": dim_employees,
    "silver_dim_credit": dim_credit,
    "silver_dim_time": dim_time,
    "silver_fact_loan_activity": fact_loan_activity,
}
TABLES = ["bronze_streaming_table", "silver_unique_ids", *DIMENSIONS, *MART_TABLES]


def read_loan_records(spark: SparkSession, folder: str, name: str = "loan_records") -> DataFrame:
    """Loan records of ``folder/name.parquet`` with their record identity."""
    return with_record_identity(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"))


class LendingBatch:
    """Builds the lending tables in order into a warehouse. The keyed rows
    are always stored first, so every table sees the same keys; with
    ``materialize`` every other table is stored too, without it only the
    tables a job asks for with ``write``."""

    def __init__(self, records: DataFrame, warehouse: Warehouse, materialize: bool = True):
        self.records = records
        self.wh = warehouse
        self.materialize = materialize
        self._built: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, label: str = "lending", materialize: bool = True
    ) -> "LendingBatch":
        return cls(read_loan_records(spark, folder), Warehouse.fresh(spark, label), materialize)

    def plan(self, name: str) -> DataFrame:
        if name == "bronze_streaming_table":
            return self.records.drop(*IDENTITY)
        if name == "silver_unique_ids":
            return with_unique_ids(self.records)
        keyed = self.table("silver_unique_ids")
        if name in DIMENSIONS:
            return DIMENSIONS[name](keyed)
        return marts_from_keyed(keyed)[name]

    def write(self, name: str) -> DataFrame:
        self._built[name] = self.wh.replace(self.plan(name), f"{SCHEMA}.{name}")
        return self._built[name]

    def table(self, name: str) -> DataFrame:
        if name not in self._built:
            if self.materialize or name == "silver_unique_ids":
                return self.write(name)
            self._built[name] = self.plan(name)
        return self._built[name]

    def build_all(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TABLES}


# -- jobs over an input folder -------------------------------------------------------
def _single(spark: SparkSession, folder: str) -> LendingBatch:
    return LendingBatch.from_folder(spark, folder, materialize=False)


def unique_ids_table(spark: SparkSession, folder: str) -> DataFrame:
    return _single(spark, folder).table("silver_unique_ids")


def dim_loans_table(spark: SparkSession, folder: str) -> DataFrame:
    return _single(spark, folder).write("silver_dim_loans")


def dim_employees_table(spark: SparkSession, folder: str) -> DataFrame:
    return _single(spark, folder).write("silver_dim_employees")


def dim_credit_table(spark: SparkSession, folder: str) -> DataFrame:
    return _single(spark, folder).write("silver_dim_credit")


def dim_time_table(spark: SparkSession, folder: str) -> DataFrame:
    return _single(spark, folder).write("silver_dim_time")


def fact_loan_activity_table(spark: SparkSession, folder: str) -> DataFrame:
    return _single(spark, folder).write("silver_fact_loan_activity")


def employee_loans_mart(spark: SparkSession, folder: str) -> DataFrame:
    return _single(spark, folder).write("gold_employee_loans")


def employee_credit_mart(spark: SparkSession, folder: str) -> DataFrame:
    return _single(spark, folder).write("gold_employee_credit_info")


def loan_activity_mart(spark: SparkSession, folder: str) -> DataFrame:
    return _single(spark, folder).write("gold_loans_and_activity_info")


def employee_activity_mart(spark: SparkSession, folder: str) -> DataFrame:
    return _single(spark, folder).write("gold_employee_loan_activity")


def employee_time_activity_mart(spark: SparkSession, folder: str) -> DataFrame:
    return _single(spark, folder).write("gold_employee_employee_time_and_loan_activity")


# -- reference SQL (DuckDB dialect): the attributes of every record ---------------
# Keys are left out: their form is open, only their laws are fixed.
INT_RATE_SQL = (
    "TRY_CAST(replace(replace(substr(int_rate, 1, length(int_rate) - 1), 'f', ''), 'n/a', '')"
    " AS DOUBLE)"
)
REVOL_UTIL_SQL = "TRY_CAST(substr(revol_util, 1, length(revol_util) - 1) AS DOUBLE)"


def scrub_sql(col: str) -> str:
    return f"TRY_CAST(replace(replace(replace({col}, '%', ''), 'f', ''), 'n/a', '') AS DOUBLE)"


def month_sql(col: str) -> str:
    return f"CAST(try_strptime({col}, '%b-%Y') AS DATE)"


ACCOUNT_BAND_SQL = """CASE WHEN {x} <= 5 THEN 'Healthy' WHEN {x} BETWEEN 6 AND 12 THEN 'Unhealthy'
     WHEN {x} BETWEEN 12 AND 20 THEN 'Very Unhealthy' ELSE 'Excessive & Concerning' END"""

RECORD_ATTRIBUTES_SQL = f"""
SELECT grade AS loan_grade, sub_grade AS loan_sub_grade, term AS loan_term, loan_status,
  purpose AS loan_purpose, title AS loan_title,
  CASE WHEN trunc(delinq_2yrs) <= 2 THEN 'Yes' ELSE 'No' END AS loan_delinq_2yrs,
  application_type AS loan_application_type,
  emp_title, emp_length, home_ownership AS emp_home_ownership,
  CASE WHEN trunc(annual_inc) <= 30000 THEN 'Very Low Income'
       WHEN trunc(annual_inc) BETWEEN 30001 AND 50000 THEN 'Low Income'
       WHEN trunc(annual_inc) BETWEEN 50001 AND 70000 THEN 'Fair Income'
       WHEN trunc(annual_inc) BETWEEN 70001 AND 100000 THEN 'High Income'
       ELSE 'Very High Income' END AS emp_annual_inc,
  verification_status AS emp_verification_status,
  CASE WHEN pymnt_plan = 'y' THEN 'Yes' ELSE 'No' END AS emp_pymnt_plan,
  zip_code AS emp_zip_code, addr_state AS emp_addr_state,
  CASE WHEN dti <= 20 THEN 'Good' WHEN dti BETWEEN 21 AND 40 THEN 'Fair' ELSE 'Bad' END AS emp_dti,
  CASE WHEN inq_last_6mths <= 4 THEN CAST(inq_last_6mths AS VARCHAR) ELSE '>4' END
    AS credit_inq_last_6mths,
  {ACCOUNT_BAND_SQL.format(x="open_acc")} AS credit_open_acc,
  CASE WHEN pub_rec <= 4 THEN CAST(pub_rec AS VARCHAR) ELSE '>4' END AS credit_pub_rec,
  CASE WHEN inq_last_12m <= 4 THEN 'Healthy' ELSE 'Unhealthy' END AS credit_inq_last_12m,
  {ACCOUNT_BAND_SQL.format(x="acc_open_past_24mths")} AS credit_acc_open_past_24mths,
  CASE WHEN revol_bal < 15000 THEN 'Healthy' WHEN revol_bal BETWEEN 15000 AND 30000 THEN 'Okay'
       WHEN revol_bal BETWEEN 30001 AND 45000 THEN 'Very Unhealthy'
       ELSE 'Excessive & Concerning' END AS credit_revol_bal,
  CASE WHEN trunc({REVOL_UTIL_SQL}) <= 30 THEN 'Good'
       WHEN trunc({REVOL_UTIL_SQL}) BETWEEN 31 AND 45 THEN 'Fair' ELSE 'Bad' END
    AS credit_revol_util,
  {ACCOUNT_BAND_SQL.format(x="trunc(total_acc)")} AS credit_total_acc,
  CASE WHEN open_acc_6m <= 3 THEN CAST(open_acc_6m AS VARCHAR) ELSE '>3' END AS credit_open_acc_6m,
  {month_sql("last_pymnt_d")} AS date_last_pymnt_d,
  {month_sql("next_pymnt_d")} AS date_next_pymnt_d,
  {month_sql("last_credit_pull_d")} AS date_last_credit_pull_d,
  {month_sql("earliest_cr_line")} AS date_earliest_cr_line,
  loan_amnt, funded_amnt, funded_amnt_inv, {INT_RATE_SQL} AS int_rate,
  {scrub_sql("out_prncp")} AS out_prncp, out_prncp_inv,
  {scrub_sql("total_pymnt")} AS total_pymnt, total_pymnt_inv,
  {scrub_sql("last_pymnt_amnt")} AS last_pymnt_amnt, annual_inc AS emp_annual_inc_amnt
FROM loan_records
"""


def attributes_sql(columns: list[str]) -> str:
    """Reference SQL for the given attribute columns of every record."""
    return f"SELECT {', '.join(columns)} FROM ({RECORD_ATTRIBUTES_SQL})"
