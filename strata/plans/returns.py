"""What investors earned on finished loans."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.parsing import month_start
from strata.plans.servicing import months_between
from strata.sources.store import read_input

FINISHED = ["Fully Paid", "Charged Off", "Default"]


def yearly_return(invested: float, months: np.ndarray, received: np.ndarray) -> float:
    """The yearly rate at which repayments are worth ``invested``; each of the sums
    ``received`` comes in equal parts over so many ``months``."""
    if received.sum() == 0:
        return -1.0
    due = np.bincount(months, received / months)
    # due[k] is repaid in each month up to the k-th.
    due, month = due[::-1].cumsum()[::-1][1:], np.arange(1, len(due))
    low, high = -50.0, 50.0
    for _ in range(100):
        log_discount = (low + high) / 2
        worth = (due * np.exp(np.minimum(log_discount * month, 600))).sum()
        low, high = (log_discount, high) if worth < invested else (low, log_discount)
    return float(np.expm1(-12 * high))


def _grade(rows: pd.DataFrame) -> pd.DataFrame:
    usable = rows[rows.usable]
    paid = usable[usable.received > 0]
    invested = float(usable.invested.sum())
    earned = yearly_return(invested, paid.months.to_numpy(int), paid.received.to_numpy(float)) if len(usable) else None
    return pd.DataFrame({"grade": rows.grade[:1], "loans": usable.loans.sum(), "unusable_loans": rows.loans.sum() - usable.loans.sum(),
                         "invested": invested, "received": float(usable.received.sum()), "annual_return": earned})


def realised_return(records: DataFrame) -> DataFrame:
    """Per grade, the yearly return on finished loans, defaults included.

    A loan is paid out in its issue month and comes back in equal parts in each
    later month up to its last payment. Loans without a positive investment or
    readable months are counted as unusable; those that repaid nothing are total losses.
    Loans are summed by their number of months first, so a grade is a few hundred rows.
    """
    issued, last = month_start(F.col("issue_d")), month_start(F.col("last_pymnt_d"))
    months = F.when(F.col("total_pymnt_inv") > 0, months_between(issued, last))
    usable = (F.col("funded_amnt_inv") > 0) & issued.isNotNull() & ((F.col("total_pymnt_inv") == 0) | (months > 0))
    sums = (records.filter(F.col("loan_status").isin(FINISHED))
            .select("grade", "funded_amnt_inv", "total_pymnt_inv", F.coalesce(usable, F.lit(False)).alias("usable"), months.alias("months"))
            .groupBy("grade", "usable", F.when(F.col("usable"), F.coalesce("months", F.lit(0))).alias("months"))
            .agg(F.count("*").alias("loans"), F.sum("funded_amnt_inv").alias("invested"), F.sum("total_pymnt_inv").alias("received")))
    return sums.groupBy("grade").applyInPandas(
        _grade, "grade string, loans long, unusable_loans long, invested double, received double, annual_return double")


def realised_return_job(spark: SparkSession, folder: str) -> DataFrame:
    return realised_return(read_input(spark, folder, "loan_records"))
