"""The chance that open loans default within a year, from how like ones fared before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.lending import is_default
from strata.plans.loan_reports import ACTIVE_STATUSES
from strata.plans.servicing import counting_reports
from strata.sources.store import read_input

#: Months looked ahead, and months of history whose outcomes teach the rates.
HORIZON, HISTORY = 12, 12
#: Observations that the rate of the next larger group counts for.
WEIGHT = 50
#: One default in so many observations is assumed before there are any.
ASSUMED = 20

#: Loans are alike if they have the same status, were late before or not, and were first reported as many years ago.
LIKE = ["loan_status", "was_late", "years"]


def _month_number(month: str) -> Column:
    return 12 * F.year(month) + F.month(month) - 1


def loan_months(reports: DataFrame) -> DataFrame:
    """Every month in which a loan was open, with what was known of it then and
    whether it defaulted within the ``HORIZON`` after. A loan has one report a
    month, so its whole history fits in a row."""
    history = (counting_reports(reports).groupBy("loan_number")
               .agg(F.collect_list(F.struct(_month_number("month").alias("at"), "loan_status", "out_prncp")).alias("history")))
    late = F.filter("history", lambda r: r.loan_status.startswith("Late"))
    failed = F.filter("history", lambda r: is_default(r.loan_status))
    months = history.select("loan_number", F.array_min("history.at").alias("first"), F.array_min(late["at"]).alias("late"),
                            failed["at"].alias("failed"), F.inline("history")).filter(F.col("loan_status").isin(ACTIVE_STATUSES))
    soon = F.exists("failed", lambda m: (m > F.col("at")) & (m <= F.col("at") + HORIZON))
    return months.select("loan_number", "at", "loan_status", "out_prncp", F.coalesce(F.col("late") < F.col("at"), F.lit(False)).alias("was_late"),
                         F.floor((F.col("at") - F.col("first")) / 12).alias("years"), soon.alias("defaulted"))


def default_rates(counts: DataFrame) -> DataFrame:
    """Default rate of each group of like loans, drawn towards that of its status and of all loans the fewer it has."""
    rates = counts
    for name, keys in [("all", []), ("by_status", LIKE[:1]), ("rate", LIKE)]:
        prior = F.lit(1 / ASSUMED) if name == "all" else F.col("all" if name == "by_status" else "by_status")
        sums = counts.groupBy("as_of", *keys).agg(F.sum("n").alias("_n"), F.sum("d").alias("_d"))
        rates = rates.join(F.broadcast(sums), ["as_of", *keys]).withColumn(name, (F.col("_d") + WEIGHT * prior) / (F.col("_n") + WEIGHT)).drop("_n", "_d")
    return rates.select("as_of", *LIKE, "all", "by_status", "rate")


def default_outlook(reports: DataFrame) -> DataFrame:
    """Chance of default within twelve months of every loan open in the latest
    reported month, and of those open a year earlier, with what became of them.

    The chance is the share of like loans that defaulted, counted over a year of
    months whose outcomes were known at the time. Without such loans the rate of
    their status counts, or that of all loans, or one in twenty.
    """
    months = loan_months(reports)
    last = counting_reports(reports).agg(F.max(_month_number("month"))).first()[0] or 0
    dates = F.array(F.lit(last - HORIZON), F.lit(last))
    # From here on a row is a group of like loans in one month.
    counts = months.groupBy("at", *LIKE).agg(F.count("*").alias("n"), F.count_if("defaulted").alias("d"))
    known = F.filter(dates, lambda t: (F.col("at") <= t - HORIZON) & (F.col("at") > t - HORIZON - HISTORY))
    rates = default_rates(counts.select(F.explode(known).alias("as_of"), *LIKE, "n", "d").groupBy("as_of", *LIKE).agg(F.sum("n").alias("n"), F.sum("d").alias("d")))
    scored = (months.filter(F.col("at").isin(last - HORIZON, last)).withColumnRenamed("at", "as_of")
              .join(F.broadcast(rates.select("as_of", *LIKE, "rate")), ["as_of", *LIKE], "left")
              .join(F.broadcast(rates.select("as_of", "loan_status", "by_status").distinct()), ["as_of", "loan_status"], "left")
              .join(F.broadcast(rates.select("as_of", "all").distinct()), "as_of", "left"))
    chance = F.coalesce("rate", "by_status", "all", F.lit(1 / ASSUMED))
    return scored.select(F.make_date(F.floor(F.col("as_of") / 12).cast("int"), F.col("as_of") % 12 + 1, F.lit(1)).alias("as_of"), "loan_number", "loan_status", "out_prncp",
                         chance.alias("default_probability"), (chance * F.col("out_prncp")).alias("principal_at_risk"),
                         F.when(F.col("as_of") < last, F.col("defaulted")).alias("defaulted"))


def default_outlook_job(spark: SparkSession, folder: str) -> DataFrame:
    return default_outlook(read_input(spark, folder, "loan_status_reports"))
