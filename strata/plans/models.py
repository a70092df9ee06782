"""Learning jobs on loan records and sales, all on Spark ML and DataFrames.

* ``loan_default_model``: a default classifier trained on loans issued up to
  2016 and scored on loans issued from 2017, from attributes known at
  application.
* ``interest_rate_model``: the interest rate learned from application
  attributes on the same time split.
* ``demand_forecast``: daily clean sales per franchise for the coming weeks,
  from each franchise's recent weekday profile.

Features are built with the silver parsers (``strata.functions.parsing``),
so the models read the same values as the tables. Training and scoring are
distributed (Spark ML); only metrics come back to the driver.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.parsing import month_start, percent_points, utilisation_points
from strata.operators.ranking import rows_below
from strata.plans import coffee, lending
from strata.sources.store import read_input

LAST_TRAIN_YEAR = 2016
FIRST_TEST_YEAR = 2017

# Application-time numeric attributes, as read from the records.
NUMERIC = [
    "loan_amnt", "annual_inc", "dti", "delinq_2yrs", "inq_last_6mths", "open_acc", "pub_rec",
    "revol_bal", "total_acc", "open_acc_6m", "inq_last_12m", "acc_open_past_24mths",
]
# Derived numeric features.
DERIVED = ["term_months", "emp_years", "revol_util_pct", "credit_age_months", "log_income", "int_rate_pct"]
CATEGORICAL = [
    "grade", "sub_grade", "home_ownership", "verification_status", "purpose", "addr_state",
    "application_kind",
]


def application_features(records: DataFrame) -> DataFrame:
    """Numeric and categorical application attributes, the issue year and
    the targets (default flag, interest rate)."""
    issue = month_start(F.col("issue_d"))
    first_line = month_start(F.col("earliest_cr_line"))
    emp = F.col("emp_length")
    emp_years = (
        F.when(emp.startswith("<"), F.lit(0.0))
        .otherwise(F.regexp_extract(emp, r"(\d+)", 1).try_cast("double"))
    )
    return records.select(
        *[F.col(c).cast("double").alias(c) for c in NUMERIC],
        F.regexp_extract(F.col("term"), r"(\d+)", 1).try_cast("double").alias("term_months"),
        emp_years.alias("emp_years"),
        utilisation_points(F.col("revol_util")).alias("revol_util_pct"),
        F.months_between(issue, first_line).alias("credit_age_months"),
        F.log1p(F.greatest(F.col("annual_inc"), F.lit(0.0))).alias("log_income"),
        percent_points(F.col("int_rate")).alias("int_rate_pct"),
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORICAL if c != "application_kind"],
        # 'JOINT' and 'Joint App' are one kind: its first word.
        F.substring_index(F.trim(F.lower(F.coalesce(F.col("application_type"), F.lit("unknown")))), " ", 1).alias("application_kind"),
        F.year(issue).alias("issue_year"),
        lending.is_default(F.col("loan_status")).cast("double").alias("label"),
    ).filter(F.col("issue_year").isNotNull())


def _feature_stages(numeric: list[str], categorical: list[str]):
    imputed = [f"{c}_filled" for c in numeric]
    stages = [Imputer(inputCols=numeric, outputCols=imputed, strategy="median")]
    indexed = [f"{c}_idx" for c in categorical]
    stages.append(StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep"))
    onehot = [f"{c}_vec" for c in categorical]
    stages.append(OneHotEncoder(inputCols=indexed, outputCols=onehot, handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=imputed + onehot, outputCol="raw_features", handleInvalid="keep"))
    stages.append(StandardScaler(inputCol="raw_features", outputCol="features", withMean=False))
    return stages


def _split(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (
        features.filter(F.col("issue_year") <= LAST_TRAIN_YEAR),
        features.filter(F.col("issue_year") >= FIRST_TEST_YEAR),
    )


def area_under_roc(scored: DataFrame, score: str = "score", label: str = "label") -> float | None:
    """Exact AUC: the chance that a positive outscores a negative (ties count
    half), from per-score counts and a distributed weighted rank."""
    per_score = scored.groupBy(score).agg(
        F.sum(F.col(label)).alias("_pos"), F.sum(F.lit(1.0) - F.col(label)).alias("_neg")
    )
    ranked = rows_below(per_score, score, "_neg_below", weight="_neg")
    won, pos, neg = ranked.agg(
        F.sum(F.col("_pos") * (F.col("_neg_below") + 0.5 * F.col("_neg"))),
        F.sum("_pos"),
        F.sum("_neg"),
    ).first()
    if not pos or not neg:
        return None
    return float(won) / (float(pos) * float(neg))


def loan_default_model(records: DataFrame) -> DataFrame:
    """Train on older loans, score newer ones; one row of exact counts and
    the test AUC."""
    spark = records.sparkSession
    train, test = _split(application_features(records))
    numeric = NUMERIC + DERIVED
    model = Pipeline(
        stages=_feature_stages(numeric, CATEGORICAL)
        + [LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                              elasticNetParam=0.0, maxIter=100)]
    ).fit(train)
    scored = model.transform(test).select(
        vector_to_array("probability")[1].alias("score"), "label"
    )
    auc = area_under_roc(scored)
    counts = train.agg(F.count(F.lit(1))).first()[0], *test.agg(F.count(F.lit(1)), F.avg("label")).first()
    return spark.createDataFrame(
        [(counts[0], counts[1], float(counts[2]) if counts[2] is not None else None,
          auc)],
        "train_records bigint, test_records bigint, test_positive_rate double, test_auc double",
    )


def interest_rate_model(records: DataFrame) -> DataFrame:
    """Learn the rate (percent points) from application attributes on older
    loans; mean absolute and root mean squared error on newer ones."""
    spark = records.sparkSession
    feats = application_features(records).filter(F.col("int_rate_pct").isNotNull())
    train, test = _split(feats)
    numeric = NUMERIC + [c for c in DERIVED if c != "int_rate_pct"]
    model = Pipeline(
        stages=_feature_stages(numeric, CATEGORICAL)
        + [LinearRegression(featuresCol="features", labelCol="int_rate_pct", regParam=0.001)]
    ).fit(train)
    err = model.transform(test).select((F.col("prediction") - F.col("int_rate_pct")).alias("e"))
    n_test, mae, mse = err.agg(F.count(F.lit(1)), F.avg(F.abs("e")), F.avg(F.col("e") ** 2)).first()
    n_train = train.count()
    return spark.createDataFrame(
        [(n_train, n_test, mae, math.sqrt(mse) if mse is not None else None)],
        "train_records bigint, test_records bigint, test_mae double, test_rmse double",
    )


# -- demand forecast ------------------------------------------------------------------
#: A week this many weeks back counts half as much as the latest.
HALF_LIFE_WEEKS = 8
HORIZON_DAYS = 28


def daily_sales(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("franchiseID").isNotNull()).groupBy(
        "franchiseID", F.to_date("dateTime").alias("sale_date")
    ).agg(F.count(F.lit(1)).alias("sales"))


def demand_forecast(daily: DataFrame, horizon_days: int = HORIZON_DAYS, half_life: int = HALF_LIFE_WEEKS,
                    last_day=None) -> DataFrame:
    """Forecast of daily sales per franchise for the ``horizon_days`` after
    ``last_day`` (default: the last day with sales): for each weekday, the
    weighted mean of that franchise's sales on the same weekday since its first
    sale. Days without sales count as zero, and a week ``half_life`` weeks back
    counts half as much as the latest. A weekday that the franchise hasn't had
    yet gets the mean of the weekdays it has had."""
    if last_day is None:
        last_day = daily.agg(F.max("sale_date")).first()[0]
    past = daily.filter(F.col("sale_date") <= F.lit(last_day))
    weeks_back = F.floor(F.datediff(F.lit(last_day), "sale_date") / 7)
    weight = F.pow(F.lit(0.5), weeks_back / half_life)
    sold = past.groupBy("franchiseID", F.dayofweek("sale_date").alias("dow")).agg(F.sum(F.col("sales") * weight).alias("sold"))
    first = past.groupBy("franchiseID").agg(F.min("sale_date").alias("first_day"))
    horizon = first.select(
        "franchiseID", "first_day",
        F.explode(F.sequence(F.date_add(F.lit(last_day), 1), F.date_add(F.lit(last_day), horizon_days))).alias("forecast_date"),
    ).withColumn("dow", F.dayofweek("forecast_date"))
    # Weights of all past days on the weekday since the first sale: a geometric series.
    latest = F.date_sub("forecast_date", (F.ceil(F.datediff("forecast_date", F.lit(last_day)) / 7) * 7).cast("int"))
    days = F.greatest(F.lit(0), F.floor(F.datediff(latest, "first_day") / 7) + 1)
    ratio = 0.5 ** (1 / half_life)
    weighed = horizon.withColumn("weight", (1 - F.pow(F.lit(ratio), days)) / (1 - ratio))
    level = weighed.dropDuplicates(["franchiseID", "dow"]).join(sold, ["franchiseID", "dow"], "left").groupBy("franchiseID").agg(
        (F.sum("sold") / F.sum("weight")).alias("level"))
    return weighed.join(sold, ["franchiseID", "dow"], "left").join(level, "franchiseID").select(
        "franchiseID", "forecast_date",
        F.when(F.col("weight") > 0, F.coalesce("sold", F.lit(0.0)) / F.col("weight")).otherwise(F.col("level")).alias("forecast_sales"),
        F.lit("weekday_mean_since_first_sale").alias("method"),
    )


# -- jobs over an input folder -------------------------------------------------------
def loan_default_job(spark: SparkSession, folder: str) -> DataFrame:
    return loan_default_model(read_input(spark, folder, "loan_records"))


def interest_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    return interest_rate_model(read_input(spark, folder, "loan_records"))


def demand_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    return demand_forecast(daily_sales(coffee.clean_sales(read_input(spark, folder, "shop_transactions"))))
