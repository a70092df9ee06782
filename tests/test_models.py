import datetime
import os

import pytest
from pyspark.sql import functions as F

from strata.plans import coffee, models
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def sf01_records(spark):
    return spark.read.parquet(os.path.join(data_dir("sf0.1"), "loan_records.parquet"))


def test_default_model_held_out_auc(sf01_records, duck001):
    row = models.loan_default_model(sf01_records).first()
    years = sf01_records.select(F.year(F.try_to_date("issue_d", "MMM-yyyy")).alias("y"),
                                F.col("loan_status").isin("Charged Off", "Default").alias("d"))
    assert row.train_records == years.filter(F.col("y") <= 2016).count()
    test = years.filter(F.col("y") >= 2017)
    assert row.test_records == test.count()
    positives = test.filter("d").count()
    assert abs(row.test_positive_rate - positives / row.test_records) < 1e-12
    assert positives >= 200 and row.test_auc >= 0.62


def test_interest_rate_model_held_out_error(sf01_records):
    row = models.interest_rate_model(sf01_records).first()
    assert row.test_records >= 500
    assert row.test_mae <= 1.5 and row.test_rmse <= 2.0


def test_demand_forecast_beats_flat_history_mean(spark, sf001):
    clean = coffee.clean_sales(spark.read.parquet(f"{sf001}/shop_transactions.parquet"))
    daily = models.daily_sales(clean)
    last = daily.agg(F.max("sale_date")).first()[0]
    cutoff = last - datetime.timedelta(days=28)
    forecast = models.demand_forecast(daily.filter(F.col("sale_date") <= F.lit(cutoff)), last_day=cutoff)
    assert forecast.select("franchiseID").distinct().count() == daily.filter(
        F.col("sale_date") <= F.lit(cutoff)).select("franchiseID").distinct().count()
    actual = forecast.join(daily, (forecast.franchiseID == daily.franchiseID)
                           & (forecast.forecast_date == daily.sale_date), "left").select(
        forecast.franchiseID, "forecast_sales", F.coalesce("sales", F.lit(0)).alias("actual"))
    history = daily.filter(F.col("sale_date") <= F.lit(cutoff)).groupBy("franchiseID").agg(
        (F.sum("sales") / F.countDistinct("sale_date")).alias("flat"))
    scored = actual.join(history, "franchiseID").agg(
        F.avg(F.abs(F.col("forecast_sales") - F.col("actual"))).alias("mae"),
        F.avg(F.abs(F.col("flat") - F.col("actual"))).alias("flat_mae")).first()
    assert scored.mae <= scored.flat_mae


def test_area_under_roc_matches_pair_count(spark):
    rows = [(0.9, 1.0), (0.8, 0.0), (0.8, 1.0), (0.3, 0.0), (0.3, 0.0), (0.1, 1.0), (0.7, 0.0), (0.7, 1.0)]
    pos = [s for s, y in rows if y == 1.0]
    neg = [s for s, y in rows if y == 0.0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    scored = spark.createDataFrame(rows, "score double, label double")
    assert abs(models.area_under_roc(scored) - wins / (len(pos) * len(neg))) < 1e-12
