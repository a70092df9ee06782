"""Bounds, gaps, NULLs and negatives of every labelling rule."""

import pytest
from pyspark.sql import functions as F

from strata.functions import parsing
from strata.functions.geo import great_circle_miles
from strata.functions.labels import recode, top_code
from strata.plans import coffee, lending


def label(spark, expr, values, dtype="double"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_delinquency_flag(spark):
    assert label(spark, lending.delinquency_flag, [None, -1.0, 0.0, 2.0, 2.9, 3.0]) == [
        "No", "Yes", "Yes", "Yes", "Yes", "No"]


def test_payment_plan(spark):
    assert label(spark, lending.payment_plan_flag, ["y", "Y", "n", None], "string") == ["Yes", "No", "No", "No"]


def test_dti_gaps_take_the_worst_label(spark):
    assert label(spark, lending.dti_band, [None, -1.0, 20.0, 20.05, 21.0, 40.0, 40.5, 999.0]) == [
        "Bad", "Good", "Good", "Bad", "Fair", "Fair", "Bad", "Bad"]


def test_income_bands_on_truncated_income(spark):
    values = [None, -5.0, 30000.0, 30000.5, 30001.0, 50000.5, 50001.0, 70000.0, 70001.0, 100000.5, 100001.0]
    assert label(spark, lending.income_band, values) == [
        "Very High Income", "Very Low Income", "Very Low Income", "Very Low Income", "Low Income",
        "Low Income", "Fair Income", "Fair Income", "High Income", "High Income", "Very High Income"]


def test_account_bands(spark):
    values = [None, 5.0, 5.66, 6.0, 12.0, 12.5, 20.0, 20.5]
    assert label(spark, lending.account_band, values) == [
        "Excessive & Concerning", "Healthy", "Excessive & Concerning", "Unhealthy", "Unhealthy",
        "Very Unhealthy", "Very Unhealthy", "Excessive & Concerning"]
    total = lambda c: lending.account_band(parsing.truncate_whole(c))
    assert label(spark, total, [5.66, 12.5, 20.5, -3.5]) == [
        "Healthy", "Unhealthy", "Very Unhealthy", "Healthy"]


def test_balance_bands(spark):
    values = [None, 14999.5, 15000.0, 30000.0, 30000.5, 30001.0, 45000.0, 45000.5]
    assert label(spark, lending.balance_band, values) == [
        "Excessive & Concerning", "Healthy", "Okay", "Okay", "Excessive & Concerning",
        "Very Unhealthy", "Very Unhealthy", "Excessive & Concerning"]


def test_utilisation_truncates_points(spark):
    values = ["30.1%", "30%", "31.9%", "45.9%", "46%", "n/a", "", None, " 7.5%"]
    assert label(spark, lending.utilisation_band, values, "string") == [
        "Good", "Good", "Fair", "Fair", "Bad", "Bad", "Bad", "Bad", "Good"]


def test_top_codes(spark):
    assert label(spark, lambda c: top_code(c, 4), [None, -1.0, 0.5, 1.0, 4.0, 4.5]) == [
        ">4", "-1.0", "0.5", "1.0", "4.0", ">4"]
    assert label(spark, lambda c: top_code(c, 3), [3.0, 3.5]) == ["3.0", ">3"]


def test_inquiry_band(spark):
    assert label(spark, lending.inquiry_band, [None, 4.0, 4.5, 12.0]) == [
        "Unhealthy", "Healthy", "Unhealthy", "Unhealthy"]


@pytest.mark.parametrize("text, points", [
    (" 16.59%", 16.59), ("  6.49%", 6.49), ("n/a", None), (None, None), ("f", None), ("", None)])
def test_percent_points(spark, text, points):
    assert label(spark, parsing.percent_points, [text], "string") == [points]


@pytest.mark.parametrize("text, amount", [
    ("12.5%", 12.5), ("f", None), ("n/a", None), (" 3234.01", 3234.01), ("6242.5%", 6242.5), (None, None)])
def test_scrub_number(spark, text, amount):
    assert label(spark, parsing.scrub_number, [text], "string") == [amount]


def test_month_start(spark):
    import datetime
    got = label(spark, parsing.month_start, ["Aug-2017", "unknown", "", None, "Jan-1965"], "string")
    assert got == [datetime.date(2017, 8, 1), None, None, None, datetime.date(1965, 1, 1)]


def test_landing_timestamps(spark):
    import datetime
    texts = ["2024-01-05", "2024-01-05 10:11:12", "2024-01-05T10:11:12.123456", " 2024-01-05", "2024-02-30",
             "2024", "n/a", None]
    assert label(spark, parsing.timestamp_text, texts, "string") == [
        datetime.datetime(2024, 1, 5), datetime.datetime(2024, 1, 5, 10, 11, 12),
        datetime.datetime(2024, 1, 5, 10, 11, 12, 123456), datetime.datetime(2024, 1, 5), None, None, None, None]


def test_gender_and_supplier_codes(spark):
    # Recoding happens after de-duplication: 'male' and 'Male' stay two rows.
    cols = coffee.CUSTOMER_COLUMNS
    base = [7, "A", "B", "e", "addr", "p", "c", "s", "co", "ct", "z"]
    rows = [tuple(base + [g]) for g in ["male", "Male", "MALE", "female", " Male"]] + [tuple(base + ["male"])]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'customerID' else 'string'}" for c in cols))
    got = sorted(r.gender for r in coffee.dim_customers(df).collect())
    assert got == ["F", "F", "F", "M", "M"]
    sizes = spark.createDataFrame([(s,) for s in ["L", "M", "S", "XL", "XXL", " M", "m", None]], "supplier_size string")
    recoded = [r[0] for r in sizes.select(
        recode(F.col("supplier_size"), coffee.SUPPLIER_SIZES, default=coffee.SUPPLIER_SIZE_DEFAULT)).collect()]
    assert recoded == ["Large", "Medium", "Small", "Extra Large"] + ["ExtraExtraLarge"] * 4


def test_distance_never_nan(spark):
    rows = [(10.0, 20.0, 10.0, 20.0), (45.0, 0.0, -45.0, 180.0), (None, 1.0, 2.0, 3.0), (0.0, 0.0, 0.0, 90.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(great_circle_miles(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert 0.0 <= got[0] < 0.001  # cosine sum may land a hair below 1
    assert abs(got[1] - round(6371 * 3.141592653589793, 4) * 0.621371) < 1e-6
    assert got[2] is None
    assert abs(got[3] - round(6371 * 3.141592653589793 / 2, 4) * 0.621371) < 1e-6
