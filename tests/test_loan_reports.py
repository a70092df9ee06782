import math

import pytest

from strata.plans import loan_reports as lr
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def records(spark, sf001):
    return spark.read.parquet(f"{sf001}/loan_records.parquet")


@pytest.mark.parametrize(
    "build, sql",
    [
        (lr.default_rate_by_grade, lr.DEFAULT_RATE_SQL),
        (lr.employment_length_risk, lr.EMPLOYMENT_RISK_SQL),
        (lr.credit_health_profile, lr.CREDIT_HEALTH_SQL),
        (lr.credit_line_age_profile, lr.CREDIT_AGE_SQL),
        (lr.loan_portfolio_cube, lr.PORTFOLIO_CUBE_SQL),
        (lr.income_band_status_matrix, lr.INCOME_STATUS_SQL),
        (lr.next_payment_schedule, lr.PAYMENT_SCHEDULE_SQL),
        (lr.hardship_exposure, lr.HARDSHIP_SQL),
        (lr.top_job_titles, lr.JOB_TITLES_SQL),
        (lr.interest_rate_by_subgrade, lr.SUBGRADE_RATES_SQL),
        (lr.repayment_progress_by_term, lr.REPAYMENT_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_report_matches_reference_sql(records, duck001, build, sql):
    assert_same_rows(build(records), duck001, sql)


def test_amount_quantiles_rank_error(records):
    rows = lr.loan_amount_quantiles_by_grade(records).collect()
    values = {}
    for r in records.select("grade", "loan_amnt").collect():
        values.setdefault(r.grade, []).append(r.loan_amnt)
    assert {r.grade for r in rows} == set(values)
    for r in rows:
        v = values[r.grade]
        assert r.n == len(v)
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95)):
            assert got in v
            assert sum(x < got for x in v) <= (q + 0.01) * len(v)
            assert sum(x <= got for x in v) >= (q - 0.01) * len(v)


def test_stratified_sample_laws(records):
    fractions = {"A": 0.5, "B": 0.2}
    sample = lr.stratified_sample(records, fractions, default_fraction=0.1, seed=7)
    assert sample.columns == records.columns
    again = lr.stratified_sample(records, fractions, default_fraction=0.1, seed=7)
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, again.collect()))
    n = {r.grade: r["count"] for r in records.groupBy("grade").count().collect()}
    k = {r.grade: r["count"] for r in sample.groupBy("grade").count().collect()}
    for grade, total in n.items():
        f = fractions.get(grade, 0.1)
        assert abs(k.get(grade, 0) - f * total) <= 4 * math.sqrt(f * (1 - f) * total) + 1
    # every sampled row is an input row, never more often than in the input
    assert sample.exceptAll(records).count() == 0
