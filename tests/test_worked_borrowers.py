"""Four made-up borrowers whose figures were worked out by hand from the formulas."""

from datetime import datetime

import pytest

from creditlake.operators import features as FE
from creditlake.operators import reports
from creditlake.operators import warehouse as W
from creditlake.sources import schemas as S

SEEN = datetime(2026, 5, 1)


def table(spark, name, columns, rows):
    """A raw event table from short rows; fields that no figure depends on stay null."""
    records = [dict(zip(columns, row, strict=True), event_id=str(i), timestamp=SEEN) for i, row in enumerate(rows)]
    schema = S.raw_schema(name)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in records], schema)


@pytest.fixture(scope="module")
def events(spark):
    applications = table(spark, S.APPLICATIONS, [
        "customer_id", "risk_grade", "approval_status", "origination_channel", "loan_product", "loan_amount",
        "loan_tenure_months", "interest_rate", "cost_of_acquisition_inr", "income_monthly", "origination_date"], [
        ("c1", "A", "approved", "app", "personal", 100_000.0, 12, 12.0, 500.0, 50_000.0, "2025-02-10"),
        ("c2", "C", "approved", "agent", "sme_working_capital", 200_000.0, 24, 20.0, 3_000.0, 80_000.0, "2026-04-01"),
        ("c3", "E", "rejected", "partner", "bnpl", 50_000.0, 6, 30.0, 5_000.0, 20_000.0, "2026-03-31"),
        ("c4", "B", "approved", "app", "personal", 30_000.0, 3, 24.0, 400.0, 40_000.0, "2025-12-31"),
        ("c4", "A", "approved", "web", "bnpl", 10_000.0, 18, 12.0, 1_000.0, 40_000.0, "2026-01-01")])
    repayments = table(spark, S.REPAYMENTS, [
        "customer_id", "loan_id", "emi_amount", "amount_paid", "days_past_due", "is_partial"], [
        ("c1", "l1", 10_000.0, 10_000.0, 0, False), ("c1", "l1", 10_000.0, 6_000.0, 30, True),
        ("c2", "l2", 8_000.0, 4_000.0, 31, True)])
    signals = table(spark, S.SIGNALS, [
        "customer_id", "avg_monthly_balance", "balance_volatility", "num_spending_shocks", "cash_flow_ratio",
        "missed_bill_payments"], [
        ("c1", 20_000.0, 2_000.0, 0, 1.3, 0), ("c2", 10_000.0, 12_000.0, 2, 0.5, 1),
        ("c2", 6_000.0, 10_000.0, 1, 1.0, 0), ("c3", 0.0, 20_000.0, 8, 0.5, 5)])
    return applications, repayments, signals


def column(df, name):
    return [r[name] for r in df.select("customer_id", name).orderBy("customer_id").collect()]


def test_mart(events):
    mart = W.build_mart(*events).cache()
    expected = {
        "cohort_quarter": ["2025-Q1", "2026-Q2", "2026-Q1", "2025-Q4"],
        "total_emis": [2, 1, 0, 0], "delinquent_emis": [1, 1, 0, 0], "total_shortfall": [4_000, 4_000, 0, 0],
        "is_delinquent": [0, 1, 1, 0], "risk_adjusted_return": [11_500, -3_000, -17_500, 9_800],
        "customer_ltv_proxy": [600, 960, 60, 720],
        # The repeat applicant's row mixes both applications.
        "acquisition_channel": ["app", "agent", "partner", "web"], "loan_tenure_months": [12, 24, 6, 18],
    }
    assert {name: column(mart, name) for name in expected} == expected


def test_fanout_mart(events):
    mart = W.build_mart(*events, fanout=True).cache()
    expected = {"total_emis": [2, 2, 0, 0], "delinquent_emis": [1, 2, 0, 0], "total_shortfall": [4_000, 8_000, 0, 0]}
    assert {name: column(mart, name) for name in expected} == expected


def test_features(events):
    mart = W.build_mart(*events)
    assert column(FE.risk_features(mart), "delinquency_ratio") == [0.5, 1.0, None, None]
    behaviour = FE.behavioral_features(mart).cache()
    assert column(behaviour, "volatility_to_balance_ratio") == [0.1, 1.375, None, None]
    assert column(behaviour, "cash_flow_segment") == ["healthy", "distressed", "distressed", "neutral"]
    assert column(behaviour, "stress_score") == [0, 7.75, 10, 0]


def test_reports(events):
    mart = W.build_mart(*events).cache()
    assert tuple(reports.portfolio_kpis(mart).first()) == (50.0, 200, 26.3, 585)
    policy = {r["scenario"]: r[1:5] for r in reports.policy_impact(mart).collect()}
    assert policy == {"baseline": (50.0, 200, 26.3, 585), "policy": (33.3, 6_100, 24.2, 760)}
    grades = {r["risk_grade"]: (r["customers"], r["avg_return"]) for r in reports.grade_segmentation(mart).collect()}
    assert grades == {"A": (1, 11_500), "B": (1, 9_800), "C": (1, -3_000), "E": (1, -17_500)}
    summary = reports.portfolio_summary(mart).first()
    assert (summary["total_customers"], summary["delinquent_count"], summary["delinquency_rate_pct"]) == (4, 2, 50.0)
