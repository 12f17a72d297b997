import math

import pytest

from creditlake.plans import lending
from creditlake.plans.lending_sql import LENDING_SQL
from tests.compare import assert_same, duck


@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("name", list(LENDING_SQL))
def test_matches_reference_sql(spark, request, name, scale):
    folder = request.getfixturevalue(scale)
    assert_same(getattr(lending, name)(spark, folder), duck(LENDING_SQL[name], folder))


def test_hand_worked_loans(spark):
    """Loans made up for this test: half repaid, unpaid, without amount, without application, two on one application."""
    bookings = spark.createDataFrame(
        [("half", "a1", 1200.0), ("half", "a1", 1200.0), ("unpaid", "a1", 600.0), ("free", "a2", None), ("lost", "a9", 100.0), ("loose", None, 50.0)],
        "loan_id string, application_event_id string, disbursed_amount double")
    applications = spark.createDataFrame(
        [("a1", "A", "personal", 12, "2025-01-01", 70.0), ("a2", "A", "personal", None, "2025-01-01", None), ("a3", "A", "personal", 12, "2025-01-01", 999.0)],
        "event_id string, risk_grade string, loan_product string, loan_tenure_months long, origination_date string, cost_of_acquisition_inr double")
    repayments = spark.createDataFrame(
        [("half", 110.0, 0)] * 5 + [("half", 110.0, 31), ("free", 5.0, 99), ("lost", None, None), ("unbooked", 7.0, 90)],
        "loan_id string, amount_paid double, days_past_due long")
    found = {r.risk_grade: tuple(r)[2:] for r in lending.L.realised_returns(bookings, applications, repayments).collect()}
    assert found == {"A": (3, 2, 1800.0, 665.0, 660 - 600 - 70.0), None: (2, 0, 150.0, 0.0, 0.0)}


def test_cutoffs_with_ties_and_missing_returns(spark):
    scored = spark.createDataFrame([("a", .2, 0), ("b", .2, 1), ("c", .5, 0), ("d", .7, 1), ("e", .9, 0)],
                                   "customer_id string, score double, label int")
    returns = spark.createDataFrame([("a", 10.0), ("b", None), ("c", 5.5), ("d", -5.5), ("e", 5.5)], "customer_id string, risk_adjusted_return double")
    found = sorted(map(tuple, lending.L.approval_cutoffs(scored, returns).collect()))
    assert found == [(.2, 2, .4, .5, 10.0, False), (.5, 3, .6, 1 / 3, 15.5, True), (.7, 4, .8, .5, 10.0, False), (.9, 5, 1.0, .4, 15.5, False)]
    assert lending.L.approval_cutoffs(scored.limit(0), returns).count() == 0


def test_drift_with_equal_cuts_and_without_a_baseline(spark):
    rows = spark.createDataFrame([("old", 1.0)] * 9 + [("old", 2.0), ("new", 1.0), ("new", None), ("new", 3.0), ("new", 1.5)],
                                 "period string, x double").selectExpr("*", "cast(null as double) as y")
    found = {r.feature: r for r in lending.drift.stability_index(rows, ["x", "y"], "period", "old").collect()}
    # All nine cuts are 1: values at 1 fill the first bin, greater ones the tenth, nulls the last.
    expected = sum((p - q) * math.log(p / q) for p, q in ((.25, .9), (.5, .1), (.25, 1e-4)))
    assert found["x"].customers == 4 and math.isclose(found["x"].psi, expected)
    assert found["y"].psi == 0
    assert lending.drift.stability_index(rows, ["x"], "period", "never").count() == 0
