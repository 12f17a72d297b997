import pytest

from creditlake.plans import warehouse
from creditlake.plans.warehouse_sql import WAREHOUSE_SQL
from tests.compare import assert_same, duck

LAZY = ["dim_customers", "fact_repayments", "repayment_rollup", "behavior_rollup",
        "cohort_quarter", "delinquency_label", "risk_adjusted_return", "customer_ltv",
        "mart_portfolio", "mart_portfolio_fanout", "orphan_events", "portfolio_summary",
        "grade_segmentation", "channel_economics", "cohort_vintage", "portfolio_kpis",
        "policy_impact", "product_tenure_profitability", "roll_rates", "vintage_curve", "loan_mart"]


@pytest.mark.parametrize("name", LAZY)
def test_matches_reference_sql(spark, mid_dir, name):
    assert_same(getattr(warehouse, name)(spark, mid_dir), duck(WAREHOUSE_SQL[name], mid_dir))


@pytest.mark.parametrize("name", ["mart_portfolio", "orphan_events", "grade_segmentation",
                                  "channel_economics", "policy_impact", "roll_rates",
                                  "loan_mart"])
def test_odd_tables(spark, odd_dir, name):
    assert_same(getattr(warehouse, name)(spark, odd_dir), duck(WAREHOUSE_SQL[name], odd_dir))


@pytest.mark.parametrize("name", ["dedupe_raw_events", "build_warehouse", "findings_report"])
def test_stored_jobs(spark, small_dir, name):
    assert_same(getattr(warehouse, name)(spark, small_dir), duck(WAREHOUSE_SQL[name], small_dir))
