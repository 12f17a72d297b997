"""Reference SQL of the early-warning jobs, for DuckDB: the whole feature job once per date."""

from creditlake.plans.features_sql import FEATURE_CTES

AS_OF = ["2025-04-01", "2025-07-01", "2025-10-01", "2026-01-01", "2026-04-01"]


def _training_rows(day: str, split: str) -> str:
    known = FEATURE_CTES
    for table in ("loan_applications", "repayments", "behavioral_signals"):
        known = known.replace(f"FROM {table})", f"FROM {table} WHERE \"timestamp\" < TIMESTAMP '{day}')")
    return f"""
SELECT DATE '{day}' AS as_of, m.customer_id, credit_score_proxy, credit_band, avg_shortfall_per_emi,
       partial_payment_rate, avg_balance, avg_balance_volatility, avg_cash_flow_ratio,
       volatility_to_balance_ratio, cash_flow_score, stress_score, max_spending_shocks, missed_bills,
       channel_risk_score, product_risk_score, employment_score, city_tier_encoded, income_k, approved_count,
       due.label, '{split}' AS split
FROM ({known} SELECT * FROM master) m JOIN (
  SELECT customer_id, CAST(max(CASE WHEN days_past_due > 30 THEN 1 ELSE 0 END) AS INTEGER) AS label
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY "timestamp" DESC) AS rn FROM repayments)
  WHERE rn = 1 AND emi_due_date >= TIMESTAMP '{day}' AND emi_due_date < TIMESTAMP '{day}' + INTERVAL 90 DAY
  GROUP BY customer_id) due ON m.customer_id = due.customer_id"""


POINT_IN_TIME_TRAINING_SET_SQL = "\nUNION ALL\n".join(
    _training_rows(day, "test" if day == AS_OF[-1] else "train") for day in AS_OF)

EARLY_WARNING_SQL = {"point_in_time_training_set": POINT_IN_TIME_TRAINING_SET_SQL}
