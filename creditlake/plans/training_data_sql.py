"""Reference SQL of the training-data steps that SQL can state, for DuckDB."""

from creditlake.plans.features_sql import FEATURE_CTES

IMPUTED_CTES = FEATURE_CTES + """,
med AS (
  SELECT median(avg_balance) AS avg_balance, median(avg_balance_volatility) AS avg_balance_volatility,
         median(avg_cash_flow_ratio) AS avg_cash_flow_ratio,
         median(cash_flow_score) AS cash_flow_score, median(stress_score) AS stress_score
  FROM master),
imputed AS (
  SELECT customer_id, credit_score_proxy, avg_dpd, max_dpd, delinquent_emis, total_shortfall,
         coalesce(partial_payment_rate, 0) AS partial_payment_rate, total_emis, credit_band,
         delinquency_ratio, max_dpd_bucket,
         coalesce(avg_shortfall_per_emi, 0) AS avg_shortfall_per_emi, risk_grade_encoded,
         coalesce(m.avg_balance, med.avg_balance) AS avg_balance,
         coalesce(m.avg_balance_volatility, med.avg_balance_volatility) AS avg_balance_volatility,
         coalesce(m.avg_cash_flow_ratio, med.avg_cash_flow_ratio) AS avg_cash_flow_ratio,
         coalesce(max_spending_shocks, 0) AS max_spending_shocks,
         coalesce(missed_bills, 0) AS missed_bills,
         coalesce(volatility_to_balance_ratio, 0) AS volatility_to_balance_ratio,
         CAST(coalesce(m.cash_flow_score, med.cash_flow_score) AS INTEGER) AS cash_flow_score,
         coalesce(m.stress_score, med.stress_score) AS stress_score,
         age, income_monthly, approved_count, channel_risk_score, product_risk_score,
         employment_score, city_tier_encoded, income_k, is_delinquent
  FROM master m, med),
model_table AS (
  SELECT customer_id, credit_score_proxy, credit_band, avg_shortfall_per_emi,
         partial_payment_rate, avg_balance, avg_balance_volatility, avg_cash_flow_ratio,
         volatility_to_balance_ratio, cash_flow_score, stress_score, max_spending_shocks,
         missed_bills, channel_risk_score, product_risk_score, employment_score,
         city_tier_encoded, income_k, approved_count, is_delinquent AS label
  FROM imputed)
"""

IMPUTE_MISSING_SQL = IMPUTED_CTES + "SELECT * FROM imputed"
SELECT_MODEL_FEATURES_SQL = IMPUTED_CTES + "SELECT * FROM model_table"
CLASS_BALANCE_SQL = IMPUTED_CTES + """
SELECT label, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share,
       CASE WHEN sum(count(*) FILTER (WHERE label = 1)) OVER () > 0 THEN
         round(coalesce(sum(count(*) FILTER (WHERE label = 0)) OVER (), 0)
               / sum(count(*) FILTER (WHERE label = 1)) OVER () * 100.0) / 100.0 END
         AS scale_pos_weight
FROM model_table GROUP BY label ORDER BY label
"""

TRAINING_DATA_SQL = {
    "impute_missing": IMPUTE_MISSING_SQL,
    "select_model_features": SELECT_MODEL_FEATURES_SQL,
    "class_balance": CLASS_BALANCE_SQL,
}
