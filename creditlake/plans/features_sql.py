"""Reference SQL of the feature jobs, for DuckDB (see ``warehouse_sql``)."""

from creditlake.plans.warehouse_sql import MART_CTES

RISK_COLUMNS_SQL = """
  credit_score_proxy, avg_dpd, max_dpd, delinquent_emis, total_shortfall,
  partial_payment_rate, total_emis,
  CAST(CASE WHEN credit_score_proxy >= 750 THEN 5 WHEN credit_score_proxy >= 700 THEN 4
            WHEN credit_score_proxy >= 650 THEN 3 WHEN credit_score_proxy >= 600 THEN 2
            ELSE 1 END AS INTEGER) AS credit_band,
  CASE WHEN total_emis <> 0 THEN
    round(CAST(delinquent_emis AS DOUBLE) / total_emis * 10000.0) / 10000.0 END
    AS delinquency_ratio,
  CAST(CASE WHEN max_dpd = 0 THEN 0 WHEN max_dpd <= 7 THEN 1 WHEN max_dpd <= 30 THEN 2
            WHEN max_dpd <= 60 THEN 3 ELSE 4 END AS INTEGER) AS max_dpd_bucket,
  CASE WHEN total_emis <> 0 THEN round(total_shortfall / total_emis * 100.0) / 100.0 END
    AS avg_shortfall_per_emi,
  CAST(CASE risk_grade WHEN 'A' THEN 1 WHEN 'B' THEN 2 WHEN 'C' THEN 3 WHEN 'D' THEN 4
            WHEN 'E' THEN 5 END AS INTEGER) AS risk_grade_encoded
"""

BEHAVIORAL_COLUMNS_SQL = """
  avg_balance, avg_balance_volatility, avg_cash_flow_ratio, max_spending_shocks, missed_bills,
  CASE WHEN avg_balance <> 0 THEN
    round(avg_balance_volatility / avg_balance * 10000.0) / 10000.0 END
    AS volatility_to_balance_ratio,
  CASE WHEN avg_cash_flow_ratio >= 1.3 THEN 'healthy' WHEN avg_cash_flow_ratio >= 1.0 THEN 'neutral'
       WHEN avg_cash_flow_ratio >= 0.8 THEN 'stressed' ELSE 'distressed' END AS cash_flow_segment,
  CAST(CASE WHEN avg_cash_flow_ratio >= 1.3 THEN 3 WHEN avg_cash_flow_ratio >= 1.0 THEN 2
            WHEN avg_cash_flow_ratio >= 0.8 THEN 1 ELSE 0 END AS INTEGER) AS cash_flow_score,
  least(10.0, round((1.5 * max_spending_shocks + 2.0 * missed_bills
        + CASE WHEN avg_cash_flow_ratio < 1 THEN 5.0 * (1.0 - avg_cash_flow_ratio) ELSE 0.0 END
        + CASE WHEN avg_balance_volatility > 10000 THEN 1.5 ELSE 0.0 END) * 100.0) / 100.0)
    AS stress_score
"""

ACQUISITION_COLUMNS_SQL = """
  acquisition_channel, primary_product, employment_type, city_tier, age, income_monthly,
  approved_count,
  CAST(CASE acquisition_channel WHEN 'app' THEN 4 WHEN 'web' THEN 3 WHEN 'partner' THEN 2
            WHEN 'agent' THEN 1 END AS INTEGER) AS channel_risk_score,
  CAST(CASE primary_product WHEN 'bnpl' THEN 1 WHEN 'personal' THEN 2
            WHEN 'sme_working_capital' THEN 3 END AS INTEGER) AS product_risk_score,
  CAST(CASE employment_type WHEN 'salaried' THEN 4 WHEN 'self_employed' THEN 3 WHEN 'gig' THEN 2
            WHEN 'unemployed' THEN 1 END AS INTEGER) AS employment_score,
  CAST(CASE city_tier WHEN 'tier1' THEN 3 WHEN 'tier2' THEN 2 WHEN 'tier3' THEN 1 END AS INTEGER)
    AS city_tier_encoded,
  round(income_monthly / 1000.0 * 100.0) / 100.0 AS income_k,
  CASE WHEN age < 25 THEN 'young' WHEN age < 35 THEN 'prime' WHEN age < 50 THEN 'mature'
       ELSE 'senior' END AS age_segment
"""

FEATURE_CTES = MART_CTES + f""",
risk AS (SELECT customer_id, {RISK_COLUMNS_SQL}, is_delinquent AS label FROM mart),
behavioral AS (SELECT customer_id, {BEHAVIORAL_COLUMNS_SQL}, is_delinquent AS label FROM mart),
acquisition AS (SELECT customer_id, {ACQUISITION_COLUMNS_SQL}, is_delinquent AS label FROM mart),
master AS (
  SELECT r.* EXCLUDE (label),
         b.* EXCLUDE (customer_id, label, cash_flow_segment),
         a.* EXCLUDE (customer_id, label, acquisition_channel, primary_product,
                      employment_type, city_tier, age_segment),
         r.label AS is_delinquent
  FROM risk r JOIN behavioral b USING (customer_id) JOIN acquisition a USING (customer_id))
"""

REGISTERED_SQL = """
  credit_score_proxy, avg_dpd, max_dpd, delinquency_ratio, max_dpd_bucket,
  avg_shortfall_per_emi, risk_grade_encoded, credit_band, partial_payment_rate,
  delinquent_emis, total_emis,
  avg_balance, avg_balance_volatility, avg_cash_flow_ratio, volatility_to_balance_ratio,
  cash_flow_score, stress_score, max_spending_shocks, missed_bills,
  channel_risk_score, product_risk_score, employment_score, city_tier_encoded, income_k,
  approved_count
"""

RISK_FEATURES_SQL = FEATURE_CTES + "SELECT * FROM risk"
BEHAVIORAL_FEATURES_SQL = FEATURE_CTES + "SELECT * FROM behavioral"
ACQUISITION_FEATURES_SQL = FEATURE_CTES + "SELECT * FROM acquisition"
MASTER_FEATURES_SQL = FEATURE_CTES + "SELECT * FROM master"
OFFLINE_FEATURES_SQL = FEATURE_CTES + "SELECT customer_id, " + REGISTERED_SQL + " FROM master"

_RISK_COLS = ["credit_score_proxy", "avg_dpd", "max_dpd", "delinquency_ratio", "max_dpd_bucket",
              "avg_shortfall_per_emi", "risk_grade_encoded", "credit_band",
              "partial_payment_rate", "delinquent_emis", "total_emis"]
_BEH_COLS = ["avg_balance", "avg_balance_volatility", "avg_cash_flow_ratio",
             "volatility_to_balance_ratio", "cash_flow_score", "stress_score",
             "max_spending_shocks", "missed_bills"]
_ACQ_COLS = ["channel_risk_score", "product_risk_score", "employment_score",
             "city_tier_encoded", "income_k", "approved_count"]


def _lookup_select() -> str:
    cols = []
    for group, names in (("risk_features", _RISK_COLS), ("behavioral_features", _BEH_COLS),
                         ("acquisition_features", _ACQ_COLS)):
        asked = (f"(coalesce(len(q.feature_groups), 0) = 0 "
                 f"OR list_contains(q.feature_groups, '{group}'))")
        cols += [f"CASE WHEN m.customer_id IS NOT NULL AND {asked} THEN m.{c} END AS {c}"
                 for c in names]
    return ",\n  ".join(cols)


LOOKUP_FEATURES_SQL = FEATURE_CTES + f"""
SELECT q.request_id, q.customer_id, m.customer_id IS NOT NULL AS found,
  {_lookup_select()}
FROM feature_requests q LEFT JOIN master m ON q.customer_id = m.customer_id
"""


def _stats_sql(table: str, group: str, cols: list[str], digits: int) -> str:
    scale = f"{10 ** digits}.0"

    def r(e: str) -> str:
        return f"round(({e}) * {scale}) / {scale}"
    parts = []
    for c in cols:
        x = f"CAST({c} AS DOUBLE)"
        parts.append(
            f"SELECT '{group}' AS group_name, '{c}' AS feature, count({x}) AS count, "
            f"{r(f'avg({x})')} AS mean, {r(f'stddev_samp({x})')} AS std, "
            f"{r(f'min({x})')} AS min, {r(f'quantile_cont({x}, 0.25)')} AS q25, "
            f"{r(f'quantile_cont({x}, 0.5)')} AS q50, {r(f'quantile_cont({x}, 0.75)')} AS q75, "
            f"{r(f'max({x})')} AS max FROM {table}")
    return "\nUNION ALL\n".join(parts)


FEATURE_STATS_SQL = FEATURE_CTES + "\n" + "\nUNION ALL\n".join([
    _stats_sql("risk", "risk_features", _RISK_COLS, 3),
    _stats_sql("behavioral", "behavioral_features", _BEH_COLS, 3),
    _stats_sql("acquisition", "acquisition_features", _ACQ_COLS, 3),
])

_MASTER_NUMERIC = ["credit_score_proxy", "avg_dpd", "max_dpd", "delinquent_emis",
                   "total_shortfall", "partial_payment_rate", "total_emis", "credit_band",
                   "delinquency_ratio", "max_dpd_bucket", "avg_shortfall_per_emi",
                   "risk_grade_encoded", "avg_balance", "avg_balance_volatility",
                   "avg_cash_flow_ratio", "max_spending_shocks", "missed_bills",
                   "volatility_to_balance_ratio", "cash_flow_score", "stress_score", "age",
                   "income_monthly", "approved_count", "channel_risk_score",
                   "product_risk_score", "employment_score", "city_tier_encoded", "income_k",
                   "is_delinquent"]

MASTER_FEATURE_STATS_SQL = FEATURE_CTES + "\n" + _stats_sql(
    "master", "master_features", _MASTER_NUMERIC, 2)


def _checks_sql(table: str, checks: list[tuple[str, str]]) -> str:
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS \"check\", ({expr}) AS passed FROM {table}"
                                for name, expr in checks)


def _no_violation(pred: str) -> str:
    return f"count(*) FILTER (WHERE NOT coalesce({pred}, false)) = 0"


_RISK_CHECKS = [
    ("no_null_customer_id", _no_violation("customer_id IS NOT NULL")),
    ("no_null_credit_score", _no_violation("credit_score_proxy IS NOT NULL")),
    ("no_null_avg_dpd", _no_violation("avg_dpd IS NOT NULL")),
    ("credit_score_in_range", _no_violation("credit_score_proxy BETWEEN 150 AND 1100")),
    ("avg_dpd_non_negative", _no_violation("avg_dpd >= 0")),
    ("delinquency_ratio_0_1",
     _no_violation("delinquency_ratio IS NULL OR delinquency_ratio BETWEEN 0 AND 1.01")),
    ("risk_grade_encoded_1_5", _no_violation("risk_grade_encoded BETWEEN 1 AND 5")),
    ("max_dpd_bucket_0_4", _no_violation("max_dpd_bucket BETWEEN 0 AND 4")),
    ("label_is_binary", _no_violation("label IN (0, 1)")),
    ("label_not_all_zeros", "coalesce(sum(label), 0) > 0"),
    ("label_not_all_ones", "coalesce(sum(label), 0) < count(*)"),
]
_BEH_CHECKS = [
    ("no_null_balance", _no_violation("avg_balance IS NOT NULL")),
    ("no_null_cash_flow", _no_violation("avg_cash_flow_ratio IS NOT NULL")),
    ("balance_positive", _no_violation("avg_balance >= 0")),
    ("volatility_non_negative", _no_violation("avg_balance_volatility >= 0")),
    ("stress_score_0_10", _no_violation("stress_score BETWEEN 0 AND 10")),
    ("cash_flow_score_0_3", _no_violation("cash_flow_score BETWEEN 0 AND 3")),
    ("spending_shocks_positive", _no_violation("max_spending_shocks >= 0")),
    ("missed_bills_positive", _no_violation("missed_bills >= 0")),
]
_MASTER_CHECKS = [
    ("all_expected_cols_present", "count(*) >= 0"),
    ("no_duplicate_customers", "count(DISTINCT customer_id) = count(*)"),
    ("no_all_null_rows", "count(*) FILTER (WHERE customer_id IS NULL AND "
                         "credit_score_proxy IS NULL AND income_k IS NULL AND "
                         "is_delinquent IS NULL) = 0"),
    ("income_k_positive", _no_violation("income_k > 0")),
    ("row_count_above_100", "count(*) >= 100"),
    ("income_median_plausible", "coalesce(median(income_k) BETWEEN 10 AND 500, false)"),
]

VALIDATE_RISK_SQL = FEATURE_CTES + _checks_sql("risk", _RISK_CHECKS)
VALIDATE_BEHAVIORAL_SQL = FEATURE_CTES + _checks_sql("behavioral", _BEH_CHECKS)
VALIDATE_MASTER_SQL = FEATURE_CTES + _checks_sql("master", _MASTER_CHECKS)
VALIDATION_REPORT_SQL = FEATURE_CTES + "\nUNION ALL\n".join([
    _checks_sql("risk", _RISK_CHECKS), _checks_sql("behavioral", _BEH_CHECKS),
    _checks_sql("master", _MASTER_CHECKS)])

FEATURES_SQL = {
    "risk_features": RISK_FEATURES_SQL,
    "behavioral_features": BEHAVIORAL_FEATURES_SQL,
    "acquisition_features": ACQUISITION_FEATURES_SQL,
    "master_features": MASTER_FEATURES_SQL,
    "offline_features": OFFLINE_FEATURES_SQL,
    "lookup_features": LOOKUP_FEATURES_SQL,
    "feature_stats": FEATURE_STATS_SQL,
    "master_feature_stats": MASTER_FEATURE_STATS_SQL,
    "validate_risk": VALIDATE_RISK_SQL,
    "validate_behavioral": VALIDATE_BEHAVIORAL_SQL,
    "validate_master": VALIDATE_MASTER_SQL,
    "validation_report": VALIDATION_REPORT_SQL,
    "build_features": VALIDATION_REPORT_SQL,
}
