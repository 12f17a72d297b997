"""Reference SQL of the warehouse and report jobs, for DuckDB.

Each constant is one self-contained query over views named like the raw
tables (``loan_applications``, ``repayments``, ``behavioral_signals``).  The
tests run them in DuckDB and compare the results with the Spark jobs; they
state the same definitions a second time, in plain SQL.
"""

# Deduplicated events: per event_id, the row with the greatest timestamp.
KEPT_EVENTS_CTES = """
kept_applications AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY "timestamp" DESC) AS rn
    FROM loan_applications) WHERE rn = 1),
kept_repayments AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY "timestamp" DESC) AS rn
    FROM repayments) WHERE rn = 1),
kept_signals AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY "timestamp" DESC) AS rn
    FROM behavioral_signals) WHERE rn = 1)
"""

DIM_CUSTOMERS_CTE = """
dim AS (
  SELECT customer_id,
         max(age) AS age, max(income_monthly) AS income_monthly,
         max(employment_type) AS employment_type, max(city_tier) AS city_tier,
         max(credit_score_proxy) AS credit_score_proxy,
         max(origination_channel) AS acquisition_channel, max(risk_grade) AS risk_grade,
         max(loan_product) AS primary_product, max(loan_amount) AS loan_amount,
         max(loan_tenure_months) AS loan_tenure_months, max(interest_rate) AS interest_rate,
         count(*) AS total_applications,
         count(CASE WHEN approval_status = 'approved' THEN 1 END) AS approved_count,
         CAST(max("timestamp") AS DATE) AS last_seen_date,
         min(origination_date) AS origination_date,
         max(cost_of_acquisition_inr) AS cost_of_acquisition_inr,
         avg(approval_turnaround_days) AS avg_approval_turnaround_days
  FROM kept_applications GROUP BY customer_id)
"""

FACT_CTE = """
fact AS (
  SELECT customer_id, loan_id, CAST("timestamp" AS DATE) AS repayment_date,
         emi_amount, amount_paid, days_past_due, is_partial, payment_mode,
         CASE WHEN days_past_due = 0 THEN 'on_time'
              WHEN days_past_due <= 30 THEN 'dpd_1_30'
              WHEN days_past_due <= 60 THEN 'dpd_31_60'
              ELSE 'dpd_60_plus' END AS dpd_bucket,
         emi_amount - amount_paid AS shortfall
  FROM kept_repayments)
"""

ROLLUP_CTES = """
pay AS (
  SELECT customer_id, count(loan_id) AS total_emis, avg(days_past_due) AS avg_dpd,
         max(days_past_due) AS max_dpd,
         count(CASE WHEN dpd_bucket <> 'on_time' THEN 1 END) AS delinquent_emis,
         coalesce(sum(shortfall), 0.0) AS total_shortfall,
         CAST(count_if(coalesce(is_partial, false)) AS DOUBLE) / CAST(count(*) AS DOUBLE)
           AS partial_payment_rate
  FROM fact GROUP BY customer_id),
beh AS (
  SELECT customer_id, avg(avg_monthly_balance) AS avg_balance,
         avg(balance_volatility) AS avg_balance_volatility,
         avg(cash_flow_ratio) AS avg_cash_flow_ratio,
         max(num_spending_shocks) AS max_spending_shocks,
         max(missed_bill_payments) AS missed_bills,
         count(*) AS snapshots
  FROM kept_signals GROUP BY customer_id)
"""


def _mart_ctes(fanout: bool) -> str:
    k = "greatest(coalesce(beh.snapshots, 0), 1)" if fanout else "1"
    return f"""
base AS (
  SELECT dim.customer_id, age, income_monthly, employment_type, city_tier,
         credit_score_proxy, acquisition_channel, risk_grade, primary_product,
         approved_count, loan_amount, loan_tenure_months, interest_rate,
         cost_of_acquisition_inr, avg_approval_turnaround_days, origination_date,
         concat_ws('', CAST(year(try_cast(origination_date AS DATE)) AS VARCHAR), '-Q',
                   CAST(quarter(try_cast(origination_date AS DATE)) AS VARCHAR)) AS cohort_quarter,
         CAST(coalesce(pay.total_emis, 0) * {k} AS BIGINT) AS total_emis,
         coalesce(pay.avg_dpd, 0.0) AS avg_dpd,
         CAST(coalesce(pay.max_dpd, 0) AS BIGINT) AS max_dpd,
         CAST(coalesce(pay.delinquent_emis, 0) * {k} AS BIGINT) AS delinquent_emis,
         coalesce(pay.total_shortfall, 0.0) * {k} AS total_shortfall,
         coalesce(pay.partial_payment_rate, 0.0) AS partial_payment_rate,
         coalesce(beh.avg_balance, 0.0) AS avg_balance,
         coalesce(beh.avg_balance_volatility, 0.0) AS avg_balance_volatility,
         coalesce(beh.avg_cash_flow_ratio, 1.0) AS avg_cash_flow_ratio,
         CAST(coalesce(beh.max_spending_shocks, 0) AS BIGINT) AS max_spending_shocks,
         CAST(coalesce(beh.missed_bills, 0) AS BIGINT) AS missed_bills
  FROM dim LEFT JOIN pay ON dim.customer_id = pay.customer_id
           LEFT JOIN beh ON dim.customer_id = beh.customer_id),
labelled AS (
  SELECT *, CAST(CASE WHEN max_dpd > 30 OR risk_grade IN ('D', 'E') THEN 1 ELSE 0 END AS INTEGER)
              AS is_delinquent
  FROM base),
mart AS (
  SELECT *,
    round((loan_amount * (interest_rate / 100.0) * (loan_tenure_months / 12.0)
           - loan_amount * 0.40 * is_delinquent - cost_of_acquisition_inr) * 100.0) / 100.0
      AS risk_adjusted_return,
    round(income_monthly * CASE WHEN is_delinquent = 1 THEN loan_tenure_months * 0.5
                                ELSE loan_tenure_months END / 1000.0 * 100.0) / 100.0
      AS customer_ltv_proxy
  FROM labelled)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip("\n") for c in ctes) + "\n"


MART_CTES = _with(KEPT_EVENTS_CTES, DIM_CUSTOMERS_CTE, FACT_CTE, ROLLUP_CTES, _mart_ctes(False))
MART_FANOUT_CTES = _with(KEPT_EVENTS_CTES, DIM_CUSTOMERS_CTE, FACT_CTE, ROLLUP_CTES,
                         _mart_ctes(True))

DEDUPE_RAW_EVENTS_SQL = """
SELECT 'loan_applications' AS table_name, event_id, count(*) AS copies,
       max("timestamp") AS kept_timestamp FROM loan_applications GROUP BY event_id
UNION ALL
SELECT 'repayments', event_id, count(*), max("timestamp") FROM repayments GROUP BY event_id
UNION ALL
SELECT 'behavioral_signals', event_id, count(*), max("timestamp")
FROM behavioral_signals GROUP BY event_id
"""

DIM_CUSTOMERS_SQL = _with(KEPT_EVENTS_CTES, DIM_CUSTOMERS_CTE) + "SELECT * FROM dim"

FACT_REPAYMENTS_SQL = _with(KEPT_EVENTS_CTES, FACT_CTE) + "SELECT * FROM fact"

REPAYMENT_ROLLUP_SQL = (_with(KEPT_EVENTS_CTES, FACT_CTE, ROLLUP_CTES)
                        + "SELECT * FROM pay")

BEHAVIOR_ROLLUP_SQL = (_with(KEPT_EVENTS_CTES, FACT_CTE, ROLLUP_CTES)
                       + "SELECT * EXCLUDE (snapshots) FROM beh")

MART_PORTFOLIO_SQL = MART_CTES + "SELECT * FROM mart"

MART_PORTFOLIO_FANOUT_SQL = MART_FANOUT_CTES + "SELECT * FROM mart"

COHORT_QUARTER_SQL = MART_CTES + "SELECT customer_id, origination_date, cohort_quarter FROM mart"

DELINQUENCY_LABEL_SQL = MART_CTES + "SELECT customer_id, max_dpd, risk_grade, is_delinquent FROM mart"

RISK_ADJUSTED_RETURN_SQL = MART_CTES + "SELECT customer_id, risk_adjusted_return FROM mart"

CUSTOMER_LTV_SQL = MART_CTES + "SELECT customer_id, customer_ltv_proxy FROM mart"

ORPHAN_EVENTS_SQL = _with(KEPT_EVENTS_CTES) + """
SELECT 'repayments' AS table_name, customer_id, count(*) AS events,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM kept_repayments
WHERE customer_id NOT IN (SELECT customer_id FROM kept_applications)
GROUP BY customer_id
UNION ALL
SELECT 'behavioral_signals', customer_id, count(*), min("timestamp"), max("timestamp")
FROM kept_signals
WHERE customer_id NOT IN (SELECT customer_id FROM kept_applications)
GROUP BY customer_id
"""

PORTFOLIO_SUMMARY_SQL = MART_CTES + """
SELECT count(*) AS total_customers,
       round(avg(income_monthly)) AS avg_income,
       round(avg(credit_score_proxy) * 10.0) / 10.0 AS avg_credit_score,
       CAST(sum(is_delinquent) AS BIGINT) AS delinquent_count,
       round(100.0 * sum(is_delinquent) / count(*) * 100.0) / 100.0 AS delinquency_rate_pct,
       round(avg(cost_of_acquisition_inr)) AS avg_cac_inr,
       round(avg(avg_approval_turnaround_days) * 10.0) / 10.0 AS avg_turnaround_days,
       round(avg(risk_adjusted_return)) AS avg_risk_adj_return,
       round(avg(customer_ltv_proxy)) AS avg_clv_proxy,
       count(DISTINCT cohort_quarter) AS cohort_count
FROM mart
"""

GRADE_SEGMENTATION_SQL = MART_CTES + """
SELECT risk_grade, count(*) AS customers,
       round(100.0 * avg(is_delinquent) * 10.0) / 10.0 AS delinquency_pct,
       round(avg(risk_adjusted_return)) AS avg_return,
       round(avg(customer_ltv_proxy)) AS avg_clv,
       CASE risk_grade WHEN 'A' THEN 'Prime — Expand' WHEN 'B' THEN 'Near-Prime — Grow'
                       WHEN 'C' THEN 'Subprime — Price Higher'
                       WHEN 'D' THEN 'High Risk — Restrict'
                       WHEN 'E' THEN 'Very High — Suspend' END AS assessment
FROM mart GROUP BY risk_grade ORDER BY risk_grade NULLS LAST
"""

CHANNEL_ECONOMICS_SQL = MART_CTES + """
SELECT acquisition_channel,
       coalesce(CASE lower(acquisition_channel) WHEN 'app' THEN 'App (Direct)'
                  WHEN 'web' THEN 'Web' WHEN 'agent' THEN 'Agent'
                  WHEN 'partner' THEN 'Partner' END, acquisition_channel) AS channel,
       round(avg(cost_of_acquisition_inr)) AS avg_cac,
       printf('%.1f', round(avg(avg_approval_turnaround_days) * 10.0) / 10.0) || ' days'
         AS turnaround,
       round(100.0 * avg(is_delinquent) * 10.0) / 10.0 AS delinquency_pct,
       round(avg(risk_adjusted_return)) AS avg_return,
       CASE lower(acquisition_channel) WHEN 'app' THEN 'Best' WHEN 'web' THEN 'Good'
            WHEN 'agent' THEN 'Marginal' WHEN 'partner' THEN 'Surprising' END
         AS unit_economics
FROM mart GROUP BY acquisition_channel
ORDER BY coalesce(CASE lower(acquisition_channel) WHEN 'app' THEN 0 WHEN 'web' THEN 1
                    WHEN 'agent' THEN 2 WHEN 'partner' THEN 3 END, 4),
         acquisition_channel NULLS LAST
"""

COHORT_VINTAGE_SQL = MART_CTES + """
SELECT cohort_quarter, count(*) AS customers,
       round(100.0 * avg(is_delinquent) * 10.0) / 10.0 AS delinquency_pct,
       round(avg(risk_adjusted_return)) AS avg_return,
       CASE cohort_quarter WHEN '2025-Q1' THEN 'Baseline' WHEN '2025-Q4' THEN 'Spike'
            WHEN '2026-Q1' THEN 'Recovery' WHEN '2026-Q2' THEN 'Elevated' END AS trend
FROM mart WHERE cohort_quarter IN ('2025-Q1', '2025-Q4', '2026-Q1', '2026-Q2')
GROUP BY cohort_quarter ORDER BY cohort_quarter
"""

_KPI_SELECT = """
       round(100.0 * avg(is_delinquent) * 10.0) / 10.0 AS delinq_rate,
       round(avg(risk_adjusted_return)) AS avg_return,
       CASE WHEN sum(loan_amount) <> 0 THEN
         round(100.0 * coalesce(sum(CASE WHEN is_delinquent = 1 THEN loan_amount * 0.40 END), 0.0)
               / sum(loan_amount) * 10.0) / 10.0 END AS net_credit_loss_rate,
       round(avg(customer_ltv_proxy)) AS avg_clv
"""

PORTFOLIO_KPIS_SQL = MART_CTES + "SELECT " + _KPI_SELECT + " FROM mart"

POLICY_IMPACT_SQL = MART_CTES + """,
base_kpi AS (SELECT 'baseline' AS scenario, """ + _KPI_SELECT + """ FROM mart),
pol_kpi AS (SELECT 'policy' AS scenario, """ + _KPI_SELECT + """ FROM mart
            WHERE risk_grade IS NOT NULL AND risk_grade NOT IN ('D', 'E')
              AND loan_tenure_months IS NOT NULL AND loan_tenure_months >= 12)
SELECT b.*, CAST(NULL AS DOUBLE) AS delinq_rate_change_pts,
       CAST(NULL AS DOUBLE) AS avg_return_change_pct FROM base_kpi b
UNION ALL
SELECT p.*, round((p.delinq_rate - b.delinq_rate) * 10.0) / 10.0,
       CASE WHEN b.avg_return <> 0 THEN
         round(100.0 * (p.avg_return - b.avg_return) / abs(b.avg_return) * 10.0) / 10.0 END
FROM pol_kpi p, base_kpi b
"""

PRODUCT_TENURE_PROFITABILITY_SQL = MART_CTES + """
SELECT primary_product,
       CASE WHEN loan_tenure_months < 12 THEN 'under_12'
            WHEN loan_tenure_months < 24 THEN '12_to_23'
            WHEN loan_tenure_months >= 24 THEN '24_to_36' END AS tenure_band,
       count(*) AS customers,
       round(100.0 * avg(is_delinquent) * 10.0) / 10.0 AS delinquency_pct,
       round(avg(risk_adjusted_return)) AS avg_return
FROM mart GROUP BY ALL
"""

FINDINGS_REPORT_SQL = MART_CTES + """
SELECT 'grade' AS report, risk_grade AS segment,
       CASE risk_grade WHEN 'A' THEN 'Prime — Expand' WHEN 'B' THEN 'Near-Prime — Grow'
                       WHEN 'C' THEN 'Subprime — Price Higher'
                       WHEN 'D' THEN 'High Risk — Restrict'
                       WHEN 'E' THEN 'Very High — Suspend' END AS label,
       round(100.0 * avg(is_delinquent) * 10.0) / 10.0 AS delinquency_pct,
       round(avg(risk_adjusted_return)) AS avg_return
FROM mart GROUP BY risk_grade
UNION ALL
SELECT 'channel', acquisition_channel,
       CASE lower(acquisition_channel) WHEN 'app' THEN 'Best' WHEN 'web' THEN 'Good'
            WHEN 'agent' THEN 'Marginal' WHEN 'partner' THEN 'Surprising' END,
       round(100.0 * avg(is_delinquent) * 10.0) / 10.0,
       round(avg(risk_adjusted_return))
FROM mart GROUP BY acquisition_channel
UNION ALL
SELECT 'cohort', cohort_quarter,
       CASE cohort_quarter WHEN '2025-Q1' THEN 'Baseline' WHEN '2025-Q4' THEN 'Spike'
            WHEN '2026-Q1' THEN 'Recovery' WHEN '2026-Q2' THEN 'Elevated' END,
       round(100.0 * avg(is_delinquent) * 10.0) / 10.0,
       round(avg(risk_adjusted_return))
FROM mart WHERE cohort_quarter IN ('2025-Q1', '2025-Q4', '2026-Q1', '2026-Q2')
GROUP BY cohort_quarter
"""

ROLL_RATES_SQL = _with(KEPT_EVENTS_CTES) + """,
buckets AS (
  SELECT loan_id, emi_due_date, "timestamp", event_id,
         CASE WHEN days_past_due = 0 THEN 'on_time' WHEN days_past_due <= 30 THEN 'dpd_1_30'
              WHEN days_past_due <= 60 THEN 'dpd_31_60' ELSE 'dpd_60_plus' END AS to_bucket
  FROM kept_repayments WHERE loan_id IS NOT NULL),
pairs AS (
  SELECT lag(to_bucket) OVER (PARTITION BY loan_id
                              ORDER BY emi_due_date, "timestamp", event_id) AS from_bucket,
         to_bucket
  FROM buckets)
SELECT from_bucket, to_bucket, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_bucket) AS share
FROM pairs WHERE from_bucket IS NOT NULL GROUP BY from_bucket, to_bucket
ORDER BY from_bucket, to_bucket
"""

VINTAGE_CURVE_SQL = _with(KEPT_EVENTS_CTES, DIM_CUSTOMERS_CTE) + """,
cohorts AS (
  SELECT customer_id, try_cast(origination_date AS DATE) AS start,
         CAST(year(try_cast(origination_date AS DATE)) AS VARCHAR) || '-Q'
           || CAST(quarter(try_cast(origination_date AS DATE)) AS VARCHAR) AS cohort_quarter
  FROM dim WHERE try_cast(origination_date AS DATE) IS NOT NULL),
events AS (
  SELECT r.customer_id, r.days_past_due, c.cohort_quarter,
         greatest(CAST(floor(datediff('month', c.start, r.emi_due_date)
              - CASE WHEN day(r.emi_due_date) < day(c.start)
                      AND NOT (CAST(r.emi_due_date AS DATE) = last_day(r.emi_due_date)
                               AND c.start = last_day(c.start)) THEN 1 ELSE 0 END)
              AS INTEGER), 0)
           AS mob
  FROM kept_repayments r JOIN cohorts c USING (customer_id)
  WHERE r.emi_due_date IS NOT NULL),
first_bad AS (
  SELECT customer_id, cohort_quarter, min(mob) AS first_bad
  FROM events WHERE days_past_due > 30 GROUP BY customer_id, cohort_quarter),
sizes AS (SELECT cohort_quarter, count(*) AS customers FROM cohorts GROUP BY cohort_quarter),
grid AS (
  SELECT cohort_quarter, customers, m AS month_on_book
  FROM sizes, range(0, (SELECT coalesce(max(mob), 0) + 1 FROM events)) t(m))
SELECT g.cohort_quarter, CAST(g.month_on_book AS INTEGER) AS month_on_book, g.customers,
       CAST((SELECT count(*) FROM first_bad b WHERE b.cohort_quarter = g.cohort_quarter
             AND b.first_bad <= g.month_on_book) AS BIGINT) AS delinquent,
       (SELECT count(*) FROM first_bad b WHERE b.cohort_quarter = g.cohort_quarter
             AND b.first_bad <= g.month_on_book) / g.customers AS rate
FROM grid g ORDER BY 1, 2
"""

LOAN_MART_SQL = _with(KEPT_EVENTS_CTES, FACT_CTE) + """
SELECT loan_id, max(customer_id) AS customer_id, count(*) AS instalments,
       min(repayment_date) AS first_payment_date, max(repayment_date) AS last_payment_date,
       avg(days_past_due) AS avg_dpd, max(days_past_due) AS max_dpd,
       count(CASE WHEN dpd_bucket <> 'on_time' THEN 1 END) AS delinquent_instalments,
       coalesce(sum(shortfall), 0.0) AS total_shortfall,
       CAST(count_if(coalesce(is_partial, false)) AS DOUBLE) / CAST(count(*) AS DOUBLE)
         AS partial_payment_rate,
       CAST(coalesce(max(days_past_due), 0) > 30 AS INTEGER) AS is_delinquent
FROM fact WHERE loan_id IS NOT NULL GROUP BY loan_id
"""

# Query name -> reference SQL, for the tests.
WAREHOUSE_SQL = {
    "dedupe_raw_events": DEDUPE_RAW_EVENTS_SQL,
    "dim_customers": DIM_CUSTOMERS_SQL,
    "fact_repayments": FACT_REPAYMENTS_SQL,
    "repayment_rollup": REPAYMENT_ROLLUP_SQL,
    "behavior_rollup": BEHAVIOR_ROLLUP_SQL,
    "cohort_quarter": COHORT_QUARTER_SQL,
    "delinquency_label": DELINQUENCY_LABEL_SQL,
    "risk_adjusted_return": RISK_ADJUSTED_RETURN_SQL,
    "customer_ltv": CUSTOMER_LTV_SQL,
    "mart_portfolio": MART_PORTFOLIO_SQL,
    "mart_portfolio_fanout": MART_PORTFOLIO_FANOUT_SQL,
    "build_warehouse": MART_PORTFOLIO_SQL,
    "orphan_events": ORPHAN_EVENTS_SQL,
    "portfolio_summary": PORTFOLIO_SUMMARY_SQL,
    "grade_segmentation": GRADE_SEGMENTATION_SQL,
    "channel_economics": CHANNEL_ECONOMICS_SQL,
    "cohort_vintage": COHORT_VINTAGE_SQL,
    "portfolio_kpis": PORTFOLIO_KPIS_SQL,
    "policy_impact": POLICY_IMPACT_SQL,
    "product_tenure_profitability": PRODUCT_TENURE_PROFITABILITY_SQL,
    "findings_report": FINDINGS_REPORT_SQL,
    "roll_rates": ROLL_RATES_SQL,
    "vintage_curve": VINTAGE_CURVE_SQL,
    "loan_mart": LOAN_MART_SQL,
}
