"""Reference SQL of the lending jobs, for DuckDB (see ``warehouse_sql``)."""

from itertools import combinations

from creditlake.operators.prep import MODEL_FEATURES
from creditlake.plans.evaluation_sql import SCORED_CTES
from creditlake.plans.features_sql import FEATURE_CTES
from creditlake.plans.warehouse_sql import MART_CTES

LOAN_CTES = MART_CTES + """,
loans AS (
  SELECT b.*, a.event_id, a.risk_grade, a.loan_product, a.loan_tenure_months, a.origination_date,
         a.cost_of_acquisition_inr
  FROM (SELECT DISTINCT * FROM loan_bookings) b LEFT JOIN kept_applications a ON b.application_event_id = a.event_id)
"""

REALISED_RETURNS_SQL = LOAN_CTES + """,
paid AS (SELECT loan_id, count(*) AS payments, sum(amount_paid) AS collected, max(days_past_due) AS dpd
         FROM kept_repayments GROUP BY loan_id),
earned AS (
  SELECT l.*, coalesce(p.collected, 0) AS collected, p.dpd,
    CASE WHEN disbursed_amount IS NULL OR loan_tenure_months IS NULL OR loan_tenure_months < 1 THEN 0
         ELSE coalesce(p.collected, 0) - disbursed_amount * least(1.0, coalesce(p.payments, 0) / loan_tenure_months)
    END AS earned
  FROM loans l LEFT JOIN paid p ON l.loan_id = p.loan_id),
costs AS (SELECT risk_grade, loan_product, sum(cost_of_acquisition_inr) AS cost FROM kept_applications
          WHERE event_id IN (SELECT application_event_id FROM loans) GROUP BY ALL)
SELECT e.risk_grade, e.loan_product, count(*) AS loans, count(*) FILTER (WHERE dpd > 30) AS late_loans,
       coalesce(sum(disbursed_amount), 0) AS disbursed, sum(collected) AS collected,
       sum(earned) - coalesce(any_value(c.cost), 0) AS realised_return
FROM earned e LEFT JOIN costs c ON e.risk_grade IS NOT DISTINCT FROM c.risk_grade
                               AND e.loan_product IS NOT DISTINCT FROM c.loan_product
GROUP BY e.risk_grade, e.loan_product
"""

# Every cut-off scans all scores again.
APPROVAL_CUTOFFS_SQL = SCORED_CTES.replace("SELECT s.run_id, s.score,", "SELECT s.run_id, s.score, m.risk_adjusted_return,") + """,
champion AS (SELECT run_id FROM metrics WHERE model_name = 'delinquency_scorer' AND auc >= 0.75
             ORDER BY version DESC LIMIT 1),
chosen AS (SELECT * FROM scored WHERE run_id IN (SELECT run_id FROM champion)),
totals AS (
  SELECT c.cutoff, count(*) AS accepted, count(*) / (SELECT count(*) FROM chosen) AS approval_rate,
         avg(label) AS delinquency_rate, round(coalesce(sum(risk_adjusted_return), 0), 2) AS total_return
  FROM (SELECT DISTINCT score AS cutoff FROM chosen) c JOIN chosen s ON s.score <= c.cutoff GROUP BY c.cutoff)
SELECT *, cutoff = (SELECT cutoff FROM totals ORDER BY total_return DESC, cutoff LIMIT 1) AS best FROM totals
"""


def _drift(feature: str) -> str:
    """Cuts found by counting, for each baseline value, the values at or below it."""
    cuts = ", ".join(f"min(v) FILTER (WHERE upto * 10 >= {k} * n)" for k in range(1, 10))
    return f"""
SELECT '{feature}' AS feature, cohort_quarter, max(total) AS customers, sum((p - q) * ln(p / q)) AS psi FROM (
  SELECT s.cohort_quarter, total, greatest(sum(CASE WHEN s.bin = b.bin THEN 1 ELSE 0 END) / total, 0.0001) AS p, any_value(q) AS q
  FROM (SELECT *, count(*) OVER (PARTITION BY cohort_quarter) AS total FROM binned_{feature} WHERE cohort_quarter <> '2025-Q1') s,
       (SELECT r.bin, greatest((SELECT count(*) FROM binned_{feature} x WHERE x.bin = r.bin AND cohort_quarter = '2025-Q1')
                 / (SELECT count(*) FROM inputs WHERE cohort_quarter = '2025-Q1'), 0.0001) AS q
        FROM range(11) r(bin)) b
  GROUP BY s.cohort_quarter, total, b.bin) GROUP BY cohort_quarter""", f"""
cuts_{feature} AS (SELECT [{cuts}] AS cuts FROM (
  SELECT v, count(*) OVER (ORDER BY v) AS upto, count(*) OVER () AS n
  FROM (SELECT CAST({feature} AS DOUBLE) AS v FROM inputs WHERE cohort_quarter = '2025-Q1') WHERE v IS NOT NULL)),
binned_{feature} AS (SELECT cohort_quarter, CASE WHEN {feature} IS NULL THEN 10
    ELSE len(list_filter(cuts, lambda c: c < {feature})) END AS bin FROM inputs, cuts_{feature})"""


FEATURE_DRIFT_SQL = (FEATURE_CTES + ",\ninputs AS MATERIALIZED (SELECT m.*, cohort_quarter FROM master m JOIN mart USING (customer_id)),"
                     + ",".join(_drift(f)[1] for f in MODEL_FEATURES) + "\nUNION ALL\n".join(_drift(f)[0] for f in MODEL_FEATURES))

_SEGMENTS = ["risk_grade", "primary_product", "tenure_band", "acquisition_channel", "employment_type", "city_tier"]


def _segment(fixed: tuple[str, ...]) -> str:
    values = ", ".join(c if c in fixed else f"NULL AS {c}" for c in _SEGMENTS)
    flags = ", ".join(f"{c in fixed} AS has_{c}" for c in _SEGMENTS)
    return (f"SELECT '{','.join(fixed)}' AS fixed_columns, {values}, {flags}, count(*) AS customers, avg(is_delinquent) AS delinquency_rate, "
            f"round(sum(risk_adjusted_return), 2) AS total_return FROM banded GROUP BY {', '.join(fixed)}")


_CHOICES = [c for n in range(1, 7) for c in combinations(_SEGMENTS, n)]
_WIDER = " AND ".join(f"(NOT w.has_{c} OR (s.has_{c} AND s.{c} IS NOT DISTINCT FROM w.{c}))" for c in _SEGMENTS)
LOSS_MAKING_SEGMENTS_SQL = MART_CTES + f""",
banded AS MATERIALIZED (SELECT *, CASE WHEN loan_tenure_months < 12 THEN 'under_12' WHEN loan_tenure_months < 24 THEN '12_to_23'
                          WHEN loan_tenure_months >= 24 THEN '24_to_36' END AS tenure_band FROM mart),
losing AS MATERIALIZED (SELECT * FROM ({' UNION ALL '.join(map(_segment, _CHOICES))})
           WHERE total_return < 0 AND customers >= 0.01 * (SELECT count(*) FROM mart))
SELECT fixed_columns, {', '.join(_SEGMENTS)}, customers, delinquency_rate, total_return FROM losing s
WHERE NOT EXISTS (SELECT 1 FROM losing w WHERE w.fixed_columns <> s.fixed_columns AND {_WIDER})
"""

# Payments are looked up again for every month end.
TAPE_CTES = LOAN_CTES + """,
grid AS (
  SELECT l.*, CAST(last_day(CAST(m AS DATE)) AS DATE) AS month_end
  FROM loans l, LATERAL (SELECT unnest(generate_series(date_trunc('month', disbursed_at), TIMESTAMP '2026-09-01', INTERVAL 1 MONTH)) AS m)),
known AS (
  SELECT g.loan_id, g.month_end, count(p.event_id) AS payments, coalesce(sum(p.amount_paid), 0) AS collected
  FROM grid g LEFT JOIN (
    SELECT e.month_end, r.event_id, arg_max(r.loan_id, r."timestamp") AS loan_id, arg_max(coalesce(r.amount_paid, 0), r."timestamp") AS amount_paid
    FROM (SELECT DISTINCT month_end FROM grid) e JOIN repayments r ON r."timestamp" < e.month_end + INTERVAL 1 DAY
    GROUP BY e.month_end, r.event_id) p ON p.loan_id = g.loan_id AND p.month_end = g.month_end
  GROUP BY g.loan_id, g.month_end),
terms AS (
  SELECT g.*, payments, collected, CASE WHEN loan_tenure_months >= 1 THEN greatest(loan_tenure_months - payments, 0) END AS remaining
  FROM grid g JOIN known k ON g.loan_id = k.loan_id AND g.month_end = k.month_end),
tape AS (
  SELECT loan_id, month_end, customer_id, risk_grade, payments, collected, remaining,
    disbursed_amount * remaining / loan_tenure_months AS principal_outstanding,
    CASE WHEN remaining = 0 THEN 0 WHEN remaining IS NOT NULL AND try_cast(origination_date AS DATE) IS NOT NULL
         THEN greatest(month_end - (try_cast(origination_date AS DATE) + CAST(30 * (payments + 1) AS INTEGER)), 0) END AS days_overdue
  FROM terms)
"""

LOAN_TAPE_SQL = TAPE_CTES + "SELECT * FROM tape"

EXPECTED_CREDIT_LOSS_SQL = TAPE_CTES.replace("WITH ", "WITH RECURSIVE ", 1) + """,
states AS MATERIALIZED (SELECT *, CASE WHEN days_overdue > 30 THEN 3 WHEN days_overdue > 0 THEN 2 WHEN days_overdue = 0 THEN 1 END AS s,
                  coalesce(risk_grade, '-') AS g FROM tape),
moves AS MATERIALIZED (SELECT a.g, a.s, count(*) AS n, count(*) FILTER (WHERE b.s = 1) / count(*) AS c, count(*) FILTER (WHERE b.s = 2) / count(*) AS l
          FROM states a JOIN states b ON a.loan_id = b.loan_id AND b.month_end = last_day(a.month_end + INTERVAL 1 DAY)
          WHERE a.remaining > 0 AND a.s < 3 AND b.s IS NOT NULL GROUP BY a.g, a.s),
ahead AS (
  SELECT g, s, 0 AS months, CAST(s = 1 AS DOUBLE) AS c, CAST(s = 2 AS DOUBLE) AS l FROM (SELECT DISTINCT g FROM states), range(1, 3) r(s)
  UNION ALL
  SELECT a.g, a.s, months + 1, a.c * coalesce(x.c, 1) + a.l * coalesce(y.c, 0), a.c * coalesce(x.l, 0) + a.l * coalesce(y.l, 1)
  FROM ahead a LEFT JOIN moves x ON x.g = a.g AND x.s = 1 LEFT JOIN moves y ON y.g = a.g AND y.s = 2 WHERE months < 60),
open_loans AS (
  SELECT t.*, CASE WHEN t.s = 3 THEN 1.0 WHEN t.s IS NOT NULL THEN 1 - a.c - a.l END AS p
  FROM states t LEFT JOIN ahead a ON a.g = t.g AND a.s = t.s AND a.months = t.remaining
  WHERE month_end = DATE '2026-09-30' AND remaining > 0)
SELECT loan_id, risk_grade, CASE s WHEN 1 THEN 'current' WHEN 2 THEN 'late' WHEN 3 THEN 'default' END AS state,
       principal_outstanding, p AS default_probability, p * 0.40 * principal_outstanding AS expected_loss FROM open_loans
"""

LENDING_SQL = {
    "loan_tape": LOAN_TAPE_SQL,
    "expected_credit_loss": EXPECTED_CREDIT_LOSS_SQL,
    "realised_returns": REALISED_RETURNS_SQL,
    "approval_cutoffs": APPROVAL_CUTOFFS_SQL,
    "feature_drift": FEATURE_DRIFT_SQL,
    "loss_making_segments": LOSS_MAKING_SEGMENTS_SQL,
}
