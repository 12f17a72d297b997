"""Reference SQL of the cash-flow signal jobs, for DuckDB (see ``warehouse_sql``)."""

from creditlake.plans.warehouse_sql import MART_CTES

_RAISED = {"cash_flow_ratio": "< 1", "balance_volatility": "> 10000", "num_spending_shocks": "> 0", "missed_bill_payments": "> 0"}

WARNING_LEAD_TIMES_SQL = MART_CTES + """,
outcomes AS (
  SELECT s.event_id, min(CASE WHEN p.days_past_due > 30 THEN epoch_us(p.emi_due_date) - epoch_us(s."timestamp") END) / 86400e6 AS lead_days
  FROM kept_signals s JOIN kept_repayments p ON p.customer_id = s.customer_id AND p.emi_due_date > s."timestamp"
                                            AND p.emi_due_date <= s."timestamp" + INTERVAL 90 DAY
  WHERE s."timestamp" < TIMESTAMP '2026-04-01' GROUP BY s.event_id)
""" + "\nUNION ALL\n".join(f"""
SELECT '{c}' AS signal, {c} {test} AS raised, count(*) AS snapshots, count(lead_days) AS followed,
       count(lead_days) / count(*) AS followed_share, median(lead_days) AS median_lead_days
FROM kept_signals JOIN outcomes USING (event_id) WHERE {c} IS NOT NULL GROUP BY raised""" for c, test in _RAISED.items())

CASH_FLOW_ALERTS_SQL = MART_CTES + "\nUNION ALL\n".join(f"""
SELECT '{signal}' AS signal, event_id, customer_id, "timestamp" AS raised_at, {c} AS value, previous_value FROM (
  SELECT *, lag({c}) OVER (PARTITION BY customer_id ORDER BY "timestamp", event_id) AS previous_value
  FROM kept_signals WHERE {c} IS NOT NULL)
WHERE {c} {_RAISED[c]} AND (previous_value IS NULL OR NOT previous_value {_RAISED[c]})"""
                                                        for signal, c in (("cash_flow", "cash_flow_ratio"), ("volatility", "balance_volatility")))

SIGNALS_SQL = {"warning_lead_times": WARNING_LEAD_TIMES_SQL, "cash_flow_alerts": CASH_FLOW_ALERTS_SQL}
