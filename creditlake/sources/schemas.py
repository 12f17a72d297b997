"""Declared schemas and closed domains of the three event topics.

Every read declares its schema; nothing is inferred.  ``year`` and ``month``
are strings (``'2026'``, ``'06'``) taken from the event timestamp.
"""

from __future__ import annotations

from pyspark.sql import types as T

EVENT_HEADER = [
    T.StructField("event_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
]
PARTITION_FIELDS = [
    T.StructField("year", T.StringType()),
    T.StructField("month", T.StringType()),
]

APPLICATION_FIELDS = [
    T.StructField("customer_id", T.StringType()),
    T.StructField("age", T.LongType()),
    T.StructField("income_monthly", T.DoubleType()),
    T.StructField("employment_type", T.StringType()),
    T.StructField("city_tier", T.StringType()),
    T.StructField("credit_score_proxy", T.DoubleType()),
    T.StructField("loan_amount", T.DoubleType()),
    T.StructField("loan_tenure_months", T.LongType()),
    T.StructField("loan_product", T.StringType()),
    T.StructField("interest_rate", T.DoubleType()),
    T.StructField("origination_channel", T.StringType()),
    T.StructField("approval_status", T.StringType()),
    T.StructField("risk_grade", T.StringType()),
    T.StructField("origination_date", T.StringType()),
    T.StructField("cost_of_acquisition_inr", T.DoubleType()),
    T.StructField("approval_turnaround_days", T.DoubleType()),
]
REPAYMENT_FIELDS = [
    T.StructField("customer_id", T.StringType()),
    T.StructField("loan_id", T.StringType()),
    T.StructField("emi_due_date", T.TimestampNTZType()),
    T.StructField("emi_amount", T.DoubleType()),
    T.StructField("amount_paid", T.DoubleType()),
    T.StructField("days_past_due", T.LongType()),
    T.StructField("payment_mode", T.StringType()),
    T.StructField("is_partial", T.BooleanType()),
]
SIGNAL_FIELDS = [
    T.StructField("customer_id", T.StringType()),
    T.StructField("avg_monthly_balance", T.DoubleType()),
    T.StructField("balance_volatility", T.DoubleType()),
    T.StructField("num_spending_shocks", T.LongType()),
    T.StructField("cash_flow_ratio", T.DoubleType()),
    T.StructField("app_login_frequency", T.LongType()),
    T.StructField("missed_bill_payments", T.LongType()),
]

APPLICATIONS = "loan_applications"
REPAYMENTS = "repayments"
SIGNALS = "behavioral_signals"
RAW_TABLES = (APPLICATIONS, REPAYMENTS, SIGNALS)

# Payload fields per topic, in table order (after the event header).
PAYLOAD_FIELDS = {
    APPLICATIONS: APPLICATION_FIELDS,
    REPAYMENTS: REPAYMENT_FIELDS,
    SIGNALS: SIGNAL_FIELDS,
}

# The event_type each topic's events carry.
EVENT_TYPES = {
    APPLICATIONS: "loan_application",
    REPAYMENTS: "repayment",
    SIGNALS: "behavioral_signal",
}

# Closed value domains of the enum fields (exact, case-sensitive).
ENUM_DOMAINS = {
    "employment_type": ["salaried", "self_employed", "gig", "unemployed"],
    "city_tier": ["tier1", "tier2", "tier3"],
    "loan_product": ["personal", "bnpl", "sme_working_capital"],
    "origination_channel": ["app", "web", "agent", "partner"],
    "approval_status": ["approved", "rejected", "manual_review"],
    "risk_grade": ["A", "B", "C", "D", "E"],
    "payment_mode": ["upi", "netbanking", "auto_debit", "cash"],
}


def payload_schema(topic: str) -> T.StructType:
    """Event header plus the topic's payload fields (the JSON line's shape)."""
    return T.StructType(EVENT_HEADER + PAYLOAD_FIELDS[topic])


def raw_schema(topic: str) -> T.StructType:
    """Stored raw-table schema: event fields, then ``year`` and ``month``."""
    return T.StructType(EVENT_HEADER + PAYLOAD_FIELDS[topic] + PARTITION_FIELDS)


LOAN_BOOKINGS_SCHEMA = T.StructType([
    T.StructField("loan_id", T.StringType()),
    T.StructField("application_event_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("disbursed_at", T.TimestampNTZType()),
    T.StructField("disbursed_amount", T.DoubleType()),
])

TOPIC_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

FEATURE_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("feature_groups", T.ArrayType(T.StringType())),
])

MODEL_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("algorithm", T.StringType()),
    T.StructField("registered_at", T.TimestampNTZType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("params_json", T.StringType()),
    T.StructField("notes", T.StringType()),
])

MODEL_SCORES_SCHEMA = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("scored_at", T.TimestampNTZType()),
    T.StructField("score", T.DoubleType()),
])
