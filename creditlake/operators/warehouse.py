"""Borrower warehouse: customer dimension, payment fact and portfolio mart.

All inputs are deduplicated events (see ``operators.dedupe``).  Customer keys
match as exact text.  The mart aggregates payments and snapshots per customer
*before* joining them to the dimension, so each payment counts once and every
join is one-to-one on ``customer_id``; ``fanout=True`` reproduces the older
join-then-aggregate totals, where k snapshots multiply payment counts by k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlake.functions.rounding import round_half_away

# Defaults of the book's credit policy.
DELINQUENT_DPD = 30            # worst days past due above this is delinquent
DELINQUENT_GRADES = ("D", "E")  # grades treated as delinquent by definition
LOSS_GIVEN_DEFAULT = 0.40


def dim_customers(applications: DataFrame) -> DataFrame:
    """One row per applicant, each attribute rolled up by its own maximum.

    A repeat applicant's row may therefore mix applications (worst grade,
    alphabetically last channel); that is the book's definition.
    """
    return (applications.groupBy("customer_id").agg(
        F.max("age").alias("age"),
        F.max("income_monthly").alias("income_monthly"),
        F.max("employment_type").alias("employment_type"),
        F.max("city_tier").alias("city_tier"),
        F.max("credit_score_proxy").alias("credit_score_proxy"),
        F.max("origination_channel").alias("acquisition_channel"),
        F.max("risk_grade").alias("risk_grade"),
        F.max("loan_product").alias("primary_product"),
        F.max("loan_amount").alias("loan_amount"),
        F.max("loan_tenure_months").alias("loan_tenure_months"),
        F.max("interest_rate").alias("interest_rate"),
        F.count(F.lit(1)).alias("total_applications"),
        F.count_if(F.col("approval_status") == "approved").alias("approved_count"),
        F.to_date(F.max("timestamp")).alias("last_seen_date"),
        F.min("origination_date").alias("origination_date"),
        F.max("cost_of_acquisition_inr").alias("cost_of_acquisition_inr"),
        F.avg("approval_turnaround_days").alias("avg_approval_turnaround_days"),
    ))


def dpd_bucket(dpd: Column) -> Column:
    """Bucket of days past due; negatives fall in ``dpd_1_30``, null in ``dpd_60_plus``."""
    return (F.when(dpd == 0, "on_time")
            .when(dpd <= 30, "dpd_1_30")
            .when(dpd <= 60, "dpd_31_60")
            .otherwise("dpd_60_plus"))


def fact_repayments(repayments: DataFrame) -> DataFrame:
    """One row per payment event with its date, DPD bucket and shortfall."""
    return repayments.select(
        "customer_id", "loan_id",
        F.to_date("timestamp").alias("repayment_date"),
        "emi_amount", "amount_paid", "days_past_due", "is_partial", "payment_mode",
        dpd_bucket(F.col("days_past_due")).alias("dpd_bucket"),
        (F.col("emi_amount") - F.col("amount_paid")).alias("shortfall"),
    )


def repayment_rollup(fact: DataFrame) -> DataFrame:
    """Per-customer repayment behaviour from payment-fact rows.

    Partial aggregation runs before the shuffle, so a borrower owning a large
    share of payments still sends one row per map task.
    """
    return fact.groupBy("customer_id").agg(
        F.count("loan_id").alias("total_emis"),
        F.avg("days_past_due").alias("avg_dpd"),
        F.max("days_past_due").alias("max_dpd"),
        F.count_if(F.col("dpd_bucket") != "on_time").alias("delinquent_emis"),
        F.coalesce(F.sum("shortfall"), F.lit(0.0)).alias("total_shortfall"),
        (F.count_if(F.coalesce(F.col("is_partial"), F.lit(False))).cast("double")
         / F.count(F.lit(1)).cast("double")).alias("partial_payment_rate"),
    )


def behavior_rollup(signals: DataFrame, with_snapshots: bool = False) -> DataFrame:
    """Per-customer cash-flow behaviour from deduplicated snapshots."""
    aggs = [
        F.avg("avg_monthly_balance").alias("avg_balance"),
        F.avg("balance_volatility").alias("avg_balance_volatility"),
        F.avg("cash_flow_ratio").alias("avg_cash_flow_ratio"),
        F.max("num_spending_shocks").alias("max_spending_shocks"),
        F.max("missed_bill_payments").alias("missed_bills"),
    ]
    if with_snapshots:
        aggs.append(F.count(F.lit(1)).alias("snapshots"))
    return signals.groupBy("customer_id").agg(*aggs)


def cohort_quarter(origination_date: Column) -> Column:
    """``'YYYY-Qn'`` of an ISO date string; ``'-Q'`` when the date is null."""
    d = F.try_to_date(origination_date)
    return F.concat_ws("", F.year(d).cast("string"), F.lit("-Q"),
                       F.quarter(d).cast("string"))


def delinquency_label(max_dpd: Column, risk_grade: Column,
                      dpd_threshold: int = DELINQUENT_DPD,
                      grades: tuple[str, ...] = DELINQUENT_GRADES) -> Column:
    """1 when the worst DPD exceeds the threshold or the grade is delinquent.

    Circular for the listed grades by construction; a null grade counts as
    neither.
    """
    return (F.when((max_dpd > dpd_threshold) | risk_grade.isin(*grades), F.lit(1))
            .otherwise(F.lit(0)).cast("int"))


def risk_adjusted_return(loan_amount: Column, interest_rate: Column,
                         tenure_months: Column, is_delinquent: Column,
                         cac: Column, lgd: float = LOSS_GIVEN_DEFAULT) -> Column:
    """Simple interest over the tenure, minus expected loss, minus acquisition cost."""
    interest = loan_amount * (interest_rate / F.lit(100.0)) * (tenure_months / F.lit(12.0))
    expected_loss = loan_amount * F.lit(lgd) * is_delinquent
    return round_half_away(interest - expected_loss - cac, 2)


def customer_ltv(income_monthly: Column, tenure_months: Column,
                 is_delinquent: Column) -> Column:
    """Monthly income times expected active months (half if delinquent), in thousands."""
    months = F.when(is_delinquent == 1, tenure_months * F.lit(0.5)).otherwise(tenure_months)
    return round_half_away(income_monthly * months / F.lit(1000.0), 2)


MART_COLUMNS = [
    "customer_id", "age", "income_monthly", "employment_type", "city_tier",
    "credit_score_proxy", "acquisition_channel", "risk_grade", "primary_product",
    "approved_count", "loan_amount", "loan_tenure_months", "interest_rate",
    "cost_of_acquisition_inr", "avg_approval_turnaround_days", "origination_date",
    "cohort_quarter", "total_emis", "avg_dpd", "max_dpd", "delinquent_emis",
    "total_shortfall", "partial_payment_rate", "avg_balance", "avg_balance_volatility",
    "avg_cash_flow_ratio", "max_spending_shocks", "missed_bills", "is_delinquent",
    "risk_adjusted_return", "customer_ltv_proxy",
]


def mart_portfolio(dim: DataFrame, repayment_roll: DataFrame, behavior_roll: DataFrame,
                   fanout: bool = False, dpd_threshold: int = DELINQUENT_DPD,
                   grades: tuple[str, ...] = DELINQUENT_GRADES,
                   lgd: float = LOSS_GIVEN_DEFAULT) -> DataFrame:
    """Borrower mart: dimension left-joined to the two per-customer rollups.

    Payments and snapshots without an application drop out; rejected
    applicants stay.  Missing rollup values become 0, except the cash-flow
    ratio, which becomes 1 (neutral).  With ``fanout`` the three payment
    totals are multiplied by the customer's snapshot count (at least 1).
    """
    if fanout and "snapshots" not in behavior_roll.columns:
        raise ValueError("fanout needs behavior_rollup(..., with_snapshots=True)")
    joined = (dim.join(repayment_roll, "customer_id", "left")
              .join(behavior_roll, "customer_id", "left"))
    zero = F.lit(0)
    total_emis = F.coalesce(F.col("total_emis"), zero.cast("long"))
    delinquent_emis = F.coalesce(F.col("delinquent_emis"), zero.cast("long"))
    total_shortfall = F.coalesce(F.col("total_shortfall"), F.lit(0.0))
    if fanout:
        k = F.greatest(F.coalesce(F.col("snapshots"), zero.cast("long")), F.lit(1).cast("long"))
        total_emis = total_emis * k
        delinquent_emis = delinquent_emis * k
        total_shortfall = total_shortfall * k
    base = joined.select(
        "customer_id", "age", "income_monthly", "employment_type", "city_tier",
        "credit_score_proxy", "acquisition_channel", "risk_grade", "primary_product",
        "approved_count", "loan_amount", "loan_tenure_months", "interest_rate",
        "cost_of_acquisition_inr", "avg_approval_turnaround_days", "origination_date",
        cohort_quarter(F.col("origination_date")).alias("cohort_quarter"),
        total_emis.alias("total_emis"),
        F.coalesce(F.col("avg_dpd"), F.lit(0.0)).alias("avg_dpd"),
        F.coalesce(F.col("max_dpd"), zero.cast("long")).alias("max_dpd"),
        delinquent_emis.alias("delinquent_emis"),
        total_shortfall.alias("total_shortfall"),
        F.coalesce(F.col("partial_payment_rate"), F.lit(0.0)).alias("partial_payment_rate"),
        F.coalesce(F.col("avg_balance"), F.lit(0.0)).alias("avg_balance"),
        F.coalesce(F.col("avg_balance_volatility"), F.lit(0.0)).alias("avg_balance_volatility"),
        F.coalesce(F.col("avg_cash_flow_ratio"), F.lit(1.0)).alias("avg_cash_flow_ratio"),
        F.coalesce(F.col("max_spending_shocks"), zero.cast("long")).alias("max_spending_shocks"),
        F.coalesce(F.col("missed_bills"), zero.cast("long")).alias("missed_bills"),
    )
    labelled = base.withColumn(
        "is_delinquent",
        delinquency_label(F.col("max_dpd"), F.col("risk_grade"), dpd_threshold, grades))
    return labelled.select(
        *[c for c in MART_COLUMNS if c not in ("risk_adjusted_return", "customer_ltv_proxy")],
        risk_adjusted_return(F.col("loan_amount"), F.col("interest_rate"),
                             F.col("loan_tenure_months"), F.col("is_delinquent"),
                             F.col("cost_of_acquisition_inr"), lgd)
        .alias("risk_adjusted_return"),
        customer_ltv(F.col("income_monthly"), F.col("loan_tenure_months"),
                     F.col("is_delinquent")).alias("customer_ltv_proxy"),
    )


def build_mart(applications: DataFrame, repayments: DataFrame, signals: DataFrame,
               fanout: bool = False, **policy) -> DataFrame:
    """Mart straight from deduplicated event tables."""
    return mart_portfolio(
        dim_customers(applications),
        repayment_rollup(fact_repayments(repayments)),
        behavior_rollup(signals, with_snapshots=fanout),
        fanout=fanout, **policy)


def loan_mart(fact: DataFrame) -> DataFrame:
    """One row per loan from payment-fact rows that carry a loan id.

    Grouping by loan keeps every group small even when one borrower holds
    many loans; ``is_delinquent`` marks loans whose worst days past due
    exceed the book's threshold.
    """
    return (fact.where(F.col("loan_id").isNotNull())
            .groupBy("loan_id").agg(
                F.max("customer_id").alias("customer_id"),
                F.count(F.lit(1)).alias("instalments"),
                F.min("repayment_date").alias("first_payment_date"),
                F.max("repayment_date").alias("last_payment_date"),
                F.avg("days_past_due").alias("avg_dpd"),
                F.max("days_past_due").alias("max_dpd"),
                F.count_if(F.col("dpd_bucket") != "on_time").alias("delinquent_instalments"),
                F.coalesce(F.sum("shortfall"), F.lit(0.0)).alias("total_shortfall"),
                (F.count_if(F.coalesce(F.col("is_partial"), F.lit(False))).cast("double")
                 / F.count(F.lit(1)).cast("double")).alias("partial_payment_rate"))
            .withColumn("is_delinquent",
                        (F.coalesce(F.col("max_dpd"), F.lit(0)) > DELINQUENT_DPD).cast("int")))
