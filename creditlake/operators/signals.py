"""Cash-flow signals: alerts when one is raised, and how well they announce late payments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlake.functions.quantiles import interpolated_quantiles
from creditlake.operators.warehouse import DELINQUENT_DPD

HORIZON_DAYS = 90


def raised_signals() -> dict[str, Column]:
    """Per measure of a snapshot, whether its reading is a warning; null without one."""
    return {"cash_flow_ratio": F.col("cash_flow_ratio") < 1, "balance_volatility": F.col("balance_volatility") > 10000,
            "num_spending_shocks": F.col("num_spending_shocks") > 0, "missed_bill_payments": F.col("missed_bill_payments") > 0}


#: Signals that alert, with the measure behind each.
ALERTS = {"cash_flow": "cash_flow_ratio", "volatility": "balance_volatility"}


def alerts(snapshots: DataFrame) -> DataFrame:
    """The snapshots at which a borrower's signal turns on, with the reading before.

    Snapshots without a reading are passed over. ``snapshots`` holds one row per event.
    """
    before = Window.partitionBy("customer_id").orderBy("timestamp", "event_id").rowsBetween(Window.unboundedPreceding, -1)
    on, rows = raised_signals(), []
    for signal, measure in ALERTS.items():
        reading = F.when(on[measure].isNotNull(), F.struct(F.col(measure).alias("value"), on[measure].alias("on")))
        snapshots = snapshots.withColumns({f"_{signal}": reading, f"_{signal}_before": F.last(reading, ignorenulls=True).over(before)})
        rows.append(F.struct(F.lit(signal).alias("signal"), F.col(f"_{signal}").alias("now"), F.col(f"_{signal}_before").alias("then")))
    return (snapshots.select("event_id", "customer_id", F.col("timestamp").alias("raised_at"), F.inline(F.array(*rows)))
            .where(F.col("now.on") & ~F.coalesce("then.on", F.lit(False)))
            .select("signal", "event_id", "customer_id", "raised_at", F.col("now.value").alias("value"), F.col("then.value").alias("previous_value")))


def lead_times(snapshots: DataFrame, repayments: DataFrame, before: datetime, horizon_days: int = HORIZON_DAYS,
               dpd_threshold: int = DELINQUENT_DPD) -> DataFrame:
    """Per signal, raised or not: how often a late payment follows a snapshot within the horizon, and how soon.

    Only snapshots ``before`` a time count whose borrower has a payment due within the horizon. Payments are first
    reduced to one row per borrower and due date, so many loans of one borrower do not multiply.
    """
    due = repayments.groupBy("customer_id", "emi_due_date").agg(
        F.coalesce(F.max(F.col("days_past_due") > dpd_threshold), F.lit(False)).alias("late"))
    days = F.expr("timestampdiff(MICROSECOND, timestamp, emi_due_date)") / 86_400_000_000
    outcomes = (snapshots.where(F.col("timestamp") < F.lit(before)).join(due, "customer_id")
                .where((F.col("emi_due_date") > F.col("timestamp"))
                       & (F.col("emi_due_date") <= F.col("timestamp") + F.expr(f"interval {horizon_days} day")))
                .groupBy("event_id").agg(F.min(F.when(F.col("late"), days)).alias("lead")))
    readings = F.array(*[F.struct(F.lit(name).alias("signal"), on.alias("raised")) for name, on in raised_signals().items()])
    rows = (snapshots.select("event_id", F.inline(readings)).where("raised is not null").join(outcomes, "event_id")).checkpoint()
    counts = {(r.signal, r.raised): r for r in rows.groupBy("signal", "raised").agg(
        F.count(F.lit(1)).alias("snapshots"), F.count("lead").alias("followed")).collect()}
    leads = rows.where("lead is not null").select(F.col("signal").alias("grp"), F.col("raised").cast("string").alias("column"),
                                                  F.col("lead").alias("value"))
    medians = interpolated_quantiles(leads, {(s, str(raised).lower()): r.followed for (s, raised), r in counts.items()}, [0.5])
    found = [(s, raised, r.snapshots, r.followed, r.followed / r.snapshots, medians[s, str(raised).lower()][0])
             for (s, raised), r in sorted(counts.items())]
    return rows.sparkSession.createDataFrame(found, "signal string, raised boolean, snapshots long, followed long, "
                                                    "followed_share double, median_lead_days double")
