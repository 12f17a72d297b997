"""Features as they were known at past dates, and what happened afterwards.

A stored event version counts from its timestamp until the next version's. Each version is
therefore sent only to the dates within that span, which leaves one version per event and
date without a separate deduplication for every date. The date becomes part of the customer
key, so the warehouse and feature formulas of the present apply unchanged to every date at
once, and all dates share one scan and one shuffle of the events.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlake.operators import features as FE
from creditlake.operators import warehouse as W
from creditlake.operators.dedupe import latest_events
from creditlake.operators.prep import MODEL_FEATURES

HORIZON_DAYS = 90


def _dates(as_of: list[date]) -> Column:
    return F.array(*[F.lit(day) for day in as_of])


def _midnight(day: Column) -> Column:
    return day.cast("timestamp_ntz")


def known_events(raw: DataFrame, as_of: list[date]) -> DataFrame:
    """One row per event and date: the version known at the start of that day.

    Adds ``as_of``. Copies of a version end where they begin, so only one of them counts.
    """
    following = F.lead("timestamp").over(Window.partitionBy("event_id").orderBy("timestamp"))
    days = F.filter(_dates(as_of), lambda day: (F.col("timestamp") < _midnight(day))
                    & (F.col("_until").isNull() | (F.col("_until") >= _midnight(day))))
    return raw.withColumn("_until", following).select("*", F.explode(days).alias("as_of")).drop("_until")


def _keyed(events: DataFrame) -> DataFrame:
    """The date moves into the customer key."""
    return events.withColumn("customer_id", F.struct("as_of", "customer_id")).drop("as_of")


def features_as_of(applications: DataFrame, repayments: DataFrame, signals: DataFrame,
                   as_of: list[date]) -> DataFrame:
    """``as_of``, ``customer_id`` and every feature of the master table, from raw events.

    A customer appears at each date that follows one of its applications.
    """
    mart = W.build_mart(*[_keyed(known_events(raw, as_of)) for raw in (applications, repayments, signals)])
    master = FE.master_features(mart)
    return master.select("customer_id.as_of", "customer_id.customer_id",
                         *[c for c in master.columns if c != "customer_id"])


def late_payments(repayments: DataFrame, as_of: list[date], horizon_days: int = HORIZON_DAYS,
                  dpd_threshold: int = W.DELINQUENT_DPD) -> DataFrame:
    """``as_of``, ``customer_id`` and ``label`` of customers with a payment due within the horizon.

    ``repayments`` holds one row per payment, in the version known today. The label is
    1 when a payment due from that day on, and before the horizon ends, was paid later than the threshold.
    """
    due = F.col("emi_due_date")
    days = F.filter(_dates(as_of), lambda day: (due >= _midnight(day)) & (due < _midnight(F.date_add(day, horizon_days))))
    late = F.coalesce(F.col("days_past_due") > dpd_threshold, F.lit(False)).cast("int")
    return (repayments.select("customer_id", late.alias("late"), F.explode(days).alias("as_of"))
            .groupBy("as_of", "customer_id").agg(F.max("late").alias("label")))


def training_set(applications: DataFrame, repayments: DataFrame, signals: DataFrame, as_of: list[date],
                 features: list[str] = MODEL_FEATURES, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Features at each date beside what followed it; the last date is the ``test`` split.

    The inputs are raw events. Nothing stamped at or after a date changes its features.
    """
    known = features_as_of(applications, repayments, signals, as_of)
    outcome = late_payments(latest_events(repayments), as_of, horizon_days)
    split = F.when(F.col("as_of") == max(as_of), "test").otherwise("train")
    return (known.select("as_of", "customer_id", *features).join(outcome, ["as_of", "customer_id"])
            .withColumn("split", split))
