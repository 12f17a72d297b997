"""Lending jobs: realised returns, approval cut-offs, loss-making segments, feature drift and provisions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.operators import drift, features as FE, lending as L, provisions, reports
from creditlake.operators.dedupe import latest_events
from creditlake.operators.prep import MODEL_FEATURES
from creditlake.plans import evaluation, warehouse as WH
from creditlake.session import dataset_root
from creditlake.sources import schemas as S
from creditlake.sources import tables as T

BASELINE_QUARTER = "2025-Q1"
SCORER = "delinquency_scorer"
LAST_MONTH_END = date(2026, 9, 30)


def realised_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each risk grade and product has earned so far."""
    kept = WH.deduped_tables(spark, tables_dir)
    return L.realised_returns(T.read_loan_bookings(spark, tables_dir), kept[S.APPLICATIONS], kept[S.REPAYMENTS])


def approval_cutoffs(spark: SparkSession, tables_dir: str, model_name: str = SCORER) -> DataFrame:
    """Borrowers, delinquency and return below every score of the champion; no rows without a champion."""
    champion = evaluation.compare_models(spark, tables_dir).where(
        (F.col("model_name") == model_name) & (F.col("status") == "champion")).select("run_id")
    scored = evaluation.scored(spark, tables_dir).join(F.broadcast(champion), "run_id", "left_semi")  # at most one run
    return L.approval_cutoffs(scored, WH.stored_mart(spark, tables_dir))


def loss_making_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The broadest parts of the book that lose money."""
    mart = WH.stored_mart(spark, tables_dir)
    return L.loss_making_segments(mart.withColumn("tenure_band", reports.tenure_band(F.col("loan_tenure_months"))))


def feature_drift(spark: SparkSession, tables_dir: str, baseline: str = BASELINE_QUARTER) -> DataFrame:
    """Stability index of every model input per origination quarter, against the baseline quarter."""
    inputs = WH.stored_mart(spark, tables_dir).select(
        "cohort_quarter", *FE.risk_columns(), *FE.behavioral_columns(), *FE.acquisition_columns())
    return drift.stability_index(inputs, MODEL_FEATURES, "cohort_quarter", baseline)


def stored_tape(spark: SparkSession, tables_dir: str, last: date) -> DataFrame:
    """The loan tape of this input folder up to ``last``, built and stored when absent."""
    path = f"{dataset_root(spark, tables_dir, 'lending')}/loan_tape/{last}"
    if not T.path_exists(spark, f"{path}/_SUCCESS"):
        raw = T.read_raw_tables(spark, tables_dir)
        T.save_table(provisions.loan_tape(T.read_loan_bookings(spark, tables_dir), latest_events(raw[S.APPLICATIONS]),
                                          raw[S.REPAYMENTS], last), path)
    return T.load_table(spark, path)


def loan_tape(spark: SparkSession, tables_dir: str, last: date = LAST_MONTH_END) -> DataFrame:
    """Every booked loan at every month end, as known then."""
    return stored_tape(spark, tables_dir, last)


def expected_credit_loss(spark: SparkSession, tables_dir: str, last: date = LAST_MONTH_END) -> DataFrame:
    """Provisions per open loan; they are stored, with their totals per risk grade beside them."""
    root = f"{dataset_root(spark, tables_dir, 'lending')}/provisions/{last}"
    T.save_table(provisions.expected_credit_loss(stored_tape(spark, tables_dir, last), last), f"{root}/loans")
    loans = T.load_table(spark, f"{root}/loans")
    T.save_table(loans.groupBy("risk_grade").agg(F.sum("principal_outstanding").alias("principal_outstanding"),
                                                 F.sum("expected_loss").alias("expected_loss")), f"{root}/grades")
    return loans
