"""Early-warning jobs: what was known at past quarter starts, and which borrowers come next."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.operators import early_warning as EW
from creditlake.operators import point_in_time as PT
from creditlake.operators.prep import MODEL_FEATURES
from creditlake.session import dataset_root
from creditlake.sources import schemas as S
from creditlake.sources import tables as T

QUARTER_STARTS = [date(2025, 4, 1), date(2025, 7, 1), date(2025, 10, 1), date(2026, 1, 1), date(2026, 4, 1)]
BEHAVIOURAL = ["avg_balance", "avg_balance_volatility", "avg_cash_flow_ratio", "volatility_to_balance_ratio",
               "cash_flow_score", "stress_score", "max_spending_shocks", "missed_bills"]


def point_in_time_training_set(spark: SparkSession, tables_dir: str,
                               as_of: list[date] = QUARTER_STARTS) -> DataFrame:
    """Model features as known at past quarter starts, and whether a late payment followed."""
    raw = T.read_raw_tables(spark, tables_dir)
    return PT.training_set(raw[S.APPLICATIONS], raw[S.REPAYMENTS], raw[S.SIGNALS], as_of)


def early_warning_run(spark: SparkSession, tables_dir: str, features: list[str] = MODEL_FEATURES,
                      as_of: list[date] = QUARTER_STARTS) -> DataFrame:
    """Borrowers of the latest quarter, ranked by their risk of a late payment in the next 90 days.

    A logistic model learns from the earlier quarters alone; missing features take the earlier quarters' medians. The
    training set, the model with its parameters, its quality over the latest quarter and the five cash-flow features that
    move its scores most are stored beside the result.
    """
    root = f"{dataset_root(spark, tables_dir, 'early_warning')}/run-{uuid.uuid4().hex}"
    T.save_table(point_in_time_training_set(spark, tables_dir, as_of), f"{root}/training_set", partition_by=["split"])
    rows = T.load_table(spark, f"{root}/training_set")
    fitted = EW.fit(rows.where(F.col("split") == "train"), features)
    T.save_table(fitted.table(spark), f"{root}/model")
    test = rows.where(F.col("split") == "test")
    T.save_table(EW.ranked(fitted.score(test)), f"{root}/alerts")
    alerts = T.load_table(spark, f"{root}/alerts")
    T.save_table(EW.quality(alerts), f"{root}/quality")
    T.save_table(EW.drivers(fitted, test, BEHAVIOURAL), f"{root}/drivers")
    return alerts
