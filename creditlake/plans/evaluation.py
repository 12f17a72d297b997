"""Evaluation jobs over the registered runs' stored hold-out scores.

Labels are the mart's observed delinquency of each scored customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlake.operators import evaluate as EV
from creditlake.plans import warehouse as WH
from creditlake.session import dataset_root
from creditlake.sources import tables as T


def scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.scored_rows(T.read_model_scores(spark, tables_dir),
                          WH.stored_mart(spark, tables_dir))


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.classification_metrics(scored(spark, tables_dir),
                                     T.read_model_runs(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.classification_report(scored(spark, tables_dir))


def approx_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.approx_auc_by_run(scored(spark, tables_dir))


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statuses of the registered runs, stored as the registry's status table."""
    runs = T.read_model_runs(spark, tables_dir)
    out = EV.compare_models(EV.classification_metrics(scored(spark, tables_dir), runs), runs)
    path = f"{dataset_root(spark, tables_dir, 'registry')}/run_status"
    T.save_table(out.coalesce(1), path)
    return T.load_table(spark, path)
