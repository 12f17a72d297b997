"""Training-data jobs: from the stored master table to scaled, balanced sets.

``prepare_training_data`` runs impute -> select -> stratified split ->
SMOTE on the train split -> standard scaling, and stores the scaled and
unscaled sets, the ordered feature list and the class balance before and
after balancing.  The other functions expose each step on its own.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.operators import prep as P
from creditlake.plans import features as FP
from creditlake.session import dataset_root
from creditlake.sources import tables as T

log = logging.getLogger(__name__)


def _master(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FP.stored_groups(spark, tables_dir)["master_features"]


def impute_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    imputed, _ = P.impute_missing(_master(spark, tables_dir))
    log.info("nulls left after imputation: %s", P.null_counts(imputed))
    return imputed


def select_model_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    imputed, _ = P.impute_missing(_master(spark, tables_dir))
    return P.select_model_features(imputed)


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.class_balance(select_model_features(spark, tables_dir))


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.stratified_split(select_model_features(spark, tables_dir))


def _train_rows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    model_table = select_model_features(spark, tables_dir)
    split = P.stratified_split(model_table).select("customer_id", "split")
    rows = model_table.join(split, "customer_id")
    return rows.where(F.col("split") == "train").drop("split"), \
        rows.where(F.col("split") == "test").drop("split")


def smote(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, _ = _train_rows(spark, tables_dir)
    return P.smote(spark, train)


def smote_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, _ = _train_rows(spark, tables_dir)
    return P.smote(spark, train, approximate=True)


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = _train_rows(spark, tables_dir)
    scaled, _ = P.standard_scale(P.smote(spark, train), test)
    return scaled


def prepared_root(spark: SparkSession, tables_dir: str) -> str:
    return f"{dataset_root(spark, tables_dir, 'training')}/prepared"


def prepare(spark: SparkSession, tables_dir: str) -> dict:
    """Run and store the whole preparation; returns paths and fitted parameters."""
    root = prepared_root(spark, tables_dir)
    imputed, medians = P.impute_missing(_master(spark, tables_dir))
    model_table = P.select_model_features(imputed)
    T.save_table(model_table, f"{root}/model_table")
    model_table = T.load_table(spark, f"{root}/model_table")
    split = P.stratified_split(model_table).select("customer_id", "split")
    rows = model_table.join(split, "customer_id")
    T.save_table(rows, f"{root}/split_rows", partition_by=["split"])
    rows = T.load_table(spark, f"{root}/split_rows")
    train = rows.where(F.col("split") == "train").drop("split")
    test = rows.where(F.col("split") == "test").drop("split")
    balanced = P.smote(spark, train)
    T.save_table(balanced, f"{root}/train_unscaled")
    balanced = T.load_table(spark, f"{root}/train_unscaled")
    T.save_table(P._as_double(test, P.MODEL_FEATURES).withColumn("synthetic", F.lit(False)),
                 f"{root}/test_unscaled")
    scaled, params = P.standard_scale(balanced, test)
    T.save_table(scaled, f"{root}/scaled")
    before = {r["label"]: r["rows"] for r in P.class_balance(train).collect()}
    after = {r["label"]: r["rows"] for r in P.class_balance(balanced).collect()}
    meta = {"features": P.MODEL_FEATURES, "medians": medians,
            "scaler": {c: list(v) for c, v in params.items()},
            "class_balance_before": before, "class_balance_after": after}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1) \
        .write.mode("overwrite").text(f"{root}/meta")
    log.info("class balance before %s, after %s", before, after)
    return {"root": root, **meta}


def load_meta(spark: SparkSession, root: str) -> dict:
    return json.loads(spark.read.text(f"{root}/meta").first()[0])


def prepare_training_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    info = prepare(spark, tables_dir)
    return T.load_table(spark, f"{info['root']}/scaled").select(
        "customer_id", *P.MODEL_FEATURES, "label", "split", "synthetic")
