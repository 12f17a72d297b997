"""Data-quality checks of the feature tables, and the quality gate.

A check passes when no row violates it.  A null in a checked column is a
violation unless the check says otherwise, an empty table passes range
checks, and a check on a missing column fails (it never raises).  Each suite
is one aggregate over its table; only the (check, passed) rows reach the
driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlake.functions.quantiles import exact_median

REPORT_SCHEMA = T.StructType([
    T.StructField("check", T.StringType()),
    T.StructField("passed", T.BooleanType()),
])

MASTER_REQUIRED = ["customer_id", "credit_score_proxy", "avg_dpd", "max_dpd",
                   "delinquency_ratio", "stress_score", "cash_flow_score",
                   "risk_grade_encoded", "channel_risk_score", "income_k", "is_delinquent"]


class QualityGateFailed(RuntimeError):
    """Raised after the report is stored when any check failed."""


def _no_violation(pred: Column) -> Column:
    """Count of rows where the predicate is false or null, compared with 0."""
    return F.count_if(~F.coalesce(pred, F.lit(False))) == 0


def _between(col: str, lo: float, hi: float) -> Callable[[], Column]:
    return lambda: F.col(col).between(lo, hi)


# (check, columns it needs, per-row predicate or aggregate builder)
RISK_CHECKS: list[tuple[str, list[str], Callable[[], Column], str]] = [
    ("no_null_customer_id", ["customer_id"], lambda: F.col("customer_id").isNotNull(), "row"),
    ("no_null_credit_score", ["credit_score_proxy"],
     lambda: F.col("credit_score_proxy").isNotNull(), "row"),
    ("no_null_avg_dpd", ["avg_dpd"], lambda: F.col("avg_dpd").isNotNull(), "row"),
    ("credit_score_in_range", ["credit_score_proxy"], _between("credit_score_proxy", 150, 1100), "row"),
    ("avg_dpd_non_negative", ["avg_dpd"], lambda: F.col("avg_dpd") >= 0, "row"),
    ("delinquency_ratio_0_1", ["delinquency_ratio"],
     lambda: F.col("delinquency_ratio").isNull() | F.col("delinquency_ratio").between(0, 1.01), "row"),
    ("risk_grade_encoded_1_5", ["risk_grade_encoded"], _between("risk_grade_encoded", 1, 5), "row"),
    ("max_dpd_bucket_0_4", ["max_dpd_bucket"], _between("max_dpd_bucket", 0, 4), "row"),
    ("label_is_binary", ["label"], lambda: F.col("label").isin(0, 1), "row"),
    ("label_not_all_zeros", ["label"], lambda: F.coalesce(F.sum("label"), F.lit(0)) > 0, "agg"),
    ("label_not_all_ones", ["label"],
     lambda: F.coalesce(F.sum("label"), F.lit(0)) < F.count(F.lit(1)), "agg"),
]

BEHAVIORAL_CHECKS = [
    ("no_null_balance", ["avg_balance"], lambda: F.col("avg_balance").isNotNull(), "row"),
    ("no_null_cash_flow", ["avg_cash_flow_ratio"],
     lambda: F.col("avg_cash_flow_ratio").isNotNull(), "row"),
    ("balance_positive", ["avg_balance"], lambda: F.col("avg_balance") >= 0, "row"),
    ("volatility_non_negative", ["avg_balance_volatility"],
     lambda: F.col("avg_balance_volatility") >= 0, "row"),
    ("stress_score_0_10", ["stress_score"], _between("stress_score", 0, 10), "row"),
    ("cash_flow_score_0_3", ["cash_flow_score"], _between("cash_flow_score", 0, 3), "row"),
    ("spending_shocks_positive", ["max_spending_shocks"],
     lambda: F.col("max_spending_shocks") >= 0, "row"),
    ("missed_bills_positive", ["missed_bills"], lambda: F.col("missed_bills") >= 0, "row"),
]


def _run_suite(spark: SparkSession, df: DataFrame, checks) -> DataFrame:
    present = set(df.columns)
    aggs, results = [], {}
    for name, needs, build, kind in checks:
        if not set(needs) <= present:
            results[name] = False
            continue
        aggs.append((_no_violation(build()) if kind == "row" else build()).alias(name))
    if aggs:
        row = df.agg(*aggs).collect()[0].asDict()
        results.update({k: bool(v) for k, v in row.items()})
    return spark.createDataFrame([(name, results[name]) for name, *_ in checks], REPORT_SCHEMA)


def validate_risk(spark: SparkSession, risk: DataFrame) -> DataFrame:
    return _run_suite(spark, risk, RISK_CHECKS)


def validate_behavioral(spark: SparkSession, behavioral: DataFrame) -> DataFrame:
    return _run_suite(spark, behavioral, BEHAVIORAL_CHECKS)


def validate_master(spark: SparkSession, master: DataFrame) -> DataFrame:
    cols = set(master.columns)
    results = {"all_expected_cols_present": set(MASTER_REQUIRED) <= cols}
    aggs = [F.count(F.lit(1)).alias("rows")]
    if "customer_id" in cols:
        aggs.append(F.count_distinct("customer_id").alias("distinct_keys"))
    all_null = None
    for c in master.columns:
        cond = F.col(c).isNull()
        all_null = cond if all_null is None else all_null & cond
    aggs.append(F.count_if(all_null).alias("all_null_rows"))
    if "income_k" in cols:
        aggs.append(_no_violation(F.col("income_k") > 0).alias("income_ok"))
    row = master.agg(*aggs).collect()[0].asDict()
    results["no_duplicate_customers"] = ("distinct_keys" in row
                                         and row["distinct_keys"] == row["rows"])
    results["no_all_null_rows"] = row["all_null_rows"] == 0
    results["income_k_positive"] = bool(row.get("income_ok", False))
    results["row_count_above_100"] = row["rows"] >= 100
    median = exact_median(master, "income_k") if "income_k" in cols else None
    results["income_median_plausible"] = median is not None and 10 <= median <= 500
    order = ["all_expected_cols_present", "no_duplicate_customers", "no_all_null_rows",
             "income_k_positive", "row_count_above_100", "income_median_plausible"]
    return spark.createDataFrame([(k, bool(results[k])) for k in order], REPORT_SCHEMA)


def validation_report(spark: SparkSession, risk: DataFrame, behavioral: DataFrame,
                      master: DataFrame) -> DataFrame:
    """All 25 checks as (check, passed) rows."""
    return (validate_risk(spark, risk)
            .unionByName(validate_behavioral(spark, behavioral))
            .unionByName(validate_master(spark, master)))


def gate_passed(report: DataFrame) -> bool:
    return report.agg(F.coalesce(F.bool_and("passed"), F.lit(True))).collect()[0][0]
