"""Feature jobs: groups, master table, retrieval, statistics and the quality gate.

``build_features`` derives the three groups and the master table from the
stored mart, stores all four, runs the 25 checks and stores their report.
Statistics and retrieval read the stored tables, so repeated passes never
recompute the warehouse.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from creditlake.operators import feature_stats as FS
from creditlake.operators import features as FE
from creditlake.operators import quality as Q
from creditlake.plans import warehouse as WH
from creditlake.session import dataset_root
from creditlake.sources import tables as T


def _root(spark: SparkSession, tables_dir: str) -> str:
    return dataset_root(spark, tables_dir, "features")


def risk_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.risk_features(WH.stored_mart(spark, tables_dir))


def behavioral_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.behavioral_features(WH.stored_mart(spark, tables_dir))


def acquisition_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.acquisition_features(WH.stored_mart(spark, tables_dir))


def master_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master table, stored (replacing the earlier version) and read back."""
    path = f"{_root(spark, tables_dir)}/master_features"
    T.save_table(FE.master_features(WH.stored_mart(spark, tables_dir)), path)
    return T.load_table(spark, path)


def run_feature_job(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, bool]:
    """Store the groups, the master table and the check report; return both.

    The master table is the join of the stored groups, exactly as a reader
    of the feature store would assemble it.
    """
    root = _root(spark, tables_dir)
    mart = WH.stored_mart(spark, tables_dir)
    for g in FE.GROUPS:
        T.save_table(FE.feature_group(mart, g), f"{root}/{g}")
    groups = {g: T.load_table(spark, f"{root}/{g}") for g in FE.GROUPS}
    T.save_table(FE.master_from_groups(groups[FE.RISK], groups[FE.BEHAVIORAL],
                                       groups[FE.ACQUISITION]), f"{root}/master_features")
    master = T.load_table(spark, f"{root}/master_features")
    report = Q.validation_report(spark, groups[FE.RISK], groups[FE.BEHAVIORAL], master)
    T.save_table(report.coalesce(1), f"{root}/validation_report")
    stored = T.load_table(spark, f"{root}/validation_report")
    return stored, Q.gate_passed(stored)


def stored_report(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, bool]:
    """The stored quality report and gate verdict, running the feature job when absent."""
    path = f"{_root(spark, tables_dir)}/validation_report"
    if T.path_exists(spark, f"{path}/_SUCCESS"):
        report = T.load_table(spark, path)
        return report, Q.gate_passed(report)
    return run_feature_job(spark, tables_dir)


def build_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature job returning its quality report (the gate verdict is in the rows)."""
    report, _ = run_feature_job(spark, tables_dir)
    return report


def stored_groups(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Stored feature groups and master table, building them when absent."""
    root = _root(spark, tables_dir)
    names = list(FE.GROUPS) + ["master_features"]
    if not all(T.path_exists(spark, f"{root}/{n}/_SUCCESS") for n in names):
        run_feature_job(spark, tables_dir)
    return {n: T.load_table(spark, f"{root}/{n}") for n in names}


def offline_features(spark: SparkSession, tables_dir: str, groups=None,
                     customer_ids=None) -> DataFrame:
    return FE.offline_features(stored_groups(spark, tables_dir), groups, customer_ids)


def lookup_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = T.read_feature_requests(spark, tables_dir)
    master = stored_groups(spark, tables_dir)["master_features"]
    serving = master.select("customer_id", *[c for g in FE.GROUPS for c in FE.REGISTERED[g]])
    return FE.lookup_features(requests, serving)


def feature_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = stored_groups(spark, tables_dir)
    return FS.describe(spark, {n: (g[n], FE.REGISTERED[n]) for n in FE.GROUPS}, digits=3)


def approx_feature_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = stored_groups(spark, tables_dir)
    return FS.describe(spark, {n: (g[n], FE.REGISTERED[n]) for n in FE.GROUPS},
                       approximate=True)


def master_feature_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    master = stored_groups(spark, tables_dir)["master_features"]
    cols = [c for c in master.columns if c != "customer_id"]
    return FS.describe(spark, {"master_features": (master, cols)}, digits=2)


def validate_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.validate_risk(spark, stored_groups(spark, tables_dir)[FE.RISK])


def validate_behavioral(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.validate_behavioral(spark, stored_groups(spark, tables_dir)[FE.BEHAVIORAL])


def validate_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.validate_master(spark, stored_groups(spark, tables_dir)["master_features"])


def validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    report, _ = run_feature_job(spark, tables_dir)
    return report


def main(argv: list[str]) -> int:
    """Command line: ``python -m creditlake.plans.features TABLES_DIR``.

    Exits with status 1 when the quality gate fails, after storing the
    tables and the report, so that training does not start.
    """
    from creditlake.session import build_session
    spark = build_session()
    report, passed = run_feature_job(spark, argv[0])
    report.show(30, truncate=False)
    return 0 if passed else 1


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
