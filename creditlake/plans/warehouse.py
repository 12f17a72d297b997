"""Warehouse jobs over a folder of raw event tables.

Each function takes a session and the folder holding ``loan_applications``,
``repayments`` and ``behavioral_signals`` and returns a DataFrame.  The
``build_warehouse`` job stores its tables under the session's shared storage
root; the other functions are lazy plans over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.operators import dedupe, reports, warehouse as W
from creditlake.session import dataset_root
from creditlake.sources import schemas as S
from creditlake.sources import tables as T


def deduped_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The three raw tables, one kept row per event."""
    return {name: dedupe.latest_events(df)
            for name, df in T.read_raw_tables(spark, tables_dir).items()}


def dedupe_raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and event: stored copies and the kept version's timestamp.

    Also writes the deduplicated version of each raw table.
    """
    root = dataset_root(spark, tables_dir, "dedup")
    for name, df in deduped_tables(spark, tables_dir).items():
        T.save_table(df, f"{root}/{name}", partition_by=["year", "month"])
    return dedupe.dedupe_summary(T.read_raw_tables(spark, tables_dir))


def dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.dim_customers(deduped_tables(spark, tables_dir)[S.APPLICATIONS])


def fact_repayments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.fact_repayments(deduped_tables(spark, tables_dir)[S.REPAYMENTS])


def repayment_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.repayment_rollup(fact_repayments(spark, tables_dir))


def behavior_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.behavior_rollup(deduped_tables(spark, tables_dir)[S.SIGNALS])


def mart(spark: SparkSession, tables_dir: str, fanout: bool = False) -> DataFrame:
    """Lazy borrower mart over the raw tables."""
    t = deduped_tables(spark, tables_dir)
    return W.build_mart(t[S.APPLICATIONS], t[S.REPAYMENTS], t[S.SIGNALS], fanout=fanout)


def mart_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart(spark, tables_dir)


def mart_portfolio_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart(spark, tables_dir, fanout=True)


def cohort_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    dim = dim_customers(spark, tables_dir)
    return dim.select("customer_id", "origination_date",
                      W.cohort_quarter(F.col("origination_date")).alias("cohort_quarter"))


def delinquency_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart(spark, tables_dir).select("customer_id", "max_dpd", "risk_grade",
                                          "is_delinquent")


def risk_adjusted_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart(spark, tables_dir).select("customer_id", "risk_adjusted_return")


def customer_ltv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart(spark, tables_dir).select("customer_id", "customer_ltv_proxy")


def loan_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-loan repayment behaviour, beside the per-customer mart."""
    return W.loan_mart(fact_repayments(spark, tables_dir))


def orphan_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = deduped_tables(spark, tables_dir)
    return reports.orphan_events(t[S.REPAYMENTS], t[S.SIGNALS], t[S.APPLICATIONS])


def mart_path(spark: SparkSession, tables_dir: str) -> str:
    return f"{dataset_root(spark, tables_dir, 'warehouse')}/mart_portfolio"


def build_warehouse(spark: SparkSession, tables_dir: str, fanout: bool = False) -> DataFrame:
    """Whole warehouse job: dedupe, dimension, fact and mart, all stored.

    Each table is written once and the next stage reads the stored copy, so
    a lost executor costs a stage, never the whole lineage.  Returns the
    stored mart; the portfolio summary is stored beside it.  The fan-out
    variant has names of its own and never replaces the mart.
    """
    root = dataset_root(spark, tables_dir, "warehouse")
    raw = T.read_raw_tables(spark, tables_dir)
    for name, df in raw.items():
        T.save_table(dedupe.latest_events(df), f"{root}/dedup_{name}",
                     partition_by=["year", "month"])
    kept = {name: T.read_raw(spark, f"{root}/dedup_{name}", name) for name in raw}
    T.save_table(W.dim_customers(kept[S.APPLICATIONS]), f"{root}/dim_customers")
    T.save_table(W.fact_repayments(kept[S.REPAYMENTS]), f"{root}/fact_repayments")
    dim = T.load_table(spark, f"{root}/dim_customers")
    fact = T.load_table(spark, f"{root}/fact_repayments")
    mart_df = W.mart_portfolio(dim, W.repayment_rollup(fact),
                               W.behavior_rollup(kept[S.SIGNALS], with_snapshots=fanout),
                               fanout=fanout)
    variant = "_fanout" if fanout else ""
    T.save_table(mart_df, f"{root}/mart_portfolio{variant}")
    stored = T.load_table(spark, f"{root}/mart_portfolio{variant}")
    T.save_table(reports.portfolio_summary(stored), f"{root}/portfolio_summary{variant}")
    return stored


def stored_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored mart of this input folder, building it when absent."""
    path = mart_path(spark, tables_dir)
    if T.path_exists(spark, f"{path}/_SUCCESS"):
        return T.load_table(spark, path)
    return build_warehouse(spark, tables_dir)


# Reports over the mart ------------------------------------------------------

def portfolio_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.portfolio_summary(stored_mart(spark, tables_dir))


def grade_segmentation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.grade_segmentation(stored_mart(spark, tables_dir))


def channel_economics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.channel_economics(stored_mart(spark, tables_dir))


def cohort_vintage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cohort_vintage(stored_mart(spark, tables_dir))


def portfolio_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.portfolio_kpis(stored_mart(spark, tables_dir))


def policy_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.policy_impact(stored_mart(spark, tables_dir))


def product_tenure_profitability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_tenure_profitability(stored_mart(spark, tables_dir))


def roll_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DPD-bucket transitions between consecutive instalments of each loan."""
    return reports.roll_rates(deduped_tables(spark, tables_dir)[S.REPAYMENTS])


def vintage_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative 30+ DPD rate of each origination cohort by month on book."""
    t = deduped_tables(spark, tables_dir)
    return reports.vintage_curve(W.dim_customers(t[S.APPLICATIONS]), t[S.REPAYMENTS])


def findings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade, channel and cohort reports from one scan of the stored mart."""
    return reports.findings_report(stored_mart(spark, tables_dir))
