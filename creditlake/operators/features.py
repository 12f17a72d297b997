"""Feature groups derived from the borrower mart, and their retrieval.

Three groups, each keyed by ``customer_id`` and carrying the delinquency
label: risk (repayment behaviour), behavioural (cash flow) and acquisition
(profile).  Every group is a projection of the mart -- no shuffle.  A
registry names the columns each group serves for training and scoring.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlake.functions.joins import skew_aware_left_join
from creditlake.functions.rounding import round_half_away, safe_ratio

RISK = "risk_features"
BEHAVIORAL = "behavioral_features"
ACQUISITION = "acquisition_features"
GROUPS = (RISK, BEHAVIORAL, ACQUISITION)

# Columns each group serves, in registry order.
REGISTERED = {
    RISK: ["credit_score_proxy", "avg_dpd", "max_dpd", "delinquency_ratio",
           "max_dpd_bucket", "avg_shortfall_per_emi", "risk_grade_encoded",
           "credit_band", "partial_payment_rate", "delinquent_emis", "total_emis"],
    BEHAVIORAL: ["avg_balance", "avg_balance_volatility", "avg_cash_flow_ratio",
                 "volatility_to_balance_ratio", "cash_flow_score", "stress_score",
                 "max_spending_shocks", "missed_bills"],
    ACQUISITION: ["channel_risk_score", "product_risk_score", "employment_score",
                  "city_tier_encoded", "income_k", "approved_count"],
}

# String columns the master table leaves out.
MASTER_DROPPED = ["acquisition_channel", "primary_product", "employment_type",
                  "city_tier", "cash_flow_segment", "age_segment"]


def _encode(col: Column, codes: dict[str, int]) -> Column:
    out = None
    for value, code in codes.items():
        out = F.when(col == value, code) if out is None else out.when(col == value, code)
    return out.cast("int")


def credit_band(score: Column) -> Column:
    return (F.when(score >= 750, 5).when(score >= 700, 4).when(score >= 650, 3)
            .when(score >= 600, 2).otherwise(1)).cast("int")


def max_dpd_bucket(max_dpd: Column) -> Column:
    return (F.when(max_dpd == 0, 0).when(max_dpd <= 7, 1).when(max_dpd <= 30, 2)
            .when(max_dpd <= 60, 3).otherwise(4)).cast("int")


def _cash_flow_cut(r: Column, labels: list) -> Column:
    return (F.when(r >= 1.3, labels[0]).when(r >= 1.0, labels[1])
            .when(r >= 0.8, labels[2]).otherwise(labels[3]))


def stress_score(shocks: Column, missed: Column, ratio: Column, volatility: Column) -> Column:
    raw = (F.lit(1.5) * shocks + F.lit(2.0) * missed
           + F.when(ratio < 1, F.lit(5.0) * (F.lit(1.0) - ratio)).otherwise(F.lit(0.0))
           + F.when(volatility > 10000, F.lit(1.5)).otherwise(F.lit(0.0)))
    return F.least(F.lit(10.0), round_half_away(raw, 2))


# Codes of the acquisition profile (exact, case-sensitive matches).
CHANNEL_RISK = {"app": 4, "web": 3, "partner": 2, "agent": 1}
PRODUCT_RISK = {"bnpl": 1, "personal": 2, "sme_working_capital": 3}
EMPLOYMENT_SCORE = {"salaried": 4, "self_employed": 3, "gig": 2, "unemployed": 1}
CITY_TIER_CODE = {"tier1": 3, "tier2": 2, "tier3": 1}
GRADE_CODE = {"A": 1, "B": 2, "C": 3, "D": 4, "E": 5}


def risk_columns() -> list[Column]:
    c = F.col
    return [
        c("credit_score_proxy"), c("avg_dpd"), c("max_dpd"), c("delinquent_emis"),
        c("total_shortfall"), c("partial_payment_rate"), c("total_emis"),
        credit_band(c("credit_score_proxy")).alias("credit_band"),
        round_half_away(safe_ratio(c("delinquent_emis"), c("total_emis")), 4)
        .alias("delinquency_ratio"),
        max_dpd_bucket(c("max_dpd")).alias("max_dpd_bucket"),
        round_half_away(safe_ratio(c("total_shortfall"), c("total_emis")), 2)
        .alias("avg_shortfall_per_emi"),
        _encode(c("risk_grade"), GRADE_CODE).alias("risk_grade_encoded"),
    ]


def behavioral_columns() -> list[Column]:
    c = F.col
    r = c("avg_cash_flow_ratio")
    return [
        c("avg_balance"), c("avg_balance_volatility"), r, c("max_spending_shocks"),
        c("missed_bills"),
        round_half_away(safe_ratio(c("avg_balance_volatility"), c("avg_balance")), 4)
        .alias("volatility_to_balance_ratio"),
        _cash_flow_cut(r, ["healthy", "neutral", "stressed", "distressed"])
        .alias("cash_flow_segment"),
        _cash_flow_cut(r, [3, 2, 1, 0]).cast("int").alias("cash_flow_score"),
        stress_score(c("max_spending_shocks"), c("missed_bills"), r,
                     c("avg_balance_volatility")).alias("stress_score"),
    ]


def acquisition_columns() -> list[Column]:
    c = F.col
    age = c("age")
    return [
        c("acquisition_channel"), c("primary_product"), c("employment_type"),
        c("city_tier"), age, c("income_monthly"), c("approved_count"),
        _encode(c("acquisition_channel"), CHANNEL_RISK).alias("channel_risk_score"),
        _encode(c("primary_product"), PRODUCT_RISK).alias("product_risk_score"),
        _encode(c("employment_type"), EMPLOYMENT_SCORE).alias("employment_score"),
        _encode(c("city_tier"), CITY_TIER_CODE).alias("city_tier_encoded"),
        round_half_away(c("income_monthly") / F.lit(1000.0), 2).alias("income_k"),
        F.when(age < 25, "young").when(age < 35, "prime").when(age < 50, "mature")
        .otherwise("senior").alias("age_segment"),
    ]


def risk_features(mart: DataFrame) -> DataFrame:
    return mart.select("customer_id", *risk_columns(),
                       F.col("is_delinquent").alias("label"))


def behavioral_features(mart: DataFrame) -> DataFrame:
    return mart.select("customer_id", *behavioral_columns(),
                       F.col("is_delinquent").alias("label"))


def acquisition_features(mart: DataFrame) -> DataFrame:
    return mart.select("customer_id", *acquisition_columns(),
                       F.col("is_delinquent").alias("label"))


def feature_group(mart: DataFrame, group: str) -> DataFrame:
    return {RISK: risk_features, BEHAVIORAL: behavioral_features,
            ACQUISITION: acquisition_features}[group](mart)


def master_from_groups(risk: DataFrame, behavioral: DataFrame,
                       acquisition: DataFrame) -> DataFrame:
    """Inner join of stored groups on the key, strings dropped, label once."""
    b = behavioral.drop("label")
    a = acquisition.drop("label")
    joined = (risk.withColumnRenamed("label", "is_delinquent")
              .join(b, "customer_id", "inner").join(a, "customer_id", "inner"))
    risk_cols = [c for c in risk.columns if c != "label"]
    rest = [c for c in b.columns + a.columns
            if c != "customer_id" and c not in MASTER_DROPPED]
    return joined.select(*risk_cols, *rest, "is_delinquent")


def master_features(mart: DataFrame) -> DataFrame:
    """The master table as one projection of the mart (no self-join)."""
    cols = risk_columns() + behavioral_columns() + acquisition_columns()
    wide = mart.select("customer_id", *cols, "is_delinquent")
    keep = [c for c in wide.columns if c not in MASTER_DROPPED]
    return wide.select(*keep)


def _check_groups(groups) -> list[str]:
    chosen = list(GROUPS) if groups is None else list(groups)
    unknown = [g for g in chosen if g not in REGISTERED]
    if unknown:
        raise ValueError(f"unknown feature group(s): {unknown}")
    return chosen


def offline_features(group_tables: dict[str, DataFrame], groups=None,
                     customer_ids=None) -> DataFrame:
    """Registered columns of the chosen groups, aligned by a full outer join.

    ``customer_ids`` may be None or empty (all customers), a list of keys, or
    a one-column DataFrame of keys (applied as a semi-join, so a long list
    never travels through the driver).
    """
    chosen = _check_groups(groups)
    frames = []
    for g in chosen:
        df = group_tables[g]
        cols = [c for c in REGISTERED[g] if c in df.columns]
        df = df.select("customer_id", *cols)
        if customer_ids is not None:
            if isinstance(customer_ids, DataFrame):
                ids = customer_ids.select(F.col(customer_ids.columns[0]).alias("customer_id"))
                df = df.join(ids.distinct(), "customer_id", "left_semi")
            elif len(customer_ids):
                df = df.where(F.col("customer_id").isin(list(customer_ids)))
        frames.append(df)
    out = frames[0]
    for df in frames[1:]:
        out = out.join(df, "customer_id", "full")
    return out


def requested_groups(feature_groups: Column) -> Column:
    """Groups a request asks for: all when the list is null or empty."""
    known = F.filter(feature_groups, lambda g: g.isin(*GROUPS))
    return F.when(F.coalesce(F.size(feature_groups), F.lit(0)) <= 0,
                  F.array(*[F.lit(g) for g in GROUPS])).otherwise(known)


def serving_table(mart: DataFrame) -> DataFrame:
    """One row per customer with every registered column (the online store)."""
    wide = master_features(mart)
    registered = [c for g in GROUPS for c in REGISTERED[g]]
    return wide.select("customer_id", *registered)


def lookup_features(requests: DataFrame, serving: DataFrame) -> DataFrame:
    """Enrich each request with its customer's requested registered features.

    ``found`` is true when the customer exists.  Requests for one customer
    may dominate; the join sends such hot keys through a broadcast of their
    few feature rows instead of one shuffle partition.
    """
    marked = serving.withColumn("_found", F.lit(True))
    joined = skew_aware_left_join(
        requests.select("request_id", "customer_id", "feature_groups"), marked, "customer_id")
    wanted = requested_groups(F.col("feature_groups"))
    found = F.coalesce(F.col("_found"), F.lit(False))
    cols = []
    for g in GROUPS:
        asked = F.array_contains(wanted, g)
        for c in REGISTERED[g]:
            cols.append(F.when(found & asked, F.col(c)).alias(c))
    return joined.select("request_id", "customer_id", found.alias("found"), *cols)
