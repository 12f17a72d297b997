"""Training-data preparation: impute, select, split, balance and scale.

The order is fixed: medians are taken over the whole master table before
the split; SMOTE only ever sees training rows; scaling parameters come from
the balanced training rows and are applied to both splits.  Only model-sized
results (medians, class counts, means and deviations of 18 features) reach
the driver.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlake.functions.quantiles import exact_medians
from creditlake.functions.ranking import hash_rank, seeded_hash, seeded_uniform
from creditlake.functions.rounding import round_half_away
from creditlake.operators import knn

log = logging.getLogger(__name__)

ZERO_FILLED = ["avg_shortfall_per_emi", "partial_payment_rate", "volatility_to_balance_ratio",
               "max_spending_shocks", "missed_bills"]
MEDIAN_FILLED = ["avg_balance", "avg_balance_volatility", "avg_cash_flow_ratio",
                 "cash_flow_score", "stress_score"]

# The 18 model inputs, in order.  Seven columns that restate the label's own
# repayment history (avg_dpd, max_dpd, max_dpd_bucket, delinquency_ratio,
# delinquent_emis, risk_grade_encoded, total_emis) are left out.
MODEL_FEATURES = [
    "credit_score_proxy", "credit_band", "avg_shortfall_per_emi", "partial_payment_rate",
    "avg_balance", "avg_balance_volatility", "avg_cash_flow_ratio",
    "volatility_to_balance_ratio", "cash_flow_score", "stress_score", "max_spending_shocks",
    "missed_bills", "channel_risk_score", "product_risk_score", "employment_score",
    "city_tier_encoded", "income_k", "approved_count",
]

SEED = 42
TEST_SHARE = 0.2
NEIGHBOURS = 5


def impute_missing(master: DataFrame) -> tuple[DataFrame, dict[str, float | None]]:
    """Zeros for sparse features, exact whole-table medians for cash-flow ones.

    Returns the filled table and the medians used (needed again at scoring).
    """
    present = set(master.columns)
    medians = exact_medians(master, [c for c in MEDIAN_FILLED if c in present])
    fills = {c: F.coalesce(F.col(c), F.lit(0).cast(master.schema[c].dataType))
             for c in ZERO_FILLED if c in present}
    for c, m in medians.items():
        if m is not None:
            fills[c] = F.coalesce(F.col(c), F.lit(m).cast(master.schema[c].dataType))
    return master.withColumns(fills), medians


def apply_medians(master: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Fill a table with given (training) medians and zeros."""
    present = set(master.columns)
    fills = {c: F.coalesce(F.col(c), F.lit(0)) for c in ZERO_FILLED if c in present}
    fills.update({c: F.coalesce(F.col(c), F.lit(m)) for c, m in medians.items()
                  if m is not None and c in present})
    return master.withColumns(fills)


def null_counts(df: DataFrame) -> dict[str, int]:
    """Nulls left per column (one aggregate)."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]).first()
    return row.asDict()


def select_model_features(imputed: DataFrame, features: list[str] = MODEL_FEATURES,
                          label: str = "is_delinquent") -> DataFrame:
    return imputed.select("customer_id", *features, F.col(label).alias("label"))


def class_balance(model_table: DataFrame) -> DataFrame:
    """Rows and share per label, and negatives / positives as boosting weight."""
    counts = model_table.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    # A window over the whole counts table: one row per label value.
    every = Window.partitionBy()
    neg = F.sum(F.when(F.col("label") == 0, F.col("rows"))).over(every)
    pos = F.sum(F.when(F.col("label") == 1, F.col("rows"))).over(every)
    weight = F.when(pos > 0, round_half_away(F.coalesce(neg, F.lit(0)) / pos, 2))
    return (counts.select("label", "rows",
                          (F.col("rows") / F.sum("rows").over(every)).alias("share"),
                          weight.alias("scale_pos_weight"))
            .orderBy("label"))


def stratified_split(model_table: DataFrame, test_share: float = TEST_SHARE,
                     seed: int = SEED) -> DataFrame:
    """(customer_id, label, split): exactly round(share * n) test rows per class.

    Within each class the rows with the smallest seeded hash of their key are
    the test rows, so the split is reproducible and independent of partitioning.
    """
    ranked = hash_rank(model_table.select("customer_id", "label"), "customer_id", seed,
                       within="label")
    quota = (ranked.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
             .select("label", round_half_away(F.col("_n") * F.lit(test_share), 0)
                     .cast("long").alias("_q")))
    return (ranked.join(F.broadcast(quota), "label")
            .select("customer_id", "label",
                    F.when(F.col("_rank") < F.col("_q"), "test").otherwise("train")
                    .alias("split")))


def _as_double(df: DataFrame, features: list[str]) -> DataFrame:
    return df.select("customer_id", *[F.col(c).cast("double").alias(c) for c in features],
                     F.col("label").cast("int").alias("label"))


def smote(spark: SparkSession, train: DataFrame, features: list[str] = MODEL_FEATURES,
          k: int = NEIGHBOURS, seed: int = SEED, approximate: bool = False) -> DataFrame:
    """Add synthetic minority rows until both labels have equally many rows.

    A synthetic row is ``x + u * (y - x)`` for a minority row ``x`` drawn
    uniformly, ``y`` drawn among its ``k`` nearest minority rows (Euclidean,
    unscaled) and ``u`` uniform in [0, 1); every draw is a seeded hash of the
    synthetic row's number, so the result does not depend on partitioning.
    """
    base = _as_double(train, features)
    counts = {r["label"]: r["count"] for r in base.groupBy("label").count().collect()}
    originals = base.withColumn("synthetic", F.lit(False))
    if len(counts) < 2 or counts.get(0) == counts.get(1):
        return originals
    minority = min(counts, key=lambda lab: (counts[lab], lab))
    m = counts[minority]
    needed = max(counts.values()) - m
    if m <= k:
        raise ValueError(f"minority class has {m} rows; SMOTE needs more than {k}")
    # Both tables are read several times; checkpoints cut their lineage so a
    # lost executor recomputes from the stored copy, not from the raw events.
    points = (hash_rank(base.where(F.col("label") == minority), "customer_id", seed,
                        rank_col="pid")
              .select("pid", *features)).checkpoint()
    search = knn.approximate_neighbours if approximate else knn.exact_neighbours
    neighbours = search(points, k, features).select("pid", "j", "rid").checkpoint()
    draws = spark.range(needed).select(
        F.col("id").alias("s"),
        F.pmod(seeded_hash(seed, F.col("id"), F.lit("parent")), F.lit(m)).alias("pid"),
        F.pmod(seeded_hash(seed, F.col("id"), F.lit("neighbour")), F.lit(k)).cast("int")
        .alias("j"),
        seeded_uniform(seed, F.col("id"), F.lit("gap")).alias("u"))
    x = points.select("pid", *[F.col(c).alias(f"x_{c}") for c in features])
    y = points.select(F.col("pid").alias("rid"), *[F.col(c).alias(f"y_{c}") for c in features])
    synthetic = (draws.join(x, "pid").join(neighbours, ["pid", "j"]).join(y, "rid")
                 .select(F.lit(None).cast("string").alias("customer_id"),
                         *[(F.col(f"x_{c}") + F.col("u") * (F.col(f"y_{c}") - F.col(f"x_{c}")))
                           .alias(c) for c in features],
                         F.lit(minority).cast("int").alias("label"),
                         F.lit(True).alias("synthetic")))
    return originals.unionByName(synthetic)


def fit_scaler(train: DataFrame, features: list[str] = MODEL_FEATURES) -> dict[str, tuple]:
    """Mean and population deviation per feature (deviation 1 when 0)."""
    row = train.agg(*[F.avg(c).alias(f"m_{c}") for c in features],
                    *[F.stddev_pop(c).alias(f"s_{c}") for c in features]).first()
    params = {}
    for c in features:
        s = row[f"s_{c}"]
        params[c] = (row[f"m_{c}"], s if s else 1.0)
    return params


def apply_scaler(df: DataFrame, params: dict[str, tuple]) -> DataFrame:
    return df.withColumns({c: (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
                           for c, (m, s) in params.items()})


def standard_scale(balanced_train: DataFrame, test: DataFrame,
                   features: list[str] = MODEL_FEATURES) -> tuple[DataFrame, dict]:
    """Both splits scaled with the balanced train rows' parameters."""
    params = fit_scaler(balanced_train, features)
    tr = balanced_train.withColumn("split", F.lit("train"))
    te = _as_double(test, features).withColumn("synthetic", F.lit(False)) \
        .withColumn("split", F.lit("test"))
    cols = ["customer_id", *features, "label", "split", "synthetic"]
    return apply_scaler(tr.select(*cols).unionByName(te.select(*cols)), params), params
