"""Drift of model inputs: how far later customers' values have moved from a baseline's."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.functions.quantiles import long_values, order_statistics

TENTHS = range(1, 10)
#: Least share of a bin, so that empty bins keep the index finite.
LEAST_SHARE = 0.0001


def decile_cuts(baseline: DataFrame, features: list[str]) -> dict[str, list[float]]:
    """Per feature, the smallest values with at least 1, 2, ... 9 tenths of all values at or below them."""
    values = long_values(baseline, features)
    counts = {r["column"]: r["count"] for r in values.groupBy("column").count().collect()}
    ranks = {c: [-(-k * n // 10) - 1 for k in TENTHS] for c, n in counts.items()}
    found = order_statistics(values, {(None, c): places for c, places in ranks.items()})
    return {c: [found[(None, c)][place] for place in ranks[c]] if c in ranks else [] for c in features}


def stability_index(df: DataFrame, features: list[str], period: str, baseline: str) -> DataFrame:
    """Population stability index per feature and period other than ``baseline``.

    Values fall into ten bins between the baseline's exact deciles (equal cuts leave bins empty), and nulls
    into an eleventh. Without baseline rows there is no result.
    """
    cuts = decile_cuts(df.where(F.col(period) == baseline), features)
    spark = df.sparkSession
    edges = F.broadcast(spark.createDataFrame(list(cuts.items()), "feature string, cuts array<double>"))  # one row per feature
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features])
    place = F.when(F.col("value").isNull(), 10).otherwise(F.size(F.filter("cuts", lambda cut: cut < F.col("value"))))
    counts = (df.select(F.col(period).alias("period"), F.inline(pairs)).join(edges, "feature")
              .groupBy("feature", "period", place.alias("bin")).agg(F.count(F.lit(1)).alias("n")).checkpoint())
    shares = counts.groupBy("feature", "period").agg(
        F.sum("n").alias("customers"), F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("bins"))  # 11 bins

    def share(bins: str, customers: str, number):
        return F.greatest(F.coalesce(F.col(bins)[number], F.lit(0)) / F.col(customers), F.lit(LEAST_SHARE))

    def term(total, number):
        p, q = share("bins", "customers", number), share("base_bins", "base_customers", number)
        return total + (p - q) * F.log(p / q)
    base = shares.where(F.col("period") == baseline).select(
        "feature", F.col("bins").alias("base_bins"), F.col("customers").alias("base_customers"))
    return (shares.where(F.col("period") != baseline).join(F.broadcast(base), "feature")
            .select("feature", F.col("period").alias(period), "customers",
                    F.aggregate(F.sequence(F.lit(0), F.lit(10)), F.lit(0.0), term).alias("psi")))
