"""Descriptive statistics of feature columns.

Count, mean, sample standard deviation, minimum and maximum come from one
aggregate per table.  Quartiles are exact (linear interpolation between order
statistics at ``p * (count - 1)``), found by ``functions.quantiles`` without
gathering any column; ``approx_feature_stats`` uses Spark's bounded-memory
quantile sketch instead, for cheap monitoring of very large tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlake.functions.quantiles import interpolated_quantiles, long_values
from creditlake.functions.rounding import round_half_away

STATS_SCHEMA = T.StructType([
    T.StructField("group_name", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("std", T.DoubleType()),
    T.StructField("min", T.DoubleType()),
    T.StructField("q25", T.DoubleType()),
    T.StructField("q50", T.DoubleType()),
    T.StructField("q75", T.DoubleType()),
    T.StructField("max", T.DoubleType()),
])

QUARTILES = [0.25, 0.5, 0.75]


def _moments(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Exact count, mean, std, min, max per (group, feature), long format."""
    parts = []
    for group, (df, cols) in tables.items():
        parts.append(long_values(df, cols).withColumn("grp", F.lit(group)))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    return long


def _moment_rows(long: DataFrame) -> dict[tuple, dict]:
    rows = (long.groupBy("grp", "column").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max")).collect())
    return {(r["grp"], r["column"]): r.asDict() for r in rows}


def describe(spark: SparkSession, tables: dict[str, tuple[DataFrame, list[str]]],
             digits: int | None = 3, approximate: bool = False,
             accuracy: int = 10_000) -> DataFrame:
    """Statistics of the named columns of each table, one row per feature.

    ``tables`` maps a group name to (DataFrame, columns).  With
    ``approximate`` the quartiles come from ``percentile_approx`` (rank error
    at most ``1/accuracy`` of the count) and nothing is rounded.
    """
    long = _moments(tables)
    moments = _moment_rows(long)
    keys = [(g, c) for g, (_, cols) in tables.items() for c in cols]
    if approximate:
        q = {(r["grp"], r["column"]): list(r["q"]) for r in long.groupBy("grp", "column")
             .agg(F.percentile_approx("value", QUARTILES, accuracy).alias("q")).collect()}
    else:
        counts = {k: (moments[k]["count"] if k in moments else 0) for k in keys}
        q = interpolated_quantiles(long, counts, QUARTILES)
    rows = []
    for k in keys:
        m = moments.get(k)
        n = m["count"] if m else 0
        qs = q.get(k) or [None, None, None]
        rows.append((k[0], k[1], n, m and m["mean"], m and m["std"], m and m["min"],
                     qs[0], qs[1], qs[2], m and m["max"]))
    out = spark.createDataFrame(rows, STATS_SCHEMA)
    if digits is None or approximate:
        return out
    return out.select("group_name", "feature", "count",
                      *[round_half_away(F.col(c), digits).alias(c)
                        for c in ["mean", "std", "min", "q25", "q50", "q75", "max"]])
