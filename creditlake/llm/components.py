"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``root``, its component's lowest id, for every id that has an edge and is not the root itself.

    ``edges`` has columns ``a`` and ``b``. Alternates two steps until nothing
    changes: every id connects its higher neighbours, then its lower ones, to the
    lowest id it knows. The number of steps grows with the logarithm of the
    component size, edges never outgrow their first number, and minima are
    combined before the shuffle, so a hub with most of the edges spreads out.
    """
    state = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    state, before = stored(state, "edges"), None
    while True:
        now = tuple(state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == before:
            return state.select(F.col("u").alias("id"), F.col("v").alias("root"))
        before = now
        both = state.unionByName(state.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u <> v").distinct())
        large = stored(large, "edges")
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(lowest.select("u", F.col("m").alias("v"))).distinct())
        state = stored(small, "edges")
