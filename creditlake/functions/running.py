"""Running totals over a whole table in order, without sorting it in one task.

Rows are dealt to ranges of the order. The totals of the ranges, one row each, give every
range its start, and windows within the ranges add the rest. Ranges are cut by all order
columns together, so rows that tie in the first ones still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, order: list[Column], totals: dict[str, Column]) -> DataFrame:
    """``df`` with, per name, the total of a column over each row and all rows before it.

    ``order`` must tell all rows apart.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Stored once: cut anew, the ranges could differ between the two readings below.
    dealt = (df.withColumns({f"_{name}": column for name, column in totals.items()})
             .repartitionByRange(parts, *order).withColumn("_range", F.spark_partition_id()).checkpoint())
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    starts = (dealt.groupBy("_range").agg(*[F.sum(f"_{name}").alias(f"_{name}") for name in totals])
              .select("_range", *[F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"_before_{name}")
                                  for name in totals]))
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (dealt.join(F.broadcast(starts), "_range")
            .withColumns({name: F.col(f"_before_{name}") + F.coalesce(F.sum(f"_{name}").over(inside), F.lit(0))
                          for name in totals})
            .select(*df.columns, *totals))
