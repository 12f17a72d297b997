"""The best rows of every key, however many rows one key has."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts in which the rows of one key are ranked first.
PARTS = 64


def best_rows(rows: DataFrame, key: str, spread: str, order: list[Column], count: int) -> DataFrame:
    """The first ``count`` rows of each ``key`` by ``order``, with their ``rank`` from 1.

    Rows of one key are dealt to ``PARTS`` groups by ``spread``, and only the best
    of each group meet, so no task sorts all rows of a frequent key.
    """
    def ranked(found: DataFrame, *keys: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return found.withColumn("rank", place).where(F.col("rank") <= count)
    parted = rows.withColumn("_part", F.pmod(F.xxhash64(spread), F.lit(PARTS)))
    return ranked(ranked(parted, key, "_part").drop("_part"), key)
