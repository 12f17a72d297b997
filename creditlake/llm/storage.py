"""Shared storage for intermediate tables, and blocks of documents in id order."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditlake.session import storage_root


def new_folder(spark: SparkSession, label: str) -> str:
    """Path of a folder that nothing has used yet, below the shared checkpoint folder."""
    return f"{storage_root(spark)}/text/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to shared storage and read back.

    Later jobs read the stored rows, so a lost executor costs a re-read rather
    than a recomputation, and nothing is computed twice.
    """
    path = new_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A few rows as a table. They travel as Arrow data, which starts no Python workers, unlike a list of rows."""
    kinds = to_arrow_schema(StructType.fromDDL(schema))
    columns = list(zip(*rows, strict=True)) if rows else [[] for _ in kinds]
    return spark.createDataFrame(pa.table([pa.array(c, f.type) for c, f in zip(columns, kinds, strict=True)], schema=kinds))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def id_splits(docs: DataFrame, id_col: str, blocks: int) -> list[int]:
    """At most ``blocks - 1`` ascending ids that cut ``docs`` into even ranges.

    Only the id column is read; the list is as long as the number of blocks.
    """
    shares = [i / blocks for i in range(1, blocks)]
    if not shares:
        return []
    cuts = docs.agg(F.percentile_approx(id_col, shares, 20 * blocks)).first()[0]
    return sorted(set(cuts or []))


def block_of(splits: list[int], id_col: str) -> Column:
    """Number of the id range a row falls in; null ids come first, in block 0."""
    if not splits:
        return F.lit(0)
    # Binary decision tree: depth log2(blocks) instead of a chain of comparisons.
    def choose(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(F.col(id_col) > F.lit(splits[middle]), choose(middle + 1, high)).otherwise(choose(low, middle))
    return choose(0, len(splits))
