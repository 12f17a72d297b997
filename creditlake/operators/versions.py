"""Keyed tables that take changes as appended versions instead of rewritten files.

Rows lie in buckets by the hash of an owner, such as their customer, and each change adds files of its
own. Readers keep the latest version of every key. A change is written under a number, and writing the same
number again replaces just its own files, so a job that failed half-way can simply run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET, VERSION, GONE = "_bucket", "_version", "_gone"


def bucket_of(owner: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(owner), F.lit(buckets)).cast("int")


def append(rows: DataFrame, path: str, owner: str, version: int, buckets: int) -> None:
    """Add rows as one version. A true ``_gone`` ends a key; without the column all rows are live."""
    if GONE not in rows.columns:
        rows = rows.withColumn(GONE, F.lit(False))
    placed = rows.withColumns({BUCKET: bucket_of(owner, buckets), VERSION: F.lit(version)})
    (placed.hint("rebalance", BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET, VERSION).parquet(path))


def read_versions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All versions, with their bucket, number and whether they end their key."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField(GONE, T.BooleanType()), T.StructField(BUCKET, T.IntegerType()),
                                           T.StructField(VERSION, T.LongType())])).parquet(path)


def owned_by(rows: DataFrame, owners: DataFrame, owner: str, buckets: int) -> DataFrame:
    """Rows of the given owners. Only their buckets are read."""
    wanted = owners.select(bucket_of(owner, buckets).alias(BUCKET)).distinct()
    return rows.join(F.broadcast(wanted), BUCKET, "left_semi").join(owners.select(owner), owner, "left_semi")


def latest(rows: DataFrame, keys: list[str], order: str = VERSION) -> DataFrame:
    """The last version of every key by ``order``, without ended keys and helper columns."""
    last = Window.partitionBy(*keys).orderBy(F.col(order).desc(), F.col(GONE).desc())
    return (rows.withColumn("_place", F.row_number().over(last)).where((F.col("_place") == 1) & ~F.col(GONE))
            .drop("_place", BUCKET, VERSION, GONE))
