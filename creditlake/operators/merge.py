"""Keyed upserts into a stored Parquet table.

The stored table is partitioned by a hash bucket of its key.  A merge reads
only the buckets its batch touches, keeps the latest version of every key
among stored and incoming rows, stages the rewritten buckets and swaps them
in with a dynamic partition overwrite.  The cost of a merge follows the
batch, not the table, and the result depends neither on row order nor on how
the input is split into merges; merging the same rows again changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlake.operators.dedupe import latest_events
from creditlake.sources.tables import path_exists, remove_path

BUCKETS = 64
BUCKET_COL = "_bucket"
#: True on the row that keeps a bucket in place when its last key is removed.
GONE_COL = "_gone"


def buckets_for(rows: int, rows_per_bucket: int = 500_000) -> int:
    """A bucket count for a keyed table of about ``rows`` rows (8 to 4096).

    Fix it when the table is created: every later merge must use the same count.
    """
    return max(8, min(4096, -(-rows // rows_per_bucket)))


def key_bucket(key: str, buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def upsert(spark: SparkSession, batch: DataFrame, path: str, schema: T.StructType,
           key: str = "event_id", order: str = "timestamp",
           buckets: int = BUCKETS) -> None:
    """Merge ``batch`` into the table at ``path``: one row per key, latest ``order``."""
    incoming = batch.select(*[f.name for f in schema.fields]).withColumn(
        BUCKET_COL, key_bucket(key, buckets))
    if path_exists(spark, path):
        touched = incoming.select(BUCKET_COL).distinct()
        stored = read_stored(spark, path, schema)
        stored = stored.join(F.broadcast(touched), BUCKET_COL, "left_semi")
        merged = latest_events(stored.unionByName(incoming), key, order)
    else:
        merged = latest_events(incoming, key, order)
    staging = f"{path}_staging_{uuid.uuid4().hex}"
    _swap_in(spark, merged, staging, path, schema)


def _swap_in(spark: SparkSession, merged: DataFrame, staging: str, path: str,
             schema: T.StructType) -> None:
    """Stage the rewritten buckets, then overwrite exactly those buckets of ``path``."""
    merged.repartition(BUCKET_COL).write.mode("overwrite").partitionBy(BUCKET_COL).parquet(staging)
    (_read_all(spark, staging, schema).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET_COL).parquet(path))
    remove_path(spark, staging)


def replace_keys(spark: SparkSession, rows: DataFrame, keys: DataFrame, path: str,
                 schema: T.StructType, key: str, buckets: int = BUCKETS) -> None:
    """Replace every stored row whose ``key`` is in ``keys`` by ``rows``.

    Keys listed in ``keys`` without a new row are removed.  Only the buckets
    holding the listed keys are read and rewritten.
    """
    fresh = rows.select(*[f.name for f in schema.fields]).withColumn(
        BUCKET_COL, key_bucket(key, buckets))
    listed = keys.select(key).distinct().withColumn(BUCKET_COL, key_bucket(key, buckets))
    if path_exists(spark, path):
        touched = listed.select(BUCKET_COL).distinct()
        kept = (read_stored(spark, path, schema)
                .join(F.broadcast(touched), BUCKET_COL, "left_semi")
                .join(listed, [key, BUCKET_COL], "left_anti"))
        # An overwrite skips buckets without rows, which would bring removed keys back.
        merged = kept.unionByName(fresh).unionByName(
            touched.withColumn(GONE_COL, F.lit(True)), allowMissingColumns=True)
    else:
        merged = fresh
    staging = f"{path}_staging_{uuid.uuid4().hex}"
    _swap_in(spark, merged, staging, path, schema)


def _read_all(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType([*schema.fields, T.StructField(GONE_COL, T.BooleanType()),
                         T.StructField(BUCKET_COL, T.IntegerType())])
    return spark.read.schema(full).parquet(path)


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored table with its bucket column (declared schema, no inference)."""
    return _read_all(spark, path, schema).where(F.col(GONE_COL).isNull()).drop(GONE_COL)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored table without its bucket column."""
    return read_stored(spark, path, schema).drop(BUCKET_COL)
