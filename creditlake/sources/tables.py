"""Readers and writers for raw event tables and stored tables.

Raw tables are Parquet, partitioned by the string columns ``year`` and
``month``.  A table's location is either a partitioned folder or a single
Parquet file holding the same columns; both read with the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from creditlake.sources import schemas as S


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    hpath, fs = _hadoop_path(spark, path)
    return fs.exists(hpath)


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of table ``name``, whether it is a folder of Parquet parts or a single file.

    Spark streams folders only, so a single file is picked out of its folder by name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    hpath, fs = _hadoop_path(spark, table_path(tables_dir, name))
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(table_path(tables_dir, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created (staging folders only)."""
    hpath, fs = _hadoop_path(spark, path)
    fs.delete(hpath, True)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_raw(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """Scan a raw event table with its declared schema (year/month as strings)."""
    return read_table(spark, path, S.raw_schema(topic))


def read_raw_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The three raw event tables of a folder, keyed by table name."""
    return {t: read_raw(spark, table_path(tables_dir, t), t) for t in S.RAW_TABLES}


def read_loan_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "loan_bookings"), S.LOAN_BOOKINGS_SCHEMA)


def read_topic_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "topic_lines"), S.TOPIC_LINES_SCHEMA)


def read_feature_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "feature_requests"),
                      S.FEATURE_REQUESTS_SCHEMA)


def read_model_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "model_runs"), S.MODEL_RUNS_SCHEMA)


def read_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "model_scores"), S.MODEL_SCORES_SCHEMA)


def save_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` with ``df`` (whole-table overwrite).

    Rows are gathered by partition first, so a partition gets a few even files
    instead of one from every task.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def load_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def append_partitioned(df: DataFrame, path: str) -> None:
    """Append rows to a raw table, partitioned by ``year`` and ``month``."""
    df.write.mode("append").partitionBy("year", "month").parquet(path)
