"""Ingestion jobs: validate and land topic lines, publish topics, table summaries.

The landing jobs stream the pending lines of one topic into that topic's
raw table (partitioned by year and month) and its quarantine, exactly once.
Each call of a landing job here lands into a fresh run folder, so its result
is the landing of every pending line; ``streaming.landing`` is the reusable
job for a long-lived table and checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.operators import events as E
from creditlake.operators import merge
from creditlake.session import dataset_root
from creditlake.sources import schemas as S
from creditlake.sources import tables as T
from creditlake.sources import topics
from creditlake.streaming import landing


def _run_folder(spark: SparkSession, tables_dir: str, job: str) -> str:
    return f"{dataset_root(spark, tables_dir, 'ingest')}/{job}/run-{uuid.uuid4().hex}"


def enforce_event_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-blank topic line: valid, and every reason it is not.

    Rejected lines are also written, with their reasons, to a quarantine table.
    """
    judged = E.judge_lines(T.read_topic_lines(spark, tables_dir))
    quarantine = judged.where(~F.col("valid")).select(
        "line_id", "topic", "file_name", "line_no", "line", "reasons")
    T.save_table(quarantine, f"{dataset_root(spark, tables_dir, 'ingest')}/quarantine")
    return judged.select("line_id", "topic", "valid", "reasons")


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per topic and reason (a line counts under each reason)."""
    judged = E.judge_lines(T.read_topic_lines(spark, tables_dir))
    return (judged.where(~F.col("valid"))
            .select("topic", F.explode("reasons").alias("reason"))
            .groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("lines")))


def land_events(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    folder = _run_folder(spark, tables_dir, f"land_{topic}")
    paths = landing.LandingPaths(raw=f"{folder}/raw", quarantine=f"{folder}/quarantine",
                                 checkpoints=f"{folder}/checkpoints")
    landing.land_stream(topics.topic_lines_stream(spark, tables_dir, topic), topic, paths)
    return landing.read_landed(spark, paths, topic)


def land_application_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return land_events(spark, tables_dir, S.APPLICATIONS)


def land_repayment_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return land_events(spark, tables_dir, S.REPAYMENTS)


def land_signal_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return land_events(spark, tables_dir, S.SIGNALS)


def replay_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land all topic lines in a store of its own, then drain its quarantine.

    One row per rejected line: whether it landed once its miswritten values were put right, and what still
    keeps it out.
    """
    store = landing.LandingStore(spark, _run_folder(spark, tables_dir, "replay"))
    store.land(T.stream_table(spark, tables_dir, "topic_lines", S.TOPIC_LINES_SCHEMA))
    return store.replay()


def write_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every stored repayment row as a JSON line under a topic folder."""
    repayments = T.read_raw(spark, T.table_path(tables_dir, S.REPAYMENTS), S.REPAYMENTS)
    folder = _run_folder(spark, tables_dir, "topics")
    topics.write_topic(repayments, f"{folder}/{S.REPAYMENTS}")
    return topics.event_lines(repayments)


def table_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and stored column list of each raw table."""
    parts = []
    for name in S.RAW_TABLES:
        df = spark.read.parquet(T.table_path(tables_dir, name))
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.array(*[F.lit(c) for c in df.columns]).alias("column_names")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and latest timestamp per raw table and stored (year, month)."""
    parts = []
    for name, df in T.read_raw_tables(spark, tables_dir).items():
        parts.append(df.groupBy("year", "month").agg(
            F.count(F.lit(1)).alias("rows"), F.max("timestamp").alias("latest_ts"))
            .select(F.lit(name).alias("table_name"), "year", "month", "rows", "latest_ts"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def upsert_repayment_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every repayment row into a fresh table keyed by event_id."""
    schema = S.raw_schema(S.REPAYMENTS)
    path = f"{_run_folder(spark, tables_dir, 'upsert')}/repayments"
    rows = T.read_raw(spark, T.table_path(tables_dir, S.REPAYMENTS), S.REPAYMENTS)
    merge.upsert(spark, rows, path, schema)
    return merge.read_table(spark, path, schema)
