"""Streaming per-customer rollups that stay exact under late, repeated and corrected events.

Each micro-batch is merged into an event store keyed by ``event_id`` (the
latest version of each event wins), then the rollups of the customers the
batch touches -- including the customers of the versions it replaces -- are
recomputed from the store and replace their rows in the rollup table.  The
touched customers are stored beside the stream's checkpoint before anything
is merged, and both writes are keyed replacements, so a micro-batch that is
replayed after a failure at any point gives the same tables.  No event is dropped for lateness, because nothing depends
on event-time order.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from creditlake.operators import merge
from creditlake.operators import warehouse as W
from creditlake.operators.signals import alerts
from creditlake.sources import schemas as S
from creditlake.sources.tables import path_exists, stream_table


@dataclass(frozen=True)
class Rollup:
    """A per-customer rollup of one event table."""

    table: str
    schema: T.StructType
    build: Callable[[DataFrame], DataFrame]


REPAYMENTS = Rollup(
    S.REPAYMENTS,
    (T.StructType().add("customer_id", "string").add("total_emis", "long").add("avg_dpd", "double")
     .add("max_dpd", "long").add("delinquent_emis", "long").add("total_shortfall", "double")
     .add("partial_payment_rate", "double")),
    lambda events: W.repayment_rollup(W.fact_repayments(events)))
SIGNALS = Rollup(
    S.SIGNALS,
    (T.StructType().add("customer_id", "string").add("avg_balance", "double")
     .add("avg_balance_volatility", "double").add("avg_cash_flow_ratio", "double")
     .add("max_spending_shocks", "long").add("missed_bills", "long")),
    W.behavior_rollup)

#: Cash-flow alerts are kept the same way, with any number of rows per customer.
ALERTS = Rollup(
    S.SIGNALS,
    (T.StructType().add("signal", "string").add("event_id", "string").add("customer_id", "string")
     .add("raised_at", "timestamp_ntz").add("value", "double").add("previous_value", "double")),
    alerts)


def apply_batch(spark: SparkSession, batch: DataFrame, events_path: str, rollup_path: str,
                touched_path: str, rollup: Rollup = REPAYMENTS, buckets: int = merge.BUCKETS) -> None:
    """Merge one batch of events and refresh the touched rollups.

    ``touched_path`` belongs to this batch alone.  A replay reads the customers
    from there, since the merged store no longer shows whose events it replaced.
    """
    schema = S.raw_schema(rollup.table)
    batch = batch.select(*[f.name for f in schema.fields]).persist()
    if not path_exists(spark, f"{touched_path}/_SUCCESS"):
        touched = batch.select("customer_id")
        if path_exists(spark, events_path):
            replaced = (merge.read_table(spark, events_path, schema)
                        .join(batch.select("event_id").distinct(), "event_id", "left_semi")
                        .select("customer_id"))
            touched = touched.unionByName(replaced)
        touched.distinct().write.mode("overwrite").parquet(touched_path)
    touched = spark.read.schema("customer_id string").parquet(touched_path)
    merge.upsert(spark, batch, events_path, schema, buckets=buckets)
    events = merge.read_table(spark, events_path, schema).join(touched, "customer_id", "left_semi")
    merge.replace_keys(spark, rollup.build(events), touched, rollup_path, rollup.schema, "customer_id",
                       buckets=buckets)
    batch.unpersist()


def run_rollup_stream(spark: SparkSession, source: DataFrame, events_path: str, rollup_path: str,
                      checkpoint: str, rollup: Rollup = REPAYMENTS, buckets: int = merge.BUCKETS) -> None:
    """Drain ``source`` (a streaming DataFrame of the rollup's events) into the rollup table.

    ``buckets`` must stay the same for the life of the two stored tables.
    """
    def apply(batch: DataFrame, number: int) -> None:
        apply_batch(spark, batch, events_path, rollup_path, f"{checkpoint}/touched/{number}", rollup, buckets)

    query = (source.writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_rollup(spark: SparkSession, rollup_path: str, rollup: Rollup = REPAYMENTS) -> DataFrame:
    return merge.read_table(spark, rollup_path, rollup.schema)


def raw_stream(spark: SparkSession, folder: str, table: str,
               max_files_per_trigger: int | None = None, shared: bool = True) -> DataFrame:
    """Stream of a raw table's Parquet files.

    With ``shared`` the folder holds several tables and only ``<table>.parquet``
    is read; otherwise every file of the folder belongs to the table.
    """
    columns = [f.name for f in S.raw_schema(table).fields]
    if shared:
        return stream_table(spark, folder, table, S.raw_schema(table), max_files_per_trigger).select(*columns)
    reader = spark.readStream.schema(S.raw_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder).select(*columns)
