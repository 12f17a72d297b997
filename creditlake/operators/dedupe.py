"""Event deduplication.

Topics re-deliver events, and repayments restate an event with a later
timestamp when a payment is corrected.  An event is identified by its exact
``event_id`` text; its kept version is the row with the greatest timestamp
(rows equal in ``event_id`` and ``timestamp`` are copies of one another).

Every job downstream of the raw tables reads deduplicated events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_events(raw: DataFrame, key: str = "event_id",
                  order: str = "timestamp") -> DataFrame:
    """One row per ``key``: the version with the greatest ``order`` value.

    A single shuffle on the event key; copies of one event are few, so no
    group is large even when one borrower owns a large share of events.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return (raw.withColumn("_version", F.row_number().over(w))
            .where(F.col("_version") == 1)
            .drop("_version"))


def event_versions(raw: DataFrame, table_name: str) -> DataFrame:
    """Per event: how many stored rows carry it and the kept row's timestamp."""
    return (raw.groupBy("event_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.max("timestamp").alias("kept_timestamp"))
            .select(F.lit(table_name).alias("table_name"), "event_id",
                    "copies", "kept_timestamp"))


def dedupe_summary(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """``event_versions`` of every raw table, stacked."""
    parts = [event_versions(df, name) for name, df in raw_tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
