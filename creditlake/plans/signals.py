"""Cash-flow signal jobs: streamed alerts, and a test of how early signals warn."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from creditlake.operators import signals
from creditlake.plans import streaming, warehouse as WH
from creditlake.sources import schemas as S
from creditlake.streaming import rollup

#: Late payments after earlier snapshots are known by now.
OUTCOMES_KNOWN = datetime(2026, 4, 1)


def warning_lead_times(spark: SparkSession, tables_dir: str, before: datetime = OUTCOMES_KNOWN) -> DataFrame:
    """How often, and how soon, a late payment follows each cash-flow signal."""
    kept = WH.deduped_tables(spark, tables_dir)
    return signals.lead_times(kept[S.SIGNALS], kept[S.REPAYMENTS], before)


def cash_flow_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts after the whole stream of snapshots, kept current batch by batch."""
    return streaming.stream_rollup(spark, tables_dir, rollup.ALERTS)
