"""The nightly run: land what is pending, refresh the mart and report the borrowers concerned."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.operators import merge, reports
from creditlake.operators.living_mart import START, LivingMart
from creditlake.session import dataset_root
from creditlake.sources import schemas as S
from creditlake.sources import tables as T
from creditlake.streaming.landing import LANDING, SEED, LandingStore

REPORT = ("customer_id string, new_customer boolean, events_landed long, was_delinquent int, is_delinquent int, "
          "max_dpd long, risk_adjusted_return double")


class NightlyStore:
    """Lasting raw tables and the mart over them."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = merge.BUCKETS):
        self.spark, self.root = spark, root
        self.landing, self.mart = LandingStore(spark, f"{root}/landing"), LivingMart(spark, f"{root}/living", buckets)

    def start(self, raw: dict[str, DataFrame]) -> None:
        """Begin with existing raw tables."""
        self.landing.seed(raw)
        self.mart.start(raw)

    def run(self, lines: DataFrame) -> DataFrame:
        """Land a stream's new lines, refresh the mart, and report each mart customer named in a landed line.

        What an earlier run landed without finishing its refresh is refreshed and reported too, as are lines
        that landed from the quarantine since. A run that finds no new lines changes nothing and reports no one.
        """
        self.landing.land(lines)
        finished = f"{self.root}/finished"
        done, replayed = START, SEED
        if T.path_exists(self.spark, finished):
            runs = self.spark.read.schema("version long, replay long").parquet(finished)
            done, replayed = runs.agg(F.max("version"), F.coalesce(F.min("replay"), F.lit(SEED))).first()
        version, replay = self.landing.landed_lines().agg(F.max(LANDING), F.least(F.min(LANDING), F.lit(SEED))).first()
        if version is None or version <= done:
            return self.spark.createDataFrame([], REPORT)
        new = (F.col(LANDING) > done) | F.col(LANDING).between(replay, replayed - 1)
        fresh = {t: self.landing.raw(t).where(new).drop(LANDING) for t in S.RAW_TABLES}
        self.mart.refresh(fresh, version)
        T.save_table(self._report(fresh, version), f"{self.root}/reports/{version}")
        T.save_table(reports.portfolio_summary(self.mart.read()), f"{self.root}/summaries/{version}")
        self.spark.range(1).select(F.lit(version).cast("long").alias("version"), F.lit(replay).cast("long").alias("replay")).write.mode("append").parquet(finished)
        return T.load_table(self.spark, f"{self.root}/reports/{version}")

    def _report(self, fresh: dict[str, DataFrame], version: int) -> DataFrame:
        named = reduce(DataFrame.unionByName, [rows.select("customer_id") for rows in fresh.values()])
        landed = named.groupBy("customer_id").agg(F.count(F.lit(1)).alias("events_landed"))
        before = self.mart.read(before=version).select("customer_id", F.col("is_delinquent").alias("was_delinquent"))
        now = self.mart.read().select("customer_id", "is_delinquent", "max_dpd", "risk_adjusted_return")
        return landed.join(now, "customer_id").join(before, "customer_id", "left").select(
            "customer_id", F.col("was_delinquent").isNull().alias("new_customer"), "events_landed", "was_delinquent",
            "is_delinquent", "max_dpd", "risk_adjusted_return")


def nightly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nightly run over the folder's raw tables and pending topic lines, in a store of its own."""
    raw = T.read_raw_tables(spark, tables_dir)
    root = f"{dataset_root(spark, tables_dir, 'nightly')}/run-{uuid.uuid4().hex}"
    store = NightlyStore(spark, root, merge.buckets_for(raw[S.REPAYMENTS].count()))
    store.start(raw)
    return store.run(T.stream_table(spark, tables_dir, "topic_lines", S.TOPIC_LINES_SCHEMA))
