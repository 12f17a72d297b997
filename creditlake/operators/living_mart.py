"""A borrower mart that is kept current by the customers that new events touch.

Events are stored by customer, so a refresh reads the buckets of the touched customers and no others, and it
appends their new mart rows. No stored file is rewritten. When a later version moves an event to
another customer, the earlier one gets a mark that ends the event there, and both are refreshed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.operators import versions as V
from creditlake.operators import warehouse as W
from creditlake.sources import schemas as S
from creditlake.sources import tables as T

#: The version that a store starts from.
START = -1


@dataclass(frozen=True)
class LivingMart:
    """Location of the events and of the mart, and the number of buckets they were created with."""

    spark: SparkSession
    root: str
    buckets: int

    def events(self, table: str) -> DataFrame:
        return V.read_versions(self.spark, f"{self.root}/events/{table}", S.raw_schema(table))

    def read(self, before: int | None = None) -> DataFrame:
        """The current mart, or the one before a version."""
        schema = T.load_table(self.spark, f"{self.root}/layout").schema
        rows = V.read_versions(self.spark, f"{self.root}/mart", schema)
        return V.latest(rows if before is None else rows.where(F.col(V.VERSION) < before), ["customer_id"])

    def start(self, raw: dict[str, DataFrame]) -> None:
        """Store all events so far and the mart over them."""
        for table, rows in raw.items():
            self._add(table, rows, None, START)
        mart = self._mart(None)
        T.save_table(mart.limit(0).coalesce(1), f"{self.root}/layout")
        V.append(mart, f"{self.root}/mart", "customer_id", START, self.buckets)

    def refresh(self, increment: dict[str, DataFrame], version: int) -> DataFrame:
        """Add events and recompute the mart of every customer they touch; returns these customers.

        Running a version again after a failure gives the same mart.
        """
        stored = {table: self._stored_versions(table, rows) for table, rows in increment.items()}
        everyone = [df.select("customer_id") for df in (*stored.values(), *increment.values())]
        path = f"{self.root}/touched/{version}"
        T.save_table(reduce(DataFrame.unionByName, everyone).distinct(), path)
        touched = T.load_table(self.spark, path)
        for table, rows in increment.items():
            self._add(table, rows, stored[table], version)
        fresh = self._mart(touched)
        gone = touched.join(fresh.select("customer_id"), "customer_id", "left_anti").withColumn(V.GONE, F.lit(True))
        V.append(fresh.withColumn(V.GONE, F.lit(False)).unionByName(gone, allowMissingColumns=True),
                 f"{self.root}/mart", "customer_id", version, self.buckets)
        return touched

    def _stored_versions(self, table: str, rows: DataFrame) -> DataFrame:
        """Customer and time of the stored versions of the given events; only these three columns are read."""
        return (self.events(table).where(~F.col(V.GONE)).select("event_id", "timestamp", "customer_id")
                .join(rows.select("event_id").distinct(), "event_id", "left_semi"))

    def _add(self, table: str, rows: DataFrame, stored: DataFrame | None, version: int) -> None:
        known = rows.select("event_id", "timestamp", "customer_id")
        known = known if stored is None else known.unionByName(stored)
        last = known.groupBy("event_id").agg(F.max(F.struct("timestamp", "customer_id")).alias("last"))
        moved = (known.select("event_id", "customer_id").distinct().join(last, "event_id")
                 .where("customer_id <> last.customer_id")
                 .select("event_id", "customer_id", F.col("last.timestamp").alias("timestamp"), F.lit(True).alias(V.GONE)))
        V.append(rows.withColumn(V.GONE, F.lit(False)).unionByName(moved, allowMissingColumns=True),
                 f"{self.root}/events/{table}", "customer_id", version, self.buckets)

    def _mart(self, customers: DataFrame | None) -> DataFrame:
        def kept(table: str) -> DataFrame:
            rows = self.events(table)
            if customers is not None:
                rows = V.owned_by(rows, customers, "customer_id", self.buckets)
            return V.latest(rows, ["customer_id", "event_id"], "timestamp")
        return W.build_mart(*[kept(table) for table in (S.APPLICATIONS, S.REPAYMENTS, S.SIGNALS)])
