"""Landing jobs: topic lines to partitioned raw tables, exactly once.

Two streaming queries read the same source: one appends the valid events to
the raw table (partitioned by ``year`` and ``month``), the other appends the
rejected lines with their reasons to the quarantine table.  Both write with
Spark's file sink, whose commit log makes each micro-batch land exactly once;
a restart with the same checkpoints resumes after the last committed batch,
and a newly arrived file adds only its own lines.  Readers read the table
folders with ``spark.read.parquet``, which honours the commit log.

``LandingStore`` keeps the raw tables of all topics over many runs, with a ledger
of every file taken in. One query reads all topics and continues from its last position.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlake.operators import events as E
from creditlake.sources import schemas as S
from creditlake.sources.tables import path_exists


@dataclass
class LandingPaths:
    raw: str
    quarantine: str
    checkpoints: str


def land_stream(lines: DataFrame, topic: str, paths: LandingPaths,
                available_now: bool = True) -> None:
    """Run the landing of a streaming DataFrame of lines (needs a ``line`` column)."""
    judged = E.judge_lines(lines, topic)
    landed = E.landed_rows(judged, topic)
    provenance = [c for c in ("line_id", "file_name", "line_no") if c in lines.columns]
    rejected = (judged.where(~F.col("valid"))
                .select(F.lit(topic).alias("topic"), *provenance, "line", "reasons"))
    queries = []
    for name, df, path, parts in (("landed", landed, paths.raw, ["year", "month"]),
                                  ("rejected", rejected, paths.quarantine, None)):
        writer = (df.writeStream.format("parquet")
                  .option("checkpointLocation", f"{paths.checkpoints}/{name}")
                  .outputMode("append"))
        if parts:
            writer = writer.partitionBy(*parts)
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start(path))
    for q in queries:
        q.awaitTermination()


def read_landed(spark: SparkSession, paths: LandingPaths, topic: str) -> DataFrame:
    """The raw table as landed so far, in raw-table column order."""
    return spark.read.schema(S.raw_schema(topic)).parquet(paths.raw).select(
        *[f.name for f in S.raw_schema(topic).fields])


def read_quarantine(spark: SparkSession, paths: LandingPaths) -> DataFrame:
    return spark.read.parquet(paths.quarantine)


# --- a lasting store ------------------------------------------------------------------

#: Number of the micro-batch that landed a row, which is also a partition of every table.
LANDING = "landing"
#: Landing of the rows that a store starts with.
SEED = -1
#: Lines landed from the quarantine count down from here, one landing per replay.
FIRST_REPLAY = SEED - 1


@dataclass(frozen=True)
class LandingStore:
    """Raw tables, quarantine and ledger that successive runs add to.

    A micro-batch is judged and stored first, with the ids and times it gives to incomplete events. The
    tables are then written from that copy, each in partitions of the batch's own, so a batch
    that failed half-way and runs again replaces its rows instead of adding them twice.
    """

    spark: SparkSession
    root: str

    def seed(self, raw: dict[str, DataFrame]) -> None:
        """Put existing raw tables into an empty store."""
        for topic, rows in raw.items():
            self._write(rows, f"raw/{topic}", SEED, ["year", "month"])

    def land(self, lines: DataFrame) -> None:
        """Take in all new lines of a stream with ``topic``, ``file_name``, ``line_no``, ``line_id`` and ``line``.

        Lines of other topics are left out. Without new lines the tables stay as they are. A run that
        failed and starts again keeps its number.
        """
        run = 1 + self._read("runs", T.StructType.fromDDL("run int")).count()
        query = (lines.where(F.col("topic").isin(*S.RAW_TABLES)).writeStream
                 .foreachBatch(lambda batch, number: self.land_batch(batch, number, run))
                 .option("checkpointLocation", f"{self.root}/position").trigger(availableNow=True).start())
        query.awaitTermination()
        self.spark.range(1).select(F.lit(run).alias("run")).write.mode("append").parquet(f"{self.root}/runs")

    def land_batch(self, batch: DataFrame, number: int, run: int) -> None:
        judged = f"{self.root}/judged/{number}"
        if not path_exists(self.spark, f"{judged}/_SUCCESS"):
            blank = batch.where(F.length(E.trimmed(F.coalesce("line", F.lit("")))) == 0)
            (E.judge_lines(batch).unionByName(blank, allowMissingColumns=True)
             .withColumns({"run": F.lit(run), "new_id": F.expr("uuid()"), "landed_at": F.localtimestamp()})
             .write.mode("overwrite").parquet(judged))
        rows = self.spark.read.parquet(judged)
        for topic in S.RAW_TABLES:
            landed = E.landed_rows(rows.where(F.col("topic") == topic), topic, F.col("new_id"), F.col("landed_at"))
            self._write(landed, f"raw/{topic}", number, ["year", "month"])
        self._write(rows.where(~F.col("valid")).select("topic", "file_name", "line_no", "line_id", "line", "reasons"),
                    "quarantine", number)
        self._write(rows.groupBy("topic", "file_name", "run").agg(
            F.count(F.lit(1)).alias("lines"), F.count_if(F.col("valid").isNull()).alias("blank"),
            F.count_if(~F.col("valid")).alias("quarantined"), F.count_if("valid").alias("landed")), "ledger", number)

    def replay(self) -> DataFrame:
        """Mend miswritten values in the quarantine, land what is valid then, and report every line that waited.

        Lines that still fail stay in the quarantine as they came, with the reasons that are left. The mended
        lines are stored first and everything is written from that copy, so a replay that failed
        half-way and starts again lands each line once.
        """
        number = self._read("replays", T.StructType.fromDDL("replay int")).count()
        landing, mended = FIRST_REPLAY - number, f"{self.root}/mended/{number}"
        if not path_exists(self.spark, f"{mended}/_SUCCESS"):
            (E.judge_lines(self.quarantine(), mend=True)
             .withColumns({"new_id": F.expr("uuid()"), "landed_at": F.localtimestamp()})
             .write.mode("overwrite").parquet(mended))
        rows = self.spark.read.parquet(mended)
        for topic in S.RAW_TABLES:
            landed = E.landed_rows(rows.where(F.col("topic") == topic), topic, F.col("new_id"), F.col("landed_at"))
            self._write(landed, f"raw/{topic}", landing, ["year", "month"])
        # Landed lines stay without reasons: a landing whose lines all went would not be overwritten.
        self._write(rows.select("topic", "file_name", "line_no", "line_id", "line", "reasons", LANDING),
                    "quarantine", F.col(LANDING))
        self._write(rows.where("valid").groupBy("topic", "file_name").agg(F.count(F.lit(1)).alias("landed")).select(
            "topic", "file_name", F.lit(None).cast("int").alias("run"), F.lit(0).cast("long").alias("lines"),
            F.lit(0).cast("long").alias("blank"), (-F.col("landed")).alias("quarantined"), "landed"), "ledger", landing)
        self.spark.range(1).select(F.lit(number).alias("replay")).write.mode("append").parquet(f"{self.root}/replays")
        return rows.select("line_id", "topic", F.col("valid").alias("landed"), F.col("reasons").alias("reasons_left"))

    def _write(self, rows: DataFrame, table: str, landing: int | Column, partitions: list[str] | None = None) -> None:
        parts = [*(partitions or []), LANDING]
        (rows.withColumn(LANDING, F.lit(landing)).hint("rebalance", *parts).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(f"{self.root}/{table}"))

    def _read(self, table: str, schema: T.StructType) -> DataFrame:
        if not path_exists(self.spark, f"{self.root}/{table}"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{table}").select(*schema.names)

    def raw(self, topic: str) -> DataFrame:
        """The raw table of a topic, with the ``landing`` that brought each row."""
        return self._read(f"raw/{topic}", T.StructType([*S.raw_schema(topic).fields, T.StructField(LANDING, T.LongType())]))

    def quarantine(self) -> DataFrame:
        """Rejected lines with the reasons that keep them out."""
        return self._read("quarantine", T.StructType.fromDDL(
            "topic string, file_name string, line_no int, line_id long, line string, reasons array<string>, landing long")
            ).where(F.size("reasons") > 0)

    def landed_lines(self) -> DataFrame:
        """What each landing took from each file."""
        return self._read("ledger", T.StructType.fromDDL(
            "topic string, file_name string, run int, lines long, blank long, quarantined long, landed long, landing long"))

    def ledger(self) -> DataFrame:
        """One row per file: the run that first took it in, and what became of its lines."""
        return self.landed_lines().groupBy("topic", "file_name").agg(
            F.min("run").alias("run"), *[F.sum(c).alias(c) for c in ("lines", "blank", "quarantined", "landed")])
