"""Topic files: JSON-lines event files, one folder per topic.

A topic folder only ever gains new immutable files, which is what Spark's
file stream source tracks; a file is never appended to after it lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.sources import schemas as S
from creditlake.sources.tables import path_exists, stream_table

# ISO text with six fraction digits and no zone, as topic files carry it.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def topic_file_stream(spark: SparkSession, topic_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of a topic folder's lines: (file_name, line)."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(topic_dir).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))


def read_topic(spark: SparkSession, topic_dir: str) -> DataFrame:
    """Batch read of a topic folder: (file_name, line) of every non-blank line.

    A missing folder is an empty topic, not an error.
    """
    schema = "file_name string, line string"
    if not path_exists(spark, topic_dir):
        return spark.createDataFrame([], schema)
    lines = spark.read.text(topic_dir).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))
    return lines.where(F.length(F.regexp_replace("line", r"(?U)^\s+|\s+$", "")) > 0)


def topic_lines_stream(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    """Stream of a landed-lines table (one row per physical line), one topic."""
    stream = stream_table(spark, tables_dir, "topic_lines", S.TOPIC_LINES_SCHEMA)
    return stream.where(F.col("topic") == topic)


def event_lines(events: DataFrame) -> DataFrame:
    """(event_id, line): each row as one JSON object, raw-table partitions left out."""
    payload = [c for c in events.columns if c not in ("year", "month")]
    line = F.to_json(F.struct(*payload), {"timestampNTZFormat": TIMESTAMP_FORMAT,
                                          "timestampFormat": TIMESTAMP_FORMAT})
    return events.select("event_id", line.alias("line"))


def write_topic(events: DataFrame, topic_dir: str) -> DataFrame:
    """Publish rows as new JSON-lines files under ``topic_dir``; returns the lines.

    Each write adds new part files; existing files are never rewritten.
    """
    lines = event_lines(events)
    lines.select("line").write.mode("append").text(topic_dir)
    return lines
