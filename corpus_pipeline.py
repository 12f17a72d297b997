"""From raw documents to token files for training.

Each stage gets all that the one before kept and returns the columns of
``documents``; the last one returns what was written. Between stages the documents
are stored, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm.decontamination import find_leaks
from creditlake.llm.mixing import mix_sources
from creditlake.llm.near_duplicates import near_duplicate_classes
from creditlake.llm.storage import stored
from creditlake.llm.token_files import read_token_files, tokenizer_file, write_token_files
from creditlake.llm.toxicity import TOXIC_FROM, learn_toxicity, score_toxicity


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the listed ids."""
    return docs.join(ids.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose most toxic window stays below the threshold."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return score_toxicity(docs, learn_toxicity(docs, labels)).where(F.col("score") < TOXIC_FROM).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the lowest id of each class of near duplicates."""
    return without(docs, near_duplicate_classes(docs).where("doc_id <> class_id"))


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without(docs, find_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it; equal rows add up."""
    halves = [F.hex(F.xxhash64(F.lit(half), *docs.columns)) for half in (1, 2)]
    rows = docs.select(F.concat_ws("-", *halves).alias("_row"), F.struct("*").alias("_document"))
    copies = (mix_sources(rows.select("_row", "_document.*"), "_row").where("copies > 0")
              .groupBy("_row").agg(F.sum("copies").alias("_copies")))
    return (rows.groupBy("_row").agg(F.first("_document").alias("_document")).join(copies.hint("shuffle_hash"), "_row")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).select("_document.*"))


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of the mix, read back: one row per document written."""
    return read_token_files(write_token_files(docs, tokenizer_file()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_leaks),
    ("source mix", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
