"""Removal of repeated runs of lines, in DataFrame functions only.

A *stretch* begins at a line and takes in the lines after it, or those before it,
until it holds ``MIN_CHARS`` characters, so a long line is a stretch of its own and
short lines count only together with their neighbours. A line is deleted when a
stretch that holds it occurred before, in an earlier document or further up in the
same one.

Winnowing keeps the work small: the lowest line hash of a stretch is its
fingerprint, equal stretches have equal fingerprints, and only lines whose hash is
the minimum of some stretch are counted. Where a fingerprint repeats, the matching
positions are joined and whole stretches are compared. The stretches down from and
up from each line of a repeated run cover all of it, to its first and last line, so
matches need not be extended line by line.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm.storage import stored

#: Characters from which a stretch of lines is long enough to count as a repeat.
MIN_CHARS = 40


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it within functions on arrays."""
    return F.get(F.transform(F.array(value), use), 0)


def stretches(lines: Column, least: int = MIN_CHARS) -> Column:
    """All stretches of an array of lines.

    Each has ``at`` (its first line, from 0), ``n`` (characters), ``size`` (lines),
    ``print`` (fingerprint) and ``whole`` (hash of all its lines).

    White space at the ends of a line is ignored, and blank lines count as lines
    without characters. A stretch spans at most ``2 * least`` lines, blank ones
    included; where a text ends before ``least`` characters there is none.
    """
    def line(text: Column) -> Column:
        return bound(F.trim(text), lambda x: F.struct(F.length(x).alias("n"), F.xxhash64(x).alias("h")))

    def found(rows: Column, seed: int) -> Column:
        return F.filter(F.transform(rows, lambda row, at: stretch(rows, row, at, seed)), lambda x: x["n"] >= least)

    def stretch(rows: Column, row: Column, at: Column, seed: int) -> Column:
        alone = _stretch(at, row["n"], F.lit(1), row["h"], F.xxhash64(row["h"]))
        start = _stretch(at, F.lit(0), F.lit(0), F.lit(None).cast("long"), F.lit(seed).cast("long"))
        # Blank lines are too common for a fingerprint.
        more = F.aggregate(F.slice(rows, at + 1, 2 * least), start, lambda s, x: F.when(s["n"] >= least, s).otherwise(
            _stretch(at, s["n"] + x["n"], s["size"] + 1, F.least(s["print"], F.when(x["n"] > 0, x["h"])),
                     F.xxhash64(s["whole"], x["h"]))))
        return F.when(row["n"] >= least, alone).otherwise(more)

    def upward(rows: Column) -> Column:
        # A line that is long enough is the same stretch in both directions.
        return F.transform(F.filter(found(F.reverse(rows), 19), lambda x: x["size"] > 1), lambda x: _stretch(
            F.size(rows) - x["at"] - x["size"], x["n"], x["size"], x["print"], x["whole"]))

    return bound(F.transform(lines, line), lambda rows: F.concat(found(rows, 17), upward(rows)))


def _stretch(at: Column, n: Column, size: Column, print_: Column, whole: Column) -> Column:
    return F.struct(at.alias("at"), n.alias("n"), size.alias("size"), print_.alias("print"), whole.alias("whole"))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          least: int = MIN_CHARS) -> DataFrame:
    """Per document: ``kept_text``, ``n_lines`` and ``removed``, the numbers (from 0) of its deleted lines.

    Documents are ordered by id, and the first occurrence of a stretch stays. A
    null text stays null, with no lines; an empty one has a single empty line.
    Ids must be unique. Other columns are ignored; an empty table gives an empty
    result.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    split = F.split("text", "\n")
    found = stored(docs.where("text is not null").select("id", F.explode(stretches(split, least)).alias("s"))
                   .select("id", "s.*"), "stretches")
    repeated = found.groupBy("print").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("print")
    matched = stored(found.join(repeated, "print", "left_semi"), "matches")
    first = matched.groupBy("whole").agg(F.min(F.struct("id", "at")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = (matched.join(first.drop("n"), "whole").where(F.struct("id", "at") > F.col("first"))
             .groupBy("id").agg(F.collect_list(F.sequence("at", F.col("at") + F.col("size") - 1)).alias("runs")))
    removed = later.select("id", F.array_sort(F.array_distinct(F.flatten("runs"))).alias("removed"))
    none = F.expr("cast(array() as array<int>)")
    gone = docs.join(removed, "id", "left").withColumn("removed", F.coalesce("removed", none))
    left = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), "removed")
    kept = F.when(F.size("removed") == 0, F.col("text")).otherwise(
        bound(split, lambda lines: F.array_join(F.transform(left, lambda at: F.get(lines, at)), "\n")))
    return gone.select(F.col("id").alias(id_col), kept.alias("kept_text"),
                       F.coalesce(F.size(split), F.lit(0)).alias("n_lines"), "removed")


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which lines of each document repeat earlier ones, and a digest of the text without them."""
    found = remove_repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", "n_lines", F.size("removed").alias("n_removed"), "removed",
                        F.length("kept_text").alias("kept_chars"), F.sha2("kept_text", 256).alias("kept_sha256"))
