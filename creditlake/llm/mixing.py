"""Source mixing by entropy balancing.

Each source is to supply a target number of words. Among all document rates that
meet the targets, the ones closest to a single copy of every document (least
relative entropy, a document weighing its own words plus those of a mean document
of its source) are exponentially tilted::

    rate = min(most, exp(multiplier[source] * size / (size + mean size)))

One multiplier per source solves the convex dual. Its gradient and curvature are
sums over all documents; Spark computes them in every Newton step from a table of
how often each size occurs in each source. The rates are then rounded into whole
copies in groups of about a thousand documents, each of which keeps its own sum.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm.storage import small_table, stored
from creditlake.session import ship_package

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: Documents of a group, the smallest, that exchange copies at the end.
EXCHANGED = 128
#: No source and no document supplies more than so many times its size.
MOST_COPIES = 3
#: Newton steps end at this relative error of every source's words.
TOLERANCE, NEWTON_STEPS = 1e-9, 100
#: Documents that are rounded together.
GROUP_DOCUMENTS = 1_000


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def shared_targets(sizes: list[int], weights: list[float], most: float = MOST_COPIES) -> list[float]:
    """Targets that share out the sum of all sizes by weight, none above ``most`` times its source's size.

    What a full source cannot take is shared again by weight among the others.
    """
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] > most * sizes[i]}
        for i in full or free:
            targets[i] = float(most * sizes[i]) if full else unit * weights[i]
        left -= sum(targets[i] for i in full)
        free = free - full if full else set()
    return targets


@dataclass
class _Dual:
    """Search for one source's multiplier: the words it supplies grow with it."""

    source: str | None
    words: int
    documents: int
    target: float
    multiplier: float = 0.0
    low: float = -math.inf
    high: float = math.inf
    done: bool = False

    def step(self, supplied: float, slope: float) -> None:
        gap = self.target - supplied
        if abs(gap) <= TOLERANCE * max(self.target, 1.0):
            self.done = True
            return
        if gap > 0:
            self.low = self.multiplier
        else:
            self.high = self.multiplier
        newton = self.multiplier + gap / slope if slope > 0 else math.inf
        if self.low < newton < self.high and abs(newton - self.multiplier) <= 8:
            self.multiplier = newton
        elif math.isinf(self.low) or math.isinf(self.high):
            self.multiplier += math.copysign(4.0, gap)
        else:
            self.multiplier = (self.low + self.high) / 2


def solve_multipliers(histogram: DataFrame, duals: list[_Dual], most: float) -> None:
    """Newton steps for all sources at once over ``histogram`` (source, size, documents)."""
    spark = histogram.sparkSession
    for _ in range(NEWTON_STEPS):
        open_ones = [d for d in duals if not d.done]
        if not open_ones:
            return
        now = small_table(spark, [(d.source, d.multiplier, d.words / d.documents) for d in open_ones],
                          "s string, multiplier double, mean double")
        share = F.col("size") / (F.col("size") + F.col("mean"))
        rate = F.exp(F.col("multiplier") * share)
        words = F.col("size") * F.col("documents")
        sums = (histogram.join(F.broadcast(now), F.col("source").eqNullSafe(F.col("s"))).groupBy("s")
                .agg(F.sum(words * F.least(rate, F.lit(float(most)))).alias("supplied"),
                     F.sum(F.when(rate < most, words * share * rate).otherwise(0.0)).alias("slope")).collect())
        found = {row.s: row for row in sums}
        for d in open_ones:
            d.step(found[d.source].supplied, found[d.source].slope)


def round_rates(group: pd.DataFrame, most: int) -> np.ndarray:
    """Whole copies for the documents of one group, whose words add up to about the group's rates.

    Starts from a fixed pseudo-random rounding, then gives or takes one copy of
    the largest documents that still fit into the difference. In a group of few documents that can
    leave much, so the smallest ones then exchange copies, between none and the most allowed, while that helps.
    """
    size, rate = group["size"].to_numpy(np.int64), np.minimum(group["rate"].to_numpy(float), most)
    low = np.floor(rate)
    extra = group["dice"].to_numpy(float) < rate - low
    gap = float((size * (rate - low - extra)).sum())
    for i in np.lexsort((group["dice"], -size)):
        if size[i] and rate[i] > low[i] and not extra[i] and size[i] / 2 <= gap:
            extra[i], gap = True, gap - size[i]
        elif size[i] and extra[i] and size[i] / 2 <= -gap:
            extra[i], gap = False, gap + size[i]
    copies = (low + extra).astype(np.int64)
    # One copy more of one document and one less of another, either of which may be none (the last place).
    some = np.append(np.argsort(np.where(size > 0, size, size.max(initial=0) + 1), kind="stable")[:EXCHANGED], len(size))
    sizes, held = np.append(size, 0)[some], np.append(copies, 0)[some]
    while True:
        more = np.where(held[:-1] < most, sizes[:-1], 0)
        less = np.where(held[:-1] > 0, sizes[:-1], 0)
        rest = np.abs(gap - (np.append(more, 0)[:, None] - np.append(less, 0)))
        i, j = np.unravel_index(rest.argmin(), rest.shape)
        if rest[i, j] > abs(gap) - 0.5:
            break
        gap -= np.append(more, 0)[i] - np.append(less, 0)[j]
        held[i] += i < len(more) and more[i] > 0
        held[j] -= j < len(less) and less[j] > 0
    copies[some[:-1]] = held[:-1]
    return copies


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Per document: its id, ``source``, ``size``, ``source_size``, ``target`` of its source, ``rate`` and ``copies``.

    Sources are ordered by name with null, a source like any other, at the end;
    the n-th gets the n-th of ``weights``, which repeat. A null or blank text has
    size 0 and one copy. Rows that share an id are separate documents. An empty
    table gives an empty result. The driver holds one row per source.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sized = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                               word_count(F.col(text_col)).alias("size")), "sizes")
    histogram = stored(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("documents")), "size-counts")
    sources = (histogram.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("words"),
                                               F.sum("documents").alias("documents"))
               .orderBy(F.col("source").asc_nulls_last()).collect())
    targets = shared_targets([s.words for s in sources], [weights[i % len(weights)] for i in range(len(sources))], most)
    duals = [_Dual(s.source, s.words, s.documents, t) for s, t in zip(sources, targets, strict=True)]
    for d in duals:
        # A source without words, or one that gives all it may, needs no search.
        d.done = not d.words or d.target >= most * d.words * (1 - TOLERANCE)
        d.multiplier = math.inf if d.words and d.done else 0.0
    solve_multipliers(histogram, duals, most)

    table = small_table(
        spark, [(d.source, d.words, d.target, d.multiplier, d.words / d.documents, -(-d.documents // GROUP_DOCUMENTS)) for d in duals],
        "s string, source_size long, target double, multiplier double, mean double, groups long")
    tilted = F.least(F.exp(F.col("multiplier") * F.col("size") / (F.col("size") + F.col("mean"))), F.lit(float(most)))
    dice = F.pmod(F.xxhash64("id", F.lit("copies")), F.lit(1 << 40)) / float(1 << 40)
    rated = (sized.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("s"))).drop("s")
             .withColumn("rate", F.when(F.col("size") == 0, 1.0).otherwise(tilted)).withColumn("dice", dice)
             .withColumn("part", F.pmod(F.xxhash64("id"), F.col("groups"))))

    def rounded(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["id", "size"], kind="stable")
        group["copies"] = round_rates(group, most)
        return group[["id", "source", "size", "source_size", "target", "rate", "copies"]]

    schema = (f"id {dict(sized.dtypes)['id']}, source string, size long, source_size long, target double, "
              "rate double, copies long")
    return rated.groupBy("source", "part").applyInPandas(rounded, schema).withColumnRenamed("id", id_col)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all documents takes."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("size") * F.col("copies")).alias("taken"), "copies", "rate")
