"""Ranked search: the documents that match each item's words best, exactly.

One pass over the texts writes an index with the queried terms of every document.
The index is then searched shard by shard. A shard keeps one posting list per term
with a range-maximum table over the weights in it. A search starts with all the
shard's documents as one interval. The sum of its terms' maxima bounds every score
in an interval, so the interval with the highest bound comes first: it is split at the
document where its heaviest maximum lies, which is scored, and both halves get bounds
of their own. The search ends when no bound reaches the scores already found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm.best import best_rows
from creditlake.llm.storage import stored
from creditlake.llm.words import SpanHasher, text_blocks, word_spans
from creditlake.session import ship_package

#: Documents returned for each item.
TOP = 50
#: Documents searched as one shard.
SHARD = 8192
#: Intervals split at once.
WAVE = 256
#: Low bits of a range maximum that say where it lies; a shard has fewer postings.
PLACE = 26

_INSIDE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

INDEX = pa.schema([("id", pa.int64()), ("size", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])
FOUND = pa.schema([("item", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])


def term_hashes(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Term hashes of a column, block by block, and where each row's terms begin (n + 1, from 0).

    A term is a run of ASCII letters, digits and characters beyond ASCII; the case of A to Z is ignored.
    """
    for _, data, ends in text_blocks(column):
        starts, stops, first = word_spans(_INSIDE[data], ends)
        yield SpanHasher(_LOWER[data])(starts, stops), first


def index_batch(batch: pa.RecordBatch, vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Number of terms of each document, and which terms of the sorted vocabulary it holds how often."""
    row, size = 0, max(len(vocabulary), 1)
    for hashes, first in term_hashes(batch["text"]):
        rows = len(first) - 1
        owner = np.repeat(np.arange(rows), np.diff(first))
        place = np.searchsorted(vocabulary, hashes)
        known = np.append(vocabulary, np.uint64(0))[place] == hashes
        known &= place < len(vocabulary)
        pairs, counts = np.unique(owner[known] * size + place[known], return_counts=True)
        offsets = np.searchsorted(pairs, np.arange(rows + 1) * size).astype(np.int32)
        terms = (pairs % size).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch["id"].slice(row, rows), pa.array(np.diff(first)), pa.ListArray.from_arrays(offsets, terms),
             pa.ListArray.from_arrays(offsets, counts.astype(np.int32))], schema=INDEX)
        row += rows


class Shard:
    """Posting lists of some documents, one after the other, with range maxima over their impacts."""

    def __init__(self, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray, documents: int, vocabulary: int):
        keys = terms * documents + rows
        order = np.argsort(keys)
        self.documents, self.keys = documents, keys[order]
        self.rows, self.impacts = rows[order], impacts[order]
        self.first = np.searchsorted(self.keys, np.arange(vocabulary + 1) * documents)
        levels = [self.impacts << PLACE | np.arange(len(keys))]
        longest = int(np.diff(self.first).max(initial=1))
        for level in range(longest.bit_length() - 1):
            last = levels[-1]
            levels.append(np.concatenate((np.maximum(last[:-(1 << level)], last[1 << level:]), last[-(1 << level):])))
        self.maxima = np.concatenate(levels)
        self.level = np.zeros(longest + 1, np.int64)
        for level in range(1, longest.bit_length()):
            self.level[1 << level:] = level

    def peaks(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Greatest impact, with its place in the low bits, of each run of postings; 0 for an empty run."""
        width = high - low
        level = self.level[width]
        base = level * len(self.keys)
        some = width > 0
        left = self.maxima[np.where(some, base + low, 0)]
        right = self.maxima[np.where(some, base + high - (1 << level), 0)]
        return np.where(some, np.maximum(left, right), 0)

    def search(self, terms: np.ndarray, floor: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the ``count`` best documents that reach ``floor``, and of others tied with the last."""
        terms = terms[self.first[terms] < self.first[terms + 1]]
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(terms):
            return found, scores
        low, high = self.first[terms][None], self.first[terms + 1][None]
        peaks = self.peaks(low, high)
        while True:
            bounds = (peaks >> PLACE).sum(axis=1)
            live = bounds >= floor
            low, high, peaks, bounds = low[live], high[live], peaks[live], bounds[live]
            if not len(bounds):
                return found, scores
            now = np.argpartition(-bounds, WAVE)[:WAVE] if len(bounds) > WAVE else np.arange(len(bounds))
            split = self.rows[peaks[now].max(axis=1) & ((1 << PLACE) - 1)]
            wanted = terms * self.documents + split[:, None]
            cut = np.searchsorted(self.keys, wanted)
            at = np.minimum(cut, len(self.keys) - 1)
            holds = self.keys[at] == wanted
            found = np.append(found, split)
            scores = np.append(scores, (self.impacts[at] * holds).sum(axis=1))
            if len(scores) > count:
                floor = max(floor, int(np.partition(scores, -count)[-count]))
                kept = scores >= floor
                found, scores = found[kept], scores[kept]
            rest = np.ones(len(bounds), bool)
            rest[now] = False
            fresh_low = np.concatenate((low[now], cut + holds))
            fresh_high = np.concatenate((cut, high[now]))
            low, high = np.concatenate((low[rest], fresh_low)), np.concatenate((high[rest], fresh_high))
            peaks = np.concatenate((peaks[rest], self.peaks(fresh_low, fresh_high)))


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all ``documents`` with terms hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(weights: np.ndarray, counts: np.ndarray, sizes: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What each posting adds to a score: its term's weight, less for few occurrences in a long document."""
    length = 50 + 50 * sizes * documents // max(total, 1)
    return weights * (1_000_000_000 * counts // (1000 * counts + 20 * length))


def _best(ids: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:count]
    return ids[order], scores[order]


def search_shards(batches: Iterator[pa.RecordBatch], items: list[tuple[int, np.ndarray]], weights: np.ndarray,
                  documents: int, total: int, count: int) -> Iterator[pa.RecordBatch]:
    """The best documents of all the batches for each item; later shards must beat what earlier ones found."""
    best = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item, _ in items}
    for batch in batches:
        for at in range(0, batch.num_rows, SHARD):
            part = batch.slice(at, SHARD)
            ids, sizes = part["id"].to_numpy(), part["size"].to_numpy()
            terms = part["terms"].flatten().to_numpy().astype(np.int64)
            rows = np.repeat(np.arange(len(ids)), part["terms"].value_lengths().to_numpy())
            counts = part["counts"].flatten().to_numpy().astype(np.int64)
            weight = impacts(weights[terms], counts, sizes[rows], documents, total)
            shard = Shard(rows, terms, weight, len(ids), len(weights))
            for item, wanted in items:
                known, scores = best[item]
                floor = int(scores[-1]) if len(scores) == count else 1
                found, fresh = shard.search(wanted, floor, count)
                best[item] = _best(np.append(known, ids[found]), np.append(scores, fresh), count)
    for item, (ids, scores) in best.items():
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(scores)], schema=FOUND)


def search_documents(items: DataFrame, docs: DataFrame, count: int = TOP, item_id: str = "item_id",
                     item_text: str = "text", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``count`` highest-scoring documents of each item: item id, ``rank``, document id and ``score``.

    Scores are integers and exact; equal ones rank by ascending id, and only those
    above 0 count. The items are a query set that must fit into memory: their terms
    are sent to every task. Rows with the same item id make one item. Null and empty
    texts have no terms. Rows without an id are left out, and repeated rows are
    documents of their own. An empty table on either side gives an empty result, and
    further columns are ignored. A long text is read whole, as one block.
    """
    spark = docs.sparkSession
    ship_package(spark)
    queries = items.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text")).where("id is not null").toArrow()
    held = [hashes[a:b] for hashes, first in term_hashes(queries["text"].combine_chunks()) for a, b in zip(first[:-1], first[1:], strict=True)]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]))
    wanted: dict[int, np.ndarray] = {}
    for item, hashes in zip(queries["id"].to_pylist(), held, strict=True):
        wanted[item] = np.union1d(wanted.get(item, np.zeros(0, np.int64)), np.searchsorted(vocabulary, hashes))

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).where("id is not null")
    shared = spark.sparkContext.broadcast(vocabulary)
    index = stored(rows.mapInArrow(lambda batches: (found for batch in batches for found in index_batch(batch, shared.value)),
                                   "id long, size long, terms array<int>, counts array<int>"), "terms")
    documents, total = index.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    weights = np.full(len(vocabulary), term_weight(documents, 0))
    for term, holding in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = term_weight(documents, holding)

    plan = spark.sparkContext.broadcast((list(wanted.items()), weights))
    found = index.mapInArrow(lambda batches: search_shards(batches, *plan.value, documents, total, count),
                             "item long, id long, score long")
    best = best_rows(found, "item", "id", [F.col("score").desc(), F.col("id")], count)
    return best.select(F.col("item").alias(item_id), "rank", F.col("id").alias(id_col), "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return search_documents(spark.read.parquet(f"{tables_dir}/benchmark.parquet"),
                            spark.read.parquet(f"{tables_dir}/documents.parquet"))
