"""Exact search for the vectors with the highest inner products, with a table of pivots.

All vectors are put on one sphere: a further coordinate lifts each one to the length of
the longest. Ranking by inner product is then ranking by angle, and angles obey the
triangle inequality. The angles of every vector to some pivots are computed once and
stored. For a query, the largest difference between its own angle to a pivot and a
vector's is the least angle there can be between them. Candidates are evaluated in the order of
these bounds until none left can reach the best scores found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm.best import best_rows
from creditlake.llm.storage import new_folder, shuffle_partitions, stored
from creditlake.session import ship_package

#: Neighbours returned for each query.
TOP = 5
#: Pivots, and the vectors they are chosen from; the latter also give every query its first scores to beat.
PIVOTS, GUIDES = 24, 1024
#: Queries sent to the tasks at once. Each further block reads the table again.
QUERIES = 16_384
#: Rows and queries compared in one step.
ROWS, STEP = 2048, 1024
#: Vectors in a task at least.
TASK_ROWS = 4096
#: Angles closer than this count as equal, which covers all rounding.
SLACK = 1e-5

FOUND = pa.schema([("query", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])


def whole_units(vector: Column, scale: float = 256.0) -> Column:
    """Each component times ``scale``, rounded down; null if the vector or a component is null or not finite."""
    def finite(x: Column) -> Column:
        return F.coalesce(F.abs(x) < float("inf"), F.lit(False))  # NaN is above infinity
    return F.when(F.forall(vector, finite), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """List column as rows of one array, with zeros behind short lists."""
    lengths = column.value_lengths().to_numpy()
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width), values.dtype)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def lifted(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Vectors with the coordinate that puts them on a sphere of radius 1."""
    scaled = vectors / radius
    return np.column_stack((scaled, np.sqrt(np.maximum(1 - (scaled ** 2).sum(axis=1), 0))))


def angles(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Angle of every unit vector to every pivot."""
    return np.arccos(np.clip(vectors @ pivots.T, -1, 1))


def far_apart(vectors: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the vectors, each the one farthest from those before."""
    chosen = [0] if len(vectors) else []
    nearest = np.full(len(vectors), np.inf)
    while chosen and len(chosen) < count:
        nearest = np.minimum(nearest, angles(vectors, vectors[chosen[-1:]])[:, 0])
        if nearest.max() <= SLACK:
            break
        chosen.append(int(nearest.argmax()))
    return vectors[chosen]


class Searcher:
    """The best scores of a block of queries over all the rows shown to it."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, radius: float, count: int,
                 guides: tuple[np.ndarray, np.ndarray]):
        self.ids, self.radius, self.count = ids, radius, count
        # Products are exact in doubles while they stay below 2 ** 53.
        self.kind = np.float64 if radius ** 2 < 2 ** 53 else np.int64
        self.vectors = vectors.astype(self.kind)
        self.length = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        unit = vectors / np.maximum(self.length, 1)[:, None]
        self.angles = angles(np.column_stack((unit, self.length == 0)), pivots)
        self.best: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(ids)
        self.floor = np.full(len(ids), np.iinfo(np.int64).min)
        if len(guides[0]) > count:
            for at in range(0, len(ids), STEP):
                scores = (self.vectors[at:at + STEP] @ guides[1].astype(self.kind).T).astype(np.int64)
                scores[ids[at:at + STEP, None] == guides[0]] = np.iinfo(np.int64).min
                self.floor[at:at + STEP] = np.partition(scores, -count, axis=1)[:, -count]

    def add(self, ids: np.ndarray, vectors: np.ndarray, angles_to: np.ndarray) -> None:
        """Compare all queries with some rows, given their angles to the pivots."""
        vectors = vectors.astype(self.kind)
        low, high = angles_to.min(axis=0), angles_to.max(axis=0)
        apart = np.maximum(low - self.angles, self.angles - high).max(axis=1)
        near = np.flatnonzero(self.bound(apart, self.length) >= self.floor)
        for at in range(0, len(near), STEP):
            queries = near[at:at + STEP]
            gap = np.zeros((len(queries), len(ids)), np.float32)
            for pivot in range(angles_to.shape[1]):
                own = self.angles[queries, pivot].astype(np.float32)
                np.maximum(gap, np.abs(own[:, None] - angles_to[:, pivot]), out=gap)
            order = np.argsort(gap, axis=1)
            gap = np.take_along_axis(gap, order, axis=1)
            for query, rows, apart in zip(queries, order, gap, strict=True):
                self.visit(query, ids, vectors, rows, self.bound(apart, self.length[query]))

    def bound(self, gap: np.ndarray, length: np.ndarray | float) -> np.ndarray:
        """Highest inner product that vectors at least ``gap`` apart from a query can have."""
        product = np.cos(np.clip(gap.astype(float) - SLACK, 0, np.pi)) * length * self.radius
        return product + np.abs(product) * 1e-12 + 0.5

    def visit(self, query: int, ids: np.ndarray, vectors: np.ndarray, rows: np.ndarray, bounds: np.ndarray) -> None:
        """Score rows in the order of their bounds until the next bound is too low."""
        at, size = 0, 64
        while at < len(rows) and bounds[at] >= self.floor[query]:
            now = rows[at:at + size]
            scores = (vectors[now] @ self.vectors[query]).astype(np.int64)
            good = (scores >= self.floor[query]) & (ids[now] != self.ids[query])
            if good.any():
                known, earlier = self.best[query]
                known, scores = np.append(known, ids[now][good]), np.append(earlier, scores[good])
                order = np.lexsort((known, -scores))[:self.count]
                self.best[query] = known[order], scores[order]
                if len(order) == self.count:
                    self.floor[query] = max(self.floor[query], scores[order[-1]])
            at, size = at + size, size * 4

    def found(self) -> pa.RecordBatch:
        sizes = [len(ids) for ids, _ in self.best]
        ids = np.concatenate([np.zeros(0, np.int64), *(ids for ids, _ in self.best)])
        scores = np.concatenate([np.zeros(0, np.int64), *(scores for _, scores in self.best)])
        return pa.RecordBatch.from_arrays([pa.array(np.repeat(self.ids, np.array(sizes, np.int64))), pa.array(ids), pa.array(scores)], schema=FOUND)


def arrays(rows: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a bounded number of rows."""
    table = rows.select("id", "vector").toArrow()
    return table["id"].to_numpy(), matrix(table["vector"].combine_chunks(), width)


def pivot_table(rows: DataFrame, pivots: np.ndarray, radius: float, width: int) -> DataFrame:
    """``rows`` with each vector's angles to the pivots; those next to the same pivot follow each other."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = angles(lifted(matrix(batch["vector"], width), radius), pivots).astype(np.float32)
            steps = pa.array(np.arange(len(found) + 1, dtype=np.int32) * len(pivots))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["vector"], pa.ListArray.from_arrays(steps, found.ravel()),
                 pa.array(found.argmin(axis=1).astype(np.int32))], names=["id", "vector", "angles", "cell"])
    return rows.mapInArrow(measure, "id long, vector array<long>, angles array<float>, cell int").sortWithinPartitions("cell")


def highest_products(queries: DataFrame, vectors: DataFrame, count: int = TOP, id_col: str = "vec_id",
                     vector_col: str = "embedding") -> DataFrame:
    """The ``count`` vectors with the highest inner product for each query: ``query_id``, ``rank``, id and ``score``.

    Components count in whole 256ths, rounded down, so scores are exact integers (of 64
    bits; longer ones wrap). Equal scores rank by ascending id, and a query never finds
    its own id. Vectors that are null or hold a null, NaN or infinite component take no part, nor do
    rows without an id. A shorter vector counts as if zeros followed. Rows with the same id count
    once, with the greatest vector. An empty table on either side gives an empty result; further
    columns are ignored.

    Queries are read in blocks of about ``QUERIES``, and the results of each block are stored, so memory does not grow with the
    number of queries or vectors.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def clean(df: DataFrame) -> DataFrame:
        units = df.select(F.col(id_col).cast("long").alias("id"), whole_units(F.col(vector_col)).alias("vector"))
        return units.where("id is not null and vector is not null").groupBy("id").agg(F.max("vector").alias("vector"))

    parts = min(shuffle_partitions(spark), vectors.count() // TASK_ROWS + 1)
    rows = stored(clean(vectors).repartition(parts, "id"), "vectors")
    asked = stored(clean(queries), "queries")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    width, radius = rows.unionByName(asked).agg(F.max(F.size("vector")), F.sqrt(F.max(square))).first()
    width, radius = width or 0, max(radius or 0.0, 1.0) * (1 + 1e-12)
    guides = arrays(rows.orderBy(F.xxhash64("id"), "id").limit(GUIDES), width)
    pivots = far_apart(lifted(guides[1], radius), PIVOTS)
    table = stored(pivot_table(rows, pivots, radius, width), "pivots")

    def search(block: DataFrame) -> DataFrame:
        given = spark.sparkContext.broadcast(arrays(block, width))

        def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searcher = Searcher(*given.value, pivots, radius, count, guides)
            for batch in batches:
                for at in range(0, batch.num_rows, ROWS):
                    part = batch.slice(at, ROWS)
                    searcher.add(part["id"].to_numpy(), matrix(part["vector"], width), matrix(part["angles"], len(pivots)))
            yield searcher.found()
        found = table.select("id", "vector", "angles").mapInArrow(visit, "query long, id long, score long")
        return best_rows(found, "query", "id", [F.col("score").desc(), F.col("id")], count)

    path = new_folder(spark, "neighbours")
    blocks = asked.count() // QUERIES + 1
    for number in range(blocks):
        search(asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number)).write.mode("append").parquet(path)
    found = spark.read.schema("query long, id long, score long, rank int").parquet(path)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbours of every 50th vector among all the others."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return highest_products(vectors.where("vec_id % 50 = 0"), vectors)
