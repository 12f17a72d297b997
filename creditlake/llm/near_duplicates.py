"""Near-duplicate documents: MinHash signatures hashed in bands, then exact Jaccard similarity.

Every tree puts documents that share a prefix of its own signature into one
bucket. All trees use the same prefix length, the longest at which a pair at the
threshold meets in at least one tree with the target recall. Pairs that meet are
compared by their whole shingle sets, and linked documents form a class.

Texts with equal shingle sets are collapsed first. Small buckets give pairs; the
documents of large buckets are joined into families that are compared block
against block, so no task or row count grows with the square of a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm.components import connected_components
from creditlake.llm.minhash import minima
from creditlake.llm.storage import stored
from creditlake.llm.words import mix, text_shingles
from creditlake.session import ship_package

#: Jaccard similarity of shingle sets from which two documents are near duplicates.
THRESHOLD = 0.8
#: Trees, longest prefix that their buckets can share, and share of pairs at the threshold to be found.
TREES, DEPTH, RECALL = 40, 32, 0.999
#: Bins of the signature that the trees draw their values from.
BINS = 512
#: Buckets of up to so many texts are compared pair by pair, larger ones in blocks of texts.
SMALL_BUCKET, BLOCK = 16, 256
#: Texts compared in one call, about.
TEAM_ROWS = 1_000

SIGNED = pa.schema([("id", pa.int64()), ("digest", pa.binary()), ("keys", pa.list_(pa.int64()))])


def prefix_length(threshold: float, trees: int = TREES, depth: int = DEPTH, recall: float = RECALL) -> int:
    """Longest prefix at which a pair at ``threshold`` still meets in one of the trees with probability ``recall``."""
    while depth > 1 and 1 - (1 - threshold ** depth) ** trees < recall:
        depth -= 1
    return depth


def signatures(docs: DataFrame, threshold: float) -> DataFrame:
    """Digest of each text's shingle set and its bucket in every tree (none for a text without words)."""
    random = np.random.Generator(np.random.PCG64(7))
    order = random.permuted(np.tile(np.arange(BINS), (TREES, 1)), axis=1)[:, :prefix_length(threshold)]
    tree = np.arange(1, TREES + 1, dtype=np.uint64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, keys = [], []
            for shingles in text_shingles(batch["text"]):
                distinct = np.unique(shingles)
                digests.append(hashlib.blake2b(distinct.tobytes(), digest_size=16).digest())
                values, key = minima(distinct, BINS), tree
                for column in order.T if values is not None else ():
                    key = mix(key * np.uint64(0x9E3779B97F4A7C15) + values[column])
                keys.append([] if values is None else key.view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(digests, pa.binary()),
                                              pa.array(keys, pa.list_(pa.int64()))], schema=SIGNED)

    return docs.mapInArrow(sign, "id long, digest binary, keys array<long>")


def _comparisons(texts: DataFrame) -> DataFrame:
    """Groups of texts to compare: ``team``, ``id`` and ``side`` (0 left, 1 right, 2 both).

    Each pair of texts that share a bucket is on opposite sides of exactly one team.
    """
    rows = texts.select("id", F.explode("keys").alias("key"))
    shared = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("head")).where("n > 1")
    members = stored(rows.join(shared, "key"), "buckets")

    large = members.where(F.col("n") > SMALL_BUCKET)
    roots = connected_components(large.select(F.col("id").alias("a"), F.col("head").alias("b")))
    family = stored(roots.unionByName(roots.select(F.col("root").alias("id"), "root").distinct()), "families")
    blocks = family.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    own, other = F.col("own"), F.col("other")
    in_blocks = (family.join(blocks, "root").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
                 .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
                 .select(F.concat_ws("/", "root", F.least(own, other), F.greatest(own, other)).alias("team"), "id",
                         F.when(own == other, 2).when(own < other, 0).otherwise(1).alias("side")))

    groups = (members.where(F.col("n") <= SMALL_BUCKET).groupBy("key")
              .agg(F.sort_array(F.collect_list("id")).alias("ids")).select("ids").distinct())
    pairs = (groups.select(F.explode("ids").alias("a"), "ids").select("a", F.explode("ids").alias("b"))
             .where("a < b").distinct())
    same = (pairs.join(family.select(F.col("id").alias("a"), F.col("root").alias("ra")), "a", "left")
            .join(family.select(F.col("id").alias("b"), F.col("root").alias("rb")), "b", "left"))
    pairs = stored(same.where("ra is null or rb is null or ra <> rb").select("a", "b"), "pairs")
    team = F.col("a").cast("string")
    stars = (pairs.select(team.alias("team"), F.col("b").alias("id"), F.lit(1).alias("side"))
             .unionByName(pairs.select(team.alias("team"), F.col("a").alias("id"), F.lit(0).alias("side")).distinct()))
    return in_blocks.unionByName(stars)


def _overlaps(left: list[np.ndarray], right: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Number of shared shingles of every text on the left with every one on the right."""
    def flat(sets):
        return np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)
    (left_at, left_all), (right_at, right_all) = flat(left), flat(right)
    common = np.intersect1d(left_all, right_all)
    shared = np.zeros((len(left), len(right)), np.float64)
    for start in range(0, len(common), columns):
        part = common[start:start + columns]
        sides = []
        for at, values, count in ((left_at, left_all, len(left)), (right_at, right_all, len(right))):
            place = np.minimum(np.searchsorted(part, values), len(part) - 1)
            here = part[place] == values
            table = np.zeros((count, len(part)), np.float32)
            table[at[here], place[here]] = 1
            sides.append(table)
        shared += sides[0] @ sides[1].T
    return shared


def link_team(team: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links that each text of a team has to the other side, and a text that it hangs together with.

    ``links`` counts documents, so a linked text counts with all its copies.
    """
    team = team.sort_values("id", kind="stable")
    ids, copies, side = (team[x].to_numpy(np.int64) for x in ("id", "copies", "side"))
    sets = [np.unique(s) for s in text_shingles(pa.array(team["text"], pa.string()))]
    sizes = np.array([len(s) for s in sets], np.float64)
    left, right = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
    shared = _overlaps([sets[i] for i in left], [sets[i] for i in right])
    linked = np.zeros((len(ids), len(ids)), bool)
    # The small allowance keeps a similarity of exactly the threshold from being lost to rounding.
    linked[np.ix_(left, right)] = shared >= threshold * (sizes[left][:, None] + sizes[right] - shared) - 1e-9
    linked |= linked.T
    np.fill_diagonal(linked, False)
    root, before = np.arange(len(ids)), None
    while before is None or (root != before).any():
        before = root
        root = np.minimum(root, np.where(linked, root, len(ids)).min(axis=1))
        root = root[root]
    out = pd.DataFrame({"id": ids, "links": linked @ copies, "root": ids[root]})
    return out[out["links"] > 0]


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           threshold: float = THRESHOLD) -> DataFrame:
    """``class_id`` and ``links`` for every document.

    The class is the lowest id among all documents connected by links, and
    ``links`` the number of other documents whose set of five-word shingles is
    at least ``threshold`` similar. Texts below five words are one shingle; null,
    empty and blank texts equal each other and nothing else. An id names one
    text; repeated rows stay and count as copies. An empty table gives an empty result, and columns
    other than the two named are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    signed = stored(signatures(docs, threshold), "signatures")
    texts = stored(signed.groupBy("digest").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"),
                                                F.first("keys").alias("keys")), "texts")
    teams = stored(_comparisons(texts), "teams")

    wanted = teams.select("id").distinct().join(texts.select("id", "copies", "digest"), "id")
    bodies = stored(docs.join(wanted.hint("shuffle_hash"), "id").dropDuplicates(["id"]), "bodies")

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([link_team(team, threshold) for _, team in rows.groupby("team", sort=False)])

    # Small teams share a task's call; a whole team always lands in one.
    calls = teams.count() // TEAM_ROWS + 1
    found = stored(teams.join(bodies.select("id", "copies", "text"), "id")
                   .groupBy(F.pmod(F.xxhash64("team"), F.lit(calls)).alias("call"))
                   .applyInPandas(link, "id long, links long, root long"), "links")
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")).distinct())
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (texts.select("digest", "id", "copies").join(links, "id", "left").join(roots, "id", "left")
               .select("digest", F.coalesce("root", "id").alias("class_id"),
                       (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links")))
    return (signed.select("id", "digest").join(classes, "digest")
            .select(F.col("id").alias(id_col), "class_id", "links"))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class and number of near duplicates of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
