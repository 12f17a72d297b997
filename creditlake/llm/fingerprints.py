"""Document fingerprints, and how they stand up to an edit of the text."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm.minhash import BINS, BITS, likeness, minima, pack
from creditlake.llm.storage import block_of, id_splits, shuffle_partitions
from creditlake.llm.words import text_shingles
from creditlake.session import ship_package


def fingerprints(texts: pa.Array) -> list[bytes]:
    """Packed fingerprint of each text."""
    return [pack(minima(shingles, BINS), BITS) for shingles in text_shingles(texts)]


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text column in hexadecimal; equal texts have equal ones, wordless or null texts an empty one."""
    @F.pandas_udf("string")
    def of(texts):
        return texts.map(dict(zip(texts, (x.hex() for x in fingerprints(pa.array(texts, pa.string()))), strict=True)))
    return of(F.coalesce(text, F.lit("")))


def with_next(docs: DataFrame, id_col: str = "id") -> DataFrame:
    """``docs`` in blocks sorted by id in which every document meets the next one.

    Adds ``block`` and ``lent``: the first document of each block is also lent to
    the end of the one before, and the very first to the end of the last. Only
    ids pass through the driver, one per block.
    """
    count = shuffle_partitions(docs.sparkSession)
    splits = id_splits(docs, id_col, count)
    numbered = docs.withColumn("block", block_of(splits, id_col))
    heads = sorted(numbered.groupBy("block").agg(F.min(id_col).alias("first")).collect())
    lend = {first: heads[i - 1][0] for i, (_, first) in enumerate(heads)}
    to = F.create_map(*[F.lit(x) for pair in lend.items() for x in pair])[F.col(id_col)] if lend else F.lit(None)
    both = F.array(F.struct(F.col("block"), F.lit(0).alias("lent")), F.struct(to.alias("block"), F.lit(1).alias("lent")))
    placed = (numbered.withColumn("place", F.explode(F.when(to.isNull(), F.slice(both, 1, 1)).otherwise(both)))
              .withColumns({"block": F.col("place.block"), "lent": F.col("place.lent")}).drop("place"))
    return placed.repartition(count, "block").sortWithinPartitions("block", "lent", id_col)


SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as many first characters of ``following``, or all it has."""
    cut = len(text) // 4
    return text[:len(text) - cut] + following[:cut]


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint of every text and of its edited form, and their likeness.

    The edit replaces the last quarter of a text by the start of the next
    document by id; the last document takes the first one's. ``near_next`` is the
    likeness to the next document. A null text is empty; texts without words have
    an empty fingerprint and are alike (1.0) only to each other. Ids must be
    unique and not null, since they order the documents. An empty table gives an
    empty result, and other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = with_next(docs.select(F.col(id_col).cast("long").alias("id"),
                                 F.coalesce(F.col(text_col), F.lit("")).alias("text")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the previous row waits for the one after it
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = list(zip(part["block"].to_pylist(), part["lent"].to_pylist(), part["id"].to_pylist(),
                                part["text"].to_pylist(), fingerprints(part["text"]), strict=True))
                pairs = [(a, b) for a, b in zip([last, *rows], rows, strict=False) if a and a[0] == b[0] and not a[1]]
                last = rows[-1]
                texts = [edited(a[3], b[3]) for a, b in pairs]
                changed = fingerprints(pa.array(texts, pa.string()))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": [a[2] for a, _ in pairs], "n_chars": [len(a[3]) for a, _ in pairs],
                    "edited_sha256": [hashlib.sha256(text.encode()).hexdigest() for text in texts],
                    "fingerprint": [a[4].hex() for a, _ in pairs], "edited_fingerprint": [x.hex() for x in changed],
                    "near_edited": [likeness(a[4], x) for (a, _), x in zip(pairs, changed, strict=True)],
                    "near_next": [likeness(a[4], b[4]) for a, b in pairs],
                }, schema=ARROW)

    return rows.select("block", "lent", "id", "text").mapInArrow(compare, SCHEMA)


ARROW = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                   ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                   ("near_edited", pa.float64()), ("near_next", pa.float64())])


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited forms."""
    return fingerprint_edits(spark.read.parquet(f"{tables_dir}/documents.parquet"))
