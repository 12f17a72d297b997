"""Removal of every byte that lies in a long string found anywhere else.

A *window* is a string of ``LENGTH`` bytes. Windows that are equal hold the same
lowest *gram* (a shorter string, by hash) at the same place, their anchor, so
equal windows always meet in the bucket of one anchor:

1. Neighbouring windows with the same anchor form a run. A run is described by the
   hash of its anchor and that of the whole string it spans. Most anchors occur
   once in the corpus and are done.
2. A run whose whole string occurs again is repeated throughout.
3. Where an anchor stands in different strings, at the edges of copied passages,
   one example of each string goes to the anchor's bucket. There the windows
   themselves are sorted by hash and the equal ones kept. The bucket of a very
   frequent anchor is dealt out to many tasks, which settle what they can and
   leave the rest to a count over all of them.

Hashes have 64 bits and stand for the strings; whole texts are read three times
and never gathered in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm.storage import stored
from creditlake.llm.words import SpanHasher, text_blocks
from creditlake.session import ship_package

#: Bytes of a string that counts as repeated, and of the grams that anchor it.
LENGTH, GRAM = 400, 200
#: Example strings, about 100 windows each, that a task sorts together.
BUCKET = 20_000
#: Windows of one text that share a numbering of their anchors.
_SEGMENT = 1 << 23


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Lowest of every ``width`` neighbours, from running minima of blocks in both directions."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:len(values) - width + 1], ahead[width - 1:len(values)])


def window_runs(hasher: SpanHasher, start: int, end: int, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """First window, number of windows, anchor hash and string hash of every run of a text at ``start:end``."""
    count, width, low = end - start - length + 1, length - gram + 1, np.uint64((1 << 24) - 1)
    found = []
    for first in range(0, max(0, count), _SEGMENT):
        size = min(_SEGMENT, count - first)
        places = np.arange(start + first, start + first + size + width - 1)
        grams = hasher(places, places + gram)
        # The place breaks ties, so that the leftmost of equal grams is the anchor.
        keys = (grams & ~low) | np.arange(len(places), dtype=np.uint64)
        at = (_sliding_minimum(keys, width) & low).astype(np.int64)
        begin = np.flatnonzero(np.diff(at, prepend=-1))
        sizes = np.diff(np.append(begin, size))
        from_ = start + first + begin
        found.append((first + begin, sizes, grams[at[begin]], hasher(from_, from_ + sizes + length - 1)))
    if not found:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


_RUNS = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("sha256", pa.string()), ("starts", pa.list_(pa.int32())),
                   ("sizes", pa.list_(pa.int32())), ("anchors", pa.list_(pa.int64())), ("strings", pa.list_(pa.int64()))])


def repeated_windows(strings: list[bytes], copies: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """All windows of some strings: string, offset, hash and whether it occurs twice or more among them."""
    data = np.frombuffer(b"".join(strings), np.uint8)
    sizes = np.array([len(s) for s in strings])
    counts = sizes - length + 1
    string = np.repeat(np.arange(len(strings)), counts)
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = (np.cumsum(sizes) - sizes)[string] + offset
    hashes = SpanHasher(data)(begin, begin + length)
    _, same = np.unique(hashes, return_inverse=True)
    return string, offset, hashes, np.bincount(same, copies[string])[same] > 1


def _sort_bucket(bucket: pd.DataFrame, length: int) -> pd.DataFrame:
    """Equal windows of a bucket as byte spans of their strings; open windows of anchors that other tasks share."""
    names, shared = bucket["string"].to_numpy(), bucket["parts"].to_numpy() > 1
    string, offset, hashes, again = repeated_windows(list(bucket["body"]), bucket["copies"].to_numpy(), length)
    at = np.flatnonzero(again)
    # Neighbouring windows of a string merge into one span.
    cut = np.flatnonzero((np.diff(string[at], prepend=-1) != 0) | (np.diff(offset[at], prepend=-2) != 1))
    last = np.append(cut[1:], len(at))[:len(cut)] - 1
    out = [pd.DataFrame({"string": names[string[at[cut]]], "begin": offset[at[cut]], "end": offset[at[last]] + length,
                         "window": None, "times": 0})]
    if shared.any():
        wide = shared[string]
        settled = np.flatnonzero(again & wide)
        example = settled[np.unique(hashes[settled], return_index=True)[1]]
        for rows, times in ((np.flatnonzero(~again & wide), 1), (example, 2)):
            out.append(pd.DataFrame({"string": names[string[rows]], "begin": offset[rows], "end": offset[rows] + length,
                                     "window": hashes[rows].view(np.int64), "times": times}))
    return pd.concat([part.astype({"window": "Int64"}) for part in out if len(part)] or [out[0].astype({"window": "Int64"})])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their listed spans, as digests."""
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(batch["id"].to_pylist(), batch["text"], batch["spans"], strict=True):
            data, keep, removed, runs, end = text.as_py().encode(), [], 0, 0, 0
            for span in sorted((s["begin"], s["end"]) for s in spans.as_py()):
                if span[0] > end or not runs:
                    runs += 1
                    keep.append(data[end:span[0]])
                    end = span[0]
                removed += max(0, span[1] - end)
                end = max(end, span[1])
            keep.append(data[end:])
            rows.append({"id": doc_id, "n_removed": removed, "n_spans": runs,
                         "kept_sha256": hashlib.sha256(b"".join(keep)).hexdigest()})
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
            [("id", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())]))


def repeated_spans(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> tuple[DataFrame, DataFrame]:
    """Digests of all texts, and the byte spans of ``id`` that repeated strings cover (they may overlap).

    ``docs`` has a unique ``id`` and a ``text`` without nulls.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, data, ends in text_blocks(batch["text"]):
                hasher = SpanHasher(data)
                for start, end in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                    first, sizes, anchors, strings = window_runs(hasher, start, end, length, gram)
                    rows.append((end - start, hashlib.sha256(data[start:end]).hexdigest(), first, sizes,
                                 anchors.view(np.int64), strings.view(np.int64)))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            yield pa.RecordBatch.from_arrays([batch["id"], *(pa.array(list(c), f.type) for c, f in
                                                             zip(columns, list(_RUNS)[1:], strict=True))], schema=_RUNS)

    texts = stored(docs.mapInArrow(describe, "id long, n_bytes long, sha256 string, starts array<int>, sizes array<int>, "
                                   "anchors array<long>, strings array<long>"), "window-runs")
    runs = (texts.select("id", F.explode(F.arrays_zip("starts", "sizes", "anchors", "strings")).alias("r"))
            .select("id", F.col("r.starts").alias("start"), F.col("r.sizes").alias("size"),
                    F.col("r.anchors").alias("anchor"), F.col("r.strings").alias("string")))
    met = (runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), (F.min("string") != F.max("string")).alias("mixed"))
           .where("n > 1"))
    hits = stored(runs.join(met, "anchor"), "anchor-hits")
    strings = stored(hits.groupBy("anchor", "string").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "start", "size")).alias("at"),
        F.first("n").alias("n"), F.first("mixed").alias("mixed")), "strings")

    wanted = (strings.where("mixed").select("at.id", F.struct("at.start", "at.size", "anchor", "string", "copies", "n").alias("w"))
              .groupBy("id").agg(F.collect_list("w").alias("wanted")))

    def quote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted in zip(batch["text"], batch["wanted"], strict=True):
                data = text.as_py().encode()
                yield pa.RecordBatch.from_pylist([
                    {"anchor": w["anchor"], "string": w["string"], "copies": w["copies"], "parts": -(-w["n"] // BUCKET),
                     "body": data[w["start"]:w["start"] + w["size"] + length - 1]} for w in wanted.as_py()],
                    schema=pa.schema([("anchor", pa.int64()), ("string", pa.int64()), ("copies", pa.int64()),
                                      ("parts", pa.int64()), ("body", pa.binary())]))

    bodies = (docs.join(wanted.hint("shuffle_hash"), "id").select("text", "wanted")
              .mapInArrow(quote, "anchor long, string long, copies long, parts long, body binary"))
    # Rare anchors share a bucket; equal windows have equal anchors, so they never mix.
    buckets = strings.where("mixed").count() // (BUCKET // 10) + 1
    sorted_ = stored(bodies.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(buckets)).alias("bucket"),
                                    F.pmod(F.xxhash64("string"), F.col("parts")).alias("part"))
                     .applyInPandas(lambda bucket: _sort_bucket(bucket, length),
                                    "string long, begin int, end int, window long, times int"), "sorted-windows")
    open_ = sorted_.where("window is not null")
    again = open_.groupBy("window").agg(F.sum("times").alias("all")).where("all > 1").select("window")
    spans = (sorted_.where("window is null").select("string", "begin", "end")
             .unionByName(open_.join(again, "window").select("string", "begin", "end")))
    whole = hits.join(strings.where("copies > 1").select("string", "anchor"), ["anchor", "string"])
    edges = hits.join(strings.where("copies = 1 and mixed").select("string", "anchor"), ["anchor", "string"]).join(spans, "string")
    return texts.select("id", "n_bytes", "sha256"), (
        whole.select("id", F.col("start").alias("begin"), (F.col("start") + F.col("size") + length - 1).alias("end"))
        .unionByName(edges.select("id", (F.col("start") + F.col("begin")).alias("begin"), (F.col("start") + F.col("end")).alias("end"))))


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Per document: ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of its UTF-8 text without repeated strings.

    Every byte goes that a string of ``length`` bytes covers which also starts at
    another place, in the same text or elsewhere; overlaps count, and all is judged
    on the texts as they were. Strings never run across texts. A null text is
    empty, and texts below ``length`` stay whole. Ids must be unique; other columns
    are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts, spans = repeated_spans(docs, length, gram)
    by_text = spans.groupBy("id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    cut = (docs.join(by_text.hint("shuffle_hash"), "id")
           .mapInArrow(_cut_out, "id long, n_removed long, n_spans long, kept_sha256 string"))
    none = F.lit(0).cast("long")
    return (texts.join(cut, "id", "left")
            .select(F.col("id").alias(id_col), "n_bytes", F.coalesce("n_removed", none).alias("n_removed"),
                    F.coalesce("n_spans", none).alias("n_spans"), F.coalesce("kept_sha256", "sha256").alias("kept_sha256")))


def document_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all documents without strings of 400 bytes that occur elsewhere."""
    return remove_repeated_bytes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
