"""Fill-in-the-middle examples: texts cut in three and put in another order.

Cuts are given in characters, while texts are stored as UTF-8. To find a cut without decoding the whole
text, the text is chunked where a rolling hash of its bytes says so. The same passage gives the
same chunks wherever it stands, so a chunk seen before is looked up by its content instead of being read again.
Each chunk's summary holds its number of characters, whether it has a marker, and the bytes at its
ends, where a marker might go on. Running totals of the counts tell which chunk a cut falls in.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm.words import text_blocks
from creditlake.session import ship_package

#: Markers before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Percentage of texts that are cut, and of those with the suffix first.
CUT_SHARE, SUFFIX_FIRST_SHARE = 90, 20
#: Bytes that decide whether a chunk ends; one in 2 ** ``RARITY`` places qualifies.
WINDOW, RARITY = 16, 10
#: Longest chunk, and bytes of chunks remembered by a task.
LONGEST, REMEMBERED = 8192, 32 << 20
#: Bytes hashed at once.
PIECE = 1 << 19

_SPREAD = np.random.Generator(np.random.PCG64(7_919)).integers(0, 1 << 64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Places behind windows whose rolling hash ends a chunk. Only the ``WINDOW`` bytes before a place matter."""
    found = []
    for at in range(0, len(data), PIECE):
        start = max(at - WINDOW + 1, 0)
        total, width, factor = _SPREAD[data[start:at + PIECE]], 1, _BASE
        while width < WINDOW:
            total[width:] = total[width:] + total[:-width] * np.uint64(factor)
            width, factor = 2 * width, factor * factor % (1 << 64)
        ends = np.flatnonzero(total >> np.uint64(64 - RARITY) == 0) + start + 1
        found.append(ends[ends > max(at, WINDOW - 1)])
    return np.concatenate([np.zeros(0, np.int64), *found])


@dataclass(frozen=True, slots=True)
class Summary:
    """What a chunk adds to a text: its characters, and all that matters for markers."""

    characters: int
    marked: bool
    head: bytes
    tail: bytes


def _marked(text: bytes) -> bool:
    return PREFIX in text or SUFFIX in text or MIDDLE in text


class Chunks:
    """Summaries of chunks by their content; all are forgotten when they hold too many bytes."""

    def __init__(self, limit: int = REMEMBERED):
        self.limit, self.held, self.known = limit, 0, {}

    def summary(self, chunk: bytes) -> Summary:
        found = self.known.get(chunk)  # equal hashes are told apart by the bytes themselves
        if found is None:
            found = Summary(len(chunk.decode()), _marked(chunk), chunk[:2], chunk[-2:])
            self.held += len(chunk) + 200
            if self.held > self.limit:
                self.known, self.held = {}, len(chunk) + 200
            self.known[chunk] = found
        return found


class Text:
    """A text in chunks: its characters, whether it has a marker, and where its characters begin."""

    def __init__(self, raw: bytes, ends: list[int], chunks: Chunks):
        self.raw, self.starts = raw, []
        start, tail, counts, self.marked = 0, b"", [0], False
        for end in [*ends, len(raw)]:
            while start < end:
                stop = min(end, start + LONGEST)
                while stop < len(raw) and raw[stop] & 0xC0 == 0x80:  # never within a character
                    stop += 1
                summary = chunks.summary(raw[start:stop])
                self.marked = self.marked or summary.marked or _marked(tail + summary.head)
                tail = (tail + summary.tail)[-2:]
                counts.append(summary.characters)
                self.starts.append(start)
                start = stop
        self.before = list(accumulate(counts))
        self.characters = self.before[-1]

    def byte(self, character: int) -> int:
        """Byte at which a character begins."""
        if character >= self.characters:
            return len(self.raw)
        chunk = bisect_right(self.before, character) - 1
        start, rest = self.starts[chunk], character - self.before[chunk]
        end = self.starts[chunk + 1] if chunk + 1 < len(self.starts) else len(self.raw)
        return start + len(self.raw[start:end].decode()[:rest].encode())


def draws(seed: int, key: int | None) -> list[int]:
    """Four numbers below 2 ** 32 for a document, the same in every run."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return [int(digest[at:at + 8], 16) for at in range(0, 32, 8)]


def rearranged(text: Text, key: int | None, seed: int) -> tuple[str, int | None, int | None, bytes]:
    """Form, characters of prefix and middle, and the text in its new order."""
    first, second, kept, order = draws(seed, key)
    if not text.characters or text.marked or kept % 100 >= CUT_SHARE:
        return "plain", None, None, text.raw
    low, high = sorted((first % (text.characters + 1), second % (text.characters + 1)))
    a, b = text.byte(low), text.byte(high)
    prefix, middle, suffix = text.raw[:a], text.raw[a:b], text.raw[b:]
    if order % 100 < SUFFIX_FIRST_SHARE:
        return "spm", low, high - low, SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    return "psm", low, high - low, PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle


def rearrange_batch(batch: pa.RecordBatch, chunks: Chunks, seed: int) -> Iterator[pa.RecordBatch]:
    ids = batch["id"].to_pylist()
    for row, data, ends in text_blocks(batch["text"]):
        raw, cuts = data.tobytes(), chunk_ends(data)
        first = np.searchsorted(cuts, ends[:-1] + WINDOW)
        last = np.searchsorted(cuts, ends[1:])
        texts = [Text(raw[a:b], (cuts[c:d] - a).tolist(), chunks)
                 for a, b, c, d in zip(ends[:-1], ends[1:], first, last, strict=True)]
        own = ids[row:row + len(texts)]
        forms, prefixes, middles, outputs = zip(*(rearranged(t, i, seed) for t, i in zip(texts, own, strict=True)), strict=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(own, pa.int64()), pa.array([t.characters for t in texts], pa.int64()), pa.array(forms),
             pa.array(prefixes, pa.int64()), pa.array(middles, pa.int64()), pa.array(outputs, pa.binary()).cast(pa.string())],
            names=["id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_the_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1) -> DataFrame:
    """Every text as a training example: id, ``n`` characters, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    Most texts are cut at two places drawn from the seed and their id. The form ``psm`` puts the
    suffix before the middle, ``spm`` also before the prefix, each part behind its marker. Other
    texts stay ``plain``, with null cuts, as do empty texts and those that hold a marker. A null
    text is empty, and all rows without an id share one draw. Repeated rows give equal results. An
    empty table gives an empty result, and further columns are ignored. Long texts are hashed piece by piece.
    """
    ship_package(docs.sparkSession)

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = Chunks()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                yield from rearrange_batch(batch.slice(at, 500), chunks, seed)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(rearrange, "id long, n long, form string, prefix_chars long, middle_chars long, output string") \
        .withColumnRenamed("id", id_col)


def restored(form: Column, output: Column) -> Column:
    """The text that an example was made from."""
    parts = F.split(output, "<[PSM]>")
    return (F.when(form == "psm", F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2))))
            .when(form == "spm", F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1))))
            .otherwise(output))


def document_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's example and of the text restored from it."""
    examples = fill_in_the_middle(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                           F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                           F.sha2(restored(F.col("form"), F.col("output")).cast("binary"), 256).alias("restored_sha256"))
