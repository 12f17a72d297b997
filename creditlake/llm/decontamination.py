"""Passages of benchmark items in the corpus, found in a latent space and then checked word by word.

1. Every text becomes a row of word numbers; words outside the benchmark are 0.
2. Document frequencies weigh the words. Copies of the items do not count, so an
   item stays as easy to find however often it was copied. A randomised singular value
   decomposition of all passages, gathered from the corpus in one pass, gives the
   latent space. The benchmark's own items span part of it, so the space tells
   them apart.
3. Overlapping windows of every text are compared by cosine with the items, long
   ones cut into pieces about as long as a window.
4. For windows that come close, the longest common subsequence with the whole item
   decides, or a shorter one together with the item's answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm.storage import small_table, stored
from creditlake.llm.words import text_blocks, token_spans
from creditlake.session import ship_package

#: Half a window, in words.
HALF = 16
#: Words in a piece of a long item, about. A copy of so many holds a whole window wherever it begins.
PIECE = 3 * HALF
#: Dimensions of the latent space for the topics of the corpus.
CORPUS_RANK = 32
#: Items are searched in blocks of so many pieces, each over all texts. Each piece
#: has a dimension of its own in the latent space, which keeps its cosines exact.
PIECES = 256
#: A word in more than this share of the documents does not enter the vectors. Items with less than
#: the second share of other words are searched apart, with all words weighing the same.
COMMON, OTHER_WORDS = 0.35, 0.25
#: Cosine from which a window is compared word by word.
COSINE = 0.5
#: Weight of a word outside the benchmark against that of the benchmark's mean word.
#: Low, so that the text around a short item does not hide it.
FOREIGN = 0.4
#: Share of an item's words that a leak repeats in order, and the share that is enough along with the answer.
SHARED, SHARED_WITH_ANSWER = 0.6, 0.45
#: An answer shorter than this proves nothing.
ANSWER_WORDS = 4


def coded(texts: pa.Array, vocabulary: np.ndarray) -> Iterator[np.ndarray]:
    """Number of every word of each text in ``vocabulary`` (sorted hashes), from 1; 0 for other words."""
    near = np.zeros(1 << 16, bool)
    near[vocabulary >> np.uint64(48)] = True
    for _, data, ends in text_blocks(texts):
        hasher, starts, stops, first = token_spans(data, ends)
        hashes, codes = hasher(starts, stops), np.zeros(len(starts), np.int32)
        maybe = np.flatnonzero(near[hashes >> np.uint64(48)])
        at = np.minimum(np.searchsorted(vocabulary, hashes[maybe]), len(vocabulary) - 1)
        codes[maybe] = np.where(vocabulary[at] == hashes[maybe], at + 1, 0)
        yield from np.split(codes, first[1:-1])


def common_length(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence; bit i of the running number stands for word i of the item."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    row = full = (1 << len(item)) - 1
    for word in text.tolist():
        hit = row & places.get(word, 0) if word else 0
        row = (row + hit | row - hit) & full
    return len(item) - row.bit_count()


def piece_count(words: int) -> int:
    """Into how many pieces an item of so many words is cut."""
    return max(1, round(words / PIECE))


@dataclass
class Items:
    """A block of benchmark items with words: ids, word numbers, and word numbers of their answers."""

    ids: list
    words: list[np.ndarray]
    answers: list[np.ndarray]
    vocabulary: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple]) -> Items:
        texts = [text for _, text, _ in rows]
        hashes = [np.zeros(0, np.uint64)]
        for _, data, ends in text_blocks(pa.array(texts, pa.string())):
            hasher, starts, stops, _ = token_spans(data, ends)
            hashes.append(hasher(starts, stops))
        vocabulary = np.unique(np.concatenate(hashes))
        both = list(coded(pa.array(texts + [answer for _, _, answer in rows], pa.string()), vocabulary))
        return cls([i for i, _, _ in rows], both[:len(rows)], both[len(rows):], vocabulary)

    def only(self, wanted: np.ndarray) -> Items:
        """The items marked in ``wanted``."""
        at = np.flatnonzero(wanted).tolist()
        return Items(*[[values[i] for i in at] for values in (self.ids, self.words, self.answers)], self.vocabulary)

    def pieces(self) -> tuple[list[np.ndarray], np.ndarray]:
        """Word numbers of all pieces in order, and the first piece of each item."""
        counts = [piece_count(len(words)) for words in self.words]
        cut = [piece for words, n in zip(self.words, counts, strict=True) for piece in np.array_split(words, n)]
        return cut, np.cumsum([0, *counts[:-1]])


def item_blocks(rows: list[tuple]) -> Iterator[list[tuple]]:
    """Items that have words, in blocks of at most ``PIECES`` pieces; a longer item makes a block of its own."""
    block, room = [], PIECES
    counts = [n for _, data, ends in text_blocks(pa.array([text for _, text, _ in rows], pa.string()))
              for n in np.diff(token_spans(data, ends)[3]).tolist()]
    for row, words in zip(rows, counts, strict=True):
        if not words:
            continue
        if block and piece_count(words) > room:
            yield block
            block, room = [], PIECES
        block.append(row)
        room -= piece_count(words)
    if block:
        yield block


def last_sentence(text: str) -> str:
    """What stands in for the answer of an item that names none."""
    sentences = [s for s in text.replace("\n", ". ").split(". ") if s.strip(" .")]
    return sentences[-1] if len(sentences) > 1 else ""


class Passages:
    """Vectors of the half-overlapping windows of a batch of coded texts."""

    def __init__(self, texts: list[np.ndarray], weights: np.ndarray):
        sizes = np.array([len(t) for t in texts])
        self.halves = np.maximum(1, -(-sizes // HALF))
        self.first = np.concatenate(([0], np.cumsum(self.halves)))
        self.codes = np.concatenate([np.zeros(0, np.int32), *texts])
        start = np.concatenate(([0], np.cumsum(sizes)))
        text = np.repeat(np.arange(len(texts)), sizes)
        self.half = self.first[text] + (np.arange(len(text)) - start[text]) // HALF
        # A window is a half and the next one; a text's last half stands alone unless it is the only one.
        self.whole = np.ones(self.first[-1], bool)
        self.whole[self.first[1:] - 1] = self.halves == 1
        self.pairs = np.ones(self.first[-1], bool)
        self.pairs[self.first[1:] - 1] = False
        self.weights = weights

    def windows(self, values: np.ndarray) -> np.ndarray:
        """Sums over halves turned into sums over windows (a window has its first half's number)."""
        after = np.zeros_like(values)
        after[:-1] = values[1:]
        after[~self.pairs] = 0
        return values + after

    def project(self, basis: np.ndarray, halves: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Weighted sum of the words' rows of ``basis`` per half, and the heavy words used."""
        heavy = self.weights[self.codes] > 0
        heavy &= self.codes > 0
        if halves is not None:
            heavy &= halves[self.half]
        at = np.flatnonzero(heavy)
        out = np.zeros((self.first[-1], basis.shape[1]), np.float32)
        if len(at):
            table, half, codes = basis * self.weights[:, None], self.half[at], self.codes[at]
            first = np.flatnonzero(np.diff(half, prepend=-1))
            counts = np.diff(np.append(first, len(at)))
            for i in range(counts.max()):  # at most the words of half a window
                more = first[counts > i] + i
                out[half[more]] += table[codes[more]]
        return out, at


def _batches(batch: pa.RecordBatch, size: int = 200) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    ids = batch["id"].to_pylist()
    for at in range(0, len(ids), size):
        part = batch["words"].slice(at, size)
        yield ids[at:at + size], [np.frombuffer(x.as_py(), "<i4") for x in part]


def word_pairs(codes: np.ndarray, count: int) -> np.ndarray:
    """A number for each two neighbouring words, numbered up to ``count``."""
    return codes[:-1].astype(np.int64) * (count + 1) + codes[1:]


def document_frequencies(words: DataFrame, items: Items) -> tuple[np.ndarray, int]:
    """In how many texts each benchmark word occurs apart from the items, and the number of texts.

    A word next to a word that is also its neighbour in an item counts as part of a copy.
    """
    count = len(items.vocabulary)
    pairs = np.unique(np.concatenate([word_pairs(item, count) for item in items.words]))

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(count + 1, np.int64)
        for batch in batches:
            for _, texts in _batches(batch):
                seen = np.zeros((len(texts), count + 1), bool)
                codes = np.concatenate(texts)
                text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
                at = np.flatnonzero((codes[:-1] > 0) & (codes[1:] > 0) & (text[:-1] == text[1:]))
                if len(at) and len(pairs):
                    found = word_pairs(codes, count)[at]
                    at = at[pairs[np.minimum(np.searchsorted(pairs, found), len(pairs) - 1)] == found]
                    codes[at], codes[at + 1] = 0, 0
                seen[text, codes] = True
                seen[:, 0] = True  # word 0 counts texts
                totals += seen.sum(axis=0)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(totals[used], pa.int64())], names=["word", "n"])

    found = np.zeros(count + 1, np.int64)
    for row in words.mapInArrow(tally, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        found[row.word] = row.n
    return found, int(found[0])


def latent_basis(words: DataFrame, items: Items, weights: np.ndarray) -> np.ndarray:
    """Leading right singular vectors (words, rank) of the TF-IDF matrix of all passages.

    One pass multiplies the passages' Gram matrix by a random test matrix; each
    task adds up its own passages first. The space also spans the items of the
    block themselves, so that no corpus topic crowds one out. The driver holds
    words x rank numbers.
    """
    size = len(weights)
    rank = min(CORPUS_RANK, size)
    random = np.random.Generator(np.random.PCG64(11))
    test = random.standard_normal((size, rank)).astype(np.float32)

    def product(texts: list[np.ndarray]) -> np.ndarray:
        passages = Passages(texts, weights)
        halves, at = passages.project(test)
        seen = passages.windows(halves) * passages.whole[:, None]
        before = np.zeros_like(seen)
        before[1:] = seen[:-1]
        before[passages.first[:-1]] = 0
        back, out = seen + before, np.zeros((size, rank), np.float32)
        codes = passages.codes[at]
        order = np.argsort(codes, kind="stable")
        if len(order):
            cut = np.flatnonzero(np.diff(codes[order], prepend=-1))
            out[codes[order[cut]]] = np.add.reduceat(back[passages.half[at[order]]], cut, axis=0)
        return out * weights[:, None]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, rank), np.float64)
        for batch in batches:
            for _, texts in _batches(batch):
                total += product(texts)
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array([x.astype("<f4").tobytes() for x in total[used]],
                                                                               pa.binary())], names=["word", "row"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for word, row in zip(batch["word"].to_pylist(), batch["row"].to_pylist(), strict=True):
                total[word] = total.get(word, 0) + np.frombuffer(row, "<f4").astype(np.float64)
        if total:
            yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()),
                                              pa.array([x.astype("<f4").tobytes() for x in total.values()], pa.binary())],
                                             names=["word", "row"])

    sketch = np.zeros((size, rank))
    schema = "word long, row binary"
    for word, row in words.mapInArrow(gather, schema).repartition("word").mapInArrow(add, schema).collect():
        sketch[word] = np.frombuffer(row, "<f4")
    corpus = singular_vectors(sketch, test)

    pieces, _ = items.pieces()
    own = np.zeros((size, len(pieces)))
    for i, piece in enumerate(pieces):
        np.add.at(own[:, i], piece, weights[piece])
    return np.linalg.qr(np.hstack((own, corpus)))[0].astype(np.float32)


def singular_vectors(sketch: np.ndarray, test: np.ndarray) -> np.ndarray:
    """Leading singular vectors of a matrix from the product of its Gram matrix with ``test`` (Nystrom's formula)."""
    core = test.T.astype(np.float64) @ sketch
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    good = values > max(values.max(), 1e-30) * 1e-7
    return np.linalg.svd(sketch @ (vectors[:, good] / np.sqrt(values[good])), full_matrices=False)[0]


LEAKS = pa.schema([("id", pa.int64()), ("item", pa.int32()), ("cosine", pa.float64()), ("shared", pa.float64()),
                   ("answer", pa.float64()), ("word", pa.int64())])


def search(words: DataFrame, items: Items, weights: np.ndarray, basis: np.ndarray) -> DataFrame:
    """Windows of all texts that come close to an item and repeat enough of it."""
    context = words.sparkSession.sparkContext.broadcast((items.words, items.answers, *items.pieces(), weights, basis))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, answers, pieces, first, weights, basis = context.value
        targets = np.stack([(basis[w] * weights[w, None]).sum(axis=0) for w in pieces])
        lengths = np.array([np.sqrt((weights[w] ** 2).sum()) for w in pieces])
        targets = (targets / np.maximum(lengths, 1e-9)[:, None]).T
        power = weights ** 2
        for batch in batches:
            rows = []
            for ids, texts in _batches(batch):
                passages = Passages(texts, weights)
                own = power[passages.codes]
                halves = np.bincount(passages.half, own, passages.first[-1])
                known = np.bincount(passages.half, own * (passages.codes > 0), passages.first[-1])
                size, known = passages.windows(halves), passages.windows(known)
                # The cosine cannot exceed the share of benchmark words in the window.
                hopeful = (known >= COSINE ** 2 * size) & (known > 0) & passages.whole
                if not hopeful.any():
                    continue
                needed = hopeful.copy()
                needed[1:] |= hopeful[:-1]
                at = np.flatnonzero(hopeful)
                vectors = passages.windows(passages.project(basis, needed)[0])[at]
                cosines = vectors @ targets / np.sqrt(size[at])[:, None]
                if len(first) < len(pieces):
                    cosines = np.maximum.reduceat(cosines, first, axis=1)  # an item is as close as its closest piece
                best: dict[tuple[int, int], tuple] = {}
                close = np.argwhere(cosines >= COSINE)
                for w, i in close[np.argsort(-cosines[tuple(close.T)], kind="stable")]:
                    text = int(np.searchsorted(passages.first, at[w], "right")) - 1
                    if best.get((text, int(i)), (0,))[0] == 1:
                        continue  # a closer window holds the whole item
                    start, reach = int(at[w] - passages.first[text]) * HALF, len(wanted[i])
                    near = texts[text][max(0, start - reach):start + 2 * HALF + reach]
                    shared = common_length(wanted[i], near) / reach
                    answer = common_length(answers[i], near) / len(answers[i]) if len(answers[i]) >= ANSWER_WORDS else 0.0
                    if shared >= SHARED or (shared >= SHARED_WITH_ANSWER and answer == 1):
                        found = (shared, float(cosines[w, i]), answer, start)
                        best[text, int(i)] = max(best.get((text, int(i)), found), found)
                rows += [{"id": ids[t], "item": i, "cosine": c, "shared": s, "answer": a, "word": p}
                         for (t, i), (s, c, a, p) in best.items()]
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=LEAKS)

    return words.mapInArrow(find, "id long, item int, cosine double, shared double, answer double, word long")


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", answer_col: str | None = None) -> DataFrame:
    """One row per document and benchmark item that it holds.

    ``cosine`` is the closest window's (to a piece of a long item), ``shared`` the share of the item's words
    repeated in order, ``answer`` that of its answer (the last sentence where no
    answer column is named) and ``word`` where the window begins. Null and empty
    texts hold nothing, and items without words are never found. The benchmark is
    a query set that fits on the driver. Repeated rows are reported each, other
    columns are ignored, and an empty table on either side gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    answer = F.col(answer_col) if answer_col else F.lit(None).cast("string")
    rows = [(row[0], row[1], row[2] if answer_col else last_sentence(row[1])) for row in
            benchmark.where(F.col(item_text_col).isNotNull()).select(item_col, item_text_col, answer).orderBy(item_col).collect()]
    item_type = dict(benchmark.dtypes)[item_col]
    parts = [_search_block(docs, Items.of(block), item_type)
             for block in item_blocks([(i, text, answer or "") for i, text, answer in rows])]
    found = parts[0] if parts else spark.createDataFrame([], f"id long, item_id {item_type}, cosine double, shared double, "
                                                             "answer double, word long")
    for part in parts[1:]:
        found = found.unionByName(part)
    return found.withColumnsRenamed({"id": id_col, "item_id": item_col})


def _search_block(docs: DataFrame, items: Items, item_type: str) -> DataFrame:
    vocabulary = docs.sparkSession.sparkContext.broadcast(items.vocabulary)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [x.astype("<i4").tobytes() for x in coded(batch["text"], vocabulary.value)]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(codes, pa.binary())], names=["id", "words"])

    words = stored(docs.mapInArrow(number, "id long, words binary"), "word-numbers")
    counts, texts = document_frequencies(words, items)
    weights = np.log((texts + 1) / (counts + 1)).astype(np.float32)
    weights[counts > COMMON * max(texts, 10)] = 0
    weights[0] = FOREIGN * (weights[1:][weights[1:] > 0].mean() if (weights[1:] > 0).any() else 1)
    flat = np.ones_like(weights)
    flat[0] = FOREIGN
    plain = np.array([(weights[item] > 0).mean() < OTHER_WORDS for item in items.words])
    parts = [_search_weighted(words, items.only(chosen), weighting, item_type)
             for chosen, weighting in ((~plain, weights), (plain, flat)) if chosen.any()]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def _search_weighted(words: DataFrame, items: Items, weights: np.ndarray, item_type: str) -> DataFrame:
    basis = latent_basis(words, items, weights)
    names = small_table(words.sparkSession, list(enumerate(items.ids)), f"item int, item_id {item_type}")
    return (stored(search(words, items, weights, basis), "leaks").join(F.broadcast(names), "item")
            .select("id", "item_id", "cosine", "shared", "answer", "word"))


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                      spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
