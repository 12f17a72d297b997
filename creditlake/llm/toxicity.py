"""Toxicity scores from a recurrent network over overlapping windows.

Each token enters the network through its word and its characters: evidence that
the word, its first three to six bytes and its last four speak for a toxic
document, learnt from labelled texts. The evidence of rare units shrinks to
nothing, so chance does not pass for a signal. A document is as toxic as its most
toxic window.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm.recurrent import RecurrentClassifier
from creditlake.llm.words import text_blocks, token_spans
from creditlake.session import ship_package

#: Labelled documents of each class that the network is trained on, at most.
TRAINING_DOCUMENTS = 2_000
#: Tokens in a window, and from one window's start to the next.
WINDOW, STRIDE = 32, 16
#: Entries of a hashed evidence table.
SLOTS = 1 << 18
#: Standard errors taken off the evidence of a unit.
DOUBT = 2.5
TOXIC_FROM = 0.7
#: Windows in a training batch, and batches that each pass trains on at least.
BATCH, LEAST_STEPS = 256, 150
UNITS = 6


def token_units(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per block of texts: table slots of every token's word and characters (tokens, units), and rows' first tokens."""
    for _, data, ends in text_blocks(texts):
        hashed, starts, stops, first = token_spans(data, ends)
        units = np.empty((len(starts), UNITS), np.int32)
        spans = [(starts, stops), *((starts, np.minimum(starts + k, stops)) for k in (3, 4, 5, 6)),
                 (np.maximum(stops - 4, starts), stops)]
        for i, (a, b) in enumerate(spans):
            units[:, i] = (hashed(a, b) >> np.uint64(46)).astype(np.int32)
        yield units, first


def learn_evidence(units: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Cautious log-odds (units, slots) of a document being toxic when a unit occurs in it."""
    table = np.zeros((UNITS, SLOTS), np.float32)
    totals = [max(1, (labels == y).sum()) for y in (0, 1)]
    for i in range(UNITS):
        counts = np.zeros((2, SLOTS))
        for rows, y in zip(units, labels, strict=True):
            counts[int(y), np.unique(rows[:, i])] += 1
        odds = np.log((counts[1] + 0.5) / (totals[1] + 1)) - np.log((counts[0] + 0.5) / (totals[0] + 1))
        error = np.sqrt(1 / (counts[1] + 0.5) + 1 / (counts[0] + 0.5))
        table[i] = np.sign(odds) * np.maximum(0, np.abs(odds) - DOUBT * error)
    return table


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens (windows, steps) and which of them are real, for texts whose tokens begin at ``first``; first window of each text."""
    sizes = np.diff(first)
    counts = np.maximum(1, -(-(sizes - WINDOW) // STRIDE) + 1)
    start = np.concatenate(([0], np.cumsum(counts)))
    text = np.repeat(np.arange(len(sizes)), counts)
    at = (np.arange(start[-1]) - start[text]) * STRIDE
    steps = at[:, None] + np.arange(WINDOW)
    real = steps < sizes[text][:, None]
    return first[text][:, None] + np.where(real, steps, 0), real, start[:-1]


class ToxicityModel:
    """Evidence tables and the network that reads them."""

    def __init__(self, evidence: np.ndarray, network: RecurrentClassifier):
        self.evidence, self.network = evidence, network

    def inputs(self, units: np.ndarray) -> np.ndarray:
        # One more all-zero row stands in for the tokens that a text without any lacks.
        vectors = np.zeros((len(units) + 1, UNITS), np.float32)
        for i in range(UNITS):
            vectors[:-1, i] = self.evidence[i, units[:, i]]
        return vectors

    def logits(self, vectors: np.ndarray, at: np.ndarray, real: np.ndarray) -> np.ndarray:
        out = np.empty(len(at), np.float32)
        for i in range(0, len(at), 2048):
            part = slice(i, i + 2048)
            out[part] = self.network.forward(vectors[at[part].T], real[part].T)
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of every text, from its most toxic window."""
        found = [np.zeros(0)]
        for units, first in token_units(texts):
            at, real, start = windows(first)
            best = np.maximum.reduceat(self.logits(self.inputs(units), at, real), start)
            found.append(1 / (1 + np.exp(-best.astype(float))))
        return np.concatenate(found)


def train(texts: list[str], labels: list[int], passes: int = 3) -> ToxicityModel:
    """Fit tables and network on labelled texts.

    A label holds for a document, not for each window: every pass trains on the
    windows that look most toxic so far, one of each toxic text and four of each
    other. Without examples of both classes every score is the share of toxic ones.
    """
    y, units = np.array(labels, np.float32), []
    for rows, first in token_units(pa.array(texts, pa.string())):
        units += [rows[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
    model = ToxicityModel(learn_evidence(units, y), RecurrentClassifier(UNITS))
    if not len(y) or y.min() == y.max():
        model.network.p = {k: np.zeros_like(v) for k, v in model.network.p.items()}
        model.network.p["c"][0] = 8.0 * (2 * y.mean() - 1) if len(y) else -8.0
        return model
    first = np.concatenate(([0], np.cumsum([len(u) for u in units])))
    vectors = model.inputs(np.concatenate(units))
    at, real, start = windows(first)
    text = np.repeat(np.arange(len(y)), np.diff(np.append(start, len(at))))
    strength = vectors.sum(axis=1)[at].sum(axis=1)
    for _ in range(passes):
        order = np.lexsort((-strength, text))
        place = np.arange(len(order)) - start[text[order]]
        rows = order[place < np.where(y[text[order]] == 1, 1, 4)]
        epochs = max(2, -(-LEAST_STEPS * BATCH // len(rows)))
        model.network.fit(vectors[at[rows].T], real[rows].T, y[text[rows]], epochs, BATCH)
        strength = model.logits(vectors, at, real)
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """A model of at most ``most`` labelled documents of each class, the lowest by hashed id.

    One task trains it; only the finished model comes to the driver.
    """
    ship_package(docs.sparkSession)
    chosen = None
    for value in (0, 1):
        part = (labels.where(F.col(label_col) == value).select(id_col, label_col)
                .orderBy(F.xxhash64(id_col), id_col).limit(most))
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = docs.select(id_col, F.coalesce(text_col, F.lit("")).alias("text")).join(F.broadcast(chosen), id_col)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, known = [], []
        for batch in batches:
            texts += batch["text"].to_pylist()
            known += batch["label"].to_pylist()
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(train(texts, known))]})
    found = (rows.repartition(1).sortWithinPartitions(id_col).select("text", F.col(label_col).alias("label"))
             .mapInArrow(fit, "model binary").first())
    return pickle.loads(found.model) if found else train([], [])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that the text is toxic.

    Only the text is an input. Null and empty texts get the score of a window
    without tokens. A column called ``score`` is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts))

    return docs.withColumn("score", score(F.coalesce(F.col(text_col), F.lit(""))))


def held_out(id_col: str = "doc_id"):
    """True for the third of the documents whose labels are never learnt from."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model of the labels outside the held-out third."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out())
    model = learn_toxicity(docs, labels)
    return (score_toxicity(docs, model)
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")))
