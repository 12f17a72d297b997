"""Token-id files: every document compressed on its own with one shared dictionary.

A zstandard dictionary trained on serialised id arrays keeps short documents
small although each is a frame of its own, so a reader can fetch one document
without its neighbours. Layout of a file::

    b"TOKFILE1"                  magic
    frames                       one zstandard frame per document
    ids      int64   x documents document ids, ascending
    starts   uint64  x documents offset of each frame
    counts   uint64  x documents ids in each document
    footer   32 bytes: documents, offset of the index, hash of the dictionary, bytes per id

Ids are little-endian unsigned integers. The dictionary lies beside the files and
is found by its hash.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm.bpe import PieceEncoder
from creditlake.llm.storage import block_of, id_splits, new_folder, shuffle_partitions, small_table, stored
from creditlake.session import ship_package

MAGIC, FOOTER = b"TOKFILE1", struct.Struct("<4Q")
#: The dictionary is trained on so many documents, the lowest by hashed id, and
#: on so many ids of each; it only affects file size.
SAMPLE_DOCUMENTS, SAMPLE_IDS, DICTIONARY_BYTES = 1_000, 2_000, 64 << 10
#: End-of-document id appended to each document.
END_ID = 2

MANIFEST = "file string, first_id long, last_id long, documents long, tokens long, bytes long"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def read_bytes(path: str) -> bytes:
    system, name = _open(path)
    with system.open_input_file(name) as source:
        return source.read()


def write_bytes(path: str, data: bytes) -> None:
    system, name = _open(path)
    system.create_dir(name.rsplit("/", 1)[0], recursive=True)
    with system.open_output_stream(name) as sink:
        sink.write(data)


def _with_end(ids: bytes, width: int, end_id: int | None) -> bytes:
    return ids if end_id is None else ids + end_id.to_bytes(width, "little")


def train_dictionary(docs: DataFrame, tokenizer: Broadcast, id_col: str, text_col: str, end_id: int | None) -> bytes:
    """Dictionary bytes from the sampled documents' ids; empty when they are too few to train on.

    A task encodes the sample, so neither texts nor the tokenizer take memory of the driver.
    """
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        texts = [text or "" for batch in batches for text in batch["text"].to_pylist()]
        samples = [_with_end(ids[:SAMPLE_IDS * encoder.width], encoder.width, end_id) for ids in encoder.encode_batch(texts)]
        try:
            yield pa.RecordBatch.from_pylist([{"dictionary": zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()}])
        except zstandard.ZstdError:
            pass

    chosen = docs.select(id_col).orderBy(F.xxhash64(id_col), id_col).limit(SAMPLE_DOCUMENTS)
    sample = (docs.join(F.broadcast(chosen), id_col, "left_semi").orderBy(id_col)
              .select(F.substring(F.col(text_col), 1, 8 * SAMPLE_IDS).alias("text")).limit(SAMPLE_DOCUMENTS))
    found = sample.mapInArrow(train, "dictionary binary").collect()
    return bytes(found[0].dictionary) if found else b""


class TokenFileWriter:
    """Writes one file; documents come in ascending id order."""

    def __init__(self, path: str, dictionary: bytes, width: int):
        system, name = _open(path)
        system.create_dir(name.rsplit("/", 1)[0], recursive=True)
        self.path, self.sink = path, system.open_output_stream(name)
        self.hash, self.width = xxhash.xxh64_intdigest(dictionary), width
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        self.compress = zstandard.ZstdCompressor(level=3, dict_data=shared, write_content_size=True).compress
        self.ids, self.starts, self.counts, self.at = [], [], [], len(MAGIC)
        self.sink.write(MAGIC)

    def add(self, doc_id: int, ids: bytes) -> None:
        frame = self.compress(ids)
        self.sink.write(frame)
        self.ids.append(doc_id)
        self.starts.append(self.at)
        self.counts.append(len(ids) // self.width)
        self.at += len(frame)

    def close(self) -> dict:
        index = b"".join((np.array(self.ids, "<i8").tobytes(), np.array(self.starts, "<u8").tobytes(),
                          np.array(self.counts, "<u8").tobytes()))
        self.sink.write(index + FOOTER.pack(len(self.ids), self.at, self.hash, self.width))
        self.sink.close()
        return {"file": self.path, "first_id": self.ids[0], "last_id": self.ids[-1], "documents": len(self.ids),
                "tokens": sum(self.counts), "bytes": self.at + len(index) + FOOTER.size}


class TokenFile:
    """Random access to one file: ``ids`` are its documents, ``document(i)`` one of them."""

    def __init__(self, path: str):
        system, name = _open(path)
        self.source = system.open_input_file(name)
        size = self.source.size()
        count, at, dictionary_hash, self.width = FOOTER.unpack(self.source.read_at(FOOTER.size, size - FOOTER.size))
        index = self.source.read_at(24 * count, at)
        self.ids = np.frombuffer(index, "<i8", count)
        self.starts = np.append(np.frombuffer(index, "<u8", count, 8 * count), np.uint64(at)).astype(np.int64)
        self.counts = np.frombuffer(index, "<u8", count, 16 * count)
        dictionary = read_bytes(f"{path.rsplit('/', 1)[0]}/dictionary-{dictionary_hash:016x}")
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        self.decompress = zstandard.ZstdDecompressor(dict_data=shared).decompress

    def document(self, i: int) -> np.ndarray:
        start, end = int(self.starts[i]), int(self.starts[i + 1])
        ids = self.decompress(self.source.read_at(end - start, start))
        return np.frombuffer(ids, f"<u{self.width}")

    def close(self) -> None:
        self.source.close()


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str | None = None, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int | None = END_ID) -> DataFrame:
    """Encode every text and write it to token files; returns the manifest, one row per file.

    Each file holds a range of ids in ascending order, and the ranges follow each
    other, so the files by ``first_id`` hold the corpus in id order. A null text
    is empty: the end id alone. Rows that share an id stay separate documents; a
    null id is an error, since a file could not name it. Other columns are
    ignored, and an empty table gives no file. A task that is run again writes
    new files; the manifest names only those of the attempt that finished.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = folder or new_folder(spark, "tokens")
    with open(tokenizer_path, encoding="utf-8") as source:
        tokenizer = spark.sparkContext.broadcast(source.read())
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    dictionary = train_dictionary(docs, tokenizer, "id", "text", end_id)
    write_bytes(f"{folder}/dictionary-{xxhash.xxh64_intdigest(dictionary):016x}", dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, block, done = _encoder(tokenizer.value), None, None, []
        for batch in batches:
            blocks, ids = batch["block"].to_pylist(), batch["id"].to_pylist()
            for at in range(0, len(ids), 500):
                texts = batch["text"].slice(at, 500).to_pylist()
                for b, doc_id, tokens in zip(blocks[at:], ids[at:], encoder.encode_batch(texts), strict=False):
                    if b != block:
                        done += [writer.close()] if writer else []
                        name = f"{folder}/part-{b:06d}-{xxhash.xxh64_hexdigest(np.random.bytes(16))}.tok"
                        writer, block = TokenFileWriter(name, dictionary, encoder.width), b
                    writer.add(doc_id, _with_end(tokens, encoder.width, end_id))
        done += [writer.close()] if writer else []
        if done:
            yield pa.RecordBatch.from_pylist(done)

    count = shuffle_partitions(spark)
    splits = id_splits(docs, "id", count)
    files = (docs.withColumn("block", block_of(splits, "id")).repartition(count, "block")
             .sortWithinPartitions("block", "id").select("block", "id", "text").mapInArrow(write, MANIFEST))
    return stored(files, "token-manifest")


_ENCODERS: dict[int, PieceEncoder] = {}


def _encoder(tokenizer_json: str) -> PieceEncoder:
    """The worker's encoder; its cache serves all tasks that the worker runs."""
    key = hash(tokenizer_json)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = PieceEncoder(tokenizer_json)
    return _ENCODERS[key]


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Per document of the files, read back: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it in id order; the
    checksum covers the ids as little-endian unsigned 32-bit integers. The
    manifest has one row per file, which is all that passes through the driver.
    """
    spark, start, files = manifest.sparkSession, 0, []
    ship_package(spark)
    for row in manifest.orderBy("first_id", "last_id").collect():
        files.append((row.file, start))
        start += row.tokens
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    if not files:
        return spark.createDataFrame([], schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file, rows = TokenFile(row["file"]), []
                starts = row["start"] + np.concatenate(([0], np.cumsum(file.counts.astype(np.int64))))
                for i, doc_id in enumerate(file.ids.tolist()):
                    ids = file.document(i)
                    rows.append((doc_id, int(starts[i]), len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                file.close()
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)],
                                                 names=["doc_id", "start", "n_tokens", "ids_crc32"])

    listed = small_table(spark, files, "file string, start long")
    return listed.repartition(min(len(files), shuffle_partitions(spark))).mapInArrow(read, schema)


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written to token files and read back, one row per document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return read_token_files(write_token_files(docs, tokenizer_file()))
