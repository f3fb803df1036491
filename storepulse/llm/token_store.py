"""Token files: every document's ids as its own zstandard frame, all frames
sharing one trained dictionary, with an offset index for reading single
documents.

A store is a folder:

* ``dictionary``: the shared zstandard dictionary.
* ``NNNNNN.tok``: documents in ascending doc_id order, over the files too. A
  file is the magic ``TOKS``, one byte for the bytes per id (2 or 4), the
  dictionary's SHA-256, the frames, the index (one ``INDEX`` record per
  document) and at the end the index's offset as an unsigned 64-bit number.
* ``manifest``: a Parquet table with one row per file, of those files that a
  finished task wrote. ``start`` is the number of ids in all files before.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.llm.shared import id_sample
from storepulse.llm.tokens import encoder

MAGIC = b"TOKS"
INDEX = np.dtype([("doc_id", "<i8"), ("offset", "<u8"), ("size", "<u4"), ("n_tokens", "<u4")])
MANIFEST = "shard int, file string, n_docs long, n_tokens long"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)


def train_dictionary(docs: DataFrame, tokenizer_path: str, id_bytes: int, sample_docs: int, size: int) -> bytes:
    """A dictionary from the ``sample_docs`` documents whose id hashes are
    smallest; empty if they hold too little to learn from."""
    rows = id_sample(docs, sample_docs).select("text").toLocalIterator()
    encode = encoder(tokenizer_path).encode
    samples = [np.frombuffer(encode(r.text), "<u4").astype(f"<u{id_bytes}").tobytes() for r in rows]
    try:
        return zstandard.train_dictionary(size, [s for s in samples if s]).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write_shard(batches: Iterator[pd.DataFrame], folder: str, tokenizer_path: str, end_id: int, id_bytes: int, dictionary: bytes) -> Iterator[pd.DataFrame]:
    shard = TaskContext.get().partitionId()
    encode = encoder(tokenizer_path).encode
    zd = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compress = zstandard.ZstdCompressor(level=1, dict_data=zd).compress
    # Each attempt of a task writes a file of its own; the manifest names the one that counts.
    name = f"{shard:06d}-{uuid.uuid4().hex[:8]}.tok"
    store, root = _open(folder)
    index: list[tuple[int, int, int, int]] = []
    with store.open_output_stream(f"{root}/{name}") as out:
        head = MAGIC + bytes([id_bytes]) + hashlib.sha256(dictionary).digest()
        out.write(head)
        at = len(head)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.frombuffer(encode(text, end_id), "<u4")
                frame = compress(ids.astype(f"<u{id_bytes}").tobytes())
                out.write(frame)
                index.append((doc_id, at, len(frame), len(ids)))
                at += len(frame)
        records = np.array(index, INDEX)
        out.write(records.tobytes())
        out.write(np.uint64(at).tobytes())
    yield pd.DataFrame({"shard": [shard], "file": [name], "n_docs": [len(index)], "n_tokens": [int(records["n_tokens"].sum())]})


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_bytes: int = 2, sample_docs: int = 2000, dictionary_size: int = 64 << 10) -> None:
    """Write the whole texts of ``docs`` (doc_id, text) as a token store.

    A null text counts as empty and gets ``end_id`` alone; an empty table gives
    a store without files. Rows that repeat a doc_id are all written; rows
    without a doc_id can't be looked up and raise an error, as do ids that
    ``id_bytes`` can't hold.
    """
    if max(encoder(tokenizer_path).tokenizer.get_vocab_size() - 1, end_id) >= 1 << 8 * id_bytes:
        raise ValueError(f"the tokenizer's ids need more than {id_bytes} bytes")
    docs = docs.select(F.assert_true(F.col("doc_id").isNotNull(), F.lit("a document without doc_id")).alias("ok"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    dictionary = train_dictionary(docs, tokenizer_path, id_bytes, sample_docs, dictionary_size)
    store, root = _open(folder)
    store.create_dir(root, recursive=True)
    with store.open_output_stream(f"{root}/dictionary") as out:
        out.write(dictionary)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _write_shard(batches, folder, tokenizer_path, end_id, id_bytes, dictionary)

    ordered = docs.where("ok is null").select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(write, MANIFEST).write.parquet(f"{folder}/manifest")


class Shard:
    """One file of a store, for reading any of its documents."""

    def __init__(self, folder: str, name: str):
        store, root = _open(folder)
        dictionary = store.open_input_stream(f"{root}/dictionary").read()
        self.file = store.open_input_file(f"{root}/{name}")
        head = self.file.read(len(MAGIC) + 33)
        if head[:4] != MAGIC or head[5:] != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{name} is no token file made with the dictionary in {folder}")
        self.dtype = f"<u{head[4]}"
        size = self.file.size()
        end = int(np.frombuffer(self.file.read_at(8, size - 8), "<u8")[0])
        self.index = np.frombuffer(self.file.read_at(size - 8 - end, end), INDEX)
        zd = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        self.decompress = zstandard.ZstdDecompressor(dict_data=zd).decompress

    def ids(self, row: int) -> np.ndarray:
        """The ids of the file's document number ``row``, reading only its frame."""
        at = self.index[row]
        return np.frombuffer(self.decompress(self.file.read_at(int(at["size"]), int(at["offset"]))), self.dtype).astype("<u4")

    def find(self, doc_id: int) -> np.ndarray | None:
        """The ids of the first document with this id."""
        row = int(np.searchsorted(self.index["doc_id"], doc_id))
        return self.ids(row) if row < len(self.index) and self.index["doc_id"][row] == doc_id else None


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The store's files with ``start``, the number of ids in the files before."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a store: doc_id, start (the ids of all documents
    before it) and ids (little-endian unsigned 32-bit numbers)."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, start in zip(batch["file"], batch["start"]):
                shard = Shard(folder, name)
                starts = start + np.concatenate([[0], np.cumsum(shard.index["n_tokens"], dtype="i8")])[:-1]
                for a in range(0, len(starts), 1000):
                    part = slice(a, a + 1000)
                    ids = [shard.ids(i).tobytes() for i in range(len(starts))[part]]
                    yield pd.DataFrame({"doc_id": shard.index["doc_id"][part], "start": starts[part], "ids": ids})

    files = read_manifest(spark, folder)
    return files.repartition(max(1, files.count())).mapInPandas(read, "doc_id long, start long, ids binary")
