"""Best-fit packing of documents into training sequences.

Each document is a vector of tokens, documents and attention cost (the square
of its tokens), and each sequence has a capacity for all three. Documents are
packed largest first into the open sequence that suits them best among those
that have room in every respect.

Packing happens in the task that tokenizes, over blocks of thousands of
documents, so token ids are never shuffled; only a block's last sequences can
stay part-filled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from storepulse.llm.tokens import encoder

PACKED = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
TYPES = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())


def best_fit(lengths: np.ndarray, capacity: np.ndarray, weights: np.ndarray, rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each length.

    ``capacity`` holds the tokens, documents and attention cost of a sequence.
    ``rule`` "norm" takes the sequence whose weighted capacity left over after
    the document is smallest, "dot" the one whose free capacity points most
    along the document's needs. The first of equals wins.
    """
    if rule not in ("norm", "dot"):
        raise ValueError(f"no packing rule {rule!r}")
    needs = np.stack([lengths, np.ones_like(lengths), lengths * lengths], axis=1) / capacity
    bins, offsets = np.zeros(len(lengths), "i8"), np.zeros(len(lengths), "i8")
    free, used, ids = np.empty((len(lengths), 3)), np.zeros(len(lengths), "i8"), np.empty(len(lengths), "i8")
    n_open = n_bins = 0
    smallest = needs.min(axis=0) if len(needs) else None
    for i in np.argsort(-lengths, kind="stable"):
        room = free[:n_open] - needs[i]
        fits = np.flatnonzero((room >= -1e-12).all(axis=1))
        if len(fits):
            score = (room[fits] ** 2) @ weights if rule == "norm" else -(free[fits] * needs[i]) @ weights
            at = fits[np.argmin(score)]
        else:
            at = n_open
            free[at], used[at], ids[at] = 1.0, 0, n_bins
            n_open, n_bins = n_open + 1, n_bins + 1
        bins[i], offsets[i] = ids[at], used[at]
        free[at] -= needs[i]
        used[at] += lengths[i]
        if (free[at] < smallest - 1e-12).any():  # nothing fits any more: the last open one takes its place
            n_open -= 1
            free[at], used[at], ids[at] = free[n_open], used[n_open], ids[n_open]
    return bins, offsets


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_tokens: int = 1024,
    max_documents: int | None = None,
    max_attention: int | None = None,
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0),
    rule: str = "norm",
    block_bytes: int = 64 << 20,
) -> DataFrame:
    """Pack the whole texts of ``docs`` (doc_id, text), each with ``end_id``
    after it, into sequences of at most ``max_tokens``.

    Only longer documents are cut, into pieces of ``max_tokens`` of which the
    first may be shorter. Returns a row per piece: its number and start in the
    document, its length and ids (little-endian unsigned 32-bit numbers), its
    sequence and its offset there. Without ``max_documents`` and
    ``max_attention`` any number of documents may share a sequence. A null
    text counts as empty (one end id); rows that repeat a doc_id, or have
    none, are packed one by one; an empty table gives no rows.
    """
    most_attention = max_attention or max_tokens * max_tokens
    if most_attention < max_tokens * max_tokens:
        max_tokens = int(most_attention**0.5)  # a longer piece could never be placed
    capacity = np.array([max_tokens, max_documents or max_tokens, most_attention], float)

    def packed(pieces: list[tuple], first: int) -> tuple[pa.RecordBatch, int]:
        columns = list(zip(*pieces))
        bins, offsets = best_fit(np.array(columns[3]), capacity, np.array(weights), rule)
        columns += [bins + first, offsets]
        names = [field.split()[0] for field in PACKED.split(", ")]
        out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, TYPES)], names)
        return out, first + int(bins.max()) + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode
        first, pieces, held = TaskContext.get().partitionId() << 40, [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py(), end_id)
                n, start = len(ids) // 4, 0
                for piece in range(-(-n // max_tokens)):
                    length = (n - 1) % max_tokens + 1 if piece == 0 else max_tokens
                    pieces.append((doc_id, piece, start, length, ids[4 * start : 4 * (start + length)]))
                    start += length
                held += len(ids)
                if held >= block_bytes:
                    out, first = packed(pieces, first)
                    pieces, held = [], 0
                    yield out
        if pieces:
            yield packed(pieces, first)[0]

    return docs.select("doc_id", "text").mapInArrow(pack, PACKED)
