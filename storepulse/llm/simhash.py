"""Near duplicates by SimHash.

Documents become 64-bit fingerprints; fingerprints that differ in few bits are
linked, and linked documents form a group. Texts are read once; everything
after works on one row per distinct fingerprint.

Two fingerprints that differ in k bits have equal blocks of bits left over, so
joins on pairs of equal blocks find every candidate. A table of distances to
fixed pivots then discards pairs: if two distances to one pivot differ by more
than k, so do the fingerprints. What is left is compared bit by bit.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.components import connected_components
from storepulse.llm.shared import cut_lineage

SEED = 42
PIVOTS = 8


def fingerprint(text: str | None, words_per_shingle: int) -> int:
    """The SimHash of the text's word shingles as a signed 64-bit number.

    A bit is 1 if more than half of the shingles' XXH64 hashes have it. A text
    with fewer words is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return 0
    line, k = b" ".join(words), min(words_per_shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])[: len(words) - k + 1]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(line[a:b], SEED) for a, b in zip(starts.tolist(), (ends[k - 1 :] - 1).tolist())])
    bits = np.unpackbits(np.frombuffer(hashes, "u1")).view("<u8").reshape(-1, 8)
    # Eight bits are added at a time, one to a byte, over as many rows as a byte can count.
    sums = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0).view("u1").reshape(-1, 64)
    return int(np.packbits(sums.sum(axis=0, dtype="i8") * 2 > len(bits)).view(">i8")[0])


def with_fingerprint(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """``docs`` with a bigint column ``fingerprint`` of the whole text."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, words_per_shingle) for t in texts], dtype="i8")

    return docs.withColumn("fingerprint", of("text"))


def _blocks(fp: Column, max_distance: int) -> Column:
    """A key for each pair of blocks, of max_distance + 2, that may be equal."""
    n = max_distance + 2
    edges = [round(64 * i / n) for i in range(n + 1)]
    masks = [sum(1 << b for b in range(a, z)) for a, z in zip(edges, edges[1:])]
    keys = []
    for i, (a, b) in enumerate(itertools.combinations(masks, 2)):
        mask = (a | b) - ((a | b) >> 63 << 64)  # as a signed number
        keys.append(F.struct(F.lit(i).alias("table"), fp.bitwiseAND(F.lit(mask).cast("long")).alias("bits")))
    return F.array(*keys)


def near_pairs(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """All pairs a < b of distinct fingerprints with at most ``max_distance``
    differing bits. The input has one bigint column of distinct values."""
    pivots = np.random.default_rng(SEED).integers(-(1 << 63), (1 << 63) - 1, PIVOTS).tolist()
    fp = F.col(fingerprints.columns[0])
    rows = fingerprints.select(
        fp.alias("fp"),
        *[F.bit_count(fp.bitwiseXOR(F.lit(p).cast("long"))).cast("byte").alias(f"d{i}") for i, p in enumerate(pivots)],
        F.explode(_blocks(fp, max_distance)).alias("block"),
    ).select("fp", *[f"d{i}" for i in range(PIVOTS)], "block.table", "block.bits")
    a, b = rows.alias("a"), rows.alias("b")
    apart = F.greatest(*[F.abs(F.col(f"a.d{i}") - F.col(f"b.d{i}")) for i in range(PIVOTS)])
    differing = F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp")))
    same_block = (F.col("a.table") == F.col("b.table")) & (F.col("a.bits") == F.col("b.bits"))
    near = (F.col("a.fp") < F.col("b.fp")) & (apart <= max_distance) & (differing <= max_distance)
    return a.join(b, same_block & near).select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """Each row's doc_id, fingerprint and ``component_id``: the smallest doc_id
    among the documents that links lead to from it, itself included.

    Texts without words share fingerprint 0 and are linked like others. Rows
    without a doc_id belong to groups but never name one, unless no row of the
    group has an id. An empty table gives no rows.
    """
    marked = cut_lineage(with_fingerprint(docs.select("doc_id", "text"), words_per_shingle).drop("text"), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(near_pairs(distinct.select("fingerprint"), max_distance))
    named = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_fingerprint = named.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(by_fingerprint, "fingerprint").select("doc_id", "fingerprint", "component_id")
