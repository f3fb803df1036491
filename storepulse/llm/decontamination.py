"""Benchmark decontamination by greedy string tiling.

A test item counts as leaked into a document if tiles, runs of words that both
share, cover enough of the item. The order of the tiles does not matter, so
reordered passages are caught too. Karp-Rabin hashes of short word runs find the
seeds; the longest match among unmarked words becomes the next tile until none
of the least length is left.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
BASE = 1_000_003  # of the rolling hash, modulo 2**64
LEAKS = "array<struct<item_id:long,coverage:double>>"


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def run_hashes(ids: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` ids."""
    out = np.zeros(max(0, len(ids) - size + 1), "u8")
    for k in range(size):
        out = out * np.uint64(BASE) + ids[k : k + len(out)].astype("u8")
    return out


def tile(item: list[int], doc: list[int], seeds: list[tuple[int, int]], min_run: int) -> int:
    """How many words of ``item`` the tiles cover. ``seeds`` are the places, in
    the item and in the document, where a run of ``min_run`` words may match."""
    in_item, in_doc, covered = bytearray(len(item)), set(), 0
    while True:
        longest, found = min_run, []
        for i, j in seeds:
            if i and j and item[i - 1] == doc[j - 1] and not in_item[i - 1] and j - 1 not in in_doc:
                continue  # part of a longer match
            n = 0
            while i + n < len(item) and j + n < len(doc) and item[i + n] == doc[j + n] and not in_item[i + n] and j + n not in in_doc:
                n += 1
            if n > longest:
                longest, found = n, []
            if n == longest:
                found.append((i, j))
        if not found:
            return covered
        for i, j in found:
            if not any(in_item[i : i + longest]) and in_doc.isdisjoint(range(j, j + longest)):
                in_item[i : i + longest] = b"\1" * longest
                in_doc.update(range(j, j + longest))
                covered += longest
        seeds = [(i, j) for i, j in seeds if not in_item[i] and j not in in_doc]


class ItemIndex:
    """The seeds of a block of test items. Items of fewer than ``min_run``
    words must occur as a whole; those without words never match."""

    def __init__(self, items: list[tuple[int | None, str | None]], min_run: int):
        self.vocabulary: dict[str, int] = {}
        self.items, self.min_run = [], min_run
        self.seeds: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for item_id, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words(text)]
            size = min(min_run, len(ids))
            if size:
                for at, h in enumerate(run_hashes(np.array(ids), size).tolist()):
                    self.seeds[size][h].append((len(self.items), at))
                self.items.append((item_id, ids))
        self.known = {size: np.array(sorted(found), "u8") for size, found in self.seeds.items()}

    def leaks(self, text: str | None, min_coverage: float) -> list[dict]:
        ids = np.array([self.vocabulary.get(w, 0) for w in words(text)], "i8")
        hits = defaultdict(list)
        for size, known in self.known.items():
            hashes = run_hashes(ids, size)
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            for j in np.flatnonzero(known[place] == hashes).tolist():
                for item, i in self.seeds[size][int(hashes[j])]:
                    hits[item].append((i, j))
        found, doc = [], ids.tolist() if hits else []
        for item, seeds in hits.items():
            item_id, own = self.items[item]
            size = min(self.min_run, len(own))
            reach = len({i + k for i in {i for i, _ in seeds} for k in range(size)})
            if reach >= min_coverage * len(own):
                coverage = tile(own, doc, seeds, size) / len(own)
                if coverage >= min_coverage:
                    found.append({"item_id": item_id, "coverage": coverage})
        return sorted(found, key=lambda x: (x["item_id"] is not None, x["item_id"]))


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[int | None, str | None]]]:
    block, held = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        block.append((row.item_id, row.text))
        held += len(row.text or "")
        if held >= block_chars:
            yield block
            block, held = [], 0
    if block:
        yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_run: int = 5, min_coverage: float = 0.8, block_chars: int = 2_000_000) -> DataFrame:
    """``docs`` with ``leaks``: the test items (item_id, text) of which tiles of
    at least ``min_run`` words cover ``min_coverage`` or more, by item_id.

    The benchmark goes to the tasks in blocks of about ``block_chars``, so its
    size bounds the number of passes, not memory; documents are never
    shuffled. Null and empty texts have no leaks; an item_id that repeats is
    reported once per text that leaks, and so are items without an id, which
    come first with a null item_id. Other columns pass through; a column
    named ``leaks`` is replaced.
    """

    def finder(items: list[tuple[int | None, str | None]]) -> Column:
        @F.pandas_udf(LEAKS)
        def leaks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            index = ItemIndex(items, min_run)
            for texts in batches:
                yield pd.Series([index.leaks(t, min_coverage) for t in texts])

        return leaks("text")

    found = [finder(block) for block in _blocks(benchmark, block_chars)]
    return docs.withColumn("leaks", F.array_sort(F.concat(*found)) if found else F.array().cast(LEAKS))
