"""Spelling variants: words one edit apart, grouped under the commonest form.

Comparing all words with each other is out of reach, and a word has hundreds of
one-edit neighbours over a whole alphabet. So letters are first hashed to a few
symbols. One edit of a word is at most one edit of its reduced form, and over a
few symbols all such edits are few; joined with the reduced vocabulary they
propose every pair of near words, which the words themselves then confirm.

Every join here has sides that grow with the vocabulary and are far larger than
their files suggest, so all are merge joins: none is ever sent whole to each task.
"""

from __future__ import annotations

import itertools
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.llm.shared import cut_lineage

SYMBOLS = "abcdef"
LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
REDUCED = "".join(SYMBOLS[zlib.crc32(c.encode()) % len(SYMBOLS)] for c in LETTERS)

CHARS_AT_ONCE = 1 << 25

# In Latin-1 every letter is one byte, and every other byte becomes a space.
TO_WORDS = bytes(b if chr(b) in LETTERS else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    """Runs of the letters a-z, A-Z and U+00C0 to U+00FF in Latin-1, A-Z lower-cased."""
    return text.encode("latin-1", "replace").lower().translate(TO_WORDS).split()


class WordCounter:
    """Counts the words of many texts, numbered in the order they turn up."""

    SHORT = 64  # bytes of UTF-8

    def __init__(self, min_chars: int, slip_one_in: int | None):
        self.min_chars, self.slip_one_in = min_chars, slip_one_in
        self.counts: Counter[bytes] = Counter()

    def _numbers(self, texts: list[str]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """The different words, and the number and text of every word."""
        seen: defaultdict[bytes, int] = defaultdict(itertools.count().__next__)
        found = [[w for w in words_of(text) if len(w) >= self.min_chars] for text in texts]
        sizes = list(map(len, found))
        numbers = np.fromiter(map(seen.__getitem__, itertools.chain.from_iterable(found)), "i8", sum(sizes))
        return list(seen), numbers, np.repeat(np.arange(len(texts)), sizes)

    def _draws(self, words: list[bytes], numbers: np.ndarray, texts: np.ndarray, ids: list[str]) -> np.ndarray:
        """CRC-32 of "id:word" in UTF-8 for every word. The checksum of a text
        after another differs from its own by a term that only its length and
        the other's checksum decide, so one table row per id serves all words."""
        encoded = [w if w.isascii() else w.decode("latin-1").encode() for w in words]
        own, size = np.array(list(map(zlib.crc32, encoded)), "u4"), np.array(list(map(len, encoded)), "i8")
        seeds, zeros = [zlib.crc32(f"{i}:".encode()) for i in ids], [b"\0" * n for n in range(self.SHORT)]
        after = np.array([[zlib.crc32(z, seed) for z in zeros] for seed in seeds], "u4") ^ np.array(list(map(zlib.crc32, zeros)), "u4")
        draws = own[numbers] ^ after[texts, np.minimum(size, self.SHORT - 1)[numbers]]
        for at in np.flatnonzero(size[numbers] >= self.SHORT).tolist():
            draws[at] = zlib.crc32(encoded[numbers[at]], seeds[texts[at]])
        return draws

    def add(self, ids: list[str], texts: list[str]) -> None:
        words, numbers, owners = self._numbers(texts)
        if not words:
            return
        if self.slip_one_in:
            draws = self._draws(words, numbers, owners, ids)
            slips = draws % self.slip_one_in == 0
            for number, draw in zip(numbers[slips].tolist(), draws[slips].tolist()):
                word = words[number]
                at = draw % len(word)
                if len(word) > self.min_chars:
                    self.counts[word[:at] + word[at + 1 :]] += 1
            numbers = numbers[~slips]
        for word, n in zip(words, np.bincount(numbers, minlength=len(words)).tolist()):
            self.counts[word] += n


def vocabulary(docs: DataFrame, min_chars: int = 5, min_count: int = 3, slip_one_in: int | None = None, max_kept: int = 1_000_000) -> DataFrame:
    """``word`` and ``n`` of every word of the texts with at least ``min_chars``
    letters and ``min_count`` occurrences. Null texts have none.

    With ``slip_one_in``, about one in so many words of a document loses a
    letter, always the same for the same document and word: a way to see how
    well variants are found. A task passes its counts on when it holds
    ``max_kept`` words.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = WordCounter(min_chars, slip_one_in)

        def counted() -> pd.DataFrame:
            return pd.DataFrame({"word": [w.decode("latin-1") for w in counter.counts], "n": list(counter.counts.values())})

        for batch in batches:
            for _, part in batch.groupby(batch["text"].str.len().cumsum() // CHARS_AT_ONCE):
                counter.add(part["doc_id"].tolist(), part["text"].tolist())
                if len(counter.counts) >= max_kept:
                    yield counted()
                    counter.counts.clear()
        if counter.counts:
            yield counted()

    texts = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    counted = texts.mapInPandas(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def half_neighbourhood(reduced: str) -> list[str]:
    """The reduced word itself, with each symbol deleted, and with each replaced
    by every later symbol. What is left out, insertions and earlier symbols, are
    the same pairs seen from the other word."""
    cuts = [(reduced[:i], c, reduced[i + 1 :]) for i, c in enumerate(reduced)]
    found = {reduced, *(a + b for a, _, b in cuts)}
    found.update(a + s + b for a, c, b in cuts for s in SYMBOLS[SYMBOLS.index(c) + 1 :])
    return list(found)


@F.pandas_udf(T.ArrayType(T.StringType()))
def _half_neighbourhoods(reduced: pd.Series) -> pd.Series:
    return pd.Series([half_neighbourhood(r) for r in reduced])


def near_words(words: DataFrame) -> DataFrame:
    """``word`` and ``near`` for all pairs of ``words`` (word) that differ by one
    inserted, deleted or replaced character, each pair in both orders."""
    reduced = words.select("word", F.translate("word", LETTERS, REDUCED).alias("reduced"))
    edits = reduced.select("word", F.explode(_half_neighbourhoods("reduced")).alias("reduced"))
    others = reduced.select(F.col("word").alias("near"), "reduced")
    # Equal reduced words meet from both sides; other pairs meet once, or twice if two edits lead to the same word.
    pairs = edits.join(others.hint("merge"), "reduced").where((F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
    ordered = pairs.select(F.least("word", "near").alias("a"), F.greatest("word", "near").alias("b")).distinct()
    return ordered.select(F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")), F.struct(F.col("b").alias("word"), F.col("a").alias("near")))).alias("p")).select("p.*")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that the links ``word``, ``form`` lead
    to. Links are followed in doubling steps: first one, then two, four, ..."""
    links = cut_lineage(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = cut_lineage(links.join(onward.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if links.where("moved").isEmpty():
            return links.drop("moved")
        links = links.drop("moved")


def spelling_variants(words: DataFrame, min_ratio: float = 2) -> DataFrame:
    """``words`` (word, n) with ``n_near``, the number of near words, the word's
    likely right ``form`` with its ``form_n``, and ``root``.

    The form is the commonest near word, of equally common ones the first in
    code-point order, if it is ``min_ratio`` times as common, else null. The root
    is where forms lead in the end, the word itself if it has none. Words must be
    distinct, as ``vocabulary`` returns them. An empty table gives an empty one.
    """
    words = cut_lineage(words.select("word", "n"), "words")
    counted = near_words(words).join(words.withColumnsRenamed({"word": "near", "n": "near_n"}).hint("merge"), "near")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    found = counted.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    has_form = -F.col("best.minus_n") >= min_ratio * F.col("n")
    formed = cut_lineage(
        words.join(found.hint("merge"), "word", "left").select(
            "word", F.when(has_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, -F.col("best.minus_n")).alias("form_n")
        ),
        "word-forms",
    )
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
