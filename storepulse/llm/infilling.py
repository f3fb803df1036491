"""Fill-in-the-middle examples: texts cut in three, the middle moved to the end.

Cuts fall between tokens (a run of letters, or any other character), so a text
must be counted before it can be cut. Corpora repeat themselves, and counting is
the dear part, so it is done once per passage: a rolling hash cuts texts into
chunks at places that depend on nothing but the characters just before them, so
shared passages give equal chunks. A chunk's token count, and whether letters
touch its ends, are kept under its content. Added up over a text's chunks they
say which chunk holds a cut, and only that chunk is read again.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.llm.shared import free_name

TOKEN = re.compile(r"[A-Za-z]+|[^A-Za-z]")
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

# In Latin-1, where all other characters become one sign: letters are equal, everything else is a space.
SHAPES = bytes(97 if chr(b).isascii() and chr(b).isalpha() else 32 for b in range(256))

WINDOW = 16  # characters that decide whether a chunk ends
MEAN_BITS = 8  # a chunk ends after one character in 2**8
LONGEST = 1 << 14


def chunks_of(text: str) -> list[str]:
    """The text in pieces that end where a hash of the last characters is small."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    rolling, factor, span = (codes + np.uint32(1)) * np.uint32(0x9E3779B1), 0x01000193, 1
    while span < WINDOW:  # from the hashes of ``span`` characters those of twice as many
        rolling[span:] += rolling[:-span] * np.uint32(factor)
        factor, span = factor * factor % (1 << 32), 2 * span
    ends = (np.flatnonzero(rolling >> np.uint32(32 - MEAN_BITS) == 0) + 1).tolist()
    chunks, start = [], 0
    for end in [*ends, len(text)]:
        while end - start > LONGEST:
            chunks.append(text[start : start + LONGEST])
            start += LONGEST
        if end > start:
            chunks.append(text[start:end])
        start = end
    return chunks


class TokenCounter:
    """Counts and finds tokens of whole texts, remembering up to ``max_kept`` chunks."""

    def __init__(self, max_kept: int = 200_000):
        self.kept: dict[str, tuple[int, bool, bool]] = {}
        self.max_kept = max_kept

    def summary(self, chunk: str) -> tuple[int, bool, bool]:
        """Number of tokens, and whether the first and the last one are letters."""
        found = self.kept.get(chunk)
        if found is None:
            shape = chunk.encode("latin-1", "replace").translate(SHAPES)
            found = shape.count(b" ") + len(shape.split()), shape[0] == 97, shape[-1] == 97
            if len(self.kept) >= self.max_kept:
                self.kept.clear()
            self.kept[chunk] = found
        return found

    def cut(self, text: str, draws: tuple[int, int]) -> tuple[int, int, int]:
        """The text's tokens, and the characters before and up to the end of its
        middle. Each draw, modulo one more than the tokens, is a cut."""
        chunks = chunks_of(text)
        before, continued, total, starts, start, in_word = [], [], 0, [], 0, False
        for chunk in chunks:
            tokens, first, last = self.summary(chunk)
            continued.append(in_word and first)  # its first token began in the chunk before
            before.append(total)
            starts.append(start)
            total, start, in_word = total + tokens - continued[-1], start + len(chunk), last

        def place(token: int) -> int:
            if token == total:
                return len(text)
            i = bisect_right(before, token) - 1
            return starts[i] + next(islice(TOKEN.finditer(chunks[i]), token - before[i] + continued[i], None)).start()

        first, second = sorted(d % (total + 1) for d in draws)
        return total, place(first), place(second)


CUTS = T.StructType().add("tokens", T.LongType()).add("start", T.IntegerType()).add("end", T.IntegerType())


@F.pandas_udf(CUTS)
def _cuts(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    counter = TokenCounter()
    for texts, *draws in batches:
        rows = [counter.cut(text, pair) for text, *pair in zip(texts, *draws)]
        yield pd.DataFrame(rows, columns=["tokens", "start", "end"])


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four 32-bit numbers that depend on the document's id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """``docs`` (doc_id, text) with ``output``, the text as a model is to see it,
    its ``form``, ``tokens``, ``prefix_chars`` and ``middle_chars``.

    Forms: 'psm' is ``<P>``prefix``<S>``suffix``<M>``middle, 'spm'
    ``<S>``suffix``<P>``prefix``<M>``middle, 'plain' the text as it is, for
    ``plain_percent`` of the documents and for texts that are empty or hold one
    of the marks. A null text counts as empty. Documents without an id all draw
    the same numbers. Repeated rows and other columns pass through; columns
    named like the added ones are replaced.
    """
    cut, text = free_name(docs, "cut"), F.coalesce("text", F.lit(""))
    first, second, form, order = _draws(F.col("doc_id"), seed)
    has_mark = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    is_plain = (text == "") | has_mark | (form % 100 >= 100 - plain_percent)
    start, end = F.col(f"{cut}.start"), F.col(f"{cut}.end")
    prefix, middle = F.substring(text, F.lit(1), start), F.substring(text, start + 1, end - start)
    suffix = F.substring(text, end + 1, F.length(text))
    added = {
        "output": F.when(is_plain, text)
        .when(order % 100 < suffix_first_percent, F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)),
        "form": F.when(is_plain, PLAIN).when(order % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST),
        "tokens": F.col(f"{cut}.tokens"),
        "prefix_chars": F.when(~is_plain, start.cast("long")),
        "middle_chars": F.when(~is_plain, (end - start).cast("long")),
    }
    return docs.withColumn(cut, _cuts(text, first, second)).withColumns(added).drop(cut)


def original_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given, from its output and form."""

    def parts(second_mark: str) -> tuple[Column, Column]:
        moved = F.substring_index(output, MIDDLE, 1)
        first = F.substring_index(moved, second_mark, 1)
        return F.substring(first, F.lit(1 + len(second_mark)), F.length(first)), F.substring_index(moved, second_mark, -1)

    middle = F.substring_index(output, MIDDLE, -1)
    prefix, suffix = parts(SUFFIX)
    suffix_first, prefix_second = parts(PREFIX)
    return (
        F.when(form == PLAIN, output)
        .when(form == SUFFIX_FIRST, F.concat(prefix_second, middle, suffix_first))
        .otherwise(F.concat(prefix, middle, suffix))
    )
