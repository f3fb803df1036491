"""Token ids of whole texts, made inside Spark tasks by the tokenizers library."""

from __future__ import annotations

import functools
import re

import numpy as np
from tokenizers import Tokenizer

# White space with the word after it, or with whatever follows. Byte-level BPE
# never merges across the start of such a piece, nor between a word's last letter
# and a sign, so a text's ids are its pieces' ids in a row.
PIECES = re.compile(r"\s*[^\W\d_]+(?!\w)|\s*\S+|\s+")


# Pieces that can be encoded many at a time, a line feed between them.
JOINABLE = re.compile(r" ?\S+")


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    Words repeat far more often than texts, so the ids of pieces are kept, up
    to ``max_kept`` of them; the library encodes the new pieces of a text.
    """

    def __init__(self, path: str, max_kept: int = 1_000_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.line_feed = self._ids("\n")[0]
        self.kept: dict[str, bytes] = {}
        self.max_kept = max_kept

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        joined = [p for p in pieces if JOINABLE.fullmatch(p)]
        found = {p: self._ids(p).tobytes() for p in pieces if not JOINABLE.fullmatch(p)}
        ids = self._ids("\n".join(joined))
        ends = [*np.flatnonzero(ids == self.line_feed).tolist(), len(ids)]
        start, raw = 0, ids.tobytes()
        for p, end in zip(joined, ends, strict=True) if joined else ():
            found[p] = raw[4 * start : 4 * end]
            start = end + 1
        return found

    def encode(self, text: str | None, end_id: int | None = None) -> bytes:
        """The ids of the text, then ``end_id``; a null text counts as empty."""
        pieces = PIECES.findall(text or "")
        ids = list(map(self.kept.get, pieces))
        if None in ids:
            new = self._encode_pieces(list({p for p, found in zip(pieces, ids) if found is None}))
            if len(self.kept) < self.max_kept:
                self.kept.update(new)
            ids = [new[p] if found is None else found for p, found in zip(pieces, ids)]
        if end_id is not None:
            ids.append(np.array([end_id], "<u4").tobytes())
        return b"".join(ids)


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per file and Python worker."""
    return TextEncoder(path)
