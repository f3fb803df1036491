"""Secrets in texts: known forms of keys, and strings too random to be words.

Everything is built from Spark's own functions. Known forms are found by
patterns. Further candidates are long runs of key characters; a window slides
over each, and its Shannon entropy follows from the counts of the one character
that enters and the one that leaves. Candidates whose most random window
reaches their character class's threshold are reported unless the allow-list
suppresses them.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.shared import free_name

ASSIGN, ACCESS, HEX = "assign", "access", "hex"
RANDOM_HEX, RANDOM_TEXT, RANDOM_LOWER, RANDOM_UPPER = "random_hex", "random_text", "random_lower", "random_upper"
KINDS = (ASSIGN, ACCESS, HEX, RANDOM_HEX, RANDOM_TEXT, RANDOM_LOWER, RANDOM_UPPER)

# Character classes of random strings; the first that matches counts. Those of one case hold no
# signs, since words and numbers joined by dashes or slashes are as varied as keys.
CLASSES = {
    RANDOM_HEX: r"^[0-9A-Fa-f]+$",
    RANDOM_TEXT: r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])",
    RANDOM_LOWER: r"^(?=.*[0-9])(?=.*[a-z])[a-z0-9]+=*$",
    RANDOM_UPPER: r"^(?=.*[0-9])(?=.*[A-Z])[A-Z0-9]+=*$",
}

ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
CANDIDATE = r"(([A-Za-z0-9+/_-]{24,}={0,2}))"

BLOCK, PIECE = 256, 128

# Strings that look random but are no secrets: examples, placeholders, UUIDs, plain sequences.
ALLOWED = (
    r"(?i)example|sample|dummy|placeholder|changeme",
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$",
    r"(?i)abcdefgh|12345678|qwertyui",
)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def matches(text: Column, pattern: str, value_group: int = 1) -> Column:
    """Leftmost non-overlapping matches: an array of (start, end, value), in
    code points. ``value_group`` counts the pattern's own groups."""
    # Each find starts where the last ended and takes the gap along, whose length places the match.
    whole = F.lit(rf"(?s)\G(.*?)({pattern})")
    parts = F.arrays_zip(*[F.regexp_extract_all(text, whole, F.lit(g)).alias(n) for n, g in (("gap", 1), ("found", 2), ("value", 2 + value_group))])
    no_spans = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def add(done: Column, part: Column) -> Column:
        start = done["end"] + F.length(part["gap"])
        end = start + F.length(part["found"])
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("end"), F.concat(done["spans"], F.array(span)).alias("spans"))

    # Each step copies what it has gathered so far, so spans are gathered by the block, and then the blocks.
    def add_block(done: Column, block: Column) -> Column:
        start = F.struct(done["end"].alias("end"), no_spans.alias("spans"))
        return once(F.aggregate(block, start, add), lambda x: F.struct(x["end"].alias("end"), F.concat(done["blocks"], F.array(x["spans"])).alias("blocks")))

    def gather(found: Column) -> Column:
        first = F.sequence(F.lit(1), F.greatest(F.size(found), F.lit(1)), F.lit(BLOCK))
        blocks = F.transform(first, lambda i: F.slice(found, i, F.lit(BLOCK)))
        nothing = F.struct(F.lit(0).alias("end"), F.array().cast("array<array<struct<start:int,end:int,value:string>>>").alias("blocks"))
        return F.aggregate(blocks, nothing, add_block, lambda done: F.flatten(done["blocks"]))

    return once(parts, gather)


def peak_entropy(value: Column, window: int) -> Column:
    """The largest Shannon entropy, in bits a character, of any ``window``
    characters in a row; 0 for shorter strings."""
    # Finding a place in a string takes longer the further in it is, so long strings go in pieces.
    starts = F.sequence(F.lit(1), F.greatest(F.length(value), F.lit(1)), F.lit(PIECE))
    pieces = F.transform(starts, lambda i: F.substr(value, i, F.lit(PIECE + window - 1)))
    return F.array_max(F.transform(pieces, lambda piece: _peak_entropy(piece, window)))


def _peak_entropy(value: Column, window: int) -> Column:
    weight = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 1)])

    def count(within: Column, char: Column) -> Column:
        return F.length(within) - F.length(F.replace(within, char))

    def slide(state: Column, i: Column) -> Column:
        # total is the sum of n log n over the window's character counts n.
        before = F.substr(value, F.greatest(i - window, F.lit(1)), F.least(i - 1, F.lit(window)))
        full = i > window
        leaving, kept = F.substr(before, F.lit(1), F.lit(1)), F.when(full, F.substr(before, F.lit(2))).otherwise(before)
        n_out, n_in = count(before, leaving), count(kept, F.substr(value, i, F.lit(1)))
        out = F.when(full, F.get(weight, n_out) - F.get(weight, n_out - 1)).otherwise(0.0)
        total = state["total"] - out + F.get(weight, n_in + 1) - F.get(weight, n_in)
        entropy = F.when(i >= window, F.lit(math.log2(window)) - total / window).otherwise(0.0)
        return F.struct(total.alias("total"), F.greatest(state["peak"], entropy).alias("peak"))

    start = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("peak"))
    return F.aggregate(F.sequence(F.lit(1), F.length(value)), start, slide, lambda s: s["peak"])


def _spans(kind: str, found: Column) -> Column:
    """The matches as spans that sort by start, then by kind."""
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")))


def find_secrets(
    docs: DataFrame,
    window: int = 24,
    hex_bits: float = 3.0,
    text_bits: float = 4.0,
    allowed: tuple[str, ...] = ALLOWED,
    lower_bits: float = 3.75,
    upper_bits: float = 3.65,
) -> DataFrame:
    """``docs`` with ``found``: an array of (start, rank, end, kind) in code
    points, end exclusive, by start and then in the order of ``KINDS``.

    Each character class has its own threshold of entropy, in bits a character:
    the fewer characters a class has, the less a random string of it reaches.
    The allow-list and known forms suppress only strings found by entropy.
    Null and empty texts have an empty array. Other columns and repeated rows
    pass through; a column named ``found`` is replaced.
    """
    known_name, candidates_name = free_name(docs, "known"), free_name(docs, "candidates")
    text = F.coalesce(F.col("text"), F.lit(""))
    lower = F.lower(text)
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def where(may_match: Column, pattern: str, value_group: int = 1) -> Column:
        return F.when(may_match, matches(text, pattern, value_group)).otherwise(none)

    named = lower.contains("passw") | lower.contains("secret") | lower.contains("token") | lower.contains("key")
    assigned = F.filter(where(named, ASSIGNED, 2), lambda m: F.length(m["value"]) >= 8)
    known = F.concat(
        _spans(ASSIGN, assigned),
        _spans(ACCESS, where(text.contains("AKIA"), "(AKIA[A-Z0-9]{12,})")),
        _spans(HEX, where(text.rlike("[0-9a-f]{32}"), "([0-9a-f]{32,})")),
    )

    bits = {RANDOM_HEX: hex_bits, RANDOM_TEXT: text_bits, RANDOM_LOWER: lower_bits, RANDOM_UPPER: upper_bits}

    def random(kind: str) -> Column:
        def accept(m: Column) -> Column:
            value = m["value"]
            shape = value.rlike(CLASSES[kind])
            if kind != RANDOM_HEX:
                shape = shape & ~value.rlike(CLASSES[RANDOM_HEX])
            plain = F.lit(True)
            for pattern in allowed:
                plain = plain & ~value.rlike(pattern)
            inside = F.exists(known_name, lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"]))
            return shape & plain & ~inside & (peak_entropy(value, window) >= bits[kind])

        return _spans(kind, F.filter(candidates_name, accept))

    rest = [c for c in docs.columns if c.lower() != "found"]
    candidates = where(text.rlike("[A-Za-z0-9+/_-]{24}"), CANDIDATE)
    staged = docs.select(*rest, known.alias(known_name), candidates.alias(candidates_name))
    return staged.select(*rest, F.sort_array(F.concat(known_name, *[random(kind) for kind in CLASSES])).alias("found"))
