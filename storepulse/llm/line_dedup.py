"""Repeated and nearly repeated lines, by an exact set-similarity join.

A line is removed if an earlier line, by doc_id and then by place, has a
similar set of words. Lines of equal text are settled first, so only one of
each goes on. Its words are ordered by rarity. Two sets can only be similar if
they share one of their first few, rarest words; lengths, the places of the
shared word and a 128-bit parity of the sets discard most pairs that do, and
Jaccard similarity is computed for the rest.

In a large group of near copies nearly every line resembles the group's first.
So each line first meets the earliest line of each of its rarest words, unless
only a few lines have that word, and only lines still unmatched are then joined
with all others. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.shared import cut_lineage, free_name, hash_filter, hash_levels, in_filter, level_of
from storepulse.operators.joins import keys_present

PLACE = ["doc_id", "line_no"]
OTHER_SPACE = "\t\r\v\f"
FREQUENT = 16  # the level of words found 16 times: rarer ones pair few lines
LONG = 64  # words from which a line needs the finer parity
SLACK = 1e-9  # keeps ceil() from rounding up what is whole but for rounding errors


def _lines(docs: DataFrame) -> DataFrame:
    """Every line that has words, with its place and a hash of its text."""
    text = F.lower("text")
    # Asked of the text as it is, since lower case would be worked out for each.
    has_other_space = reduce(Column.__or__, [F.contains(F.col("text"), F.lit(c)) for c in OTHER_SPACE])
    spaced = F.when(has_other_space, F.translate(text, OTHER_SPACE, " " * len(OTHER_SPACE))).otherwise(text)
    placed = docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split(spaced, "\n")).alias("line_no", "line"))
    return placed.where(F.trim("line") != "").withColumn("hash", F.xxhash64("line"))


def _distinct_texts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each line's text once, at its first place, and the places of all further
    lines of those texts. Texts that occur once, nearly all, need no shuffle."""
    lines = cut_lineage(_lines(docs), "lines", "zstd")
    repeated = hash_filter(lines.groupBy("hash").count().where("count > 1").select("hash"), 24)
    # Written, so that it isn't worked out again by every job that reads the lines.
    repeated = cut_lineage(docs.sparkSession.range(1).select(repeated.alias("table")), "repeated-texts").scalar()
    again = in_filter(repeated, F.col("hash"), 24)
    copies = lines.where(again)
    key = ["hash", F.crc32(F.col("line").cast("binary"))]
    first = cut_lineage(copies.groupBy(*key).agg(F.min(F.struct(*PLACE, "line")).alias("first")).select("first.*"), "first-lines")
    once = lines.where(~again).select(*PLACE, "line")
    return once.unionByName(first), copies.select(*PLACE).join(first.select(*PLACE), PLACE, "left_anti")


def _words(line: Column) -> Column:
    return F.array_remove(F.array_distinct(F.split(line, " ")), "")


def _needed_overlap(n: Column, m: Column, similarity: float) -> Column:
    return F.ceil((n + m) * (similarity / (1 + similarity)) - SLACK)


def _level(word: str) -> Column:
    """How frequent a word is, from the number that stands for it: 0 for once,
    four more for twice as often."""
    return F.shiftrightunsigned(word, 56)


def _rare_words(lines: DataFrame, similarity: float) -> DataFrame:
    """For each line the ``words`` by which it may find a similar one, without
    those of no other line, which come first in its order and which ``skipped``
    counts, and the line's place, size and parity."""
    counts = hash_levels(lines.select(F.explode(F.split("line", " ")).alias("word")).select(F.xxhash64("word").alias("h")), 23)

    def by_rarity(h: Column) -> Column:
        level = F.shiftleft(level_of(F.col("counts"), h, 23), 56)
        return F.coalesce(level.bitwiseOR(F.shiftrightunsigned(h, 8)), F.lit(0))  # never null, which sorts faster

    # Numbers are told apart faster than strings.
    hashes = F.array_remove(F.array_distinct(F.transform(F.split("line", " "), lambda word: F.xxhash64(word))), F.xxhash64(F.lit("")))
    ordered = lines.withColumn("counts", counts).select(*PLACE, F.sort_array(F.transform(hashes, by_rarity)).alias("words"))

    def parity(of: Callable[[Column], Column]) -> Column:
        bit = lambda word: F.call_function("shiftleft", of(word), word.bitwiseAND(63).cast("int"))
        return F.aggregate("words", F.lit(0).cast("long"), lambda done, word: done.bitwiseXOR(bit(word)))

    n = F.size("words")
    every, half = parity(lambda _: F.lit(1).cast("long")), parity(lambda word: F.shiftright(word, 6).bitwiseAND(1))
    rarest = F.slice("words", F.lit(1), n - F.ceil(n * similarity - SLACK).cast("int") + 1)
    sized = ordered.select(*PLACE, n.alias("n"), every.alias("parity"), F.when(n >= LONG, half).otherwise(0).alias("half_parity"), rarest.alias("rarest"))
    shared = sized.withColumn("words", F.filter("rarest", lambda word: _level(word) > 0))
    return shared.withColumn("skipped", F.size("rarest") - F.size("words")).drop("rarest")


def _by_word(found: DataFrame, settled: Column) -> DataFrame:
    """A row for each of those words. Rows are many, so small numbers share a
    column: ``line`` is twice the line's number, plus one if it is settled, and
    ``span`` has the line's size above the word's place in its order."""
    words = found.select("*", settled.cast("long").alias("settled"), F.posexplode("words").alias("i", "word"))
    line = F.col("line_no").cast("long") * 2 + F.col("settled")
    span = F.shiftleft(F.col("n").cast("long"), 32) + F.col("skipped") + F.col("i")
    return words.select("word", "doc_id", line.alias("line"), span.alias("span"), "parity", "half_parity")


def _size(row: str) -> Column:
    return F.shiftright(f"{row}.span", 32)


def _at(row: str) -> Column:
    return F.col(f"{row}.span").bitwiseAND((1 << 32) - 1)


def _may_match(a: str, b: str, similarity: float) -> Column:
    """The length, positional and parity filters for two rows of one word."""
    n, m, i, j = _size(a), _size(b), _at(a), _at(b)
    needed = _needed_overlap(n, m, similarity)
    lengths = F.least(n, m) >= F.greatest(n, m) * similarity - SLACK
    places = F.least(i, j) + F.least(n - i, m - j) >= needed
    every, half = (F.col(f"{a}.{p}").bitwiseXOR(F.col(f"{b}.{p}")) for p in ("parity", "half_parity"))
    most = n + m - 2 * needed
    finer = (F.least(n, m) < LONG) | (F.bit_count(half) + F.bit_count(every.bitwiseXOR(half)) <= most)
    return lengths & places & (F.bit_count(every) <= most) & finer


def _place_pair(a: str, b: str) -> list[Column]:
    return [c for x, prefix in ((a, ""), (b, "other_")) for c in (F.col(f"{x}.doc_id").alias(f"{prefix}doc_id"), F.shiftright(f"{x}.line", 1).cast("int").alias(f"{prefix}line_no"))]


def _verified(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """Places of the lines that are similar to their partner in ``pairs``."""
    pairs = cut_lineage(pairs.distinct(), "line-pairs")
    ends = hash_filter(pairs.select(F.xxhash64(*PLACE).alias("h")).union(pairs.select(F.xxhash64("other_doc_id", "other_line_no"))))
    texts = lines.where(in_filter(ends, F.xxhash64(*PLACE))).select(*PLACE, "line")
    others = texts.toDF("other_doc_id", "other_line_no", "other_line")
    a, b = _words(F.col("line")), _words(F.col("other_line"))
    similar = F.size(F.array_intersect(a, b)) >= _needed_overlap(F.size(a), F.size(b), similarity)
    return pairs.join(texts, PLACE).join(others, ["other_doc_id", "other_line_no"]).where(similar).select(*PLACE).distinct()


def _similar_to_earlier(lines: DataFrame, similarity: float) -> DataFrame:
    """Places of the lines, each text once, that have a similar earlier line."""
    found = cut_lineage(_rare_words(lines, similarity), "rare-words")
    rows = _by_word(found, F.lit(False)).select("word", F.struct("doc_id", "line", "span", "parity", "half_parity").alias("own"))
    # The shorter line of a similar pair has a shared word among even fewer of its first.
    is_rarest = _at("own") <= _size("own") - _needed_overlap(_size("own"), _size("own"), similarity)
    same_word = Window.partitionBy("word").orderBy("own").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    met = rows.where(is_rarest & (_level("word") >= FREQUENT)).select("own", F.first("own").over(same_word).alias("first"))
    later = (F.col("own.doc_id") != F.col("first.doc_id")) | (F.col("own.line") != F.col("first.line"))
    settled = cut_lineage(_verified(met.where(later & _may_match("own", "first", similarity)).select(*_place_pair("own", "first")), lines, similarity), "similar-lines")

    # A settled line needs no further partner, but may be one.
    maybe = in_filter(hash_filter(settled.select(F.xxhash64(*PLACE).alias("h"))), F.xxhash64(*PLACE))
    known = found.where(maybe).join(settled.withColumn("done", F.lit(True)), PLACE, "left").select(*found.columns, F.coalesce("done", F.lit(False)).alias("done"))
    marked = _by_word(found.where(~maybe).withColumn("done", F.lit(False)).unionByName(known), F.col("done"))
    # Both sides are the same rows, so that one shuffle serves both. The join would
    # add its own null checks to each side, and so tell them apart, but for these.
    marked = marked.where(keys_present(marked.columns))
    short, long = marked.alias("short"), marked.alias("long")
    n, m = _size("short"), _size("long")
    same_doc = F.col("short.doc_id") == F.col("long.doc_id")
    is_first = (F.col("short.doc_id") < F.col("long.doc_id")) | (same_doc & (F.col("short.line") < F.col("long.line")))
    is_other = ~same_doc | (F.col("short.line") != F.col("long.line"))
    is_shorter = (n < m) | ((n == m) & is_first)
    is_open = F.when(is_first, F.col("long.line")).otherwise(F.col("short.line")).bitwiseAND(1) == 0
    is_early = _at("short") <= n - _needed_overlap(n, m, similarity)
    rest = short.join(long, (F.col("short.word") == F.col("long.word")) & is_shorter & is_early & is_other & is_open & _may_match("short", "long", similarity))
    ends = [F.struct(*[F.col(f"{side}.{c}") for c in ("doc_id", "line")]) for side in ("short", "long")]
    pairs = rest.select(F.greatest(*ends).alias("own"), F.least(*ends).alias("other"))
    return settled.unionByName(_verified(pairs.select(*_place_pair("own", "other")), lines, similarity))


def repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """For each doc_id of ``docs`` (doc_id, text) that has such lines,
    ``removed``: the numbers, from 0, of its lines with a similar earlier line.

    Words are what white space separates, in lower case. Lines without words
    are never removed, nor are lines of documents without an id, which also
    remove none. Rows that repeat a doc_id count as one document, whose equal
    lines at equal places are the same line.
    """
    lines, copies = _distinct_texts(docs)
    gone = copies.unionByName(_similar_to_earlier(lines, similarity))
    return gone.groupBy("doc_id").agg(F.sort_array(F.collect_set("line_no")).alias("removed"))


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with those lines taken out of their texts. Every document
    stays, one without any other line with an empty text; null texts and other
    columns stay as they are."""
    owner, gone = free_name(docs, "owner"), free_name(docs, "gone")
    removed = repeated_lines(docs, similarity).withColumnsRenamed({"doc_id": owner, "removed": gone})
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains(gone, i))
    text = F.when(F.col(gone).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return docs.join(removed, docs["doc_id"] == removed[owner], "left").withColumn("text", text).select(docs.columns)
