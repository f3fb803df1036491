"""Exact copies, repeated lines and SimHash groups against brute force."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from storepulse.llm import exact_dedup, line_dedup, simhash
from storepulse.llm.components import connected_components
from tests.llm.rows import ODD, docs_of


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_exact_copies(spark):
    texts = {1: "Same text", 2: "same TEXT", 3: "ÉTÉ", 4: "été", 5: None, 6: "", 7: "other txt", 8: "same text"}
    rows = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs_of(spark, texts)).collect()}
    assert rows == {1: (8, 3, False), 2: (8, 3, False), 8: (8, 3, True), 3: (3, 1, True), 4: (4, 1, True), 5: (6, 2, False), 6: (6, 2, True), 7: (7, 1, True)}


def test_exact_copies_of_odd_rows(spark):
    found = exact_dedup.exact_duplicates(docs_of(spark, ODD))
    assert "text" not in found.columns and found.count() == len(ODD)
    assert [r.group_size for r in found.where("doc_id = 4").collect()] == [2, 2]
    assert exact_dedup.exact_duplicates(docs_of(spark, ODD).limit(0)).count() == 0


def brute_lines(texts, similarity):
    seen, removed = [], {}
    for doc, text in sorted(texts.items()):
        for no, line in enumerate(text.split("\n")):
            words = set(lower(line).split())
            if words and any(len(words & s) >= similarity * len(words | s) - 1e-9 for s in seen):
                removed.setdefault(doc, []).append(no)
            if words:
                seen.append(words)
    return removed


def test_repeated_lines(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    lines = [" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(40)]
    texts = {}
    for doc in range(80):
        picked = [rng.choice(lines).split() for _ in range(rng.randint(1, 5))]
        for line in picked:
            for _ in range(rng.randint(0, 3)):
                line[rng.randrange(len(line))] = rng.choice(words)
        texts[doc] = "\n".join(" ".join(line) for line in picked)
    for similarity in (0.8, 0.6):
        found = {r.doc_id: r.removed for r in line_dedup.repeated_lines(docs_of(spark, texts), similarity).collect()}
        assert found == brute_lines(texts, similarity)


def test_repeated_long_lines(spark):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    texts = {}
    for doc in range(60):
        line = rng.sample(words, rng.choice((55, 62, 66, 75, 150))) if doc % 4 == 0 else texts[doc - 1].split()
        for _ in range(rng.randint(0, 9)):
            line[rng.randrange(len(line))] = rng.choice(words)
        texts[doc] = " ".join(line[: len(line) - rng.randint(0, 5)])
    docs = docs_of(spark, texts)
    found = {r.doc_id: r.removed for r in line_dedup.repeated_lines(docs).collect()}
    assert found == brute_lines(texts, 0.8) and 10 < len(found) < 60
    # What is stored grows with the lines, not with their rare words.
    assert line_dedup._rare_words(line_dedup._lines(docs), 0.8).count() == 60


def test_texts_without_repeated_lines(spark):
    docs = docs_of(spark, [(1, "A first line\n\nits own words"), (2, "a FIRST line\nand some news"), (3, "a first line"), (4, None), (None, "a first line")])
    rows = [(r.doc_id, r.text) for r in line_dedup.drop_repeated_lines(docs).collect()]
    assert sorted(rows, key=str) == sorted([(1, "A first line\n\nits own words"), (2, "and some news"), (3, ""), (4, None), (None, "a first line")], key=str)
    same_id = docs_of(spark, [(1, "a b c d e f g h i j"), (1, "a b c d e f g h i j k")])
    assert line_dedup.repeated_lines(same_id).count() == 0
    assert line_dedup.drop_repeated_lines(docs_of(spark, ODD)).count() == len(ODD)
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def plain_fingerprint(text, k):
    words = lower(text).split()
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprints():
    rng = random.Random(3)
    for n in (0, 1, 2, 3, 4, 254, 255, 256, 257, 700):
        text = " ".join(rng.choice(["Über", "the", "cat", "ran\t", "x"]) for _ in range(n))
        assert simhash.fingerprint(text, 3) % (1 << 64) == plain_fingerprint(text, 3)


def test_near_pairs_are_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 40, dtype="u8")
    values = {int(b) ^ sum(1 << int(i) for i in rng.integers(0, 64, k)) for b in base for k in (0, 1, 2, 3, 4, 5)}
    signed = [v - (v >> 63 << 64) for v in values]
    pairs = {tuple(r) for r in simhash.near_pairs(spark.createDataFrame([(v,) for v in signed], "fp long")).collect()}
    assert pairs == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 3}


def test_groups_of_near_duplicates(spark):
    long = " ".join(f"word{i}" for i in range(400))
    docs = docs_of(spark, [(9, long), (7, long + " end"), (3, "quite another text about nothing"), (5, None), (4, " \n"), (None, long), *ODD[6:]])
    rows = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert (rows[9], rows[7], rows[None], rows[3], rows[5], rows[4]) == (7, 7, 7, 3, 4, 4)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components(spark):
    edges = [(i, i + 1) for i in range(50, 90)] + [(1, 7), (7, 3), (100, 3), (200, 201), (201, 201)]
    rows = dict(tuple(r) for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert rows == {**{i: 50 for i in range(50, 91)}, 1: 1, 7: 1, 3: 1, 100: 1, 200: 200, 201: 200}
