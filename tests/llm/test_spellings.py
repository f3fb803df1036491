"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from storepulse.llm import jobs, spellings
from tests.llm.rows import ODD, docs_of


def one_edit(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts: dict[str, int]) -> list[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v is not None and counts[v] >= 2 * counts[w] else None for w, v in best.items()}

    def root(w: str) -> str:
        return w if form[w] is None else root(form[w])

    return sorted((w, form[w] or "", root(w), n, len(near[w]), counts.get(form[w]) or 0) for w, n in counts.items())


def rows(df) -> list[tuple]:
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in df.collect())


def test_variants_equal_comparing_all_words(spark):
    rng = random.Random(3)
    words = {"".join(rng.choice("abéß") for _ in range(rng.randint(5, 6))): rng.choice([3, 4, 8, 8, 20, 90]) for _ in range(700)}
    words |= {"a" * i: 3 * 2 ** (12 - i) for i in range(5, 12)}  # a chain of forms
    got = spellings.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long"))
    assert rows(got) == expected(words)
    assert spellings.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_job_counts_words_and_slips(spark, tmp_path):
    rng = random.Random(5)
    texts = ["Überall straße naïve×naïve PAPER paper, Papers; paper2paper x Ÿpaper ÀÉÈÇỐ 日本paper " + " ".join(rng.choices(["writing", "writting", "wrïting"], k=40)) for _ in range(60)]
    odd = [*ODD, *enumerate(texts, 100)]
    docs_of(spark, odd).write.parquet(f"{tmp_path}/documents.parquet")
    counts: Counter[str] = Counter()
    for doc_id, text in odd:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if h % 97 == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            counts[word] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    assert "writing" in counts and len(counts) >= 10
    assert rows(jobs.spelling_groups(spark, str(tmp_path))) == expected(counts)
    few = spellings.vocabulary(docs_of(spark, odd), slip_one_in=97, max_kept=2)
    assert {r.word: r.n for r in few.collect()} == counts


def test_no_join_sends_the_vocabulary_to_every_task(spark, tmp_path):
    """The files of these words are small enough for Spark to broadcast them."""
    words = [(f"{a}{b}writing", 3) for a in "abcdefgh" for b in "abcdefgh"]
    spark.createDataFrame(words, "word string, n long").write.parquet(f"{tmp_path}/words")
    stored = spark.read.parquet(f"{tmp_path}/words")
    for found in (spellings.near_words(stored), spellings.spelling_variants(stored)):
        assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
