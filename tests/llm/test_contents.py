"""Personal data, secrets, toxicity, leaked test items and URL lists."""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from storepulse.llm import decontamination, jobs, personal_data, secrets, toxicity, url_filters
from tests.llm.rows import ODD, docs_of


def spans(found, kinds):
    return {r.doc_id: [(s["kind"], s["start"], s["end"]) for s in r.found if s["kind"] in kinds] for r in found.collect()}


def test_personal_data_equals_patterns(spark):
    # Made-up strings of the signs that addresses and numbers consist of.
    rng, forms = random.Random(4), {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 12 <= len(re.sub(r"\D", "", m)) <= 19 and personal_data.luhn(re.sub(r"\D", "", m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15),
    }
    texts = {i: "".join(rng.choices("@+.. -0123456789ab()é", k=rng.randint(1, 60))) for i in range(2000)}
    found = spans(personal_data.personal_data(docs_of(spark, texts)), forms)
    for i, text in texts.items():
        want = [(k, m.start(), m.end()) for k, (form, valid) in forms.items() for m in re.finditer(form, text) if valid(m[0])]
        assert sorted(found[i]) == sorted(want), text


def test_personal_data_by_cue_and_scheme(spark):
    # Made-up account number and login.
    texts = {1: "IBAN: GB82 WEST 1234 5698 7654 32.", 2: "see https://ann:pw1@host.example/x", 3: "IBAN: GB82 WEST 1234 5698 7654 33."}
    found = spans(personal_data.personal_data(docs_of(spark, texts)), ("account", "url_login"))
    assert found == {1: [("account", 6, 33)], 2: [("url_login", 12, 32)], 3: []}


def test_secrets_equal_patterns(spark):
    # Made-up keys and passwords.
    rng = random.Random(6)
    parts = ["password", "Secret", "api_key", "TOKEN", "=", ": ", '"', " ", "AKIA", "ABCDEFGH12", "deadbeef0123", "0a1b2c3d4e5f", "zz", "é", "\n", "😀"]
    texts = {i: "".join(rng.choices(parts, k=rng.randint(1, 25))) for i in range(1500)}
    forms = {"assign": (secrets.ASSIGNED, lambda m: len(m[2]) >= 8), "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16), "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 32)}
    found = spans(secrets.find_secrets(docs_of(spark, texts)), forms)
    for i, text in texts.items():
        want = sorted((m.start(), list(forms).index(k), k, m.end()) for k, (form, valid) in forms.items() for m in re.finditer(form, text) if valid(m))
        assert found[i] == [(k, a, b) for a, _, k, b in want], text


def test_long_texts_take_time_in_proportion(spark):
    # Made-up texts: a number, a word before an at-sign, an encoded file, and very many passwords.
    n, one = 200_000, "password=abcdefgh1 "
    texts = {1: "7" * n, 2: "a" * n + "@x", 3: "7." * n, 4: "ab1" * (n // 3) + "@b.example", 5: one * 50_000, 6: "Zq8vT3nLx0PbK7wRy2HdM5sGc1Jf" * (n // 28)}
    start = time.monotonic()
    personal = spans(personal_data.personal_data(docs_of(spark, texts)), ("email", "ip"))
    found = spans(secrets.find_secrets(docs_of(spark, texts)), secrets.KINDS)
    assert time.monotonic() - start < 60
    assert [len(personal[i]) for i in texts] == [0, 0, n // 4, 1, 0, 0]
    assert personal[4] == [("email", 0, n // 3 * 3 + 10)]
    assert found[5] == [("assign", i * len(one), i * len(one) + len(one) - 1) for i in range(50_000)]
    assert found[6] == [("random_text", 0, n // 28 * 28)]


def test_entropy_of_sliding_windows(spark):
    rng = random.Random(7)
    values = ["".join(rng.choices("abcdeé12", k=n)) for n in (1, 9, 10, 11, 40, 80, 1030, 2500)]
    found = spark.createDataFrame([(v,) for v in values], "v string").select(secrets.peak_entropy(F.col("v"), 10).alias("h")).collect()
    for v, r in zip(values, found):
        windows = [Counter(v[i : i + 10]) for i in range(len(v) - 9)]
        assert math.isclose(r.h, max((-sum(n / 10 * math.log2(n / 10) for n in w.values()) for w in windows), default=0), abs_tol=1e-9)


def test_random_strings_and_allow_list(spark):
    # Made-up keys; the second is marked as an example, the third is a UUID.
    texts = {1: "use Zq8vT3nLx0PbK7wRy2HdM5sGc1Jf now", 2: "use ExampleZq8vT3nLx0PbK7wRy2HdM5 now", 3: "id 123e4567-e89b-12d3-a456-426614174000 end", 4: "donaudampfschifffahrtsgesellschaft"}
    assert spans(secrets.find_secrets(docs_of(spark, texts)), secrets.KINDS) == {1: [("random_text", 4, 32)], 2: [], 3: [], 4: []}


def test_random_strings_of_one_case(spark):
    # Made-up keys; the third has too little variety and the fourth is words and a year.
    texts = {1: "use q8v3tnlx0pbk7wry2hdm5sgc1jf now", 2: "use ZQ4V3TNLX2PBK7WRY2HDM5SGC6JF now", 3: "use zx1zx1zx1zx1zx1zx1zx1zx1zx1 now", 4: "see top-places-to-visit-in-spring-2024"}
    assert spans(secrets.find_secrets(docs_of(spark, texts)), secrets.KINDS) == {1: [("random_lower", 4, 31)], 2: [("random_upper", 4, 32)], 3: [], 4: []}


def test_odd_rows_pass_through(spark):
    model = toxicity.fit(["bad idiot word", "good fine word"], np.array([1, 0]))
    benchmark = spark.createDataFrame([(1, None), (2, ""), (None, "no id here")], "item_id long, text string")
    for operator in (personal_data.personal_data, secrets.find_secrets, lambda d: toxicity.score_toxicity(d, model), lambda d: decontamination.find_leaks(d, benchmark)):
        assert operator(docs_of(spark, ODD)).count() == len(ODD)
        assert len(operator(docs_of(spark, ODD)).collect()) == len(ODD)
        assert operator(docs_of(spark, ODD).limit(0)).collect() == []


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    scored = jobs.toxicity_scores(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    assert (scored.predicted == scored.toxic).mean() >= 0.95
    assert scored[scored.toxic == 1].score.min() > scored[scored.toxic == 0].score.median()


def test_misspelt_words_keep_their_meaning():
    texts = [f"the day was {w} and long {i}" for i in range(100) for w in ("wonderful", "dreadful")]
    model = toxicity.fit(texts, np.array([0, 1] * 100))
    good, bad = model.scores(["it was wonderfull", "it was dreadfull"], {})
    assert good < 0.5 < bad
    assert 0.49 < toxicity.fit([], np.array([])).scores([None], {})[0] < 0.5


def test_reordered_passages_are_leaks(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    benchmark = spark.createDataFrame([(1, item), (2, "short item")], "item_id long, text string")
    texts = {
        1: f"before {item.upper()}, after",
        2: "seven eight nine ten eleven twelve and then one two three four five six",
        3: "one two three four five x six seven eight nine y ten eleven twelve",
        4: "A Short Item!",
        5: "nothing of it",
    }
    for block_chars in (1, 1000):
        found = decontamination.find_leaks(docs_of(spark, texts), benchmark, block_chars=block_chars)
        assert {r.doc_id: [x["item_id"] for x in r.leaks] for r in found.collect()} == {1: [1], 2: [1], 3: [], 4: [2], 5: []}


def test_items_without_an_id_are_leaks(spark):
    benchmark = [(None, "one two three four five six"), (None, "five six seven eight nine ten"), (3, "three four five six seven eight")]
    benchmark = spark.createDataFrame(benchmark, "item_id long, text string")
    texts = {1: "one two three four five six seven eight nine ten", 2: "nothing of it"}
    for block_chars in (1, 1000):
        found = decontamination.find_leaks(docs_of(spark, texts), benchmark, block_chars=block_chars)
        assert {r.doc_id: [x["item_id"] for x in r.leaks] for r in found.collect()} == {1: [None, None, 3], 2: []}


def test_captures_are_judged_by_the_lists_of_their_day(spark):
    changes = [
        ("spam", "bad.example", "block", "2024-01-10"), ("spam", "bad.example", "remove", "2024-02-10"), ("spam", "bad.example", "block", "2024-03-10"),
        ("own", "bad.example/fine", "allow", "2024-01-01"), ("own", None, "block", "2024-01-01"), ("own", "x.example", "block", None),
    ]
    changes = spark.createDataFrame(changes, "list string, pattern string, verdict string, day string").withColumn("changed_at", F.to_timestamp("day"))
    captures = [
        (1, "https://bad.example/a", "2024-01-09"), (2, "https://www.BAD.example:80/a?x=/fine", "2024-01-10"), (3, "http://bad.example", "2024-02-10"),
        (4, "http://u@bad.example/fine/b", "2024-03-11"), (5, "http://notbad.example/", "2024-03-11"), (6, None, "2024-03-11"), (7, "http://bad.example/", None), (8, "http://bad.example/finer", "2024-03-11"), (8, "http://bad.example/finer", "2024-03-11"),
    ]
    captures = spark.createDataFrame(captures, "id int, url string, day string").withColumn("fetched_at", F.to_timestamp("day")).withColumn("list", F.lit("x"))
    rows = sorted((r.id, r.blocked) for r in url_filters.judge_captures(captures, changes).collect())
    assert rows == [(1, False), (2, True), (3, False), (4, False), (5, False), (6, False), (7, False), (8, True), (8, True)]
    assert url_filters.judge_captures(captures.limit(0), changes.limit(0)).count() == 0
