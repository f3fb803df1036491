"""Fill-in-the-middle examples against a plain computation on whole texts."""

from __future__ import annotations

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from storepulse.llm import infilling, jobs
from tests.llm.rows import ODD, docs_of

SHARED = "The licence of this text is shared by many others. " * 40


def expected(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n = len(tokens)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_a_plain_computation(spark):
    odd = [*ODD, (7, "a <M> b"), (8, "naïve café 😀 x" * 30), (9, "<S"), (10, "<P" * 9), *[(i, f"{i} {SHARED}{i}é") for i in range(20, 60)]]
    got = infilling.fill_in_middle(docs_of(spark, odd).withColumnRenamed("lang", "cut"))
    back = infilling.original_text(got.output, got.form)
    rows = got.select("doc_id", "text", "score", "cut", "tokens", "form", "prefix_chars", "middle_chars", "output", back.alias("back")).collect()
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert sorted((str(r.doc_id), r.text or "", r.score, r.cut, *r[4:9], r.back) for r in rows) == sorted(
        (str(i), t or "", "s", None, *expected(i, t), t or "") for i, t in odd
    )
    assert infilling.fill_in_middle(docs_of(spark, odd).limit(0)).count() == 0


@settings(deadline=None, max_examples=200)
@given(st.lists(st.sampled_from(["ab", "é", " ", "\n", SHARED, "x" * 17_000, "Z", "<"]), max_size=12), st.tuples(st.integers(0, 2**32 - 1), st.integers(0, 2**32 - 1)))
def test_chunks_add_up_to_the_text(parts, draws):
    text = "".join(parts)
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    a, b = sorted(d % (len(tokens) + 1) for d in draws)
    assert "".join(infilling.chunks_of(text)) == text
    assert infilling.TokenCounter(max_kept=3).cut(text, draws) == (len(tokens), len("".join(tokens[:a])), len("".join(tokens[:b])))


def test_shared_passages_give_equal_chunks():
    start, end = infilling.chunks_of("One start. " + SHARED * 3), infilling.chunks_of("Quite another beginning: " + SHARED * 3)
    assert len(set(start) & set(end)) >= len(set(start)) - 2


def test_job_reports_digests(spark, tmp_path):
    docs_of(spark, [(1, "one two three"), (2, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    for r in jobs.infilling_examples(spark, str(tmp_path)).collect():
        text = "one two three" if r.doc_id == 1 else ""
        *facts, output = expected(r.doc_id, text)
        assert list(r[1:5]) == facts
        assert [r.output_sha256, r.restored_sha256] == [hashlib.sha256(t.encode()).hexdigest() for t in (output, text)]
