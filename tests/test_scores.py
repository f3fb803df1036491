"""Rank scores and value bands against brute-force computations on rows
built here, including ties, a value held by a third of the rows, and the
multi-bucket path."""

from __future__ import annotations

import random


from storepulse.operators import scores


def _brute_ranks(values):
    return {v: (sum(1 for x in values if x < v), values.count(v)) for v in set(values)}


def test_value_ranks_exact_across_buckets(spark, monkeypatch):
    rng = random.Random(7)
    values = [rng.randint(-50, 400) for _ in range(3000)] + [42] * 1500 + [None] * 10
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")
    monkeypatch.setattr(scores, "VALUES_PER_BUCKET", 13)
    got = {r.v: (r.n_below, r.n_equal) for r in scores.value_ranks(df, "v").collect()}
    assert got == _brute_ranks([v for v in values if v is not None])


def test_rank_scores_match_definition(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(i, rng.randint(0, 30), rng.randint(1, 12), round(rng.uniform(-100, 1000), 2)) for i in range(500)]
    rows += [(1000 + i, 0, 5, 0.0) for i in range(250)]
    df = spark.createDataFrame(rows, "k long, r int, f long, m double")
    monkeypatch.setattr(scores, "VALUES_PER_BUCKET", 17)
    got = {r.k: (r.r_score, r.f_score, r.m_score, r.rfm_code) for r in scores.rank_scores(df, "k", "r", "f", "m").collect()}
    n = len(rows)
    for k, r, f, m in rows:
        g = sum(1 for x in rows if x[1] > r)
        sf = sum(1 for x in rows if x[2] < f)
        sm = sum(1 for x in rows if x[3] < m)
        want = (1 + (5 * g) // n, 1 + (5 * sf) // n, 1 + (5 * sm) // n)
        assert got[k][:3] == want
        assert got[k][3] == "".join(map(str, want))


def test_approx_bands_within_rank_tolerance(spark):
    rng = random.Random(11)
    values = [round(rng.lognormvariate(5, 1.5), 2) for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "m double")
    bands = scores.approx_bands(df, "m", bands=10).orderBy("p").collect()
    assert [round(b.p, 1) for b in bands] == [round(0.1 * i, 1) for i in range(1, 10)]
    ordered = sorted(values)
    n = len(values)
    prev = None
    for b in bands:
        import math

        target = math.ceil(b.p * n)
        ranks = [i + 1 for i, v in enumerate(ordered) if v == b.value]
        assert ranks, "a band boundary must be an input value"
        assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)
        assert prev is None or b.value >= prev
        prev = b.value
