"""Approximate jobs against exact brute-force answers: sketched quartiles
within 1% of the exact rank, distinct store counts within 5%."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from storepulse.operators import reports
from storepulse.plans import retail


def _ranks_of(value, ordered):
    return [i + 1 for i, v in enumerate(ordered) if (v == value) or (math.isnan(v) and math.isnan(value))]


def test_sketched_quartiles_within_rank_tolerance(spark, data_root):
    table_dir = f"{data_root}/odd"
    weekly = reports.sales_by(retail.retail_wide(spark, table_dir), ["date", "dept"], "sum", sort=False)
    values = {}
    for r in weekly.collect():
        if r.weekly_sales_sum is not None:
            values.setdefault(r.dept, []).append(r.weekly_sales_sum)
    got = {r.dept: r for r in retail.dept_box_stats_approx(spark, table_dir).collect()}
    for dept, vs in values.items():
        ordered = sorted(vs, key=lambda v: (math.isnan(v), v))
        n = len(ordered)
        row = got[dept]
        assert row.n == n
        prev = None
        for p, q in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            ranks = _ranks_of(q, ordered)
            assert ranks, (dept, p, q)
            assert min(abs(k - math.ceil(p * n)) for k in ranks) <= max(1, 0.01 * n)
            if prev is not None and not math.isnan(q):
                assert q >= prev
            prev = q
    assert all(got[d].n == 0 for d in got if d not in values)


def test_approx_distinct_stores_within_five_percent(spark, data_root):
    table_dir = f"{data_root}/sf0.01"
    got = {(r.date, r.store_type): r.n_stores for r in retail.approx_stores_per_week(spark, table_dir).collect()}
    sales = spark.read.parquet(f"{table_dir}/dept_weekly_sales.parquet")
    stores = spark.read.parquet(f"{table_dir}/store_master.parquet")
    from storepulse.functions.dates import parse_day_first

    exact = (
        sales.select("store_id", parse_day_first("week_date").alias("date"))
        .where(F.col("store_id").isNotNull() & F.col("date").isNotNull())
        .join(stores.select("store_id", F.upper(F.trim("store_type")).alias("store_type")), "store_id")
        .groupBy("date", "store_type")
        .agg(F.count_distinct("store_id").alias("n"))
    )
    want = {(r.date, r.store_type): r.n for r in exact.collect()}
    assert set(got) == set(want)
    for k, n in want.items():
        assert abs(got[k] - n) <= 0.05 * n
