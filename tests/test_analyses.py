"""Analyses of stores, departments, customers and baskets: against reference SQL,
and against plain computations and laws on rows the tests build."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import statistics
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from storepulse.operators import baskets, effects, lines, medians, reports, unusual
from storepulse.operators.rfm import EXACT
from storepulse.plans import analyses, retail
from tests.compare import assert_matches_sql

PAIRS = {
    "unusual_dept_weeks": analyses.UNUSUAL_DEPT_WEEKS_SQL,
    "frequent_part_pairs": analyses.FREQUENT_PART_PAIRS_SQL,
    "customer_cohort_retention": analyses.CUSTOMER_COHORT_RETENTION_SQL,
    "customer_score_migration": analyses.CUSTOMER_SCORE_MIGRATION_SQL,
    "comparable_store_growth": analyses.COMPARABLE_STORE_GROWTH_SQL,
    "inferred_types_by_file": analyses.INFERRED_TYPES_BY_FILE_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    df = getattr(analyses, name)(spark, f"{data_root}/{folder}")
    assert_matches_sql(df, f"{data_root}/{folder}", PAIRS[name])


def test_customer_reports_add_up(spark, data_root):
    rfm = retail.rfm_customers(spark, f"{data_root}/sf0.001").agg(F.count("*"), F.sum(F.col("Monetary").cast("decimal(28,2)"))).first()
    cohorts = analyses.customer_cohort_retention(spark, f"{data_root}/sf0.001").agg(F.sum(F.col("amount").cast("decimal(28,2)"))).first()
    moved = analyses.customer_score_migration(spark, f"{data_root}/sf0.001").agg(F.sum("n_customers")).first()
    assert (moved[0], cohorts[0]) == tuple(rfm)


def test_exact_medians_of_large_and_tied_groups(spark):
    rng = random.Random(2)
    groups = {
        "large": [rng.gauss(0, 1) for _ in range(60_001)], "even": [rng.gauss(0, 1) for _ in range(40_000)],
        "tied": [0.0] * 30_000 + [1.0] * 30_000, "one": [4.0], "two": [1.0, 4.0], None: [7.0, 1.0, 2.0],
    }
    rows = spark.createDataFrame(pd.DataFrame([(k, v) for k, values in groups.items() for v in values], columns=["k", "v"]))
    rows = rows.unionByName(spark.createDataFrame([("two", None), ("none", None)], rows.schema)).withColumn("v", F.nanvl("v", F.lit(None)))
    got = {r.k: (r.n, r.median) for r in medians.exact_medians(rows, ["k"], "v").collect()}
    assert got == {k: (len(v), statistics.median(v)) for k, v in groups.items()}


AMOUNTS = "store_id long, dept int, date date, weekly_sales double"


def test_shared_peaks_are_season_and_scale_changes_no_ratio(spark):
    rng, start = random.Random(4), dt.date(2021, 1, 1)
    rows = [(s, 1, start + dt.timedelta(7 * w), (10 if w == 20 else 1) * s * rng.uniform(90, 110)) for s in range(1, 8) for w in range(40)]
    rows[5] = (*rows[5][:3], rows[5][3] * 5)
    rows[45] = (*rows[45][:3], -3.0)
    found = unusual.unusual_weeks(spark.createDataFrame(rows, AMOUNTS)).collect()
    assert {(r.store_id, r.date) for r in found} == {(rows[5][0], rows[5][2]), (rows[45][0], rows[45][2])}
    scaled = unusual.unusual_weeks(spark.createDataFrame([(s, d, t, v * 1000 if s == 1 else v) for s, d, t, v in rows], AMOUNTS)).collect()
    assert sorted(r.ratio for r in scaled) == pytest.approx(sorted(r.ratio for r in found))


def regression_with_store_columns(rows: pd.DataFrame, drivers: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Least squares with a column of its own for each store."""
    x = np.hstack([rows[drivers].to_numpy(), pd.get_dummies(rows.store).to_numpy(float)])
    found, *_ = np.linalg.lstsq(x, rows.sales.to_numpy(), rcond=None)
    left = rows.sales.to_numpy() - x @ found
    errors = np.sqrt(np.diag(np.linalg.pinv(x.T @ x)) * (left @ left) / (len(x) - x.shape[1]))
    return found[: len(drivers)], errors[: len(drivers)]


def test_effects_equal_a_regression_with_store_columns(spark):
    rng = np.random.default_rng(1)
    rows = pd.DataFrame({"store": rng.integers(0, 9, 400), "a": rng.normal(50, 9, 400), "b": rng.integers(0, 2, 400).astype(float)})
    rows["fixed"] = rows.store * 0.1  # never varies within a store
    rows["sales"] = 1000 * rows.store + 3 * rows.a - 40 * rows.b + rng.normal(0, 5, 400)
    table = spark.createDataFrame(rows).unionByName(spark.createDataFrame([(1, None, 1.0, 1.0, 5.0), (1, 1.0, float("nan"), 1.0, 5.0)], "store long, a double, b double, fixed double, sales double"))
    got = {r.driver: r for r in effects.within_group_effects(table, "store", "sales", ["a", "fixed", "b"]).collect()}
    want, errors = regression_with_store_columns(rows, ["a", "b"])
    assert [got[d].effect for d in "ab"] == pytest.approx(want, rel=1e-8)
    assert [got[d].std_error for d in "ab"] == pytest.approx(errors, rel=1e-8)
    assert (got["fixed"].effect, got["fixed"].std_error, got["a"].n_rows) == (None, None, 400)


def test_effects_without_a_single_solution_are_null(spark):
    rows = [(s, float(i), 2.0 * i, float(i % 3)) for s in range(3) for i in range(6)]
    table = spark.createDataFrame(rows, "store long, a double, twice double, sales double")
    assert [(r.effect, r.std_error, r.n_rows) for r in effects.within_group_effects(table, "store", "sales", ["a", "twice"]).collect()] == [(None, None, 18)] * 2
    few = effects.within_group_effects(table.where("store = 0 and a < 2"), "store", "sales", ["a"]).first()
    assert (few.effect, few.std_error, few.n_rows) == (pytest.approx(1.0), None, 2)
    assert [tuple(r) for r in effects.within_group_effects(table.limit(0), "store", "sales", ["a"]).collect()] == [("a", None, None, 0)]


def test_driver_effects_of_the_tables(spark, data_root):
    got = analyses.sales_driver_effects(spark, f"{data_root}/sf0.001")
    assert got.dtypes == [("driver", "string"), ("effect", "double"), ("std_error", "double"), ("n_store_weeks", "bigint")]
    assert [r.driver for r in got.collect()] == analyses.DRIVERS
    assert got.where("effect is null or std_error is null or n_store_weeks < 100").isEmpty()


def test_a_huge_basket_counts_in_full_over_many_tasks(spark):
    rng = random.Random(6)
    orders = {0: range(1300), 1: range(5), 2: [3, 3, 7, None], **{i: rng.sample(range(40), 4) for i in range(3, 60)}}
    rows = [(o, p) for o, parts in orders.items() for p in parts] + [(None, 1), (None, 2), (99, None)]
    table = spark.createDataFrame(rows, "o long, p long")
    held = [set(parts) - {None} for parts in orders.values()]
    both, one = Counter(c for b in held for c in itertools.combinations(sorted(b), 2)), Counter(p for b in held for p in b)
    want = {(a, b): (n, n / one[a], n / one[b], pytest.approx(n * len(held) / one[a] / one[b])) for (a, b), n in both.items() if n >= 2}
    assert {(r.item_a, r.item_b): tuple(r)[2:] for r in baskets.frequent_pairs(table, "o", "p").collect()} == want
    pairs = baskets._pairs(table.where("o = 0"). select(F.col("o").alias("basket"), F.col("p").alias("item")))
    assert pairs.count() == pairs.distinct().count() == 1300 * 1299 // 2


def test_stores_that_open_or_close_change_no_growth(spark):
    now, then = dt.date(2021, 6, 4), dt.date(2020, 6, 5)
    act = [(1, now, 110), (1, then, 100), (2, now, 500), (3, then, 900), (4, now, 5), (4, then, 0)]
    table = spark.createDataFrame(act, f"store_id long, date date, {EXACT} int").withColumn(EXACT, F.col(EXACT).cast("decimal(28,2)"))
    types = spark.createDataFrame([(1, "A"), (2, "A"), (3, "A")], "store_id long, store_type string")
    got = {r.store_type: tuple(r)[2:] for r in reports.comparable_growth(table, types).collect()}
    assert got == {"A": (1, 110.0, 100.0, pytest.approx(0.1)), None: (1, 5.0, 0.0, None)}


def test_each_files_types_follow_its_own_header(spark):
    files = {
        "x/a.csv": ["﻿Store,Type,Size\r", "1,2,3000000000\r", "+2,NaN,-.5e3\r", "", ",,,extra"],
        "x/b.csv": ["Size,Store,IsHoliday", "NA,1, true", "4, 2,TRUE"],
        "x/c.csv": ["Store,Date", ",05/01/2019"],
        "x/d.csv": ["IsHoliday,CPI", "true,1", "FALSE,2."],
    }
    rows = [(f, i, line) for f, text in files.items() for i, line in enumerate(text, 1)]
    random.Random(1).shuffle(rows)
    got = {(r.file_name[2], r.column_name): (r.inferred_type, r.matches) for r in lines.inferred_types(spark.createDataFrame(rows, "file_name string, line_no long, line string")).collect()}
    assert got == {
        ("a", "Store"): ("integer", True), ("a", "Type"): ("double", False), ("a", "Size"): ("double", False),
        ("b", "Size"): ("string", False), ("b", "Store"): ("string", False), ("b", "IsHoliday"): ("string", False),
        ("c", "Store"): ("string", False), ("c", "Date"): ("string", False),
        ("d", "IsHoliday"): ("boolean", True), ("d", "CPI"): ("double", True),
    }


def test_pairs_are_formed_by_as_many_tasks_as_they_need(spark, monkeypatch):
    monkeypatch.setattr(baskets, "PAIRS_AT_ONCE", 10, raising=False)
    items = spark.range(40).selectExpr("1L as basket", "id as item")
    pairs = baskets._pairs(items)
    assert pairs.count() == pairs.distinct().count() == 40 * 39 // 2
    assert pairs.rdd.getNumPartitions() >= 40 * 39 // 2 // 10
