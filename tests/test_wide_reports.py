"""Reports computed from aggregated pieces equal the same reports over the
materialised wide table, for every key combination and statistic."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest

from storepulse.operators import joins, reports, wide
from storepulse.sources.tables import FEATURE_MEASURES, read_features, read_sales, read_stores, typed_features, typed_sales
from tests.compare import rows_of, same_rows


@pytest.mark.parametrize("stat", ["sum", "avg", "count"])
@pytest.mark.parametrize("keys", [["store_type"], ["date"], ["dept"], ["date", "store_type"], ["dept", "store_type"], ["date", "dept"]])
def test_pieces_equal_wide_table(spark, data_root, keys, stat):
    d = f"{data_root}/odd"
    f, s, st = typed_features(read_features(spark, d)), typed_sales(read_sales(spark, d)), read_stores(spark, d)
    want = reports.sales_by(joins.retail_wide(f, s, st), keys, stat)
    got = wide.wide_sales_by(f, s, st, keys, stat)
    assert got.columns == want.columns
    ok, why = same_rows(rows_of(got), rows_of(want))
    assert ok, why


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_weighted_profile_equals_wide_profile(spark, data_root, folder):
    from storepulse.operators import wide_profile

    d = f"{data_root}/{folder}"
    f, s, st = typed_features(read_features(spark, d)), typed_sales(read_sales(spark, d)), read_stores(spark, d)
    want = reports.profile(joins.retail_wide(f, s, st))
    got = wide_profile.wide_profile(f, s, st)
    assert got.columns == want.columns
    ok, why = same_rows(rows_of(got), rows_of(want))
    assert ok, why


def test_profile_of_huge_and_of_equal_amounts(spark):
    from storepulse.operators import wide_profile

    day = dt.date(2021, 1, 1)
    measures = ", ".join(f"{m} double" for m in FEATURE_MEASURES)
    f = spark.createDataFrame([(1, day, False, *[0.1234567] * 9)] * 3, f"store_id long, date date, is_holiday boolean, {measures}")
    amounts = [3e17, -1e17, 5e17]
    s = spark.createDataFrame([(1, day, False, 1, x) for x in amounts], "store_id long, date date, is_holiday boolean, dept int, weekly_sales double")
    st = spark.createDataFrame([(1, "A", 7, "x")], "store_id long, store_type string, size_sqft int, store_name string")
    got = {r.column_name: r for r in wide_profile.wide_profile(f, s, st).collect()}
    assert got["weekly_sales"].n == 9
    assert got["weekly_sales"].mean == pytest.approx(statistics.mean(amounts * 3), rel=1e-12)
    assert got["weekly_sales"].stddev == pytest.approx(statistics.stdev(amounts * 3), rel=1e-12)
    assert got["cpi"].mean == pytest.approx(0.1234567, rel=1e-14) and got["cpi"].stddev == 0
