"""The hand-sized retail fixture: three landed CSV files with planted cases
(two departments on one date, zero and negative amounts, a holiday-flag
disagreement, a missing amount, a store without facts, a store without a
store-list row, an impossible date) and expected values worked out by hand.
The rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storepulse.operators import joins, reports
from storepulse.operators import rfm as rfm_ops
from storepulse.plans import landing

FEATURES = """Store,Date,Temperature,Fuel_Price,MarkDown1,MarkDown2,MarkDown3,MarkDown4,MarkDown5,CPI,Unemployment,IsHoliday
1,07/01/2022,40.5,2.5,NA,NA,NA,NA,NA,200.5,8.0,FALSE
1,14/01/2022,38.0,2.6,10.0,NA,1.5,NA,3.0,201.0,8.0,TRUE
1,21/01/2022,41.0,2.6,NA,NA,NA,NA,NA,201.5,8.0,FALSE
1,04/02/2022,45.0,2.7,5.0,5.0,5.0,5.0,5.0,NA,NA,FALSE
2,07/01/2022,60.0,2.9,NA,NA,NA,NA,NA,130.0,6.5,FALSE
2,14/01/2022,61.0,2.9,NA,NA,NA,NA,NA,130.5,6.5,TRUE
"""
SALES = """Store,Dept,Date,Weekly_Sales,IsHoliday
1,1,07/01/2022,100.10,FALSE
1,2,07/01/2022,50.20,FALSE
1,1,14/01/2022,200.00,TRUE
1,1,21/01/2022,-20.05,FALSE
2,1,07/01/2022,80.00,FALSE
2,2,14/01/2022,0.00,FALSE
2,2,28/01/2022,NA,FALSE
4,1,07/01/2022,10.00,FALSE
4,1,31/02/2022,99.00,FALSE
"""
STORES = """Store,Type,Size
1,A,100
2,B,200
3,C,300
"""


def _land(tmp_path, features=FEATURES):
    folder = tmp_path / "landing" / "b1"
    folder.mkdir(parents=True)
    (folder / "Features_data_set.csv").write_text(features)
    (folder / "sales_data_set_001.csv").write_text(SALES)
    (folder / "stores_data_set.csv").write_text(STORES)
    return str(tmp_path / "landing")


def _canonical(spark, folder):
    return landing._canonical_landed(spark, folder)


@pytest.fixture()
def wide(spark, tmp_path):
    f, s, st = _canonical(spark, _land(tmp_path))
    return joins.retail_wide(f, s, st)


def test_join_counts(spark, tmp_path):
    f, s, st = _canonical(spark, _land(tmp_path))
    cov = {r.join_name: tuple(r)[1:] for r in joins.join_coverage(f, s, st).collect()}
    assert cov["features_sales"] == (11, 5, 2, 4)
    assert joins.features_sales_join(f, s).count() == 11
    assert joins.retail_wide(f, s, st).count() == 12


def test_reports_by_type(wide):
    sums = {r.store_type: r.weekly_sales_sum for r in reports.sales_by(wide, ["store_type"], "sum").collect()}
    avgs = {r.store_type: r.weekly_sales_avg for r in reports.sales_by(wide, ["store_type"], "avg").collect()}
    counts = {r.store_type: r["count"] for r in reports.sales_by(wide, ["store_type"], "count").collect()}
    assert sums == {None: 109.00, "A": 330.25, "B": 80.00, "C": None}
    assert avgs == {None: 54.50, "A": 82.56, "B": 40.00, "C": None}
    assert counts == {None: 2, "A": 5, "B": 4, "C": 1}
    order = [r.store_type for r in reports.sales_by(wide, ["store_type"], "sum").collect()]
    assert order == [None, "A", "B", "C"]


def test_box_stats_of_dept_one(wide):
    weekly = reports.sales_by(wide, ["date", "dept"], "sum", sort=False)
    row = [r for r in reports.box_stats(weekly, ["dept"], "weekly_sales_sum").collect() if r.dept == 1][0]
    assert (row.n, row.min, row.q1, row.median, row.q3, row.max) == (4, -20.05, 69.2375, 144.55, 192.575, 200.0)


def test_rfm_of_the_fixture(spark, tmp_path, wide):
    act = rfm_ops.activity(wide, "store_id")
    assert act.count() == 6
    assert rfm_ops.anchor_date(act).first()[0] == dt.date(2022, 1, 21)
    got = {tuple(r) for r in rfm_ops.rfm(wide, "store_id").collect()}
    assert got == {(1, 0, 3, 330.25), (2, 7, 2, 80.00), (4, 14, 1, 10.00)}
    f, s, st = _canonical(spark, _land(tmp_path / "again"))
    fast = rfm_ops.rfm_from_activity(rfm_ops.wide_store_activity(f, s, st), "store_id")
    assert {tuple(r) for r in fast.collect()} == got


def test_duplicated_features_row_multiplies_sales(spark, tmp_path):
    lines = FEATURES.splitlines()
    doubled = "\n".join([lines[0], lines[1], *lines[1:]]) + "\n"
    f, s, st = _canonical(spark, _land(tmp_path, doubled))
    got = {r.store_id: (r.frequency, r.monetary) for r in rfm_ops.rfm_from_activity(
        rfm_ops.wide_store_activity(f, s, st), "store_id").collect()}
    assert got[1] == (3, 480.55)
    literal = {r.store_id: (r.frequency, r.monetary) for r in rfm_ops.rfm(joins.retail_wide(f, s, st), "store_id").collect()}
    assert literal == got


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([(1, "2022-01-07", 0.004), (1, "2022-01-14", 0.004)], {(1, 0, 2, 0.0)}),
        ([(1, "2022-01-07", 0.004), (1, "2022-01-07", 0.004)], {(1, 0, 1, 0.01)}),
        ([(1, "2022-01-07", float("nan")), (2, "2022-01-07", 1.0)], {(2, 0, 1, 1.0)}),
        ([], set()),
    ],
)
def test_rounding_and_missing_amounts(spark, rows, expected):
    df = spark.createDataFrame(rows, "store_id long, d string, weekly_sales double").select(
        "store_id", F.to_date("d").alias("date"), "weekly_sales"
    )
    out = rfm_ops.rfm(df, "store_id")
    assert out.dtypes == [("store_id", "bigint"), ("recency", "int"), ("frequency", "bigint"), ("monetary", "double")]
    assert {tuple(r) for r in out.collect()} == expected


def test_store_job_refuses_output_inside_input(spark, tmp_path):
    folder = _land(tmp_path)
    with pytest.raises(ValueError):
        landing.store_rfm_job(spark, folder, folder + "/b1/out")
    out = landing.store_rfm_job(spark, folder, str(tmp_path / "out"))
    assert {tuple(r) for r in out.collect()} == {(1, 0, 3, 330.25), (2, 7, 2, 80.00), (4, 14, 1, 10.00)}


def test_pipeline_from_three_files(spark, tmp_path):
    folder = _land(tmp_path)
    out = landing.store_rfm_from_files(
        spark,
        f"{folder}/b1/Features_data_set.csv",
        f"{folder}/b1/sales_data_set_001.csv",
        f"{folder}/b1/stores_data_set.csv",
        str(tmp_path / "rfm"),
    )
    assert {tuple(r) for r in out.collect()} == {(1, 0, 3, 330.25), (2, 7, 2, 80.00), (4, 14, 1, 10.00)}


def test_command_line_report(spark, data_root, tmp_path):
    from storepulse.__main__ import main

    assert main(["report", "rfm_stores", "--tables", f"{data_root}/sf0.001", "--output", str(tmp_path / "o")]) == 0
    assert spark.read.parquet(str(tmp_path / "o")).columns == ["store_id", "recency", "frequency", "monetary"]
