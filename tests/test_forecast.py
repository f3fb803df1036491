"""Forecasts: the learning table against SQL, and the forecasts' promises."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storepulse.operators import forecast
from storepulse.plans import forecast as jobs
from storepulse.sources.tables import read_features, read_sales
from tests.compare import assert_matches_sql

SALES = "store_id long, dept int, week_date string, weekly_sales double, is_holiday boolean, loaded_at timestamp"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_features_match_reference_sql(spark, data_root, folder):
    assert_matches_sql(jobs.forecast_features(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", jobs.FORECAST_FEATURES_SQL)


def test_features_see_no_amount_of_the_same_or_a_later_date(spark):
    start = dt.date(2021, 1, 1)
    amounts = spark.createDataFrame([(1, 1, start + dt.timedelta(7 * i), 2.0**i, False) for i in range(20)], "store_id long, dept int, date date, weekly_sales double, is_holiday boolean")
    conditions = spark.createDataFrame([], "store_id long, date date, temperature double, fuel_price double, cpi double, unemployment double, " + ", ".join(f"markdown{i} double" for i in range(1, 6)))
    stores = spark.createDataFrame([], "store_id long, store_type string, size_sqft int")
    rows = forecast.past_sales_features(amounts, conditions, stores).orderBy("date").collect()
    for i, r in enumerate(rows):
        past = [2.0**j for j in range(i)]
        assert r.sales_1w == (past[-1] if past else None)
        assert r.mean_4w == (sum(past[-4:]) / len(past[-4:]) if past else None)
        assert r.mean_13w == (sum(past[-13:]) / len(past[-13:]) if past else None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_forecasts_beat_last_years_amounts(spark, data_root, folder, tmp_path):
    sales, features = read_sales(spark, f"{data_root}/{folder}"), read_features(spark, f"{data_root}/{folder}")
    test = jobs.forecast_job(spark, sales, features, f"{tmp_path}/all")
    errors = spark.read.parquet(f"{tmp_path}/all/errors").first()
    assert errors.n_weeks >= 200 and errors.forecast_error <= 0.8 * errors.year_ago_error
    assert test.where("forecast is null or isnan(forecast)").isEmpty()
    amounts = spark.read.parquet(f"{tmp_path}/all/amounts")
    latest = amounts.agg(F.max("date")).first()[0]
    series = amounts.where(F.col("date") <= F.lit(latest - dt.timedelta(91))).select("store_id", "dept").distinct().count()
    assert test.count() == test.select("store_id", "dept", "date").distinct().count() == 13 * series
    coming = spark.read.parquet(f"{tmp_path}/all/forecast")
    assert {r.date for r in coming.select("date").distinct().collect()} == {latest + dt.timedelta(7 * i) for i in range(1, 14)}


def test_later_amounts_change_no_forecast(spark, data_root, tmp_path):
    sales, features = read_sales(spark, f"{data_root}/sf0.001"), read_features(spark, f"{data_root}/sf0.001")
    late = F.try_to_date("week_date", "dd/MM/yyyy") > F.date_sub(F.lit(dt.date(2021, 12, 24)), 91)
    changed = sales.withColumn("weekly_sales", F.when(late, F.col("weekly_sales") * 9 + 5).otherwise(F.col("weekly_sales")))
    one, two = (sorted(map(tuple, jobs.forecast_job(spark, s, features, f"{tmp_path}/{i}").collect())) for i, s in enumerate((sales, changed)))
    assert [r[:3] for r in one] == [r[:3] for r in two]
    assert [r[3] for r in one] == pytest.approx([r[3] for r in two], rel=1e-6)


def test_few_or_no_amounts_still_give_forecasts(spark, tmp_path):
    features = spark.createDataFrame([], "store_id long, week_date string, is_holiday boolean")
    empty = jobs.forecast_job(spark, spark.createDataFrame([], SALES), features, f"{tmp_path}/none")
    assert empty.count() == 0
    at = dt.datetime(2021, 12, 30)
    few = [(1, 1, "03/01/2020", -5.0, False, at), (1, 2, "03/01/2020", 8.0, False, at), (1, 1, "24/12/2021", 1.0, False, at), (2, 1, "24/12/2021", 1.0, False, at)]
    rows = jobs.forecast_job(spark, spark.createDataFrame(few, SALES), features, f"{tmp_path}/few").collect()
    assert len(rows) == 26
    assert {r.forecast for r in rows if r.dept == 1} == {-5.0}
    assert all(r.forecast > 0 for r in rows if r.dept == 2)


def test_signals_come_from_a_series_own_row(spark, tmp_path):
    start = dt.date(2020, 1, 3)
    amounts = [(1, 1, start + dt.timedelta(7 * i), 10.0 + i % 3) for i in range(80)]
    forecast.by_series(spark.createDataFrame(amounts, "store_id long, dept int, date date, weekly_sales double")).write.parquet(f"{tmp_path}/series")
    spark.createDataFrame([(1, start, True)], "store_id long, date date, is_holiday boolean").write.parquet(f"{tmp_path}/conditions")
    origin = amounts[65][2]
    found = forecast.signals(spark.read.parquet(f"{tmp_path}/series"), spark.read.parquet(f"{tmp_path}/conditions"), origin)
    assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    rows = found.orderBy("date").collect()
    assert [(r.date, r.amount) for r in rows] == [(a[2], a[3]) for a in amounts[66:79]]
    assert all(r.level == pytest.approx(11, rel=0.1) and r.last_year == pytest.approx(1, rel=0.2) and r.recent == pytest.approx(1, rel=0.1) for r in rows)
