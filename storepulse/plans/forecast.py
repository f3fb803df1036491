"""Forecast jobs over the sales feed and the stores' weekly conditions."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import feed, forecast
from storepulse.plans.retail import SALES_LATEST_VERSION_SQL, STORES_CONFORMED_SQL, day_first_sql
from storepulse.sources.tables import read_features, read_sales, read_stores
from storepulse.storage import shared_root


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table a sales forecast learns from: every current amount with its
    series' past and the store's conditions of the week."""
    return forecast.past_sales_features(
        feed.current_amounts(read_sales(spark, data_dir)),
        feed.store_conditions(read_features(spark, data_dir)),
        feed.stores_conformed(read_stores(spark, data_dir)),
    )


def forecast_job(spark: SparkSession, sales: DataFrame, features: DataFrame, folder: str) -> DataFrame:
    """Train, test and forecast; everything is written under the new ``folder``.

    The model is first learnt from all but the latest 13 weeks: ``test_model``,
    its forecasts of those weeks ``test``, and their ``errors`` beside those of
    last year's amounts. Then it is learnt again from all amounts: ``model`` and
    ``forecast``, the 13 weeks after the latest date. Returns the test forecasts,
    one row per series known before those weeks; none if there are no amounts.
    """
    feed.current_amounts(sales).write.parquet(f"{folder}/amounts")
    feed.store_conditions(features).select("store_id", "date", "is_holiday").write.parquet(f"{folder}/conditions")
    amounts, conditions = spark.read.parquet(f"{folder}/amounts"), spark.read.parquet(f"{folder}/conditions")
    forecast.by_series(amounts).write.parquet(f"{folder}/series")
    series = spark.read.parquet(f"{folder}/series")
    latest = amounts.agg(F.max("date")).first()[0] or dt.date(1970, 1, 1)
    cutoff = latest - dt.timedelta(91)
    for name, origin in (("test", cutoff), ("forecast", latest)):
        model = forecast.fit(series, conditions, origin)
        model.save(f"{folder}/{'model' if name == 'forecast' else 'test_model'}")
        forecast.predict(model, forecast.signals(series, conditions, origin)).write.parquet(f"{folder}/{name}")
    test = spark.read.parquet(f"{folder}/test")
    forecast.forecast_errors(test, series, cutoff).write.parquet(f"{folder}/errors")
    return test


def sales_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of the latest 13 weeks, learnt from the weeks before them; see
    :func:`forecast_job` for what else is written."""
    folder = f"{shared_root(spark)}/sales-forecast-{uuid.uuid4().hex}"
    return forecast_job(spark, read_sales(spark, data_dir), read_features(spark, data_dir), folder)


# --- Reference SQL ---------------------------------------------------------------

CURRENT_AMOUNTS_SQL = f"""
latest AS ({SALES_LATEST_VERSION_SQL}),
a AS (SELECT * FROM latest WHERE weekly_sales IS NOT NULL AND NOT isnan(weekly_sales))"""

STORE_CONDITIONS_SQL = f"""
typed AS (SELECT *, {day_first_sql('week_date')} AS date FROM store_weekly_features),
cond AS (SELECT * FROM typed WHERE date IS NOT NULL QUALIFY COUNT(*) OVER (PARTITION BY store_id, date) = 1)"""

FORECAST_FEATURES_SQL = f"""
WITH {CURRENT_AMOUNTS_SQL}, {STORE_CONDITIONS_SQL}, stores AS ({STORES_CONFORMED_SQL}),
past AS (
  SELECT a.store_id, a.dept, a.date, any_value(a.weekly_sales) AS weekly_sales, any_value(a.is_holiday) AS is_holiday,
         MAX(p.weekly_sales) FILTER (a.date - p.date = 7) AS sales_1w,
         MAX(p.weekly_sales) FILTER (a.date - p.date = 364) AS sales_52w,
         AVG(p.weekly_sales) FILTER (a.date - p.date BETWEEN 1 AND 28) AS mean_4w,
         AVG(p.weekly_sales) FILTER (a.date - p.date BETWEEN 1 AND 91) AS mean_13w
  FROM a LEFT JOIN a p ON a.store_id = p.store_id AND a.dept = p.dept AND p.date < a.date GROUP BY ALL)
SELECT past.*, temperature, fuel_price, cpi, unemployment,
       CASE WHEN COALESCE(markdown1, markdown2, markdown3, markdown4, markdown5) IS NOT NULL
            THEN COALESCE(markdown1, 0) + COALESCE(markdown2, 0) + COALESCE(markdown3, 0)
                 + COALESCE(markdown4, 0) + COALESCE(markdown5, 0) END AS markdown_total,
       store_type, size_sqft
FROM past LEFT JOIN cond USING (store_id, date) LEFT JOIN stores USING (store_id)"""
