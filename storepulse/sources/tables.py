"""Readers for the retail tables stored as Parquet.

Each table lives at ``<data_dir>/<name>.parquet``. The readers select the
columns they return so that Spark prunes the scan to them, and the ``typed``
readers add the parsed ``date`` column that every job keys on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.dates import parse_day_first

STORES = "store_master"
FEATURES = "store_weekly_features"
SALES = "dept_weekly_sales"
LANDED_LINES = "landed_csv_lines"
ORDERS = "orders"

STORE_COLUMNS = ["store_id", "store_type", "size_sqft", "store_name"]
FEATURE_MEASURES = [
    "temperature",
    "fuel_price",
    "markdown1",
    "markdown2",
    "markdown3",
    "markdown4",
    "markdown5",
    "cpi",
    "unemployment",
]
FEATURE_COLUMNS = ["store_id", "week_date", *FEATURE_MEASURES, "is_holiday"]
SALES_COLUMNS = ["store_id", "dept", "week_date", "weekly_sales", "is_holiday", "loaded_at"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``data_dir`` by name."""
    return spark.read.parquet(table_path(data_dir, name))


def read_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store list as stored: store_id, store_type, size_sqft, store_name."""
    return read_table(spark, data_dir, STORES).select(*STORE_COLUMNS)


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly store conditions as stored, week_date still text."""
    return read_table(spark, data_dir, FEATURES).select(*FEATURE_COLUMNS)


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The department sales feed as stored, week_date still text."""
    return read_table(spark, data_dir, SALES).select(*SALES_COLUMNS)


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ORDERS)


def with_date(df: DataFrame, text_col: str = "week_date", out: str = "date") -> DataFrame:
    """Add the parsed day-first date of ``text_col`` as ``out``."""
    return df.withColumn(out, parse_day_first(F.col(text_col)))


def typed_features(features: DataFrame) -> DataFrame:
    """Features keyed by parsed date: store_id, date, the nine measures, is_holiday."""
    return with_date(features).select("store_id", "date", *FEATURE_MEASURES, "is_holiday")


def typed_sales(sales: DataFrame) -> DataFrame:
    """Sales keyed by parsed date: store_id, dept, date, weekly_sales, is_holiday, loaded_at."""
    return with_date(sales).select(
        "store_id", "dept", "date", "weekly_sales", "is_holiday", "loaded_at"
    )
