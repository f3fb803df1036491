"""Jobs over the landed CSV files.

``store_rfm_job`` is the whole batch job: read the three kinds of landed
file with their declared schemas, build the wide table, compute RFM per
store and write it as Parquet. ``exploration_job`` builds the same wide table
and writes its profile and every grouped sales report. The line-level checks
read the landed lines as a table of (file_name, line_no, line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import lines as line_ops
from storepulse.operators import joins, reports
from storepulse.operators import rfm as rfm_ops
from storepulse.sources.landed import (
    FEATURES_COLUMNS,
    SALES_COLUMNS,
    STORES_COLUMNS,
    load_features,
    load_sales,
    load_stores_declared,
    read_csv_declared,
)
from storepulse.sources.parquet import check_output_path, write_parquet
from storepulse.sources.tables import FEATURE_MEASURES, LANDED_LINES, read_table


def csv_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed data lines that cannot be loaded cleanly, with the reason."""
    return line_ops.line_quarantine(read_table(spark, data_dir, LANDED_LINES))


def type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and unparsable field counts per landed file kind and column."""
    return line_ops.type_audit(read_table(spark, data_dir, LANDED_LINES))


def _canonical(features: DataFrame, sales: DataFrame, stores: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Loaded CSV frames under the column names of the stored tables."""
    f = features.select(
        F.col("Store").alias("store_id"),
        F.col("Date").alias("date"),
        *[F.col(src).alias(dst) for src, dst in zip(
            ["Temperature", "Fuel_Price", "MarkDown1", "MarkDown2", "MarkDown3", "MarkDown4", "MarkDown5",
             "CPI", "Unemployment"], FEATURE_MEASURES)],
        F.col("IsHoliday").alias("is_holiday"),
    )
    s = sales.select(
        F.col("Store").alias("store_id"),
        F.col("Dept").alias("dept"),
        F.col("Date").alias("date"),
        F.col("Weekly_Sales").alias("weekly_sales"),
        F.col("IsHoliday").alias("is_holiday"),
        F.lit(None).cast("timestamp").alias("loaded_at"),
    )
    st = stores.select(
        F.col("Store").alias("store_id"),
        F.col("Type").alias("store_type"),
        F.col("Size").alias("size_sqft"),
        F.lit(None).cast("string").alias("store_name"),
    )
    return f, s, st


def _canonical_landed(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The landed files of ``folder`` under the column names of the stored tables."""
    return _canonical(load_features(spark, folder), load_sales(spark, folder), load_stores_declared(spark, folder))


def store_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """RFM per store from the landed files: Store, Recency, Frequency,
    Monetary. Equivalent to computing activity over the full outer joins of
    features, sales and stores, without materialising those joins."""
    features, sales, stores = _canonical_landed(spark, folder)
    act = rfm_ops.wide_store_activity(features, sales, stores)
    return rfm_ops.rfm_from_activity(act, "store_id", names=rfm_ops.TITLE_NAMES).withColumnRenamed(
        "store_id", "Store"
    )


def store_rfm_from_files(
    spark: SparkSession, features_path: str, sales_path: str, stores_path: str, output_path: str
) -> DataFrame:
    """Whole job from three separate CSV files (or folders of them): the
    features, sales and stores files, each read with its declared schema,
    joined, and written as the store RFM Parquet table at ``output_path``,
    returned read back. Refuses an output path equal to or inside an input."""
    inputs = [features_path, sales_path, stores_path]
    check_output_path(output_path, inputs)
    any_csv = "*"
    features = read_csv_declared(spark, features_path, FEATURES_COLUMNS, any_csv)
    sales = read_csv_declared(spark, sales_path, SALES_COLUMNS, any_csv)
    stores = read_csv_declared(spark, stores_path, STORES_COLUMNS, any_csv)
    f, s, st = _canonical(features, sales, stores)
    act = rfm_ops.wide_store_activity(f, s, st)
    table = rfm_ops.rfm_from_activity(act, "store_id", names=rfm_ops.TITLE_NAMES).withColumnRenamed("store_id", "Store")
    write_parquet(table, output_path, inputs)
    return spark.read.parquet(output_path)


def store_rfm_job(spark: SparkSession, input_folder: str, output_path: str) -> DataFrame:
    """Whole job: landed CSV files in, store RFM Parquet out.

    Refuses an output path equal to or inside the input folder, replaces
    whatever the output folder held, and returns the written table read back.
    """
    check_output_path(output_path, [input_folder])
    write_parquet(store_rfm(spark, input_folder), output_path, [input_folder])
    return spark.read.parquet(output_path)


def customer_rfm_job(spark: SparkSession, orders_path: str, output_path: str) -> DataFrame:
    """Whole job: the order table in, RFM per customer Parquet out, returned
    read back from the written folder."""
    check_output_path(output_path, [orders_path])
    orders = spark.read.parquet(orders_path).select(
        "o_custkey", F.to_date("o_orderdate").alias("o_orderdate"), "o_totalprice"
    )
    result = rfm_ops.rfm(orders, "o_custkey", "o_orderdate", "o_totalprice", rfm_ops.TITLE_NAMES)
    write_parquet(result, output_path, [orders_path])
    return spark.read.parquet(output_path)


EXPLORATION_REPORTS = {
    "sales_sum_by_type": (["store_type"], "sum"),
    "sales_avg_by_type": (["store_type"], "avg"),
    "row_count_by_type": (["store_type"], "count"),
    "sales_by_date_type": (["date", "store_type"], "sum"),
    "sales_by_dept_type": (["dept", "store_type"], "sum"),
    "sales_by_date_dept": (["date", "dept"], "sum"),
}


def exploration_job(spark: SparkSession, input_folder: str, output_folder: str) -> DataFrame:
    """Whole job: build the wide table from the landed files, profile it and
    write every grouped sales report under ``output_folder``.

    The wide table is written once (``wide``) and every report reads it back,
    so the joins run once however many reports follow. Returns one row per
    written output: output_name, n_rows.
    """
    check_output_path(output_folder, [input_folder])
    features, sales, stores = _canonical_landed(spark, input_folder)
    wide_path = f"{output_folder}/wide"
    write_parquet(joins.retail_wide(features, sales, stores), wide_path)
    wide = spark.read.parquet(wide_path)
    outputs = {"profile": reports.profile(wide)}
    for name, (keys, stat) in EXPLORATION_REPORTS.items():
        outputs[name] = reports.sales_by(wide, keys, stat)
    weekly = reports.sales_by(wide, ["date", "dept"], "sum", sort=False)
    outputs["dept_box_stats"] = reports.box_stats(weekly, ["dept"], "weekly_sales_sum")
    for name, df in outputs.items():
        write_parquet(df, f"{output_folder}/{name}")
    counts = [
        spark.read.parquet(f"{output_folder}/{name}").agg(
            F.lit(name).alias("output_name"), F.count(F.lit(1)).alias("n_rows")
        )
        for name in ["wide", *outputs]
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


# --- Reference SQL ---------------------------------------------------------------
#
# The line checks written as plain SQL over the landed_csv_lines table
# (DuckDB dialect), used by the tests.

_DAY_FIRST = (
    "CASE WHEN regexp_full_match({f}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
    "THEN CAST(try_strptime({f}, '%d/%m/%Y') AS DATE) END"
)
_PARSES = {
    "int": "(regexp_full_match({f}, '[+-]?[0-9]+') AND TRY_CAST({f} AS INTEGER) IS NOT NULL)",
    "double": "({f} = 'NaN' OR regexp_full_match({f}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'))",
    "boolean": "(lower({f}) IN ('true', 'false'))",
    "date": "(" + _DAY_FIRST + " IS NOT NULL)",
    "string": "TRUE",
}
_KIND_SQL = (
    "CASE WHEN ends_with(regexp_extract(file_name, '([^/]*)$', 1), 'stores_data_set.csv') THEN 'stores' "
    "WHEN ends_with(regexp_extract(file_name, '([^/]*)$', 1), 'Features_data_set.csv') THEN 'features' "
    "WHEN contains(regexp_extract(file_name, '([^/]*)$', 1), 'sales_data_set_') THEN 'sales' END"
)
_DATA_LINES_SQL = f"""
d AS (SELECT file_name, line_no, {_KIND_SQL} AS kind, regexp_replace(line, '\\r$', '') AS text,
             string_split(regexp_replace(line, '\\r$', ''), ',') AS fields
      FROM landed_csv_lines WHERE line_no > 1)"""


def _kind_columns_sql() -> dict[str, list[tuple[str, str]]]:
    from storepulse.operators.lines import KIND_COLUMNS

    return KIND_COLUMNS


def _bad_any_sql(cols: list[tuple[str, str]]) -> str:
    parts = []
    for i, (_, t) in enumerate(cols):
        if t == "string":
            continue
        f = f"fields[{i + 1}]"
        parts.append(f"({f} IS NOT NULL AND {f} <> 'NA' AND NOT COALESCE({_PARSES[t].format(f=f)}, FALSE))")
    return " OR ".join(parts)


CSV_LINE_QUARANTINE_SQL = (
    f"WITH {_DATA_LINES_SQL}\nSELECT file_name, line_no, reason FROM (SELECT file_name, line_no, CASE "
    + " ".join(
        f"WHEN kind = '{k}' THEN CASE WHEN text = '' THEN 'blank' WHEN len(fields) <> {len(c)} THEN 'field_count' "
        f"WHEN {_bad_any_sql(c)} THEN 'bad_value' END"
        for k, c in _kind_columns_sql().items()
    )
    + " END AS reason FROM d) WHERE reason IS NOT NULL"
)

TYPE_AUDIT_SQL = f"WITH {_DATA_LINES_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT '{k}' AS file_kind, '{name}' AS column_name, COUNT(*) AS n_rows, "
    f"count_if(fields[{i + 1}] IS NULL OR fields[{i + 1}] IN ('', 'NA')) AS n_null, "
    f"count_if(NOT (fields[{i + 1}] IS NULL OR fields[{i + 1}] IN ('', 'NA')) "
    f"AND NOT COALESCE({_PARSES[t].format(f=f'fields[{i + 1}]')}, FALSE)) AS n_unparsable "
    f"FROM d WHERE kind = '{k}' AND text <> ''"
    for k, cols in _kind_columns_sql().items()
    for i, (name, t) in enumerate(cols)
)

LANDING_LOAD_SQL = f"""
WITH bad AS ({CSV_LINE_QUARANTINE_SQL}),
l AS (SELECT file_name, line_no, {_KIND_SQL} AS kind, string_split(regexp_replace(line, '\\r$', ''), ',') AS fields FROM landed_csv_lines),
j AS (SELECT l.*, bad.reason, CASE WHEN kind = 'sales' AND line_no > 1 AND reason IS NULL THEN TRY_CAST(fields[4] AS DOUBLE) END AS amount
      FROM l LEFT JOIN bad USING (file_name, line_no))
SELECT file_name, kind AS file_kind, count_if(line_no > 1) AS n_lines, count_if(line_no > 1 AND reason IS NULL) AS n_loaded,
       count_if(reason IS NOT NULL) AS n_quarantined,
       CAST(ROUND(SUM(CAST(CASE WHEN NOT isnan(amount) THEN amount END AS DECIMAL(28, 6))), 2) AS DOUBLE) AS sales_total
FROM j GROUP BY file_name, kind"""
