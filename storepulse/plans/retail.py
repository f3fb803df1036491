"""Named retail jobs over a folder of Parquet tables.

Each function takes a SparkSession and the folder holding the tables
(``store_master``, ``store_weekly_features``, ``dept_weekly_sales``,
``orders``) and returns a lazy DataFrame. Nothing is collected or cached
here; the caller decides what to run, show or write.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import feed, joins, reports, scores, versions, wide, wide_profile
from storepulse.operators import rfm as rfm_ops
from storepulse.storage import materialize, shared_root
from storepulse.sources.tables import (
    read_features,
    read_orders,
    read_sales,
    read_stores,
    typed_features,
    typed_sales,
)


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Typed features, typed sales and the store list."""
    return (
        typed_features(read_features(spark, data_dir)),
        typed_sales(read_sales(spark, data_dir)),
        read_stores(spark, data_dir),
    )


# --- The wide table and its joins ------------------------------------------


def features_sales_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly features full outer join department sales on store, parsed
    date and holiday flag."""
    f, s, _ = _inputs(spark, data_dir)
    return joins.features_sales_join(f, s)


def retail_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide table: features-sales join, then full outer join with the
    store list on store."""
    f, s, st = _inputs(spark, data_dir)
    return joins.retail_wide(f, s, st)


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched and unmatched row counts of both joins of the wide table."""
    return joins.join_coverage(*_inputs(spark, data_dir))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the inputs and of both joins."""
    return joins.row_counts(*_inputs(spark, data_dir))


def holiday_flag_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-weeks whose holiday flag differs between features and sales."""
    f, s, _ = _inputs(spark, data_dir)
    return joins.holiday_flag_conflicts(f, s)


def sales_without_store_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores with sales but no store-list row."""
    return joins.sales_without_store_row(read_sales(spark, data_dir), read_stores(spark, data_dir))


def stores_without_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed stores with neither sales nor features."""
    return joins.stores_without_facts(
        read_stores(spark, data_dir), read_features(spark, data_dir), read_sales(spark, data_dir)
    )


# --- Reports over the wide table ---------------------------------------------


def describe_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, stddev, min and max of every numeric and text column of
    the wide table, from weighted source rows (see
    :mod:`storepulse.operators.wide_profile`)."""
    return wide_profile.wide_profile(*_inputs(spark, data_dir))


def _wide_report(spark: SparkSession, data_dir: str, keys: list[str], stat: str, sort: bool = True) -> DataFrame:
    """A grouped report of the wide table, computed from aggregated pieces
    (see :mod:`storepulse.operators.wide`)."""
    return wide.wide_sales_by(*_inputs(spark, data_dir), keys, stat, sort=sort)


def sales_sum_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total weekly sales per store type, in cents, NULL type first."""
    return _wide_report(spark, data_dir, ["store_type"], "sum")


def sales_avg_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weekly sales per store type, in cents."""
    return _wide_report(spark, data_dir, ["store_type"], "avg")


def row_count_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide-table rows per store type, rows without sales included."""
    return _wide_report(spark, data_dir, ["store_type"], "count")


def sales_by_date_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sales time series per store type."""
    return _wide_report(spark, data_dir, ["date", "store_type"], "sum")


def sales_by_dept_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per department and store type."""
    return _wide_report(spark, data_dir, ["dept", "store_type"], "sum")


def sales_by_date_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sales time series per department."""
    return _wide_report(spark, data_dir, ["date", "dept"], "sum")


def dept_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of each department's weekly totals, exact quartiles."""
    weekly = _wide_report(spark, data_dir, ["date", "dept"], "sum", sort=False)
    return reports.box_stats(weekly, ["dept"], "weekly_sales_sum")


def dept_box_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of each department's weekly totals, sketched quartiles."""
    weekly = _wide_report(spark, data_dir, ["date", "dept"], "sum", sort=False)
    return reports.box_stats_approx(weekly, ["dept"], "weekly_sales_sum")


def approx_stores_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_stores_per_week(read_sales(spark, data_dir), read_stores(spark, data_dir))


def features_profile_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.features_profile_by_store(read_features(spark, data_dir))


# --- Feed quality and versions ---------------------------------------------


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.date_map(read_sales(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.drop_incomplete_sales(read_sales(spark, data_dir))


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows written to a clean and a quarantine table, and both read back."""
    return feed.write_checked(feed.sales_quarantine(read_sales(spark, data_dir)), f"{shared_root(spark)}/sales-{uuid.uuid4().hex}")


def features_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features rows written to a clean and a quarantine table, and both read back."""
    return feed.write_checked(feed.features_quarantine(read_features(spark, data_dir)), f"{shared_root(spark)}/features-{uuid.uuid4().hex}")


def stores_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.stores_conformed(read_stores(spark, data_dir))


def sales_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.exact_dedup(read_sales(spark, data_dir))


def sales_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.latest_version(read_sales(spark, data_dir))


def sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.restatements(read_sales(spark, data_dir))


def late_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.late_rows(read_sales(spark, data_dir), days=14)


def missing_store_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.missing_weeks(read_sales(spark, data_dir))


# --- RFM -----------------------------------------------------------------------


def _store_activity_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact store activity of the wide table (see
    :func:`storepulse.operators.rfm.wide_store_activity`)."""
    f, s, st = _inputs(spark, data_dir)
    return rfm_ops.wide_store_activity(f, s, st)


def rfm_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and date, summed complete wide-table sales in cents."""
    return rfm_ops.exact_to_double(_store_activity_exact(spark, data_dir))


def rfm_anchor_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_ops.anchor_date(_store_activity_exact(spark, data_dir))


def rfm_last_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_ops.last_activity(_store_activity_exact(spark, data_dir), "store_id")


def rfm_recency_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    act = rfm_ops.exact_to_double(_store_activity_exact(spark, data_dir))
    return rfm_ops.recency_detail(act, "store_id").select(
        "store_id", "date", "weekly_sales", "last_date", F.col("recency").cast("int")
    )


def rfm_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency per store: the distinct (store, recency) pairs of the detail."""
    return rfm_recency_detail(spark, data_dir).select("store_id", "recency").distinct()


def rfm_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_stores(spark, data_dir).select("store_id", "frequency")


def rfm_monetary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_stores(spark, data_dir).select("store_id", "monetary")


def rfm_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per store over the wide table."""
    return rfm_ops.rfm_from_activity(_store_activity_exact(spark, data_dir), "store_id")


def rfm_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM per customer from the order table."""
    orders = read_orders(spark, data_dir).select(
        "o_custkey", F.to_date("o_orderdate").alias("o_orderdate"), "o_totalprice"
    )
    return rfm_ops.rfm(orders, "o_custkey", "o_orderdate", "o_totalprice", rfm_ops.TITLE_NAMES)


def rfm_store_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM per store and department straight from the sales feed."""
    s = typed_sales(read_sales(spark, data_dir))
    return rfm_ops.rfm(s, ["store_id", "dept"])


def rfm_current_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM per store over the current version of each store-department-week."""
    return rfm_ops.rfm(feed.latest_version(read_sales(spark, data_dir)), "store_id")


def rfm_quintile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores scored 1 to 5 on recency, frequency and monetary value.

    The RFM table is materialised once, since ranking reads it several
    times (value counts, bucket boundaries, the scored rows)."""
    table = materialize(spark, rfm_stores(spark, data_dir))
    return scores.rank_scores(
        table, "store_id", "recency", "frequency", "monetary", keep=["recency", "frequency", "monetary"]
    )


def rfm_customer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers scored 1 to 5 on recency, frequency and monetary value,
    from the RFM table materialised once."""
    table = materialize(spark, rfm_customers(spark, data_dir))
    return scores.rank_scores(table, "o_custkey", "Recency", "Frequency", "Monetary")


def rfm_monetary_deciles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate decile boundaries of customer monetary value."""
    return scores.approx_bands(rfm_customers(spark, data_dir), "Monetary", bands=10)


def rfm_monthly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM per store at every month end over the current versions."""
    act = rfm_ops.activity_exact(feed.latest_version(read_sales(spark, data_dir)), "store_id")
    return versions.month_end_snapshots(act, "store_id")


def _conformed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.stores_conformed(read_stores(spark, data_dir)).select("store_id", "store_type")


def sales_condition_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of store-week sales with temperature, fuel price, CPI and
    unemployment, per conformed store type."""
    f, _, _ = _inputs(spark, data_dir)
    current = feed.latest_version(read_sales(spark, data_dir))
    return reports.condition_correlations(reports.store_week_sales(current), f, _conformed_types(spark, data_dir))


def store_type_holiday_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday-week versus other-week mean store-week sales per conformed
    store type."""
    current = feed.latest_version(read_sales(spark, data_dir))
    return reports.holiday_lift(reports.store_week_sales(current), _conformed_types(spark, data_dir))


def streamed_sales_rfm(sales: DataFrame) -> DataFrame:
    """RFM per store over the sales rows as they stand (repeats and
    restatements counted)."""
    return rfm_ops.rfm(typed_sales(sales), "store_id")


# --- Reference SQL ---------------------------------------------------------------
#
# The same results written as plain SQL over the stored tables (DuckDB
# dialect), used by the tests to check the DataFrame jobs independently.

DAY_FIRST_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
    "THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END"
)


def day_first_sql(c: str) -> str:
    return DAY_FIRST_SQL.format(c=c)


def _sum_cents_sql(c: str) -> str:
    return (
        f"CASE WHEN count_if(isnan({c})) > 0 THEN CAST('NaN' AS DOUBLE) "
        f"ELSE CAST(ROUND(SUM(CAST(CASE WHEN NOT isnan({c}) THEN {c} END AS DECIMAL(28, 6))), 2) AS DOUBLE) END"
    )


TYPED_INPUTS_SQL = f"""
f AS (SELECT store_id, {day_first_sql('week_date')} AS date, temperature, fuel_price,
             markdown1, markdown2, markdown3, markdown4, markdown5, cpi, unemployment, is_holiday
      FROM store_weekly_features),
s AS (SELECT store_id, dept, {day_first_sql('week_date')} AS date, weekly_sales, is_holiday, loaded_at
      FROM dept_weekly_sales)"""

FEATURES_SALES_SQL = f"""
WITH {TYPED_INPUTS_SQL},
fs AS (SELECT COALESCE(f.store_id, s.store_id) AS store_id, COALESCE(f.date, s.date) AS date,
              COALESCE(f.is_holiday, s.is_holiday) AS is_holiday,
              f.temperature, f.fuel_price, f.markdown1, f.markdown2, f.markdown3, f.markdown4,
              f.markdown5, f.cpi, f.unemployment, s.dept, s.weekly_sales, s.loaded_at
       FROM f FULL OUTER JOIN s
         ON f.store_id = s.store_id AND f.date = s.date AND f.is_holiday = s.is_holiday)
SELECT * FROM fs"""

WIDE_CTE_SQL = f"""
WITH {TYPED_INPUTS_SQL},
fs AS (SELECT COALESCE(f.store_id, s.store_id) AS store_id, COALESCE(f.date, s.date) AS date,
              COALESCE(f.is_holiday, s.is_holiday) AS is_holiday,
              f.temperature, f.fuel_price, f.markdown1, f.markdown2, f.markdown3, f.markdown4,
              f.markdown5, f.cpi, f.unemployment, s.dept, s.weekly_sales, s.loaded_at
       FROM f FULL OUTER JOIN s
         ON f.store_id = s.store_id AND f.date = s.date AND f.is_holiday = s.is_holiday),
wide AS (SELECT COALESCE(fs.store_id, m.store_id) AS store_id, fs.date, fs.is_holiday,
                fs.temperature, fs.fuel_price, fs.markdown1, fs.markdown2, fs.markdown3,
                fs.markdown4, fs.markdown5, fs.cpi, fs.unemployment, fs.dept, fs.weekly_sales,
                fs.loaded_at, m.store_type, m.size_sqft, m.store_name
         FROM fs FULL OUTER JOIN store_master m ON fs.store_id = m.store_id)"""

RETAIL_WIDE_SQL = WIDE_CTE_SQL + "\nSELECT * FROM wide"

SALES_SUM_BY_TYPE_SQL = WIDE_CTE_SQL + f"""
SELECT store_type, {_sum_cents_sql('weekly_sales')} AS weekly_sales_sum
FROM wide GROUP BY store_type ORDER BY store_type NULLS FIRST"""

SALES_AVG_BY_TYPE_SQL = WIDE_CTE_SQL + """,
m AS (SELECT store_type, count_if(isnan(weekly_sales)) AS nans, COUNT(weekly_sales) AS n,
             SUM(CAST(CAST(CASE WHEN NOT isnan(weekly_sales) THEN weekly_sales END AS DECIMAL(28, 6))
                      * 1000000 AS HUGEINT)) AS micros
      FROM wide GROUP BY store_type)
SELECT store_type,
       CASE WHEN nans > 0 THEN CAST('NaN' AS DOUBLE)
            WHEN n = 0 THEN NULL
            ELSE (CASE WHEN micros < 0 THEN -1 ELSE 1 END)
                 * CAST((2 * abs(micros) + n * 10000) // (2 * n * 10000) AS DOUBLE) / 100.0 END
         AS weekly_sales_avg
FROM m ORDER BY store_type NULLS FIRST"""

ROW_COUNT_BY_TYPE_SQL = WIDE_CTE_SQL + """
SELECT store_type, COUNT(*) AS count FROM wide GROUP BY store_type ORDER BY store_type NULLS FIRST"""

SALES_BY_DATE_TYPE_SQL = WIDE_CTE_SQL + f"""
SELECT date, store_type, {_sum_cents_sql('weekly_sales')} AS weekly_sales_sum
FROM wide GROUP BY date, store_type ORDER BY date NULLS FIRST, store_type NULLS FIRST"""

SALES_BY_DEPT_TYPE_SQL = WIDE_CTE_SQL + f"""
SELECT dept, store_type, {_sum_cents_sql('weekly_sales')} AS weekly_sales_sum
FROM wide GROUP BY dept, store_type ORDER BY dept NULLS FIRST, store_type NULLS FIRST"""

SALES_BY_DATE_DEPT_SQL = WIDE_CTE_SQL + f"""
SELECT date, dept, {_sum_cents_sql('weekly_sales')} AS weekly_sales_sum
FROM wide GROUP BY date, dept ORDER BY date NULLS FIRST, dept NULLS FIRST"""

DEPT_BOX_STATS_SQL = WIDE_CTE_SQL + f""",
weekly AS (SELECT date, dept, {_sum_cents_sql('weekly_sales')} AS v FROM wide GROUP BY date, dept)
SELECT dept, COUNT(v) AS n, MIN(v) AS min,
       ROUND(quantile_cont(v, 0.25), 4) AS q1,
       ROUND(quantile_cont(v, 0.5), 4) AS median,
       ROUND(quantile_cont(v, 0.75), 4) AS q3,
       MAX(v) AS max
FROM weekly GROUP BY dept"""

_DESCRIBED_NUMERIC = [
    "store_id", "temperature", "fuel_price", "markdown1", "markdown2", "markdown3", "markdown4",
    "markdown5", "cpi", "unemployment", "dept", "weekly_sales", "size_sqft",
]
_DESCRIBED_TEXT = ["store_type", "store_name"]

DESCRIBE_WIDE_SQL = WIDE_CTE_SQL + "\n" + "\nUNION ALL\n".join(
    [
        f"SELECT '{c}' AS column_name, COUNT({c}) AS n, AVG(CAST({c} AS DOUBLE)) AS mean, "
        f"CASE WHEN COUNT({c}) >= 2 THEN stddev_samp(CAST({c} AS DOUBLE)) END AS stddev, "
        f"CAST(MIN({c}) AS DOUBLE) AS min_value, CAST(MAX({c}) AS DOUBLE) AS max_value, "
        f"CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM wide"
        for c in _DESCRIBED_NUMERIC
    ]
    + [
        f"SELECT '{c}', COUNT({c}), NULL, NULL, NULL, NULL, MIN({c}), MAX({c}) FROM wide"
        for c in _DESCRIBED_TEXT
    ]
)

JOIN_COVERAGE_SQL = WIDE_CTE_SQL + """,
fs_sides AS (
  SELECT COUNT(*) AS total,
         count_if(fl.one IS NOT NULL AND sl.one IS NOT NULL) AS matched,
         count_if(sl.one IS NULL) AS left_only,
         count_if(fl.one IS NULL) AS right_only
  FROM (SELECT *, 1 AS one FROM f) fl
  FULL OUTER JOIN (SELECT *, 1 AS one FROM s) sl
    ON fl.store_id = sl.store_id AND fl.date = sl.date AND fl.is_holiday = sl.is_holiday),
facts AS (
  SELECT COALESCE(f.store_id, s.store_id) AS store_id
  FROM f FULL OUTER JOIN s
    ON f.store_id = s.store_id AND f.date = s.date AND f.is_holiday = s.is_holiday),
st_sides AS (
  SELECT COUNT(*) AS total,
         count_if(a.one IS NOT NULL AND b.one IS NOT NULL) AS matched,
         count_if(b.one IS NULL) AS left_only,
         count_if(a.one IS NULL) AS right_only
  FROM (SELECT store_id, 1 AS one FROM facts) a
  FULL OUTER JOIN (SELECT store_id, 1 AS one FROM store_master) b ON a.store_id = b.store_id)
SELECT 'features_sales' AS join_name, total, matched, left_only, right_only FROM fs_sides
UNION ALL
SELECT 'facts_stores', total, matched, left_only, right_only FROM st_sides"""

ROW_COUNTS_SQL = WIDE_CTE_SQL + """
SELECT 'features' AS table_name, COUNT(*) AS n_rows FROM store_weekly_features
UNION ALL SELECT 'sales', COUNT(*) FROM dept_weekly_sales
UNION ALL SELECT 'stores', COUNT(*) FROM store_master
UNION ALL SELECT 'features_sales', COUNT(*) FROM fs
UNION ALL SELECT 'wide', COUNT(*) FROM wide"""

FEATURES_SALES_JOIN_SQL = FEATURES_SALES_SQL

HOLIDAY_FLAG_CONFLICTS_SQL = f"""
WITH {TYPED_INPUTS_SQL},
fc AS (SELECT store_id, date, count_if(is_holiday) AS features_true, count_if(NOT is_holiday) AS features_false
       FROM f WHERE store_id IS NOT NULL AND date IS NOT NULL AND is_holiday IS NOT NULL GROUP BY 1, 2),
sc AS (SELECT store_id, date, count_if(is_holiday) AS sales_true, count_if(NOT is_holiday) AS sales_false
       FROM s WHERE store_id IS NOT NULL AND date IS NOT NULL AND is_holiday IS NOT NULL GROUP BY 1, 2)
SELECT fc.store_id, fc.date, features_true, features_false, sales_true, sales_false
FROM fc JOIN sc USING (store_id, date)
WHERE (features_true > 0 AND sales_false > 0) OR (features_false > 0 AND sales_true > 0)"""

SALES_WITHOUT_STORE_ROW_SQL = f"""
SELECT store_id, COUNT(*) AS n_rows,
       CAST(ROUND(SUM(CAST(CASE WHEN NOT isnan(weekly_sales) THEN weekly_sales END AS DECIMAL(28, 6))), 2) AS DOUBLE)
         AS total_sales
FROM dept_weekly_sales
WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM store_master WHERE store_id IS NOT NULL)
GROUP BY store_id"""

STORES_WITHOUT_FACTS_SQL = """
SELECT store_id, COUNT(*) AS n_master_rows FROM store_master
WHERE store_id IS NOT NULL
  AND store_id NOT IN (SELECT store_id FROM dept_weekly_sales WHERE store_id IS NOT NULL)
  AND store_id NOT IN (SELECT store_id FROM store_weekly_features WHERE store_id IS NOT NULL)
GROUP BY store_id"""

FEATURES_PROFILE_BY_STORE_SQL = f"""
SELECT store_id, COUNT(*) AS n_weeks, COUNT({day_first_sql('week_date')}) AS n_dated,
       AVG(temperature) AS mean_temperature, AVG(fuel_price) AS mean_fuel_price,
       count_if(markdown1 IS NOT NULL OR markdown2 IS NOT NULL OR markdown3 IS NOT NULL
                OR markdown4 IS NOT NULL OR markdown5 IS NOT NULL) AS markdown_rows,
       MIN({day_first_sql('week_date')}) AS first_date, MAX({day_first_sql('week_date')}) AS last_date
FROM store_weekly_features GROUP BY store_id"""

PARSE_DATE_SQL = f"""
SELECT week_date, {day_first_sql('week_date')} AS date FROM (SELECT DISTINCT week_date FROM dept_weekly_sales)"""

DROP_INCOMPLETE_SQL = f"""
SELECT store_id, {day_first_sql('week_date')} AS date, weekly_sales FROM dept_weekly_sales
WHERE store_id IS NOT NULL AND {day_first_sql('week_date')} IS NOT NULL
  AND weekly_sales IS NOT NULL AND NOT isnan(weekly_sales)"""

SALES_QUARANTINE_SQL = f"""
SELECT store_id, dept, week_date, {day_first_sql('week_date')} AS date, weekly_sales, is_holiday, loaded_at,
       CASE WHEN store_id IS NULL THEN 'store_missing'
            WHEN dept IS NULL THEN 'dept_missing'
            WHEN {day_first_sql('week_date')} IS NULL THEN 'bad_date'
            WHEN weekly_sales IS NULL OR isnan(weekly_sales) THEN 'amount_missing'
            WHEN is_holiday IS NULL THEN 'holiday_missing' END AS reject_reason
FROM dept_weekly_sales"""

FEATURES_QUARANTINE_SQL = f"""
WITH t AS (SELECT *, {day_first_sql('week_date')} AS date FROM store_weekly_features),
d AS (SELECT store_id, date FROM t WHERE date IS NOT NULL GROUP BY 1, 2 HAVING COUNT(*) > 1)
SELECT t.store_id, t.date, temperature, fuel_price, cpi, unemployment, is_holiday,
       CASE WHEN t.date IS NULL THEN 'bad_date'
            WHEN d.store_id IS NOT NULL THEN 'duplicate_key' END AS reject_reason
FROM t LEFT JOIN d ON t.store_id = d.store_id AND t.date = d.date"""

STORES_CONFORMED_SQL = r"""
WITH n AS (SELECT store_id, NULLIF(regexp_replace(upper(store_type), '^\s+|\s+$', '', 'g'), '') AS t,
                  size_sqft, store_name FROM store_master)
SELECT store_id,
       CASE WHEN MIN(t) = MAX(t) THEN MIN(t) END AS store_type,
       COALESCE(MIN(t) <> MAX(t), FALSE) AS type_conflict,
       MAX(size_sqft) AS size_sqft,
       regexp_replace(MIN(store_name), '^\s+|\s+$', '', 'g') AS store_name,
       COUNT(*) AS n_source_rows
FROM n GROUP BY store_id"""

SALES_EXACT_DEDUP_SQL = "SELECT DISTINCT * FROM dept_weekly_sales"

_VERSIONED_SQL = f"""
v AS (SELECT store_id, dept, {day_first_sql('week_date')} AS date, weekly_sales, is_holiday, loaded_at
      FROM dept_weekly_sales
      WHERE store_id IS NOT NULL AND dept IS NOT NULL AND {day_first_sql('week_date')} IS NOT NULL)"""

SALES_LATEST_VERSION_SQL = f"""
WITH {_VERSIONED_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY store_id, dept, date
                                   ORDER BY loaded_at DESC, weekly_sales DESC NULLS LAST, is_holiday DESC NULLS LAST) AS rn
      FROM v)
SELECT store_id, dept, date, weekly_sales, is_holiday, loaded_at FROM r WHERE rn = 1"""

SALES_RESTATEMENTS_SQL = f"""
WITH {_VERSIONED_SQL},
g AS (SELECT store_id, dept, date, COUNT(*) AS n_rows, COUNT(DISTINCT loaded_at) AS n_versions,
             COUNT(DISTINCT weekly_sales) + MAX(CASE WHEN weekly_sales IS NULL THEN 1 ELSE 0 END) AS n_amounts
      FROM v GROUP BY 1, 2, 3),
o AS (SELECT store_id, dept, date, weekly_sales,
             row_number() OVER (PARTITION BY store_id, dept, date
                                ORDER BY loaded_at ASC, weekly_sales DESC NULLS LAST) AS first_rn,
             row_number() OVER (PARTITION BY store_id, dept, date
                                ORDER BY loaded_at DESC, weekly_sales DESC NULLS LAST) AS last_rn
      FROM v)
SELECT g.store_id, g.dept, g.date, n_rows, n_versions, fo.weekly_sales AS first_amount, lo.weekly_sales AS latest_amount
FROM g
JOIN o fo ON g.store_id = fo.store_id AND g.dept = fo.dept AND g.date = fo.date AND fo.first_rn = 1
JOIN o lo ON g.store_id = lo.store_id AND g.dept = lo.dept AND g.date = lo.date AND lo.last_rn = 1
WHERE n_amounts >= 2"""

LATE_SALES_ROWS_SQL = f"""
WITH t AS (SELECT *, {day_first_sql('week_date')} AS date FROM dept_weekly_sales)
SELECT store_id, dept, date, weekly_sales, loaded_at,
       CAST(CAST(timezone('UTC', loaded_at) AS DATE) - date AS INTEGER) AS days_late
FROM t WHERE date IS NOT NULL AND timezone('UTC', loaded_at) > CAST(date AS TIMESTAMP) + INTERVAL 14 DAY"""

MISSING_STORE_WEEKS_SQL = f"""
WITH t AS (SELECT DISTINCT store_id, {day_first_sql('week_date')} AS date FROM dept_weekly_sales),
k AS (SELECT * FROM t WHERE store_id IS NOT NULL AND date IS NOT NULL),
grid AS (SELECT store_id, CAST(unnest(generate_series(MIN(date), MAX(date), INTERVAL 7 DAY)) AS DATE) AS week
         FROM k GROUP BY store_id)
SELECT store_id, week FROM grid
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.store_id = grid.store_id AND k.date = grid.week)"""

SALES_HISTORY_SCD_SQL = f"""
WITH {_VERSIONED_SQL},
ver AS (SELECT store_id, dept, date, loaded_at, MAX(weekly_sales) AS weekly_sales FROM v GROUP BY 1, 2, 3, 4)
SELECT store_id, dept, date, weekly_sales, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY store_id, dept, date ORDER BY loaded_at) AS valid_to,
       lead(loaded_at) OVER (PARTITION BY store_id, dept, date ORDER BY loaded_at) IS NULL AS is_current
FROM ver"""

_ACTIVITY_RFM_SQL = """
per AS (SELECT {keys}, MAX({date}) AS last_date, COUNT(*) AS frequency, SUM(amount) AS monetary
        FROM activity GROUP BY {keys})
SELECT {keys}, CAST((SELECT MAX({date}) FROM activity) - last_date AS INTEGER) AS {r},
       frequency AS {f}, CAST(ROUND(monetary, 2) AS DOUBLE) AS {m}
FROM per"""


def rfm_sql(activity_cte: str, keys: str, date: str, names: tuple[str, str, str]) -> str:
    r, f, m = names
    return activity_cte + "," + _ACTIVITY_RFM_SQL.format(keys=keys, date=date, r=r, f=f, m=m)


WIDE_ACTIVITY_SQL = WIDE_CTE_SQL + """,
activity AS (
  SELECT store_id, date, ROUND(SUM(CAST(weekly_sales AS DECIMAL(28, 6))), 2) AS amount
  FROM wide
  WHERE store_id IS NOT NULL AND date IS NOT NULL AND weekly_sales IS NOT NULL AND NOT isnan(weekly_sales)
  GROUP BY store_id, date)"""

RFM_ACTIVITY_SQL = WIDE_ACTIVITY_SQL + """
SELECT store_id, date, CAST(amount AS DOUBLE) AS weekly_sales FROM activity"""

RFM_ANCHOR_DATE_SQL = WIDE_ACTIVITY_SQL + "\nSELECT MAX(date) AS anchor_date FROM activity"

RFM_LAST_ACTIVITY_SQL = WIDE_ACTIVITY_SQL + "\nSELECT store_id, MAX(date) AS last_date FROM activity GROUP BY store_id"

RFM_RECENCY_DETAIL_SQL = WIDE_ACTIVITY_SQL + """
SELECT store_id, date, CAST(amount AS DOUBLE) AS weekly_sales,
       MAX(date) OVER (PARTITION BY store_id) AS last_date,
       CAST((SELECT MAX(date) FROM activity) - MAX(date) OVER (PARTITION BY store_id) AS INTEGER) AS recency
FROM activity"""

RFM_STORES_SQL = rfm_sql(WIDE_ACTIVITY_SQL, "store_id", "date", ("recency", "frequency", "monetary"))

RFM_RECENCY_SQL = f"SELECT store_id, recency FROM ({RFM_STORES_SQL})"
RFM_FREQUENCY_SQL = f"SELECT store_id, frequency FROM ({RFM_STORES_SQL})"
RFM_MONETARY_SQL = f"SELECT store_id, monetary FROM ({RFM_STORES_SQL})"

CUSTOMER_ACTIVITY_SQL = """
WITH activity AS (
  SELECT o_custkey, CAST(o_orderdate AS DATE) AS d,
         ROUND(SUM(CAST(o_totalprice AS DECIMAL(28, 6))), 2) AS amount
  FROM orders
  WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
    AND o_totalprice IS NOT NULL AND NOT isnan(o_totalprice)
  GROUP BY 1, 2)"""

RFM_CUSTOMERS_SQL = rfm_sql(CUSTOMER_ACTIVITY_SQL, "o_custkey", "d", ("Recency", "Frequency", "Monetary"))

RFM_STORE_DEPT_SQL = rfm_sql(
    f"""
WITH {TYPED_INPUTS_SQL},
activity AS (
  SELECT store_id, dept, date, ROUND(SUM(CAST(weekly_sales AS DECIMAL(28, 6))), 2) AS amount
  FROM s
  WHERE store_id IS NOT NULL AND dept IS NOT NULL AND date IS NOT NULL
    AND weekly_sales IS NOT NULL AND NOT isnan(weekly_sales)
  GROUP BY 1, 2, 3)""",
    "store_id, dept",
    "date",
    ("recency", "frequency", "monetary"),
)

CURRENT_ACTIVITY_SQL = f"""
WITH {_VERSIONED_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY store_id, dept, date
                                   ORDER BY loaded_at DESC, weekly_sales DESC NULLS LAST) AS rn FROM v),
activity AS (
  SELECT store_id, date, ROUND(SUM(CAST(weekly_sales AS DECIMAL(28, 6))), 2) AS amount
  FROM r WHERE rn = 1 AND weekly_sales IS NOT NULL AND NOT isnan(weekly_sales)
  GROUP BY 1, 2)"""

RFM_CURRENT_STORES_SQL = rfm_sql(CURRENT_ACTIVITY_SQL, "store_id", "date", ("recency", "frequency", "monetary"))

_SCORES_SQL = """
WITH t AS ({table}),
n AS (SELECT COUNT(*) AS n FROM t)
SELECT {key}{keep}
       CAST(1 + floor(5 * (rank() OVER (ORDER BY {r} DESC) - 1) / (SELECT n FROM n)) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY {f} ASC) - 1) / (SELECT n FROM n)) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY {m} ASC) - 1) / (SELECT n FROM n)) AS INTEGER) AS m_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY {r} DESC) - 1) / (SELECT n FROM n)) AS INTEGER)::VARCHAR
       || CAST(1 + floor(5 * (rank() OVER (ORDER BY {f} ASC) - 1) / (SELECT n FROM n)) AS INTEGER)::VARCHAR
       || CAST(1 + floor(5 * (rank() OVER (ORDER BY {m} ASC) - 1) / (SELECT n FROM n)) AS INTEGER)::VARCHAR
         AS rfm_code
FROM t"""


def scores_sql(table: str, key: str, names: tuple[str, str, str], keep: str = "") -> str:
    """Rank scores over the RFM table that the SQL ``table`` returns."""
    r, f, m = names
    return _SCORES_SQL.format(table=table, key=key, keep=f", {keep}," if keep else ",", r=r, f=f, m=m)


RFM_QUINTILE_SCORES_SQL = scores_sql(RFM_STORES_SQL, "store_id", ("recency", "frequency", "monetary"), "recency, frequency, monetary")
RFM_CUSTOMER_SCORES_SQL = scores_sql(RFM_CUSTOMERS_SQL, "o_custkey", ("Recency", "Frequency", "Monetary"))

RFM_MONTHLY_SNAPSHOTS_SQL = CURRENT_ACTIVITY_SQL + """,
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', MIN(date)), date_trunc('month', MAX(date)),
                                     INTERVAL 1 MONTH)) AS DATE) AS m FROM activity),
snaps AS (SELECT last_day(m) AS snapshot FROM months),
upto AS (SELECT snapshot, store_id, date, amount FROM snaps JOIN activity ON activity.date <= snaps.snapshot),
anchors AS (SELECT snapshot, MAX(date) AS anchor FROM upto GROUP BY snapshot)
SELECT u.snapshot, store_id, CAST(anchor - MAX(date) AS INTEGER) AS recency, COUNT(*) AS frequency,
       CAST(ROUND(SUM(amount), 2) AS DOUBLE) AS monetary
FROM upto u JOIN anchors a ON u.snapshot = a.snapshot
GROUP BY u.snapshot, store_id, anchor"""

_STORE_WEEKS_SQL = f"""
WITH {TYPED_INPUTS_SQL},
types AS ({STORES_CONFORMED_SQL}),
latest AS ({SALES_LATEST_VERSION_SQL}),
weeks AS (SELECT store_id, date,
                 CAST(ROUND(SUM(CAST(weekly_sales AS DECIMAL(28, 6))), 2) AS DOUBLE) AS week_sales,
                 bool_or(is_holiday) AS is_holiday
          FROM latest WHERE weekly_sales IS NOT NULL AND NOT isnan(weekly_sales)
          GROUP BY 1, 2)"""

SALES_CONDITION_CORRELATIONS_SQL = _STORE_WEEKS_SQL + """,
cond AS (SELECT store_id, date, AVG(temperature) AS temperature, AVG(fuel_price) AS fuel_price,
                AVG(cpi) AS cpi, AVG(unemployment) AS unemployment
         FROM f WHERE store_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2)
SELECT t.store_type, COUNT(*) AS n_weeks,
       corr(week_sales, temperature) AS corr_temperature, corr(week_sales, fuel_price) AS corr_fuel_price,
       corr(week_sales, cpi) AS corr_cpi, corr(week_sales, unemployment) AS corr_unemployment
FROM weeks w JOIN cond c USING (store_id, date) LEFT JOIN types t USING (store_id)
GROUP BY t.store_type"""

STORE_TYPE_HOLIDAY_LIFT_SQL = _STORE_WEEKS_SQL + """,
c AS (SELECT t.store_type, count_if(is_holiday) AS holiday_weeks, count_if(NOT is_holiday) AS other_weeks,
             SUM(CASE WHEN is_holiday THEN CAST(ROUND(week_sales * 100) AS HUGEINT) END) AS hc,
             SUM(CASE WHEN NOT is_holiday THEN CAST(ROUND(week_sales * 100) AS HUGEINT) END) AS oc
      FROM weeks w LEFT JOIN types t USING (store_id)
      WHERE is_holiday IS NOT NULL GROUP BY t.store_type),
g AS (SELECT store_type, holiday_weeks, other_weeks,
             CASE WHEN holiday_weeks > 0 THEN (CASE WHEN hc < 0 THEN -1 ELSE 1 END)
                  * CAST((2 * abs(hc) + holiday_weeks) // (2 * holiday_weeks) AS DOUBLE) / 100.0 END AS holiday_mean,
             CASE WHEN other_weeks > 0 THEN (CASE WHEN oc < 0 THEN -1 ELSE 1 END)
                  * CAST((2 * abs(oc) + other_weeks) // (2 * other_weeks) AS DOUBLE) / 100.0 END AS other_mean
      FROM c)
SELECT store_type, holiday_weeks, holiday_mean, other_weeks, other_mean,
       CASE WHEN other_mean <> 0 THEN holiday_mean / other_mean - 1.0 END AS lift
FROM g"""
