"""Analyses of stores, departments, customers and baskets.

Each function takes a SparkSession and the folder of Parquet tables and returns
a DataFrame. Reference SQL (DuckDB) stands beside the jobs whose result SQL can
state; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import baskets, customers, effects, feed, lines, reports, unusual
from storepulse.operators.rfm import EXACT, activity_exact
from storepulse.plans.forecast import CURRENT_AMOUNTS_SQL
from storepulse.plans.retail import CURRENT_ACTIVITY_SQL, CUSTOMER_ACTIVITY_SQL, STORES_CONFORMED_SQL, rfm_sql, scores_sql
from storepulse.sources.tables import FEATURE_MEASURES, LANDED_LINES, read_features, read_orders, read_sales, read_stores, read_table

DRIVERS = [*(f"markdown{i}" for i in range(1, 6)), "is_holiday", "temperature", "fuel_price", "cpi", "unemployment"]


def unusual_dept_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department-weeks at more than three times, or less than a third of, what
    the store's level and the season lead one to expect."""
    return unusual.unusual_weeks(feed.current_amounts(read_sales(spark, data_dir)))


UNUSUAL_DEPT_WEEKS_SQL = f"""
WITH {CURRENT_AMOUNTS_SQL},
r AS (SELECT *, median(weekly_sales) OVER (PARTITION BY store_id, dept) AS level FROM a QUALIFY level > 0),
e AS (SELECT *, level * median(weekly_sales / level) OVER (PARTITION BY dept, date) AS expected FROM r)
SELECT store_id, dept, date, weekly_sales, expected, weekly_sales / expected AS ratio FROM e
WHERE expected > 0 AND (weekly_sales > 3 * expected OR weekly_sales * 3 < expected)"""


def _store_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_exact(feed.latest_version(read_sales(spark, data_dir)), "store_id")


def sales_driver_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each markdown, a holiday and local conditions add to a store's weekly
    sales. A markdown that isn't reported counts as none."""
    sales = _store_activity(spark, data_dir).withColumn("sales", F.col(EXACT).cast("double"))
    conditions = feed.store_conditions(read_features(spark, data_dir)).fillna(0.0, [c for c in FEATURE_MEASURES if c.startswith("markdown")])
    weeks = sales.join(conditions.withColumn("is_holiday", F.col("is_holiday").cast("int")), ["store_id", "date"])
    return effects.within_group_effects(weeks, "store_id", "sales", DRIVERS).withColumnRenamed("n_rows", "n_store_weeks")


def frequent_part_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts that at least two orders hold together."""
    pairs = baskets.frequent_pairs(read_table(spark, data_dir, "lineitem"), "l_orderkey", "l_partkey")
    return pairs.withColumnsRenamed({"item_a": "part_a", "item_b": "part_b", "n_baskets": "n_orders"})


FREQUENT_PART_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT l_orderkey AS o, l_partkey AS p FROM lineitem WHERE l_partkey IS NOT NULL),
n AS (SELECT p, COUNT(*) AS n FROM b GROUP BY p),
pairs AS (SELECT x.p AS part_a, y.p AS part_b, COUNT(*) AS n_orders FROM b x JOIN b y ON x.o = y.o AND x.p < y.p
          GROUP BY ALL HAVING COUNT(*) >= 2)
SELECT part_a, part_b, n_orders, n_orders / na.n AS confidence_ab, n_orders / nb.n AS confidence_ba,
       CAST(n_orders AS DOUBLE) * (SELECT COUNT(DISTINCT o) FROM b) / (CAST(na.n AS DOUBLE) * nb.n) AS lift
FROM pairs JOIN n na ON na.p = part_a JOIN n nb ON nb.p = part_b"""


def _customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = read_orders(spark, data_dir).select("o_custkey", F.to_date("o_orderdate").alias("date"), "o_totalprice")
    return activity_exact(orders, "o_custkey", "date", "o_totalprice")


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-purchase month come back, and their spending."""
    return customers.cohort_retention(_customer_activity(spark, data_dir), "o_custkey", "date")


CUSTOMER_COHORT_RETENTION_SQL = CUSTOMER_ACTIVITY_SQL + """,
f AS (SELECT *, date_trunc('month', MIN(d) OVER (PARTITION BY o_custkey)) AS first_month FROM activity),
s AS (SELECT first_month, COUNT(DISTINCT o_custkey) AS n FROM f GROUP BY 1)
SELECT CAST(f.first_month AS DATE) AS cohort, CAST(date_diff('month', f.first_month, d) AS INTEGER) AS months_since, n AS n_customers,
       COUNT(DISTINCT o_custkey) AS n_active, COUNT(DISTINCT o_custkey) / n AS retention, CAST(SUM(amount) AS DOUBLE) AS amount
FROM f JOIN s ON f.first_month = s.first_month GROUP BY 1, 2, 3"""


def customer_score_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How customers moved between recency, frequency and monetary codes in 90 days."""
    return customers.score_migration(_customer_activity(spark, data_dir), "o_custkey", "date")


_NAMES = ("recency", "frequency", "monetary")
_NOW_SQL = rfm_sql(CUSTOMER_ACTIVITY_SQL, "o_custkey", "d", _NAMES)
_BEFORE_SQL = rfm_sql(
    CUSTOMER_ACTIVITY_SQL.replace("activity AS", "everything AS") + ", activity AS (SELECT * FROM everything WHERE d <= (SELECT MAX(d) FROM everything) - 90)",
    "o_custkey", "d", _NAMES,
)
CUSTOMER_SCORE_MIGRATION_SQL = f"""
SELECT b.rfm_code AS code_before, n.rfm_code AS code_now, COUNT(*) AS n_customers
FROM ({scores_sql(_NOW_SQL, 'o_custkey', _NAMES)}) n LEFT JOIN ({scores_sql(_BEFORE_SQL, 'o_custkey', _NAMES)}) b USING (o_custkey)
GROUP BY 1, 2"""


def comparable_store_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year growth per week and store type of the stores open in both years."""
    types = feed.stores_conformed(read_stores(spark, data_dir)).select("store_id", "store_type")
    return reports.comparable_growth(_store_activity(spark, data_dir), types)


COMPARABLE_STORE_GROWTH_SQL = CURRENT_ACTIVITY_SQL + f""",
types AS ({STORES_CONFORMED_SQL})
SELECT n.date, store_type, COUNT(*) AS n_stores, CAST(SUM(n.amount) AS DOUBLE) AS sales, CAST(SUM(p.amount) AS DOUBLE) AS sales_year_ago,
       CASE WHEN SUM(p.amount) <> 0 THEN CAST(SUM(n.amount) AS DOUBLE) / CAST(SUM(p.amount) AS DOUBLE) - 1 END AS growth
FROM activity n JOIN activity p ON n.store_id = p.store_id AND p.date = n.date - 364 LEFT JOIN types ON types.store_id = n.store_id
GROUP BY 1, 2"""


def inferred_types_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type each landed file's values suggest per column, beside the intended one."""
    return lines.inferred_types(read_table(spark, data_dir, LANDED_LINES))


INFERRED_TYPES_BY_FILE_SQL = r"""
WITH l AS (SELECT file_name, line_no, string_split(regexp_replace(regexp_replace(line, '\r+$', ''), '^\x{FEFF}', ''), ',') AS f FROM landed_csv_lines),
h AS (SELECT file_name, unnest(f) AS column_name, generate_subscripts(f, 1) AS i FROM l WHERE line_no = 1),
v AS (SELECT file_name, unnest(f) AS v, generate_subscripts(f, 1) AS i FROM l WHERE line_no > 1),
t AS (SELECT file_name, column_name,
             CASE WHEN COUNT(v) = 0 THEN 'string'
                  WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL) THEN 'integer'
                  WHEN bool_and(v = 'NaN' OR regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
                  WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean' ELSE 'string' END AS inferred_type,
             CASE WHEN column_name IN ('Store', 'Dept', 'Size') THEN 'integer' WHEN column_name = 'Type' THEN 'string'
                  WHEN column_name = 'Date' THEN 'date' WHEN column_name = 'IsHoliday' THEN 'boolean' ELSE 'double' END AS intended_type
      FROM h LEFT JOIN (SELECT * FROM v WHERE v <> '') v USING (file_name, i) GROUP BY file_name, column_name)
SELECT *, inferred_type = intended_type AS matches FROM t"""
