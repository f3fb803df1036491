"""Quality checks and versioning of the department sales feed and the other
retail inputs.

The sales feed is append-only: stores resend a store-department-week with a
new amount (a restatement), files get loaded twice (exact repeats), and rows
land weeks late. These operators validate rows, pick the current version of
each store-department-week, and keep the version history.

Aggregations that pick a row per key use ``max``/``min`` over a struct whose
field order is the tie-break order. Unlike a ranking window, this aggregates
partially before the shuffle, so a key repeated a million times still leaves
each task with one candidate row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.dates import loaded_after_days, parse_day_first, unix_day_of
from storepulse.functions.money import is_present_amount

VERSION_KEYS = ["store_id", "dept", "date"]


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def date_map(sales: DataFrame) -> DataFrame:
    """Each distinct week_date text with its day-first date; NULL text once."""
    return sales.select("week_date").distinct().select("week_date", parse_day_first("week_date").alias("date"))


def drop_incomplete_sales(sales: DataFrame) -> DataFrame:
    """Sales rows whose store, parsed date and amount are all present and not
    NaN: store_id, date, weekly_sales. Repeats stay."""
    typed = sales.select("store_id", parse_day_first("week_date").alias("date"), "weekly_sales")
    return typed.where(F.col("store_id").isNotNull() & F.col("date").isNotNull() & is_present_amount("weekly_sales"))


SALES_REJECT_RULES = [
    ("store_missing", lambda: F.col("store_id").isNull()),
    ("dept_missing", lambda: F.col("dept").isNull()),
    ("bad_date", lambda: F.col("date").isNull()),
    ("amount_missing", lambda: ~is_present_amount("weekly_sales")),
    ("holiday_missing", lambda: F.col("is_holiday").isNull()),
]


def sales_quarantine(sales: DataFrame) -> DataFrame:
    """Every sales row with its parsed date and the first rule it breaks, in
    order: store_missing, dept_missing, bad_date, amount_missing,
    holiday_missing; NULL for a good row. Zero and negative amounts pass."""
    typed = sales.withColumn("date", parse_day_first("week_date"))
    reason: Column = F.lit(None).cast("string")
    for name, rule in reversed(SALES_REJECT_RULES):
        reason = F.when(rule(), F.lit(name)).otherwise(reason)
    return typed.select(
        "store_id", "dept", "week_date", "date", "weekly_sales", "is_holiday", "loaded_at",
        reason.alias("reject_reason"),
    )


def features_quarantine(features: DataFrame) -> DataFrame:
    """Every features row with its parsed date and a reject reason:
    'bad_date' when the date does not parse, else 'duplicate_key' when another
    row has the same store and date, else NULL. Markdowns are not returned.

    Duplicate keys are found by a grouped count joined back, which the engine
    can broadcast or skew-split, rather than a window that would put all rows
    of a hot key in one task.
    """
    typed = features.withColumn("date", parse_day_first("week_date"))
    dup_keys = (
        typed.where(F.col("date").isNotNull())
        .groupBy("store_id", "date")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("store_id", "date", F.lit(True).alias("_dup"))
    )
    flagged = typed.join(dup_keys, ["store_id", "date"], "left")
    reason = (
        F.when(F.col("date").isNull(), F.lit("bad_date"))
        .when(F.col("_dup"), F.lit("duplicate_key"))
        .otherwise(F.lit(None).cast("string"))
    )
    return flagged.select(
        "store_id", "date", "temperature", "fuel_price", "cpi", "unemployment", "is_holiday",
        reason.alias("reject_reason"),
    )


def store_conditions(features: DataFrame) -> DataFrame:
    """The features rows that :func:`features_quarantine` accepts, with all their
    measures: one row per store and date. Repeated keys are counted while they
    are grouped, so no key reaches a task as more than one row per partition."""
    measures = [c for c in features.columns if c not in ("store_id", "week_date")]
    typed = features.withColumn("date", parse_day_first("week_date")).where(F.col("date").isNotNull())
    rows = typed.groupBy("store_id", "date").agg(F.count(F.lit(1)).alias("_n"), F.first(F.struct(*measures)).alias("_row"))
    return rows.where(F.col("_n") == 1).select("store_id", "date", "_row.*")


def stores_conformed(stores: DataFrame) -> DataFrame:
    """One row per store: types trimmed and upper-cased (empty is NULL), NULL
    with type_conflict true when the store's types disagree, the greatest
    size, the least name trimmed, and the number of source rows."""
    norm = strip_space(F.upper(F.col("store_type")))
    norm = F.when(norm != "", norm)
    g = stores.select("store_id", norm.alias("t"), "size_sqft", "store_name").groupBy("store_id").agg(
        F.min("t").alias("_tmin"),
        F.max("t").alias("_tmax"),
        F.max("size_sqft").alias("size_sqft"),
        F.min("store_name").alias("_name"),
        F.count(F.lit(1)).alias("n_source_rows"),
    )
    conflict = F.coalesce(F.col("_tmin") != F.col("_tmax"), F.lit(False))
    return g.select(
        "store_id",
        F.when(~conflict, F.col("_tmin")).alias("store_type"),
        conflict.alias("type_conflict"),
        "size_sqft",
        strip_space(F.col("_name")).alias("store_name"),
        "n_source_rows",
    )


def exact_dedup(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns; NULL equals NULL and NaN
    equals NaN. Aggregates partially before the shuffle, so repeated loads
    collapse where they are read."""
    return df.distinct()


def _version_order(loaded_at: str = "loaded_at", amount: str = "weekly_sales") -> list[Column]:
    # Later load first; among equal loads the greater amount, NaN above every
    # number and NULL below all, which is Spark's order for doubles in a max.
    return [F.col(loaded_at), F.col(amount)]


def versioned_sales(sales: DataFrame) -> DataFrame:
    """Sales rows with a parsed date and the full key present."""
    typed = sales.withColumn("date", parse_day_first("week_date"))
    return typed.where(F.col("store_id").isNotNull() & F.col("dept").isNotNull() & F.col("date").isNotNull())


def latest_version_of(typed: DataFrame) -> DataFrame:
    """One row per (store_id, dept, date) of already-typed rows: the row with
    the greatest loaded_at, ties broken by the greatest amount (NaN above
    numbers, NULL lowest)."""
    best = F.max(F.struct(*_version_order(), F.col("is_holiday")))
    return typed.groupBy(*VERSION_KEYS).agg(best.alias("_v")).select(
        *VERSION_KEYS,
        F.col("_v.weekly_sales").alias("weekly_sales"),
        F.col("_v.is_holiday").alias("is_holiday"),
        F.col("_v.loaded_at").alias("loaded_at"),
    )


def latest_version(sales: DataFrame) -> DataFrame:
    """Current state of the sales feed: per store, department and parsed week
    the latest-loaded row. A later NULL amount replaces an earlier value."""
    return latest_version_of(versioned_sales(sales))


def current_amounts(sales: DataFrame) -> DataFrame:
    """The rows of :func:`latest_version` that hold an amount: not NULL, not NaN."""
    return latest_version(sales).where(is_present_amount("weekly_sales"))


def restatements(sales: DataFrame) -> DataFrame:
    """Store-department-weeks sent with two or more distinct amounts (NULL
    and NaN each count as a value), with row and version counts and the first
    and latest amounts by load time.

    Two hash aggregations: first per key and load time (the version's amount
    is the greatest of its rows, NaN above numbers and NULL lowest), then per
    key, where load times are unique so the first and latest amounts are
    plain ``min_by``/``max_by`` and the version count is a row count. Both
    stages aggregate partially before their shuffle.
    """
    typed = versioned_sales(sales)
    amount = F.col("weekly_sales")
    per_load = typed.groupBy(*VERSION_KEYS, "loaded_at").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(amount).alias("_amount"),
        F.min(amount).alias("_low"),
        F.max(amount.isNull()).alias("_has_null"),
    )
    g = per_load.groupBy(*VERSION_KEYS).agg(
        F.sum("_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min("_low").alias("_low"),
        F.max("_amount").alias("_high"),
        F.max("_has_null").alias("_has_null"),
        F.min_by("_amount", "loaded_at").alias("first_amount"),
        F.max_by("_amount", "loaded_at").alias("latest_amount"),
    )
    # Two distinct values: NULL beside a value, or two different values
    # (min and max order NaN above every number and treat NaN as equal).
    several = (F.col("_has_null") & F.col("_high").isNotNull()) | (F.col("_low") != F.col("_high"))
    return g.where(several).select(*VERSION_KEYS, "n_rows", "n_versions", "first_amount", "latest_amount")


def late_rows(sales: DataFrame, days: int = 14) -> DataFrame:
    """Sales rows loaded later than midnight UTC at the start of their week
    date plus ``days``, with whole days from the date to the UTC load date."""
    typed = sales.withColumn("date", parse_day_first("week_date")).where(F.col("date").isNotNull())
    return typed.where(loaded_after_days("loaded_at", "date", days)).select(
        "store_id", "dept", "date", "weekly_sales", "loaded_at",
        (unix_day_of("loaded_at") - F.unix_date("date")).cast("int").alias("days_late"),
    )


def missing_weeks(sales: DataFrame) -> DataFrame:
    """Weeks on each store's weekly grid (first date, +7 days, ... up to its
    last date) for which the store sent no sales row on exactly that date.

    The grid is generated per store from its first and last dates; its length
    is bounded by the calendar, not by the store's row count.
    """
    typed = sales.select("store_id", parse_day_first("week_date").alias("date")).where(
        F.col("store_id").isNotNull() & F.col("date").isNotNull()
    )
    seen = typed.distinct()
    grid = (
        seen.groupBy("store_id")
        .agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
        .select("store_id", F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 7 DAYS"))).alias("week"))
    )
    return grid.join(seen.withColumnRenamed("date", "week"), ["store_id", "week"], "left_anti")


def version_history(sales: DataFrame) -> DataFrame:
    """Full version history of each store-department-week with validity
    intervals over load time (type 2 slowly changing dimension).

    Exact repeats collapse; a load time shared by several rows keeps the
    greatest amount. valid_to is the next version's load time, NULL for the
    current version.
    """
    typed = versioned_sales(sales)
    versions = typed.groupBy(*VERSION_KEYS, "loaded_at").agg(F.max("weekly_sales").alias("weekly_sales"))
    nxt = F.lead("loaded_at").over(Window.partitionBy(*VERSION_KEYS).orderBy("loaded_at"))
    return versions.select(
        *VERSION_KEYS,
        "weekly_sales",
        F.col("loaded_at").alias("valid_from"),
        nxt.alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def write_checked(rows: DataFrame, folder: str) -> DataFrame:
    """Write checked rows to ``<folder>/clean``, and those with a reject_reason
    to ``<folder>/quarantine``; returns all rows of both tables."""
    rejected = F.col("reject_reason").isNotNull()
    rows.where(~rejected).drop("reject_reason").write.parquet(f"{folder}/clean")
    rows.where(rejected).write.parquet(f"{folder}/quarantine")
    read = rows.sparkSession.read
    return read.parquet(f"{folder}/clean").withColumn("reject_reason", F.lit(None).cast("string")).unionByName(read.parquet(f"{folder}/quarantine"))
