"""Grouped sales reports of the wide table without building the wide table.

The wide table repeats each sales row once per features row with the same
(store_id, date, is_holiday) and then once per store-list row with the same
store_id; rows without a partner appear once. A report that groups the wide
table by store type, date and department therefore only needs, per store
and report key, the exact sum, the number of values, NaNs and rows of the
fact rows, weighted by those repeat counts:

1. sales are summed per (store_id, date, is_holiday[, dept]) where they are
   read, and features counted per (store_id, date, is_holiday), so the shuffle
   carries at most one row per key instead of one per source row;
2. a full outer join of those rows gives each sum its weight, and leaves
   features rows without a sales partner as rows without amounts;
3. the sums per store and report key meet the store list in a second full
   outer join, where stores without facts add one row each.

Each table is read once, and no join key is hot after the sums.

The result equals grouping the materialised wide table; the tests check it
against both the wide-table form and reference SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.money import CENTS, exact_mean_cents, is_nan, to_exact
from storepulse.operators.joins import FACT_KEYS

MEASURES = ["_rows", "_vals", "_nans", "_exact"]
FACT_REPORT_KEYS = ("date", "dept")


def _times(weight: str) -> list[Column]:
    """The measures of rows that count ``weight`` times, or once if it is NULL.
    A row that has no measures, for want of a partner, is one row without amounts."""
    w = F.coalesce(F.col(weight), F.lit(1))
    missing = {"_rows": 1, "_vals": 0, "_nans": 0}
    counts = [(F.coalesce(F.col(m), F.lit(n)) * w).alias(m) for m, n in missing.items()]
    return [*counts, (F.col("_exact") * w).alias("_exact")]


def _sum_measures() -> list[Column]:
    return [F.sum(m).alias(m) for m in MEASURES]


def wide_pieces(features: DataFrame, sales: DataFrame, stores: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregated pieces of the wide table: per ``keys`` (a subset of
    store_type, date, dept) and, for fact rows, per store row, the row count,
    value count, NaN count and exact sum of weekly_sales."""
    fact_keys = [k for k in keys if k in FACT_REPORT_KEYS]
    with_dept = "dept" in fact_keys
    sales_grain = [*FACT_KEYS, *(["dept"] if with_dept else [])]
    amount = F.col("weekly_sales")
    sales_sums = sales.groupBy(*sales_grain).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(amount).alias("_vals"),
        F.count_if(is_nan(amount)).alias("_nans"),
        F.sum(to_exact(amount)).alias("_exact"),
    )
    feature_counts = features.groupBy(*FACT_KEYS).agg(F.count(F.lit(1)).alias("_nf"))
    facts = (
        sales_sums.join(feature_counts, FACT_KEYS, "full")
        .select("store_id", *fact_keys, *_times("_nf"))
        .groupBy("store_id", *fact_keys)
        .agg(*_sum_measures())
    )
    listed = stores.groupBy("store_id", "store_type").agg(F.count(F.lit(1)).alias("_nst"))
    return facts.join(listed, "store_id", "full").select("store_id", "store_type", *fact_keys, *_times("_nst"))


def wide_sales_by(
    features: DataFrame,
    sales: DataFrame,
    stores: DataFrame,
    keys: list[str],
    stat: str = "sum",
    name: str | None = None,
    sort: bool = True,
) -> DataFrame:
    """Group the wide table of ``features``, ``sales`` and ``stores`` by
    ``keys`` (store_type, date, dept) and aggregate weekly_sales, as
    :func:`storepulse.operators.reports.sales_by` does on the wide table.

    'sum': exact sum rounded to cents; 'avg': mean of non-NULL values rounded
    to cents; 'count': rows. NULL if a group has no value, NaN if any is NaN.
    """
    g = wide_pieces(features, sales, stores, keys).groupBy(*keys).agg(*_sum_measures())
    no_values = F.col("_vals") == 0
    if stat == "sum":
        value = (
            F.when(F.col("_nans") > 0, F.lit(float("nan")))
            .when(no_values, F.lit(None).cast("double"))
            .otherwise(F.round(F.col("_exact"), CENTS).cast("double"))
            .alias(name or "weekly_sales_sum")
        )
    elif stat == "avg":
        value = (
            F.when(F.col("_nans") > 0, F.lit(float("nan")))
            .when(no_values, F.lit(None).cast("double"))
            .otherwise(exact_mean_cents(F.col("_exact"), F.col("_vals")))
            .alias(name or "weekly_sales_avg")
        )
    elif stat == "count":
        value = F.col("_rows").alias(name or "count")
    else:
        raise ValueError(f"unknown stat {stat!r}")
    out = g.select(*keys, value)
    return out.orderBy(*[F.col(k).asc_nulls_first() for k in keys]) if sort else out

