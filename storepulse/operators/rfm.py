"""Recency, frequency and monetary value (RFM) for any entity.

The entity is a parameter: a store, a store and department, a customer.

* Activity: rows with entity, date and a non-NULL, non-NaN amount, summed per
  entity and date exactly at 6 decimals and rounded half away from zero to
  cents. Zero and negative amounts are activity.
* Anchor: the latest activity date over all entities.
* Recency: days from an entity's latest activity date to the anchor.
* Frequency: the entity's number of activity dates.
* Monetary: the exact sum of its rounded activity amounts, rounded again.

The three per-entity measures come from one aggregation over the activity
rows, and the anchor is a scalar subquery over the same activity, so the plan
stays lazy: no collect, no self-join, no cross join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.money import CENTS, exact_sum, is_present_amount, round_cents, to_exact

EXACT = "_exact_cents"

LOWER_NAMES = ("recency", "frequency", "monetary")
TITLE_NAMES = ("Recency", "Frequency", "Monetary")


def _as_list(entity: str | list[str]) -> list[str]:
    return [entity] if isinstance(entity, str) else list(entity)


def drop_incomplete(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep the rows whose ``cols`` are all present: not NULL, and not NaN
    for floating-point columns.

    Written as one predicate per column, so each reaches the scan as a pushed
    filter and the optimizer can simplify outer joins below it.
    """
    types = dict(df.dtypes)
    conds: list[Column] = []
    for c in cols:
        conds.append(F.col(c).isNotNull())
        if types[c] in ("double", "float"):
            conds.append(~F.isnan(F.col(c)))
    return df.where(reduce(lambda a, b: a & b, conds))


def activity_exact(
    df: DataFrame, entity: str | list[str], date: str = "date", amount: str = "weekly_sales"
) -> DataFrame:
    """Activity rows with the amount kept as an exact DECIMAL of cents in
    column ``_exact_cents``: entity columns, date, _exact_cents."""
    keys = _as_list(entity)
    complete = df.where(
        reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        & F.col(date).isNotNull()
        & is_present_amount(amount)
    )
    return complete.groupBy(*keys, date).agg(F.round(exact_sum(amount), CENTS).alias(EXACT))


def activity(
    df: DataFrame, entity: str | list[str], date: str = "date", amount: str = "weekly_sales"
) -> DataFrame:
    """Per entity and date, the summed complete amounts rounded to cents, as
    DOUBLE under the amount's column name."""
    keys = _as_list(entity)
    return activity_exact(df, keys, date, amount).select(
        *keys, date, F.col(EXACT).cast("double").alias(amount)
    )


def anchor_of(act: DataFrame, date: str = "date") -> Column:
    """The anchor date of an activity frame as a scalar-subquery column."""
    return act.agg(F.max(date)).scalar()


def anchor_date(act: DataFrame, date: str = "date", name: str = "anchor_date") -> DataFrame:
    """One row: the latest activity date, NULL when there is no activity."""
    return act.agg(F.max(date).alias(name))


def last_activity(act: DataFrame, entity: str | list[str], date: str = "date", name: str = "last_date") -> DataFrame:
    """Latest activity date per entity."""
    keys = _as_list(entity)
    return act.groupBy(*keys).agg(F.max(date).alias(name))


def recency_detail(
    act: DataFrame,
    entity: str | list[str],
    date: str = "date",
    names: tuple[str, str] = ("last_date", "recency"),
) -> DataFrame:
    """Every activity row with its entity's latest date and its recency in
    days to the anchor. An entity's activity rows are bounded by the number of
    distinct dates, so the per-entity window stays small."""
    keys = _as_list(entity)
    last_name, rec_name = names
    last = F.max(date).over(Window.partitionBy(*keys))
    return act.select("*", last.alias(last_name)).withColumn(
        rec_name, F.datediff(anchor_of(act, date), F.col(last_name))
    )


def rfm_from_activity(
    act: DataFrame,
    entity: str | list[str],
    date: str = "date",
    names: tuple[str, str, str] = LOWER_NAMES,
) -> DataFrame:
    """RFM per entity from exact activity rows (see :func:`activity_exact`)."""
    keys = _as_list(entity)
    r, f, m = names
    per_entity = act.groupBy(*keys).agg(
        F.max(date).alias("_last"),
        F.count(F.lit(1)).alias(f),
        F.sum(EXACT).alias("_monetary"),
    )
    return per_entity.select(
        *keys,
        F.datediff(anchor_of(act, date), F.col("_last")).cast("int").alias(r),
        F.col(f),
        round_cents(F.col("_monetary")).alias(m),
    )


def rfm(
    df: DataFrame,
    entity: str | list[str],
    date: str = "date",
    amount: str = "weekly_sales",
    names: tuple[str, str, str] = LOWER_NAMES,
) -> DataFrame:
    """The RFM table: one row per entity with activity.

    ``df`` is any frame holding the entity columns, a DATE column and an
    amount column. Entities without a complete row are absent.
    """
    return rfm_from_activity(activity_exact(df, entity, date, amount), entity, date, names)


def wide_store_activity(features: DataFrame, sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Store activity of the wide table without building the wide table.

    The wide table repeats each sales row once per matching features row (on
    store_id, date, is_holiday) and once per matching store-list row (on
    store_id); a row without partner appears once. Only sales rows carry an
    amount, so the activity of a store and date is the exact sum over its
    sales rows of amount x features matches x store-list matches.

    Sales are first reduced to one exact sum per (store_id, date, is_holiday)
    before anything is shuffled to a join, so a hot store or a flood of
    repeated rows never reaches a join task as individual rows. Both full outer
    joins then run on summed rows and key counts. Rows without sales take part
    but carry no activity; knowing that, the optimizer may skip them.
    """
    keys = ["store_id", "date", "is_holiday"]
    complete = sales.where(
        F.col("store_id").isNotNull() & F.col("date").isNotNull() & is_present_amount("weekly_sales")
    )
    sums = complete.groupBy(*keys).agg(F.sum(to_exact("weekly_sales")).alias("_amount"))
    feature_matches = (
        features.where(F.col("store_id").isNotNull() & F.col("date").isNotNull() & F.col("is_holiday").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_nf"))
    )
    store_matches = (
        stores.where(F.col("store_id").isNotNull()).groupBy("store_id").agg(F.count(F.lit(1)).alias("_ns"))
    )
    weighted = (
        sums.join(feature_matches, keys, "full")
        .join(store_matches, "store_id", "full")
        .where(F.col("_amount").isNotNull())
        .select(
            "store_id",
            "date",
            (F.col("_amount") * F.coalesce(F.col("_nf"), F.lit(1)) * F.coalesce(F.col("_ns"), F.lit(1))).alias(
                "_weighted"
            ),
        )
    )
    return weighted.groupBy("store_id", "date").agg(F.round(F.sum("_weighted"), CENTS).alias(EXACT))


def exact_to_double(act: DataFrame, amount: str = "weekly_sales") -> DataFrame:
    """Turn the exact cents column of an activity frame into a DOUBLE column."""
    return act.withColumnRenamed(EXACT, amount).withColumn(amount, F.col(amount).cast("double"))

