"""The joins that build the wide retail table, and their coverage counts.

The wide table is two full outer joins: weekly features with department sales
on (store_id, date, is_holiday), then the result with the store list on
store_id. Both are written here as a left join plus an anti join against
pre-aggregated distinct keys, which returns exactly the rows of a full outer
join but lets the engine

* split a skewed key of the big side (adaptive skew handling covers left outer
  joins, not full outer joins),
* broadcast the store list when its size statistics allow it, instead of
  shuffling every fact row to the task that owns its store, and
* keep rows with a NULL key part, which can never match, out of the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.sources.tables import FEATURE_MEASURES

FACT_KEYS = ["store_id", "date", "is_holiday"]
STORE_KEY = "store_id"
SALES_PART = ["dept", "weekly_sales", "loaded_at"]
STORE_PART = ["store_type", "size_sqft", "store_name"]

FEATURES_SALES_COLUMNS = [*FACT_KEYS, *FEATURE_MEASURES, *SALES_PART]
WIDE_COLUMNS = [*FEATURES_SALES_COLUMNS, *STORE_PART]


def keys_present(keys: list[str]) -> Column:
    """True when no part of the key is NULL."""
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def _null_columns(df: DataFrame, like: DataFrame, names: list[str]) -> DataFrame:
    """Add ``names`` to ``df`` as typed NULL columns, typed as in ``like``."""
    types = dict(like.dtypes)
    return df.select("*", *[F.lit(None).cast(types[n]).alias(n) for n in names])


def outer_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    columns: list[str],
    right_keys: DataFrame | None = None,
    left_keys: DataFrame | None = None,
) -> DataFrame:
    """Full outer equi-join on ``keys`` by name, keys coalesced, as
    ``left LEFT JOIN right`` plus the right rows with no partner.

    ``right_keys``/``left_keys`` are optional frames holding the key columns of
    every row of that side (possibly with repeats); they let a caller supply a
    cheaper source of keys than re-reading the whole side. Rows with a NULL
    key part never match and appear once, with the other side NULL.
    """
    left_part = [c for c in left.columns if c not in keys]
    present = keys_present(keys)

    left_rows = left.join(right.where(present), keys, "left")
    keys_of_left = (left_keys if left_keys is not None else left).where(present)
    right_only = right.join(keys_of_left.select(*keys).distinct(), keys, "left_anti")
    right_only = _null_columns(right_only, left, left_part)
    return left_rows.select(*columns).unionByName(right_only.select(*columns))


def features_sales_join(features: DataFrame, sales: DataFrame) -> DataFrame:
    """Full outer join of typed features and typed sales on store_id, date and
    is_holiday.

    Every pair of rows with equal non-NULL keys gives a row, so repeated rows
    multiply. Rows that disagree on the holiday flag, or have a NULL key part,
    stay unmatched. Sales is the left side: it is the larger table and the one
    whose hot keys the engine may need to split.
    """
    f = features.select(*FACT_KEYS, *FEATURE_MEASURES)
    s = sales.select(*FACT_KEYS, *SALES_PART)
    return outer_join(s, f, FACT_KEYS, FEATURES_SALES_COLUMNS)


def fact_store_ids(features: DataFrame, sales: DataFrame) -> DataFrame:
    """Every store_id carried by a features or sales row; the store ids of the
    features-sales join without computing that join."""
    return features.select(STORE_KEY).unionByName(sales.select(STORE_KEY))


def join_stores(facts: DataFrame, stores: DataFrame, fact_ids: DataFrame | None = None) -> DataFrame:
    """Full outer join of fact rows with the store list on store_id.

    The store list is the right side of a left join, so it is broadcast when
    the engine's size estimate allows it and sort-merge joined (with skew
    splitting of hot stores) when not. Stores without facts are added by an
    anti join against the distinct fact store ids.
    """
    s = stores.select(STORE_KEY, *STORE_PART)
    columns = [*[c for c in facts.columns if c not in STORE_PART], *STORE_PART]
    return outer_join(facts, s, [STORE_KEY], columns, left_keys=fact_ids)


def retail_wide(features: DataFrame, sales: DataFrame, stores: DataFrame) -> DataFrame:
    """The wide table: features full outer join sales on (store_id, date,
    is_holiday), then full outer join the store list on store_id.

    ``features`` and ``sales`` are the typed frames (with parsed ``date``);
    ``stores`` is the store list as stored.
    """
    fs = features_sales_join(features, sales)
    return join_stores(fs, stores, fact_store_ids(features, sales)).select(*WIDE_COLUMNS)


def _key_counts(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    return df.where(keys_present(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def _coverage_row(name: str, matched: Column, left_only: Column, right_only: Column) -> list[Column]:
    m, lo, ro = (F.coalesce(c, F.lit(0)).cast("long") for c in (matched, left_only, right_only))
    return [
        F.lit(name).alias("join_name"),
        (m + lo + ro).alias("total"),
        m.alias("matched"),
        lo.alias("left_only"),
        ro.alias("right_only"),
    ]


def join_coverage(features: DataFrame, sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Matched and unmatched row counts of the two joins that build the wide
    table, without materialising either join.

    One row per join: 'features_sales' (left features, right sales) and
    'facts_stores' (left the features-sales rows, right the store list).
    total = matched + left_only + right_only; repeated rows count every
    pairing and NULL key parts never match.

    Only key counts are shuffled: each side is first reduced to one row per
    join key with its row count, and pairings are products of counts.
    """
    nf = _key_counts(features, FACT_KEYS, "nf")
    ns = _key_counts(sales, FACT_KEYS, "ns")
    pairs = nf.join(ns, FACT_KEYS, "full")
    # Rows of the features-sales join per store_id, from the key counts.
    fs_rows = F.when(F.col("nf").isNotNull() & F.col("ns").isNotNull(), F.col("nf") * F.col("ns")).otherwise(
        F.coalesce(F.col("nf"), F.col("ns"))
    )
    keyed_stats = pairs.agg(
        F.sum(F.when(F.col("nf").isNotNull() & F.col("ns").isNotNull(), F.col("nf") * F.col("ns"))).alias("m"),
        F.sum(F.when(F.col("ns").isNull(), F.col("nf"))).alias("lo"),
        F.sum(F.when(F.col("nf").isNull(), F.col("ns"))).alias("ro"),
    )
    unkeyed = ~keys_present(FACT_KEYS)
    lo_null = features.where(unkeyed).agg(F.count(F.lit(1)).alias("lo_null"))
    ro_null = sales.where(unkeyed).agg(F.count(F.lit(1)).alias("ro_null"))

    fs_per_store = (
        pairs.select("store_id", fs_rows.alias("n"))
        .unionByName(features.where(unkeyed).select("store_id", F.lit(1).cast("long").alias("n")))
        .unionByName(sales.where(unkeyed).select("store_id", F.lit(1).cast("long").alias("n")))
        .groupBy("store_id")
        .agg(F.sum("n").alias("n_facts"))
    )
    per_store = fs_per_store.join(
        _key_counts(stores, [STORE_KEY], "n_stores"), STORE_KEY, "full"
    )
    has_both = F.col("n_facts").isNotNull() & F.col("n_stores").isNotNull() & F.col("store_id").isNotNull()
    store_stats = per_store.agg(
        F.sum(F.when(has_both, F.col("n_facts") * F.col("n_stores"))).alias("m"),
        F.sum(F.when(~has_both, F.col("n_facts"))).alias("lo"),
        F.sum(F.when(~has_both, F.col("n_stores"))).alias("ro"),
    )
    stores_null = stores.where(F.col(STORE_KEY).isNull()).agg(F.count(F.lit(1)).alias("ro_null"))

    first = keyed_stats.select(
        *_coverage_row(
            "features_sales",
            F.col("m"),
            F.coalesce("lo", F.lit(0)) + lo_null.scalar(),
            F.coalesce("ro", F.lit(0)) + ro_null.scalar(),
        )
    )
    second = store_stats.select(
        *_coverage_row("facts_stores", F.col("m"), F.col("lo"), F.coalesce("ro", F.lit(0)) + stores_null.scalar())
    )
    return first.unionByName(second)


def row_counts(features: DataFrame, sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Row counts of the three inputs and of the two joins, one row each:
    'features', 'sales', 'stores', 'features_sales' and 'wide'."""
    inputs = [
        df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"))
        for name, df in (("features", features), ("sales", sales), ("stores", stores))
    ]
    joins = join_coverage(features, sales, stores).select(
        F.when(F.col("join_name") == "features_sales", "features_sales").otherwise("wide").alias("table_name"),
        F.col("total").alias("n_rows"),
    )
    return reduce(DataFrame.unionByName, [*inputs, joins])


def holiday_flag_conflicts(features: DataFrame, sales: DataFrame) -> DataFrame:
    """Store-weeks where features and sales disagree on the holiday flag.

    Rows with a NULL store_id, date or is_holiday are ignored. One row per
    (store_id, date) with features and sales rows whose flags differ, with the
    number of true and false rows on each side.
    """
    def flag_counts(df: DataFrame, prefix: str) -> DataFrame:
        return (
            df.where(keys_present(FACT_KEYS))
            .groupBy("store_id", "date")
            .agg(
                F.count_if(F.col("is_holiday")).alias(f"{prefix}_true"),
                F.count_if(~F.col("is_holiday")).alias(f"{prefix}_false"),
            )
        )

    j = flag_counts(features, "features").join(flag_counts(sales, "sales"), ["store_id", "date"], "inner")
    disagree = ((F.col("features_true") > 0) & (F.col("sales_false") > 0)) | (
        (F.col("features_false") > 0) & (F.col("sales_true") > 0)
    )
    return j.where(disagree).select(
        "store_id", "date", "features_true", "features_false", "sales_true", "sales_false"
    )


def sales_without_store_row(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Stores that have sales rows but no row in the store list, with their
    sales row count and total sales in cents (NULL when no amount)."""
    from storepulse.functions.money import is_present_amount, round_cents, to_exact

    per_store = (
        sales.where(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(F.when(is_present_amount("weekly_sales"), to_exact("weekly_sales"))).alias("exact"),
        )
    )
    listed = stores.select("store_id").where(F.col("store_id").isNotNull()).distinct()
    return per_store.join(listed, "store_id", "left_anti").select(
        "store_id", "n_rows", round_cents(F.col("exact")).alias("total_sales")
    )


def stores_without_facts(stores: DataFrame, features: DataFrame, sales: DataFrame) -> DataFrame:
    """Stores of the store list that appear in no sales and no features row,
    with the number of store-list rows they have."""
    listed = stores.where(F.col("store_id").isNotNull()).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n_master_rows")
    )
    seen = fact_store_ids(features, sales).where(F.col("store_id").isNotNull()).distinct()
    return listed.join(seen, "store_id", "left_anti").select("store_id", "n_master_rows")
