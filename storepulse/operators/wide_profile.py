"""Column profile of the wide table without building the wide table.

A features row appears in the wide table once per sales row of its key (at
least once), times the store-list rows of its store (at least once); sales and
store-list rows likewise. So each column's statistics are weighted sums over
its own table. Each table is reduced to one row per join key, with its row
count and moments, and two full outer joins of those rows give the weights.

Moments are taken around the column's plain mean, which keeps the squares small
and the deviation free of cancellation. NaN makes mean and deviation NaN and is
the largest value, as in the unweighted statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.operators.joins import FACT_KEYS
from storepulse.sources.tables import FEATURE_MEASURES

SALES_MEASURES = ["dept", "weekly_sales"]
STORE_TEXTS = ["store_type", "store_name"]
SUMS, TEXT_SUMS = ("n", "s1", "s2"), ("n",)


def _centres(df: DataFrame, columns: list[str]) -> Column:
    """The mean of each column's finite values, 0 without any, as one struct."""
    finite = [(c, F.when(F.abs(F.col(c).cast("double")) < float("inf"), F.col(c).cast("double"))) for c in columns]
    return df.agg(F.struct(*[F.coalesce(F.avg(x), F.lit(0.0)).alias(c) for c, x in finite])).scalar()


def _moments(column: str, centres: Column) -> list[Column]:
    x = F.col(column).cast("double")
    off = x - centres[column]
    return [
        F.count(x).alias(f"{column}__n"),
        F.sum(off).alias(f"{column}__s1"),
        F.sum(off * off).alias(f"{column}__s2"),
        F.min(x).alias(f"{column}__min"),
        F.max(x).alias(f"{column}__max"),
    ]


def _text_moments(column: str) -> list[Column]:
    return [F.count(column).alias(f"{column}__n"), F.min(column).alias(f"{column}__min"), F.max(column).alias(f"{column}__max")]


def _weighted(column: str, weight: Column, sums: tuple[str, ...] = SUMS) -> list[Column]:
    """Totals of partial moments, each row counted ``weight`` times."""
    return [
        *[F.sum(F.col(f"{column}__{s}") * weight).alias(f"{column}__{s}") for s in sums],
        F.min(f"{column}__min").alias(f"{column}__min"),
        F.max(f"{column}__max").alias(f"{column}__max"),
    ]


def _profile_row(column: str, mean: Column, stddev: Column, is_text: bool) -> Column:
    low, high = F.col(f"{column}__min"), F.col(f"{column}__max")
    no_number, no_text = F.lit(None).cast("double"), F.lit(None).cast("string")
    return F.struct(
        F.lit(column).alias("column_name"),
        F.coalesce(F.col(f"{column}__n"), F.lit(0)).cast("long").alias("n"),
        mean.alias("mean"),
        stddev.alias("stddev"),
        (no_number if is_text else low).alias("min_value"),
        (no_number if is_text else high).alias("max_value"),
        (low if is_text else no_text).alias("min_text"),
        (high if is_text else no_text).alias("max_text"),
    )


def _numeric_row(column: str, centres: Column) -> Column:
    n, s1, s2, low, high = (F.col(f"{column}__{p}") for p in (*SUMS, "min", "max"))
    squares = F.greatest(s2 - s1 * (s1 / n), F.lit(0.0))
    # high - low is 0 for equal numbers, and NaN where every value is NaN.
    stddev = F.when(n >= 2, F.when(low == high, high - low).otherwise(F.sqrt(squares / (n - 1))))
    return _profile_row(column, F.when(n > 0, centres[column] + s1 / n), stddev, is_text=False)


def _text_row(column: str) -> Column:
    nothing = F.lit(None).cast("double")
    return _profile_row(column, nothing, nothing, is_text=True)


def wide_profile(features: DataFrame, sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of every
    numeric and text column of the wide table of ``features`` (typed, with
    ``date``), ``sales`` (typed) and ``stores``, one row per column, in the
    column order of the wide table."""
    of_features, of_sales = _centres(features, FEATURE_MEASURES), _centres(sales, SALES_MEASURES)
    of_stores = _centres(stores, ["store_id", "size_sqft"])
    rows = F.count(F.lit(1))
    f = features.groupBy(*FACT_KEYS).agg(rows.alias("_nf"), *[m for c in FEATURE_MEASURES for m in _moments(c, of_features)])
    s = sales.groupBy(*FACT_KEYS).agg(rows.alias("_ns"), *[m for c in SALES_MEASURES for m in _moments(c, of_sales)])
    st = stores.groupBy("store_id").agg(
        rows.alias("_nst"), *_moments("size_sqft", of_stores), *[m for c in STORE_TEXTS for m in _text_moments(c)]
    )

    # NULL key parts never match, so their rows stay apart and count once.
    nf, ns, nst, facts = (F.coalesce(F.col(c), F.lit(1)) for c in ("_nf", "_ns", "_nst", "_facts"))
    per_store = f.join(s, FACT_KEYS, "full").groupBy("store_id").agg(
        F.sum(nf * ns).alias("_facts"),
        *[t for c in FEATURE_MEASURES for t in _weighted(c, ns)],
        *[t for c in SALES_MEASURES for t in _weighted(c, nf)],
    )
    id_off = F.col("store_id").cast("double") - of_stores["store_id"]
    listed = per_store.join(st, "store_id", "full").select(
        "*",
        F.col("store_id").isNotNull().cast("long").alias("store_id__n"),
        id_off.alias("store_id__s1"),
        (id_off * id_off).alias("store_id__s2"),
        *[F.col("store_id").cast("double").alias(f"store_id__{end}") for end in ("min", "max")],
    )
    total = listed.agg(
        *_weighted("store_id", facts * nst),
        *[t for c in [*FEATURE_MEASURES, *SALES_MEASURES] for t in _weighted(c, nst)],
        *_weighted("size_sqft", facts),
        *[t for c in STORE_TEXTS for t in _weighted(c, facts, TEXT_SUMS)],
    )
    return total.select(
        F.inline(
            F.array(
                _numeric_row("store_id", of_stores),
                *[_numeric_row(c, of_features) for c in FEATURE_MEASURES],
                *[_numeric_row(c, of_sales) for c in SALES_MEASURES],
                _numeric_row("size_sqft", of_stores),
                *[_text_row(c) for c in STORE_TEXTS],
            )
        )
    )
