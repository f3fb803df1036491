"""Grouped reports over the wide table and the feeds.

All aggregates are built-in Spark functions, so they run as partial
aggregation before the shuffle and a final aggregation after it; the reports
group by a handful of low-cardinality keys, so the shuffled data is tiny
whatever the size of the wide table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.dates import parse_day_first
from storepulse.functions.money import mean_cents, sum_cents
from storepulse.operators.rfm import EXACT

QUARTILES = [0.25, 0.5, 0.75]


def sales_by(
    df: DataFrame,
    keys: list[str],
    stat: str = "sum",
    value: str = "weekly_sales",
    name: str | None = None,
    sort: bool = True,
) -> DataFrame:
    """Group ``df`` by ``keys`` and aggregate ``value``, sorted by the keys
    ascending with NULLs first.

    ``stat`` is 'sum' (exact sum rounded to cents), 'avg' (mean of non-NULL
    values rounded to cents) or 'count' (rows of the group, whatever their
    values). NULL keys form their own group; a NaN value makes sum and avg NaN.
    """
    if stat == "sum":
        agg = sum_cents(value).alias(name or f"{value}_sum")
    elif stat == "avg":
        agg = mean_cents(value).alias(name or f"{value}_avg")
    elif stat == "count":
        agg = F.count(F.lit(1)).alias(name or "count")
    else:
        raise ValueError(f"unknown stat {stat!r}")
    out = df.groupBy(*keys).agg(agg)
    return out.orderBy(*[F.col(k).asc_nulls_first() for k in keys]) if sort else out


def box_stats(df: DataFrame, keys: list[str], value: str, decimals: int = 4) -> DataFrame:
    """Exact spread of ``value`` per group: n, min, quartiles and max.

    Quartiles interpolate linearly between order statistics at position
    p*(n-1) and are rounded half away from zero to ``decimals``. NULL values
    are ignored; NaN counts as larger than every number. A group whose values
    are all NULL has n 0 and NULL statistics.

    Exact percentiles hold the distinct values of each group in memory; use
    :func:`box_stats_approx` for groups of unbounded size.
    """
    v = F.col(value)
    q = F.percentile(v, QUARTILES)
    return df.groupBy(*keys).agg(
        F.count(v).alias("n"),
        F.min(v).alias("min"),
        F.round(q[0], decimals).alias("q1"),
        F.round(q[1], decimals).alias("median"),
        F.round(q[2], decimals).alias("q3"),
        F.max(v).alias("max"),
    )


def box_stats_approx(df: DataFrame, keys: list[str], value: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of ``value`` per group with bounded memory.

    Uses Spark's Greenwald-Khanna sketch: each returned quartile is an actual
    value of the group whose rank is within n/accuracy of the exact rank. NaN
    ranks above every number: it is fed to the sketch as +Infinity and mapped
    back, so groups holding NaN keep their order. n, min and max are exact.
    """
    v = F.col(value)
    sketch_input = F.when(F.isnan(v), F.lit(float("inf"))).otherwise(v)
    q = F.percentile_approx(sketch_input, QUARTILES, accuracy)

    def back(c: Column) -> Column:
        return F.when(F.max(F.isnan(v)) & (c == F.lit(float("inf"))), F.lit(float("nan"))).otherwise(c)

    return df.groupBy(*keys).agg(
        F.count(v).alias("n"),
        F.min(v).alias("min"),
        back(q[0]).alias("q1"),
        back(q[1]).alias("median"),
        back(q[2]).alias("q3"),
        F.max(v).alias("max"),
    )


def describe_columns(df: DataFrame, numeric: list[str], text: list[str]) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of each
    numeric and text column, one row per column, in one pass over ``df``.

    Numeric statistics are DOUBLE (NaN propagates to mean and stddev and is
    the largest value for max); stddev is NULL for fewer than two values.
    Text columns get n, min_text and max_text in binary string order.
    """
    aggs: list[Column] = []
    for c in numeric:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__sd"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    for c in text:
        aggs += [
            F.count(F.col(c)).alias(f"{c}__n"),
            F.min(F.col(c)).alias(f"{c}__min"),
            F.max(F.col(c)).alias(f"{c}__max"),
        ]
    stats = df.agg(*aggs)
    null_d, null_s = F.lit(None).cast("double"), F.lit(None).cast("string")
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__n").alias("n"),
            F.col(f"{c}__mean").alias("mean"),
            F.when(F.col(f"{c}__n") >= 2, F.col(f"{c}__sd")).alias("stddev"),
            F.col(f"{c}__min").alias("min_value"),
            F.col(f"{c}__max").alias("max_value"),
            null_s.alias("min_text"),
            null_s.alias("max_text"),
        )
        for c in numeric
    ] + [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__n").alias("n"),
            null_d.alias("mean"),
            null_d.alias("stddev"),
            null_d.alias("min_value"),
            null_d.alias("max_value"),
            F.col(f"{c}__min").alias("min_text"),
            F.col(f"{c}__max").alias("max_text"),
        )
        for c in text
    ]
    return stats.select(F.inline(F.array(*rows)))


def profile(df: DataFrame) -> DataFrame:
    """:func:`describe_columns` over every numeric and text column of ``df``;
    date, boolean and timestamp columns are skipped."""
    numeric_types = ("tinyint", "smallint", "int", "bigint", "float", "double")
    numeric = [c for c, t in df.dtypes if t in numeric_types or t.startswith("decimal")]
    text = [c for c, t in df.dtypes if t == "string"]
    return describe_columns(df, numeric, text)


def features_profile_by_store(features: DataFrame) -> DataFrame:
    """Per-store profile of the weekly conditions feed, over all its rows:
    weeks reported, weeks with a parsable date, mean temperature and fuel
    price, rows with any markdown, first and last parsed date."""
    date = parse_day_first(F.col("week_date"))
    any_markdown = reduce(
        lambda a, b: a | b, [F.col(f"markdown{i}").isNotNull() for i in range(1, 6)]
    )
    return features.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n_weeks"),
        F.count(date).alias("n_dated"),
        F.avg("temperature").alias("mean_temperature"),
        F.avg("fuel_price").alias("mean_fuel_price"),
        F.count_if(any_markdown).alias("markdown_rows"),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
    )


def approx_stores_per_week(sales: DataFrame, stores: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct reporting stores per week and store type.

    Sales rows with a store and a parsable date, joined with the store list
    (store_type trimmed and upper-cased, NULL a group). HyperLogLog++ with
    relative standard deviation ``rsd`` keeps a fixed-size sketch per group,
    so the shuffle carries sketches, not store ids.
    """
    s = sales.select("store_id", parse_day_first(F.col("week_date")).alias("date")).where(
        F.col("store_id").isNotNull() & F.col("date").isNotNull()
    )
    st = stores.select("store_id", F.upper(F.trim(F.col("store_type"))).alias("store_type"))
    return (
        s.join(st, "store_id", "inner")
        .groupBy("date", "store_type")
        .agg(F.approx_count_distinct("store_id", rsd).alias("n_stores"))
    )


CONDITIONS = ["temperature", "fuel_price", "cpi", "unemployment"]


def store_week_sales(sales: DataFrame) -> DataFrame:
    """Total sales per store and week over complete rows (store, parsed
    date, amount neither NULL nor NaN), in cents, with the week's holiday
    flag: true when any of its rows is flagged as a holiday."""
    from storepulse.functions.money import is_present_amount, round_cents, to_exact

    complete = sales.where(
        F.col("store_id").isNotNull() & F.col("date").isNotNull() & is_present_amount("weekly_sales")
    )
    return complete.groupBy("store_id", "date").agg(
        round_cents(F.sum(to_exact("weekly_sales"))).alias("week_sales"),
        F.bool_or("is_holiday").alias("is_holiday"),
    )


def condition_correlations(week_sales: DataFrame, features: DataFrame, store_types: DataFrame) -> DataFrame:
    """Pearson correlation of store-week sales with each weekly condition,
    per store type, over store-weeks with both sales and a features row
    (repeated features rows of a store-week are averaged first).
    ``store_types`` holds one row per store: store_id, store_type."""
    conditions = (
        features.where(F.col("store_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("store_id", "date")
        .agg(*[F.avg(c).alias(c) for c in CONDITIONS])
    )
    joined = week_sales.join(conditions, ["store_id", "date"], "inner").join(store_types, "store_id", "left")
    return joined.groupBy("store_type").agg(
        F.count(F.lit(1)).alias("n_weeks"),
        *[F.corr("week_sales", c).alias(f"corr_{c}") for c in CONDITIONS],
    )


def holiday_lift(week_sales: DataFrame, store_types: DataFrame) -> DataFrame:
    """Mean store-week sales in holiday weeks and in other weeks per store
    type (exact means rounded half away from zero to cents), the
    store-weeks behind each mean, and the lift (holiday mean over other
    mean, minus one; NULL when either mean is missing or zero)."""
    from storepulse.functions.money import exact_mean_cents, to_exact

    typed = week_sales.where(F.col("is_holiday").isNotNull()).join(store_types, "store_id", "left")
    holiday, other = F.col("is_holiday"), ~F.col("is_holiday")
    g = typed.groupBy("store_type").agg(
        F.count_if(holiday).alias("holiday_weeks"),
        exact_mean_cents(F.sum(F.when(holiday, to_exact("week_sales"))), F.count_if(holiday)).alias("holiday_mean"),
        F.count_if(other).alias("other_weeks"),
        exact_mean_cents(F.sum(F.when(other, to_exact("week_sales"))), F.count_if(other)).alias("other_mean"),
    )
    lift = F.when(F.col("other_mean") != 0, F.col("holiday_mean") / F.col("other_mean") - F.lit(1.0))
    return g.select("store_type", "holiday_weeks", "holiday_mean", "other_weeks", "other_mean", lift.alias("lift"))


def comparable_growth(act: DataFrame, types: DataFrame, days: int = 364) -> DataFrame:
    """Growth per date and store type over the stores that traded both then and
    ``days`` earlier, so that openings and closures don't count as growth.

    ``act`` is exact store activity, ``types`` has one store_type per store_id.
    Stores without a type form a group of their own.
    """
    earlier = act.select("store_id", F.date_add("date", days).alias("date"), F.col(EXACT).alias("_earlier"))
    both = act.join(earlier, ["store_id", "date"]).join(types, "store_id", "left")
    sums = both.groupBy("date", "store_type").agg(
        F.count(F.lit(1)).alias("n_stores"),
        F.sum(EXACT).cast("double").alias("sales"),
        F.sum("_earlier").cast("double").alias("sales_year_ago"),
    )
    growth = F.when(F.col("sales_year_ago") != 0, F.col("sales") / F.col("sales_year_ago") - 1)
    return sums.withColumn("growth", growth)
