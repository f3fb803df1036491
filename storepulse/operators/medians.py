"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000


def exact_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys``, ``n`` and ``median`` of the non-NULL ``value`` per group; with an
    even count the mean of the two middle values.

    A sketch of each group first gives two values that surely enclose the middle.
    Only the values between them, a thousandth of the group, are then told apart
    and counted through; all below count as one. So no task ever holds a group.
    Reads ``rows`` twice.
    """
    margin = 5 / ACCURACY
    present = rows.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    around = F.percentile_approx("_v", [0.5 - margin, 0.5 + margin], ACCURACY)
    bounds = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), around.alias("_around"))
    bounds = bounds.select(*[F.col(k).alias(f"_{k}") for k in keys], "n", F.col("_around")[0].alias("_low"), F.col("_around")[1].alias("_high"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    near = present.join(bounds, same).where("_v <= _high")
    counts = near.groupBy(*keys, "n", F.when(F.col("_v") >= F.col("_low"), F.col("_v")).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    up_to = F.sum("_n").over(Window.partitionBy(*keys).orderBy(F.col("_v").asc_nulls_first()))
    ranked = counts.withColumn("_rank", up_to)
    lower = F.min(F.when(F.col("_rank") >= F.floor((F.col("n") + 1) / 2), F.col("_v")))
    upper = F.min(F.when(F.col("_rank") >= F.floor(F.col("n") / 2) + 1, F.col("_v")))
    return ranked.groupBy(*keys, "n").agg(((lower + upper) / 2).alias("median"))
