"""Rank-based scores and value bands for RFM tables.

A score compares each entity with all others, which looks like a global sort
through one task. Here it is not: every metric is first reduced to one row
per distinct value with its count (a value shared by a third of all rows is
still one row), the distinct values are cut into range buckets at
approximate quantiles, and the number of smaller values is a per-bucket
running sum plus the sizes of all lower buckets. Only the bucket sizes, a
table of at most a few thousand rows, pass through a single task.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Distinct values per range bucket that one window task sorts.
VALUES_PER_BUCKET = 200_000
MAX_BUCKETS = 4_096


def value_ranks(df: DataFrame, value: str) -> DataFrame:
    """For each distinct non-NULL ``value`` of ``df``: n_below (rows with a
    strictly smaller value) and n_equal (rows with that value). Exact.

    Runs two small jobs to size and place the range buckets: a count of the
    distinct values and, when more than one bucket is needed, approximate
    quantiles of them, which return at most MAX_BUCKETS boundaries.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("n_equal"))
    n_distinct = counts.count()
    buckets = max(1, min(MAX_BUCKETS, math.ceil(n_distinct / VALUES_PER_BUCKET)))
    as_double = counts.withColumn("_v", F.col(value).cast("double"))
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        bounds = sorted({b for b in as_double.approxQuantile("_v", probs, 1.0 / (4 * buckets)) if math.isfinite(b)})
        splits = [-math.inf, *bounds, math.inf]
        bucketed = Bucketizer(splits=splits, inputCol="_v", outputCol="_b", handleInvalid="keep").transform(as_double)
    else:
        bucketed = as_double.withColumn("_b", F.lit(0.0))
    sizes = bucketed.groupBy("_b").agg(F.sum("n_equal").alias("_size"))
    # At most MAX_BUCKETS rows: the one place where a single task sees all groups.
    offsets = sizes.select(
        "_b",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    within = bucketed.withColumn(
        "_within",
        F.coalesce(
            F.sum("n_equal").over(
                Window.partitionBy("_b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    return within.join(F.broadcast(offsets), "_b").select(
        value, (F.col("_offset") + F.col("_within")).cast("long").alias("n_below"), "n_equal"
    )


def _score(position: Column, n: Column, bands: int) -> Column:
    return (F.lit(1) + F.floor(F.lit(bands) * position / n)).cast("int")


def rank_scores(
    df: DataFrame,
    key: str | list[str],
    recency: str,
    frequency: str,
    monetary: str,
    bands: int = 5,
    keep: list[str] | None = None,
) -> DataFrame:
    """Score each entity 1..``bands`` on recency, frequency and monetary
    value by rank among all entities.

    r_score = 1 + floor(bands * g / n), g the entities with strictly greater
    recency (more recent scores higher); f_score and m_score use the
    entities with strictly smaller frequency and monetary value. Equal values
    get equal scores. rfm_code joins the three scores as digits.
    """
    keys = [key] if isinstance(key, str) else list(key)
    n = df.agg(F.count(F.lit(1))).scalar()
    r = value_ranks(df, recency)
    f = value_ranks(df, frequency)
    m = value_ranks(df, monetary)
    scored = (
        df.join(r.select(recency, (n - F.col("n_below") - F.col("n_equal")).alias("_g")), recency, "left")
        .join(f.select(frequency, F.col("n_below").alias("_sf")), frequency, "left")
        .join(m.select(monetary, F.col("n_below").alias("_sm")), monetary, "left")
    )
    r_score = _score(F.col("_g"), n, bands).alias("r_score")
    f_score = _score(F.col("_sf"), n, bands).alias("f_score")
    m_score = _score(F.col("_sm"), n, bands).alias("m_score")
    out = scored.select(*keys, *(keep or []), r_score, f_score, m_score)
    return out.withColumn("rfm_code", F.concat_ws("", "r_score", "f_score", "m_score"))


def approx_bands(df: DataFrame, value: str, bands: int = 10, accuracy: int = 10_000) -> DataFrame:
    """Approximate band boundaries of ``value``: one row per p = 1/bands, ...,
    (bands-1)/bands with a value of the input whose rank is within
    n/accuracy of ceil(p*n). One bounded sketch per partition, merged."""
    probs = [round(i / bands, 6) for i in range(1, bands)]
    q = df.agg(F.percentile_approx(value, probs, accuracy).alias("_q"))
    return q.select(F.posexplode("_q").alias("_i", "value")).select(
        F.round((F.col("_i") + 1) / F.lit(bands), 6).cast("double").alias("p"), "value"
    )
