"""Department-weeks that sold far more or less than store and season explain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.operators.medians import exact_medians
from storepulse.storage import materialize


def unusual_weeks(amounts: DataFrame, times: float = 3.0) -> DataFrame:
    """The rows of ``amounts`` (store_id, dept, date, weekly_sales; one per key)
    more than ``times`` what was expected, or less than its ``times``-th part.

    Expected is the series' median amount times the week's season, the median over
    stores of the department's amounts in units of their series' medians. Medians
    ignore the odd weeks that are looked for, and a peak that all stores share is
    season. Series with a median of zero or less are left out.
    """
    level = F.median("weekly_sales").over(Window.partitionBy("store_id", "dept"))
    levelled = amounts.select("store_id", "dept", "date", "weekly_sales", level.alias("level")).where("level > 0")
    ratios = materialize(amounts.sparkSession, levelled.withColumn("ratio", F.col("weekly_sales") / F.col("level")))
    season = exact_medians(ratios, ["dept", "date"], "ratio").select("dept", "date", F.col("median").alias("season"))
    expected = ratios.join(season, ["dept", "date"]).withColumn("expected", F.col("level") * F.col("season"))
    is_far = (F.col("weekly_sales") > F.col("expected") * times) | (F.col("weekly_sales") * times < F.col("expected"))
    return expected.where((F.col("expected") > 0) & is_far).select(
        "store_id", "dept", "date", "weekly_sales", "expected", (F.col("weekly_sales") / F.col("expected")).alias("ratio")
    )
