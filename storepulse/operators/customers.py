"""How customers come back, and how their value changes over time.

Both reports take exact activity (see
:func:`storepulse.operators.rfm.activity_exact`): one row per customer and date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.operators import rfm, scores
from storepulse.operators.rfm import EXACT
from storepulse.storage import materialize


def cohort_retention(act: DataFrame, customer: str, date: str) -> DataFrame:
    """Customers grouped by the month of their first purchase: how many of a
    ``cohort`` are active ``months_since``, and what they spend then.

    Activity is first summed per customer and month, so later steps handle a few
    rows per customer, and the report's own rows are bounded by the calendar.
    """
    monthly = act.groupBy(customer, F.trunc(date, "MM").cast("date").alias("_month")).agg(F.sum(EXACT).alias("_amount"))
    since_first = monthly.withColumn("cohort", F.min("_month").over(Window.partitionBy(customer)))
    months = ((F.year("_month") - F.year("cohort")) * 12 + F.month("_month") - F.month("cohort")).cast("int")
    report = since_first.groupBy("cohort", months.alias("months_since")).agg(F.count(F.lit(1)).alias("n_active"), F.sum("_amount").alias("_amount"))
    # Every customer is active in the cohort's first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_active"))).over(Window.partitionBy("cohort"))
    return report.withColumn("n_customers", size).select(
        "cohort", "months_since", "n_customers", "n_active",
        (F.col("n_active") / F.col("n_customers")).alias("retention"), F.col("_amount").cast("double").alias("amount"),
    )


def score_migration(act: DataFrame, customer: str, date: str, days: int = 90) -> DataFrame:
    """How many customers moved from one recency, frequency and monetary code to
    another within the last ``days``: ``code_before``, ``code_now``,
    ``n_customers``. Codes rank customers among those of the same time; new
    customers have no code before."""
    act = materialize(act.sparkSession, act)

    def codes(state: DataFrame, name: str) -> DataFrame:
        table = materialize(act.sparkSession, rfm.rfm_from_activity(state, customer, date))
        return scores.rank_scores(table, customer, *rfm.LOWER_NAMES).select(customer, F.col("rfm_code").alias(name))

    earlier = act.where(F.datediff(rfm.anchor_of(act, date), F.col(date)) >= days)
    both = codes(act, "code_now").join(codes(earlier, "code_before"), customer, "left")
    return both.groupBy("code_before", "code_now").agg(F.count(F.lit(1)).alias("n_customers"))
