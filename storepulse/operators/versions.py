"""Merging new sales loads into stored state: the current version of every
store-department-week, its version history, and RFM as of past dates.

All merges are idempotent: applying the same batch twice gives the same
table, because the winner of a key is chosen by an order over the rows
themselves (later load, then greater amount), not by arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.operators.feed import VERSION_KEYS, latest_version_of
from storepulse.operators.rfm import EXACT, activity_exact

CURRENT_COLUMNS = [*VERSION_KEYS, "weekly_sales", "is_holiday", "loaded_at"]
HISTORY_COLUMNS = [*VERSION_KEYS, "weekly_sales", "valid_from", "valid_to", "is_current"]


def upsert_latest(current: DataFrame, batch_typed: DataFrame) -> DataFrame:
    """Merge typed sales rows into a current-version table.

    A batch row replaces the stored row of its key when it was loaded later,
    or at the same time with a greater amount (NaN above numbers, NULL
    lowest); unmatched keys are inserted. Equivalent to the latest version
    over the union, so repeating a merge changes nothing.
    """
    batch = batch_typed.select(*CURRENT_COLUMNS)
    return latest_version_of(current.select(*CURRENT_COLUMNS).unionByName(batch))


def merge_history(history: DataFrame, batch_typed: DataFrame) -> DataFrame:
    """Apply new loads to a version history (type 2 slowly changing
    dimension).

    Keys the batch does not touch keep their rows as stored. For touched keys
    the stored versions and the batch's versions (one per distinct load time,
    keeping the greatest amount) are re-sequenced, so a new load closes the
    previous current version by setting its valid_to. Re-applying a batch
    changes nothing.

    History and batch versions meet in one window per key, so each is read and
    shuffled for the merge once. The batch is reduced to its versions before,
    so that a key's repeated rows never reach the window.
    """
    batch_versions = batch_typed.groupBy(*VERSION_KEYS, F.col("loaded_at").alias("valid_from")).agg(
        F.max("weekly_sales").alias("weekly_sales")
    )
    stored = history.select(*HISTORY_COLUMNS, F.lit(False).alias("_new"))
    versions = stored.unionByName(batch_versions.withColumn("_new", F.lit(True)), allowMissingColumns=True)
    # Amounts ascend within a load time, so the last row of each load time has the greatest.
    by_load = Window.partitionBy(*VERSION_KEYS).orderBy("valid_from", "weekly_sales")
    whole_key = by_load.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sequenced = versions.select(
        "*",
        F.max("_new").over(whole_key).alias("_touched"),
        F.lead("valid_from").over(by_load).alias("_next"),
        F.lead(F.lit(True), 1, False).over(by_load).alias("_has_next"),
    )
    superseded = F.col("_touched") & F.col("_has_next") & F.col("_next").eqNullSafe(F.col("valid_from"))
    return sequenced.where(~superseded).select(
        *VERSION_KEYS,
        "weekly_sales",
        "valid_from",
        F.when(F.col("_touched"), F.col("_next")).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(F.col("_touched"), F.col("_next").isNull()).otherwise(F.col("is_current")).alias("is_current"),
    )


def month_end_snapshots(act: DataFrame, entity: str = "store_id", date: str = "date") -> DataFrame:
    """RFM per entity as it stood at the end of every month.

    ``act`` is exact activity (see :func:`storepulse.operators.rfm.activity_exact`).
    Snapshots are the last days of the months from the earliest to the latest
    activity month. For snapshot s the measures use activity dated on or
    before s and the anchor is the latest such date.

    Instead of re-aggregating all history for every snapshot, activity is
    first reduced to one row per entity and month (latest date, dates,
    amount); each entity's months are then filled from its first month to the
    last overall month and accumulated with running aggregates. The per-month
    anchors form a table of one row per month, bounded by the calendar.
    """
    monthly = act.groupBy(entity, F.last_day(date).alias("snapshot")).agg(
        F.max(date).alias("_last"), F.count(F.lit(1)).alias("_n"), F.sum(EXACT).alias("_amount")
    )
    last_month = act.agg(F.trunc(F.max(date), "MM")).scalar()
    grid = (
        monthly.groupBy(entity)
        .agg(F.trunc(F.min("snapshot"), "MM").alias("_first"))
        .select(entity, F.explode(F.sequence("_first", last_month, F.expr("INTERVAL 1 MONTH"))).alias("_m"))
        .select(entity, F.last_day("_m").alias("snapshot"))
    )
    filled = grid.join(monthly, [entity, "snapshot"], "left")
    upto = Window.partitionBy(entity).orderBy("snapshot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = filled.select(
        entity,
        "snapshot",
        F.max("_last").over(upto).alias("_last"),
        F.sum("_n").over(upto).alias("frequency"),
        F.sum("_amount").over(upto).alias("_monetary"),
    )
    # One row per month of the span: bounded by the calendar, not the data.
    month_max = monthly.groupBy("snapshot").agg(F.max("_last").alias("_mmax"))
    months = grid.select("snapshot").distinct().join(month_max, "snapshot", "left")
    all_before = Window.orderBy("snapshot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    anchors = months.select("snapshot", F.max("_mmax").over(all_before).alias("_anchor"))
    return running.join(F.broadcast(anchors), "snapshot").select(
        "snapshot",
        entity,
        F.datediff("_anchor", "_last").cast("int").alias("recency"),
        F.col("frequency").cast("long"),
        F.round(F.col("_monetary"), 2).cast("double").alias("monetary"),
    )


def current_activity(current: DataFrame) -> DataFrame:
    """Exact store activity over a current-version table."""
    return activity_exact(current, "store_id")
