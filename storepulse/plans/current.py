"""Stored state of the sales feed, kept up to date by merging new loads.

``current`` is the current version of every store-department-week, stored
as Parquet partitioned by week date: a load of late rows touches a handful
of weeks, and only those partitions are rewritten. ``history`` keeps every
version with its validity interval. The incremental store-RFM refresh keeps
the current table and a per-store-and-date activity table, and rewrites the
RFM table from the activity after every run.

Merged partitions are first written to a staging folder and then copied in
with dynamic partition overwrite, so a job never overwrites the files it is
reading, and a failed run leaves the stored tables as they were or replaces
whole partitions with merged ones that are correct to merge again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import rfm as rfm_ops
from storepulse.operators import versions
from storepulse.operators.feed import latest_version_of, versioned_sales, version_history
from storepulse.sources.parquet import write_parquet
from storepulse.storage import read_if_written

PARTITION = "date"


def _overwrite_partitions(df: DataFrame, path: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION)
        .parquet(path)
    )


def _read_table(spark: SparkSession, path: str, columns: list[str], like: DataFrame | None = None) -> DataFrame:
    reader = spark.read if like is None else spark.read.schema(like.schema)
    return reader.parquet(path).select(*columns)


def write_current_table(sales: DataFrame, path: str) -> None:
    """Create the current-version table at ``path`` from raw sales rows."""
    latest = latest_version_of(versioned_sales(sales))
    latest.write.mode("overwrite").partitionBy(PARTITION).parquet(path)


def merge_current_table(spark: SparkSession, path: str, batch: DataFrame, staging: str) -> DataFrame:
    """Upsert raw sales rows into the current-version table at ``path``.

    Only the week partitions the batch touches are read, merged and
    rewritten. ``staging`` is a fresh folder for the merged partitions;
    returns them (the full current rows of every touched week).
    """
    typed = versioned_sales(batch)
    weeks = typed.select(PARTITION).distinct()
    stored = _read_table(spark, path, versions.CURRENT_COLUMNS).join(F.broadcast(weeks), PARTITION, "left_semi")
    merged = versions.upsert_latest(stored, typed)
    merged.write.mode("overwrite").partitionBy(PARTITION).parquet(staging)
    _overwrite_partitions(_read_table(spark, staging, versions.CURRENT_COLUMNS, merged), path)
    return _read_table(spark, staging, versions.CURRENT_COLUMNS, merged)


def read_current_table(spark: SparkSession, path: str) -> DataFrame:
    return _read_table(spark, path, versions.CURRENT_COLUMNS)


def write_history_table(sales: DataFrame, path: str) -> None:
    """Create the version-history table at ``path`` from raw sales rows."""
    version_history(sales).write.mode("overwrite").partitionBy(PARTITION).parquet(path)


def merge_history_table(spark: SparkSession, path: str, batch: DataFrame, staging: str) -> None:
    """Apply new loads to the history table: touched weeks are re-sequenced
    and rewritten, closing the previous current versions."""
    typed = versioned_sales(batch)
    weeks = typed.select(PARTITION).distinct()
    stored = _read_table(spark, path, versions.HISTORY_COLUMNS).join(F.broadcast(weeks), PARTITION, "left_semi")
    merged = versions.merge_history(stored, typed)
    merged.write.mode("overwrite").partitionBy(PARTITION).parquet(staging)
    _overwrite_partitions(_read_table(spark, staging, versions.HISTORY_COLUMNS, merged), path)


def read_history_table(spark: SparkSession, path: str) -> DataFrame:
    return _read_table(spark, path, versions.HISTORY_COLUMNS)


class StoreRfmRefresh:
    """Daily refresh of the stored store-RFM table from new sales loads.

    State lives under ``state_dir``: ``current`` (current versions,
    partitioned by week), ``activity/<version>`` (exact per-store-and-date
    sums of the current versions; one folder per run), ``rfm`` (the
    published table) and ``runs`` (one row per successful run: its load-time
    window and the activity version it wrote).

    A run reads only the rows loaded since the previous successful run,
    merges them into ``current`` (rewriting only the touched weeks),
    recomputes activity for the touched weeks from their merged rows, and
    rewrites ``rfm`` from the activity table, which holds one row per store
    and week rather than one per sales row. A run is recorded last, so a
    failed run is repeated in full next time; its merges are idempotent and
    nothing is counted twice.
    """

    ACTIVITY_COLUMNS = ["store_id", "date", rfm_ops.EXACT]

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self._last = None

    def _path(self, name: str) -> str:
        return f"{self.state_dir}/{name}"

    def _exists(self, name: str) -> bool:
        return read_if_written(self.spark, self._path(name)) is not None

    def _last_run(self):
        if self._last is None and self._exists("runs"):
            row = self.spark.read.parquet(self._path("runs")).orderBy(F.col("end").desc()).first()
            self._last = (row["end"], row["activity"])
        return self._last

    def last_end(self):
        """End of the load-time window of the last successful run, or None."""
        last = self._last_run()
        return None if last is None else last[0]

    def run(self, loaded: DataFrame, end) -> None:
        """Apply the rows of the raw feed ``loaded`` with loaded_at from the
        end of the last successful run (inclusive) up to ``end`` (exclusive).
        The window filter reaches the scan as a pushed filter on loaded_at."""
        last = self._last_run()
        start = None if last is None else last[0]
        in_window = F.col("loaded_at") < F.lit(end)
        if start is not None:
            in_window = in_window & (F.col("loaded_at") >= F.lit(start))
        batch = loaded.where(in_window)
        if not self._exists("current"):
            write_current_table(batch, self._path("current"))
            touched_rows = read_current_table(self.spark, self._path("current"))
        else:
            staging = self._path(f"staging/current-{uuid.uuid4().hex}")
            touched_rows = merge_current_table(self.spark, self._path("current"), batch, staging)
        # The merged weeks hold every current row of those weeks, so their
        # activity is recomputed from them alone and replaces those weeks.
        fresh = rfm_ops.activity_exact(touched_rows, "store_id").select(*self.ACTIVITY_COLUMNS)
        if last is not None and last[1]:
            weeks = touched_rows.select(PARTITION).distinct()
            kept = (
                self.spark.read.parquet(last[1])
                .select(*self.ACTIVITY_COLUMNS)
                .join(F.broadcast(weeks), PARTITION, "left_anti")
            )
            fresh = kept.unionByName(fresh)
        version = self._path(f"activity/{uuid.uuid4().hex}")
        fresh.write.mode("overwrite").parquet(version)
        activity = self.spark.read.parquet(version).select(*self.ACTIVITY_COLUMNS)
        write_parquet(rfm_ops.rfm_from_activity(activity, "store_id"), self._path("rfm"))
        record = self.spark.createDataFrame(
            [(start, end, version)], "start timestamp, end timestamp, activity string"
        )
        record.write.mode("append").parquet(self._path("runs"))
        self._last = (end, version)

    def rfm(self) -> DataFrame:
        return self.spark.read.parquet(self._path("rfm"))
