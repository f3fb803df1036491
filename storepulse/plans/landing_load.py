"""Loading landed files once each, with an account of every line.

A target folder holds a typed table per kind of file (``stores``, ``features``,
``sales``), a ``quarantine`` table and the list of loaded ``files``. Each run
writes its share of every table to a folder of its own and is entered in ``runs``
last. Readers see only runs entered there. So a run that dies half-way leaves
nothing behind but unread files, and the next one loads the same files again;
files of an entered run are never loaded again. One run at a time per target.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.money import exact_sum, round_cents
from storepulse.operators.lines import KIND_COLUMNS, file_kind, judged_lines, typed_rows
from storepulse.sources.tables import LANDED_LINES, read_table
from storepulse.storage import read_if_written, shared_root


def _enter_run(spark: SparkSession, target: str, run: str) -> None:
    """One row in one file, which appears whole or not at all."""
    spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("append").parquet(f"{target}/runs")


def read_loaded(spark: SparkSession, target: str, table: str) -> DataFrame | None:
    """All rows of finished runs in one of the target's tables, or None before
    the first."""
    runs = read_if_written(spark, f"{target}/runs")
    if runs is None:
        return None
    return spark.read.parquet(f"{target}/{table}").join(runs, "run", "left_semi").drop("run")


def load_files(lines: DataFrame, target: str) -> None:
    """Load the files of ``lines`` (file_name, line_no, line) that no finished run
    has loaded yet. A file's first line is its header; files of no known kind are
    left alone."""
    spark, run = lines.sparkSession, uuid.uuid4().hex
    new = lines.where(file_kind(F.col("file_name")).isNotNull())
    loaded = read_loaded(spark, target, "files")
    if loaded is not None:
        new = new.join(loaded.select("file_name"), "file_name", "left_anti")
    judged = judged_lines(new)
    tables = {kind: typed_rows(judged, kind) for kind in KIND_COLUMNS}
    tables["quarantine"] = judged.where("reason is not null").select("file_name", "line_no", "reason", "line")
    tables["files"] = new.groupBy("file_name").agg(F.count_if(F.col("line_no") > 1).alias("n_lines")).withColumn("file_kind", file_kind(F.col("file_name")))
    for name, table in tables.items():
        table.write.parquet(f"{target}/{name}/run={run}")
    _enter_run(spark, target, run)


def load_report(spark: SparkSession, target: str) -> DataFrame:
    """Per loaded file: its kind, data lines, the rows it has in its typed table
    and in the quarantine, and for sales files the total of loaded amounts."""
    amounts = {"sales": round_cents(exact_sum("Weekly_Sales"))}
    typed = None
    for kind in KIND_COLUMNS:
        total = amounts.get(kind, F.lit(None).cast("double")).alias("sales_total")
        rows = read_loaded(spark, target, kind).groupBy("file_name").agg(F.count(F.lit(1)).alias("n_loaded"), total)
        typed = rows if typed is None else typed.unionByName(rows)
    bad = read_loaded(spark, target, "quarantine").groupBy("file_name").agg(F.count(F.lit(1)).alias("n_quarantined"))
    files = read_loaded(spark, target, "files").join(typed, "file_name", "left").join(bad, "file_name", "left")
    return files.fillna(0, ["n_loaded", "n_quarantined"]).select("file_name", "file_kind", "n_lines", "n_loaded", "n_quarantined", "sales_total")


def landing_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed file into a new target and report on each."""
    target = f"{shared_root(spark)}/landed-{uuid.uuid4().hex}"
    load_files(read_table(spark, data_dir, LANDED_LINES), target)
    return load_report(spark, target)
