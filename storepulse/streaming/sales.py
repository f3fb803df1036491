"""Structured Streaming jobs over the sales feed and the CSV landing folder.

Every job keeps its progress in a checkpoint folder, so a stopped job
restarted on the same checkpoint resumes where it stopped: files already
read are not read again, and sinks write each micro-batch exactly once.

* :func:`start_sales_ingest` appends typed feed rows to a Parquet table
  (the file sink's log makes each batch's files visible exactly once).
* :func:`start_store_rfm` keeps exact per-store-and-date sums in Spark's
  state store and, after every micro-batch, writes them as a new version of
  the activity table and republishes the store RFM table.
* :func:`start_weekly_type_totals` totals sales per week and store type,
  counts a row only if it arrives within the lateness limit after its week,
  and appends each week once the event-time watermark closes it.
* :func:`start_csv_landing` loads sales CSV files as they land, with the
  declared schema, and sets damaged lines aside in a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from storepulse.functions.dates import midnight_utc, parse_day_first
from storepulse.functions.money import CENTS, is_nan, is_present_amount, to_exact
from storepulse.operators import rfm as rfm_ops
from storepulse.operators.lines import damage
from storepulse.sources.landed import SALES_COLUMNS, SALES_FILES, WHOLE_LINE, typed_fields
from storepulse.sources.parquet import write_parquet

SALES_FEED_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("dept", T.IntegerType()),
        T.StructField("week_date", T.StringType()),
        T.StructField("weekly_sales", T.DoubleType()),
        T.StructField("is_holiday", T.BooleanType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
INGESTED_COLUMNS = ["store_id", "dept", "week_date", "date", "weekly_sales", "is_holiday", "loaded_at"]


def sales_feed_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The sales feed as a stream of Parquet files landing in ``source``, in
    the order they land. A micro-batch takes all files that have landed, or at
    most ``files_per_batch``."""
    reader = spark.readStream.schema(SALES_FEED_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_sales_ingest(
    spark: SparkSession, source: str, sink: str, checkpoint: str, available_now: bool = True, files_per_batch: int | None = None
) -> StreamingQuery:
    """Append typed feed rows (with the parsed ``date``) to Parquet at
    ``sink``. Read the sink with ``spark.read.parquet(sink)``: only files of
    committed batches are listed, so a batch is never seen twice."""
    typed = sales_feed_stream(spark, source, files_per_batch).withColumn("date", parse_day_first("week_date"))
    writer = (
        typed.select(*INGESTED_COLUMNS)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .option("path", sink)
    )
    return _start(writer, available_now)


class StoreRfmPublisher:
    """foreachBatch sink of the streaming store RFM.

    Each micro-batch brings the exact sums of all (store, date) keys, as the
    state store holds them. They are written as a new version
    ``activity/<batch_id>`` of the activity table, the RFM table is rewritten
    from it at ``rfm``, and the version is recorded in ``versions``. A replayed
    batch id writes the same version again, so nothing is counted twice.

    The sums are read from the state store once, by the write of the version:
    every further use of ``sums`` would load and save the state again.
    """

    def __init__(self, state_dir: str):
        self.state_dir = state_dir.rstrip("/")

    def version(self, batch_id: int) -> str:
        return f"{self.state_dir}/activity/{batch_id:012d}"

    def __call__(self, sums: DataFrame, batch_id: int) -> None:
        spark = sums.sparkSession
        activity = sums.select(
            "store_id", "date", F.round(F.col("_sum"), CENTS).alias(rfm_ops.EXACT)
        ).where(F.col(rfm_ops.EXACT).isNotNull())
        path = self.version(batch_id)
        activity.write.mode("overwrite").parquet(path)
        written = spark.read.schema(activity.schema).parquet(path)
        write_parquet(rfm_ops.rfm_from_activity(written, "store_id"), f"{self.state_dir}/rfm")
        spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("append").parquet(
            f"{self.state_dir}/versions"
        )


def start_store_rfm(
    spark: SparkSession, source: str, state_dir: str, checkpoint: str, available_now: bool = True, files_per_batch: int | None = None
) -> StreamingQuery:
    """Keep the store RFM table at ``<state_dir>/rfm`` up to date as the
    sales feed streams in. Activity counts rows with a store, a parsable
    date and an amount that is neither NULL nor NaN, repeats and
    restatements as they stand."""
    feed = sales_feed_stream(spark, source, files_per_batch).select(
        "store_id", parse_day_first("week_date").alias("date"), "weekly_sales"
    )
    complete = feed.where(
        F.col("store_id").isNotNull() & F.col("date").isNotNull() & is_present_amount("weekly_sales")
    )
    sums = complete.groupBy("store_id", "date").agg(F.sum(to_exact("weekly_sales")).alias("_sum"))
    writer = (
        sums.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(StoreRfmPublisher(state_dir))
    )
    return _start(writer, available_now)


def published_store_rfm(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(f"{state_dir.rstrip('/')}/rfm")


# NaN does not survive the pandas-to-Arrow hand-over (it becomes NULL), so
# the state emits integer cents and a NaN flag, and Spark builds the DOUBLE.
WEEKLY_EMIT_SCHEMA = "date date, store_type string, cents long, any_nan boolean, n_rows long"
WEEKLY_STATE_SCHEMA = "micros string, nan boolean, amounts long, n long, closes long"
MICROS_PER_CENT = 10_000


def _cents_of(micros: int) -> int:
    """Round integer micro-units half away from zero to whole cents."""
    cents = (abs(micros) + MICROS_PER_CENT // 2) // MICROS_PER_CENT
    return cents if micros >= 0 else -cents


def weekly_totals_state(key, batches, state):
    """Per (week date, store type): accumulate counted rows until the
    stream's clock passes the week's closing time, then emit the week once.

    Amounts arrive as exact integer micro-units; each batch is summed with
    numpy and added to an arbitrary-precision total kept in the state.
    """
    import pandas as pd

    date, store_type = key
    if state.hasTimedOut:
        micros, nan, amounts, n, _ = state.get
        cents = _cents_of(int(micros)) if amounts and not nan else None
        state.remove()
        yield pd.DataFrame(
            {
                "date": [date],
                "store_type": [store_type],
                "cents": pd.array([cents], dtype="Int64"),
                "any_nan": [bool(nan)],
                "n_rows": [n],
            }
        )
        return
    micros, nan, amounts, n, closes = state.get if state.exists else ("0", False, 0, 0, None)
    micros = int(micros)
    for pdf in batches:
        present = pdf["micros"].notna()
        micros += int(pdf.loc[present, "micros"].astype("int64").sum())
        nan = nan or bool(pdf["is_nan"].any())
        amounts += int((present | pdf["is_nan"]).sum())
        n += len(pdf)
        closes = int(pdf["closes_ms"].iloc[0])
    state.update((str(micros), nan, amounts, n, closes))
    state.setTimeoutTimestamp(closes)
    return
    yield


def start_weekly_type_totals(
    spark: SparkSession,
    source: str,
    stores: DataFrame,
    sink: str,
    checkpoint: str,
    lateness_days: int = 28,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Weekly sales totals per store type, each week emitted once it closes.

    Rows join the store list on store_id (a store listed twice counts twice;
    stores without a row are dropped). A row counts only when loaded_at is at
    most ``lateness_days`` after midnight UTC at the start of its week date,
    and that instant is when the week closes.

    The stream's clock is its arrival time: the watermark is on loaded_at,
    not on the week date, so a row carrying a wrong future date cannot move
    the clock ahead and make on-time rows of other weeks look late. Each
    (week, type) group keeps its running total in checkpointed state and is
    emitted, once, when the watermark passes its closing time; a later row
    for a closed week is older than the watermark and is dropped. Rows the
    job discards anyway (no store, no parsable date) do not move the clock:
    Spark evaluates those filters before the watermark. The store list is a
    static table joined to every micro-batch.
    """
    feed = sales_feed_stream(spark, source, files_per_batch).withWatermark("loaded_at", "0 seconds")
    typed = feed.select(
        "store_id", parse_day_first("week_date").alias("date"), "weekly_sales", "loaded_at"
    ).withColumn("closes", midnight_utc("date") + F.expr(f"INTERVAL {lateness_days} DAYS"))
    on_time = typed.where(F.col("date").isNotNull() & (F.col("loaded_at") <= F.col("closes")))
    joined = on_time.join(stores.select("store_id", "store_type"), "store_id", "inner")
    rows = joined.select(
        "date",
        "store_type",
        (to_exact("weekly_sales") * F.lit(1_000_000)).cast("long").alias("micros"),
        is_nan("weekly_sales").alias("is_nan"),
        (F.unix_micros("closes") / 1000).cast("long").alias("closes_ms"),
        "loaded_at",
    )
    closed = rows.groupBy("date", "store_type").applyInPandasWithState(
        weekly_totals_state,
        WEEKLY_EMIT_SCHEMA,
        WEEKLY_STATE_SCHEMA,
        "append",
        "EventTimeTimeout",
    )
    totals = closed.select(
        "date",
        "store_type",
        F.when(F.col("any_nan"), F.lit(float("nan")))
        .otherwise(F.col("cents") / F.lit(100.0))
        .alias("weekly_sales_sum"),
        "n_rows",
    )
    writer = (
        totals.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .option("path", sink)
    )
    return _start(writer, available_now)


class LandingBatchWriter:
    """foreachBatch sink of the CSV landing stream: loaded rows to
    ``<table>/batch=<id>``, damaged lines to ``<quarantine>/batch=<id>``.
    Writing by batch id makes a replayed batch replace its own output."""

    def __init__(self, table: str, quarantine: str):
        self.table = table.rstrip("/")
        self.quarantine = quarantine.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        text = F.regexp_replace("line", "\r$", "")
        judged = batch.select("file_name", "line", text.alias("text"), F.split(text, ",", -1).alias("fields")).withColumn("reason", damage("sales"))
        judged.select(*typed_fields(F.col("fields"), SALES_COLUMNS), "file_name").write.mode("overwrite").parquet(f"{self.table}/batch={batch_id}")
        damaged = judged.where("reason is not null").select("file_name", "line", "reason")
        damaged.write.mode("overwrite").parquet(f"{self.quarantine}/batch={batch_id}")


def start_csv_landing(
    spark: SparkSession,
    landing: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Watch ``landing`` for sales CSV files and load each exactly once, to the
    same rows as :func:`storepulse.sources.landed.load_sales`. Lines with a wrong
    field count or a bad value also go, as they are, to the quarantine table."""
    reader = spark.readStream.schema("line string").options(header="true", sep=WHOLE_LINE, quote="", pathGlobFilter=SALES_FILES)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.csv(landing).withColumn("file_name", F.col("_metadata.file_path"))
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        LandingBatchWriter(table, quarantine)
    )
    return _start(writer, available_now)


def read_landed_table(spark: SparkSession, table: str) -> DataFrame:
    """The loaded rows of every processed batch."""
    return spark.read.parquet(table).select(*[n for n, _ in SALES_COLUMNS])


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """The damaged lines of every processed batch: file_name, line, reason."""
    return spark.read.schema("file_name string, line string, reason string, batch int").parquet(quarantine)
