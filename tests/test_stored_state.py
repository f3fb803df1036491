"""Daily refreshes, join counts with null keys, and tables that can't be read."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storepulse.operators import feed, joins, versions
from storepulse.plans import retail
from storepulse.plans.current import StoreRfmRefresh
from storepulse.storage import read_if_written, shared_root
from tests.compare import rows_of

SALES = "store_id long, dept int, week_date string, weekly_sales double, is_holiday boolean, loaded_at timestamp"


def test_daily_refresh_with_a_repeated_run(spark, tmp_path):
    def day(d, h=1):
        return dt.datetime(2021, 1, d, h)

    rows = [
        (1, 1, "01/01/2021", 10.0, False, day(2)), (1, 2, "01/01/2021", 5.0, False, day(2)), (2, 1, "01/01/2021", 7.0, False, day(3)),
        (1, 1, "01/01/2021", 12.0, False, day(4)), (1, 1, "08/01/2021", 3.0, False, day(9)), (2, 1, "08/01/2021", 4.0, False, day(9, 5)),
    ]
    sales = spark.createDataFrame(rows, SALES)
    sales.write.parquet(str(tmp_path / "dept_weekly_sales.parquet"))
    state = str(tmp_path / "state")
    for end in (3, 4, 5, 5, 6, 7, 8, 9, 10):
        StoreRfmRefresh(spark, state).run(sales, day(end, 0))
    assert sorted(rows_of(StoreRfmRefresh(spark, state).rfm())) == sorted(rows_of(retail.rfm_current_stores(spark, str(tmp_path))))


def test_only_a_missing_table_counts_as_absent(spark, tmp_path):
    assert read_if_written(spark, str(tmp_path / "none")) is None
    (tmp_path / "started" / "_temporary").mkdir(parents=True)
    assert read_if_written(spark, str(tmp_path / "started")) is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_bytes(b"no parquet at all")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        read_if_written(spark, str(tmp_path / "broken"))


def test_join_counts_when_every_row_with_a_key_matches(spark):
    fact = "store_id long, date date, is_holiday boolean"
    day = dt.date(2021, 1, 1)
    features = spark.createDataFrame([(1, day, False), (None, day, False)], fact)
    sales = spark.createDataFrame([(1, day, False), (1, None, False), (1, day, None)], fact)
    stores = spark.createDataFrame([(1,), (None,)], "store_id long")
    rows = {r.join_name: r.total for r in joins.join_coverage(features, sales, stores).collect()}
    facts = features.join(sales, ["store_id", "date", "is_holiday"], "full")
    assert rows == {"features_sales": facts.count(), "facts_stores": facts.join(stores, "store_id", "full").count()}


def test_checked_rows_land_in_one_table_each(spark, tmp_path):
    rows = spark.createDataFrame([(1, None), (2, "bad_date"), (2, "bad_date")], "id int, reject_reason string")
    assert sorted(rows_of(feed.write_checked(rows, str(tmp_path / "out"))), key=str) == sorted(rows_of(rows), key=str)
    assert spark.read.parquet(str(tmp_path / "out" / "clean")).columns == ["id"]
    assert spark.read.parquet(str(tmp_path / "out" / "quarantine")).where(F.col("reject_reason").isNull()).count() == 0
    assert shared_root(spark)


HISTORY = "store_id long, dept int, date date, weekly_sales double, valid_from timestamp, valid_to timestamp, is_current boolean"


def test_merge_history_changes_only_touched_keys(spark):
    week, nan = dt.date(2021, 1, 1), float("nan")
    t1, t2, t3, t4 = (dt.datetime(2021, 1, d) for d in (2, 3, 4, 5))
    untouched = [
        (2, 1, week, 5.0, t1, t2, False), (2, 1, week, 5.0, t1, t2, False),  # a repeated version
        (2, 2, week, 6.0, t1, t3, False),                                    # closed without a successor
        (None, 1, week, 7.0, t1, None, True), (None, 1, week, 7.5, t1, None, True),
    ]
    stored = [
        (1, 1, week, 1.0, None, t1, False), (1, 1, week, 2.0, t1, t3, False), (1, 1, week, 9.0, t3, None, True),
        (1, 2, week, None, t1, None, True), (1, 3, week, 4.0, t1, None, True),
    ]
    batch = [
        (1, 1, week, 3.0, None), (1, 1, week, None, t2), (1, 1, week, 8.0, t3), (1, 1, week, nan, t4), (1, 1, week, 1.0, t4),
        (1, 2, week, 4.0, t1), (1, 3, week, nan, t1), (3, 1, week, None, None), (3, 1, week, None, None),
    ]
    want = untouched + [
        (1, 1, week, 3.0, None, t1, False), (1, 1, week, 2.0, t1, t2, False), (1, 1, week, None, t2, t3, False),
        (1, 1, week, 9.0, t3, t4, False), (1, 1, week, nan, t4, None, True),
        (1, 2, week, 4.0, t1, None, True), (1, 3, week, nan, t1, None, True), (3, 1, week, None, None, None, True),
    ]
    typed = spark.createDataFrame(batch, "store_id long, dept int, date date, weekly_sales double, loaded_at timestamp")
    once = versions.merge_history(spark.createDataFrame(untouched + stored, HISTORY), typed)
    assert sorted(map(str, once.collect())) == sorted(map(str, spark.createDataFrame(want, HISTORY).collect()))
    assert sorted(map(str, versions.merge_history(once, typed).collect())) == sorted(map(str, once.collect()))


def test_merge_history_reads_history_and_batch_once(spark, tmp_path):
    spark.createDataFrame([], HISTORY).write.parquet(str(tmp_path / "history"))
    spark.createDataFrame([], SALES).write.parquet(str(tmp_path / "batch"))
    read = spark.read.parquet
    merged = versions.merge_history(read(str(tmp_path / "history")), feed.versioned_sales(read(str(tmp_path / "batch"))))
    assert merged._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 2
