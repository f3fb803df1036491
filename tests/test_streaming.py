"""Streaming jobs on feeds built here (made-up sales rows): ingest survives a
stop and restart without loss or duplicates, and weekly totals apply the
lateness limit on arrival time and close every week exactly once."""

from __future__ import annotations

import datetime as dt

from storepulse.streaming import sales as streams

T = dt.datetime


def _land(spark, folder, name, rows):
    """Write the rows as one Parquet file ``<folder>/<name>.parquet``, the way
    files arrive in a watched folder."""
    staging = folder.parent / f"staging-{name}"
    spark.createDataFrame(rows, streams.SALES_FEED_SCHEMA).coalesce(1).write.parquet(str(staging))
    folder.mkdir(exist_ok=True)
    part = next(staging.glob("part-*.parquet"))
    part.rename(folder / f"{name}.parquet")


def test_ingest_restart_writes_each_row_once(spark, tmp_path):
    feed, sink, ckpt = tmp_path / "feed", str(tmp_path / "sink"), str(tmp_path / "ckpt")
    rows = [(1, 1, "07/01/2022", 10.0, False, T(2022, 1, 8)), (1, 1, "07/01/2022", 10.0, False, T(2022, 1, 8))]
    _land(spark, feed, "a", rows)
    _land(spark, feed, "b", [(2, 3, "5/1/2022", None, None, T(2022, 1, 9))])
    streams.start_sales_ingest(spark, str(feed), sink, ckpt).awaitTermination()
    _land(spark, feed, "c", [(3, 1, "14/01/2022", float("nan"), True, T(2022, 1, 15))])
    streams.start_sales_ingest(spark, str(feed), sink, ckpt).awaitTermination()
    streams.start_sales_ingest(spark, str(feed), sink, ckpt).awaitTermination()
    got = spark.read.parquet(sink).collect()
    assert len(got) == 4
    assert sorted((r.store_id, r.date) for r in got) == [
        (1, dt.date(2022, 1, 7)), (1, dt.date(2022, 1, 7)), (2, None), (3, dt.date(2022, 1, 14))
    ]


def test_weekly_totals_lateness_and_closing(spark, tmp_path):
    feed, sink, ckpt = tmp_path / "feed", str(tmp_path / "sink"), str(tmp_path / "ckpt")
    stores = spark.createDataFrame([(1, "A"), (2, None), (2, "B")], "store_id long, store_type string")
    _land(spark, feed, "a", [
        (1, 1, "07/01/2022", 10.004, False, T(2022, 1, 8)),
        (1, 2, "07/01/2022", 0.004, False, T(2022, 1, 9)),
        (2, 1, "07/01/2022", 5.0, False, T(2022, 1, 9)),
        (9, 1, "07/01/2022", 1.0, False, T(2022, 1, 9)),     # no store-list row: dropped
        (1, 1, "05/03/2022", 1.0, False, T(2022, 1, 10)),    # a wrong future date must not move the clock
    ])
    _land(spark, feed, "b", [
        (1, 3, "07/01/2022", 1.0, False, T(2022, 2, 4)),     # exactly 28 days after the week: counted
        (1, 4, "07/01/2022", 2.0, False, T(2022, 2, 4, 0, 0, 1)),  # one second later: dropped
        (1, 1, "14/01/2022", float("nan"), False, T(2022, 1, 15)),
    ])
    # A later load moves the arrival clock past every week above; its own week stays open.
    _land(spark, feed, "c", [(1, 1, "03/06/2022", 7.0, False, T(2022, 6, 4))])
    streams.start_weekly_type_totals(spark, str(feed), stores, sink, ckpt).awaitTermination()
    got = {(r.date, r.store_type): (r.weekly_sales_sum, r.n_rows) for r in spark.read.parquet(sink).collect()}
    nan_total = got.pop((dt.date(2022, 1, 14), "A"))
    assert nan_total[1] == 1 and nan_total[0] != nan_total[0]
    assert got == {
        (dt.date(2022, 1, 7), "A"): (11.01, 3),
        (dt.date(2022, 1, 7), None): (5.0, 1),
        (dt.date(2022, 1, 7), "B"): (5.0, 1),
        (dt.date(2022, 3, 5), "A"): (1.0, 1),
    }


def test_store_rfm_comes_from_the_checkpoint_alone(spark, tmp_path):
    """Restarted with an empty state folder, the stream still publishes every store."""
    feed, ckpt = tmp_path / "feed", str(tmp_path / "ckpt")
    loaded, nan = T(2022, 1, 30), float("nan")
    _land(spark, feed, "a", [
        (1, 1, "07/01/2022", 10.004, False, loaded), (1, 2, "07/01/2022", 0.004, False, loaded),
        (2, 1, "07/01/2022", 5.0, False, loaded), (2, 1, "07/01/2022", 5.0, False, loaded),  # a repeat counts as it stands
        (None, 1, "07/01/2022", 1.0, False, loaded), (3, 1, "7/1/2022", 1.0, False, loaded),
        (3, 1, "07/01/2022", None, False, loaded), (3, 1, "07/01/2022", nan, False, loaded), (3, 1, None, 1.0, False, loaded),
    ])
    streams.start_store_rfm(spark, str(feed), str(tmp_path / "first"), ckpt).awaitTermination()
    assert sorted(map(tuple, streams.published_store_rfm(spark, str(tmp_path / "first")).collect())) == [(1, 0, 1, 10.01), (2, 0, 1, 10.0)]
    _land(spark, feed, "b", [(1, 1, "14/01/2022", -3.0, False, loaded), (1, 1, "07/01/2022", 1.0, False, loaded)])
    streams.start_store_rfm(spark, str(feed), str(tmp_path / "second"), ckpt).awaitTermination()
    assert sorted(map(tuple, streams.published_store_rfm(spark, str(tmp_path / "second")).collect())) == [(1, 0, 2, 8.01), (2, 7, 1, 10.0)]
