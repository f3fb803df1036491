"""Properties of the RFM operator on generated rows: the one-pass table
equals the separate recency, frequency and monetary tables joined; the
least recency is 0; frequency sums to the activity row count; repartitioning
or shifting every date by the same number of days changes nothing. Plan
checks: building the RFM plan runs no Spark job and uses no Python UDF."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storepulse.operators import rfm
from storepulse.plans import retail

ROW = st.tuples(
    st.one_of(st.none(), st.integers(1, 6)),
    st.one_of(st.none(), st.dates(dt.date(2021, 1, 1), dt.date(2021, 3, 31))),
    st.one_of(st.none(), st.just(float("nan")), st.floats(-500, 5000, allow_nan=False).map(lambda x: round(x, 3))),
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows):
    return spark.createDataFrame(rows, "store_id long, date date, weekly_sales double")


@SETTINGS
@given(rows=st.lists(ROW, max_size=40))
def test_one_pass_equals_joined_measures(spark, rows):
    df = _frame(spark, rows)
    table = {tuple(r) for r in rfm.rfm(df, "store_id").collect()}
    act = rfm.activity_exact(df, "store_id")
    rec = rfm.recency_detail(rfm.exact_to_double(act), "store_id").select("store_id", "recency").distinct()
    freq = act.groupBy("store_id").agg(F.count(F.lit(1)).alias("frequency"))
    mon = act.groupBy("store_id").agg(F.round(F.sum(rfm.EXACT), 2).cast("double").alias("monetary"))
    joined = {tuple(r) for r in rec.join(freq, "store_id").join(mon, "store_id").collect()}
    assert table == joined
    if table:
        assert min(r[1] for r in table) == 0
        assert sum(r[2] for r in table) == act.count()


@SETTINGS
@given(rows=st.lists(ROW, min_size=1, max_size=40), shift=st.integers(-400, 400), parts=st.integers(1, 7))
def test_invariant_to_partitioning_and_date_shift(spark, rows, shift, parts):
    df = _frame(spark, rows)
    base = {tuple(r) for r in rfm.rfm(df, "store_id").collect()}
    moved = df.repartition(parts).withColumn("date", F.date_add("date", shift))
    assert {tuple(r) for r in rfm.rfm(moved, "store_id").collect()} == base


def test_building_the_plan_runs_no_job(spark, data_root):
    from storepulse.operators import joins
    from storepulse.sources.tables import read_features, read_sales, read_stores, typed_features, typed_sales

    d = f"{data_root}/sf0.001"
    # Reading a Parquet table reads its footer; the plans built on it must not run anything.
    f, s, st_ = typed_features(read_features(spark, d)), typed_sales(read_sales(spark, d)), read_stores(spark, d)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("plan-only", "building plans")
    rfm.rfm_from_activity(rfm.wide_store_activity(f, s, st_), "store_id")
    rfm.rfm(joins.retail_wide(f, s, st_), "store_id")
    assert tracker.getJobIdsForGroup("plan-only") == []
    spark.sparkContext.setJobGroup("other", "after")


def test_batch_plans_use_no_python_udf(spark, data_root):
    d = f"{data_root}/sf0.001"
    for job in (retail.rfm_stores, retail.retail_wide, retail.sales_by_date_type, retail.sales_latest_version):
        plan = job(spark, d)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
