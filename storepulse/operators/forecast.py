"""Weekly sales forecasts per store and department.

A series' sales are its level times the season of the calendar week, which all
series share. A linear regression then learns, on weeks that lie after everything
the levels were taken from, how far to trust the series' recent weeks and last
year's amount, and what a holiday adds that the season doesn't hold.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["store_id", "dept"]
WEEKS_AHEAD = 13
SIGNALS = ["recent", "last_year", "holiday"]
LARGEST_RATIO = 3.0  # a single odd week counts no more than this


def past_sales_features(amounts: DataFrame, conditions: DataFrame, stores: DataFrame) -> DataFrame:
    """Each amount of ``amounts`` (store_id, dept, date, weekly_sales, is_holiday;
    one row per key) with what was known before it and the store's conditions.

    Windows go by date, not by row, so a missing week shifts nothing. A series
    has at most one row per date, which bounds what a task holds of it.
    """
    days = Window.partitionBy(*SERIES).orderBy(F.unix_date("date"))

    def earlier(first: int, last: int) -> Column:
        return F.avg("weekly_sales").over(days.rangeBetween(-first, -last))

    markdowns = [F.col(f"markdown{i}") for i in range(1, 6)]
    has_markdown = reduce(Column.__or__, [m.isNotNull() for m in markdowns])
    total = reduce(Column.__add__, [F.coalesce(m, F.lit(0.0)) for m in markdowns])
    measures = ["temperature", "fuel_price", "cpi", "unemployment"]
    known = conditions.select("store_id", "date", *measures, F.when(has_markdown, total).alias("markdown_total"))
    past = amounts.select(
        *SERIES, "date", "weekly_sales", "is_holiday",
        earlier(7, 7).alias("sales_1w"), earlier(364, 364).alias("sales_52w"),
        earlier(28, 1).alias("mean_4w"), earlier(91, 1).alias("mean_13w"),
    )
    return (
        past.join(known, ["store_id", "date"], "left")
        .join(stores.select("store_id", "store_type", "size_sqft"), "store_id", "left")
        .select(*past.columns, *measures, "markdown_total", "store_type", "size_sqft")
    )


def by_series(amounts: DataFrame) -> DataFrame:
    """One row per series with its ``amounts``, a map from date to amount. All that
    a forecast needs of a series is worked out within its row, so the amounts are
    shuffled once, however many forecasts are made."""
    dated = F.collect_list(F.struct("date", "weekly_sales"))
    return amounts.groupBy(*SERIES).agg(F.map_from_entries(dated).alias("amounts"))


def _median(values: Column) -> Column:
    ordered, n = F.sort_array(values), F.size(values)
    return F.get(ordered, ((n - 1) / 2).cast("int")) * 0.5 + F.get(ordered, (n / 2).cast("int")) * 0.5


def seasons(past: DataFrame) -> Column:
    """The usual share of a series' level by week of the year, as an array; 1 for
    weeks without any. ``past`` holds each series' entries of date and amount.
    Medians over all series are sketched, as their groups are large."""
    levelled = past.withColumn("typical", _median(F.col("past.value"))).where("typical > 0")
    ratios = levelled.select("typical", F.inline("past").alias("date", "weekly_sales"))
    ratio = F.percentile_approx(F.col("weekly_sales") / F.col("typical"), 0.5, 10_000)
    found = ratios.groupBy(F.weekofyear("date").alias("week")).agg(ratio.alias("season")).where("season > 0")
    of_week = {r.week: r.season for r in found.collect()}  # at most 53 rows
    return F.array(*[F.lit(of_week.get(week, 1.0)) for week in range(54)])


def _ratio(value: Column, level: Column) -> Column:
    ratio = F.when(level > 0, value / level)
    return F.coalesce(F.least(F.greatest(ratio, F.lit(0.0)), F.lit(LARGEST_RATIO)), F.lit(1.0))


def _coming_weeks(origin: dt.date) -> Column:
    """The 13 weeks after ``origin`` with a series' ``amount`` of each, and that of
    364 days earlier, ``year_ago``; null where there is none."""
    dates = [origin + dt.timedelta(7 * i) for i in range(1, WEEKS_AHEAD + 1)]
    amount = F.col("amounts")
    return F.inline(F.array(*[
        F.struct(F.lit(d).alias("date"), amount[F.lit(d)].alias("amount"), amount[F.lit(d - dt.timedelta(364))].alias("year_ago"))
        for d in dates
    ]))


def signals(series: DataFrame, conditions: DataFrame, origin: dt.date) -> DataFrame:
    """A row per series and week of the 13 after ``origin``, with its expected
    sales (``level`` and ``season``) and the regression's inputs: the mean of the
    last 13 weeks and last year's amount as ratios to the level (1 without any),
    and whether it is a holiday. These come only from amounts up to ``origin``, and
    the store's conditions of the week itself. ``amount`` is what the week sold."""
    past = series.withColumn("past", F.filter(F.map_entries("amounts"), lambda w: w["key"] <= F.lit(origin))).where(F.size("past") > 0)
    season = seasons(past)

    def season_of(date: Column) -> Column:
        return F.get(season, F.weekofyear(date))

    since = F.lit(origin - dt.timedelta(7 * WEEKS_AHEAD))
    plain = F.transform("past", lambda w: F.struct(w["key"].alias("date"), (w["value"] / season_of(w["key"])).alias("amount")))
    latest = F.filter("plain", lambda w: w["date"] > since)
    total = F.aggregate(latest, F.lit(0.0), lambda done, w: done + w["amount"])
    levels = past.withColumn("plain", plain).select(
        *SERIES, "amounts", _median(F.col("plain.amount")).alias("level"), F.try_divide(total, F.size(latest)).alias("recent")
    )
    rows = levels.select(*SERIES, "level", _ratio(F.col("recent"), F.col("level")).alias("recent"), _coming_weeks(origin))
    year_ago = F.col("year_ago") / season_of(F.date_sub("date", 364))
    rows = rows.withColumns({"season": season_of(F.col("date")), "last_year": _ratio(year_ago, F.col("level"))}).drop("year_ago")
    holidays = conditions.select("store_id", "date", F.col("is_holiday").cast("double").alias("holiday"))
    return rows.join(holidays, ["store_id", "date"], "left").fillna(0.0, "holiday")


def _vectors(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=SIGNALS, outputCol="signals").transform(rows)


def fit(series: DataFrame, conditions: DataFrame, latest: dt.date) -> LinearRegressionModel:
    """The regression, learnt from the amounts up to ``latest``: it forecasts the
    last 13 weeks and the same weeks a year before, each from what came earlier.
    Huber's loss keeps single odd weeks from deciding. With no week to learn from
    the model forecasts level times season."""
    tests = [signals(series, conditions, latest - dt.timedelta(days)) for days in (91, 455)]
    rows = reduce(DataFrame.unionByName, tests).where("level > 0 and amount is not null")
    known = rows.withColumn("ratio", _ratio(F.col("amount") / F.col("season"), F.col("level")))
    examples = _vectors(known).select("signals", "ratio").persist()
    try:
        if examples.isEmpty():
            examples = _vectors(series.sparkSession.createDataFrame([(1.0, 1.0, 0.0, 1.0)], [*SIGNALS, "ratio"]))
        return LinearRegression(featuresCol="signals", labelCol="ratio", predictionCol="ratio_forecast", loss="huber", regParam=0.001).fit(examples)
    finally:
        examples.unpersist()


def predict(model: LinearRegressionModel, rows: DataFrame) -> DataFrame:
    """store_id, dept, date and ``forecast`` for the rows of :func:`signals`. A
    series whose level isn't above zero is expected to stay at it."""
    ratio = F.least(F.greatest("ratio_forecast", F.lit(0.0)), F.lit(LARGEST_RATIO))
    forecast = F.when(F.col("level") > 0, F.col("level") * F.col("season") * ratio).otherwise(F.col("level"))
    return model.transform(_vectors(rows)).select(*SERIES, "date", forecast.alias("forecast"))


def forecast_errors(forecasts: DataFrame, series: DataFrame, origin: dt.date) -> DataFrame:
    """One row for the ``forecasts`` made at ``origin``: the weeks that have an
    amount now and 364 days earlier, and the sums of absolute errors of the
    forecast and of repeating last year's amount."""
    both = series.select(*SERIES, _coming_weeks(origin)).where("amount is not null and year_ago is not null")
    return forecasts.join(both, [*SERIES, "date"]).agg(
        F.count(F.lit(1)).alias("n_weeks"),
        F.sum(F.abs(F.col("amount") - F.col("forecast"))).alias("forecast_error"),
        F.sum(F.abs(F.col("amount") - F.col("year_ago"))).alias("year_ago_error"),
    )
