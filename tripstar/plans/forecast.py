"""Forecast of daily flight and hotel booking volume.

The series count distinct bookings per departure or check-in day, whether or
not the calendar dimension reaches that far.  One regression per kind learns a
linear trend, day-of-week and month-of-year effects from the history (MLlib
linear regression, fitted distributedly), and predicts the days after its
last day.  Days inside the history without bookings count as zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.functions.dates import month_start
from tripstar.operators.dedup import distinct_flights, distinct_stays

KINDS = ("flight", "hotel")


def bookings_by_date(flights: DataFrame, stays: DataFrame) -> DataFrame:
    """``kind, day, bookings``: distinct bookings per date, undated ones left out."""
    dated = (distinct_flights(flights, ["departure_date"])
             .select(F.lit("flight").alias("kind"), F.col("departure_date").alias("day"))
             .unionByName(distinct_stays(stays, ["check_in_date"])
                          .select(F.lit("hotel").alias("kind"), F.col("check_in_date").alias("day"))))
    return (dated.where(F.col("day").isNotNull())
            .groupBy("kind", "day").agg(F.count(F.lit(1)).alias("bookings")))


def daily_series(volume: DataFrame, history_end: dt.date | None = None,
                 min_share: float = 0.2) -> DataFrame:
    """``kind, day, bookings`` for every day of each kind's history (missing days are 0).

    The history runs from the first to the last month that is not thin: one
    with at least ``min_share`` of a typical month's bookings.  A month that
    has only begun to fill and mistyped years far off are thin, so they do not
    stretch it.  What is typical is the mean, over all bookings, of the count
    of their own month, which many thin months hardly move.  Bookings after
    ``history_end``, if given, are left out.
    """
    if history_end is not None:
        volume = volume.where(F.col("day") <= F.lit(history_end))
    months = volume.groupBy("kind", month_start("day").alias("month")).agg(
        F.sum("bookings").cast("double").alias("n"), F.min("day").alias("first"),
        F.max("day").alias("last"))
    typical = months.groupBy("kind").agg(
        (F.sum(F.col("n") * F.col("n")) / F.sum("n")).alias("typical"))
    spans = (months.join(typical, "kind").where(F.col("n") >= min_share * F.col("typical"))
             .groupBy("kind").agg(F.min("first").alias("first"), F.max("last").alias("last")))
    grid = spans.select("kind", F.explode(F.sequence("first", "last")).alias("day"))
    return (grid.join(volume, ["kind", "day"], "left")
            .select("kind", "day", F.coalesce("bookings", F.lit(0)).cast("double")
                    .alias("bookings")))


def _features(df: DataFrame, origin) -> DataFrame:
    return df.withColumns({
        "t": F.datediff("day", F.lit(origin)).cast("double"),
        "dow": (F.dayofweek("day") - 1).cast("double"),
        "moy": (F.month("day") - 1).cast("double"),
    })


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        OneHotEncoder(inputCols=["dow", "moy"], outputCols=["dow_v", "moy_v"], dropLast=True),
        VectorAssembler(inputCols=["t", "dow_v", "moy_v"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="bookings", regParam=0.01,
                         elasticNetParam=0.0),
    ])


def fit_and_forecast(series: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Per kind: fit on the series, predict ``horizon_days`` after its end.

    Returns ``kind, day, forecast_bookings`` (never below zero).
    """
    out = None
    for kind in KINDS:
        history = series.where(F.col("kind") == kind)
        bounds = history.agg(F.min("day"), F.max("day")).first()
        if bounds[0] is None:
            continue
        origin, last = bounds
        model = _pipeline().fit(_features(history, origin))
        future = series.sparkSession.range(1, horizon_days + 1).select(
            F.lit(kind).alias("kind"), F.date_add(F.lit(last), F.col("id").cast("int")).alias("day"))
        predicted = model.transform(_features(future, origin)).select(
            "kind", "day", F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_bookings"))
        out = predicted if out is None else out.unionByName(predicted)
    if out is None:
        return series.sparkSession.createDataFrame([], "kind string, day date, forecast_bookings double")
    return out
