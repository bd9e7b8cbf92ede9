"""Segments and forecasts: determinism, planted structure, held-out accuracy."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tripstar import jobs
from tripstar.plans import forecast
from tripstar.plans.segments import customer_segments
from tripstar.schemas import SCHEMAS
from tripstar.sources.tables import read_table

D = dt.date


def test_forecast_beats_the_history_mean_on_held_out_weeks(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    volume = forecast.bookings_by_date(read_table(spark, folder, "flight_bookings"),
                                       read_table(spark, folder, "hotel_bookings"))
    series = forecast.daily_series(volume).where("kind = 'flight'").cache()
    last = series.agg(F.max("day")).first()[0]
    cutoff = last - dt.timedelta(days=56)
    train = series.where(F.col("day") <= F.lit(cutoff))
    held = series.where((F.col("day") > F.lit(cutoff))
                        & (F.col("day") <= F.lit(cutoff + dt.timedelta(days=28)))).toPandas()
    predicted = forecast.fit_and_forecast(train, horizon_days=28).toPandas()
    merged = held.merge(predicted, on=["kind", "day"])
    assert len(merged) == 28
    model_error = (merged["bookings"] - merged["forecast_bookings"]).abs().mean()
    naive = train.agg(F.avg("bookings")).first()[0]
    naive_error = (merged["bookings"] - naive).abs().mean()
    assert model_error < naive_error


def test_history_ends_before_thin_months_and_mistyped_years(spark):
    days = [(D(2025, m, d), 10) for m in (11, 12) for d in range(1, 31) if d != 15]
    days += [(D(2026, 1, 1), 9), (D(2199, 5, 1), 1), (D(2205, 5, 1), 1)]
    volume = spark.createDataFrame([("flight", *d) for d in days],
                                   "kind string, day date, bookings long")
    series = {r["day"]: r["bookings"] for r in forecast.daily_series(volume).collect()}
    assert (min(series), max(series), len(series)) == (D(2025, 11, 1), D(2025, 12, 30), 60)
    assert series[D(2025, 12, 15)] == 0 and sum(series.values()) == 580
    first = forecast.fit_and_forecast(forecast.daily_series(volume), 3).agg(F.min("day")).first()[0]
    assert first == D(2025, 12, 31)
    early = forecast.daily_series(volume, history_end=D(2025, 12, 10))
    assert early.agg(F.max("day")).first()[0] == D(2025, 12, 10)


def test_forecast_covers_both_kinds_after_the_history(spark, small_dir):
    got = jobs.daily_bookings_forecast(spark, small_dir, horizon_days=7).toPandas()
    assert sorted(got["kind"].unique()) == ["flight", "hotel"]
    assert (got.groupby("kind").size() == 7).all()
    assert (got["forecast_bookings"] >= 0).all()


def test_segments_are_deterministic_and_cover_every_booking_customer(spark, small_dir):
    one = jobs.customer_segments(spark, small_dir).toPandas().sort_values("customer_id")
    two = jobs.customer_segments(spark, small_dir).toPandas().sort_values("customer_id")
    assert one["segment"].tolist() == two["segment"].tolist()
    assert one["customer_id"].is_unique


def test_segments_recover_planted_groups(spark):
    # Made-up customers in three clearly different behaviour groups.
    flights, stays, customers = [], [], []
    trip = 1
    for cid in range(1, 91):
        group = cid % 3
        customers.append((cid, "A", "B", "F", None, "X", None))
        seats = [1, 12, 3][group]
        price = [80, 150, 900][group]
        cls = ["economy", "economy", "first"][group]
        for s in range(seats):
            flights.append((trip, cid, f"F{s}", 1, "A1", 1, 2, "10:00:00", D(2024, 1, 1 + s % 20),
                            "2h", cls, f"{s}A", price + cid % 5))
            trip += 1
        for s in range([0, 0, 6][group]):
            stays.append((trip, cid, 1, D(2024, 2, 1 + s), D(2024, 2, 4 + s), 400, True))
            trip += 1
    got = customer_segments(
        spark.createDataFrame(flights, SCHEMAS["flight_bookings"]),
        spark.createDataFrame(stays, SCHEMAS["hotel_bookings"]),
        spark.createDataFrame(customers, SCHEMAS["customers"]), k=3, seed=1).toPandas()
    got["group"] = got["customer_id"] % 3
    assert (got.groupby("group")["segment"].nunique() == 1).all()
    assert got.groupby("group")["segment"].first().nunique() == 3


def test_null_profile_of_an_empty_table_has_no_share(spark):
    from tripstar.plans.profiling import raw_null_profile
    rows = raw_null_profile({"empty": spark.createDataFrame([], "a long, b string")}).collect()
    assert [(r["row_count"], r["null_count"], r["null_share"]) for r in rows] == [(0, 0, None)] * 2


def test_segments_are_fitted_on_stored_features(spark, small_dir):
    from tripstar import jobs
    files = jobs.customer_segments(spark, small_dir).inputFiles()
    assert any("customer-features" in name for name in files)
