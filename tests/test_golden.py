"""The marts and reports on the hand-made fixture, value by value."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.golden import golden_tables
from tripstar.functions.keys import surrogate_key
from tripstar.plans import reports
from tripstar.plans.warehouse import StarSchema

D = dt.date
AS_OF = dt.datetime(2024, 2, 1, 17, 30)


@pytest.fixture(scope="module")
def star(spark):
    return StarSchema(golden_tables(spark), AS_OF)


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()),
                  key=lambda r: tuple((v is None, v if v is not None else 0) for v in r))


def test_surrogate_key_vectors(spark):
    row = spark.range(1).select(
        surrogate_key(F.lit(1)).alias("one"),
        surrogate_key(F.lit(1), F.lit(None).cast("int"), F.lit(7)).alias("three")).first()
    assert row["one"] == "c4ca4238a0b923820dcc509a6f75849b"
    assert row["three"] == "d75652e7e7d16c31edd583ab1abeb7f4"


def test_audit_columns_are_jakarta_wall_time(star):
    row = star.dim_hotel.select("created_at", "updated_at").first()
    assert row["created_at"] == row["updated_at"] == dt.datetime(2024, 2, 2, 0, 30)


def test_fact_hotel_bookings(star):
    got = _rows(star.fact_hotel_bookings, "trip_id", "checkin_date_id", "checkout_date_id",
                "num_nights", "total_price")
    assert got == [
        (1, D(2024, 1, 5), D(2024, 1, 8), 3, 300),
        (2, D(2024, 1, 5), D(2024, 1, 6), 1, 200),
        (3, D(2024, 1, 5), D(2024, 1, 5), 0, 0),
        (4, D(2024, 1, 30), None, None, None),
        (5, D(2024, 1, 10), D(2024, 1, 9), -1, -60),
        (6, None, D(2024, 1, 2), None, None),
        (7, D(2024, 1, 10), D(2024, 1, 12), 2, None),
    ]


def test_fact_flight_bookings(star):
    got = _rows(star.fact_flight_bookings, "trip_id", "seat_number", "departure_airport",
                "arrival_airport", "departure_date")
    assert got == [
        (1, "1A", "Central", "Bay", D(2024, 1, 5)),
        (1, "1B", "Central", "Bay", D(2024, 1, 5)),
        (2, "2A", "Bay", "Central", D(2024, 1, 5)),
        (3, "3C", "Central", None, D(2024, 1, 6)),
        (4, "4D", "Central", "Central", None),
    ]


def test_fact_daily_hotel_bookings(star):
    got = _rows(star.fact_daily_hotel_bookings, "booking_date", "nk_hotel_id", "total_bookings",
                F.round("avg_room_price", 6), "total_revenue", "unique_customers",
                "bookings_with_breakfast")
    assert got == [
        (D(2024, 1, 5), 10, 3, 116.666667, 500, 1, 1),
        (D(2024, 1, 10), 11, 2, 60.0, -60, 1, 1),
        (D(2024, 1, 30), 11, 1, 80.0, None, 1, 1),
        (None, None, 1, 70.0, None, 1, 1),
    ]


def test_fact_daily_flight_bookings(star):
    got = _rows(star.fact_daily_flight_bookings, "booking_date", "airline_id", "total_bookings",
                "total_revenue", F.round("avg_ticket_price", 6), "unique_customers")
    assert got == [
        (D(2024, 1, 5), "c4ca4238a0b923820dcc509a6f75849b", 3, 250, 125.0, 2),
        (D(2024, 1, 6), None, 1, 90, 90.0, 0),
        (None, "c81e728d9d4c2f636f067f89cc14862c", 1, 300, 300.0, 1),
    ]


def test_daily_hotel_avg_price_sorted_with_nulls_last(star):
    report = reports.daily_hotel_avg_price(star.fact_daily_hotel_bookings, star.dim_hotel)
    got = [(r[0], r[1], round(r[2], 6)) for r in report.collect()]
    assert got == [(D(2024, 1, 5), "Harbor Inn", 116.666667),
                   (D(2024, 1, 10), "Hill Lodge", 60.0),
                   (D(2024, 1, 30), "Hill Lodge", 80.0)]


def test_large_nightly_price_does_not_overflow(spark):
    rows = [list(r) for r in golden_tables(spark)["hotel_bookings"].collect()]
    rows[0][5] = 2_000_000_000
    star = StarSchema(golden_tables(spark, {"hotel_bookings": [tuple(r) for r in rows]}), AS_OF)
    total = star.fact_hotel_bookings.where("trip_id = 1").select("total_price").first()[0]
    assert total == 6_000_000_000
