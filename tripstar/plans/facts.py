"""Fact tables: one row per booking, and daily roll-ups.

Per-booking facts keep every distinct booking row and resolve references with
left joins, so an unknown customer or an off-calendar date leaves NULL in the
fact instead of dropping the booking.  Daily facts read the deduplicated
bookings directly and group on the dimension-side values (calendar-matched
date, matched airline or hotel), so unmatched values fall into the NULL
group.

Plan shape: one shuffle to deduplicate the projected bookings, broadcast
joins to the calendar and small dimensions, and a partial/final hash
aggregate for the daily facts.  Distinct customer counts add one shuffle of
already pre-aggregated (day, key, customer) rows.  Bookings known to be distinct
move once for both, as narrow rows by day and key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.functions.audit import with_audit_columns
from tripstar.functions.dates import stay_nights, stay_total_price
from tripstar.functions.keys import surrogate_key
from tripstar.operators.dedup import FLIGHT_KEY, HOTEL_KEY, distinct_flights, distinct_stays
from tripstar.operators.joins import calendar_lookup, lookup, lookup_surrogate

AsOf = dt.datetime | str | None


def _flights(bookings: DataFrame, deduplicated: bool, columns=None) -> DataFrame:
    if deduplicated:
        return bookings if columns is None else bookings.select(*FLIGHT_KEY, *columns)
    return distinct_flights(bookings, columns)


def _stays(bookings: DataFrame, deduplicated: bool, columns=None) -> DataFrame:
    if deduplicated:
        return bookings if columns is None else bookings.select(*HOTEL_KEY, *columns)
    return distinct_stays(bookings, columns)


def _surrogate(rows: DataFrame, dim: DataFrame, entity: str, write) -> DataFrame:
    """Add the surrogate key of a dimension that grows with the business."""
    if write is None:
        return lookup(rows, dim, f"{entity}_id", f"nk_{entity}_id", {f"sk_{entity}_id": f"sk_{entity}_id"})
    return lookup_surrogate(rows, dim, f"{entity}_id", f"nk_{entity}_id", f"sk_{entity}_id", write)


def fact_flight_bookings(bookings: DataFrame, dim_customers: DataFrame,
                         dim_airlines: DataFrame, dim_aircrafts: DataFrame,
                         dim_airports: DataFrame, dim_date: DataFrame,
                         as_of: AsOf = None, deduplicated: bool = False,
                         write=None) -> DataFrame:
    """One row per distinct seat booking, resolved against the dimensions.

    With ``deduplicated`` the bookings are known to be distinct already (a
    staging table) and the plan has no shuffle at all while customers are few.
    With ``write``, which stores a frame under a name, it has none for any number.
    """
    rows = _flights(bookings, deduplicated)
    rows = _surrogate(rows, dim_customers, "customer", write)
    rows = lookup(rows, dim_airlines, "airline_id", "nk_airline_id",
                  {"sk_airline_id": "sk_airline_id"})
    rows = lookup(rows, dim_aircrafts, "aircraft_id", "nk_aircraft_id",
                  {"sk_aircraft_id": "sk_aircraft_id"})
    rows = lookup(rows, dim_airports, "airport_src", "nk_airport_id",
                  {"departure_airport": "airport_name"})
    rows = lookup(rows, dim_airports, "airport_dst", "nk_airport_id",
                  {"arrival_airport": "airport_name"})
    rows = calendar_lookup(rows, dim_date, "departure_date", "calendar_departure_date")
    out = rows.select(
        surrogate_key("trip_id", "flight_number", "seat_number").alias("sk_flight_booking_id"),
        "trip_id", "flight_number", "seat_number", "sk_customer_id", "sk_airline_id",
        "sk_aircraft_id", "departure_airport", "arrival_airport",
        F.col("calendar_departure_date").alias("departure_date"),
        "departure_time", "flight_duration", "travel_class",
        F.col("price").alias("ticket_price"),
    )
    return with_audit_columns(out, as_of)


def fact_hotel_bookings(bookings: DataFrame, dim_customers: DataFrame, dim_hotel: DataFrame,
                        dim_date: DataFrame, as_of: AsOf = None,
                        deduplicated: bool = False, write=None) -> DataFrame:
    """One row per distinct stay with calendar-matched dates, nights and total."""
    rows = _stays(bookings, deduplicated)
    rows = _surrogate(rows, dim_customers, "customer", write)
    rows = _surrogate(rows, dim_hotel, "hotel", write)
    rows = calendar_lookup(rows, dim_date, "check_in_date", "checkin_date_id")
    rows = calendar_lookup(rows, dim_date, "check_out_date", "checkout_date_id")
    nights = stay_nights("checkin_date_id", "checkout_date_id")
    out = rows.select(
        surrogate_key("trip_id", "customer_id", "hotel_id").alias("sk_hotel_booking_id"),
        "trip_id", "sk_customer_id", "sk_hotel_id", "checkin_date_id", "checkout_date_id",
        F.col("price").alias("room_price"),
        nights.alias("num_nights"),
        stay_total_price("price", nights).alias("total_price"),
        "breakfast_included",
    )
    return with_audit_columns(out, as_of)


def daily_flight_rows(bookings: DataFrame, dim_airlines: DataFrame,
                      dim_date: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Distinct seats with their calendar day and matched airline."""
    rows = _flights(bookings, deduplicated, ["customer_id", "airline_id", "departure_date", "price"])
    rows = calendar_lookup(rows, dim_date, "departure_date", "booking_date")
    return lookup(rows, dim_airlines, "airline_id", "nk_airline_id",
                  {"matched_airline_id": "nk_airline_id"})


def aggregate_daily_flights(rows: DataFrame) -> DataFrame:
    """Seats, revenue, mean price and distinct customers per day and airline.

    Groups by the short natural key; its surrogate key is computed from the result.
    """
    airline = F.when(F.col("matched_airline_id").isNotNull(), surrogate_key("matched_airline_id"))
    return (rows.groupBy("booking_date", "matched_airline_id")
            .agg(F.count(F.lit(1)).alias("total_bookings"),
                 F.sum("price").cast("long").alias("total_revenue"),
                 F.avg("price").cast("double").alias("avg_ticket_price"),
                 F.count_distinct("customer_id").alias("unique_customers"))
            .select("booking_date", airline.alias("airline_id"), "total_bookings", "total_revenue",
                    "avg_ticket_price", "unique_customers"))


def fact_daily_flight_bookings(bookings: DataFrame, dim_airlines: DataFrame,
                               dim_date: DataFrame, as_of: AsOf = None,
                               deduplicated: bool = False) -> DataFrame:
    """Daily flight fact per departure day and airline (surrogate key)."""
    rows = daily_flight_rows(bookings, dim_airlines, dim_date, deduplicated)
    if deduplicated:
        rows = rows.repartition("booking_date", "matched_airline_id")
    return with_audit_columns(aggregate_daily_flights(rows), as_of)


def daily_hotel_rows(bookings: DataFrame, dim_hotel: DataFrame,
                     dim_date: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Distinct stays with calendar-matched dates, matched hotel and nights."""
    rows = _stays(bookings, deduplicated, ["customer_id", "hotel_id", "check_in_date",
                                           "check_out_date", "price", "breakfast_included"])
    rows = calendar_lookup(rows, dim_date, "check_in_date", "booking_date")
    rows = calendar_lookup(rows, dim_date, "check_out_date", "checkout_day")
    rows = lookup(rows, dim_hotel, "hotel_id", "nk_hotel_id", {"matched_hotel_id": "nk_hotel_id"})
    return rows.withColumn("stay_revenue",
                           stay_total_price("price", stay_nights("booking_date", "checkout_day")))


def aggregate_daily_hotels(rows: DataFrame) -> DataFrame:
    """Stays, mean nightly price, stay revenue, customers and breakfasts per day and hotel."""
    return (rows.groupBy("booking_date", F.col("matched_hotel_id").alias("nk_hotel_id"))
            .agg(F.count(F.lit(1)).alias("total_bookings"),
                 F.avg("price").cast("double").alias("avg_room_price"),
                 F.sum("stay_revenue").cast("long").alias("total_revenue"),
                 F.count_distinct("customer_id").alias("unique_customers"),
                 F.count_if(F.col("breakfast_included")).alias("bookings_with_breakfast")))


def fact_daily_hotel_bookings(bookings: DataFrame, dim_hotel: DataFrame,
                              dim_date: DataFrame, as_of: AsOf = None,
                              deduplicated: bool = False) -> DataFrame:
    """Daily hotel fact per check-in day and hotel (natural key)."""
    rows = daily_hotel_rows(bookings, dim_hotel, dim_date, deduplicated)
    if deduplicated:
        rows = rows.repartition("booking_date", "matched_hotel_id")
    return with_audit_columns(aggregate_daily_hotels(rows), as_of)
