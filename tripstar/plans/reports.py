"""Reports over the marts: the project's tracking goals.

The warehouse exists to follow daily booking volume and average prices over
time.  These reports read the daily facts or the deduplicated bookings and
never average averages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.operators.dedup import distinct_flights, distinct_stays
from tripstar.operators.joins import calendar_lookup


def daily_hotel_avg_price(daily_hotel: DataFrame, dim_hotel: DataFrame) -> DataFrame:
    """Average nightly room price per check-in day and hotel name, by date.

    An inner join to the hotel dimension drops the unmatched-hotel group.
    Hotels sharing a name stay separate rows.  NULL dates sort last.
    """
    hotels = dim_hotel.select("nk_hotel_id", "hotel_name")
    return (daily_hotel.join(hotels, "nk_hotel_id", "inner")
            .select("booking_date", "hotel_name", "avg_room_price")
            .orderBy(F.asc_nulls_last("booking_date")))


def daily_hotel_avg_price_from_bookings(stays: DataFrame, dim_hotel: DataFrame,
                                        dim_date: DataFrame) -> DataFrame:
    """The flagship report straight from the bookings.

    Equal to grouping the daily hotel fact, but the one full shuffle
    (deduplication) carries only the key, hotel, check-in day and price.
    """
    rows = distinct_stays(stays, ["hotel_id", "check_in_date", "price"])
    rows = calendar_lookup(rows, dim_date, "check_in_date", "booking_date")
    daily = (rows.groupBy("booking_date", F.col("hotel_id").alias("nk_hotel_id"))
             .agg(F.avg("price").cast("double").alias("avg_room_price")))
    return daily_hotel_avg_price(daily, dim_hotel)


def daily_booking_volume(daily_flight: DataFrame, daily_hotel: DataFrame) -> DataFrame:
    """Flight and hotel bookings per calendar day (NULL day: off-calendar)."""
    flights = daily_flight.select("booking_date", F.lit("flight").alias("kind"), "total_bookings")
    stays = daily_hotel.select("booking_date", F.lit("hotel").alias("kind"), "total_bookings")
    return (flights.unionByName(stays)
            .groupBy("booking_date", "kind")
            .agg(F.sum("total_bookings").cast("long").alias("bookings")))


def ticket_price_trend(bookings: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Mean ticket price per calendar-matched departure day over all seats."""
    rows = distinct_flights(bookings, ["departure_date", "price"])
    rows = calendar_lookup(rows, dim_date, "departure_date", "day")
    return (rows.groupBy(F.col("day").alias("departure_date"))
            .agg(F.count("price").alias("priced_seats"),
                 F.avg("price").cast("double").alias("avg_ticket_price")))


def daily_booking_revenue(daily_flight: DataFrame, daily_hotel: DataFrame) -> DataFrame:
    """Ticket revenue and stay revenue per calendar day, next to the bookings.

    Revenue is the sum of the daily facts' revenue (NULL when no booking of
    that day and kind has a known amount); stay revenue is credited to the
    check-in day, as in the daily hotel fact.
    """
    flights = daily_flight.select("booking_date", F.lit("flight").alias("kind"),
                                  "total_bookings", "total_revenue")
    stays = daily_hotel.select("booking_date", F.lit("hotel").alias("kind"),
                               "total_bookings", "total_revenue")
    return (flights.unionByName(stays)
            .groupBy("booking_date", "kind")
            .agg(F.sum("total_bookings").cast("long").alias("bookings"),
                 F.sum("total_revenue").cast("long").alias("revenue")))
