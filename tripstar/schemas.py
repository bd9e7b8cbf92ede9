"""Declared schemas of the source tables and their staging constraints.

Inputs are always read with these schemas; nothing is inferred.  The
constraint lists drive the staging checks and the key-range JDBC reads.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType, DateType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


AIRLINES = _schema(
    ("airline_id", LongType()), ("airline_name", StringType()), ("country", StringType()),
    ("airline_iata", StringType()), ("airline_icao", StringType()), ("alias", StringType()))

AIRPORTS = _schema(
    ("airport_id", LongType()), ("airport_name", StringType()), ("city", StringType()),
    ("latitude", DoubleType()), ("longitude", DoubleType()))

AIRCRAFTS = _schema(
    ("aircraft_name", StringType()), ("aircraft_iata", StringType()),
    ("aircraft_icao", StringType()), ("aircraft_id", StringType()))

CALENDAR_DAYS = _schema(("date_id", IntegerType()), ("date_actual", DateType()))

CUSTOMER_COLUMNS = (
    ("customer_id", LongType()), ("customer_first_name", StringType()),
    ("customer_family_name", StringType()), ("customer_gender", StringType()),
    ("customer_birth_date", DateType()), ("customer_country", StringType()),
    ("customer_phone_number", LongType()))
CUSTOMERS = _schema(*CUSTOMER_COLUMNS)

HOTEL_COLUMNS = (
    ("hotel_id", LongType()), ("hotel_name", StringType()), ("hotel_address", StringType()),
    ("city", StringType()), ("country", StringType()), ("hotel_score", DoubleType()))
HOTEL = _schema(*HOTEL_COLUMNS)

FLIGHT_BOOKINGS = _schema(
    ("trip_id", LongType()), ("customer_id", LongType()), ("flight_number", StringType()),
    ("airline_id", LongType()), ("aircraft_id", StringType()), ("airport_src", LongType()),
    ("airport_dst", LongType()), ("departure_time", StringType()),
    ("departure_date", DateType()), ("flight_duration", StringType()),
    ("travel_class", StringType()), ("seat_number", StringType()), ("price", IntegerType()))

HOTEL_BOOKINGS = _schema(
    ("trip_id", LongType()), ("customer_id", LongType()), ("hotel_id", LongType()),
    ("check_in_date", DateType()), ("check_out_date", DateType()), ("price", IntegerType()),
    ("breakfast_included", BooleanType()))

FEED_TIMES = (("changed_at", TimestampNTZType()), ("loaded_at", TimestampNTZType()))
CUSTOMER_UPDATES = _schema(*CUSTOMER_COLUMNS, *FEED_TIMES)
HOTEL_UPDATES = _schema(*HOTEL_COLUMNS, *FEED_TIMES)

TRIP_PURCHASES = _schema(("trip_id", LongType()), ("purchased_at", TimestampNTZType()))

SCHEMAS: dict[str, StructType] = {
    "airlines": AIRLINES,
    "airports": AIRPORTS,
    "aircrafts": AIRCRAFTS,
    "calendar_days": CALENDAR_DAYS,
    "customers": CUSTOMERS,
    "hotel": HOTEL,
    "flight_bookings": FLIGHT_BOOKINGS,
    "hotel_bookings": HOTEL_BOOKINGS,
    "customer_updates": CUSTOMER_UPDATES,
    "hotel_updates": HOTEL_UPDATES,
    "trip_purchases": TRIP_PURCHASES,
}

# The seven tables copied from the booking system on every refresh, parents
# (lookups) before children (bookings).
SOURCE_TABLES = ("aircrafts", "airlines", "airports", "customers", "hotel",
                 "flight_bookings", "hotel_bookings")

# The ten raw tables that arrive in the landing area.
RAW_TABLES = ("airlines", "airports", "aircrafts", "calendar_days", "customers", "hotel",
              "flight_bookings", "hotel_bookings", "customer_updates", "hotel_updates")


@dataclass(frozen=True)
class ForeignKey:
    table: str
    column: str
    parent: str
    parent_column: str


# Staging constraints of the source schema.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "aircrafts": ("aircraft_id",),
    "airlines": ("airline_id",),
    "airports": ("airport_id",),
    "customers": ("customer_id",),
    "hotel": ("hotel_id",),
    "flight_bookings": ("trip_id", "flight_number", "seat_number"),
    "hotel_bookings": ("trip_id",),
}

FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("flight_bookings", "customer_id", "customers", "customer_id"),
    ForeignKey("flight_bookings", "airline_id", "airlines", "airline_id"),
    ForeignKey("flight_bookings", "aircraft_id", "aircrafts", "aircraft_id"),
    ForeignKey("flight_bookings", "airport_src", "airports", "airport_id"),
    ForeignKey("flight_bookings", "airport_dst", "airports", "airport_id"),
    ForeignKey("hotel_bookings", "customer_id", "customers", "customer_id"),
    ForeignKey("hotel_bookings", "hotel_id", "hotel", "hotel_id"),
)

# Text columns limited to 32 characters in staging.
MAX_LENGTH = 32
LENGTH_LIMITED: dict[str, tuple[str, ...]] = {
    "flight_bookings": ("flight_number", "aircraft_id", "flight_duration", "travel_class",
                        "seat_number"),
}

# Key column used to split parallel JDBC reads; numeric keys only.
SPLIT_COLUMNS: dict[str, str] = {
    "airlines": "airline_id",
    "airports": "airport_id",
    "customers": "customer_id",
    "hotel": "hotel_id",
    "flight_bookings": "trip_id",
    "hotel_bookings": "trip_id",
}
