"""Dimension tables of the star schema.

Five dimensions are built from their lookup table: a hashed surrogate key
over the natural key, the natural key renamed ``nk_*``, the descriptive
columns copied unchanged, and the audit columns.  They are rebuilt in full on
each run (Type 1); customer and hotel history lives in the snapshots.  The
calendar is loaded from its seed.

Lookup tables have unique keys, so their rows are already distinct and no
shuffle is spent on deduplication; the staging checks enforce that.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.functions.audit import with_audit_columns
from tripstar.functions.keys import surrogate_key

AsOf = dt.datetime | str | None


def _dimension(source: DataFrame, key: str, name: str, attributes: list[str],
               as_of: AsOf) -> DataFrame:
    core = source.select(
        surrogate_key(key).alias(f"sk_{name}_id"),
        F.col(key).alias(f"nk_{name}_id"),
        *[source[c] for c in attributes],
    )
    return with_audit_columns(core, as_of)


def dim_aircrafts(aircrafts: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Aircraft dimension over the text code; case matters in the key."""
    return _dimension(aircrafts, "aircraft_id", "aircraft",
                      ["aircraft_name", "aircraft_iata", "aircraft_icao"], as_of)


def dim_airlines(airlines: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Airline dimension keeping every airline attribute."""
    return _dimension(airlines, "airline_id", "airline",
                      ["airline_name", "country", "airline_iata", "airline_icao", "alias"], as_of)


def dim_airports(airports: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Airport dimension; names are not unique and coordinates pass through."""
    return _dimension(airports, "airport_id", "airport",
                      ["airport_name", "city", "latitude", "longitude"], as_of)


def dim_customers(customers: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Current customers without birth date and phone number."""
    return _dimension(customers, "customer_id", "customer",
                      ["customer_first_name", "customer_family_name", "customer_gender",
                       "customer_country"], as_of)


def dim_hotel(hotel: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Current hotels without the address; shared names stay separate rows."""
    return _dimension(hotel, "hotel_id", "hotel",
                      ["hotel_name", "city", "country", "hotel_score"], as_of)


def dim_date(calendar_days: DataFrame) -> DataFrame:
    """The calendar seed as the date dimension, one row per day."""
    return calendar_days.select(F.col("date_id").cast("int"), F.col("date_actual").cast("date"))


def generate_dim_date(start: dt.date, end: dt.date, spark) -> DataFrame:
    """A calendar from ``start`` to ``end`` inclusive when no seed is given."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date_actual"))
    return days.select(F.date_format("date_actual", "yyyyMMdd").cast("int").alias("date_id"),
                       "date_actual")
