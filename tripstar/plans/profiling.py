"""Profiles of the raw landed tables, run before loading.

They size completeness and consistency problems: NULLs, repeated keys,
dangling references, dates the calendar lacks and ambiguous names.  Each
profile is a handful of aggregates; reference checks pre-aggregate the
child column per value before joining to the parent, so a heavily used
value (a corporate customer) is one row in the join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.functions.dates import month_start
from tripstar.functions.text import normalize_text
from tripstar.operators.dedup import FLIGHT_KEY, distinct_flights, distinct_stays
from tripstar.operators.quality import reference_profile
from tripstar.schemas import FOREIGN_KEYS


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows and NULLs per column of one table, from a single scan."""
    columns = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count_if(F.col(c).isNull()).alias(f"__n{i}")
                      for i, c in enumerate(columns)])
    pairs = ", ".join(f"'{c}', __n{i}" for i, c in enumerate(columns))
    long = counts.selectExpr("__rows", f"stack({len(columns)}, {pairs}) as (column_name, null_count)")
    return long.select(F.lit(table_name).alias("table_name"), "column_name",
                       F.col("__rows").alias("row_count"), "null_count",
                       F.try_divide("null_count", "__rows").alias("null_share"))


def raw_null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL counts for every column of every given table."""
    parts = [null_profile(df, name) for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def booking_key_duplicates(bookings: DataFrame) -> DataFrame:
    """Flight booking keys on two or more rows, with copies and distinct versions.

    Rows are first counted per full row (a partial aggregate removes copies
    before the shuffle), then per key.
    """
    versions = bookings.groupBy(*bookings.columns).agg(F.count(F.lit(1)).alias("n"))
    return (versions.groupBy(*FLIGHT_KEY)
            .agg(F.sum("n").cast("long").alias("copies"),
                 F.count(F.lit(1)).alias("distinct_versions"))
            .where(F.col("copies") >= 2))


def booking_orphan_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per booking reference: rows and distinct values with no parent row, NULL rows."""
    deduped = {"flight_bookings": distinct_flights(tables["flight_bookings"]),
               "hotel_bookings": distinct_stays(tables["hotel_bookings"])}
    parts = [reference_profile(deduped[fk.table], fk.table, fk.column,
                               tables[fk.parent], fk.parent_column)
             for fk in FOREIGN_KEYS]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def dedupe_hotel_bookings(stays: DataFrame) -> DataFrame:
    """Each hotel booking once: identical re-delivered rows collapse."""
    return distinct_stays(stays)


def customer_country_variants(customers: DataFrame) -> DataFrame:
    """Country spellings that differ only in case or white space."""
    rows = customers.where(F.col("customer_country").isNotNull())
    return (rows.groupBy(normalize_text("customer_country").alias("normalized_country"))
            .agg(F.count_distinct("customer_country").alias("spellings"),
                 F.count_distinct("customer_id").alias("customers"))
            .where(F.col("spellings") >= 2))


def calendar_coverage_gaps(flights: DataFrame, stays: DataFrame,
                           calendar: DataFrame) -> DataFrame:
    """Booking rows per date column and month whose date the calendar lacks."""
    days = F.broadcast(calendar.select(F.col("date_actual").alias("__day")))
    flight_rows = distinct_flights(flights, ["departure_date"])
    stay_rows = distinct_stays(stays, ["check_in_date", "check_out_date"])
    parts = []
    for table, rows, column in (("flight_bookings", flight_rows, "departure_date"),
                                ("hotel_bookings", stay_rows, "check_in_date"),
                                ("hotel_bookings", stay_rows, "check_out_date")):
        dated = rows.select(F.col(column).alias("d")).where(F.col("d").isNotNull())
        missing = dated.join(days, dated["d"] == days["__day"], "left_anti")
        parts.append(missing.groupBy(month_start("d").alias("month"))
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(table).alias("table_name"),
                             F.lit(column).alias("column_name"), "month", "rows"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def shared_dimension_names(hotel: DataFrame, airports: DataFrame) -> DataFrame:
    """Hotel and airport names held by two or more ids."""
    def shared(df: DataFrame, table: str, name: str, key: str) -> DataFrame:
        return (df.where(F.col(name).isNotNull())
                .groupBy(F.col(name).alias("name"))
                .agg(F.count_distinct(key).alias("ids"))
                .where(F.col("ids") >= 2)
                .select(F.lit(table).alias("table_name"), "name", "ids"))
    return shared(hotel, "hotel", "hotel_name", "hotel_id").unionByName(
        shared(airports, "airports", "airport_name", "airport_id"))
