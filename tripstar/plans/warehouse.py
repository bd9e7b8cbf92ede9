"""The star schema built lazily from a set of raw tables.

``StarSchema`` wires the dimension and fact builders to one set of inputs
and one ``as_of``.  Nothing runs until a table is written or collected, so a
report that needs only one fact plans only the scans and joins it uses.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame

from tripstar.operators.dedup import FLIGHT_KEY, HOTEL_KEY, without_copies
from tripstar.plans import dimensions as dims
from tripstar.plans import facts
from tripstar.sources.store import materialize
from tripstar.sources.tables import Sources

AsOf = dt.datetime | str | None

DIMENSIONS = ("dim_aircrafts", "dim_airlines", "dim_airports", "dim_customers", "dim_hotel",
              "dim_date")
FACTS = ("fact_flight_bookings", "fact_hotel_bookings", "fact_daily_flight_bookings",
         "fact_daily_hotel_bookings")


class StarSchema:
    """Dimensions and facts over ``tables`` (anything indexable by table name).

    ``deduplicated`` declares the booking tables distinct already (staging
    tables, or bookings deduplicated once and checkpointed), so the facts
    skip their own deduplication shuffle.  With ``write``, which stores a frame
    under a name, bookings are not shuffled to find their customers and hotels.
    """

    def __init__(self, tables, as_of: AsOf = None, deduplicated: bool = False, write=None):
        self.tables = tables
        self.as_of = as_of
        self.deduplicated = deduplicated
        self.write = write

    @classmethod
    def from_folder(cls, spark, source_dir: str, as_of: AsOf = None) -> StarSchema:
        return cls(Sources(spark, source_dir), as_of)

    @cached_property
    def dim_aircrafts(self) -> DataFrame:
        return dims.dim_aircrafts(self.tables["aircrafts"], self.as_of)

    @cached_property
    def dim_airlines(self) -> DataFrame:
        return dims.dim_airlines(self.tables["airlines"], self.as_of)

    @cached_property
    def dim_airports(self) -> DataFrame:
        return dims.dim_airports(self.tables["airports"], self.as_of)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return dims.dim_customers(self.tables["customers"], self.as_of)

    @cached_property
    def dim_hotel(self) -> DataFrame:
        return dims.dim_hotel(self.tables["hotel"], self.as_of)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dims.dim_date(self.tables["calendar_days"])

    @cached_property
    def fact_flight_bookings(self) -> DataFrame:
        return facts.fact_flight_bookings(
            self.tables["flight_bookings"], self.dim_customers, self.dim_airlines,
            self.dim_aircrafts, self.dim_airports, self.dim_date, self.as_of, self.deduplicated,
            self.write)

    @cached_property
    def fact_hotel_bookings(self) -> DataFrame:
        return facts.fact_hotel_bookings(self.tables["hotel_bookings"], self.dim_customers,
                                         self.dim_hotel, self.dim_date, self.as_of,
                                         self.deduplicated, self.write)

    @cached_property
    def fact_daily_flight_bookings(self) -> DataFrame:
        return facts.fact_daily_flight_bookings(self.tables["flight_bookings"],
                                                self.dim_airlines, self.dim_date, self.as_of,
                                                self.deduplicated)

    @cached_property
    def fact_daily_hotel_bookings(self) -> DataFrame:
        return facts.fact_daily_hotel_bookings(self.tables["hotel_bookings"], self.dim_hotel,
                                               self.dim_date, self.as_of, self.deduplicated)

    @classmethod
    def with_distinct_bookings(cls, tables, as_of: AsOf = None, write=materialize) -> StarSchema:
        """Find the copies in each booking table once, store them in the shared folder
        (with ``write``, given a frame and a name), and build every fact from the
        rest: bookings themselves are neither shuffled nor stored a second time."""
        staged = {name: tables[name] for name in (
            "aircrafts", "airlines", "airports", "customers", "hotel", "calendar_days")}
        staged["flight_bookings"] = without_copies(tables["flight_bookings"], FLIGHT_KEY, write)
        staged["hotel_bookings"] = without_copies(tables["hotel_bookings"], HOTEL_KEY, write)
        return cls(staged, as_of, deduplicated=True, write=write)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def all_tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in (*DIMENSIONS, *FACTS)}
