"""Landing, staging, JDBC and the nightly refresh, including their failures."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.golden import ROWS, golden_tables
from tripstar.schemas import SCHEMAS
from tripstar.sources.store import TableStore
from tripstar.sources.tables import read_table

D = dt.date

# Made-up customer rows with values that lossy CSV settings would change.
AWKWARD_CUSTOMERS = [
    (1, "NA", "007", "", D(1990, 1, 1), "  padded  ", 990000000001),
    (2, None, 'say "hi", ok', "F", None, "line\nbreak", None),
    (3, "Ĉarlo", "東京", "\\", D(1900, 1, 1), "Côte d'Ivoire", 0),
    (4, " ", "a,b", "NULL", D(2999, 12, 31), None, -1),
    (5, "\\N", "\\\\N", None, None, "\\N\n", 5),
]


def _same(left, right):
    assert sorted(map(tuple, left.collect()), key=repr) == sorted(map(tuple, right.collect()),
                                                                 key=repr)


def _sources(spark, overrides=None):
    tables = golden_tables(spark, overrides)
    return lambda name: tables[name]


def _fault(rows, table, index, column, value):
    names = SCHEMAS[table].fieldNames()
    changed = [list(r) for r in rows[table]]
    changed[index][names.index(column)] = value
    return {table: [tuple(r) for r in changed]}


FAULTS = {
    "changed copy of a key": ({"flight_bookings": list(ROWS["flight_bookings"])
                              + [ROWS["flight_bookings"][0][:-1] + (999,)]},
                              ("flight_bookings", "primary_key")),
    "null seat": (_fault(ROWS, "flight_bookings", 0, "seat_number", None),
                  ("flight_bookings", "not_null")),
    "unknown hotel": (_fault(ROWS, "hotel_bookings", 0, "hotel_id", 99),
                      ("hotel_bookings", "foreign_key")),
    "long class": (_fault(ROWS, "flight_bookings", 0, "travel_class", "x" * 33),
                   ("flight_bookings", "max_length")),
}


def test_calendar_seed_and_views(spark, scratch_dir):
    seed = f"{scratch_dir}/calendar.csv"
    with open(seed, "w") as handle:
        handle.write("date_id,date_actual\n20240101,2024-01-01\n20240102,2024-01-02\n")
    from tripstar.sources.tables import read_calendar_seed, register_views
    calendar = read_calendar_seed(spark, seed)
    assert [tuple(r) for r in calendar.collect()] == [(20240101, D(2024, 1, 1)),
                                                      (20240102, D(2024, 1, 2))]
    register_views({"calendar_days": calendar}, prefix="seed_")
    assert spark.sql("SELECT count(*) FROM seed_calendar_days").first()[0] == 2
    store = TableStore(spark, f"{scratch_dir}/store")
    store.publish({"dim_date": calendar})
    assert store.register_views("wh_") == ["wh_dim_date"]
    assert spark.sql("SELECT max(date_id) FROM wh_dim_date").first()[0] == 20240102
