"""A small hand-made warehouse input with NULLs, unmatched dates and odd stays.

All rows are made up for the tests.  Every staging constraint holds; the
bookings still leave NULL references, off-calendar dates and zero or
negative stays for the marts to handle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripstar.plans.dimensions import generate_dim_date
from tripstar.schemas import SCHEMAS

D = dt.date

ROWS = {
    "aircrafts": [("Jet One", "J1", "JET1", "A1"), ("Prop Seven", None, None, "007")],
    "airlines": [(1, "Alpha Air", "Spain", "XA", "XAA", None),
                 (2, "Beta Air", "Namibia", "NA", "XBB", "Beta")],
    "airports": [(100, "Central", "Northtown", 1.5, 2.5), (101, "Bay", "Porttown", -3.0, 4.0),
                 (102, "Central", "Southtown", None, None)],
    "customers": [(1, "Ana", "Alder", "F", D(1990, 4, 2), "Spain", 990000000001),
                  (2, "Bo", "Birch", "M", D(1985, 12, 31), "Indonesia", 990000000002),
                  (3, "Cy", None, None, None, "Namibia", None)],
    "hotel": [(10, "Harbor Inn", '1, Quay "East"', "Porttown", "Spain", 8.5),
              (11, "Hill Lodge", "2 Ridge Road", "Northtown", "Indonesia", None),
              (12, "Empty House", None, "Southtown", "Namibia", 6.0)],
    "flight_bookings": [
        (1, 1, "XA1", 1, "A1", 100, 101, "08:30:00", D(2024, 1, 5), "2h", "economy", "1A", 100),
        (1, 1, "XA1", 1, "A1", 100, 101, "08:30:00", D(2024, 1, 5), "2h", "economy", "1B", 150),
        (2, 2, "XA2", 1, "007", 101, 102, "23:59:59", D(2024, 1, 5), "1h", "business", "2A", None),
        (3, None, "XB1", None, "A1", 102, None, None, D(2024, 1, 6), None, None, "3C", 90),
        (4, 3, "XB2", 2, "A1", 100, 102, "00:00:00", D(2024, 2, 1), "3h", "economy", "4D", 300),
    ],
    "hotel_bookings": [
        (1, 1, 10, D(2024, 1, 5), D(2024, 1, 8), 100, True),
        (2, 1, 10, D(2024, 1, 5), D(2024, 1, 6), 200, None),
        (3, None, 10, D(2024, 1, 5), D(2024, 1, 5), 50, False),
        (4, 2, 11, D(2024, 1, 30), D(2024, 2, 2), 80, True),
        (5, 3, 11, D(2024, 1, 10), D(2024, 1, 9), 60, False),
        (6, 2, None, D(2023, 12, 31), D(2024, 1, 2), 70, True),
        (7, 3, 11, D(2024, 1, 10), D(2024, 1, 12), None, True),
    ],
}


def golden_tables(spark: SparkSession, overrides: dict | None = None) -> dict[str, DataFrame]:
    """The source tables (optionally with some rows replaced) and the calendar."""
    rows = {**ROWS, **(overrides or {})}
    tables = {name: spark.createDataFrame(data, SCHEMAS[name]) for name, data in rows.items()}
    tables["calendar_days"] = generate_dim_date(D(2024, 1, 1), D(2024, 1, 31), spark)
    return tables


def write_tables(tables: dict[str, DataFrame], folder: str) -> str:
    """Write tables as ``<folder>/<name>.parquet`` and return the folder."""
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
