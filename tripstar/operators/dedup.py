"""Collapsing re-delivered rows.

Landed booking tables repeat rows (re-sent blocks, retried loads).  Every
measure counts each distinct row once.  Rows equal in their source key are
copies, so deduplicating a projection that contains the key gives exactly the
distinct rows of the projected columns while shuffling only the columns a
job needs.  Spark pre-aggregates each partition before the shuffle, so
copies inside one file never cross the network.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FLIGHT_KEY = ("trip_id", "flight_number", "seat_number")
HOTEL_KEY = ("trip_id",)


def distinct_rows(df: DataFrame, key: Sequence[str] | None = None,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows of ``key + columns`` (all columns when none are named).

    ``key`` must identify a source row: rows equal in it are identical.
    """
    if columns is None:
        return df.distinct()
    wanted = list(dict.fromkeys([*(key or ()), *columns]))
    return df.select(*wanted).distinct()


def distinct_flights(bookings: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct flight booking rows, optionally projected (key always kept)."""
    return distinct_rows(bookings, FLIGHT_KEY, columns)


def distinct_stays(bookings: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct hotel booking rows, optionally projected (key always kept)."""
    return distinct_rows(bookings, HOTEL_KEY, columns)


def without_copies(df: DataFrame, key: Sequence[str], write: Callable[[DataFrame, str], DataFrame],
                   most: int = 8_000_000) -> DataFrame:
    """Distinct rows of ``df`` in their stored order, for tables with few copies.

    Only a hash of each row's ``key`` is shuffled, cut to 48 bits to move fewer bytes;
    different keys that share one are kept.  Rows whose hash occurs once are no copies and
    stay where they are; the others are made distinct and stored with ``write``, given a
    frame and a name.  With more than ``most`` repeated hashes, too many to broadcast, all
    rows are shuffled.
    """
    hashed = F.xxhash64(*key).bitwiseAND(F.lit((1 << 48) - 1))
    repeated = write(df.groupBy(hashed.alias("__repeated")).count().where("count > 1")
                     .select("__repeated"), "repeated_keys")
    found = repeated.count()
    if found == 0:
        return df
    if found > most:
        return write(df.distinct(), "distinct_rows")
    same = hashed == F.col("__repeated")
    copies = write(df.join(F.broadcast(repeated), same, "left_semi").distinct(), "distinct_copies")
    return df.join(F.broadcast(repeated), same, "left_anti").unionByName(copies)


def spread(df: DataFrame, *key: str, rows: int = 500_000) -> DataFrame:
    """``df`` partitioned by ``key`` into about ``rows`` rows each, however large it is."""
    return df.repartition(1 + df.count() // rows, *key)
