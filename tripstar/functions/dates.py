"""Date helpers for stays and monthly grouping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def month_start(column: str | Column) -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(_col(column), "month")


def stay_nights(check_in: str | Column, check_out: str | Column) -> Column:
    """Whole days from check-in to check-out; zero or negative is kept."""
    return F.datediff(_col(check_out), _col(check_in))


def stay_total_price(price: str | Column, nights: str | Column) -> Column:
    """Nightly price times nights as a 64-bit integer; NULL if either is NULL."""
    return _col(price).cast("long") * _col(nights).cast("long")


def flag_indicator(flag: str | Column) -> Column:
    """1 for true, 0 for false or NULL."""
    return F.when(_col(flag), 1).otherwise(0)
