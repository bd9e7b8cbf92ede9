"""Build-time audit columns.

Every warehouse table carries ``created_at`` and ``updated_at``: the run's
``as_of`` instant (UTC) shown as wall-clock time of the warehouse's zone and
stored without a zone.  Passing one ``as_of`` to every table of a run keeps
them equal across tables; it folds to a constant in the plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WAREHOUSE_ZONE = "Asia/Jakarta"
AUDIT_COLUMNS = ("created_at", "updated_at")


def default_as_of() -> dt.datetime:
    """Logical time of a run: the start of the current UTC day."""
    now = dt.datetime.now(dt.timezone.utc)
    return dt.datetime(now.year, now.month, now.day)


def as_of_text(as_of: dt.datetime | str | None) -> str:
    """UTC instant as ``yyyy-MM-dd HH:mm:ss[.ffffff]`` text."""
    if as_of is None:
        as_of = default_as_of()
    if isinstance(as_of, str):
        return as_of
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return as_of.isoformat(sep=" ")


def zoned_wall_time(as_of: dt.datetime | str | None, zone: str = WAREHOUSE_ZONE) -> Column:
    """``as_of`` (UTC) converted to the wall-clock time of ``zone``."""
    utc = F.lit(as_of_text(as_of)).cast("timestamp_ntz")
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def with_audit_columns(df: DataFrame, as_of: dt.datetime | str | None,
                       zone: str = WAREHOUSE_ZONE) -> DataFrame:
    """Append ``created_at`` and ``updated_at`` set to the run time."""
    stamp = zoned_wall_time(as_of, zone)
    return df.withColumns({name: stamp for name in AUDIT_COLUMNS})
