"""Lookups of natural keys against dimensions and the calendar.

All lookups are left outer equi-joins: a booking is never dropped because a
reference is NULL or has no dimension row; the looked-up columns are NULL
instead.  The value returned is always the dimension-side column, so an
unmatched date or key becomes NULL downstream.

Join strategy is left to the planner except for the calendar: a calendar has
one row per day (a few thousand rows per decade), a proven bound, so it is
broadcast.  Dimensions such as customers grow with the business; Spark
broadcasts them only below ``spark.sql.autoBroadcastJoinThreshold`` (checked
against table statistics, and again by AQE against the actual shuffle size)
and otherwise sort-merge joins them, with AQE splitting skewed partitions.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.functions.keys import surrogate_key

_ids = itertools.count()


def _key_alias(name: str) -> str:
    return f"__{name}_key_{next(_ids)}"


def lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
           columns: dict[str, str | Column], broadcast: bool = False) -> DataFrame:
    """Left join ``fact`` to ``dim`` on ``fact_key = dim_key``.

    ``columns`` maps output names to dimension columns; they are appended to
    the fact's columns.  NULL keys never match.
    """
    alias = _key_alias(dim_key)
    side = dim.select(F.col(dim_key).alias(alias),
                      *[(F.col(src) if isinstance(src, str) else src).alias(out)
                        for out, src in columns.items()])
    if broadcast:
        side = F.broadcast(side)
    return fact.join(side, fact[fact_key] == side[alias], "left").drop(alias)


def lookup_surrogate(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, output: str,
                     write: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The same rows as ``lookup`` of a dimension's surrogate key, without moving the fact.

    The surrogate key is a hash of the natural key, so it can be computed in place for
    every id with one dimension row.  Only the other ids are joined: those that the
    dimension lacks or holds several times, stored with ``write``.
    """
    ids = fact.select(F.col(fact_key).alias("__id")).where(F.col("__id").isNotNull()).distinct()
    held = dim.groupBy(F.col(dim_key).alias("__id")).agg(F.count(F.lit(1)).cast("int").alias("n"))
    odd = ids.join(held, "__id", "left").select("__id", F.coalesce("n", F.lit(0)).alias("n")).where("n != 1")
    odd = write(odd.select("__id", F.explode(F.array_repeat(
        F.col("n") > 0, F.greatest("n", F.lit(1)))).alias("__held")), f"odd_{fact_key}")
    held = F.col(fact_key).isNotNull() & F.coalesce("__held", F.lit(True))
    return fact.join(odd, fact[fact_key] == odd["__id"], "left").withColumn(
        output, F.when(held, surrogate_key(fact_key))).drop("__id", "__held")


def calendar_lookup(fact: DataFrame, calendar: DataFrame, date_column: str,
                    output: str) -> DataFrame:
    """Replace a date by the calendar's equal date; dates it lacks become NULL.

    The calendar is broadcast: one row per day bounds its size.
    """
    return lookup(fact, calendar, date_column, "date_actual", {output: "date_actual"},
                  broadcast=True)


def exists_in(df: DataFrame, parent: DataFrame, column: str, parent_column: str,
              output: str) -> DataFrame:
    """Add a boolean ``output``: whether ``column``'s value occurs in the parent.

    The parent keys are deduplicated first, so a non-unique parent column
    never multiplies rows.
    """
    alias = _key_alias(parent_column)
    keys = parent.select(F.col(parent_column).alias(alias)).where(F.col(alias).isNotNull()).distinct()
    joined = df.join(keys, df[column] == keys[alias], "left")
    return joined.withColumn(output, F.col(alias).isNotNull()).drop(alias)
