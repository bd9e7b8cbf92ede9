"""Type 2 snapshots, event-time history and point-in-time state."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tripstar.plans.dimensions import dim_hotel
from tripstar.sources.tables import read_table

T = [dt.datetime(2024, 3, d) for d in (1, 2, 3, 4)]


def _counts(history):
    total = history.count()
    return total, history.where(F.col("valid_to").isNull()).count()


def _assert_laws(history, key):
    per_key = history.groupBy(key).agg(F.count_if(F.col("valid_to").isNull()).alias("open"))
    assert per_key.where("open <> 1").count() == 0
    ordered = history.select(key, "valid_from", "valid_to",
                             F.lead("valid_from").over(
                                 Window.partitionBy(key).orderBy("valid_from")).alias("next_from"))
    assert ordered.where("valid_to IS NOT NULL AND valid_to <> next_from").count() == 0
    assert ordered.where("valid_to IS NOT NULL AND valid_to <= valid_from").count() == 0


def test_state_as_of_any_instant_matches_brute_force(spark, data_root):
    import datetime as dt_

    from tests.compare import assert_same_rows, duckdb_over
    from tripstar import jobs
    source = os.path.join(data_root, "odd")
    when = dt_.datetime(2024, 6, 15, 12, 0)
    got = jobs.customer_state_as_of(spark, source, when).toPandas()
    expected = duckdb_over(source).execute("""
        WITH feed AS (SELECT DISTINCT * FROM customer_updates
                      WHERE changed_at <= TIMESTAMP '2024-06-15 12:00:00'),
        ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC) AS r
                   FROM feed)
        SELECT customer_id, customer_first_name, customer_family_name, customer_gender,
               customer_birth_date, customer_country, customer_phone_number,
               changed_at AS state_changed_at
        FROM ranked WHERE r = 1
        UNION ALL
        SELECT c.*, NULL FROM customers c
        WHERE c.customer_id NOT IN (SELECT customer_id FROM feed)""").to_arrow_table().to_pandas()
    assert_same_rows(got, expected)
