"""Sampling and approximate measures checked against exact computation."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import duckdb_over
from tripstar import jobs
from tripstar.operators.sampling import stratified_sample


def test_sample_has_exact_stratum_sizes(spark, data_root):
    source = os.path.join(data_root, "odd")
    got = jobs.class_stratified_sample(spark, source).toPandas()
    expected = duckdb_over(source).execute("""
        SELECT lower(trim(regexp_replace(travel_class, '\\s+', ' ', 'g'))) AS stratum, count(*) AS n
        FROM (SELECT DISTINCT * FROM flight_bookings) GROUP BY 1""").df()
    want = {(None if s is None or s != s else s): max(1, int(np.floor(0.01 * n + 0.5)))
            for s, n in expected.itertuples(index=False)}
    counts = got.groupby(got["stratum"].where(got["stratum"].notna(), None), dropna=False).size()
    have = {(None if k is None or k != k else k): v for k, v in counts.items()}
    assert have == want
    assert not got.duplicated(["trip_id", "flight_number", "seat_number"]).any()


def test_sample_is_fixed_by_seed(spark, small_dir):
    one = jobs.class_stratified_sample(spark, small_dir, seed=11).toPandas()
    two = jobs.class_stratified_sample(spark, small_dir, seed=11).toPandas()
    other = jobs.class_stratified_sample(spark, small_dir, seed=12).toPandas()
    key = ["trip_id", "flight_number", "seat_number"]
    assert one.sort_values(key).equals(two.sort_values(key))
    assert not one.sort_values(key)[key].reset_index(drop=True).equals(
        other.sort_values(key)[key].reset_index(drop=True))


def test_inclusion_rate_approaches_stratum_share(spark):
    # Made-up rows: stratum "a" holds 40 rows, "b" 10 rows, NULL 5 rows.
    # Each repetition is its own copy of the rows, keyed and stratified by its
    # number, so every copy is drawn with a different random order.
    rows = [(i, "a" if i < 40 else ("b" if i < 50 else None)) for i in range(55)]
    df = spark.createDataFrame(rows, "id long, s string")
    seeds = 300
    copies = df.join(spark.range(seeds).withColumnRenamed("id", "rep"), F.lit(True))
    copies = copies.withColumn("stratum", F.concat_ws("/", F.coalesce("s", F.lit("-")), "rep"))
    drawn = stratified_sample(copies, "stratum", ["id", "rep"], 0.1, 5).select("id")
    rate = drawn.groupBy("id").count().toPandas().set_index("id")["count"] / seeds
    rate = rate.reindex(range(55), fill_value=0)
    assert abs(rate[:40].mean() - 4 / 40) < 1e-9
    assert abs(rate[40:50].mean() - 1 / 10) < 1e-9
    assert abs(rate[50:].mean() - 1 / 5) < 1e-9
    assert rate[:40].between(0.04, 0.17).all()
    assert rate[40:50].between(0.03, 0.2).all()


def test_approx_quantiles_within_rank_error(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    got = jobs.approx_ticket_price_quantiles(spark, source).toPandas()
    prices = duckdb_over(source).execute("""
        SELECT airport_src, airport_dst, list(price ORDER BY price) AS prices
        FROM (SELECT DISTINCT * FROM flight_bookings)
        WHERE price IS NOT NULL AND airport_src IS NOT NULL AND airport_dst IS NOT NULL
        GROUP BY 1, 2""").df()
    exact = {(a, b): np.array(p) for a, b, p in prices.itertuples(index=False)}
    assert len(got) == len(exact)
    for row in got.itertuples(index=False):
        values = exact[(row.airport_src, row.airport_dst)]
        n = len(values)
        assert row.priced_seats == n
        assert row.q25 <= row.q50 <= row.q75
        for p, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            low = np.searchsorted(values, q, "left") + 1
            high = np.searchsorted(values, q, "right")
            assert low <= high, "returned value is not a price of the route"
            slack = max(1.0, 0.01 * n)
            assert low - slack <= p * n <= high + slack


def test_approx_distinct_customers_within_error(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    got = jobs.approx_daily_unique_customers(spark, source).toPandas()
    exact = duckdb_over(source).execute("""
        SELECT departure_date AS day, count(DISTINCT customer_id) AS exact,
               count(*) AS seats
        FROM (SELECT DISTINCT * FROM flight_bookings)
        WHERE customer_id IS NOT NULL AND departure_date IS NOT NULL GROUP BY 1""") \
        .to_arrow_table().to_pandas()
    merged = got.merge(exact, on="day")
    assert len(merged) == len(got) == len(exact)
    assert (merged["seats_x"] == merged["seats_y"]).all()
    error = (merged["approx_customers"] - merged["exact"]).abs() / merged["exact"]
    assert error.max() <= 0.05
    assert error.mean() <= 0.02
