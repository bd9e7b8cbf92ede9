"""Streaming jobs: any batch split, repeats across batches, and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tripstar import jobs
from tripstar.operators.dedup import distinct_flights
from tripstar.plans.warehouse import StarSchema
from tripstar.sources.parts import MissingHistory
from tripstar.sources.tables import read_table


def _land_in_parts(spark, df, folder, parts, extra_copies=True):
    """Write ``df`` as ``parts`` files, plus files repeating some rows."""
    os.makedirs(folder, exist_ok=True)
    chunked = df.withColumn("__part", F.abs(F.xxhash64(*df.columns)) % parts)
    for i in range(parts):
        (chunked.where(F.col("__part") == i).drop("__part").coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/part-{i:03d}"))
    if extra_copies:
        df.limit(50).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part-{parts:03d}")
    return [f"{folder}/part-{i:03d}" for i in range(parts + int(extra_copies))]


def _landing(folder):
    return f"{folder}/*"


def _sorted(df):
    return df.toPandas()


def test_ingest_any_split_equals_distinct_rows(spark, small_dir, scratch_dir):
    source = read_table(spark, small_dir, "flight_bookings")
    _land_in_parts(spark, source, f"{scratch_dir}/landing", 5)
    got = jobs.flight_bookings_stream_ingest(spark, small_dir, f"{scratch_dir}/state", 1,
                                             _landing(f"{scratch_dir}/landing"))
    assert_same_rows(_sorted(got), _sorted(distinct_flights(source)))


def test_ingest_resumes_after_stop_without_duplicates(spark, small_dir, scratch_dir):
    source = read_table(spark, small_dir, "flight_bookings")
    staged = f"{scratch_dir}/staged"
    parts = _land_in_parts(spark, source, staged, 4)
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    for part in parts[:2]:
        os.rename(part, f"{landing}/{os.path.basename(part)}")
    state = f"{scratch_dir}/state"
    jobs.flight_bookings_stream_ingest(spark, small_dir, state, 1, _landing(landing))
    for part in parts[2:]:
        os.rename(part, f"{landing}/{os.path.basename(part)}")
    got = jobs.flight_bookings_stream_ingest(spark, small_dir, state, 1, _landing(landing))
    assert_same_rows(_sorted(got), _sorted(distinct_flights(source)))


@pytest.mark.parametrize("kind", ["flight", "hotel"])
def test_streaming_daily_fact_equals_batch_fact(spark, small_dir, scratch_dir, kind):
    table = f"{kind}_bookings"
    source = read_table(spark, small_dir, table)
    _land_in_parts(spark, source, f"{scratch_dir}/landing", 4)
    run = (jobs.streaming_daily_flight_bookings if kind == "flight"
           else jobs.streaming_daily_hotel_bookings)
    got = run(spark, small_dir, f"{scratch_dir}/state", 1, _landing(f"{scratch_dir}/landing"))
    star = StarSchema.from_folder(spark, small_dir)
    batch = star.table(f"fact_daily_{table}").drop("created_at", "updated_at")
    assert_same_rows(_sorted(got.select(*batch.columns)), _sorted(batch), rel=1e-9)


def test_streaming_daily_fact_resumes_after_stop(spark, small_dir, scratch_dir):
    source = read_table(spark, small_dir, "flight_bookings")
    parts = _land_in_parts(spark, source, f"{scratch_dir}/staged", 4)
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    os.rename(parts[0], f"{landing}/{os.path.basename(parts[0])}")
    state = f"{scratch_dir}/state"
    jobs.streaming_daily_flight_bookings(spark, small_dir, state, 1, _landing(landing))
    for part in parts[1:]:
        os.rename(part, f"{landing}/{os.path.basename(part)}")
    got = jobs.streaming_daily_flight_bookings(spark, small_dir, state, 1, _landing(landing))
    star = StarSchema.from_folder(spark, small_dir)
    batch = star.fact_daily_flight_bookings.drop("created_at", "updated_at")
    assert_same_rows(_sorted(got), _sorted(batch))


def test_replaying_a_batch_rewrites_the_same_fact(spark, small_dir, scratch_dir):
    star = StarSchema.from_folder(spark, small_dir)
    from tripstar.streaming.daily_facts import flight_fact_stream
    fact = flight_fact_stream(spark, f"{scratch_dir}/fact", star.dim_airlines, star.dim_date)
    rows = distinct_flights(read_table(spark, small_dir, "flight_bookings"))
    first, second = rows.randomSplit([0.5, 0.5], seed=3)
    fact.handle(first, 0)
    fact.handle(second, 1)
    once = _sorted(fact.current())
    fact.handle(second, 1)
    assert_same_rows(_sorted(fact.current()), once)
    batch = star.fact_daily_flight_bookings.drop("created_at", "updated_at")
    assert_same_rows(once, _sorted(batch))


def test_a_missing_history_is_an_error(spark, small_dir, scratch_dir):
    star = StarSchema.from_folder(spark, small_dir)
    from tripstar.streaming.daily_facts import flight_fact_stream
    fact = flight_fact_stream(spark, f"{scratch_dir}/fact", star.dim_airlines, star.dim_date)
    rows = read_table(spark, small_dir, "flight_bookings").limit(5)
    with pytest.raises(MissingHistory):
        fact.handle(rows, 1)


@pytest.mark.parametrize("name", ["customer_change_history", "customer_feed_upsert",
                                  "hotel_change_history", "hotel_feed_upsert"])
def test_feed_jobs_do_not_depend_on_batch_split(spark, data_root, scratch_dir, name):
    source = os.path.join(data_root, "odd")
    feed = "customer_updates" if name.startswith("customer") else "hotel_updates"
    arrival = read_table(spark, source, feed).orderBy("loaded_at")
    _land_in_parts(spark, arrival, f"{scratch_dir}/landing", 6)
    run = getattr(jobs, name)
    split = run(spark, source, f"{scratch_dir}/split", _landing(f"{scratch_dir}/landing"), 1)
    whole = run(spark, source, f"{scratch_dir}/whole")
    assert_same_rows(_sorted(split), _sorted(whole))


def test_quarantine_holds_only_late_rows(spark, data_root):
    source = os.path.join(data_root, "odd")
    got = jobs.late_update_quarantine(spark, source).toPandas()
    assert (got["delay_hours"] > 24).all()
    assert not got.duplicated(["feed", "entity_id", "changed_at"]).any()


def test_quarantine_limit_is_a_parameter(spark, data_root):
    import datetime as dt

    from tests.compare import duckdb_over
    source = os.path.join(data_root, "odd")
    got = jobs.late_update_quarantine(spark, source, dt.timedelta(hours=48)).toPandas()
    expected = duckdb_over(source).execute("""
        SELECT DISTINCT 'customer_updates' AS feed, customer_id AS entity_id, changed_at, loaded_at,
               epoch_us(loaded_at - changed_at) / 3600000000.0 AS delay_hours
        FROM customer_updates WHERE loaded_at - changed_at > INTERVAL 48 HOUR
        UNION ALL
        SELECT DISTINCT 'hotel_updates', hotel_id, changed_at, loaded_at,
               epoch_us(loaded_at - changed_at) / 3600000000.0
        FROM hotel_updates WHERE loaded_at - changed_at > INTERVAL 48 HOUR""") \
        .to_arrow_table().to_pandas()
    assert_same_rows(got[list(expected.columns)], expected)
    assert len(got) < len(jobs.late_update_quarantine(spark, source).toPandas())
